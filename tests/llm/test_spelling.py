from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from snapledger.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words, least_length=5, least_count=3):
    """Compare all words in pairs."""
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= least_length and c >= least_count}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


def test_node_numbers_agree_across_ranges():
    words = sorted({"a", "ab", "abba", "abbey", "abc", "b", "ba", "bab", "baba", "babas", "babe", "c", "cab", "é", "éa"})
    for cuts in ([], [5], [1, 2, 3, 9], list(range(1, len(words)))):
        ranges = [words[a:b] for a, b in zip([0, *cuts], [*cuts, len(words)])]
        last, nodes = [r[-1] for r in ranges], {}
        for k, part in enumerate(ranges):
            for word, path in zip(part, map(list, spelling.node_numbers(iter(part), last, k << 40))):
                assert len(path) == len(word) + 1
                for depth, node in enumerate(path):
                    assert nodes.setdefault(word[:depth], node) == node
        assert len(set(nodes.values())) == len(nodes)


def test_variants_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    letters = np.array(list("aabé"))
    kinds = ["".join(rng.choice(letters, rng.integers(3, 9))) for _ in range(250)]
    words = [w for w in kinds for _ in range(int(2 ** rng.uniform(0, 6)))]
    words += ["x" * 400] * 3 + ["x" * 399] * 9 + ["x" * 401] * 3 + [None] * 5 + [""] * 5 + ["straße", "straſe"] * 4
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    got = [tuple(r) for r in spelling.spelling_variants(frame).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(words)
    short = spelling.spelling_variants(frame, least_length=1, least_count=1)
    assert set(map(tuple, short.collect())) == brute_force(words, 1, 1)
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_words_of_documents(spark):
    rows = [(1, "L'Été ÀB×c x1y\nÉcole"), (2, None), (3, ""), (4, "123 漢字")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("clash"))
    assert [r.word for r in spelling.document_words(docs).collect()] == ["l", "Été", "Àb×c", "x", "y", "École"]
