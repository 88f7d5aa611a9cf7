import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from snapledger.llm import bpe
from snapledger.llm.tokens import vocabulary

# made up: odd spaces, marks, contractions, special strings, control characters, other scripts, long words
ODD = ["It's JOHN'S 12th  naïve café, ok?!", None, "", " \n ", "ΟΔΟΣ Σ. İstanbul ẞ ǅ", "a\x1cb c\x85d e\x1f f",
       "x<|endoftext|>y <|startoftext|><|endoftext|> <|endoftext", "%%% word%%% word.,! (word)", "é ́a ﬁn Å ß",
       "漢字 かな 한국어. 👩‍👩‍👧 🇫🇷", "　wide space line", "\x00null\x7f \x01", "don't WE'LL i'd've 'tis y'all",
       "aaaa" * 700, "the" * 900 + "é" * 50, "½ ² ٣ Ⅷ 1234567", "null"]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_str(vocabulary())


def digests(plain, text):
    ids = plain.encode(text or "", add_special_tokens=False).ids
    decoded = plain.decode(ids, skip_special_tokens=False)
    return (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest())


def brute_force(symbols, ranks):
    """Merge the first of the least ranked pairs, until there is none."""
    symbols = list(symbols)
    while True:
        pairs = [(ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
        if not pairs:
            return symbols
        i = min(pairs)[1]
        symbols[i:i + 2] = ["".join(symbols[i:i + 2])]


def test_merges_equal_brute_force():
    pairs = bpe.BytePairs(vocabulary())
    pairs.ranks = {p: k for k, p in enumerate([("a", "b"), ("b", "a"), ("ab", "ab"), ("a", "a"), ("aa", "b"), ("ba", "aa"),
                                               ("abab", "a"), ("b", "b")])}
    rng = np.random.default_rng(3)
    for size in [0, 1, 2, 3, *range(4, 60)]:
        word = "".join(rng.choice(["a", "b"], size))
        assert pairs.merge(list(word)) == brute_force(word, pairs.ranks)


def test_ids_and_text_equal_those_of_the_tokenizer(plain, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED", 5)
    pairs = bpe.BytePairs(vocabulary())
    for text in ODD * 2:
        want = plain.encode(text or "", add_special_tokens=False).ids
        ids = pairs.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert pairs.decode(ids) == plain.decode(want, skip_special_tokens=False)


def test_odd_rows_and_columns(spark):
    rows = [(i, t, b"old", i % 2) for i, t in enumerate(ODD)] + [(0, ODD[0], b"old", 0), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids binary, n int")
    encoded = bpe.encode_texts(docs)
    assert encoded.columns == ["doc_id", "n", "token_ids"]
    back = bpe.decode_ids(encoded.withColumnRenamed("n", "other"))
    assert back.columns == ["doc_id", "other", "text"] and back.count() == len(rows)
    assert {r.text for r in back.where("doc_id in (1, 2, 3)").collect()} == {""}
    assert bpe.encode_texts(docs.limit(0)).count() == 0


def test_whole_table(spark, documents_dir, plain):
    got = {r.doc_id: tuple(r)[1:] for r in bpe.encoding_digests(spark, documents_dir).collect()}
    texts = spark.read.parquet(f"{documents_dir}/documents.parquet").select("doc_id", "text").collect()
    assert got == {r.doc_id: digests(plain, r.text) for r in texts}
