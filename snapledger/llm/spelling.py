"""Spelling variants: words one edit apart, grouped under their most frequent form.

Candidates come from a dictionary of trie-node pairs. The words are put in a
trie read forwards and one read backwards, and the nodes of both are numbered.
What stands before a place in a word is then one number, and what follows it
another. A word is filed under the pair around each of its letters, which skips
that letter, and under the pair at each gap between letters. Two words meet

* under the same skipped letter if one letter replaces another, and
* under a skipped letter of one and a gap of the other if a letter is inserted.

So the pairs give exactly the words at distance one, with nothing left to
verify, and at most one word for each letter of the alphabet shares a pair.

The tries are never held in one place. Words are sorted into ranges, and a task
numbers the nodes of its range, which takes one look at each word's predecessor.
Only prefixes of the last word of a range reach into the next one. All tasks
know these last words, one for each task, and name such nodes after them.

Defined results: null words are left out; repeated rows add to a word's count;
among equally frequent neighbours the first in code-point order counts; an
empty table gives an empty result; columns other than `word` are ignored.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import log2
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapledger.session import checkpoint_root

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row (doc_id, word) for each run of Latin letters, with A to Z in lower case."""
    lower = F.translate(text, CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def node_numbers(words: Iterator[str], last_words: list[str], first_number: int) -> Iterator[list[int]]:
    """For each of the sorted `words`, the numbers of the trie nodes on its way, the root first.

    A node on the way to one of `last_words`, which end the ranges, has a
    negative number that is the same in all ranges.
    """
    before, path, number = "", [], first_number
    for word in words:
        path = path[:len(commonprefix((before, word))) + 1] if path else []
        shared = True
        for depth in range(len(path), len(word) + 1):
            if shared:
                prefix = word[:depth]
                at = bisect_left(last_words, prefix)
                shared = at < len(last_words) and last_words[at].startswith(prefix)
            number += not shared
            path.append(-1 - (at << 32) - depth if shared else number)
        before = word
        yield path


def with_trie_path(words: DataFrame, column: str, path: str) -> DataFrame:
    """The rows sorted by `column`, with the numbers of the trie nodes on each word's way in `path`."""
    # Range bounds are sampled anew each time a plan runs, so the sorted words are stored.
    ranges = words.repartitionByRange(column).sortWithinPartitions(column).checkpoint()
    last_words = sorted(r[1] for r in ranges.groupBy(F.spark_partition_id()).agg(F.max(column)).collect())
    schema = T.StructType([*ranges.schema.fields, T.StructField(path, T.ArrayType(T.LongType()))])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def in_order() -> Iterator[str]:
            for batch in batches:
                waiting.append(batch)
                yield from batch.column(column).to_pylist()

        paths = node_numbers(in_order(), last_words, TaskContext.get().partitionId() << 40)
        for first in paths:
            batch = waiting.pop()
            rows = [list(first), *(list(next(paths)) for _ in range(batch.num_rows - 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.list_(pa.int64()))], schema.fieldNames())

    return ranges.mapInArrow(numbered, schema)


def near_words(words: DataFrame) -> DataFrame:
    """(a, b, n): every two words one edit apart, both ways, with the count of b.

    `words` has id, word, n and the node numbers `ahead` and `behind`.
    """
    letters = F.split("word", "")
    size = F.length("word")
    # Deleting any letter of a double one gives the same word, so only the first is matched with gaps.
    skipped = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        F.get("ahead", i).alias("left"), F.get("behind", size - 1 - i).alias("right"), F.lit(False).alias("gap"),
        F.coalesce(F.get(letters, i) != F.get(letters, i - 1), F.lit(True)).alias("first")))
    gaps = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        F.get("ahead", i).alias("left"), F.get("behind", size - i).alias("right"), F.lit(True).alias("gap"),
        F.lit(True).alias("first")))
    filed = (words.select("id", "n", F.explode(F.concat(skipped, gaps)).alias("k")).select("id", "n", "k.*")
             .repartition("left", "right"))
    a, b = filed.alias("a"), filed.alias("b")
    meet = ((F.col("a.left") == F.col("b.left")) & (F.col("a.right") == F.col("b.right")) & (F.col("a.id") != F.col("b.id"))
            & (F.col("a.first") | ~F.col("b.gap")) & (F.col("b.first") | ~F.col("a.gap")))
    return a.join(b, meet).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("b.n").alias("n"))


def last_forms(forms: DataFrame, greatest: int, dominance: int) -> DataFrame:
    """(id, root): where each word ends that follows its form, the form's form and so on.

    `forms` has id and form. A form is at least `dominance` times as frequent,
    so a chain has at most log(greatest) links; each round halves it.
    """
    roots = forms.select("id", F.col("form").alias("root")).checkpoint()
    for _ in range(int(log2(max(1, log2(greatest) / log2(dominance)))) + 1):
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root")).checkpoint()
    return roots


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, dominance: int = 2) -> DataFrame:
    """Each frequent word with its near words' number, its form and the root of its group.

    `words` has one row for each occurrence. A word's form is the most frequent
    near word if that is at least `dominance` times as frequent. The root is
    where following forms ends, the word itself if it has none. Returns word,
    form, root, n, n_near and form_n.
    """
    checkpoint_root(words.sparkSession)
    counted = (words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .where((F.col("n") >= least_count) & (F.length("word") >= max(1, least_length))))
    # Ids follow the order of the words.
    ahead = with_trie_path(counted, "word", "ahead").withColumn("id", F.monotonically_increasing_id())
    behind = with_trie_path(ahead.select("id", F.reverse("word").alias("back")), "back", "behind")
    dictionary = ahead.join(behind.select("id", "behind"), "id")
    near = near_words(dictionary).groupBy(F.col("a").alias("id")).agg(
        F.count(F.lit(1)).alias("n_near"), F.max(F.struct("n", (-F.col("b")).alias("b"))).alias("top"))
    named = ahead.select("id", "word", "n")
    better = F.col("top.n") >= dominance * F.col("n")
    judged = (named.join(near, "id", "left")
              .select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                      F.when(better, -F.col("top.b")).alias("form"), F.when(better, F.col("top.n")).alias("form_n"))
              .checkpoint())
    greatest = judged.agg(F.max("n")).first()[0] or 1
    roots = last_forms(judged.where(F.col("form").isNotNull()), greatest, dominance)
    texts = named.select(F.col("id").alias("form"), F.col("word").alias("form_word"))
    ends = roots.join(named.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").drop("root")
    return (judged.join(texts, "form", "left").join(ends, "id", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"),
                    "n", "n_near", "form_n"))
