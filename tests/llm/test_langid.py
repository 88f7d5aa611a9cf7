import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapledger.llm import langid


def plain_grams(text):
    """Every n-gram of every padded word, as text."""
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    return [p[i:i + n] for w in words for p in [f" {w} "] for n in range(1, 6)
            for i in range(len(p) - n + 1) if p[i:i + n] != " "]


def test_ngrams_equal_plain_count():
    text = "Été 12 a-b  straße\n\nNaïve a?"
    want = plain_grams(text)
    hashes = langid.gram_hashes(text)
    # a space between two words is shared by both, so " a" and "a " each occur once for each word
    assert len(hashes) == len(want)
    assert sorted(np.unique(hashes, return_counts=True)[1]) == sorted(
        np.unique(np.array(want), return_counts=True)[1])


@pytest.mark.parametrize("size", [1, 3, 50])
def test_most_frequent_breaks_ties_by_value(size):
    values = np.array([5, 5, 9, 9, 1, 7, 7, 7], np.uint64)
    assert langid.most_frequent(values, size).tolist() == [7, 5, 9, 1][:size]


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en", 0), (2, "der Hund und die Katze", "de", 0), (3, None, "en", 0),
            (4, "", None, 0), (5, "123 ?!", "en", 0), (6, "the dog " * 50_000, None, 0), (1, "the cat and the dog", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    profiles = langid.learn_profiles(docs)
    got = [(r.doc_id, r.p.lang) for r in docs.select("doc_id", langid.language_of(docs.text, profiles).alias("p")).collect()]
    assert got == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (1, "en")]
    kept = langid.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == 4
    assert langid.keep_identified(docs.limit(0)).count() == 0
    unnamed = docs.where("lang is not null").union(docs.where("lang is not null").withColumns(
        {"doc_id": F.col("doc_id") + 1000, "lang": F.lit(None).cast("string")}))
    named = {r.doc_id: r.lang for r in langid.keep_identified(unnamed).collect()}
    assert all(named[i] == lang for i, lang in named.items()) and None not in named.values() and len(named) > 2


def test_texts_in_a_script_without_labels_are_kept(spark):
    rows = [(1, "the cat", "en"), (2, "der Hund", "de"), (3, "日本語の文章", None), (4, "12 ?", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert langid.learn_profiles(docs).classify("日本語の文章") == ("de", 0.0)
    assert {r.doc_id for r in langid.keep_identified(docs).collect()} == {1, 2, 3}
    assert {r.doc_id for r in langid.keep_identified(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {1, 2, 3}


def test_texts_in_another_language_than_labelled_are_dropped(spark):
    english, german = "the house and the garden by the old river", "das Haus und der Garten an dem alten Fluss"
    rows = [(i, english, "en") for i in range(5)] + [(i, german, "de") for i in range(5, 10)] + [(10, german, "en"), (11, german, None)]
    kept = langid.keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: "en" if i < 5 else "de" for i in range(12) if i != 10}


def test_held_out_accuracy(spark, documents_dir):
    got = langid.predict_languages(spark, documents_dir.replace("sf0.001", "sf0.01")).collect()
    docs = spark.read.parquet(f"{documents_dir.replace('sf0.001', 'sf0.01')}/documents.parquet").collect()
    truth = {r.doc_id: r.lang for r in docs}
    held = [r for r in got if r.held_out]
    assert len(got) == len(docs) and 150 < len(held) < 350
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_learning_holds_repeated_ngrams_once(monkeypatch):
    texts = [f"the cat and dog number {'abcdefghij'[k % 10]} " * 200 for k in range(300)]
    want = np.unique(np.concatenate([langid.gram_hashes(t) for t in texts]), return_counts=True)
    monkeypatch.setattr(langid, "HELD_GRAMS", 50_000)
    tracemalloc.start()
    got = langid.counted_grams(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(np.array_equal(a, b) for a, b in zip(got, want))
    assert peak < 8 * want[1].sum() / 4  # all n-grams at once would take 8 bytes each
