from pyspark.sql import functions as F

from snapledger.llm import imatch


def test_odd_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, None, 0), (2, "", 0), (3, "?!", 0), (4, "the", 0), (5, long_text, 0), (6, long_text, 0), (7, "É é x", 0),
            (5, long_text, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = imatch.with_fingerprints(docs.fillna("", "text"), {"out": "text"}, imatch.lexicon(docs)).collect()
    by_id = {r.doc_id: r.out for r in got}
    assert len(got) == len(rows) and by_id[5] == by_id[6] and len({by_id[i] for i in (2, 3, 4, 5, 7)}) == 5


def test_likeness_falls_with_the_edit(spark):
    words = [f"t{i}" for i in range(300)]
    rows = [(k, " ".join(words[k:] + [f"u{k}x{i}" for i in range(k)])) for k in (0, 3, 60, 300)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    terms = imatch.lexicon(docs.union(spark.createDataFrame([(1000 + i, "filler") for i in range(200)], docs.schema)))
    fps = {r.doc_id: r.f for r in imatch.with_fingerprints(docs, {"f": "text"}, terms).collect()}
    pairs = spark.createDataFrame([(k, fps[0], fps[k]) for k in (0, 3, 60, 300)], "k int, a string, b string")
    like = {r.k: r.l for r in pairs.select("k", imatch.likeness(F.col("a"), F.col("b")).alias("l")).collect()}
    assert like[0] == 1 and like[3] > 0.8 and 0.2 < like[60] < 1 and like[300] == 0


def test_copies_of_a_frequent_text_stay_alike(spark):
    words = [f"t{i}" for i in range(200)]
    copies = [(k, " ".join(words[:k] + [f"new{k}"] + words[k + 1:])) for k in range(100)]
    others = [(1000 + i, " ".join(f"o{i % 50}x{j}" for j in range(30 + i))) for i in range(200)]
    few = [(2000, "only here stand these seven rare terms"), (2001, "only here stand these seven rare words")]
    docs = spark.createDataFrame(copies + others + few, "doc_id long, text string")
    fps = {r.doc_id: r.f for r in imatch.with_fingerprints(docs, {"f": "text"}, imatch.lexicon(docs)).collect()}
    alone = {r.doc_id: r.f for r in imatch.with_fingerprints(docs, {"f": "text"}, imatch.lexicon(docs.limit(0))).collect()}
    pairs = spark.createDataFrame([(1, fps[10], fps[60]), (2, fps[10], fps[1000]), (3, alone[2000], alone[2001])], "k int, a string, b string")
    like = {r.k: r.l for r in pairs.select("k", imatch.likeness(F.col("a"), F.col("b")).alias("l")).collect()}
    assert like[1] > 0.7 and like[2] < 0.2 and like[3] > 0.5
    kept = {r.term for r in imatch.lexicon(docs).collect()}
    hashes = spark.createDataFrame([(w,) for w in words], "w string").select(F.xxhash64("w")).collect()
    assert sum(r[0] in kept for r in hashes) > 190
