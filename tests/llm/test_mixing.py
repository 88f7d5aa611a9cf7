import heapq

import pytest
from pyspark.sql import functions as F

from snapledger.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        got = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if got[s] >= most * sizes[s]}
        if not above:
            return {**{s: most * sizes[s] for s in full}, **got}
        full |= above


def plain_seats(weights, seats):
    """One seat after the other to the highest quotient."""
    won = dict.fromkeys(weights, 0)
    heap = [(-w, n) for n, w in weights.items() if w > 0]
    heapq.heapify(heap)
    for _ in range(seats):
        _, name = heapq.heappop(heap)
        won[name] += 1
        heapq.heappush(heap, (-weights[name] / (2 * won[name] + 1), name))
    return won


@pytest.mark.parametrize("weights, seats", [
    ({"a": 53000.0, "b": 24000.0, "c": 23000.0}, 7), ({"a": 1.0, "b": 1.0, "c": 1.0}, 2),
    ({"a": 1000.0, **{f"s{i}": 1.0 + i / 7 for i in range(30)}}, 300), ({"a": 5.0, "b": 0.0}, 4), ({"a": 3.0}, 0)])
def test_seats_equal_handing_out_one_by_one(spark, weights, seats):
    parties = spark.createDataFrame([(1, n, w) for n, w in weights.items()], "g int, name string, w double")
    got = mixing.apportion(parties, ["g"], "name", F.col("w"), F.lit(seats)).collect()
    assert {r["name"]: r.seats for r in got} == plain_seats(weights, seats)


def test_mix_of_documents(spark, documents_dir):
    got = mixing.mix_sources(spark, documents_dir).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{documents_dir}/documents.parquet").collect()}
    sizes, taken = {}, {}
    assert len(got) == len(docs)
    for r in got:
        assert r.size == len((docs[r.doc_id].text or "").encode().split()) and 0 <= r.taken <= 2 * r.size
        source = docs[r.doc_id].source
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
    targets = plain_targets(sizes)
    for r in got:
        source = docs[r.doc_id].source
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 2 * mixing.BLOCK_WORDS
    assert sorted(got) == sorted(mixing.mix_sources(spark, documents_dir).collect())


def test_odd_rows_and_mixed_texts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_DOCS", 7)
    words = lambda n, tag: " ".join(f"{tag}{i}" for i in range(n))
    rows = [(i, words(40 + i, "a"), "big", 1) for i in range(60)] + [(100, None, "big", 1), (101, " \n", None, 1)]
    rows += [(102, words(9000, "c"), None, 1), (103, "", "empty", 1), (104, "one two", "tiny", 1), (None, "x y z", "tiny", 1)]
    rows += [(104, "one two", "tiny", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    out = mixing.mix(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))).collect()
    assert len(out) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in out)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    texts = {}
    for r in mixed.collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    whole = {r[0]: r[1] for r in rows}
    for r in out:
        if r.doc_id != 104:
            assert sum(len(t.split()) for t in texts.get(r.doc_id, [])) == r.taken
    assert all(t in whole[i] for i, ts in texts.items() for t in ts)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
