"""SimHash near-duplicate groups, found by pigeonring-filtered bit matching.

A text's fingerprint has 64 bits. Every run of `shingle` words is hashed
(XXH64, seed 42), and a bit is set if it is set in more than half of the
hashes. Texts that share most of their shingles get fingerprints that differ
in a few bits. Documents whose fingerprints differ in at most `max_distance`
bits are linked, and linked documents, directly or through others, form one
group.

Candidates come from the pigeonring principle. Cut the 64 bits into a ring of
16 segments of 4 bits. If two fingerprints differ in at most t bits, then some
start on the ring has this property: for every length n, the first n segments
from there differ in at most n * t / 16 bits in total. For t = 4 that means:
3 segments without a difference, at most one difference in the first 7, two
in the first 11, three in the first 15. The first part becomes an equality
key, so the search is a hash join; the rest of the chain is tested on each
candidate before the full comparison.

Defined results: a null or blank text has fingerprint zero and is linked like
any other; equal fingerprints are one node, so copies cost one row each; a
document id that occurs on several rows is one document with several
fingerprints; a null id gets a fingerprint and no group.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.llm.graph import components
from snapledger.session import checkpoint_root

SEED = 42
LANES = np.uint64(0x0101010101010101)


def word_hashes(text: str | None, shingle: int) -> np.ndarray:
    """XXH64 of every run of `shingle` lower-cased words; of all words if there are fewer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[k - 1:].tolist())], np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit value whose bits are set in more than half of `hashes`.

    Eight counters of eight bits share one integer, so blocks of 255 hashes
    are summed without overflow.
    """
    n = len(hashes)
    if n == 0:
        return 0
    blocks = np.arange(0, n, 255)
    value = 0
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, blocks)
        counts = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte, count in enumerate(counts.tolist()):
            if 2 * count > n:
                value |= 1 << (8 * byte + bit)
    return value


def with_fingerprints(docs: DataFrame, shingle: int, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(doc_id, fp): the fingerprint of each row's whole text as a signed 64-bit integer."""
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fps = np.array([majority_bits(word_hashes(t, shingle)) for t in frame["t"]], np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fp": fps.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("t"))
    return rows.mapInPandas(batches, "doc_id long, fp long")


def chain_masks(segments: int, max_distance: int, length: int) -> list[int]:
    """Which of the first `length` segments may differ, as masks of the rest.

    A chain allows n * max_distance / segments differences in its first n
    segments, so at most that many of them differ. One mask per largest set
    of differing segments covers all chains. Bits count from the top.
    """
    width = 64 // segments
    budget = [n * max_distance // segments for n in range(length + 1)]
    masks = []
    for differing in itertools.combinations(range(length), budget[length]):
        if all(sum(s < n for s in differing) <= budget[n] for n in range(length + 1)):
            kept = [s for s in range(length) if s not in differing]
            masks.append(sum(((1 << width) - 1) << (64 - width * (s + 1)) for s in kept))
    return masks


def signed(value: int) -> int:
    """The 64-bit pattern as Spark's signed bigint."""
    return value - (1 << 64) if value >= 1 << 63 else value


def candidate_keys(fingerprints: DataFrame, max_distance: int, segments: int, length: int) -> DataFrame:
    """(chain, key, fp, ring): each fingerprint under every chain start and mask.

    `ring` is the fingerprint turned so that the chain starts at the top bit.
    """
    width = 64 // segments
    masks = chain_masks(segments, max_distance, length)
    fp = F.col("fp")
    turned = [fp if not s else
              F.shiftleft(fp, width * s).bitwiseOR(F.shiftrightunsigned(fp, 64 - width * s)) for s in range(segments)]
    starts = fingerprints.select("fp", F.posexplode(F.array(*turned)).alias("start", "ring"))
    keys = F.array(*[F.col("ring").bitwiseAND(F.lit(signed(m))) for m in masks])
    return (starts.select("fp", "ring", "start", F.posexplode(keys).alias("mask", "key"))
            .select((F.col("start") * len(masks) + F.col("mask")).alias("chain"), "key", "fp", "ring"))


def near_links(fingerprints: DataFrame, max_distance: int = 4, segments: int = 16, large_bucket: int = 50,
               deep_from: int = 10_000_000) -> DataFrame:
    """Edges (a, b) that connect all fingerprints (column fp, distinct) within `max_distance` bits.

    Fingerprints that share a chain key are compared pairwise. Keys cover 7
    segments, or 11 from `deep_from` fingerprints on, so that chance matches
    stay rare in a large corpus. Members of a key shared by more than
    `large_bucket` fingerprints aren't compared in pairs. They are filed again
    under the keys of 11 segments, which split the crowd. What is still crowded
    goes without pairs: two fingerprints differ in at most 2k bits exactly if
    some value lies within k bits of both, so each is joined to all values
    within half the distance, which costs the same for each member however many
    there are. That needs an even `max_distance`.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    links, rest = [], fingerprints
    for length in (7, 11) if fingerprints.count() < deep_from else (11,):
        near, rest = links_by_chain(rest, max_distance, segments, length, large_bucket)
        links.append(near)
    return reduce(DataFrame.union, [*links, links_by_midpoint(rest, max_distance)]).distinct()


def links_by_chain(fingerprints: DataFrame, max_distance: int, segments: int, length: int,
                   large_bucket: int) -> tuple[DataFrame, DataFrame]:
    """Edges between members of the same chain key, and the fingerprints whose keys are too crowded for that."""
    same = Window.partitionBy("chain", "key")
    keyed = candidate_keys(fingerprints, max_distance, segments, length)
    members = keyed.withColumn("n", F.count(F.lit(1)).over(same)).where(F.col("n") > 1).checkpoint()
    few = members.where(F.col("n") <= large_bucket)
    a, b = few.alias("a"), few.alias("b")
    differing = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    width = 64 // segments
    close = [F.bit_count(differing.bitwiseAND(F.lit(signed(((1 << width * n) - 1) << (64 - width * n)))))
             <= n * max_distance // segments for n in range(length, segments) if (n + 1) * max_distance % segments == 0]
    pairs = a.join(b, reduce(and_, [F.col("a.chain") == F.col("b.chain"), F.col("a.key") == F.col("b.key"),
                                    F.col("a.fp") < F.col("b.fp"), *close,
                                    F.bit_count(differing) <= max_distance]))
    crowded = members.where(F.col("n") > large_bucket).select("fp").distinct()
    return pairs.select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")), crowded


def links_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Edges between fingerprints within `max_distance` bits, without comparing pairs.

    Every value within half the distance of several fingerprints links each
    of them to the least.
    """
    reach = max_distance // 2
    flips = [signed(sum(1 << bit for bit in bits))
             for k in range(reach + 1) for bits in itertools.combinations(range(64), k)]
    near = (fingerprints.withColumn("flip", F.explode(F.array(*map(F.lit, flips))))
            .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point")))
    least = near.groupBy("point").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    return near.join(least, "point").where("fp > low").select(F.col("fp").alias("a"), F.col("low").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_distance: int = 4, text: str = "text",
                          id_col: str = "doc_id", **search) -> DataFrame:
    """(doc_id, fp, component_id): each row's fingerprint and the least doc_id of its group."""
    checkpoint_root(docs.sparkSession)
    marked = with_fingerprints(docs, shingle, text, id_col).checkpoint()
    links = near_links(marked.select("fp").distinct(), max_distance, **search)
    groups = components(links).select(F.col("node").alias("fp"), F.col("component").alias("grp"))
    placed = marked.join(groups, "fp", "left").withColumn("grp", F.coalesce("grp", "fp"))
    least = placed.groupBy("grp").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "grp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """`docs` with one row left of each near-duplicate group, that of its least doc_id.

    Rows without a doc_id belong to no group and stay.
    """
    groups = near_duplicate_groups(docs, shingle, max_distance)
    stay = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = docs.join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where(F.col("doc_id").isNull()))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, on 4-word shingles and 4 bits."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return (near_duplicate_groups(docs)
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))
