"""Repost groups: postings linked, directly or through others, as the same job.

Two active postings are linked when they share the title, issuer and
location (exact text, null a value of its own), or when their descriptions
are near copies: they share a MinHash bucket (see `near_duplicates`) and
their signatures agree on at least `SIMILAR` of their values with the
bucket's representative (its least id). Checking against the representative
alone keeps the work at one comparison per posting and bucket, and stops
postings that merely share boilerplate from chaining into one group. A repost group
is a connected component of these links, so a job reposted on another
website with an edited description and then again with another title still
ends up in one group.

Links are kept as memberships (posting, group key), never as pairs, so a
key shared by many postings (one staffing agency may own a large share of
all rows) costs one row per posting. Components are found by min-label
propagation over the memberships: every group takes the least label of its
postings, every posting the least label of its groups, until no label
changes. Each round is two joins and two aggregations with map-side partial
minima; the labels of each round are checkpointed to the session's shared
checkpoint folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.operators.near_duplicates import (minhash_signatures, signature_bands,
                                                  signature_similarity)

REPOST_KEY = ["jobTitle", "issuer", "location"]

# Least estimated Jaccard similarity of word 3-gram sets for a near copy.
SIMILAR = 0.8


def repost_memberships(active: DataFrame, num_bands: int = 8, rows_per_band: int = 4) -> DataFrame:
    """(item, grp) rows: each posting's key group and description buckets.

    Only groups with at least two postings are kept; the others link nothing.
    """
    by_key = active.select(F.col("_id").alias("item"),
                           F.concat(F.lit("k"), F.to_json(F.struct(*REPOST_KEY))).alias("grp"))
    sig = minhash_signatures(active.select("_id", "description"), "description", num_bands * rows_per_band)
    bands = signature_bands(sig, num_bands, rows_per_band)
    reps = (bands.groupBy("band", "bucket").agg(F.min("_id").alias("_rep"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= 2).drop("_n"))
    rep_sig = sig.select(F.col("_id").alias("_rep"), F.col("_sig").alias("_rep_sig"))
    near = (bands.join(reps, ["band", "bucket"]).join(sig, "_id").join(rep_sig, "_rep")
            .where(signature_similarity(F.col("_sig"), F.col("_rep_sig")) >= F.lit(SIMILAR)))
    by_text = near.select(F.col("_id").alias("item"),
                          F.concat_ws(":", F.lit("b"), F.col("band").cast("string"),
                                      F.col("bucket").cast("string")).alias("grp"))
    members = by_key.unionByName(by_text).distinct()
    shared = members.groupBy("grp").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return members.join(shared.select("grp"), "grp").select("item", "grp")


def membership_components(members: DataFrame) -> DataFrame:
    """(item, component) for items linked through shared groups.

    `members` holds (item, grp) rows. The component is the least item of the
    connected component. Runs rounds until no label changes; labels only
    decrease, so the loop ends after at most the component's diameter in
    group hops.
    """
    members = members.select("item", "grp").checkpoint()
    labels = members.select("item").distinct().withColumn("label", F.col("item")).checkpoint()
    while True:
        per_group = (members.join(labels, "item")
                     .groupBy("grp").agg(F.min("label").alias("glabel")))
        nxt = (members.join(per_group, "grp")
               .groupBy("item").agg(F.min("glabel").alias("label"))
               .checkpoint())
        changed = (nxt.alias("n").join(labels.alias("o"), "item")
                   .where(F.col("n.label") < F.col("o.label")).limit(1).count())
        labels = nxt
        if changed == 0:
            return labels.select("item", F.col("label").alias("component"))


def repost_groups(active: DataFrame, num_bands: int = 8, rows_per_band: int = 4) -> DataFrame:
    """Active postings in a repost group of two or more.

    Columns: _id, website, url, group_id (least _id of the group), group_size,
    group_websites (distinct websites), first_id (the group's earliest
    posting by scrape timestamp, nulls last, then _id).
    """
    comp = membership_components(repost_memberships(active, num_bands, rows_per_band))
    rows = active.select("_id", "website", "url", "timestamp").join(
        comp, active["_id"] == comp["item"]).drop("item")
    first = F.struct(F.col("timestamp").isNull().alias("n"), F.col("timestamp").alias("t"),
                     F.col("_id").alias("i"))
    stats = rows.groupBy("component").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.count_distinct("website").alias("group_websites"),
        F.min(first).getField("i").alias("first_id"))
    return (rows.join(stats, "component")
            .select("_id", "website", "url", F.col("component").alias("group_id"),
                    "group_size", "group_websites", "first_id"))
