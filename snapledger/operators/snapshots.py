"""Snapshots of scraped websites: which snapshot is current, and in what order.

A snapshot (rows sharing `snapshot_id`) lists every current posting of one
or more websites; absence means the posting vanished. Snapshots of a website
are ordered by arrival (`received_at`, then `snapshot_id`), not by scrape
time, because that is the order in which they are applied.

All per-snapshot bookkeeping is done on a small derived table with one row
per (snapshot, website). It is gathered in one scan of the big scrape table,
stored, and joined back only through a size-checked broadcast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.operators.joins import sized_broadcast
from snapledger.session import checkpoint_root


def stored_pairs(scrapes: DataFrame, *counts: Column) -> DataFrame:
    """One row per (snapshot, website) with the snapshot's arrival time and `counts`, gathered in one scan.

    The arrival time is the least of the snapshot's rows, should they differ.
    """
    checkpoint_root(scrapes.sparkSession)
    pairs = scrapes.groupBy("snapshot_id", "website").agg(F.min("received_at").alias("received_at"), *counts)
    return pairs.withColumn("received_at", F.min("received_at").over(Window.partitionBy("snapshot_id"))).checkpoint()


def snapshot_sources(scrapes: DataFrame) -> DataFrame:
    """Per (snapshot, website): arrival time, listed rows and distinct urls."""
    return stored_pairs(scrapes, F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("distinct_urls"))


def snapshot_order(scrapes: DataFrame) -> DataFrame:
    """The arrival order of each website's snapshots.

    Columns: snapshot_id, website, received_at, ordinal (1 = first arrived),
    prev_snapshot_id, next_received_at, snapshots (count for the website),
    is_latest.
    """
    w = Window.partitionBy("website").orderBy("received_at", "snapshot_id")
    return (stored_pairs(scrapes)
            .withColumn("ordinal", F.row_number().over(w))
            .withColumn("prev_snapshot_id", F.lag("snapshot_id").over(w))
            .withColumn("next_received_at", F.lead("received_at").over(w))
            .withColumn("snapshots", F.count(F.lit(1)).over(Window.partitionBy("website")))
            .withColumn("is_latest", F.col("ordinal") == F.col("snapshots")))


def _rows_of_pairs(scrapes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Scrape rows of the selected (snapshot, website) pairs, repeats kept.

    Every column of `scrapes` is kept, including any added after the scan.
    """
    sel = sized_broadcast(pairs.select("snapshot_id", "website"))
    # Website names compare exactly; a null website is its own value.
    cond = (scrapes["snapshot_id"] == sel["snapshot_id"]) & scrapes["website"].eqNullSafe(sel["website"])
    return scrapes.join(sel, cond, "left_semi")


def latest_snapshots(scrapes: DataFrame) -> DataFrame:
    """Every row of each website's most recently received snapshot."""
    latest = snapshot_order(scrapes).where("is_latest")
    return _rows_of_pairs(scrapes, latest)


def active_as_of(scrapes: DataFrame, instant: datetime | str) -> DataFrame:
    """What each website listed at `instant`: its last snapshot received by then."""
    ts = F.lit(instant).cast("timestamp")
    order = snapshot_order(scrapes).where(F.col("received_at") <= ts)
    w = Window.partitionBy("website").orderBy(F.desc("received_at"), F.desc("snapshot_id"))
    last = order.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return _rows_of_pairs(scrapes, last)
