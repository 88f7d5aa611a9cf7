"""Deduplication rules of the publication stage.

* keep_latest: exactly one newest row per (jobTitle, issuer, location).
* keep_earliest_ties: per (jobTitle, listingId, issuer) every row at the
  earliest scrape time; copies scraped later are reposts.
* keep_first / collect_group_urls: older rules that depend on storage order,
  which Spark does not have, so they take an explicit order column.

Top-1 and rank-1 filters are written as `row_number()` / `rank()` windows
filtered to 1: Spark plans them with a partial `WindowGroupLimit` before the
shuffle, so even a very hot group sends at most its local winners across the
network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.schemas import EARLIEST_KEY, LATEST_KEY
from snapledger.session import checkpoint_root


def newest_first_order() -> list[Column]:
    """Posting date as text, newest first with nulls last; ties by url, then _id."""
    return [F.col("postedDate").desc_nulls_last(), F.col("url").asc_nulls_last(),
            F.col("_id").asc_nulls_last()]


def rank_newest_postings(active: DataFrame, partitions: int | None = None) -> DataFrame:
    """Global newest-first position of every active row (1, 2, ... with no gaps).

    A single-partition window would funnel the table through one task.
    Instead the rows are range-partitioned and sorted, each partition's size
    is counted (one number per partition reaches the driver), and a row's
    position is its partition's offset plus its index inside the partition.
    """
    spark = active.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = newest_first_order()
    ranked = (active.select("_id", "url", "postedDate")
              .repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    # Range bounds are sampled anew each time a plan runs, so the sorted rows are stored before they are counted.
    checkpoint_root(spark)
    ranked = ranked.withColumn("_pid", F.shiftright(F.col("_mid"), 33)).checkpoint()
    sizes = {r["_pid"]: r["n"] for r in ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, acc = {}, 0
    for pid in sorted(sizes):
        offsets[pid] = acc
        acc += sizes[pid]
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) \
        if offsets else F.create_map(F.lit(0), F.lit(0))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    pos = offset_map[F.col("_pid")] + local + F.lit(1)
    return ranked.select(pos.cast("bigint").alias("position"), "_id", "url", "postedDate")


def keep_latest(active: DataFrame, keys: list[str] = LATEST_KEY) -> DataFrame:
    """One newest row per group: greatest postedDate text (nulls last), then
    least url, then least _id. Groups compare exact text; null is a value."""
    w = Window.partitionBy(*keys).orderBy(*newest_first_order())
    return active.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_earliest_ties(rows: DataFrame, keys: list[str] = EARLIEST_KEY) -> DataFrame:
    """Rows at the least non-null timestamp of their group, ties all kept.

    Rows with a null key column are dropped. A null timestamp loses unless the
    whole group is null, in which case every row of the group is kept.
    """
    nn = rows.dropna(subset=keys)
    w = Window.partitionBy(*keys).orderBy(F.col("timestamp").asc_nulls_last())
    return nn.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")


def group_min_timestamp(rows: DataFrame, keys: list[str] = EARLIEST_KEY) -> DataFrame:
    """Per group: least non-null timestamp, row count and rows tied at it.

    Counted in two aggregation passes ((group, timestamp) first, then group),
    both with map-side partial aggregation, so a hot group is pre-reduced.
    """
    nn = rows.dropna(subset=keys)
    per_ts = nn.groupBy(*keys, "timestamp").agg(F.count(F.lit(1)).alias("_n"))
    return per_ts.groupBy(*keys).agg(
        F.min("timestamp").alias("min_timestamp"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.min_by("_n", "timestamp"), F.lit(0)).cast("bigint").alias("tied"),
    )


def dropped_copies(rows: DataFrame, keys: list[str] = EARLIEST_KEY) -> DataFrame:
    """Rows that keep_earliest_ties removes, with the reason.

    'null_key' when jobTitle or issuer is null; 'null_timestamp' when the row's
    timestamp is null but its group has a non-null one; 'later_copy' when its
    timestamp is above the group's least one.
    """
    null_key = F.greatest(*[F.col(k).isNull() for k in keys])
    nk = rows.where(null_key).withColumn("reason", F.lit("null_key"))
    nn = rows.where(~null_key)
    mins = nn.groupBy(*keys).agg(F.min("timestamp").alias("_min_ts"))
    j = nn.join(mins, keys)
    reason = (F.when(F.col("_min_ts").isNotNull() & F.col("timestamp").isNull(), F.lit("null_timestamp"))
              .when(F.col("timestamp") > F.col("_min_ts"), F.lit("later_copy")))
    late = j.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_min_ts")
    return nk.unionByName(late)


def keep_first(rows: DataFrame, order_col: str, keys: list[str] = LATEST_KEY) -> DataFrame:
    """First row per group by an explicit storage-order column."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def collect_group_urls(rows: DataFrame, order_col: str, keys: list[str] = LATEST_KEY) -> DataFrame:
    """Gather each group's urls and keep the row of the first gathered url.

    Instead of materialising the url list of a group in one task, the group's
    first url (by storage order) and its url count come from partial
    aggregates; the kept row is then the first stored row carrying that url.
    Adds `first_url` and `group_urls` (number of rows gathered).
    """
    agg = rows.groupBy(*keys).agg(
        F.min_by("url", order_col).alias("first_url"),
        F.count(F.lit(1)).alias("group_urls"),
    )
    ak = [F.col(k).alias("_g_" + k) for k in keys]
    a = agg.select(*ak, "first_url", "group_urls")
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(a["_g_" + k])
        cond = c if cond is None else cond & c
    cond = cond & rows["url"].eqNullSafe(a["first_url"])
    j = rows.join(a, cond).drop(*["_g_" + k for k in keys])
    return keep_first(j, order_col, keys)
