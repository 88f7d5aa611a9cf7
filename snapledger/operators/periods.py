"""From snapshots to time: since when and until when something was listed.

A snapshot shows a website at one moment. Between two snapshots the website
counts as unchanged, so a snapshot holds until the website's next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.timestamps import utc_date
from snapledger.operators.joins import sized_broadcast
from snapledger.operators.snapshots import snapshot_order, snapshot_sources
from snapledger.operators.timeline import VERSION_KEY


def dated_history(scrapes: DataFrame) -> DataFrame:
    """Each posting version with the periods in which its website listed it.

    A period is an unbroken run of the website's snapshots. It ends when the
    next snapshot arrives that doesn't list the version; the last one is open.

    The posting texts are shuffled once: every version gathers the snapshots
    that list it, at most as many as its website has, and the runs are read
    off that list.
    """
    order = sized_broadcast(snapshot_order(scrapes).select(
        F.col("snapshot_id").alias("_s"), F.col("website").alias("_w"),
        F.struct("ordinal", "snapshot_id", "received_at", "next_received_at").alias("_at")))
    listed = scrapes.join(order, (F.col("snapshot_id") == F.col("_s")) & F.col("website").eqNullSafe(F.col("_w")))
    versions = listed.groupBy(*VERSION_KEY).agg(F.array_sort(F.collect_set("_at")).alias("_runs"))

    def apart(a, b):
        return F.coalesce(b["ordinal"] - a["ordinal"] > 1, F.lit(True))

    first = F.filter("_runs", lambda x, i: apart(F.get("_runs", i - 1), x))
    last = F.filter("_runs", lambda x, i: apart(x, F.get("_runs", i + 1)))
    periods = versions.select(*VERSION_KEY, F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("p"))
    return periods.select(
        "website", "url", "description", "jobTitle", "location", "postalCode", "postedDate",
        F.col("p.first.snapshot_id").alias("from_snapshot"), F.col("p.first.received_at").alias("valid_from"),
        F.col("p.last.next_received_at").alias("valid_to"),
        (F.col("p.last.ordinal") - F.col("p.first.ordinal") + 1).cast("long").alias("snapshots"))


def daily_open_postings(scrapes: DataFrame) -> DataFrame:
    """Urls open on every website on every day, from its first snapshot to the last of all.

    A day shows the website's last snapshot received before the day ends, so a
    day without one repeats the day before. Days are UTC. Only the table of
    snapshots and websites is spread over the calendar, not the postings.
    """
    seen = snapshot_sources(scrapes).withColumn("_day", utc_date("received_at").cast("date"))
    last_day = seen.agg(F.max("_day")).first()[0]
    latest = Window.partitionBy("website", "_day").orderBy(F.desc("received_at"), F.desc("snapshot_id"))
    next_day = F.lead("_day").over(Window.partitionBy("website").orderBy("_day"))
    shown = (seen.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
             .withColumn("_until", F.coalesce(F.date_sub(next_day, 1), F.lit(last_day))))
    return (shown.withColumn("day", F.explode(F.sequence("_day", "_until")))
            .select("website", "day", "snapshot_id", F.col("distinct_urls").alias("open_urls"),
                    F.datediff("day", "_day").cast("long").alias("age_days")))
