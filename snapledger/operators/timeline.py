"""How postings move through a website's snapshots over time.

Everything is expressed on presence rows (one per snapshot, website and url
or version) joined to the small snapshot-order table, so the per-website
sequence of snapshots is never expanded against every posting. A gap in a
posting's presence is a jump in the snapshot ordinal between consecutive
presence rows, found with `lag`/`lead` windows per posting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.operators.joins import anti_join, sized_broadcast
from snapledger.operators.snapshots import snapshot_order, snapshot_sources
from snapledger.schemas import JOBS_KEY

VERSION_KEY = ["website"] + JOBS_KEY


def _presence(scrapes: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct (snapshot, website, keys...) with the website-level ordinal."""
    order = sized_broadcast(snapshot_order(scrapes).select(
        "snapshot_id", "website", "ordinal", "received_at", "next_received_at", "snapshots"))
    pres = scrapes.select("snapshot_id", *keys).distinct()
    cond = (pres["snapshot_id"] == order["snapshot_id"]) & pres["website"].eqNullSafe(order["website"])
    return pres.join(order, cond).drop(order["snapshot_id"]).drop(order["website"])


def posting_lifetimes(scrapes: DataFrame) -> DataFrame:
    """Per (website, url): first/last listing arrival, listings, misses, days."""
    p = _presence(scrapes, ["website", "url"])
    g = p.groupBy("website", "url").agg(
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.count(F.lit(1)).alias("listed"),
        F.min("ordinal").alias("_first"),
        F.max("ordinal").alias("_last"),
    )
    days = (F.unix_micros("last_seen") - F.unix_micros("first_seen")).cast("double") / F.lit(86_400_000_000.0)
    return g.select("website", "url", "first_seen", "last_seen", "listed",
                    (F.col("_last") - F.col("_first") + 1 - F.col("listed")).cast("bigint").alias("missed"),
                    days.alias("days"))


def posting_survival(scrapes: DataFrame) -> DataFrame:
    """Per website, the share of its postings still listed after so many days (Kaplan-Meier).

    A posting starts with the first snapshot that lists it and ends with the
    website's next one after the last that does. Those still listed count as at
    risk for as long as they were seen. Postings of a website's first snapshot
    are left out, as they may be older.
    """
    at = F.struct("ordinal", "received_at", "next_received_at")
    p = (_presence(scrapes, ["website", "url"]).groupBy("website", "url")
         .agg(F.min(at).alias("_first"), F.max(at).alias("_last")).where(F.col("_first.ordinal") > 1))
    end = F.coalesce("_last.next_received_at", "_last.received_at")
    days = F.floor((F.unix_micros(end) - F.unix_micros("_first.received_at")) / F.lit(86_400_000_000))
    lasted = p.groupBy("website", days.cast("bigint").alias("days")).agg(
        F.count(F.lit(1)).alias("_postings"), F.count("_last.next_received_at").alias("ended"))
    # one row per website and duration from here on
    site = Window.partitionBy("website")
    return (lasted.withColumn("at_risk", F.sum("_postings").over(site.orderBy(F.desc("days")))).where(F.col("ended") > 0)
            .select("website", "days", "at_risk", "ended",
                    F.product(1 - F.col("ended") / F.col("at_risk")).over(site.orderBy("days")).alias("survival")))


def returned_postings(scrapes: DataFrame) -> DataFrame:
    """Each run of snapshots missing a url that ended with the url listed again."""
    p = _presence(scrapes, ["website", "url"])
    w = Window.partitionBy("website", "url").orderBy("ordinal")
    gaps = (p.withColumn("_prev", F.lag("ordinal").over(w))
            .where(F.col("ordinal") - F.col("_prev") > 1)
            .select("website", "url",
                    (F.col("_prev") + 1).alias("_gone_ord"),
                    F.col("snapshot_id").alias("back_snapshot"),
                    (F.col("ordinal") - F.col("_prev") - 1).cast("bigint").alias("missed"),
                    F.col("received_at").alias("back_at")))
    order = sized_broadcast(snapshot_order(scrapes).select(
        F.col("website").alias("_w"), F.col("ordinal").alias("_o"),
        F.col("snapshot_id").alias("gone_snapshot"), F.col("received_at").alias("gone_at")))
    j = gaps.join(order, gaps["website"].eqNullSafe(order["_w"]) & (gaps["_gone_ord"] == order["_o"]))
    return j.select("website", "url", "gone_snapshot", "back_snapshot", "missed", "gone_at", "back_at")


def site_churn(scrapes: DataFrame) -> DataFrame:
    """Per (snapshot, website): versions that appeared and disappeared since
    the website's previous snapshot."""
    p = _presence(scrapes, VERSION_KEY)
    w = Window.partitionBy(*VERSION_KEY).orderBy("ordinal")
    p = p.withColumn("_prev", F.lag("ordinal").over(w)).withColumn("_next", F.lead("ordinal").over(w))
    appeared = (p.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("ordinal") - 1))
                .groupBy("website", "ordinal").agg(F.count(F.lit(1)).alias("appeared")))
    gone = (p.where((F.col("_next").isNull() | (F.col("_next") != F.col("ordinal") + 1))
                    & (F.col("ordinal") < F.col("snapshots")))
            .groupBy("website", (F.col("ordinal") + 1).alias("ordinal"))
            .agg(F.count(F.lit(1)).alias("gone")))
    order = snapshot_order(scrapes).select("snapshot_id", "website", "ordinal", "prev_snapshot_id")
    out = (order.join(appeared, ["website", "ordinal"], "left")
           .join(gone, ["website", "ordinal"], "left"))
    return out.select("snapshot_id", "website", "prev_snapshot_id",
                      F.coalesce("appeared", F.lit(0)).cast("bigint").alias("appeared"),
                      F.coalesce("gone", F.lit(0)).cast("bigint").alias("gone"))


def late_snapshots(scrapes: DataFrame) -> DataFrame:
    """Snapshots scraped earlier than a snapshot of the same website that arrived before them."""
    scraped = (scrapes.groupBy("snapshot_id", "website")
               .agg(F.max("timestamp").alias("scraped"))
               .where(F.col("scraped").isNotNull()))
    order = snapshot_order(scrapes).select("snapshot_id", "website", "ordinal")
    s = scraped.join(order, ["snapshot_id", "website"])
    w = Window.partitionBy("website").orderBy("ordinal").rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("prior_scraped", F.max("scraped").over(w))
    return (s.where(F.col("scraped") < F.col("prior_scraped"))
            .select("snapshot_id", "website", "scraped", "prior_scraped",
                    (F.col("prior_scraped") - F.col("scraped")).alias("lag_ms")))


def snapshot_size_drops(scrapes: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Website snapshots listing fewer than `ratio` times the previous one's urls."""
    src = snapshot_sources(scrapes)
    w = Window.partitionBy("website").orderBy("received_at", "snapshot_id")
    s = src.withColumn("prev_urls", F.lag("distinct_urls").over(w))
    return (s.where(F.col("prev_urls").isNotNull()
                    & (F.col("distinct_urls") < F.lit(ratio) * F.col("prev_urls")))
            .select("snapshot_id", "website", F.col("distinct_urls").alias("urls"), "prev_urls",
                    (F.lit(1.0) - F.col("distinct_urls") / F.col("prev_urls")).alias("drop")))


def posting_versions(scrapes: DataFrame) -> DataFrame:
    """Each distinct content version with its first/last arrival and scrape times."""
    recv = sized_broadcast(scrapes.groupBy("snapshot_id").agg(F.min("received_at").alias("_r")))
    s = scrapes.join(recv, "snapshot_id")
    return s.groupBy(*VERSION_KEY).agg(
        F.min("_r").alias("first_received"),
        F.max("_r").alias("last_received"),
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def site_freshness(scrapes: DataFrame, stale_after_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Per website: last arrival, snapshots, rows, and whether it went stale."""
    per = scrapes.groupBy("website").agg(
        F.max("received_at").alias("last_received"),
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.count(F.lit(1)).alias("rows"),
    )
    # The newest arrival in the whole table is one value; it reaches the
    # driver as a scalar and returns as a literal.
    newest = scrapes.agg(F.unix_micros(F.max("received_at"))).first()[0]
    if newest is None:
        return per.withColumn("stale", F.lit(False))
    stale = (F.lit(newest) - F.unix_micros("last_received")) > F.lit(stale_after_seconds * 1_000_000)
    return per.select("website", "last_received", "snapshots", "rows", stale.alias("stale"))


def approx_distinct_urls_per_site(scrapes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct urls per website, and exact row counts."""
    return scrapes.groupBy("website").agg(
        F.approx_count_distinct("url", rsd).cast("double").alias("distinct_urls"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_lifetime_quantiles(scrapes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of posting lifetimes (days) per website."""
    life = posting_lifetimes(scrapes)
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return (life.groupBy("website")
            .agg(F.count(F.lit(1)).alias("postings"), q.alias("_q"))
            .select("website", "postings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def partial_snapshot_expiries(scrapes: DataFrame, ratio: float = 0.5) -> DataFrame:
    """What a suspected partial scrape would expire, so a guard can hold it back.

    For every website snapshot flagged by `snapshot_size_drops`, the posting
    versions (website plus the stage 1 match key) that the website's previous
    snapshot listed and this one does not. Applied in arrival order, stage 1
    expires exactly the stored active rows of these versions. `listed_copies`
    is how often the previous snapshot listed the version.

    The flagged pairs are few (one row per snapshot and website) and reach the
    scrape rows through a size-checked broadcast; the version comparison is a
    null-safe anti join on the full key, which spreads even a hot website.
    """
    src = snapshot_sources(scrapes)
    w = Window.partitionBy("website").orderBy("received_at", "snapshot_id")
    flagged = (src.withColumn("prev_snapshot_id", F.lag("snapshot_id").over(w))
               .withColumn("prev_urls", F.lag("distinct_urls").over(w))
               .where(F.col("prev_urls").isNotNull()
                      & (F.col("distinct_urls") < F.lit(ratio) * F.col("prev_urls")))
               .select(F.col("snapshot_id").alias("_f_snapshot"), F.col("website").alias("_f_website"),
                       "prev_snapshot_id"))
    flagged = sized_broadcast(flagged)
    before = scrapes.join(flagged, (scrapes["snapshot_id"] == flagged["prev_snapshot_id"])
                          & scrapes["website"].eqNullSafe(flagged["_f_website"]))
    before = before.select(F.col("_f_snapshot").alias("snapshot_id"), "website", "prev_snapshot_id", *JOBS_KEY)
    listed = (scrapes.join(flagged, (scrapes["snapshot_id"] == flagged["_f_snapshot"])
                           & scrapes["website"].eqNullSafe(flagged["_f_website"]), "left_semi")
              .select("snapshot_id", "website", *JOBS_KEY))
    keys = ["snapshot_id", "website", *JOBS_KEY]
    gone = anti_join(before, listed, keys)
    return (gone.groupBy("snapshot_id", "website", "prev_snapshot_id", *JOBS_KEY)
            .agg(F.count(F.lit(1)).alias("listed_copies"))
            .select("snapshot_id", "website", "prev_snapshot_id", "url", "jobTitle", "description",
                    "location", "postalCode", "postedDate", "listed_copies"))
