"""Data-quality audits and profiles of scraped and stored postings.

All of these are grouped aggregates. Distinct counts over several columns
count a struct of them, so that null compares equal to null (Spark's
multi-column `count(DISTINCT a, b)` would skip any tuple holding a null).
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.flags import is_valid_flag
from snapledger.functions.text import strip_unicode
from snapledger.schemas import JOBS_KEY, SCRAPE_COLUMNS


def _distinct_tuples(cols: list[str]):
    return F.count_distinct(F.struct(*cols))


def batch_duplicates(scrapes: DataFrame) -> DataFrame:
    """Rows listed more than once, identically, within one snapshot."""
    return (scrapes.groupBy(*SCRAPE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def invisible_edits(scrapes: DataFrame) -> DataFrame:
    """Versions whose employer or address text changed while the key stayed equal."""
    keys = ["website"] + JOBS_KEY
    out = scrapes.groupBy(*keys).agg(
        _distinct_tuples(["issuer", "street", "regionLocality"]).alias("variants"),
        F.count_distinct("snapshot_id").alias("snapshots"),
    )
    return out.where(F.col("variants") >= 2).select(
        "website", "url", "description", "jobTitle", "location", "postalCode", "postedDate",
        "variants", "snapshots")


def issuer_variants(scrapes: DataFrame) -> DataFrame:
    """Employer names written several ways that differ only in surrounding white space."""
    s = scrapes.where(F.col("issuer").isNotNull()).withColumn("issuer_clean", strip_unicode("issuer"))
    out = s.groupBy("issuer_clean").agg(
        F.count_distinct("issuer").alias("raw_variants"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.where(F.col("raw_variants") >= 2)


def cross_site_reposts(active: DataFrame) -> DataFrame:
    """(jobTitle, issuer, location) groups of active rows on two or more websites."""
    out = active.groupBy("jobTitle", "issuer", "location").agg(
        F.count_distinct("website").alias("websites"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("url").alias("urls"),
    )
    return out.where(F.col("websites") >= 2)


def stale_active_versions(active: DataFrame) -> DataFrame:
    """Urls holding more than one active history row: versions never expired."""
    out = active.groupBy("website", "url").agg(
        F.count(F.lit(1)).alias("active_rows"),
        _distinct_tuples(["description", "jobTitle", "location", "postalCode", "postedDate"]).alias("versions"),
        F.min("scrapeDate").alias("oldest_scrape"),
        F.max("scrapeDate").alias("newest_scrape"),
    )
    return out.where(F.col("active_rows") >= 2)


class InvalidFlags(ValueError):
    """Stored history rows carry expiry flags other than 'True' / 'False'."""


def jobs_flag_audit(jobs: DataFrame, on_invalid: str = "warn") -> DataFrame:
    """History rows whose flag is neither 'True' nor 'False' (null included).

    on_invalid: 'warn' (default) emits a warning, 'fail' raises InvalidFlags,
    'ignore' only returns the rows. Such rows count as not active everywhere.
    """
    bad = jobs.where(~is_valid_flag("isExpired")).select(
        "_id", "website", "url", F.col("isExpired").alias("raw_flag"))
    if on_invalid in ("warn", "fail") and not bad.isEmpty():
        msg = "history rows with an expiry flag other than 'True'/'False' are treated as not active"
        if on_invalid == "fail":
            raise InvalidFlags(msg)
        warnings.warn(msg, stacklevel=2)
    return bad


def top_issuers(published_active: DataFrame, n: int = 20) -> DataFrame:
    """The `n` employers with the most live published rows.

    Ranked by count descending, then name; the top-k is taken with a sort and
    limit (per-partition top-k, then a merge), never a single-partition window.
    """
    emp = strip_unicode("issuer")
    s = published_active.withColumn("_emp", emp).where(F.col("_emp").isNotNull() & (F.col("_emp") != ""))
    counts = s.groupBy("_emp").agg(F.count(F.lit(1)).alias("postings"),
                                   F.count_distinct("website").alias("websites"))
    top = counts.orderBy(F.desc("postings"), F.asc("_emp")).limit(n)
    w = Window.orderBy(F.desc("postings"), F.asc("_emp"))
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"),
                      F.col("_emp").alias("issuer"), "postings", "websites")


def posted_date_profile(scrapes: DataFrame) -> DataFrame:
    """Per website, how posting dates are printed: iso, relative, other or null."""
    d = F.col("postedDate")
    fmt = (F.when(d.isNull(), F.lit("null"))
           .when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit("iso"))
           .when(d.rlike(r"^[0-9]+ days ago\z"), F.lit("relative"))
           .otherwise(F.lit("other")))
    return (scrapes.withColumn("format", fmt)
            .groupBy("website", "format")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("postedDate").alias("distinct_values")))
