"""Table-level reports over the scraped snapshots (`scrapes`).

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators import audits, employers, periods, snapshots, timeline
from snapledger.schemas import SCRAPE_COLUMNS
from snapledger.sources import tables

# The past instant `active_as_of` reports on when the caller names none.
DEFAULT_AS_OF = "2026-04-01T00:00:00Z"


def snapshot_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which websites each snapshot covers, with rows and distinct urls."""
    return snapshots.snapshot_sources(tables.scrapes(spark, tables_dir))


def active_as_of(spark: SparkSession, tables_dir: str, instant: str = DEFAULT_AS_OF) -> DataFrame:
    """What every website listed at `instant` (its last snapshot received by then)."""
    return snapshots.active_as_of(tables.scrapes(spark, tables_dir), instant).select(*SCRAPE_COLUMNS)


def batch_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows listed more than once, identically, within one snapshot."""
    return audits.batch_duplicates(tables.scrapes(spark, tables_dir))


def invisible_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer/address edits the version key cannot see."""
    return audits.invisible_edits(tables.scrapes(spark, tables_dir))


def issuer_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer names differing only in surrounding white space."""
    return audits.issuer_variants(tables.scrapes(spark, tables_dir))


def posted_date_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each website prints posting dates."""
    return audits.posted_date_profile(tables.scrapes(spark, tables_dir))


def posting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct content version with first/last arrival and scrape times."""
    return timeline.posting_versions(tables.scrapes(spark, tables_dir))


def posting_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each url stayed listed and how often its website's snapshots missed it."""
    return timeline.posting_lifetimes(tables.scrapes(spark, tables_dir))


def returned_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absences of a url that ended with the url listed again."""
    return timeline.returned_postings(tables.scrapes(spark, tables_dir))


def site_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions appearing and disappearing between a website's consecutive snapshots."""
    return timeline.site_churn(tables.scrapes(spark, tables_dir))


def late_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots that arrived after a later-scraped snapshot of the same website."""
    return timeline.late_snapshots(tables.scrapes(spark, tables_dir))


def snapshot_size_drops(spark: SparkSession, tables_dir: str, ratio: float = 0.5) -> DataFrame:
    """Partial-scrape guard: snapshots listing under `ratio` of the previous one's urls."""
    return timeline.snapshot_size_drops(tables.scrapes(spark, tables_dir), ratio)


def site_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last arrival per website and whether it is more than a week behind."""
    return timeline.site_freshness(tables.scrapes(spark, tables_dir))


def approx_distinct_urls_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct urls per website (HyperLogLog++), exact row counts."""
    return timeline.approx_distinct_urls_per_site(tables.scrapes(spark, tables_dir))


def approx_lifetime_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and p90 of posting lifetimes per website."""
    return timeline.approx_lifetime_quantiles(tables.scrapes(spark, tables_dir))


def partial_snapshot_expiries(spark: SparkSession, tables_dir: str, ratio: float = 0.5) -> DataFrame:
    """Versions a suspected partial snapshot would expire (see `snapshot_size_drops`)."""
    return timeline.partial_snapshot_expiries(tables.scrapes(spark, tables_dir), ratio)


def dated_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posting version with the periods in which its website listed it."""
    return periods.dated_history(tables.scrapes(spark, tables_dir))


def daily_open_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urls open on every website on every day."""
    return periods.daily_open_postings(tables.scrapes(spark, tables_dir))


def posting_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of every website's postings still listed after so many days."""
    return timeline.posting_survival(tables.scrapes(spark, tables_dir))


def employer_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions open, opened and closed per employer and month."""
    return employers.employer_openings(tables.scrapes(spark, tables_dir), tables.listing_matches(spark, tables_dir))
