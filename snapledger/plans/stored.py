"""Table-level audits of the stored history and published tables.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.functions.printed_dates import printed_date
from snapledger.operators import audits, diff, employers, enrich, listings
from snapledger.plans.stage2 import with_posted_columns
from snapledger.sources import tables
from snapledger.sources.documents import write_json_lines


def cross_site_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active postings listed for the same title, issuer and location on several websites."""
    return audits.cross_site_reposts(diff.active_rows(tables.jobs(spark, tables_dir)))


def stale_active_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urls with more than one active history row."""
    return audits.stale_active_versions(diff.active_rows(tables.jobs(spark, tables_dir)))


def jobs_flag_audit(spark: SparkSession, tables_dir: str, on_invalid: str = "warn") -> DataFrame:
    """History rows whose expiry flag is neither 'True' nor 'False'."""
    return audits.jobs_flag_audit(tables.jobs(spark, tables_dir), on_invalid)


def listing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of live published postings per website with a real listing match."""
    pub = diff.active_rows(with_posted_columns(tables.postedjobs(spark, tables_dir)))
    return enrich.listing_coverage(pub)


def top_issuers(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The employers with the most live published postings."""
    pub = diff.active_rows(with_posted_columns(tables.postedjobs(spark, tables_dir)))
    return audits.top_issuers(pub, n)


def export_jobs_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every history row as one JSON document (nulls kept), written as JSON lines.

    Returns (_id, document) read back from the written text files.
    """
    from snapledger.plans.context import input_version, state_root
    out = out_dir or f"{state_root(spark, 'export_jobs_documents', tables_dir, input_version(spark, tables_dir))}/documents"
    return write_json_lines(tables.jobs(spark, tables_dir), out)


def near_duplicate_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active postings whose descriptions are near copies of another posting's."""
    from snapledger.operators.near_duplicates import near_duplicate_descriptions as near
    return near(diff.active_rows(tables.jobs(spark, tables_dir)))


def issuer_listing_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employers of active postings that resolve to more than one listing id."""
    from snapledger.plans.reconcile import matcher_for
    rows = diff.active_rows(tables.jobs(spark, tables_dir))
    return enrich.issuer_listing_conflicts(enrich.enrich_postings(rows, matcher_for(spark, tables_dir)))


def repost_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active postings linked into repost groups by key or near-copy descriptions."""
    from snapledger.operators.reposts import repost_groups as groups
    from snapledger.session import checkpoint_root
    checkpoint_root(spark)
    return groups(diff.active_rows(tables.jobs(spark, tables_dir)))


def posted_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar date that each history row's `postedDate` prints."""
    day = printed_date(F.col("postedDate"), F.col("timestamp"), F.col("scrapeDate"))
    return tables.jobs(spark, tables_dir).select("_id", "postedDate", day.alias("posted_on"))


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matched listing with its live posting counts and its ten newest postings."""
    return listings.listing_pages(diff.active_rows(tables.postedjobs(spark, tables_dir)))


def employer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employer names that share listing ids, united, with their active postings."""
    from snapledger.session import checkpoint_root
    checkpoint_root(spark)
    return employers.employer_groups(diff.active_rows(tables.jobs(spark, tables_dir)), tables.listing_matches(spark, tables_dir))
