"""Table-level jobs of the two reconciliation stages.

Each function takes a SparkSession and the folder holding the tables
(`scrapes`, `jobs`, `postedjobs`, `listing_matches`) and returns a
DataFrame. The current batch is the latest snapshot of every website. Jobs
that change a table write the next version into a versioned store under the
session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.functions.ids import with_scan_locator, with_storage_order
from snapledger.functions.summary import run_summary_string
from snapledger.operators import dedup, diff, enrich, missing_issuers, snapshots
from snapledger.operators.joins import anti_join, semi_join
from snapledger.operators.similar_names import SimilarNameMatcher, similar_answers
from snapledger.plans import stage2
from snapledger.plans.context import DEFAULT_RUN_DATE, job_store
from snapledger.plans.runner import write_stage1, write_stage2
from snapledger.plans.stage1 import FEED_COLUMNS, jobs_changes, split_scope, stamp_new_rows
from snapledger.plans.stage2 import POSTED_FEED_COLUMNS, published_feed, with_posted_columns
from snapledger.schemas import (JOBS_COLUMNS, JOBS_KEY, JOBS_SCHEMA, POSTED_COLUMNS, POSTED_KEY,
                                POSTED_SCHEMA, SCRAPE_COLUMNS)
from snapledger.sources import tables

STAGE1_RUN = "sync"
STAGE2_RUN = "publish"


def current_batch(spark: SparkSession, tables_dir: str, locator: bool = False) -> DataFrame:
    """Latest snapshot of every website; optionally tagged with scan locators."""
    s = tables.scrapes(spark, tables_dir)
    if locator:
        s = with_scan_locator(s, F.col("snapshot_id"))
    return snapshots.latest_snapshots(s)


def matcher_for(spark: SparkSession, tables_dir: str) -> enrich.TableMatcher:
    return enrich.TableMatcher(tables.listing_matches(spark, tables_dir))


# ---- scans -----------------------------------------------------------------

def active_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows flagged active (exactly 'False'), flag as boolean."""
    return diff.active_rows(tables.jobs(spark, tables_dir)).select(*JOBS_COLUMNS)


def active_postedjobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows flagged active, flag as boolean."""
    return diff.active_rows(tables.postedjobs(spark, tables_dir)).select(*POSTED_COLUMNS)


def latest_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of each website's most recently received snapshot."""
    return current_batch(spark, tables_dir).select(*SCRAPE_COLUMNS)


# ---- stage 1 pieces --------------------------------------------------------

def scope_to_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active history rows of the batch websites: the only rows stage 1 may expire."""
    batch = tables.scrapes(spark, tables_dir).select("website")
    return diff.scope_to_sources(tables.jobs(spark, tables_dir), batch).select(*JOBS_COLUMNS)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag comparison of the batch with scoped history rows: new / vanished / both."""
    batch = current_batch(spark, tables_dir)
    scoped = scope_to_sources(spark, tables_dir)
    return diff.snapshot_diff(batch, scoped)


def new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch rows not yet stored as an active version (every copy)."""
    batch = current_batch(spark, tables_dir)
    return diff.new_rows(batch, scope_to_sources(spark, tables_dir)).select(*SCRAPE_COLUMNS)


def vanished_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped history rows the batch no longer lists."""
    batch = current_batch(spark, tables_dir)
    return diff.vanished_rows(scope_to_sources(spark, tables_dir), batch).select("_id", "url", "website")


def stamp_new_rows_job(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """New batch rows with id, storage date and active flag, ready to insert."""
    batch = current_batch(spark, tables_dir, locator=True)
    scoped = scope_to_sources(spark, tables_dir)
    return stamp_new_rows(diff.new_rows(batch, scoped), f"{STAGE1_RUN}{run_date}", run_date) \
        .select(*JOBS_COLUMNS)


# ---- stage 1 ---------------------------------------------------------------

def sync_jobs(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE,
              expire: str = "row") -> DataFrame:
    """Stage 1 over the latest snapshots; writes the next history version.

    A rerun with the same inputs finds the committed version and returns it.
    Counts are in the run's metadata (`inserted`, `modified`).
    """
    store = job_store(spark, f"sync_jobs_{expire}", tables_dir, run_date)
    run_id = f"{STAGE1_RUN}{run_date}"
    if not store.is_committed(run_id):
        batch = current_batch(spark, tables_dir, locator=True)
        jobs = tables.jobs(spark, tables_dir)
        order_col = None
        if expire == "first_match":
            jobs = with_storage_order(jobs, "_scan_order")
            order_col = "_scan_order"
        w = store.begin(run_id)
        c = write_stage1(w, batch, jobs, run_id, run_date, expire, order_col)
        w.commit(inserted=c.inserted, modified=c.modified)
    return store.read(run_id, "jobs", JOBS_SCHEMA)


def sync_jobs_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 1 in the original expiry mode: each vanished url flags the first
    stored row with that url (storage order), active or not."""
    return sync_jobs(spark, tables_dir, expire="first_match")


def jobs_change_feed(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Stage 1 changes as a merge feed: 'insert' rows and 'expire' rows.

    The feed is written once per run and merged into the history (inserts
    added, flags set by id) in the same committed run; a rerun reuses it.
    """
    sync_jobs(spark, tables_dir, run_date)
    store = job_store(spark, "sync_jobs_row", tables_dir, run_date)
    feed = store.read(f"{STAGE1_RUN}{run_date}", "jobs_feed")
    return feed.select(*FEED_COLUMNS)


# ---- stage 2 pieces --------------------------------------------------------

def keep_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One newest active history row per (jobTitle, issuer, location)."""
    return dedup.keep_latest(diff.active_rows(tables.jobs(spark, tables_dir))).select(*JOBS_COLUMNS)


def _jobs_in_storage_order(spark, tables_dir):
    """History rows with `_scan_order`, on which the older deduplication rules depend."""
    return with_storage_order(tables.jobs(spark, tables_dir), "_scan_order")


def keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older rule: the first stored active row per (jobTitle, issuer, location).

    `job_inserts` tells which row was stored first; rows without an entry come last, by _id.
    """
    seq = tables.job_inserts(spark, tables_dir).groupBy("_id").agg(F.min("insert_seq").alias("_seq"))
    rows = diff.active_rows(tables.jobs(spark, tables_dir)).join(seq, "_id", "left")
    rows = rows.withColumn("_stored", F.struct(F.col("_seq").isNull(), "_seq", "_id"))
    return dedup.keep_first(rows, "_stored").select(*JOBS_COLUMNS)


def collect_group_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older rule: gather each group's urls, keep the row of the first gathered url.

    Adds `group_urls`, the number of rows gathered for the group.
    """
    rows = diff.active_rows(_jobs_in_storage_order(spark, tables_dir))
    return dedup.collect_group_urls(rows, "_scan_order").select(*JOBS_COLUMNS, "group_urls")


def rank_newest_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active history rows in stage 2's newest-first order, with positions."""
    return dedup.rank_newest_postings(diff.active_rows(tables.jobs(spark, tables_dir)))


def _published_active(spark, tables_dir):
    return diff.active_rows(with_posted_columns(tables.postedjobs(spark, tables_dir)))


def _candidates(spark, tables_dir):
    """keep_latest rows, and whether there are any (with none, nothing vanishes)."""
    active = diff.active_rows(tables.jobs(spark, tables_dir))
    return dedup.keep_latest(active).select(*JOBS_COLUMNS), not active.isEmpty()


def diff_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest active jobs against live published rows: 'new' and 'vanished'.

    With no candidates the result is empty rather than 'everything vanished'.
    """
    cand, has = _candidates(spark, tables_dir)
    out = diff.diff_published(cand, _published_active(spark, tables_dir))
    return out if has else out.limit(0)


def diff_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older diff on url alone (same empty-candidates rule)."""
    cand, has = _candidates(spark, tables_dir)
    out = diff.diff_by_url(cand, _published_active(spark, tables_dir))
    return out if has else out.limit(0)


def _vanished_published(spark, tables_dir):
    cand, has = _candidates(spark, tables_dir)
    out = anti_join(_published_active(spark, tables_dir), cand, POSTED_KEY)
    return out if has else out.limit(0)


def expire_published_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published row with its flag after expiry by vanished urls."""
    from snapledger.plans.stage2 import apply_posted_feed
    urls = _vanished_published(spark, tables_dir).select("url")
    posted = tables.postedjobs(spark, tables_dir)
    empty = with_posted_columns(posted).limit(0)
    return apply_posted_feed(posted, urls, empty).select("_id", "url", "location", "isExpired")


def collateral_expiries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live published rows expired only because they share a url with a vanished row."""
    live = _published_active(spark, tables_dir)
    vanished = _vanished_published(spark, tables_dir)
    still_matching = semi_join(live, keep_latest(spark, tables_dir), POSTED_KEY)
    return semi_join(still_matching, vanished, ["url"]).select("_id", "url", "location")


def match_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned matcher requests of all active history rows."""
    return enrich.match_requests(diff.active_rows(tables.jobs(spark, tables_dir)))


def parse_match_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded matcher answers parsed into listing id text and evidence."""
    return enrich.parse_match_responses(tables.listing_matches(spark, tables_dir))


def enrich_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing id and evidence for every active history row."""
    rows = diff.active_rows(tables.jobs(spark, tables_dir))
    return enrich.enrich_postings(rows, matcher_for(spark, tables_dir)) \
        .select("_id", "listingId", "matchingResults")


def unmatched_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests of active history rows that the matcher never answered."""
    rows = diff.active_rows(tables.jobs(spark, tables_dir))
    return enrich.unmatched_requests(rows, tables.listing_matches(spark, tables_dir))


def keep_earliest_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live published rows reduced to the earliest copies per (title, listing, issuer)."""
    return dedup.keep_earliest_ties(_published_active(spark, tables_dir)).select(*POSTED_COLUMNS)


def group_min_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest scrape time, size and ties per (title, listing, issuer) of live published rows."""
    return dedup.group_min_timestamp(_published_active(spark, tables_dir))


def _new_enriched(spark, tables_dir):
    candidates = keep_latest(spark, tables_dir)
    published = _published_active(spark, tables_dir)
    new = anti_join(candidates, published, POSTED_KEY)
    return enrich.enrich_postings(new, matcher_for(spark, tables_dir))


def dropped_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 2 candidates the earliest-copy rule holds back, with the reason."""
    if diff.active_rows(tables.jobs(spark, tables_dir)).isEmpty():
        return _new_enriched(spark, tables_dir).limit(0).select(
            "_id", "url", "jobTitle", "issuer", "listingId", "timestamp", F.lit("").alias("reason"))
    return dedup.dropped_copies(_new_enriched(spark, tables_dir)).select(
        "_id", "url", "jobTitle", "issuer", "listingId", "timestamp", "reason")


# ---- stage 2 and both stages ----------------------------------------------

def publish_jobs(spark: SparkSession, tables_dir: str, run_id: str = f"{STAGE2_RUN}{DEFAULT_RUN_DATE}") -> DataFrame:
    """Stage 2 on the stored tables; writes the next published version."""
    store = job_store(spark, "publish_jobs", tables_dir, run_id)
    if not store.is_committed(run_id):
        w = store.begin(run_id)
        c = write_stage2(w, tables.jobs(spark, tables_dir), tables.postedjobs(spark, tables_dir),
                         matcher_for(spark, tables_dir), run_id)
        w.commit(inserted=c.inserted, modified=c.modified)
    return store.read(run_id, "postedjobs", POSTED_SCHEMA)


def match_unanswered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers for requests the matcher never answered, by similar names at the same postal code."""
    requests = unmatched_requests(spark, tables_dir).where(F.col("name") != "").drop("rows")
    return similar_answers(requests, parse_match_responses(spark, tables_dir))


def publish_with_matcher(spark: SparkSession, tables_dir: str, matcher=None,
                         run_id: str = f"{STAGE2_RUN}{DEFAULT_RUN_DATE}") -> DataFrame:
    """Stage 2, in which requests without a recorded answer are put to `matcher`.

    `matcher` has a method `resolve` as those of `snapledger.operators.enrich`;
    by default similar names at the same postal code answer. The new answers
    are stored with the run. If the matcher fails, nothing is committed and
    the published table stays as it was.
    """
    store = job_store(spark, "publish_with_matcher", tables_dir, run_id)
    if not store.is_committed(run_id):
        w = store.begin(run_id)

        def stored(answers: DataFrame) -> DataFrame:
            w.write(answers, "new_answers")
            return w.read("new_answers")

        live = matcher or SimilarNameMatcher(parse_match_responses(spark, tables_dir))
        c = write_stage2(w, tables.jobs(spark, tables_dir), tables.postedjobs(spark, tables_dir),
                         enrich.RecordingMatcher(matcher_for(spark, tables_dir), live, stored), run_id)
        w.commit(inserted=c.inserted, modified=c.modified)
    return store.read(run_id, "postedjobs", POSTED_SCHEMA)


def publication_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each active history row is published, superseded, held back or due next."""
    return stage2.publication_trace(tables.jobs(spark, tables_dir), tables.postedjobs(spark, tables_dir),
                                    matcher_for(spark, tables_dir))


def rematch_published(spark: SparkSession, tables_dir: str,
                      run_id: str = f"rematch{DEFAULT_RUN_DATE}") -> DataFrame:
    """Listing ids of live published rows, refreshed from the matcher's present answers.

    Writes the next published version; the run's metadata says how many rows `changed`.
    """
    store = job_store(spark, "rematch_published", tables_dir, run_id)
    if not store.is_committed(run_id):
        w = store.begin(run_id)
        rows = with_posted_columns(tables.postedjobs(spark, tables_dir)).select(*POSTED_COLUMNS)
        w.write(enrich.rematch_postings(rows, matcher_for(spark, tables_dir)), "postedjobs")
        w.commit(changed=w.read("postedjobs").where("changed").count())
    return store.read(run_id, "postedjobs").select("_id", "isExpired", "listingId", "matchingResults", "changed")


def published_change_feed(spark: SparkSession, tables_dir: str,
                          run_id: str = f"{STAGE2_RUN}{DEFAULT_RUN_DATE}") -> DataFrame:
    """Stage 2 changes as a merge feed: 'insert' rows and 'expire_url' urls."""
    publish_jobs(spark, tables_dir, run_id)
    store = job_store(spark, "publish_jobs", tables_dir, run_id)
    names = store.metadata(run_id)["tables"]
    if "postedjobs_changes" not in names:
        return published_feed_empty(spark)
    from snapledger.plans.runner import read_posted_changes
    from snapledger.plans.stage2 import PublishChanges
    inserts, urls = read_posted_changes(store.read(run_id, "postedjobs_changes"))
    return published_feed(PublishChanges(inserts, urls, None, None, True)).select(*POSTED_FEED_COLUMNS)


def published_feed_empty(spark: SparkSession) -> DataFrame:
    from snapledger.plans.stage2 import PublishChanges
    e = spark.createDataFrame([], POSTED_SCHEMA)
    ch = PublishChanges(e, e.select("url", F.lit(0).cast("bigint").alias("vanished")), None, None, True)
    return published_feed(ch).select(*POSTED_FEED_COLUMNS)


def rebuild_postedjobs(spark: SparkSession, tables_dir: str,
                       run_id: str = f"rebuild{DEFAULT_RUN_DATE}") -> DataFrame:
    """Publish the active history into an empty published table."""
    store = job_store(spark, "rebuild_postedjobs", tables_dir, run_id)
    if not store.is_committed(run_id):
        w = store.begin(run_id)
        empty = spark.createDataFrame([], POSTED_SCHEMA)
        c = write_stage2(w, tables.jobs(spark, tables_dir), empty, matcher_for(spark, tables_dir), run_id)
        w.commit(inserted=c.inserted, modified=c.modified)
    return store.read(run_id, "postedjobs", POSTED_SCHEMA)


def run_upsert(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Both stages for the latest snapshots, committed together; one summary row."""
    store = job_store(spark, "run_upsert", tables_dir, run_date)
    run_id = f"upsert{run_date}"
    if not store.is_committed(run_id):
        w = store.begin(run_id)
        c1 = write_stage1(w, current_batch(spark, tables_dir, locator=True),
                          tables.jobs(spark, tables_dir), f"{STAGE1_RUN}{run_date}", run_date)
        c2 = write_stage2(w, w.read("jobs", JOBS_SCHEMA), tables.postedjobs(spark, tables_dir),
                          matcher_for(spark, tables_dir), f"{STAGE2_RUN}{run_date}")
        w.commit(jobs_inserted=c1.inserted, jobs_modified=c1.modified,
                 posted_inserted=c2.inserted, posted_modified=c2.modified)
    m = store.metadata(run_id)
    return summary_frame(spark, [(m["jobs_inserted"], m["jobs_modified"],
                                  m["posted_inserted"], m["posted_modified"])])


def summary_frame(spark: SparkSession, counts: list[tuple]) -> DataFrame:
    rows = [(int(a), int(b), int(c), int(d), run_summary_string(a, b, c, d)) for a, b, c, d in counts]
    return spark.createDataFrame(
        rows, "jobs_inserted bigint, jobs_modified bigint, posted_inserted bigint, "
              "posted_modified bigint, result string")


def recover_issuers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employers named in the descriptions of active postings that came without one, and their listing ids."""
    history = tables.jobs(spark, tables_dir)
    rows = missing_issuers.recover_issuers(diff.active_rows(history), history)
    return enrich.enrich_postings(rows, matcher_for(spark, tables_dir)).select(
        "_id", "issuer", "names", F.when(F.col("issuer").isNull(), "None").otherwise(F.col("listingId")).alias("listingId"))
