"""Stage 2: publish active history rows into `postedjobs`.

1. Candidates: the newest active history row per (jobTitle, issuer, location).
2. Diff candidates against live published rows on (url, jobTitle,
   description, postedDate, issuer, location), null equal to null.
3. Every published row sharing a url with a vanished published row is
   flagged expired, even when its own key still matches.
4. New candidates are enriched with a listing match, reduced to the earliest
   copies per (jobTitle, listingId, issuer), and inserted with fresh ids.

With no active history rows the published table is left unchanged (a diff
against nothing would expire everything); with nothing published every
candidate is new.

Like stage 1 the outcome is a change feed ('insert' rows and 'expire_url'
urls) that a MERGE-capable table takes directly, plus `apply_posted_feed`
for plain Parquet. Rows already expired are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.ids import derived_id
from snapledger.operators.dedup import dropped_copies, keep_earliest_ties, keep_latest
from snapledger.operators.diff import active_rows, with_bool_flag
from snapledger.operators.enrich import check_match_inputs, enrich_postings
from snapledger.operators.joins import anti_join, distinct_keys, mark_matches, null_safe_on, sized_broadcast
from snapledger.schemas import LATEST_KEY, MATCHING_RESULTS_TYPE, POSTED_COLUMNS, POSTED_KEY
from snapledger.session import checkpoint_root

POSTED_FEED_COLUMNS = ["op", "_id", "url", "jobTitle", "issuer", "location",
                       "listingId", "matchingResults"]


def with_posted_columns(df: DataFrame) -> DataFrame:
    """Published rows with boolean flags; enrichment columns added when absent."""
    df = with_bool_flag(df)
    if "listingId" not in df.columns:
        df = df.withColumn("listingId", F.lit(None).cast("string"))
    if "matchingResults" not in df.columns:
        df = df.withColumn("matchingResults", F.lit(None).cast(MATCHING_RESULTS_TYPE))
    return df


@dataclass
class PublishChanges:
    inserts: DataFrame        # full published rows to insert (POSTED_COLUMNS)
    expire_urls: DataFrame    # url, vanished (rows of the diff with that url)
    candidates: DataFrame     # keep_latest rows
    new: DataFrame            # candidates matching no published row (before enrichment)
    has_active: bool


def publish_changes(jobs: DataFrame, postedjobs: DataFrame, matcher, run_id: str,
                    has_active: bool | None = None) -> PublishChanges:
    """Compute what stage 2 inserts and which urls it expires.

    `has_active`, when the caller already knows whether `jobs` holds active
    rows, saves the check.
    """
    check_match_inputs(jobs)
    active = active_rows(jobs)
    if has_active is None:
        has_active = not active.isEmpty()
    candidates = keep_latest(active)
    published = active_rows(with_posted_columns(postedjobs))
    if not has_active:
        return PublishChanges(
            with_posted_columns(postedjobs).limit(0).select(*POSTED_COLUMNS),
            published.limit(0).select("url", F.lit(0).cast("bigint").alias("vanished")),
            candidates, candidates.limit(0), False)
    new = anti_join(candidates, published, POSTED_KEY)
    vanished = anti_join(published, candidates, POSTED_KEY)
    expire_urls = vanished.groupBy("url").agg(F.count(F.lit(1)).alias("vanished"))
    enriched = enrich_postings(new, matcher)
    kept = keep_earliest_ties(enriched)
    inserts = kept.select(
        derived_id(run_id, F.col("_id")).alias("_id"),
        *[c for c in POSTED_COLUMNS if c not in ("_id", "isExpired", "listingId", "matchingResults")],
        F.lit(False).alias("isExpired"), "listingId", "matchingResults",
    ).select(*POSTED_COLUMNS)
    return PublishChanges(inserts, expire_urls, candidates, new, True)


def published_feed(ch: PublishChanges) -> DataFrame:
    """The change feed: one 'insert' row per inserted row, one 'expire_url' row per url."""
    ins = ch.inserts.select(F.lit("insert").alias("op"), "_id", "url", "jobTitle", "issuer",
                            "location", "listingId", "matchingResults")
    exp = ch.expire_urls.select(
        F.lit("expire_url").alias("op"), F.lit(None).cast("string").alias("_id"), "url",
        *[F.lit(None).cast("string").alias(c) for c in ("jobTitle", "issuer", "location", "listingId")],
        F.lit(None).cast(MATCHING_RESULTS_TYPE).alias("matchingResults"))
    return ins.unionByName(exp)


def apply_posted_feed(postedjobs: DataFrame, expire_urls: DataFrame, inserts: DataFrame,
                      url_rows: int | None = None) -> DataFrame:
    """Flag every published row whose url is listed, then add the inserts.

    Rows already flagged expired cannot change and skip the join. The url list
    is broadcast after a size check, otherwise joined with a shuffle.
    """
    pj = with_posted_columns(postedjobs).select(*POSTED_COLUMNS)
    done = pj.where(F.coalesce(F.col("isExpired"), F.lit(False)))
    live = pj.where(~F.coalesce(F.col("isExpired"), F.lit(False)))
    urls, names = distinct_keys(expire_urls, ["url"], "_x_")
    urls = sized_broadcast(urls, known_rows=url_rows).withColumn("_x", F.lit(True))
    flagged = (live.join(urls, null_safe_on(live, urls, ["url"], names), "left")
               .withColumn("isExpired", F.when(F.col("_x"), F.lit(True)).otherwise(F.col("isExpired")))
               .select(*POSTED_COLUMNS))
    return done.unionByName(flagged).unionByName(inserts.select(*POSTED_COLUMNS))


@dataclass
class PublishResult:
    postedjobs: DataFrame
    changes: PublishChanges


def publish_jobs(jobs: DataFrame, postedjobs: DataFrame, matcher, run_id: str) -> PublishResult:
    """Stage 2 as a lazy plan: the next published table and its changes."""
    ch = publish_changes(jobs, postedjobs, matcher, run_id)
    if not ch.has_active:
        return PublishResult(with_posted_columns(postedjobs).select(*POSTED_COLUMNS), ch)
    return PublishResult(apply_posted_feed(postedjobs, ch.expire_urls, ch.inserts), ch)


def publication_trace(jobs: DataFrame, postedjobs: DataFrame, matcher) -> DataFrame:
    """What stage 2 makes of each active history row, without publishing anything.

    `status` is 'superseded' (a newer row of its title, issuer and location
    stands for it: `kept_id`), 'live' (published as it is), 'held_back' (a later
    copy of another new row) or 'to_publish'. `expiring` marks live rows that
    the next run takes down because a vanished published row has their url.
    """
    checkpoint_root(jobs.sparkSession)
    active = active_rows(jobs)
    kept = keep_latest(active).checkpoint()
    published = active_rows(with_posted_columns(postedjobs))
    ranked = ["_id", "url", "postedDate", *LATEST_KEY]
    older = active.select(*ranked).exceptAll(kept.select(*ranked))
    winners = kept.select(F.col("_id").alias("kept_id"), *[F.col(k).alias("_w_" + k) for k in LATEST_KEY])
    superseded = older.join(winners, null_safe_on(older, winners, LATEST_KEY, ["_w_" + k for k in LATEST_KEY]))
    marked = mark_matches(kept, published, POSTED_KEY, "_live").checkpoint()
    live = mark_matches(marked.where("_live").select("_id", "url"), anti_join(published, kept, POSTED_KEY), ["url"], "expiring")
    new = enrich_postings(marked.where("not _live"), matcher)

    def traced(rows: DataFrame, status: str, kept_id=F.lit(None).cast("string"), expiring=F.lit(False)) -> DataFrame:
        return rows.select("_id", "url", F.lit(status).alias("status"), kept_id.alias("kept_id"), expiring.alias("expiring"))

    return (traced(superseded, "superseded", kept_id=F.col("kept_id"))
            .union(traced(live, "live", expiring=F.col("expiring")))
            .union(traced(dropped_copies(new), "held_back"))
            .union(traced(keep_earliest_ties(new), "to_publish")))
