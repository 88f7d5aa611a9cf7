"""Running the two stages against stored tables, with all-or-nothing writes.

Each stage first materialises its change feed (the only place where the
diff, the matcher lookups and the id derivation are computed), then derives
its counts from the feed and writes the next table by applying the feed.
Both stages of a run are written into one run folder and committed
together, so readers see both new tables or neither.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from snapledger.plans.stage1 import apply_jobs_feed, jobs_changes
from snapledger.plans.stage2 import apply_posted_feed, publish_changes, with_posted_columns
from snapledger.schemas import JOBS_SCHEMA, POSTED_COLUMNS, POSTED_SCHEMA
from snapledger.sources.store import RunWriter


@dataclass
class StageCounts:
    inserted: int
    modified: int


def write_stage1(w: RunWriter, batch: DataFrame, jobs: DataFrame, run_id: str, run_date,
                 expire: str = "row", order_col: str | None = None,
                 table: str = "jobs") -> StageCounts:
    """Diff, write the feed, then write the next history as `table`."""
    ch = jobs_changes(batch, jobs, run_id, run_date, expire, order_col)
    # Counts are observed while the feed is written: no extra pass over it.
    obs = _observation("feed")
    observed = ch.feed.observe(obs, F.count_if(F.col("op") == "insert").alias("ins"),
                               F.count_if(F.col("op") == "expire").alias("exp"))
    w.write(observed, f"{table}_feed")
    m = obs.get
    feed = w.read(f"{table}_feed")
    nxt = apply_jobs_feed(jobs.drop(*[c for c in jobs.columns if c.startswith("_scan")]), feed,
                          expire_rows=int(m["exp"] or 0))
    w.write(nxt.select(*JOBS_SCHEMA.fieldNames()), table)
    return StageCounts(int(m["ins"] or 0), int(m["exp"] or 0))


def read_posted_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a stage 2 changes table into (inserted rows, expired urls with counts)."""
    inserts = changes.where(F.col("_op") == "insert").select(*POSTED_COLUMNS)
    urls = changes.where(F.col("_op") == "expire_url").select("url", "vanished")
    return inserts, urls


def _observation(kind: str) -> Observation:
    return Observation(f"{kind}_{uuid.uuid4().hex[:12]}")


def write_stage2(w: RunWriter, jobs: DataFrame, postedjobs: DataFrame, matcher, run_id: str,
                 table: str = "postedjobs") -> StageCounts:
    """Publish: write inserts and expired urls, then the next published table."""
    ch = publish_changes(jobs, postedjobs, matcher, run_id)
    if not ch.has_active:
        w.write(with_posted_columns(postedjobs).select(*POSTED_COLUMNS), table)
        return StageCounts(0, 0)
    # Inserts and expired urls share one diff, so they are written together
    # as one changes table (one pass) and split again on read.
    changes = (ch.inserts.withColumn("_op", F.lit("insert"))
               .withColumn("vanished", F.lit(None).cast("bigint"))
               .unionByName(ch.expire_urls.withColumn("_op", F.lit("expire_url")),
                            allowMissingColumns=True))
    obs = _observation("changes")
    w.write(changes.observe(obs, F.count_if(F.col("_op") == "insert").alias("n"),
                            F.count_if(F.col("_op") == "expire_url").alias("urls"),
                            F.sum("vanished").alias("rows")), f"{table}_changes")
    m = obs.get
    n_ins, n_urls, n_mod = int(m["n"] or 0), int(m["urls"] or 0), int(m["rows"] or 0)
    inserts, urls = read_posted_changes(w.read(f"{table}_changes"))
    nxt = apply_posted_feed(postedjobs, urls, inserts, url_rows=n_urls)
    w.write(nxt.select(*POSTED_SCHEMA.fieldNames()), table)
    return StageCounts(n_ins, n_mod)
