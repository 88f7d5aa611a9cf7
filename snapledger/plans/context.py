"""Where table-level jobs keep their state, and their pinned defaults."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from snapledger.session import checkpoint_root
from snapledger.sources.store import TableStore

TABLES = ["jobs", "listing_matches", "messages", "postedjobs", "scrapes"]

# Storage date stamped on rows inserted by a run when the caller names none.
# Pinned (not "today") so that a rerun of the same inputs writes the same rows.
DEFAULT_RUN_DATE = "2026-07-01"


def state_root(spark: SparkSession, job: str, tables_dir: str, *params) -> str:
    """A stable state folder for `job` over the tables in `tables_dir`.

    Under the session's shared checkpoint folder; the same inputs and
    parameters map to the same folder, so a restarted job finds its progress.
    """
    key = "|".join([os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir,
                    *map(str, params)])
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/snapledger/{job}/{digest}"


def input_version(spark: SparkSession, tables_dir: str, names: list[str] = TABLES) -> str:
    """Changes whenever a file of the named tables is added, removed or rewritten."""
    if not names:
        return "none"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{tables_dir}/{{{','.join(names)}}}.parquet"))
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", F.unix_micros("modificationTime")))).first()
    return f"{row[0]}:{row[1]}"


def job_store(spark: SparkSession, job: str, tables_dir: str, *params, names: list[str] = TABLES) -> TableStore:
    """The job's store for the named tables as they are now: changed tables start a new run."""
    return TableStore(spark, state_root(spark, job, tables_dir, input_version(spark, tables_dir, names), *params))
