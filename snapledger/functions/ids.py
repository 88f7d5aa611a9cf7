"""Row ids for inserted rows.

Ids are derived, not random: a run id plus a locator that is unique within
the run. Re-running a step (after a task retry or a restart) then gives the
same ids, so a replayed write cannot duplicate or orphan rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCATOR = "_src"


def with_scan_locator(df: DataFrame, prefix: Column | None = None) -> DataFrame:
    """Tag each row with a locator unique within this scan.

    Must be applied directly on a file scan (before any shuffle): there the
    row's partition index and position are fixed by the file splits, so a
    recomputed task gives the same values.
    """
    loc = F.monotonically_increasing_id().cast("string")
    if prefix is not None:
        loc = F.concat_ws(".", prefix.cast("string"), loc)
    return df.withColumn(LOCATOR, loc)


def with_storage_order(df: DataFrame, name: str) -> DataFrame:
    """Add the place of each row in the stored files: by file name, then by row.

    Must be applied directly on a file scan. Spark reads large files first, so
    the order of its partitions isn't that of the files.
    """
    return df.withColumn(name, F.struct("_metadata.file_path", "_metadata.row_index"))


def derived_id(run_id: str, locator: Column | str) -> Column:
    """Deterministic id text for a row inserted by run `run_id`."""
    loc = F.col(locator) if isinstance(locator, str) else locator
    return F.concat_ws("-", F.lit(run_id), F.sha2(loc, 256).substr(1, 24))
