"""Snapshot diffs: which scraped rows are new and which stored rows vanished.

A diff compares two bags of rows on a key (null equal to null). A batch row
is new when no stored row shares its key; a stored row vanished when no batch
row shares its key. One match covers all copies, and every unmatched copy is
reported, so the diff is built from anti joins against distinct key sets,
never from `exceptAll` (which pairs copies off one by one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapledger.functions.flags import flag_to_bool, is_active
from snapledger.operators.joins import anti_join, bounded_values, in_values, null_safe_on, semi_join
from snapledger.schemas import JOBS_COLUMNS, JOBS_KEY, POSTED_KEY


def with_bool_flag(stored: DataFrame) -> DataFrame:
    """Stored text flag to boolean ('True' true, 'False' false, else null)."""
    if dict(stored.dtypes).get("isExpired") == "boolean":
        return stored
    return stored.withColumn("isExpired", flag_to_bool("isExpired"))


def active_rows(stored: DataFrame) -> DataFrame:
    """Rows flagged active: exactly the text 'False' (or boolean false).

    All columns are kept; the flag comes out as boolean false.
    """
    # A plain comparison (not wrapped in coalesce) is pushed into the scan.
    if dict(stored.dtypes).get("isExpired") == "boolean":
        return stored.where(F.col("isExpired") == F.lit(False))
    return stored.where(F.col("isExpired") == F.lit("False")).withColumn("isExpired", F.lit(False))


def batch_websites(batch: DataFrame) -> DataFrame:
    return batch.select("website").distinct()


def in_scope(stored: DataFrame, batch: DataFrame, max_sites: int = 10_000):
    """Predicate for stored rows whose website appears in the batch.

    With a bounded number of batch websites the predicate is a literal `IN`
    list, which Spark pushes into the scan (partition pruning when the table is
    partitioned by website). Returns None when there are too many websites; the
    caller then uses a semi join.
    """
    sites = bounded_values(batch, "website", max_sites)
    if sites is None:
        return None
    return in_values("website", sites)


def scope_to_sources(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Active stored rows of the websites present in the batch."""
    act = active_rows(stored)
    pred = in_scope(stored, batch)
    if pred is not None:
        return act.where(pred)
    return semi_join(act, batch_websites(batch), ["website"])


def new_rows(batch: DataFrame, stored_scope: DataFrame, keys: list[str] = JOBS_KEY) -> DataFrame:
    """Batch rows whose key equals no stored row's key; every copy kept."""
    return anti_join(batch, stored_scope, keys)


def vanished_rows(stored_scope: DataFrame, batch: DataFrame, keys: list[str] = JOBS_KEY) -> DataFrame:
    """Stored rows whose key equals no batch row's key."""
    return anti_join(stored_scope, batch, keys)


def snapshot_diff(batch: DataFrame, stored_scope: DataFrame, keys: list[str] = JOBS_KEY) -> DataFrame:
    """Full bag comparison tagged 'new', 'vanished' or 'both'.

    Each (batch row, stored row) pair with equal keys gives one 'both' row. The
    batch side is first collapsed to (key, website, copies) so repeated copies
    cross the shuffle once, then expanded back after the join.
    """
    b = (batch.groupBy(*keys, "website").agg(F.count(F.lit(1)).alias("_copies"))
         .select(*[F.col(k).alias("_b_" + k) for k in keys],
                 F.col("website").alias("_b_website"), "_copies",
                 F.lit(True).alias("_in_b")))
    s = stored_scope.select(*[F.col(k).alias("_s_" + k) for k in keys],
                            F.col("website").alias("_s_website"), F.col("_id").alias("_s_id"),
                            F.lit(True).alias("_in_s"))
    j = b.join(s, null_safe_on(b, s, ["_b_" + k for k in keys], ["_s_" + k for k in keys]), "full")
    change = (F.when(F.col("_in_b") & F.col("_in_s"), F.lit("both"))
              .when(F.col("_in_b"), F.lit("new")).otherwise(F.lit("vanished")))
    from_batch = F.col("_in_b").isNotNull()
    out = j.select(
        change.alias("change"),
        F.col("_s_id").alias("_id"),
        F.when(from_batch, F.col("_b_website")).otherwise(F.col("_s_website")).alias("website"),
        *[F.when(from_batch, F.col("_b_" + k)).otherwise(F.col("_s_" + k)).alias(k) for k in keys],
        F.coalesce(F.col("_copies"), F.lit(1)).alias("_copies"),
    )
    out = out.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast(T.IntegerType()))))
    return out.select("change", "_id", "website", *keys)


def keyed_diff(candidates: DataFrame, published: DataFrame, keys: list[str]) -> DataFrame:
    """Tagged diff of two tables on `keys`: ('new', candidate _id, url) and
    ('vanished', published _id, url)."""
    new = anti_join(candidates, published, keys).select(
        F.lit("new").alias("change"), "_id", "url")
    gone = anti_join(published, candidates, keys).select(
        F.lit("vanished").alias("change"), "_id", "url")
    return new.unionByName(gone)


def diff_published(candidates: DataFrame, published_active: DataFrame) -> DataFrame:
    """Newest active jobs against live published rows on the publication key."""
    return keyed_diff(candidates, published_active, POSTED_KEY)


def diff_by_url(candidates: DataFrame, published_active: DataFrame) -> DataFrame:
    """Older comparison on url alone: edits to any other column are invisible."""
    return keyed_diff(candidates, published_active, ["url"])


def jobs_output(df: DataFrame) -> DataFrame:
    return df.select(*JOBS_COLUMNS)
