"""Quality rules: robust multivariate outliers by minimum covariance determinant.

Each text gives a vector of transformed statistics. For every language and
source, the centre and covariance are those of the three quarters of the rows
that lie closest together, so junk doesn't shift them. They are found by
concentration steps over all rows: measure each row's Mahalanobis distance,
keep the nearest three quarters, estimate again. A row further away than the
limit is rejected.

A group's rows are spread over `SALTS` keys where they meet its estimates, and
summed up before the sums are shuffled, so a source with a third of all rows is
no burden. Groups of fewer than `SMALL_GROUP` rows are joined per language, and
those still smaller in one. A floor under the variances keeps one odd line
from counting as an outlier where all other texts have none.

Defined results: null and empty texts have no words and fail the base rules,
as do those with fewer than 10 words or over 20% repeated runs. Base failures
don't enter the estimates. A null language or source is a value of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.textstats import STATISTICS, text_statistics
from snapledger.session import checkpoint_root

SMALL_GROUP = 200
KEPT_SHARE = 0.75
STEPS = 4
SALTS = 32
# Least standard deviation of each entry of the vector.
FLOORS = {"word_length": 0.1, "symbols": 0.05, "repeated_lines": 0.15, "repeated_runs": 0.15, "upper_case": 0.12, "variety": 0.1}
# Squared distance beyond which one in 100 million rows of a normal distribution in six dimensions lies.
LIMIT = 49.0


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, lang, source and the counts of the whole text."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = pd.DataFrame([text_statistics(t) for t in frame["text"]], columns=STATISTICS)
            yield pd.concat([frame[["doc_id", "lang", "source"]].reset_index(drop=True), counts], axis=1)

    rows = docs.select(F.col("doc_id").cast("long"), "lang", "source", F.col(text).alias("text"))
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{s} long" for s in STATISTICS)
    return rows.mapInPandas(counted, schema)


def vector() -> list[Column]:
    """The transformed statistics; square roots spread out small shares."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return [F.log((F.col("word_chars") + 1) / words), F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
            F.sqrt(F.col("n_dup_lines") / lines), F.sqrt(F.col("n_repeat_words") / words),
            F.sqrt(F.col("n_upper") / words), F.log(F.col("n_distinct") / F.pow(words, F.lit(0.9)) + 0.01)]


def squared_distance() -> Column:
    """Mahalanobis distance of the columns x from the group's centre, by its inverse covariance."""
    size = len(FLOORS)
    away = [F.col("x")[k] - F.col("centre")[k] for k in range(size)]
    return sum((away[i] * away[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)), F.lit(0.0))


def estimates(rows: DataFrame) -> DataFrame:
    """(grp, centre, inverse) from the means and covariances of the rows."""
    size = len(FLOORS)
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.groupBy("grp").agg(
        F.array(*[F.avg(F.col("x")[k]) for k in range(size)]).alias("centre"),
        F.array(*[F.covar_pop(F.col("x")[i], F.col("x")[j]) for i, j in upper]).alias("spread"))

    @F.pandas_udf("array<double>")
    def inverse(spreads: pd.Series) -> pd.Series:
        out = []
        for spread in spreads:
            matrix = np.diag(np.square(list(FLOORS.values())))
            for (i, j), value in zip(upper, spread):
                matrix[i, j] += value
                matrix[j, i] = matrix[i, j]
            out.append(np.linalg.inv(matrix).ravel())
        return pd.Series(out)

    return sums.select("grp", "centre", inverse("spread").alias("inverse"))


def with_group(rows: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """Join one row per group to `rows`, which have a column salt below `SALTS`."""
    copies = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(copies, ["grp", "salt"], how)


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimates of each group, by concentration steps from the medians."""
    size = len(FLOORS)
    floors = np.diag(1 / np.square(list(FLOORS.values()))).ravel().tolist()
    found = rows.groupBy("grp").agg(F.array(*[F.percentile_approx(F.col("x")[k], 0.5, 1000) for k in range(size)]).alias("centre"))
    found = found.withColumn("inverse", F.array(*map(F.lit, floors))).checkpoint()
    for _ in range(STEPS):
        measured = with_group(rows, found).select("grp", "salt", "x", squared_distance().alias("d"))
        bounds = measured.groupBy("grp").agg(F.percentile_approx("d", KEPT_SHARE, 1000).alias("bound"))
        found = estimates(with_group(measured, bounds).where(F.col("d") <= F.col("bound"))).checkpoint()
    return found


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The counts of each row of `docs`, base_failed, its squared distance and whether it is kept."""
    checkpoint_root(docs.sparkSession)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = with_statistics(docs).withColumn("base_failed", failed).withColumn("x", F.array(*vector())).checkpoint()
    name = lambda *c: F.to_json(F.struct(*c))
    sizes = rows.where(~F.col("base_failed")).groupBy("lang", "source").count()
    of_language = sizes.groupBy("lang").agg(
        F.sum(F.when(F.col("count") < SMALL_GROUP, F.col("count"))).alias("rest")).withColumnRenamed("lang", "l")
    groups = sizes.join(of_language, F.col("lang").eqNullSafe(F.col("l"))).select(
        name("lang", "source").alias("own"),
        F.when(F.col("count") >= SMALL_GROUP, name("lang", "source"))
        .when(F.col("rest") >= SMALL_GROUP, name("lang")).otherwise("all").alias("grp"))
    grouped = rows.withColumn("own", name("lang", "source")).join(groups, "own", "left").drop("own").withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "x"), F.lit(SALTS)).cast("int")).checkpoint()
    found = robust_estimates(grouped.where(~F.col("base_failed")).select("grp", "salt", "x"))
    return (with_group(grouped, found, "left")
            .withColumn("distance", F.when(~F.col("base_failed"), squared_distance()))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= LIMIT))
            .drop("grp", "salt", "x", "centre", "inverse"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return quality_verdicts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                         "base_failed", "kept", "distance")
