"""Scans of the stored and scraped tables with declared schemas.

Each table lives at `<tables_dir>/<name>.parquet` (a file or a folder of
Parquet parts). Scans declare their schema so Parquet column pruning and
filter pushdown apply and type drift fails at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def scrapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scrapes")


def jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "jobs")


def job_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_inserts")


def postedjobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postedjobs")


def listing_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_matches")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")
