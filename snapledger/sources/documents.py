"""JSON document export: one JSON object per row, nulls written as null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.sources.store import _Fs


def to_documents(df: DataFrame, id_col: str = "_id") -> DataFrame:
    """(id, document): each row as a JSON object holding every column.

    `ignoreNullFields=false` keeps null members (the default drops them).
    """
    doc = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.col(id_col).alias(id_col), doc.alias("document"))


def write_json_lines(df: DataFrame, out_dir: str, id_col: str = "_id") -> DataFrame:
    """Write one document per line as text files under `out_dir`, then read them back.

    An existing complete export (its _SUCCESS marker) is reused rather than
    written again.
    """
    spark = df.sparkSession
    if not _Fs(spark).exists(f"{out_dir}/_SUCCESS"):
        to_documents(df, id_col).select("document").write.mode("errorifexists").text(out_dir)
    lines = spark.read.text(out_dir).withColumnRenamed("value", "document")
    return lines.select(F.get_json_object("document", f"$.{id_col}").alias(id_col), "document")
