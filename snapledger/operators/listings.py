"""Published postings seen from the listings they were matched with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def listing_ids(text: Column) -> Column:
    """The distinct ids in a stored `listingId`: those of `['a', 'b']`, a bare id, or none."""
    several = F.regexp_extract_all(text, F.lit("'([^']*)'"), F.lit(1))
    none = text.isNull() | text.isin("", "None", "[]")
    return (F.when(none, F.array().cast("array<string>"))
            .when(text.rlike(r"\A\['[^']*'(, '[^']*')*\]\z"), F.array_distinct(several))
            .otherwise(F.array(text)))


def listing_pages(published_active: DataFrame, newest: int = 10) -> DataFrame:
    """Per listing id: its postings, their websites and the `newest` postings in order.

    The newest are those with the greatest timestamp, nulls last, ties by _id.
    Each task keeps only its own newest rows of an id before the shuffle, and
    the counts are combined there too, so a listing with a large share of the
    postings is spread over all tasks.
    """
    held = published_active.select("_id", "url", "jobTitle", "location", "website", "timestamp",
                                   F.explode(listing_ids(F.col("listingId"))).alias("listing_id"))
    counts = held.groupBy("listing_id").agg(F.count(F.lit(1)).alias("postings"),
                                            F.count_distinct("website").alias("websites"))
    order = Window.partitionBy("listing_id").orderBy(F.col("timestamp").desc_nulls_last(), "_id")
    top = (held.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= newest)
           .groupBy("listing_id").agg(F.array_sort(F.collect_list(
               F.struct("_n", F.struct("_id", "url", "jobTitle", "location").alias("row")))).alias("_rows")))
    return counts.join(top, "listing_id").select("listing_id", "postings", "websites", F.col("_rows.row").alias("newest"))
