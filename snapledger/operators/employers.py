"""Employers known under several names, united through the listings they were matched with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions import jsonvalues as J
from snapledger.functions.listing import listing_id_strings, results_object
from snapledger.functions.text import clean_field
from snapledger.functions.timestamps import utc_date
from snapledger.operators.joins import sized_broadcast
from snapledger.operators.reposts import membership_components
from snapledger.operators.snapshots import snapshot_order


def united_names(answers: DataFrame) -> DataFrame:
    """(name, employer) of the matcher's answers: names that share a listing id, directly or through other names."""
    names = answers.where(F.col("name") != "").select("name").distinct()
    held = (answers.where(F.col("name") != "")
            .select("name", F.explode(listing_id_strings(J.at(results_object(F.col("response")), "$.listingId"))).alias("id"))
            .select(F.col("name").alias("item"), F.col("id").alias("grp")).distinct())
    united = membership_components(held).withColumnRenamed("item", "name")
    return names.join(united, "name", "left").select("name", F.coalesce("component", "name").alias("employer"))


def employer_groups(active: DataFrame, answers: DataFrame) -> DataFrame:
    """Per employer name of the matcher's answers: its employer and the postings of both.

    Names that share a listing id, directly or through other names, are one
    employer, called by its least name. A name without ids stands alone.
    Postings are counted per issuer before they meet the names, so one that
    owns a large share of them is a single row by then.
    """
    postings = active.groupBy(clean_field("issuer").alias("name")).agg(F.count(F.lit(1)).alias("postings"))
    rows = (united_names(answers).join(postings, "name", "left")
            .select("name", "employer", F.coalesce("postings", F.lit(0)).alias("postings")))
    totals = rows.groupBy("employer").agg(F.count(F.lit(1)).alias("names"), F.sum("postings").alias("employer_postings"))
    return rows.join(totals, "employer").select("name", "employer", "names", "postings", "employer_postings")


def month_number(ts: Column | str) -> Column:
    """Months since the year 0 (UTC)."""
    day = utc_date(ts)
    return F.substring(day, 1, 4).cast("int") * 12 + F.substring(day, 6, 2).cast("int") - 1


def employer_openings(scrapes: DataFrame, answers: DataFrame) -> DataFrame:
    """Per employer and month: positions open at its end, and those opened and closed since the month before.

    A position is an employer's job title and location, however many websites
    list it. A website shows its last snapshot until the next one arrives, so
    only snapshots that stand at the end of a month are read. Each position
    gathers its months once, and only their first and last ones are counted;
    months without a change are filled in per employer.
    """
    order = snapshot_order(scrapes)
    last = order.agg(F.max(month_number("received_at"))).first()[0]
    shown = (order.select(F.col("snapshot_id").alias("_s"), F.col("website").alias("_w"), month_number("received_at").alias("_from"),
                          F.coalesce(month_number("next_received_at") - 1, F.lit(last).cast("int")).alias("_until"))
             .where(F.col("_from") <= F.col("_until")))
    listed = (scrapes.join(sized_broadcast(shown), (F.col("snapshot_id") == F.col("_s")) & F.col("website").eqNullSafe(F.col("_w")))
              .select(clean_field("issuer").alias("name"), "jobTitle", "location", F.struct("_from", "_until").alias("_span"))
              .where(F.col("name") != ""))
    positions = (listed.join(sized_broadcast(united_names(answers)), "name", "left")
                 .groupBy(F.coalesce("employer", "name").alias("employer"), "jobTitle", "location")
                 .agg(F.collect_set("_span").alias("_spans")))
    months = F.array_distinct(F.flatten(F.transform("_spans", lambda s: F.sequence(s["_from"], s["_until"]))))
    positions = positions.select("employer", months.alias("_open"))
    change = lambda month, opened: F.struct(month.alias("_month"), F.lit(opened).alias("_opened"))
    opened = F.filter("_open", lambda m: ~F.array_contains("_open", m - 1))
    closed = F.filter(F.transform("_open", lambda m: m + 1), lambda m: ~F.array_contains("_open", m) & (m <= F.lit(last)))
    changes = (positions.select("employer", F.explode(F.concat(F.transform(opened, lambda m: change(m, True)),
                                                               F.transform(closed, lambda m: change(m, False)))).alias("_c"))
               .groupBy("employer", F.col("_c._month").alias("_month"))
               .agg(F.count_if("_c._opened").alias("_opened"), F.count_if(~F.col("_c._opened")).alias("_closed")))
    by_month = Window.partitionBy("employer").orderBy("_month")
    filled = (changes.withColumn("open_positions", F.sum(F.col("_opened") - F.col("_closed")).over(by_month))
              .withColumn("_until", F.coalesce(F.lead("_month").over(by_month) - 1, F.lit(last).cast("int")))
              .withColumn("_at", F.explode(F.sequence("_month", "_until"))))
    changed = F.col("_at") == F.col("_month")
    return filled.select("employer", F.format_string("%04d-%02d", F.floor(F.col("_at") / 12), F.col("_at") % 12 + 1).alias("month"),
                         "open_positions", F.when(changed, F.col("_opened")).otherwise(0).alias("opened"),
                         F.when(changed, F.col("_closed")).otherwise(0).alias("closed"))
