"""Employers of postings that came without one, found by name in their descriptions.

Comparing every description with every known name would grow with both. So
each name is filed under its first words, and a description looks up each
run of as many words that it contains. Only the few pairs that meet there are
checked letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.text import clean_field
from snapledger.operators.joins import sized_broadcast

LETTER = r"[\p{L}\p{Nd}]"
FIRST_WORDS = 4  # a name is filed under so many of its words, or all if it has fewer


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({LETTER}+)"), F.lit(1))


def name_key(name: Column) -> Column:
    """The first words of a name, or its first character if it has no letter or digit."""
    found = words(name)
    return F.when(F.size(found) > 0, F.array_join(F.slice(found, 1, FIRST_WORDS), " ")).otherwise(F.substring(name, 1, 1))


def text_keys(text: Column) -> Column:
    """The keys of all names that could stand in a text."""
    runs = lambda found: F.flatten(F.transform(found, lambda _, i: F.array(
        *[F.array_join(F.slice(found, i + 1, F.lit(n)), " ") for n in range(1, FIRST_WORDS + 1)])))
    signs = F.regexp_extract_all(text, F.lit(r"([^\p{L}\p{Nd}])"), F.lit(1))
    return F.array_distinct(F.concat(F.transform(F.array(words(text)), runs)[0], signs))


def place_of(name: Column, text: Column) -> Column:
    """Where a name first stands in a text with no letter or digit beside it; 0 if nowhere."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.regexp_instr(text, F.concat(F.lit(f"(?<!{LETTER})"), quoted, F.lit(f"(?!{LETTER})")))


def recover_issuers(active: DataFrame, history: DataFrame) -> DataFrame:
    """The active postings without an employer, with `issuer` as found and the number of `names` found.

    The known names are the issuers of `history`. The longest name that occurs
    wins, then the one that comes first; `issuer` is null if none occurs.
    """
    known = history.select(clean_field("issuer").alias("_name")).where(F.col("_name") != "").distinct()
    known = sized_broadcast(known.select("_name", name_key(F.col("_name")).alias("_key")))
    rows = active.where(clean_field("issuer") == "").drop("issuer")
    # the texts stay behind while keys are looked up
    met = rows.select("_id", F.explode(text_keys(F.col("description"))).alias("_key")).join(known, "_key").select("_id", "_name")
    found = (met.join(rows.select("_id", "description"), "_id")
             .withColumn("_at", place_of(F.col("_name"), F.col("description"))).where(F.col("_at") > 0)
             .groupBy("_id").agg(F.count(F.lit(1)).alias("names"),
                                 F.max(F.struct(F.char_length("_name"), -F.col("_at"), F.col("_name").alias("issuer"))).alias("_best")))
    return (rows.join(found, "_id", "left").withColumn("issuer", F.col("_best.issuer"))
            .withColumn("names", F.coalesce("names", F.lit(0))).drop("_best"))
