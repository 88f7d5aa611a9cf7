"""Answers for employers the listing matcher never saw, taken from similar names.

Two names fit when at most a fifth of the longer one's characters has to be
inserted, deleted or replaced, and both employers have the same postal code.

Comparing every request with every answer of its postal code would be all
pairs where a staffing agency has its office. Instead an answer's name of n
characters is cut into n // 4 + 1 parts. No name that fits is more than n // 4
edits away, so it holds at least one part unchanged, at most n // 4 characters
from its old place. Requests are joined on the parts they hold, and only the
names found that way are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.text import UNICODE_WHITESPACE
from snapledger.schemas import MATCH_REQUEST_FIELDS, MATCHING_RESULTS_TYPE

NO_LISTING = ["None", "[]"]
LONGEST_PART = 4


def comparable_name(name: Column) -> Column:
    """In lower case, each run of white space as one space."""
    return F.regexp_replace(F.lower(name), f"[{UNICODE_WHITESPACE}]+", " ")


def _parts(name: Column) -> Column:
    """(part, place) of the n // 4 + 1 nearly equal parts of a name."""
    size = F.length(name)
    count = F.floor(size / 4) + 1
    starts = F.transform(F.sequence(F.lit(0).cast("long"), count), lambda k: F.floor(k * size / count).cast("int"))
    return F.transform(F.slice(starts, F.lit(1), F.size(starts) - 1), lambda at, k: F.struct(
        F.substring(name, at + 1, F.get(starts, k + 1) - at).alias("part"), at.alias("place")))


def _substrings(name: Column) -> Column:
    """(part, place) of every substring that can be a part."""
    places = F.sequence(F.lit(0), F.length(name) - 1)
    return F.flatten(F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_PART), F.length(name))), lambda size: F.transform(
        F.filter(places, lambda at: at + size <= F.length(name)),
        lambda at: F.struct(F.substring(name, at + 1, size).alias("part"), at.alias("place")))))


def similar_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Per request the listingId and score of the best answer that fits; '[]' and null if none does.

    `requests` has the request fields, `answers` name, postcode and listingId.
    The score is 100 for equal names and falls with the share of edited
    characters; ties go to the least listingId. Requests without a name or a
    postal code fit nothing.
    """
    known = (answers.where((F.col("name") != "") & (F.col("postcode") != "") & ~F.col("listingId").isin(NO_LISTING))
             .groupBy("postcode", comparable_name(F.col("name")).alias("known_name"))
             .agg(F.min("listingId").alias("listingId")))
    asked = (requests.where((F.col("name") != "") & (F.col("postcode") != ""))
             .select("postcode", comparable_name(F.col("name")).alias("asked_name")).distinct())
    filed = known.select("postcode", "known_name", F.explode(_parts(F.col("known_name"))).alias("k")).select("*", "k.*").drop("k")
    held = (asked.select("postcode", "asked_name", F.explode(_substrings(F.col("asked_name"))).alias("a"))
            .select("postcode", "asked_name", F.col("a.part").alias("part"), F.col("a.place").alias("asked_place")))
    longer = F.greatest(F.length("asked_name"), F.length("known_name"))
    reach = F.floor(longer / 5)
    near = (filed.join(held, ["postcode", "part"])
            .where((F.abs(F.col("place") - F.col("asked_place")) <= reach)
                   & (F.abs(F.length("asked_name") - F.length("known_name")) <= reach))
            .select("postcode", "asked_name", "known_name").distinct())
    edits = F.levenshtein("asked_name", "known_name")
    scored = (near.withColumn("_edits", edits).where(F.col("_edits") * 5 <= longer)
              .withColumn("score", F.lit(100.0) * (F.lit(1.0) - F.col("_edits") / longer))
              .join(known, ["postcode", "known_name"]))
    best = scored.groupBy("postcode", "asked_name").agg(
        F.min(F.struct((-F.col("score")).alias("low"), "listingId")).alias("best"))
    return (requests.withColumn("asked_name", comparable_name(F.col("name"))).join(best, ["postcode", "asked_name"], "left")
            .select(*MATCH_REQUEST_FIELDS, F.coalesce("best.listingId", F.lit("[]")).alias("listingId"),
                    (-F.col("best.low")).alias("score")))


class SimilarNameMatcher:
    """Resolves requests by the recorded answers for similar names; takes name, postcode and listingId."""

    def __init__(self, answers: DataFrame):
        self.answers = answers

    def resolve(self, requests: DataFrame) -> DataFrame:
        none = F.lit(None).cast("string")
        evidence = F.struct("score", none.alias("textMatch"), none.alias("near"), none.alias("notes"))
        return similar_answers(requests, self.answers).select(
            *MATCH_REQUEST_FIELDS, "listingId", evidence.cast(MATCHING_RESULTS_TYPE).alias("matchingResults"))
