"""Listing enrichment: attach the matched listing id and evidence to postings.

Each posting asks the listing matcher about its employer: the issuer name
and address parts, stripped of surrounding white space. Many postings share
one request (a staffing agency posts thousands), so requests are made
distinct first and each is resolved once; the answers are joined back.

The matchers are:

* `TableMatcher` looks requests up in a table of recorded answers
  (`listing_matches`): a plain join, the default.
* `FunctionMatcher` calls a user function on batches of distinct requests
  through `mapInPandas`, for a live matching service.
* `RecordingMatcher` uses recorded answers and asks another matcher for the rest.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapledger.functions import jsonvalues as J
from snapledger.functions.flags import is_active
from snapledger.functions.listing import listing_id_text, matching_results, results_object
from snapledger.functions.text import clean_field
from snapledger.schemas import MATCH_REQUEST_FIELDS, MATCHING_RESULTS_TYPE

# Posting columns feeding each request field.
REQUEST_SOURCES = {
    "name": "issuer",
    "postcode": "postalCode",
    "street": "street",
    "region_locality": "regionLocality",
}
REQUIRED_MATCH_COLUMNS = list(REQUEST_SOURCES.values())
_RQ = {f: "_rq_" + f for f in MATCH_REQUEST_FIELDS}


class MissingMatchInputs(ValueError):
    """The postings lack a column the matcher request needs."""


def check_match_inputs(df: DataFrame) -> None:
    """Fail before any work when a request column is missing."""
    missing = [c for c in REQUIRED_MATCH_COLUMNS if c not in df.columns]
    if missing:
        raise MissingMatchInputs(f"postings lack matcher input columns: {missing}")


def with_request(df: DataFrame) -> DataFrame:
    """Add the cleaned request fields as `_rq_<field>` columns."""
    check_match_inputs(df)
    return df.withColumns({_RQ[f]: clean_field(src) for f, src in REQUEST_SOURCES.items()})


def request_json(prefix: str = "") -> F.Column:
    return F.to_json(F.struct(*[F.col(prefix + f).alias(f) for f in MATCH_REQUEST_FIELDS]))


def match_requests(rows: DataFrame) -> DataFrame:
    """Distinct requests with the number of rows asking each, and the JSON body."""
    rq = with_request(rows)
    out = rq.groupBy(*[_RQ[f] for f in MATCH_REQUEST_FIELDS]).agg(F.count(F.lit(1)).alias("rows"))
    out = out.select(*[F.col(_RQ[f]).alias(f) for f in MATCH_REQUEST_FIELDS], "rows")
    return out.withColumn("request_json", request_json())


def parse_match_responses(answers: DataFrame) -> DataFrame:
    """Per recorded answer: listingId text and the four evidence fields."""
    res = results_object(F.col("response"))
    mr = matching_results(res)
    return answers.select(
        *MATCH_REQUEST_FIELDS,
        F.coalesce(listing_id_text(J.at(res, "$.listingId")), F.lit("None")).alias("listingId"),
        mr["score"].alias("score"), mr["textMatch"].alias("textMatch"),
        mr["near"].alias("near"), mr["notes"].alias("notes"),
    )


RESOLVED_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in MATCH_REQUEST_FIELDS]
    + [T.StructField("listingId", T.StringType()),
       T.StructField("matchingResults", MATCHING_RESULTS_TYPE)]
)


class TableMatcher:
    """Resolves requests against recorded answers (one row per request).

    Repeated answer rows for the same request count once.
    """

    def __init__(self, answers: DataFrame, parsed: DataFrame | None = None):
        self.answers = answers
        self._parsed = parsed

    def with_parsed(self, parsed: DataFrame) -> "TableMatcher":
        """The same matcher over answers already parsed by `answer_table` (and
        written once), so jobs that resolve many batches parse the JSON once."""
        return TableMatcher(self.answers, parsed)

    def answer_table(self) -> DataFrame:
        if self._parsed is not None:
            return self._parsed
        one = self.answers.groupBy(*MATCH_REQUEST_FIELDS).agg(F.min("response").alias("response"))
        res = results_object(F.col("response"))
        return one.select(
            *MATCH_REQUEST_FIELDS,
            F.coalesce(listing_id_text(J.at(res, "$.listingId")), F.lit("None")).alias("listingId"),
            matching_results(res).alias("matchingResults"),
        )

    def resolve(self, requests: DataFrame) -> DataFrame:
        """requests: distinct request fields -> plus listingId and matchingResults.

        Requests without a recorded answer get listingId 'None' and null evidence.
        """
        ans = self.answer_table()
        out = requests.join(ans, MATCH_REQUEST_FIELDS, "left")
        return out.select(*MATCH_REQUEST_FIELDS,
                          F.coalesce("listingId", F.lit("None")).alias("listingId"),
                          "matchingResults")

    def unanswered(self, requests: DataFrame) -> DataFrame:
        return requests.join(self.answers.select(*MATCH_REQUEST_FIELDS), MATCH_REQUEST_FIELDS, "left_anti")


class FunctionMatcher:
    """Resolves requests by calling `fn` on pandas batches of distinct requests.

    `fn(requests: pd.DataFrame) -> pd.DataFrame` receives the columns name,
    postcode, street, region_locality and returns, row for row, listingId
    (text, or None for no match) and score, textMatch, near, notes. It runs
    inside Spark tasks; a failure fails the job, so nothing is written.
    """

    def __init__(self, fn: Callable[[pd.DataFrame], pd.DataFrame]):
        self.fn = fn

    def resolve(self, requests: DataFrame) -> DataFrame:
        fn = self.fn

        def batches(it):
            for pdf in it:
                ans = fn(pdf[MATCH_REQUEST_FIELDS].reset_index(drop=True))
                out = pdf[MATCH_REQUEST_FIELDS].reset_index(drop=True).copy()
                out["listingId"] = ans["listingId"].where(ans["listingId"].notna(), "None").astype(str)
                out["matchingResults"] = [
                    {"score": None if pd.isna(s) else float(s), "textMatch": t, "near": n, "notes": o}
                    for s, t, n, o in zip(ans["score"], ans["textMatch"], ans["near"], ans["notes"])
                ]
                yield out

        return requests.select(*MATCH_REQUEST_FIELDS).mapInPandas(batches, RESOLVED_SCHEMA)


class RecordingMatcher:
    """Recorded answers first; every other request with a name is put to `live` once.

    `store` writes the new answers and returns them as read back, so that a
    plan that uses them again doesn't ask again.
    """

    def __init__(self, recorded: TableMatcher, live, store: Callable[[DataFrame], DataFrame]):
        self.recorded = recorded
        self.live = live
        self.store = store

    def resolve(self, requests: DataFrame) -> DataFrame:
        unasked = self.recorded.unanswered(requests).where(F.col("name") != "")
        new = self.store(self.live.resolve(unasked))
        return self.recorded.with_parsed(self.recorded.answer_table().unionByName(new)).resolve(requests)


def enrich_postings(rows: DataFrame, matcher) -> DataFrame:
    """Rows plus `listingId` and `matchingResults` from the matcher.

    Columns are checked first; each distinct request is resolved once and the
    answers are joined back on the cleaned request fields.
    """
    rq = with_request(rows)
    requests = rq.select(*[F.col(_RQ[f]).alias(f) for f in MATCH_REQUEST_FIELDS]).distinct()
    answers = matcher.resolve(requests).select(
        *[F.col(f).alias(_RQ[f]) for f in MATCH_REQUEST_FIELDS], "listingId", "matchingResults")
    cols = [c for c in rows.columns if c not in ("listingId", "matchingResults")]
    out = rq.drop(*[c for c in ("listingId", "matchingResults") if c in rq.columns])
    out = out.join(answers, [_RQ[f] for f in MATCH_REQUEST_FIELDS], "left")
    return out.select(*cols, F.coalesce("listingId", F.lit("None")).alias("listingId"),
                      "matchingResults")


def rematch_postings(published: DataFrame, matcher: TableMatcher) -> DataFrame:
    """Published rows whose live ones carry the matcher's present answers, and whether their listing id `changed`.

    Rows that are no longer live and requests without a recorded answer keep
    what is stored, so a second pass changes nothing.
    """
    answers = matcher.answer_table().select(
        *[F.col(f).alias(_RQ[f]) for f in MATCH_REQUEST_FIELDS],
        F.struct("listingId", "matchingResults").alias("_answer"))
    rows = with_request(published).join(answers, list(_RQ.values()), "left")
    answer = F.when(is_active("isExpired"), F.col("_answer"))
    new = {c: F.when(answer.isNotNull(), answer[c]).otherwise(F.col(c)) for c in ("listingId", "matchingResults")}
    return rows.select(*[new[c].alias(c) if c in new else F.col(c) for c in published.columns],
                       (~new["listingId"].eqNullSafe(F.col("listingId"))).alias("changed"))


def unmatched_requests(rows: DataFrame, answers: DataFrame) -> DataFrame:
    """Requests (with row counts) that no recorded answer covers."""
    req = match_requests(rows).drop("request_json")
    return req.join(answers.select(*MATCH_REQUEST_FIELDS).distinct(), MATCH_REQUEST_FIELDS, "left_anti")


def listing_coverage(published_active: DataFrame) -> DataFrame:
    """Per website: live published rows, how many carry a real listing match, share."""
    lid = F.col("listingId")
    matched = lid.isNotNull() & ~lid.isin("None", "[]")
    return (published_active.groupBy("website")
            .agg(F.count(F.lit(1)).alias("published"),
                 F.count_if(matched).alias("matched"))
            .withColumn("share", F.col("matched").cast("double") / F.col("published").cast("double")))


def issuer_listing_conflicts(enriched: DataFrame) -> DataFrame:
    """Employers whose postings resolve to more than one real listing id.

    `enriched` holds postings with their `listingId` (from `enrich_postings`).
    The employer is the stripped issuer name the matcher was asked about;
    postings without a name or without a real match ('None', '[]') are left
    out. One row per (issuer, listingId) of a conflicting employer, with the
    postings behind it, the employer's number of listing ids and its matched
    postings. Several ids for one employer usually mean a weak text match.

    Counting runs as two aggregations on pre-aggregated rows, so an employer
    with a large share of the postings is combined map-side before any
    shuffle; nothing is collected into arrays.
    """
    lid = F.col("listingId")
    named = (enriched.select(clean_field("issuer").alias("issuer"), "listingId")
             .where((F.col("issuer") != F.lit("")) & lid.isNotNull() & ~lid.isin("None", "[]")))
    per = named.groupBy("issuer", "listingId").agg(F.count(F.lit(1)).alias("postings"))
    per_issuer = (per.groupBy("issuer")
                  .agg(F.count(F.lit(1)).alias("listing_ids"), F.sum("postings").alias("issuer_postings"))
                  .where(F.col("listing_ids") > 1))
    return (per.join(per_issuer, "issuer")
            .select("issuer", "listingId", "postings", "listing_ids", "issuer_postings"))
