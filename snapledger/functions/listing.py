"""Listing ids and match evidence from the listing matcher's answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapledger.functions import jsonvalues as J
from snapledger.schemas import MATCHING_RESULTS_TYPE


def listing_id_text(v: Column) -> Column:
    """The stored text form of a matcher's `listingId` value.

    A list becomes its elements in single quotes joined by ', ' inside square
    brackets (['a', 'b'], or [] when empty); a string is itself; a number is
    its JSON text; null or absence is 'None'.
    """
    elems = F.try_variant_get(v, "$", "array<string>")
    quoted = F.transform(elems, lambda x: F.coalesce(F.concat(F.lit("'"), x, F.lit("'")), F.lit("None")))
    as_list = F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
    return (F.when(J.is_array(v), as_list)
            .when(J.is_string(v), J.as_string(v))
            .when(J.is_null_or_absent(v), F.lit("None"))
            .otherwise(F.to_json(v)))


def listing_id_strings(v: Column) -> Column:
    """The non-empty ids in a matcher's `listingId` value: the strings of a list, or the string itself."""
    elems = F.transform(F.filter(F.try_variant_get(v, "$", "array<variant>"), J.is_string), J.as_string)
    found = F.when(J.is_array(v), elems).when(J.is_string(v), F.array(J.as_string(v)))
    return F.filter(found, lambda x: x != "")


def matching_results(results: Column) -> Column:
    """Struct of score (JSON numbers only), textMatch, near, notes (JSON strings only)."""
    return F.struct(
        J.as_double(J.at(results, "$.score")).alias("score"),
        J.as_string(J.at(results, "$.textMatch")).alias("textMatch"),
        J.as_string(J.at(results, "$.near")).alias("near"),
        J.as_string(J.at(results, "$.notes")).alias("notes"),
    ).cast(MATCHING_RESULTS_TYPE)


def results_object(response: Column) -> Column:
    """The `results` object of a response text, or null when it has none."""
    r = J.at(J.parse(response), "$.results")
    return F.when(J.is_object(r), r)
