"""Posting dates as websites print them, as calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
DAY_MS = 86_400_000
# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def iso_date(text: Column) -> Column:
    """The date of a text `YYYY-MM-DD`; null for other texts, dates that don't exist and the year 0."""
    exact = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (text >= F.lit("0001"))
    return F.when(exact, text).try_cast("date")


def printed_date(text: Column, scraped_ms: Column, stored_on: Column) -> Column:
    """The date that `text` prints, null for any form but these five.

    `2026-01-05`, `2026/01/05`, `05-01-2026` (day first), `Jan 05, 2026` and
    `12 days ago`. The last counts back from the UTC day of `scraped_ms` or, if
    that is null, from `stored_on`, a text `YYYY-MM-DD`.
    """
    month = F.lpad(F.array_position(F.array(*map(F.lit, MONTHS)), text.substr(1, 3)).cast("string"), 2, "0")
    printed = (F.when(text.rlike(r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z"), F.translate(text, "/", "-"))
               .when(text.rlike(r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"),
                     F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)))
               .when(text.rlike(rf"\A({'|'.join(MONTHS)}) [0-9]{{2}}, [0-9]{{4}}\z"),
                     F.concat_ws("-", text.substr(9, 4), month, text.substr(5, 2)))
               .otherwise(text))
    ago = F.regexp_extract(text, r"\A([0-9]+) days ago\z", 1).try_cast("decimal(30,0)")
    day = F.coalesce(F.floor(scraped_ms / DAY_MS), F.unix_date(iso_date(stored_on))) - ago
    relative = F.date_from_unix_date(F.when(day.between(FIRST_DAY, LAST_DAY), day).cast("int"))
    return F.coalesce(iso_date(printed), relative)
