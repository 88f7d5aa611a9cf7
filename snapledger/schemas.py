"""Declared schemas and key presets for scraped postings and their stored tables.

Every table is read with an explicit schema, never inferred, so a column whose
type drifts fails loudly at the scan instead of silently changing the diff.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The posting text columns a scraper emits, in stored column order.
POSTING_TEXT_COLUMNS = [
    "website",
    "url",
    "jobTitle",
    "description",
    "issuer",
    "location",
    "postalCode",
    "postedDate",
    "regionLocality",
    "street",
]

# Posting columns carried from a batch into the history table.
POSTING_COLUMNS = POSTING_TEXT_COLUMNS + ["timestamp"]

# Columns of the history table (`jobs`), in output order.
JOBS_COLUMNS = ["_id"] + POSTING_COLUMNS + ["scrapeDate", "isExpired"]

# Columns of the published table (`postedjobs`), in output order.
POSTED_COLUMNS = JOBS_COLUMNS + ["listingId", "matchingResults"]

# Columns of a decoded scrape batch.
SCRAPE_COLUMNS = ["snapshot_id", "received_at"] + POSTING_COLUMNS

# Key presets. Each stage compares rows on a different key; mixing them up
# silently changes which rows count as new.
# Stage 1 (history) match key: a posting version.
JOBS_KEY = ["url", "description", "jobTitle", "location", "postalCode", "postedDate"]
# Stage 2 (publication) match key.
POSTED_KEY = ["url", "jobTitle", "description", "postedDate", "issuer", "location"]
# Stage 2 "newest row per group" key.
LATEST_KEY = ["jobTitle", "issuer", "location"]
# Stage 2 "earliest copy per group" key.
EARLIEST_KEY = ["jobTitle", "listingId", "issuer"]
# Expiry of published rows is by url alone.
EXPIRE_KEY = ["url"]
# Stage 1 scope: stored rows of the websites present in the batch.
SCOPE_KEY = ["website"]

MATCH_REQUEST_FIELDS = ["name", "postcode", "street", "region_locality"]

_STR = T.StringType()

MATCHING_RESULTS_TYPE = T.StructType(
    [
        T.StructField("score", T.DoubleType()),
        T.StructField("textMatch", _STR),
        T.StructField("near", _STR),
        T.StructField("notes", _STR),
    ]
)


def _fields(names, dtype=_STR):
    return [T.StructField(n, dtype) for n in names]


SCRAPES_SCHEMA = T.StructType(
    [T.StructField("snapshot_id", T.LongType()), T.StructField("received_at", T.TimestampType())]
    + _fields(POSTING_TEXT_COLUMNS)
    + [T.StructField("timestamp", T.LongType())]
)

# Stored tables keep the flag as the text 'True' / 'False'.
JOBS_STORED_SCHEMA = T.StructType(
    [T.StructField("_id", _STR)]
    + _fields(POSTING_TEXT_COLUMNS)
    + [
        T.StructField("timestamp", T.LongType()),
        T.StructField("scrapeDate", _STR),
        T.StructField("isExpired", _STR),
    ]
)

POSTED_STORED_SCHEMA = T.StructType(
    JOBS_STORED_SCHEMA.fields
    + [
        T.StructField("listingId", _STR),
        T.StructField("matchingResults", MATCHING_RESULTS_TYPE),
    ]
)

# Tables this library writes keep the flag as a boolean.
JOBS_SCHEMA = T.StructType(
    JOBS_STORED_SCHEMA.fields[:-1] + [T.StructField("isExpired", T.BooleanType())]
)
POSTED_SCHEMA = T.StructType(
    JOBS_SCHEMA.fields
    + [
        T.StructField("listingId", _STR),
        T.StructField("matchingResults", MATCHING_RESULTS_TYPE),
    ]
)

LISTING_MATCHES_SCHEMA = T.StructType(_fields(MATCH_REQUEST_FIELDS + ["response"]))

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", _STR),
    ]
)

# Envelope members that must be present as strings.
ENVELOPE_STRING_FIELDS = [
    "pubsubname",
    "traceid",
    "id",
    "datacontenttype",
    "source",
    "specversion",
    "type",
    "topic",
]

JOB_INSERTS_SCHEMA = T.StructType([T.StructField("insert_seq", T.LongType()), T.StructField("_id", _STR)])

TABLE_SCHEMAS = {
    "scrapes": SCRAPES_SCHEMA,
    "jobs": JOBS_STORED_SCHEMA,
    "job_inserts": JOB_INSERTS_SCHEMA,
    "postedjobs": POSTED_STORED_SCHEMA,
    "listing_matches": LISTING_MATCHES_SCHEMA,
    "messages": MESSAGES_SCHEMA,
}
