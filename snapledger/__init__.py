"""snapledger: reconcile scraped snapshots of job postings with Spark.

Scraped snapshots are diffed against a posting history (`jobs`) that is
only ever appended to and flagged, never deleted from; active history rows
are deduplicated, enriched with listing matches and published
(`postedjobs`). Everything runs as Spark DataFrame plans: batch jobs over
Parquet tables, replays of many snapshots in arrival order, and Structured
Streaming over a topic of snapshot messages.
"""

__version__ = "0.1.0"
