"""Continuously decode the snapshot topic into posting rows.

Each micro-batch is validated, routed and decoded like the batch job
`ingest_messages`; its decoded rows and its quarantined messages are
written as one committed run named by the micro-batch id. A micro-batch
that Spark replays after a failure finds its run committed and writes
nothing, so every message's rows land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators import messages as M
from snapledger.plans.context import state_root
from snapledger.sources.store import TableStore
from snapledger.sources.tables import table_path
from snapledger.streaming.source import message_stream

DECODED_SCHEMA = ("msg_offset bigint, row_label string, website string, url string, jobTitle string, "
                  "description string, issuer string, location string, postalCode string, "
                  "postedDate string, regionLocality string, street string, timestamp bigint")


def quarantined(batch: DataFrame) -> DataFrame:
    """The messages that can't be applied, with the reason and their body."""
    return M.rejected_messages(batch).join(batch.select("msg_offset", "body"), "msg_offset")


def decode_batch(store: TableStore):
    def process(batch: DataFrame, batch_id: int) -> None:
        rid = f"batch{batch_id:09d}"
        if store.is_committed(rid):
            return
        w = store.begin(rid)
        w.write(M.ingest_messages(batch), "rows")
        w.write(quarantined(batch), "quarantine")
        w.commit(batch_id=batch_id)
    return process


def run_decode_stream(spark: SparkSession, source_path: str, state: str,
                      available_now: bool = True, max_files_per_trigger: int = 1):
    """Start the decoding query; returns the StreamingQuery."""
    store = TableStore(spark, f"{state}/out")
    writer = (message_stream(spark, source_path, max_files_per_trigger).writeStream
              .foreachBatch(decode_batch(store))
              .option("checkpointLocation", f"{state}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def decoded_table(spark: SparkSession, state: str) -> DataFrame:
    """All rows decoded so far (every committed micro-batch)."""
    store = TableStore(spark, f"{state}/out")
    paths = [store.table_path(r, "rows") for r in store.committed_runs()]
    if not paths:
        return spark.createDataFrame([], DECODED_SCHEMA)
    return spark.read.schema(DECODED_SCHEMA).parquet(*paths)


def stream_decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the message topic under `tables_dir` as a stream until caught up."""
    state = state_root(spark, "stream_decode_messages", tables_dir)
    q = run_decode_stream(spark, table_path(tables_dir, "messages"), state)
    q.awaitTermination()
    if q.exception():
        raise RuntimeError(str(q.exception()))
    return decoded_table(spark, state)
