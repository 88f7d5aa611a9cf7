"""Tell which postings opened, changed or closed, as snapshot messages arrive.

Each message is compared with the one before it that has rows for the same
website. All messages of a micro-batch are compared in one pass, together
with every website's last listing from earlier micro-batches. A listing is kept
as digests of the compared columns, not as texts.

A micro-batch commits its events, the next listings and its quarantined
messages together. One that Spark replays after a failure finds its run
committed, so no event is repeated or missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.operators import messages as M
from snapledger.operators.joins import sized_broadcast
from snapledger.plans.context import state_root
from snapledger.session import checkpoint_root
from snapledger.sources.store import TableStore
from snapledger.sources.tables import table_path
from snapledger.streaming.decode_stream import quarantined
from snapledger.streaming.source import message_stream

COMPARED = ["description", "jobTitle", "location", "postalCode", "postedDate"]
LISTING_SCHEMA = "msg_offset bigint, website string, url string, " + ", ".join(f"{c} array<string>" for c in COMPARED)
EVENT_SCHEMA = "msg_offset bigint, website string, url string, event string, changed array<string>"


def listings(rows: DataFrame) -> DataFrame:
    """Per message, website and url: the set of values in each compared column, as digests."""
    values = lambda c: F.array_sort(F.collect_set(F.coalesce(F.sha2(c, 256), F.lit("null"))))
    return (rows.where(F.col("website").isNotNull() & F.col("url").isNotNull())
            .groupBy("msg_offset", "website", "url").agg(*[values(c).alias(c) for c in COMPARED]))


def compared_listings(new: DataFrame, before: DataFrame) -> DataFrame:
    """Listings with their `_events`; those that no later message of the website replaces have a null `_next_offset`.

    `before` holds the last listing of every website and comes first, then the
    new messages by offset.
    """
    both = before.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    in_turn = Window.partitionBy("website").orderBy("_new", "msg_offset")
    turns = (both.select("website", "_new", "msg_offset").distinct()
             .withColumn("_turn", F.row_number().over(in_turn)).withColumn("_next_offset", F.lead("msg_offset").over(in_turn)))
    of_url = Window.partitionBy("website", "url").orderBy("_turn")
    placed = (both.join(sized_broadcast(turns), ["website", "_new", "msg_offset"])
              .withColumn("_prev", F.lag(F.struct("_turn", *COMPARED)).over(of_url))
              .withColumn("_later", F.lead("_turn").over(of_url)))
    event = lambda offset, name, changed=F.lit(None).cast("array<string>"): F.struct(
        offset.alias("msg_offset"), F.lit(name).alias("event"), changed.alias("changed"))
    here, follows = F.col("msg_offset"), F.coalesce(F.col("_prev._turn") == F.col("_turn") - 1, F.lit(False))
    differing = F.filter(F.array(*[F.when(F.col(c) != F.col(f"_prev.{c}"), c) for c in COMPARED]), lambda c: c.isNotNull())
    stays = F.coalesce(F.col("_later") == F.col("_turn") + 1, F.lit(False))
    found = F.array(F.when(F.col("_new") & ~follows, event(here, "opened")),
                    F.when(follows & (F.size(differing) > 0), event(here, "changed", differing)),
                    F.when(F.col("_next_offset").isNotNull() & ~stays, event(F.col("_next_offset"), "closed")))
    return placed.select(*new.columns, "_next_offset", F.filter(found, lambda e: e.isNotNull()).alias("_events"))


def event_batch(store: TableStore):
    def process(batch: DataFrame, batch_id: int) -> None:
        rid = f"batch{batch_id:09d}"
        if store.is_committed(rid):
            return
        done = store.committed_runs()
        before = store.read(done[-1], "listings") if done else store.spark.createDataFrame([], LISTING_SCHEMA)
        compared = compared_listings(listings(M.ingest_messages(batch)), before).checkpoint()
        w = store.begin(rid)
        w.write(compared.select("website", "url", F.explode("_events").alias("_e"))
                .select("_e.msg_offset", "website", "url", "_e.event", "_e.changed"), "events")
        w.write(compared.where(F.col("_next_offset").isNull()).drop("_next_offset", "_events"), "listings")
        w.write(quarantined(batch), "quarantine")
        w.commit(batch_id=batch_id)
    return process


def run_event_stream(spark: SparkSession, source_path: str, state: str) -> DataFrame:
    """Read the messages that have arrived since the last call; returns all events so far."""
    checkpoint_root(spark)
    store = TableStore(spark, f"{state}/out")
    query = (message_stream(spark, source_path).writeStream.foreachBatch(event_batch(store))
             .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    paths = [store.table_path(r, "events") for r in store.committed_runs()]
    return spark.read.schema(EVENT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], EVENT_SCHEMA)


def stream_posting_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which postings opened, changed or closed with each message of the topic."""
    return run_event_stream(spark, table_path(tables_dir, "messages"), state_root(spark, "stream_posting_events", tables_dir))
