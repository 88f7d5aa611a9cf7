"""Mixing sources to target weights with Sainte-Lague apportionment.

Every source gets a target in words. Sources are split into shards of
documents, ordered by a seeded hash and cut into blocks of equal length.
Blocks are then handed out like seats in a parliament: one after the other to
the highest quotient weight / (2 * seats + 1), first among sources, then among
the shards of a source. A shard with fewer seats than blocks takes a seeded
run of its blocks; one with more takes all its blocks, and a seeded run of
them once more. As a run covers documents in hashed order, nearly all of them
are taken whole.

Everything is joins, windows and arithmetic on one small row per document.
Windows are bounded: a shard holds about `SHARD_DOCS` documents.

Defined results: a null text has no words, and none are taken; a source
without words has target 0; a null source is a source of its own, last in
order; repeated rows are separate documents of the same length; an empty
table gives an empty result. The same rows and seed give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.session import checkpoint_root

SPACES = r"\x20\x09-\x0D"
BLOCK_WORDS = 32
SHARD_DOCS = 20_000


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add `target` to one row per source (source, source_size).

    The sources, in code point order, take the repeating `weights` and share
    `share` times all words. None gets over `most` times its own size; what is
    left over goes to the others by weight. Sources are filled up in the order
    in which they reach that limit, so one pass finds the common level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")))
    limit = most * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levels = (weighed.withColumn("level", left / F.sum("weight").over(after))
              .withColumn("full", F.col("level") * F.col("weight") >= limit))
    common = F.max(F.when(~F.col("full"), F.struct(-limit / F.col("weight"), F.col("level")))).over(everything)
    return (levels.withColumn("common", common["level"])
            .withColumn("target", F.when(F.col("full"), limit).otherwise(F.col("common") * F.col("weight")))
            .drop("weight", "level", "full", "common"))


def apportion(parties: DataFrame, group: Sequence[str], name: str, weight: Column, seats: Column) -> DataFrame:
    """Add `seats` to the parties: whole numbers by highest quotients, within each group.

    `seats` is the group's number to hand out. With n parties no result lies
    further from its exact share than half of n times that share, and one, so
    only quotients in that range are compared; the seats below it are certain.
    """
    own = Window.partitionBy(*group)
    total = F.sum("_weight").over(own)
    part = F.when(total > 0, F.col("_weight") / total).otherwise(0.0)
    reach = part * F.count(F.lit(1)).over(own) / 2 + 1
    ranged = (parties.withColumn("_weight", weight.cast("double")).withColumn("_all", seats.cast("long"))
              .withColumn("_sure", F.greatest(F.lit(0), F.floor(part * F.col("_all") - reach)).cast("long"))
              .withColumn("_most", F.ceil(part * F.col("_all") + reach).cast("long"))
              .withColumn("_open", F.col("_all") - F.sum("_sure").over(own)))
    quotient = F.col("_weight") / (2 * F.col("_seat") + 1)
    highest = Window.partitionBy(*group).orderBy(quotient.desc(), F.col(name).asc_nulls_last())
    won = (ranged.withColumn("_seat", F.explode(F.sequence("_sure", "_most")))
           .withColumn("_won", (F.row_number().over(highest) <= F.col("_open")) & (F.col("_weight") > 0)))
    kept = [F.first(c).alias(c) for c in parties.columns if c not in (*group, name)]
    return (won.groupBy(*dict.fromkeys([*group, name]))
            .agg(*kept, (F.first("_sure") + F.sum(F.col("_won").cast("long"))).alias("seats")))


def mix(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 17) -> DataFrame:
    """What the mix takes of each document of `sizes` (doc_id, source, size).

    Adds source_size, target, copies (how often the whole document is taken),
    extra_from and extra_words (a run of its words taken once more) and taken
    (all words taken).
    """
    checkpoint_root(sizes.sparkSession)
    sizes = sizes.select("doc_id", "source", "size").checkpoint()
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")),
                             weights, share, most)
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    in_source = sizes["source"].eqNullSafe(sources["source"])
    shard = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), F.ceil(F.col("docs") / SHARD_DOCS))
    dealt = (sizes.join(sources, in_source).drop(sources["source"]).withColumn("shard", shard)
             .withColumn("order", order))
    shards = (dealt.groupBy("source", "shard")
              .agg(F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"),
                   F.first("target").alias("target"))
              .where(F.col("shard_size") > 0)
              .withColumn("blocks", F.greatest(F.lit(1), F.round(F.col("shard_size") / BLOCK_WORDS)).cast("long")))
    wanted = shards.groupBy("source").agg(
        (F.sum("blocks") * F.first("target") / F.first("source_size")).alias("wanted"))
    all_seats = F.round(F.sum("wanted").over(Window.partitionBy()))
    by_source = apportion(wanted.withColumn("all", all_seats).withColumn("one", F.lit(1)), ["one"], "source",
                          F.col("wanted"), F.col("all")).select("source", F.col("seats").alias("source_seats"))
    quotas = apportion(
        shards.join(by_source, shards["source"].eqNullSafe(by_source["source"])).drop(by_source["source"]),
        ["source"], "shard", F.col("blocks"), F.col("source_seats"))
    seats = F.least("seats", F.floor(most * F.col("blocks")))
    again = F.pmod(seats, F.col("blocks"))
    first = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.col("blocks") - again + 1)
    edge = lambda block: F.floor(block * F.col("shard_size") / F.col("blocks"))
    runs = quotas.select(F.col("source").alias("q_source"), F.col("shard").alias("q_shard"),
                         F.floor(seats / F.col("blocks")).alias("copies"),
                         edge(first).alias("run_from"), edge(first + again).alias("run_to"))
    placed = dealt.withColumn("end", F.sum("size").over(
        Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, 0)))
    begin = F.col("end") - F.col("size")
    joined = placed.join(runs, F.col("source").eqNullSafe(F.col("q_source")) & (F.col("shard") == F.col("q_shard")), "left")
    extra = F.greatest(F.lit(0), F.least("end", "run_to") - F.greatest(begin, "run_from"))
    return (joined.withColumn("copies", F.coalesce("copies", F.lit(0)))
            .withColumn("extra_words", F.coalesce(F.when(F.col("size") > 0, extra), F.lit(0)).cast("long"))
            .withColumn("extra_from", F.greatest(F.lit(0), F.col("run_from") - begin).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", "extra_from", "extra_words",
                    (F.col("copies") * F.col("size") + F.col("extra_words")).alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of `docs` for each time a document is taken.

    A document taken in part keeps that run of words, with the white space
    after each. Its row's n_chars, if there is one, is that of the new text.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = (mix(sized, **options).where(F.col("taken") > 0)
            .select(F.struct("doc_id", "source", "size").alias("_key"), F.struct("copies", "extra_from", "extra_words").alias("_take"))
            .groupBy("_key").agg(F.max("_take").alias("_take")))
    key = F.to_json(F.struct("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = plan.select(F.to_json("_key").alias("_mix_key"), F.col("_take").alias("_mix_take"))
    rows = docs.join(taken, key == F.col("_mix_key"))
    take = F.col("_mix_take")
    words = F.regexp_extract_all("text", F.lit(f"[^{SPACES}]+[{SPACES}]*"), F.lit(0))
    size = word_count(F.col("text"))
    part = F.when(take["extra_words"] == size, F.col("text")).when(
        take["extra_words"] > 0,
        F.array_join(F.slice(words, (take["extra_from"] + 1).cast("int"), take["extra_words"].cast("int")), ""))
    texts = F.array_compact(F.concat(F.array_repeat(F.col("text"), take["copies"].cast("int")), F.array(part)))
    out = rows.withColumn("_mix_text", F.explode(texts))
    new = {"text": F.col("_mix_text"), "n_chars": F.char_length("_mix_text").cast("long")}
    return out.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when the sources are mixed 5 : 2 : 1 to 150% of their words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken")
