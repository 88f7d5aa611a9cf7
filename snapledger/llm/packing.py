"""Best-fit packing of documents into token sequences by a grouping genetic algorithm.

Documents are tokenized whole, an end token is added, and only what exceeds
the sequence length is cut. Full pieces are sequences already. The others are
dealt into problems of about `PROBLEM_PIECES` pieces. Islands, each a task's
row with its own population, evolve packings of a problem:

* A crossover injects well-filled bins of one parent whole into the other,
  removes the bins that hold any of the same documents, and puts the displaced
  ones back by best fit, longest first.
* A mutation dissolves the emptiest bins and refits their documents.
* After each epoch the best packing of an island migrates to the next one.

An island rests once it reaches the least number of sequences that the total
length allows. Data grows by adding problems, not by enlarging them.

Defined results: a null or empty text has its end token only; repeated rows
are packed separately; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.llm.tokens import vocabulary, worker_tokenizer
from snapledger.session import checkpoint_root

CAPACITY = 4096
END_TOKEN = 1
PROBLEM_PIECES = 5000
ISLANDS = 3
EPOCHS = 3
GENERATIONS = 12
POPULATION = 6
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(bins: list[list[int]], room: list[int], items: list[int], lengths: list[int], capacity: int) -> None:
    """Put each item into the bin it fills most, or into a new one."""
    open_bins = sorted((r, b) for b, r in enumerate(room) if r > 0)
    for item in items:
        length = lengths[item]
        at = bisect_left(open_bins, (length, -1))
        if at == len(open_bins):
            bins.append([item])
            room.append(capacity - length)
            left, chosen = capacity - length, len(bins) - 1
        else:
            left, chosen = open_bins.pop(at)
            left -= length
            bins[chosen].append(item)
            room[chosen] = left
        if left:
            insort(open_bins, (left, chosen))


def fill_quality(room: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better, then fuller ones: the mean square of what each holds."""
    return -len(room), sum((1 - r / capacity) ** 2 for r in room) / max(1, len(room))


class Packing:
    """Bins of items, with the room left in each."""

    def __init__(self, lengths: list[int], capacity: int, bins: list[list[int]], loose: list[int]):
        self.bins = bins
        self.room = [capacity - sum(lengths[i] for i in b) for b in bins]
        best_fit(self.bins, self.room, sorted(loose, key=lengths.__getitem__, reverse=True), lengths, capacity)
        self.quality = fill_quality(self.room, capacity)


def crossover(a: Packing, b: Packing, rng: np.random.Generator, lengths: list[int], capacity: int) -> Packing:
    """`a` with a share of the best-filled bins of `b` injected whole."""
    fullest = np.argsort(b.room, kind="stable")[:max(1, len(b.bins) // 2)]
    injected = [b.bins[k] for k in rng.choice(fullest, max(1, len(fullest) // 3), replace=False)]
    inside = {i for bin_ in injected for i in bin_}
    kept, loose = [], []
    for bin_ in a.bins:
        if inside.isdisjoint(bin_):
            kept.append(list(bin_))
        else:
            loose += [i for i in bin_ if i not in inside]
    return Packing(lengths, capacity, kept + [list(x) for x in injected], loose)


def mutated(a: Packing, rng: np.random.Generator, lengths: list[int], capacity: int) -> Packing:
    """`a` without its emptiest bins and a few others; their items are refitted."""
    count = max(2, len(a.bins) // 20)
    gone = {*np.argsort(a.room, kind="stable")[-count:].tolist(), *rng.integers(0, len(a.bins), count).tolist()}
    loose = [i for k in gone for i in a.bins[k]]
    return Packing(lengths, capacity, [list(x) for k, x in enumerate(a.bins) if k not in gone], loose)


def numbered(bins: np.ndarray) -> list[list[int]]:
    """Bins as lists of items, from each item's bin number."""
    order = np.argsort(bins, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(bins[order])) + 1)]


def evolve(lengths: np.ndarray, seed: int, elites: list[np.ndarray], capacity: int = CAPACITY) -> np.ndarray:
    """Each item's bin number in the best packing found from the given elites."""
    sizes, rng = lengths.tolist(), np.random.default_rng(seed)
    least = -(-sum(sizes) // capacity)
    people = [Packing(sizes, capacity, numbered(e), []) for e in elites]
    if not people:
        people = [Packing(sizes, capacity, [], list(range(len(sizes))))]
    best = max(people, key=lambda p: p.quality)
    if len(best.bins) > least:
        while len(people) < POPULATION:
            people.append(mutated(people[len(people) % len(elites or [0])], rng, sizes, capacity))
        for _ in range(GENERATIONS):
            people.sort(key=lambda p: p.quality, reverse=True)
            best = people[0]
            if len(best.bins) == least:
                break
            half = people[:POPULATION // 2]
            pick = lambda: half[int(rng.integers(len(half)))]
            people = half + [mutated(crossover(pick(), pick(), rng, sizes, capacity), rng, sizes, capacity)
                             for _ in range(POPULATION - len(half))]
        best = max(people, key=lambda p: p.quality)
    out = np.zeros(len(sizes), np.int64)
    for number, items in enumerate(best.bins):
        out[items] = number
    return out


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids, the end token included, cut into pieces of at most `capacity`."""
    spec = vocabulary(tokenizer_file)
    end = np.array([END_TOKEN], "<u4").tobytes()

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = worker_tokenizer(spec)
        for frame in frames:
            rows = []
            for doc_id, ids in zip(frame["doc_id"], tokenizer.encode(frame["text"].tolist())):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, PIECES)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to rows with a `length` of at most `capacity`."""
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    problems = max(1, round(pieces.where(F.col("length") < capacity).count() / PROBLEM_PIECES))
    fields = [c for c in pieces.columns]
    full = (pieces.where(F.col("length") >= capacity)
            .withColumn("sequence_id", -1 - F.col("_row")).withColumn("offset", F.lit(0).cast("long")))
    islands = (pieces.where(F.col("length") < capacity)
               .groupBy(F.pmod(F.xxhash64("_row"), F.lit(problems)).alias("problem"))
               .agg(F.array_sort(F.collect_list(F.struct("_row", *[c for c in fields if c != "_row"]))).alias("items"))
               .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))))

    @F.pandas_udf("array<long>")
    def epoch(lengths: pd.Series, seeds: pd.Series, own: pd.Series, guest: pd.Series) -> pd.Series:
        return pd.Series([evolve(np.asarray(n), int(s), [np.asarray(e) for e in (a, b) if e is not None], capacity)
                          for n, s, a, b in zip(lengths, seeds, own, guest)])

    ring = Window.partitionBy("problem").orderBy("island")
    nobody = F.lit(None).cast("array<long>")
    state = islands.repartition("problem", "island").withColumn("best", nobody).withColumn("guest", nobody)
    for number in range(EPOCHS):
        seed = F.abs(F.hash("problem", "island", F.lit(number)).cast("long"))
        state = state.withColumn("best", epoch(F.col("items.length"), seed, "best", "guest"))
        last = F.last_value("best").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        state = state.withColumn("guest", F.coalesce(F.lag("best").over(ring), last))
    winner = Window.partitionBy("problem").orderBy(F.array_max("best"), "island")
    placed = (state.withColumn("_n", F.row_number().over(winner)).where(F.col("_n") == 1)
              .select("problem", F.explode(F.arrays_zip("items", "best")).alias("i"))
              .select("i.items.*", (F.col("problem") * F.lit(1 << 32) + F.col("i.best")).alias("sequence_id")))
    before = Window.partitionBy("sequence_id").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
    return placed.unionByName(full).drop("_row")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The pieces of all documents and their places in sequences of 4096 tokens."""
    return pack(token_pieces(docs, tokenizer_file))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 4096 tokens as the search finds."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
