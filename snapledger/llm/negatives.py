"""Hard negatives for contrastive training, by exact integer inner products.

Components are rounded down to multiples of 1/256, so a score is an integer.
Scores of a block of anchors against a block of rows come from matrix products
in float32, one for each of a few small primes: the factors are residues
between -p/2 and p/2, which keeps every sum below 2^24, where float32 is still
exact. The Chinese remainder theorem turns the residues of a score into its
signed value. There are as many primes as the longest vectors in the data need.

The search reads the rows twice for each batch of anchors. The first pass finds
each anchor's positives, the best rows of its own label. The second one finds,
for each positive, the best rows of other labels whose scores lie in the window
below the positive's score. A task keeps the best few of its own rows, so only
those are shuffled, and no label is gathered in one place. A batch of anchors
has about `BATCH_VALUES` components; with more anchors there are more batches.

Defined results: a row without id, label or vector, or with a null or
non-finite component, takes no part; missing components at the end of a shorter
vector count as zero; ties go to the smaller id; rows with an anchor's id are
never its positives; an anchor id on several rows is searched for each of them;
without anchors the result is empty. Vectors longer than 2^17 are an error, as
their scores would not be exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
BATCH_VALUES = 4_000_000
BLOCK_ANCHORS = 512
BLOCK_ROWS = 4096
EXACT_FLOAT = 1 << 24
NONE = np.iinfo(np.int64).min
FOUND = "anchor long, slot long, vec_id long, score long"


def residue_primes(dimensions: int, largest: int) -> list[int]:
    """Odd primes whose product tells all scores from -largest to largest apart.

    They are the greatest for which a sum of products of centred residues stays exact.
    """
    primes: list[int] = []
    product, p = 1, 2 * int((EXACT_FLOAT / max(1, dimensions)) ** 0.5) + 1
    p = min(p, 1 << 12) | 1
    while product <= 2 * largest:
        p -= 2
        if p < 3:
            raise ValueError("the vectors have too many components for exact scores")
        if dimensions * (p // 2) ** 2 < EXACT_FLOAT and all(p % q for q in range(3, int(p ** 0.5) + 1, 2)):
            primes.append(p)
            product *= p
    return primes or [3]


def residues(values: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The integers modulo each prime, as float32 between -p/2 and p/2."""
    return [((values + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_scores(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Signed inner products of all rows of `a` and `b`, from products modulo each prime."""
    value, product = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for left, right, p in zip(a, b, primes):
        rest = (left @ right.T).astype(np.int64)
        # The next digit lifts the value so far to one that leaves `rest` modulo p as well.
        digit = (rest - value) % p * pow(product, -1, p) % p
        value += product * digit
        product *= p
    value[value > product // 2] -= product
    return value


def integer_rows(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(ids, labels, components) of at most `BLOCK_ROWS` rows at a time, ordered by id."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            ids, labels, vectors = batch.slice(at, BLOCK_ROWS).columns
            ids, labels = ids.to_numpy(), labels.to_numpy()
            sizes = vectors.value_lengths().to_numpy()
            values = np.zeros((len(ids), dimensions))
            values[np.arange(dimensions) < sizes[:, None]] = vectors.flatten().to_numpy()
            order = np.argsort(ids, kind="stable")
            yield ids[order], labels[order], np.floor(SCALE * values[order]).astype(np.int64)


def keep_best(kept: tuple[np.ndarray, np.ndarray], ids: np.ndarray, scores: np.ndarray) -> None:
    """Merge new candidates into the best ones kept so far (last axis: greatest score, then smallest id)."""
    all_ids, all_scores = np.concatenate([kept[0], ids], -1), np.concatenate([kept[1], scores], -1)
    order = np.lexsort((all_ids, -all_scores.astype(np.float64)), axis=-1)[..., :kept[0].shape[-1]]
    kept[0][...] = np.take_along_axis(all_ids, order, -1)
    kept[1][...] = np.take_along_axis(all_scores, order, -1)


def search(rows: DataFrame, anchors: dict, primes: list[int], wanted: int, same_label: bool,
           ceilings: np.ndarray, floors: np.ndarray) -> DataFrame:
    """Per anchor and slot, each task's `wanted` best rows with a score from floor to ceiling.

    `ceilings` and `floors` have a row for each anchor and a column for each slot.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, ceilings, floors))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, high, low = shared.value
        count, slots = high.shape
        found = np.zeros((count, slots, wanted), np.int64), np.full((count, slots, wanted), NONE)
        left = residues(own["values"], primes)
        for ids, labels, values in integer_rows(batches, own["values"].shape[1]):
            right, n = residues(values, primes), len(ids)
            for at in range(0, count, BLOCK_ANCHORS):
                part = slice(at, at + BLOCK_ANCHORS)
                # One number orders rows by score, then by id. Rows that can't be chosen come first.
                keys = exact_scores([x[part] for x in left], right, primes) * n + np.arange(n - 1, -1, -1)
                allowed = (labels == own["labels"][part, None]) == same_label
                if same_label:
                    allowed &= ids != own["ids"][part, None]
                keys[~allowed] = NONE
                keys.sort(axis=1)
                for slot in range(slots):
                    below = (keys < ((high[part, slot] + 1) * n)[:, None]).sum(1)
                    places = below[:, None] - 1 - np.arange(min(wanted, n))
                    chosen = np.take_along_axis(keys, places.clip(0), 1)
                    scores, places_back = np.divmod(chosen, n)
                    fits = (places >= 0) & (chosen != NONE) & (scores >= low[part, slot, None])
                    keep_best((found[0][part, slot], found[1][part, slot]),
                              ids[n - 1 - places_back], np.where(fits, scores, NONE))
        anchor, slot, place = np.nonzero(found[1] != NONE)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (
            anchor, slot, found[0][anchor, slot, place], found[1][anchor, slot, place])],
            ["anchor", "slot", "vec_id", "score"])

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInArrow(best, FOUND).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= wanted))


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5,
                   window: tuple[int, int] = (80, 100)) -> DataFrame:
    """Negatives for each pair of an anchor and one of its positives.

    `vectors` has vec_id, label and embedding; rows for which `anchor` is true
    are searched for. `window` gives the least and the greatest score of a
    negative in percent of the positive's. Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    columns = [F.col(c).cast(t).alias(c) for c, t in (("vec_id", "long"), ("label", "long"), ("embedding", "array<double>"))]
    rows, asked = valid.select(columns), valid.where(anchor).select(columns)
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * SCALE).cast("double"), 2))
    largest, dimensions = rows.agg(F.max(length), F.max(F.size("embedding"))).first()
    if largest is not None and largest >= SCALE ** 2 * 2.0 ** 34:
        raise ValueError("vectors longer than 2^17 have no exact scores")
    batches = max(1, -(-asked.count() * max(1, dimensions or 1) // BATCH_VALUES))
    results = []
    for number in range(batches):
        batch = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == number).toArrow()
        if batch.num_rows:
            results.append(_of_batch(rows, batch, dimensions, residue_primes(dimensions, int(largest)),
                                     positives, negatives, window))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, results)


def _of_batch(rows: DataFrame, batch: pa.Table, dimensions: int, primes: list[int], positives: int, negatives: int,
              window: tuple[int, int]) -> DataFrame:
    """The hard negatives of one batch of anchors."""
    parts = list(integer_rows(iter(batch.combine_chunks().to_batches()), dimensions))
    ids, labels, values = (np.concatenate(x) for x in zip(*parts))
    anchors = {"ids": ids, "labels": labels, "values": values}
    limit = np.full((len(ids), 1), 1 << 50)
    own = search(rows, anchors, primes, positives, True, limit, -limit).toArrow().to_pydict()
    positive_ids = np.zeros((len(ids), positives), np.int64)
    high = np.full((len(ids), positives), -(1 << 50))
    place = np.array(own["anchor"], np.int64), np.array(own["rank"], np.int64) - 1
    positive_ids[place], high[place] = own["vec_id"], own["score"]
    low, top = -(-high * window[0] // 100), high * window[1] // 100
    low[high == -(1 << 50)] = 1 << 50
    found = search(rows, anchors, primes, negatives, False, top, low)
    pairs = rows.sparkSession.createDataFrame(pa.table({
        "anchor": place[0], "slot": place[1], "anchor_id": ids[place[0]],
        "positive_id": positive_ids[place], "positive_score": high[place]}))
    return found.join(F.broadcast(pairs), ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
