"""Language identification by rank-order profiles.

A language's profile lists its most frequent n-grams of one to five letters,
most frequent first. A document gets the same kind of list, and the
out-of-place distance adds up how far each of its n-grams stands from its
place in the profile; an n-gram the profile lacks counts as a whole profile
length. The nearest profile names the language.

Words are runs of letters, lower-cased; an n-gram may begin or end with the
space beside a word, but doesn't reach across it.

Defined results: a null text, or one without a letter, is `und` with score 0,
as is every text if no labelled text was given. Ties between languages go to
the first by name; a text that shares no n-gram with any profile gets that one
too, with score 0. The whole text counts, however long.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.operators.joins import sized_broadcast
from snapledger.session import checkpoint_root

UNKNOWN = "und"
PROFILE_SIZE = 400
LONGEST_GRAM = 5
HELD_GRAMS = 1 << 20
CLEAR = 0.9  # score from which a text counts as in another language than it is labelled with
MIX = np.uint64(0x9E3779B97F4A7C15)
SPACE = 32


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for every n-gram of every word, repeats included."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = letter_table()[codes]
    if not letters.any():
        return np.zeros(0, np.uint64)
    codes = np.concatenate(([SPACE], np.where(letters, codes, SPACE), [SPACE])).astype(np.uint64)
    gap = codes == SPACE
    keep = ~(gap[1:] & gap[:-1])  # one space between words
    codes, gap = codes[1:][keep], gap[1:][keep]
    if not gap[0]:
        codes, gap = np.concatenate(([np.uint64(SPACE)], codes)), np.concatenate(([True], gap))
    found, rolling = [codes[~gap]], codes
    within = np.ones(len(codes), bool)  # no space between first and last letter
    for n in range(2, LONGEST_GRAM + 1):
        if len(codes) < n:
            break
        rolling = rolling[:-1] * MIX + codes[n - 1:]
        within = within[:-1] if n == 2 else within[:-1] & ~gap[n - 2:-1]
        found.append(rolling[within])
    return np.concatenate(found)


def most_frequent(hashes: np.ndarray, size: int) -> np.ndarray:
    """The `size` most frequent values, most frequent first, ties by value."""
    return highest(*np.unique(hashes, return_counts=True), size)


def highest(values: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The `size` values of the highest counts; `values` are sorted."""
    if len(counts) > size:
        enough = counts >= np.partition(counts, -size)[-size]
        values, counts = values[enough], counts[enough]
    return values[np.argsort(-counts, kind="stable")[:size]]


def counted_grams(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts, sorted, and their counts.

    Repeats are counted every `HELD_GRAMS` n-grams, so that memory is needed
    for the distinct ones only.
    """
    values, counts, held, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0
    for hashes in chain(map(gram_hashes, texts), [None]):
        if hashes is not None:
            held.append(hashes)
            size += len(hashes)
        if held and (hashes is None or size >= HELD_GRAMS):
            new, n = np.unique(np.concatenate(held), return_counts=True)
            both = np.concatenate([counts, n])
            values, place = np.unique(np.concatenate([values, new]), return_inverse=True)
            counts = np.zeros(len(values), np.int64)
            np.add.at(counts, place, both)
            held, size = [], 0
    return values, counts


class Profiles:
    """Ranks of the n-grams of all languages in one table, to look up a document at once."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.concatenate([np.zeros(0, np.uint64), *profiles.values()]))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int32)
        for k, name in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how clearly it is nearer than the others, from 0 to 1."""
        own = most_frequent(gram_hashes(text), PROFILE_SIZE)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        ranks = self.ranks[at]
        away = np.where(ranks < 0, PROFILE_SIZE, np.abs(ranks - np.arange(len(own))[:, None]))
        distance = away.mean(axis=0) / PROFILE_SIZE
        if distance.min() >= 1:
            return self.languages[0], 0.0
        nearness = np.exp((distance.min() - distance) * 40)
        return self.languages[int(distance.argmin())], float(1 / nearness.sum())


def learn_profiles(labelled: DataFrame, per_language: int = 1000) -> Profiles:
    """Profiles from the columns doc_id, text and lang; rows without a text or lang are left out.

    They are learned from at most `per_language` documents of each language,
    taken by a hash of the id, so the cost of learning doesn't grow with the
    table.
    """
    checkpoint_root(labelled.sparkSession)
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = sized_broadcast(known.groupBy("lang").count())
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_007))
    order = Window.partitionBy("lang").orderBy(spread, "doc_id")
    # Twice the share needed is enough to rank, so a frequent language doesn't fill one task.
    near = spread * F.col("count") <= 2.0 * per_language * 1_000_000_007
    taken = (known.select("lang", "doc_id").join(languages, "lang").where(near)
             .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language)
             .select("lang", "doc_id").distinct().checkpoint())
    sample = known.select("lang", "doc_id", "text").join(sized_broadcast(taken), ["lang", "doc_id"])

    def profile(rows: pd.DataFrame) -> pd.DataFrame:
        top = highest(*counted_grams(rows["text"]), PROFILE_SIZE)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "rank": np.arange(len(top)), "gram": top.view(np.int64)})

    found = sample.groupBy("lang").applyInPandas(profile, "lang string, rank long, gram long").toPandas()
    return Profiles({name: rows.sort_values("rank")["gram"].to_numpy(np.int64).view(np.uint64)
                     for name, rows in found.groupby("lang")})


def language_of(text: Column, profiles: Profiles) -> Column:
    """struct<lang, score> of a text column."""
    @F.pandas_udf("lang string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.classify(t) for t in texts], columns=["lang", "score"])

    return classify.asNondeterministic()(text)  # so that a filter on the result doesn't classify each text again


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose text has a letter and isn't clearly in another language than their `lang`.

    A missing `lang` is filled by the profiles. If no document has one, it stays null.
    """
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return written
    found = written.withColumn("_found", language_of(F.col("text"), profiles))
    other = (F.col("lang") != F.col("_found.lang")) & (F.col("_found.score") >= CLEAR)
    return (found.where(~F.coalesce(other, F.lit(False)))
            .withColumn("lang", F.coalesce("lang", "_found.lang")).drop("_found"))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = learn_profiles(docs.where(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        language_of(F.col("text"), profiles).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))
