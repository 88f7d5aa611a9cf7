"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Terms are lower-cased words, the first five and seven letters of longer ones,
and how densely each of these is repeated. Those whose document frequency differs clearly between toxic and other
examples make up the vocabulary. A document is compared with all examples
through a block-max inverted index: examples lie in blocks, each block knows
the highest weight it has for a term, and blocks are visited in the order of
the score they could reach until none can enter the nearest `NEIGHBOURS`. The
result is that of a full comparison.

Neighbours vote with their cosine. The votes are mapped to frequencies of
the label by isotonic regression over the examples' own votes, each without
itself, so a score of 0.8 means that about 80% of such texts are toxic.

Defined results: a text without a vocabulary term, null and empty ones too,
gets the frequency among examples without votes; without examples all scores
are 0. Examples with a null label or text are left out. Whole texts count.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.session import checkpoint_root

EXAMPLES = 10_000
VOCABULARY = 4096
NEIGHBOURS = 15
BLOCK = 64
PREFIXES = (5, 7)
CLEAR = 7.0  # standard errors between the two document frequencies
WORD = re.compile(r"[^\W\d_]+")


def terms(text: str | None) -> Counter:
    """How often each term occurs, and once each rate that a repeated term reaches.

    `term#k` stands for at least 2^k in 1000 words, from k = 3 on.
    """
    words = Counter(WORD.findall((text or "").lower()))
    found = Counter(words)
    for word, count in words.items():
        for n in PREFIXES:
            if len(word) > n:
                found[word[:n] + "-"] += count
    per_thousand = 1000 / max(50, words.total())
    for term, count in list(found.items()):
        if count > 1:
            for k in range(3, int(math.log2(max(1, count * per_thousand))) + 1):
                found[f"{term}#{k}"] = 1
    return found


class Examples:
    """Labelled examples in a block-max inverted index."""

    def __init__(self, ids: list, labels: list[int], counts: list[dict[str, int]], weights: dict[str, float]):
        """`counts` holds each example's vocabulary terms, `weights` the vocabulary's inverse document frequencies."""
        self.column = {t: k for k, t in enumerate(sorted(weights))}
        self.idf = np.array([weights[t] for t in self.column], np.float64)
        vectors = [self.vector(c) for c in counts]
        order = sorted(range(len(ids)), key=lambda i: (vectors[i][0][np.argsort(-vectors[i][1])].tolist(), ids[i]))
        self.ids, self.labels = [ids[i] for i in order], np.array([labels[i] for i in order], np.float64)
        self.vectors = [vectors[i] for i in order]
        self.highest = np.zeros((-(-len(ids) // BLOCK), len(self.column)), np.float64)
        postings: dict[tuple[int, int], list] = {}
        for i, (columns, values) in enumerate(self.vectors):
            np.maximum.at(self.highest[i // BLOCK], columns, values)
            for column, value in zip(columns.tolist(), values.tolist()):
                postings.setdefault((i // BLOCK, column), []).append((i % BLOCK, value))
        self.postings = {k: (np.array([p for p, _ in v]), np.array([w for _, w in v])) for k, v in postings.items()}
        self.votes, self.rates = np.zeros(1), np.zeros(1)
        if ids:
            self._calibrate()

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Columns and weights of unit length."""
        known = [(self.column[t], n) for t, n in counts.items() if t in self.column]
        columns = np.array([c for c, _ in known], np.int64)
        values = (1 + np.log(np.array([n for _, n in known], np.float64))) * self.idf[columns]
        return columns, values / (np.linalg.norm(values) or 1.0)

    def nearest(self, vector: tuple[np.ndarray, np.ndarray], size: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """(cosine, example) of the nearest examples, ties by place; those with nothing in common are left out."""
        columns, values = vector
        if not len(columns):
            return []
        reach = self.highest[:, columns] @ values + 1e-9
        best: list[tuple[float, int]] = []
        for block in np.argsort(-reach, kind="stable").tolist():
            if reach[block] <= 1e-9 or len(best) == size and reach[block] < -best[-1][0]:
                break
            scores = np.zeros(BLOCK)
            for column, value in zip(columns.tolist(), values.tolist()):
                if (block, column) in self.postings:
                    places, weights = self.postings[block, column]
                    scores[places] += value * weights
            scores = scores.round(9)
            best = sorted(best + [(-scores[k], block * BLOCK + k) for k in np.flatnonzero(scores).tolist()])[:size]
        return [(-score, i) for score, i in best]

    def vote(self, near: list[tuple[float, int]]) -> float:
        """Share of the cosine held by toxic neighbours; -1 without neighbours."""
        total = sum(c for c, _ in near)
        return sum(c * self.labels[i] for c, i in near) / (total + 0.25) if near else -1.0

    def _calibrate(self) -> None:
        votes = np.array([self.vote([n for n in self.nearest(v, NEIGHBOURS + 1) if n[1] != i][:NEIGHBOURS])
                          for i, v in enumerate(self.vectors)])
        pools: list[list[float]] = []  # highest vote, labels, count
        for v in np.unique(votes):
            labels = self.labels[votes == v]
            pools.append([v, labels.sum(), len(labels)])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                high, toxic, count = pools.pop()
                pools[-1] = [high, pools[-1][1] + toxic, pools[-1][2] + count]
        self.votes = np.array([p[0] for p in pools])
        self.rates = np.array([p[1] / p[2] for p in pools])

    def score(self, text: str | None) -> tuple[float, list]:
        """The calibrated score and the ids of the nearest examples."""
        near = self.nearest(self.vector(terms(text)))
        at = min(int(np.searchsorted(self.votes, self.vote(near))), len(self.rates) - 1)
        return float(self.rates[at]), [self.ids[i] for _, i in near]


def learn_examples(docs: DataFrame, labels: DataFrame) -> Examples:
    """Examples from the texts of `docs` (doc_id, text) and their `labels` (doc_id, toxic: 0 or 1).

    At most `EXAMPLES` labels are used, those with the least hash of their id,
    so what every task holds in memory is bounded. They are chosen before the
    texts are read, so only the texts of the examples are shuffled.
    """
    checkpoint_root(docs.sparkSession)
    taken = (labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.min("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES))
    sample = (docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(taken), "doc_id")
              .dropDuplicates(["doc_id"]).repartition("doc_id").checkpoint())
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = Counter((t, y) for text, y in zip(frame["text"], frame["toxic"]) for t in terms(text))
            yield pd.DataFrame([(t, n * y, n * (1 - y)) for (t, y), n in seen.items()], columns=["term", "a", "b"])

    share_a, share_b = F.col("a") / max(1, toxic), F.col("b") / max(1, clean)
    share = (F.col("a") + F.col("b")) / max(1, toxic + clean)
    error = F.sqrt(share * (1 - share) * (1 / max(1, toxic) + 1 / max(1, clean)))
    vocabulary = (sample.mapInPandas(counted, "term string, a long, b long")
                  .groupBy("term").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
                  .where((F.col("a") + F.col("b") >= 3) & (share < 1))
                  .withColumn("apart", F.abs(share_a - share_b) / error).where(F.col("apart") >= CLEAR)
                  .orderBy(F.desc("apart"), "term").limit(VOCABULARY)
                  .select("term", F.log(1 / share).alias("idf")).collect())
    weights = {r.term: r.idf for r in vocabulary}

    def reduced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = [{t: n for t, n in terms(text).items() if t in weights} for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"],
                                "terms": [list(c) for c in own], "counts": [list(c.values()) for c in own]})

    rows = sample.mapInPandas(reduced, "doc_id long, toxic int, terms array<string>, counts array<long>").collect()
    return Examples([r.doc_id for r in rows], [r.toxic for r in rows], [dict(zip(r.terms, r.counts)) for r in rows], weights)


def toxicity(text: Column, examples: Examples) -> Column:
    """struct<score, evidence> of a text column; evidence holds the ids of the nearest examples."""
    @F.pandas_udf("score double, evidence array<long>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([examples.score(t) for t in texts], columns=["score", "evidence"])

    return scored(text)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("toxic").cast("int"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    examples = learn_examples(docs, labels.where(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        toxicity(F.col("text"), examples).alias("t"))
            .select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.evidence"))
