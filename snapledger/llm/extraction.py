"""Main text of web pages by a linear-chain conditional random field.

A page is a chain of leaf blocks. Each is described by the tags and class
names around it and by the shape of its text: length, share of links, closing
punctuation. The field weighs these features and the step from one block to
the next; Viterbi decoding finds the most likely labelling of the whole page.

It is learned on labelled pages by maximum likelihood (see `sample_pages`), once
for each driver program, and sent to the tasks: a few hundred weights.

Defined results: a null or empty page, or one without an article, gives the
empty text; broken markup is read as far as it goes; repeated rows give
repeated results; every page is read whole.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.blocks import Block, leaf_blocks
from snapledger.llm.sample_pages import labelled_pages


def features(block: Block) -> list[str]:
    """Names of the features that hold for a block."""
    text, length = block.text, len(block.text)
    links = min(4, 4 * block.linked // length) if length else 0
    size = min(8, length.bit_length())
    out = ["any", f"size {size}", f"links {links}", "ends" if text[-1] in ".!?…。:;\"”»" else "open"]
    out += [f"in {t}" for t in set(block.tags)] + [f"at {block.tags[-1] if block.tags else '-'}"]
    out += [f"name {n}" for n in block.names]
    if text[0] in "©®":
        out.append("copyright")
    return out


class ChainField:
    """Two labels: 0 other, 1 main text."""

    def __init__(self, pages: list[tuple[list[Block], list[int]]], steps: int = 100, rate: float = 0.15, penalty: float = 1e-3):
        named = [[features(b) for b in blocks] for blocks, _ in pages]
        self.index = {f: k for k, f in enumerate(sorted({f for page in named for block in page for f in block}))}
        self.weights = np.zeros((len(self.index), 2))
        self.moves = np.zeros((2, 2))
        self._fit(named, [np.array(labels) for _, labels in pages], steps, rate, penalty)

    def _fit(self, named: list[list[list[str]]], labels: list[np.ndarray], steps: int, rate: float, penalty: float) -> None:
        """Maximum likelihood by Adam; all pages are run through at once, padded to the longest."""
        longest, count = max(map(len, named)), len(named)
        where = np.array([(p, t, self.index[f]) for p, page in enumerate(named) for t, b in enumerate(page) for f in b])
        real = np.arange(longest) < np.array([len(page) for page in named])[:, None]
        truth = np.zeros((count, longest, 2))
        for p, y in enumerate(labels):
            truth[p, np.arange(len(y)), y] = 1
        true_moves = np.einsum("pti,ptj->ij", truth[:, :-1], truth[:, 1:])
        state = [[np.zeros_like(x), np.zeros_like(x)] for x in (self.weights, self.moves)]
        for step in range(1, steps + 1):
            scores = np.zeros((count, longest, 2))
            np.add.at(scores, (where[:, 0], where[:, 1]), self.weights[where[:, 2]])
            ahead, back = scores.copy(), np.zeros_like(scores)
            for t in range(1, longest):
                ahead[:, t] += np.where(real[:, t, None], np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves, axis=1), 0)
            for t in range(longest - 2, -1, -1):
                after = np.logaddexp.reduce(self.moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
                back[:, t] = np.where(real[:, t + 1, None], after, 0)
            total = np.logaddexp.reduce(ahead + back, axis=2, keepdims=True)
            own = np.exp(ahead + back - total) * real[..., None]
            pair = np.exp(ahead[:, :-1, :, None] + self.moves + (scores + back)[:, 1:, None, :] - total[:, :-1, :, None])
            slopes = [np.zeros_like(self.weights), true_moves - (pair * real[:, 1:, None, None]).sum(axis=(0, 1))]
            np.add.at(slopes[0], where[:, 2], (truth - own)[where[:, 0], where[:, 1]])
            for value, slope, (mean, square) in zip((self.weights, self.moves), slopes, state):
                slope = slope / count - penalty * value
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                value += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks."""
        if not blocks:
            return []
        scores = [self.weights[[self.index[f] for f in features(b) if f in self.index]].sum(axis=0).tolist() for b in blocks]
        (stay0, enter), (leave, stay1) = self.moves.tolist()
        best, steps = scores[0], []
        for other, main in scores[1:]:
            to0, to1 = (best[0] + stay0, best[1] + leave), (best[0] + enter, best[1] + stay1)
            steps.append((int(to0[1] > to0[0]), int(to1[1] > to1[0])))
            best = [max(to0) + other, max(to1) + main]
        labels = [int(best[1] > best[0])]
        for step in reversed(steps):
            labels.append(step[labels[-1]])
        return labels[::-1]


@lru_cache(maxsize=1)
def learned_field() -> ChainField:
    return ChainField([(leaf_blocks(html), labels) for html, labels in labelled_pages()])


def main_text(html: Column, field: ChainField | None = None) -> Column:
    """The main text of an HTML column, its blocks joined by an empty line."""
    model = field or learned_field()

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        out = []
        for page in pages:
            blocks = leaf_blocks(page)
            out.append("\n\n".join(b.text for b, main in zip(blocks, model.decode(blocks)) if main))
        return pd.Series(out, dtype=object)

    return extracted(html)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return (pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
