"""Counts that tell prose from junk."""

from __future__ import annotations

import numpy as np

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIX = np.uint64(0x9E3779B97F4A7C15)
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_distinct"]


def repeated_words(hashes: np.ndarray) -> int:
    """How many words lie in a run of `WINDOW` words that the text has at least twice."""
    count = len(hashes) - WINDOW + 1
    if count < 2:
        return 0
    runs = hashes[:count].copy()
    for k in range(1, WINDOW):
        runs = runs * MIX + hashes[k:k + count]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    edges = np.zeros(len(hashes) + 1, np.int32)
    again = order[np.append(same, False) | np.insert(same, 0, False)]
    edges[again] += 1
    np.subtract.at(edges, again + WINDOW, 1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in `STATISTICS`; a null text has zeros.

    Words are runs without ASCII white space. Duplicate lines are those with a
    word that equal an earlier line.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(hashes), len(lines),
            sum(w.isupper() for w in words), len(set(words)))
