"""Token ids of whole texts by a word-level BPE vocabulary, with a word cache.

The vocabulary ignores white space, so a text's ids are those of its words
put together. Most words of a corpus repeat: each worker keeps the ids of the
words it has seen and passes only new ones to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import numpy as np
from tokenizers import Tokenizer

# Control characters that Python's str.split() takes for white space and the vocabulary doesn't.
NOT_SPACES = "\x1c\x1d\x1e\x1f"
PUNCTUATION = ".,;:!?*$%&#|()\"-"
CACHED_WORDS = 250_000
SLICE_TEXTS = 100


def vocabulary(path: str | None = None) -> str:
    """The text of the tokenizer file, by default word_bpe_49k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(spec)
        words = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(words.values()) + 1, bool)
        self.ends_word[[i for w, i in words.items() if w.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words of before, kept once more when they come up again
        self.parts: dict[str, bytes] = {"": b""}
        self.older_parts: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text. A few texts at a time are held as words."""
        for at in range(0, len(texts), SLICE_TEXTS):
            yield from self._encode(texts[at:at + SLICE_TEXTS])

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(t or "").split() if not any(c in (t or "") for c in NOT_SPACES) else None for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words, self.older, self.parts, self.older_parts = {}, self.words, {"": b""}, self.parts
        self._learn(recall(set().union(*filter(None, split)), self.words, self.older))
        known = self.words.__getitem__
        return [b"".join(map(known, words)) if words is not None else self._direct([text])[0]
                for words, text in zip(split, texts)]

    def _direct(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        """Cache new words. One of letters and closing punctuation is put together from these two parts."""
        simple, starts, tails, other = [], [], [], []  # flat lists: a tuple per word would keep the garbage collector busy
        for word in new:
            letters = word.rstrip(PUNCTUATION)
            if letters.isalpha() or not letters:
                # The vocabulary has no capitals.
                simple.append(word)
                starts.append(letters.lower() if letters.isascii() else letters)
                tails.append(word[len(letters):])
            else:
                other.append(word)
        missing = list(recall({*starts, *tails}, self.parts, self.older_parts))
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(missing)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(missing):
            raw, at = ids.tobytes(), 0
            for part, end in zip(missing, (4 * ends).tolist()):
                self.parts[part] = raw[at:end]
                at = end
        else:
            self.parts.update(zip(missing, self._direct(missing)))
        part = self.parts.__getitem__
        self.words.update(zip(simple, map(add, map(part, starts), map(part, tails))))
        self.words.update(zip(other, self._direct(other)))


def recall(wanted: set[str], known: dict[str, bytes], older: dict[str, bytes]) -> set[str]:
    """What neither cache has. What only the older one has is kept once more."""
    new = wanted.difference(known)
    again = new & older.keys()
    known.update({w: older[w] for w in again})
    return new - again


@lru_cache(maxsize=2)
def worker_tokenizer(spec: str) -> WordTokenizer:
    """One tokenizer, with its cache, for all tasks of a Python worker."""
    return WordTokenizer(spec)
