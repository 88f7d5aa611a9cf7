"""Byte-pair encoding of whole texts to token ids, and back to text.

A piece of text starts as a doubly linked list of symbols, one for each byte.
A priority queue holds the rank of every neighbouring pair that the vocabulary
can merge. The least rank is merged first, the leftmost of equal ones before
the others. A merge adds the new neighbours' ranks to the queue and leaves old
entries in it; those are skipped when they come up. A piece of n symbols takes
n log n steps, however long it is. Decoding puts the ids' vocabulary strings
together.

Each row is encoded on its own, so nothing is shuffled. A Python worker keeps
the ids of the words and pieces it met lately, `CACHED` of each. Those of more
than `LONG` characters are encoded anew every time, which bounds the memory.

Defined results: a null or empty text has no ids and is decoded to an empty
text; repeated rows are encoded again; an empty table gives an empty result; a
column that has the name of the result gives way to it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from snapledger.llm.tokens import NOT_SPACES, vocabulary

CACHED = 300_000
LONG = 50
SLICE_ROWS = 200
# How the vocabulary splits a lower-cased ASCII word into pieces.
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)


class BytePairs:
    """The merges and ids of one tokenizer file."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        ids: dict[str, int] = model["model"]["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["model"]["merges"])}
        self.ending: str = model["model"]["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.strings = {i: s for s, i in [*ids.items(), *special.items()]}
        self.ids, self.special = ({s: i.to_bytes(4, "little") for s, i in x.items()} for x in (ids, special))
        self.apart = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.rules = Tokenizer.from_str(spec)
        self.known_word = lru_cache(CACHED)(self.encode_word)
        self.known_piece = lru_cache(CACHED)(self.encode_piece)

    def merge(self, symbols: list[str]) -> list[str]:
        """The symbols left when no neighbouring pair can be merged any more."""
        ranks, end = self.ranks, len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(ranks[pair], at) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(queue)
        while queue:
            rank, left = heappop(queue)
            right = after[left]
            if right == end or ranks.get((symbols[left], symbols[right])) != rank:
                continue
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = ""
            previous, after[left] = before[left], after[right]
            following = after[left]
            if previous >= 0 and (found := ranks.get((symbols[previous], merged))) is not None:
                heappush(queue, (found, previous))
            if following < end:
                before[following] = left
                if (found := ranks.get((merged, symbols[following]))) is not None:
                    heappush(queue, (found, left))
        return [s for s in symbols if s]

    def pieces(self, text: str) -> list[str]:
        """The text's pieces, which are encoded one by one, as strings of one letter for each byte."""
        if text.isascii() and text.isprintable() and " " not in text:
            return ASCII_PIECES.findall(text.lower())
        return [p for p, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))]

    def encode_piece(self, piece: str) -> bytes:
        return b"".join([self.ids.get(s, b"") for s in self.merge([*piece[:-1], piece[-1] + self.ending])])

    def encode_word(self, word: str) -> bytes:
        encode = self.known_piece if len(word) <= LONG else self.encode_piece
        ids = []
        for part in self.apart.split(word) if self.apart else [word]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                ids += map(encode, self.pieces(part))
        return b"".join(ids)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        text = text or ""
        if any(c in text for c in NOT_SPACES):
            return self.encode_word(text)
        words = text.split()
        if max(map(len, words), default=0) <= LONG:
            return b"".join(map(self.known_word, words))
        return b"".join([self.known_word(w) if len(w) <= LONG else self.encode_word(w) for w in words])

    def decode(self, ids: bytes | None) -> str:
        """The ids' vocabulary strings, set apart by spaces as the tokenizer file has no decoder."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=1)
def worker_pairs(spec: str) -> BytePairs:
    """One vocabulary, with its word cache, for all tasks of a Python worker."""
    return BytePairs(spec)


def _replaced(frame: DataFrame, old: str, new: str, kind: T.DataType, spec: str,
              convert: Callable[[BytePairs, object], object]) -> DataFrame:
    """`frame` with column `old` converted to column `new`, a few rows at a time."""
    kept = frame.select(*[c for c in frame.columns if c not in (old, new)], old)
    schema = T.StructType([*kept.schema.fields[:-1], T.StructField(new, kind)])

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = worker_pairs(spec)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                values = [convert(pairs, v) for v in part.column(part.num_columns - 1).to_pylist()]
                made = pa.array(values, pa.binary() if kind == T.BinaryType() else pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], schema.fieldNames())

    return kept.mapInArrow(slices, schema)


def encode_texts(docs: DataFrame, text: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """`docs` with `token_ids` in place of the text: four little-endian bytes for each id."""
    return _replaced(docs, text, "token_ids", T.BinaryType(), vocabulary(tokenizer_file), BytePairs.encode)


def decode_ids(encoded: DataFrame, text: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """`encoded` with the decoded text in place of `token_ids`."""
    return _replaced(encoded, "token_ids", text, T.StringType(), vocabulary(tokenizer_file), BytePairs.decode)


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return decode_ids(encoded).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
