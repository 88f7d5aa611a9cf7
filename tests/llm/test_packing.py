import zlib

import numpy as np
from tokenizers import Tokenizer

from snapledger.llm import packing, tokens
from snapledger.llm.tokens import WordTokenizer, vocabulary


def check_places(rows, capacity=4096):
    """Every sequence is filled from 0 without a gap and within its capacity."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_cached_words_give_the_tokenizers_ids():
    # made up: odd spaces, marks, contractions, special strings and control characters
    texts = ["It's JOHN'S 12th  naïve café, ok?!", None, "", "ΟΔΟΣ Σ. İstanbul", "a\x1cb c\x85d e\x1f",
             "x<|endoftext|>y <|startoftext|>", "%%% word%%% word.,! (word)", "퟿ ﬁn ß ́a", "漢字 かな 한국어."]
    plain = Tokenizer.from_str(vocabulary())
    cached = WordTokenizer(vocabulary())
    for _ in range(2):
        assert [np.frombuffer(b, "<u4").tolist() for b in cached.encode(texts)] == [
            plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_words_are_not_tokenized_again_after_the_cache_was_full(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 2)
    cached = WordTokenizer(vocabulary())
    first = list(cached.encode(["kettle drum harbour"]))
    asked, direct = [], cached.tokenizer.encode_batch_fast

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.extend(" ".join(texts).split())
            return direct(texts, **options)

    cached.tokenizer = Counting()
    assert len(list(cached.encode(["kettle, drum. harbour!"]))[0]) == len(first[0]) + 3 * 4
    assert sorted(asked) == ["!", ",", "."]


def test_evolution_keeps_all_items_and_needs_few_bins():
    rng = np.random.default_rng(1)
    lengths = rng.integers(20, 60, 400)
    first = packing.evolve(lengths, 1, [], 100)
    second = packing.evolve(lengths, 2, [first, packing.evolve(lengths, 3, [], 100)], 100)
    for bins in (first, second):
        assert np.bincount(bins, lengths).max() <= 100 and len(np.unique(bins)) == bins.max() + 1
    only_best_fit = packing.Packing(lengths.tolist(), 100, [], list(range(400)))
    assert second.max() <= first.max() <= len(only_best_fit.bins) - 1
    a, b = (packing.Packing(lengths.tolist(), 100, packing.numbered(x), []) for x in (first, second))
    child = packing.crossover(a, b, rng, lengths.tolist(), 100)
    assert sorted(i for bin_ in child.bins for i in bin_) == list(range(400))


def test_whole_table_round_trip(spark, documents_dir):
    got = packing.packed_sequences(spark, documents_dir).collect()
    plain, pieces = Tokenizer.from_str(vocabulary()), {(r.doc_id, r.piece): r for r in got}
    total = 0
    for doc in spark.read.parquet(f"{documents_dir}/documents.parquet").collect():
        ids = [*plain.encode(doc.text, add_special_tokens=False).ids, 1]
        total += len(ids)
        for k, at in enumerate(range(0, len(ids), 4096)):
            part, r = ids[at:at + 4096], pieces.pop((doc.doc_id, k))
            assert (r.start, r.length, r.ids_crc32) == (at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert not pieces
    assert check_places(got) <= -(-total // 4096) + 1


def test_odd_rows_in_small_problems(spark, monkeypatch):
    monkeypatch.setattr(packing, "PROBLEM_PIECES", 10)
    rows = [(1, None, 0), (2, "", 0), (3, "word " * 9000, 0), (None, "a b", 0), (4, "word " * 4095, 0)]
    rows += [(5, "the same row", 0)] * 30
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    got = packing.pack_documents(docs).collect()
    assert len(got) == len(rows) + 2 and sum(r.length for r in got) == 2 + 9001 + 3 + 4096 + 30 * 4
    assert check_places(got) <= 7
    assert packing.pack_documents(docs.limit(0)).count() == 0
