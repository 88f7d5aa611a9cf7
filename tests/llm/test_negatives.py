import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapledger.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string"


def brute_force(rows, is_anchor, positives=5, wanted=5, window=(80, 100)):
    """Compare every anchor with every row in plain integers."""
    rows = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v, *_ in rows
            if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in rows)
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:positives]:
            fits = [r for r in ranked if r[2] != label and window[0] * -score <= 100 * -r[0] <= window[1] * -score]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fits[:wanted])]
    return sorted(out)


@pytest.mark.parametrize("dimensions, largest", [(1, 1), (64, 70_000), (64, 1 << 49), (1536, 1 << 40), (3, 0)])
def test_scores_are_exact(dimensions, largest):
    primes = negatives.residue_primes(dimensions, largest)
    assert len(set(primes)) == len(primes) and math.prod(primes) > 2 * largest
    rng, reach = np.random.default_rng(1), math.isqrt(largest // dimensions)
    a, b = rng.integers(-reach, reach + 1, (2, 30, dimensions))
    a[0] = b[0] = reach
    a[1] = -b[0]
    got = negatives.exact_scores(negatives.residues(a, primes), negatives.residues(b, primes), primes)
    assert (got == a @ b.T).all()


@pytest.mark.parametrize("batch, block", [(4_000_000, 4096), (30, 7)])
def test_negatives_equal_brute_force(spark, monkeypatch, batch, block):
    monkeypatch.setattr(negatives, "BATCH_VALUES", batch)
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(0, 3)), (rng.normal(0.2, 0.3, 6) * (1 + 400 * (i == 5))).tolist(), "x") for i in range(300)]
    rows += [(i + 300, r[1] if i % 2 else 2, r[2], "a copy") for i, r in enumerate(rows[:60])]
    rows += [(1000, None, [1.0] * 6, None), (1010, 1, None, None), (1020, 1, [1.0] * 5 + [None], None), (None, 1, [1.0] * 6, None),
             (1030, 1, [float("nan")] * 6, None), (1040, 1, [float("-inf")] * 6, None), (1050, 1, [0.0] * 6, None),
             (1060, 2, [0.5, 0.25], None), (1070, 1, [], None), (1080, 7, [0.4] * 6, "alone with its label"), (20, 0, [0.3] * 6, "id again")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block)
    got = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 10 == 0)


def test_no_anchors_and_too_long_vectors(spark):
    frame = spark.createDataFrame([(1, 1, [1.0], None)], SCHEMA)
    assert negatives.hard_negatives(frame, F.lit(False)).count() == 0
    assert negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    with pytest.raises(ValueError):
        negatives.hard_negatives(frame.withColumn("embedding", F.array(F.lit(1e6))), F.lit(True))
