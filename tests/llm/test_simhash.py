import numpy as np
import pytest
import xxhash

from snapledger.llm import simhash
from snapledger.llm.graph import components


def plain_fingerprint(text, shingle=4):
    """Bit by bit, as the definition says."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps, distance):
    """Least id reachable over links of at most `distance` bits; fps: id -> fingerprint."""
    ids, label = sorted(fps), {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if bin(fps[i] ^ fps[j]).count("1") <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    edges = [*chain, *((100, n) for n in range(101, 130)), (7, 7), (500, 500), (201, 200), (200, 201)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("search", [{}, {"large_bucket": 1}, {"deep_from": 0}])
def test_groups_equal_brute_force(spark, search):
    rng = np.random.default_rng(5)
    fps = []
    for _ in range(25):  # clouds of fingerprints around random centres, 0 to 6 bits away
        centre = int(rng.integers(0, 1 << 63)) * 2 + int(rng.integers(0, 2))
        for _ in range(8):
            bits = rng.choice(64, int(rng.integers(0, 7)), replace=False)
            fps.append(centre ^ sum(1 << int(b) for b in bits))
    fps = dict(enumerate(dict.fromkeys(fps)))
    frame = spark.createDataFrame([(simhash.signed(f),) for f in fps.values()], "fp long")
    links = components(simhash.near_links(frame, 4, **search)).collect()
    number = {simhash.signed(f): i for i, f in fps.items()}
    want = plain_groups(fps, 4)
    groups = {}
    for row in links:
        groups.setdefault(row.component, set()).add(number[row.node])
    expected = {}
    for i, least in want.items():
        expected.setdefault(least, set()).add(i)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_documents_with_odd_rows(spark):
    long_text = " ".join(f"w{i % 977} x{i}" for i in range(30_000))
    texts = {3: "The quick brown fox", 4: "the QUICK brown\tfox", 5: None, 6: "", 7: " \n ", 8: "one",
             9: long_text, 10: long_text + " tail", 11: "É é É x y z"}
    rows = [(i, t, "s") for i, t in texts.items()] + [(3, texts[3], "s"), (None, "no id", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    fps = {r.doc_id: r.fp for r in got if r.doc_id is not None}
    assert fps == {i: simhash.signed(plain_fingerprint(t)) for i, t in texts.items()}
    groups = {r.doc_id: r.component_id for r in got if r.doc_id is not None}
    assert groups == plain_groups({i: f % (1 << 64) for i, f in fps.items()}, 4)
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == sorted([0, *set(groups.values())])
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_whole_table_equals_brute_force(spark, documents_dir):
    got = simhash.simhash_groups(spark, documents_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{documents_dir}/documents.parquet").collect()}
    fps = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{f:016x}" for i, f in fps.items()}
    assert {r.doc_id: r.component_id for r in got} == plain_groups(fps, 4)
