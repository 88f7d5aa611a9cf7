import numpy as np

from snapledger.llm import toxicity


def test_index_finds_what_a_full_comparison_finds():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(30)]
    counts = [{str(w): int(rng.integers(1, 4)) for w in rng.choice(words, int(rng.integers(0, 6)), replace=False)}
              for _ in range(900)]
    examples = toxicity.Examples(list(range(900)), [i % 2 for i in range(900)], counts, {w: 1 + i / 9 for i, w in enumerate(words)})
    dense = np.zeros((900, 30))
    for i, (columns, values) in enumerate(examples.vectors):
        dense[i, columns] = values
    for query in counts[:200]:
        columns, values = examples.vector(query)
        cosines = (dense[:, columns] @ values).round(9)
        want = sorted((-c, i) for i, c in enumerate(cosines.tolist()) if c)[:toxicity.NEIGHBOURS]
        got = examples.nearest((columns, values))
        np.testing.assert_allclose([c for c, _ in got], [-c for c, _ in want], atol=1e-8)


def test_odd_rows(spark):
    # made-up insults and texts
    rows = [(i, f"you utter blockhead number {'x' * (i % 5)}", 1) for i in range(20)]
    rows += [(100 + i, f"a pleasant day in {'y' * (i % 7)}", 0) for i in range(60)]
    rows += [(200, None, 1), (201, "", 0), (202, "no label", None), (0, rows[0][1], 1)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    examples = toxicity.learn_examples(labelled, labelled)
    assert examples.score("BLOCKHEAD, utter!")[0] > 0.9 and examples.score("A pleasant day " * 20_000)[0] < 0.1
    assert examples.score(None) == examples.score("") == examples.score("123")
    assert 0 <= examples.score("")[0] < 0.5
    assert toxicity.learn_examples(labelled, labelled.limit(0)).score("blockhead") == (0.0, [])


def test_held_out_documents(spark, documents_dir):
    folder = documents_dir.replace("sf0.001", "sf0.1")
    got = {r.doc_id: r for r in toxicity.score_toxicity(spark, folder).collect()}
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    held = [(r.toxic, got[r.doc_id].predicted) for r in labels if got[r.doc_id].held_out]
    caught = [p for t, p in held if t == 1]
    clean = [p for t, p in held if t == 0]
    print("caught", sum(caught), len(caught), "false", sum(clean), len(clean))
    assert sum(caught) / len(caught) > 0.9 and sum(clean) / len(clean) < 0.01
    assert len(got) == 10_000 and all(0 <= r.score <= 1 for r in got.values())
