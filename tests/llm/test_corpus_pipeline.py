"""The stages one after the other, on small made-up documents and on a whole table."""

import corpus_pipeline
from snapledger.llm import langid

SENTENCES = {"en": "The house by the river was old and the garden had gone wild.",
             "de": "Das Haus am Fluss war alt und der Garten war verwildert."}


def staged(spark, docs, tmp_path):
    """What each stage leaves, written and read again."""
    out = []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        out.append((name, docs))
    return out


def test_odd_rows_pass_all_stages(spark, tmp_path):
    rows = [(i, f"{s} Number {'x' * i} came {'y' * (3 * i)} again {i}.", lang, "web", 0)
            for i, (lang, s) in enumerate([*SENTENCES.items()] * 6)]
    rows += [(100, None, "en", "web", None), (101, "", None, None, 0), (102, "123 456", "en", "web", 7),
             (103, rows[0][1], "en", "books", 0), (104, "Der Garten am alten Haus war wild und leer.", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stages = staged(spark, docs, tmp_path)
    left = {name: {r[0] for r in frame.select("doc_id").collect()} for name, frame in stages}
    assert left["language"] == set(range(12)) | {103, 104}
    assert left["near duplicates"] == set(range(12)) | {104}
    assert left["personal data"] == left["near duplicates"]
    assert all(frame.columns == docs.columns for _, frame in stages[:-1])
    assert stages[0][1].where("doc_id = 104").first().lang == "de"
    assert stages[-1][1].where("length > 4096").isEmpty() and left["packing"] == left["source mix"]
    empty = staged(spark, docs.limit(0), tmp_path / "empty")
    assert [frame.count() for _, frame in empty] == [0] * 5


def test_whole_table(spark, documents_dir):
    pieces = corpus_pipeline.run(spark, documents_dir)
    known = spark.read.parquet(f"{documents_dir}/documents.parquet")
    written = langid.keep_identified(known).select("doc_id")
    assert pieces.count() > 0 and pieces.select("doc_id").subtract(written).isEmpty()
