import re

from snapledger.llm import outliers
from snapledger.llm.textstats import text_statistics


def plain_statistics(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_the_definition():
    for text in [None, "", " \n ", "é b c\x0bd", "a b c d e a b c d e", "x " * 12, "a\nb\na\n\n \n \nb", "# $5 <p> 100%",
                 "one two three four five six one two three four five seven", "a b c d e f a b c d e"]:
        assert text_statistics(text)[:5] == plain_statistics(text), text


def test_junk_goes_and_prose_stays(spark, documents_dir):
    folder = documents_dir.replace("sf0.001", "sf0.1")
    got = {r.doc_id: r for r in outliers.judge_quality(spark, folder).collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").limit(300).collect()}
    for i, text in texts.items():
        if len(text) < 20_000:
            assert tuple(got[i])[1:6] == plain_statistics(text)
    labels = [(r.quality, got[r.doc_id]) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()]
    good = [g.kept for q, g in labels if q == 1 and not g.base_failed]
    junk = [g.kept for q, g in labels if q == 0]
    print("kept good", sum(good), len(good), "kept junk", sum(junk), len(junk))
    assert sum(good) / len(good) > 0.995 and sum(junk) / len(junk) < 0.05


def test_odd_rows(spark):
    prose = "the quick brown fox jumps over the lazy dog while seven wizards brew a potion"
    rows = [(i, f"{prose} {i} x{i}", "en", "a") for i in range(50)]
    rows += [(100, None, "en", "a"), (101, "", None, None), (102, "short text", "en", "b"), (103, "## $$ %% && ** " * 4 + prose * 3, "en", "a"),
             (104, " ".join(f"w{i}" for i in range(40_000)), None, "c"), (0, rows[0][1], "en", "a"), (None, prose, "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = outliers.quality_verdicts(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].kept for i in range(50)) and by_id[None].kept and not by_id[103].kept
    assert all(by_id[i].base_failed and not by_id[i].kept for i in (100, 101, 102))
    assert outliers.quality_verdicts(docs.limit(0)).count() == 0
