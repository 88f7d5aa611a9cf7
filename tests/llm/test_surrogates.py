import re

from pyspark.sql import functions as F

from snapledger.llm import surrogates

# All personal data here is made up for the tests.
LINES = {
    1: "Write to anna.b+x@mail.example.org or call +49 (030) 555-7713 today.",
    2: "Again anna.b+x@mail.example.org, from 10.20.30.40, card 4417 7442 8035 1547.",
    3: 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" and 078-05-1120',
    4: "Maria Schneider met Robert Schneider. Later Schneider left; Mr. Fox stayed.",
    5: "Анна Иванова и Сергей Иванов.",
    6: "Version 1.2.3, year 2024, 12 apples, page 1234567, The End.",
    7: None, 8: "", 9: "no data " * 30_000 + "end.of@text.example.com",
}


def test_replacements_keep_kind_and_identity(spark):
    rows = [(i, t, "x") for i, t in LINES.items()] + [(1, LINES[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    out = surrogates.pseudonymize(docs, "k")
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert out.count() == len(rows)
    assert all(got[i] == LINES[i] for i in (6, 7, 8))
    for value in ("anna.b+x", "555-7713", "10.20.30.40", "4417 7442", "04dbebab", "078-05", "Schneider", "Maria",
                  "Robert", "Fox", "Иванов", "Анна", "Сергей", "end.of@"):
        assert not any(value in (t or "") for t in got.values()), value
    email = re.search(r"\S+@\S+\.example\.org", got[1])[0]
    assert re.fullmatch(r"[a-z]{4}\.[a-z]\+[a-z]@[a-z]{4}\.example\.org", email) and email in got[2]
    assert re.search(r"call \+49 \(\d{3}\) \d{3}-\d{4} today\.$", got[1])
    assert re.search(r", card 4\d{3} \d{4} \d{4} \d{4}\.$", got[2])
    assert re.fullmatch(r'token = "[0-9a-f]{40}" and \d{3}-\d{2}-\d{4}', got[3])
    she, name, he, name2, name3, fox = re.fullmatch(
        r"(\w+) (\w+) met (\w+) (\w+)\. Later (\w+) left; Mr\. (\w+) stayed\.", got[4]).groups()
    assert name == name2 == name3 != fox
    assert she in surrogates.GIVEN_NAMES["latin female"].split() and he in surrogates.GIVEN_NAMES["latin male"].split()
    assert re.fullmatch(r"[А-я]+ [А-я]+ва и [А-я]+ [А-я]+в\.", got[5])
    assert got[9].startswith("no data no data") and len(got[9]) > 240_000
    assert surrogates.pseudonymize(docs.limit(0), "k").count() == 0
    assert {r.doc_id: r.text for r in surrogates.pseudonymize(docs, "other").collect()} != got


def test_whole_names_and_national_phone_numbers_are_replaced(spark):
    # All names and numbers are made up for the test.
    text = ("Priya Sharma met Mary O'Brien and John McDonald. Mary Thomas said so to Ludwig. My name is Xanthe Quill. "
            "Call 01 23 45 67 89, 030 12345678, 612 345 678 or 8 (495) 123-45-67 in New York.")
    got = surrogates.pseudonymize(spark.createDataFrame([(1, text)], "doc_id long, text string"), "k").first().text
    for value in ("Priya", "Sharma", "Brien", "Donald.", "Thomas said", "Xanthe", "Quill", "23 45 67", "12345678", "345 678", "123-45"):
        assert value not in got, (value, got)
    assert "so to Ludwig. My name is " in got and got.endswith(" in New York.")


def test_no_two_values_share_a_surrogate(spark):
    # few possible values: most first attempts clash with each other or with a value that occurs
    values = spark.range(700).select(F.concat(F.lit("9"), F.lpad(F.col("id").cast("string"), 3, "0")).alias("value"))
    got = surrogates.distinct_surrogates(values.where("value < '9300'"), "k").collect()
    new = {r.surrogate for r in got}
    assert len(got) == len(new) == 300 and not new & {r.value for r in got}


def test_whole_table(spark, documents_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{documents_dir}/documents.parquet").collect()}
    got = {r.doc_id: r.text for r in surrogates.pseudonymized_documents(spark, documents_dir).collect()}
    found = re.compile(r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b[0-9a-f]{40}\b|\b\d+\.\d+\.\d+\.\d+\b")
    assert got.keys() == docs.keys()
    for i, text in docs.items():
        assert (got[i] == text) == (not found.search(text))
        assert not any(value in got[i] for value in found.findall(text))
        assert len(found.findall(got[i])) == len(found.findall(text))
