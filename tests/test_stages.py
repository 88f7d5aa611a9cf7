"""Hand-traced cases for both stages, on small rows built here.

All names, urls and addresses below are made up for the tests.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapledger.functions.listing import listing_id_text
from snapledger.functions import jsonvalues as J
from snapledger.functions.text import clean_field
from snapledger.operators.dedup import keep_earliest_ties, keep_latest
from snapledger.operators.employers import employer_groups
from snapledger.operators.enrich import MissingMatchInputs, TableMatcher, enrich_postings, rematch_postings
from snapledger.plans.stage2 import publication_trace, publish_jobs, with_posted_columns
from snapledger.schemas import (JOBS_STORED_SCHEMA, LISTING_MATCHES_SCHEMA, POSTED_STORED_SCHEMA,
                                POSTING_COLUMNS, SCRAPES_SCHEMA)

BASE = dict(website="A", url=None, jobTitle="Cook", description="v1", issuer="Acme", location="Ottawa",
            postalCode="K1A", postedDate="2022-01-10", regionLocality="ON", street="1 Main St",
            timestamp=100)


def posting(**kw):
    r = dict(BASE)
    r.update(kw)
    return r


def jobs_df(spark, rows):
    out = []
    for i, r in enumerate(rows):
        d = dict(_id=r.get("_id", f"j{i}"), scrapeDate=r.get("scrapeDate", "2022-01-01"),
                 isExpired=r.get("isExpired", "False"))
        d.update({c: r.get(c, BASE[c]) for c in POSTING_COLUMNS})
        out.append(d)
    return spark.createDataFrame([tuple(d[f.name] for f in JOBS_STORED_SCHEMA.fields) for d in out],
                                 JOBS_STORED_SCHEMA)


def batch_df(spark, rows, snapshot_id=1):
    recs = [tuple([snapshot_id, None] + [r.get(c, BASE[c]) for c in POSTING_COLUMNS]) for r in rows]
    return spark.createDataFrame(recs, SCRAPES_SCHEMA).withColumn("received_at", F.current_timestamp())


def feed_counts(feed):
    c = Counter(r["op"] for r in feed.collect())
    return c.get("insert", 0), c.get("expire", 0)


G1_JOBS = [
    posting(url="u1"), posting(url="u2", postalCode=None), posting(url="u3", description="v1"),
    posting(url="u4"), posting(url="u5", website="B"), posting(url="u6", isExpired="True"),
]
G1_BATCH = [
    posting(url="u1", issuer="Other Inc"), posting(url="u2", postalCode=None), posting(url="u2", postalCode=None),
    posting(url="u3", description="v2"), posting(url="u6"), posting(url="u7"), posting(url="u7"),
]


def test_keep_latest_tie_break(spark):
    rows = [posting(url="u1", postedDate="2022-01-10"), posting(url="u2", postedDate="2022-01-12"),
            posting(url="u3", postedDate="2022-01-12"), posting(url="u4", postedDate=None),
            posting(url="u5", issuer=None, postedDate="2022-01-01"),
            posting(url="u6", issuer=None, postedDate="2022-01-02")]
    kept = {r["url"] for r in keep_latest(jobs_df(spark, rows)).collect()}
    assert kept == {"u2", "u6"}


def test_keep_earliest_ties(spark):
    rows = [("u1", "Cook", "L1", "Acme", 100), ("u2", "Cook", "L1", "Acme", 100), ("u3", "Cook", "L1", "Acme", 200),
            ("u4", "Cook", "L1", "Acme", None), ("u5", "Cook", None, "Acme", 300), ("u6", "Cook", "L1", None, 50),
            ("u7", "Driver", "L1", "Acme", None)]
    df = spark.createDataFrame(rows, "url string, jobTitle string, listingId string, issuer string, timestamp bigint")
    df = df.withColumn("listingId", F.coalesce("listingId", F.lit("None")))
    kept = {r["url"] for r in keep_earliest_ties(df).collect()}
    assert kept == {"u1", "u2", "u5", "u7"}


def _matcher(spark, rows=()):
    return TableMatcher(spark.createDataFrame(list(rows), LISTING_MATCHES_SCHEMA))


def _counts(res):
    ins = res.changes.inserts.count()
    mod = res.changes.expire_urls.agg(F.coalesce(F.sum("vanished"), F.lit(0))).first()[0]
    return ins, mod


def test_stage2_reruns_publish_held_back_copies(spark):
    ans = [("Acme", "K1A", "1 Main St", "ON", '{"results": {"listingId": ["L1"], "score": 90}}')]
    jobs = jobs_df(spark, [posting(url="u1", location="Ottawa", timestamp=100),
                           posting(url="u2", location="Toronto", timestamp=200)])
    posted = spark.createDataFrame([], POSTED_STORED_SCHEMA)
    m = _matcher(spark, ans)
    r1 = publish_jobs(jobs, posted, m, "p1")
    assert _counts(r1) == (1, 0)
    t1 = r1.postedjobs
    assert {r["url"] for r in t1.collect()} == {"u1"}
    r2 = publish_jobs(jobs, t1, m, "p2")
    assert _counts(r2) == (1, 0)
    r3 = publish_jobs(jobs, r2.postedjobs, m, "p3")
    assert _counts(r3) == (0, 0)


def test_stage2_expires_every_row_sharing_a_url(spark):
    jobs = jobs_df(spark, [posting(url="u1", location="Ottawa")])
    pj = jobs_df(spark, [posting(url="u1", location="Ottawa", _id="p1"),
                         posting(url="u1", location="Toronto", _id="p2")])
    posted = pj.withColumn("listingId", F.lit("None")).withColumn("matchingResults", F.lit(None).cast(
        POSTED_STORED_SCHEMA["matchingResults"].dataType))
    r1 = publish_jobs(jobs, posted, _matcher(spark), "p1")
    assert _counts(r1) == (0, 1)
    assert all(r["isExpired"] for r in r1.postedjobs.collect())
    r2 = publish_jobs(jobs, r1.postedjobs, _matcher(spark), "p2")
    assert _counts(r2) == (1, 0)


def test_stage2_without_active_jobs_leaves_published_untouched(spark):
    jobs = jobs_df(spark, [posting(url="u1", isExpired="True")])
    pj = jobs_df(spark, [posting(url="u9", _id="p9")]).withColumn("listingId", F.lit("None")) \
        .withColumn("matchingResults", F.lit(None).cast(POSTED_STORED_SCHEMA["matchingResults"].dataType))
    r = publish_jobs(jobs, pj, _matcher(spark), "p1")
    assert not r.changes.has_active
    assert [row["isExpired"] for row in r.postedjobs.collect()] == [False]


def test_trace_foretells_the_next_run(spark):
    jobs = jobs_df(spark, [posting(url="u1", location="Ottawa", timestamp=100), posting(url="u2", location="Toronto", timestamp=200),
                           posting(url="u0", location="Ottawa", postedDate="2021-12-01"), posting(url="u3", jobTitle="Baker"),
                           posting(url="u4", jobTitle=None), posting(url="u5", isExpired="True")])
    posted = with_posted_columns(jobs_df(spark, [posting(url="u3", jobTitle="Baker", _id="p1"), posting(url="u3", _id="p2")]))
    got = {r["url"]: (r["status"], r["kept_id"], r["expiring"]) for r in publication_trace(jobs, posted, _matcher(spark)).collect()}
    assert got == {"u1": ("to_publish", None, False), "u2": ("held_back", None, False), "u0": ("superseded", "j0", False),
                   "u3": ("live", None, True), "u4": ("held_back", None, False)}
    inserted = publish_jobs(jobs, posted, _matcher(spark), "p").changes.inserts
    assert [r["url"] for r in inserted.collect()] == ["u1"]


def test_rematching_twice_changes_nothing_more(spark):
    m = _matcher(spark, [("Acme", "K1A", "1 Main St", "ON", '{"results": {"listingId": ["L1"], "score": 90}}')])
    posted = with_posted_columns(jobs_df(spark, [posting(_id="a"), posting(_id="b", issuer="Unknown"), posting(_id="c", isExpired="True")]))
    once = rematch_postings(posted, m)
    assert {(r["_id"], r["listingId"], r["changed"]) for r in once.collect()} == {("a", "['L1']", True), ("b", None, False), ("c", None, False)}
    again = rematch_postings(once.drop("changed"), m)
    assert again.where("changed").count() == 0 and again.drop("changed").exceptAll(once.drop("changed")).count() == 0


def test_names_are_united_through_other_names(spark):
    ids = {"A": '["1"]', "B": '["1", "2", "", 7]', "C": '"2"', "D": "null", "E": "7", "": '"1"'}
    answers = [(name, "", "", "", f'{{"results": {{"listingId": {v}}}}}') for name, v in ids.items()] + [("F", "", "", "", "no JSON")]
    jobs = jobs_df(spark, [posting(issuer=i) for i in ("C", " C ", "A", "D", "Z")])
    got = employer_groups(jobs, _matcher(spark, answers).answers).collect()
    assert {tuple(r) for r in got} == {("A", "A", 3, 1, 3), ("B", "A", 3, 0, 3), ("C", "A", 3, 2, 3), ("D", "D", 1, 1, 1),
                                       ("E", "E", 1, 0, 0), ("F", "F", 1, 0, 0)}


def test_enrichment_requires_matcher_columns(spark):
    jobs = jobs_df(spark, [posting(url="u1")]).drop("street")
    with pytest.raises(MissingMatchInputs):
        enrich_postings(jobs, _matcher(spark))


def test_cleaning_and_listing_text(spark):
    df = spark.createDataFrame([("\t Acme　",), (None,), ("  ",), ("A  B",)], "s string")
    assert [r[0] for r in df.select(clean_field("s")).collect()] == ["Acme", "", "", "A  B"]
    j = spark.createDataFrame([('["a", "b"]',), ("[]",), ("null",), ('"LX1"',), ("7",)], "j string")
    got = [r[0] for r in j.select(listing_id_text(J.parse(F.col("j")))).collect()]
    assert got == ["['a', 'b']", "[]", "None", "LX1", "7"]
