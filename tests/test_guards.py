"""Partial-scrape and weak-match reports, checked by brute force.

Employer names and listing ids below are made up for the tests.
"""

from collections import Counter, defaultdict

from table_checks import sf_dir
from snapledger.functions.text import UNICODE_WHITESPACE
from snapledger.operators.diff import active_rows
from snapledger.operators.enrich import enrich_postings, issuer_listing_conflicts
from snapledger.plans import stored
from snapledger.plans.reconcile import matcher_for
from snapledger.sources import tables


def _conflicts(pairs):
    """(issuer, listingId) pairs -> expected report rows, in plain Python."""
    per = Counter()
    for issuer, lid in pairs:
        name = (issuer or "").strip(UNICODE_WHITESPACE)
        if name and lid is not None and lid not in ("None", "[]"):
            per[(name, lid)] += 1
    ids, total = defaultdict(int), defaultdict(int)
    for (name, _), n in per.items():
        ids[name] += 1
        total[name] += n
    return Counter((name, lid, n, ids[name], total[name])
                   for (name, lid), n in per.items() if ids[name] > 1)


def test_issuer_listing_conflicts_small_rows(spark):
    rows = [
        ("Acme", "L1"), (" Acme ", "L2"), ("Acme", "L2"),   # one employer, two ids
        ("Bolt", "L3"), ("Bolt ", "L3"),                          # two spellings, one id
        ("Cove", "L4"), ("Cove", "None"), ("Cove", "[]"),         # unmatched rows do not count
        (None, "L5"), ("", "L6"), ("  ", "L7"),                   # no employer name
        ("Dune", "['L8', 'L9']"), ("Dune", "L8"), ("Dune", "L8"),
    ]
    df = spark.createDataFrame(rows, "issuer string, listingId string")
    got = Counter(tuple(r) for r in issuer_listing_conflicts(df).collect())
    assert got == _conflicts(rows)
    assert {r[0] for r in got} == {"Acme", "Dune"}


def test_issuer_listing_conflicts_matches_brute_force(spark):
    d = sf_dir("sf0.01")
    enriched = enrich_postings(active_rows(tables.jobs(spark, d)), matcher_for(spark, d))
    pairs = [(r["issuer"], r["listingId"]) for r in enriched.select("issuer", "listingId").collect()]
    got = Counter(tuple(r) for r in stored.issuer_listing_conflicts(spark, d).collect())
    assert got == _conflicts(pairs)
    assert got
