"""Employers found in descriptions, against a search for every known name in every text."""

import regex

from snapledger.operators.missing_issuers import recover_issuers
from snapledger.plans import reconcile
from table_checks import sf_dir

BESIDE = r"[\p{L}\p{Nd}]"


def searched(active, names):
    """Per posting without an employer: the longest, then first, known name and how many occur."""
    want = {}
    for _id, text in active:
        found = [(-len(n), m.start(), n) for n in names
                 if (m := regex.search(f"(?<!{BESIDE}){regex.escape(n, literal_spaces=True)}(?!{BESIDE})", text or ""))]
        want[_id] = (min(found)[2] if found else None, len(found))
    return want


def test_made_up_postings(spark):
    names = ["Acme", "Acme Bread and Pie Works", "Acme Bread and Pie", "Bell", "Zoë & Co.", "***", r"A\E.B", "L'Été", " Bell ", "", None]
    texts = ["Acme Bread and Pie Works hires", "Bell or Acme", "Bellows and Acmes", "at Zoë & Co. today", "at Zoë  & Co.", "*** now", "x***",
             r"join A\E.B!", "L'Été, Acme2", "", None, "Bell" * 500 + " Bell", "acme"]
    rows = [(f"n{i}", n, "Bell Acme") for i, n in enumerate(names)] + [(f"t{i}", None if i % 2 else " \u00a0", t) for i, t in enumerate(texts)]
    jobs = spark.createDataFrame(rows, "_id string, issuer string, description string")
    known = {n.strip() for n in names if n and n.strip()}
    want = searched([(i, t) for i, n, t in rows if not (n or "").strip()], known)
    got = {r["_id"]: (r["issuer"], r["names"]) for r in recover_issuers(jobs, jobs).collect()}
    assert got == want and got["t0"] == ("Acme Bread and Pie Works", 3)


def test_stored_postings(spark):
    for folder in (sf_dir("sf0.01"), sf_dir("odd")):
        jobs = spark.read.parquet(f"{folder}/jobs.parquet").select("_id", "issuer", "description", "isExpired").collect()
        names = {r["issuer"].strip() for r in jobs if r["issuer"] and r["issuer"].strip()}
        want = searched([(r["_id"], r["description"]) for r in jobs if r["isExpired"] == "False" and not (r["issuer"] or "").strip()], names)
        got = reconcile.recover_issuers(spark, folder).collect()
        assert {r["_id"]: (r["issuer"], r["names"]) for r in got} == want and len(got) == len(want) > 0
        assert all(r["listingId"] == "None" for r in got if r["issuer"] is None)
