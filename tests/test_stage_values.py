"""The stage jobs against both stages in plain Python."""

import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import simulated_stages as sim
from snapledger.operators.enrich import FunctionMatcher
from snapledger.operators.similar_names import similar_answers
from snapledger.plans import reconcile
from snapledger.schemas import JOBS_COLUMNS, MATCH_REQUEST_FIELDS, POSTED_COLUMNS
from snapledger.sources.store import TableStore
from table_checks import sf_dir

TABLES = ["scrapes", "jobs", "postedjobs", "listing_matches"]


def ask_nobody(request):
    return "None", None


def check(frame, want, columns):
    found = [r.asDict(recursive=True) for r in frame.collect()]
    assert sim.bag(found, columns) == sim.bag(want, columns)
    assert len({r["_id"] for r in found}) == len(found)


def test_sync_and_upsert(spark):
    folder = sf_dir("sf0.01")
    jobs, posted = sim.rows(folder, "jobs"), sim.rows(folder, "postedjobs")
    counts = sim.sync(sim.latest_batches(sim.rows(folder, "scrapes")), jobs, "2026-07-01")
    check(reconcile.sync_jobs(spark, folder), jobs, JOBS_COLUMNS)
    feed = reconcile.jobs_change_feed(spark, folder).groupBy("op").count().collect()
    assert {r["op"]: r["count"] for r in feed} == dict(zip(("insert", "expire"), counts))
    counts += sim.publish(jobs, posted, sim.recorded(folder), ask_nobody)
    assert tuple(reconcile.run_upsert(spark, folder).first())[:4] == counts


@pytest.mark.parametrize("job, stored", [(reconcile.publish_jobs, True), (reconcile.rebuild_postedjobs, False)])
def test_publish(spark, job, stored):
    folder = sf_dir("sf0.01")
    posted = sim.rows(folder, "postedjobs") if stored else []
    sim.publish(sim.rows(folder, "jobs"), posted, sim.recorded(folder), ask_nobody)
    for r in posted:
        r["matchingResults"] = r["matchingResults"] and tuple(
            r["matchingResults"].values() if isinstance(r["matchingResults"], dict) else r["matchingResults"])
    check(job(spark, folder), posted, POSTED_COLUMNS)


def test_unanswered_requests_and_publishing_with_them(spark):
    folder = sf_dir("sf0.01")
    answers, posted = sim.recorded(folder), sim.rows(folder, "postedjobs")
    unasked = {sim.request(r) for r in sim.rows(folder, "jobs") if r["isExpired"] is False} - set(answers)
    got = [tuple(r) for r in reconcile.match_unanswered(spark, folder).collect()]
    assert sorted(got) == sorted((*r, *sim.similar_answer(r, answers)) for r in unasked if r[0])
    assert any(r[4] != "[]" for r in got)

    def ask(request):
        if not request[0]:
            return "None", None
        listing, score = sim.similar_answer(request, answers)
        return listing, (score, None, None, None)

    sim.publish(sim.rows(folder, "jobs"), posted, answers, ask)
    check(reconcile.publish_with_matcher(spark, folder), posted, POSTED_COLUMNS)


def test_similar_names_equal_brute_force(spark):
    # made up: names one to several edits apart, in two towns, with odd spaces and accents
    names = ["", "A", "ab", "Abc", "ABCD", "abce", "abcde", "Birch & Co", "birch  & co", "Birch & Sons", "Birk & Co.",
             "Église Saint Éloi", "eglise saint eloi", "Maplecrest Staffing Group", "Maplecrest Stafing Grp", "Maple Crest Staffing Group",
             "Mapelcrest Staffing Group Inc", "aaaaaaaaaaaaaaaaaaaa", "aaaaaaaaaaaaaaaab", "aaaaaaaaaaaaaaaabbbb"]
    answers = {(n, p, str(k), ""): (("None", "[]", f"['L{k % 3}']", f"L{k}")[k % 4], None)
               for k, n in enumerate(names * 2) for p in ("75001", "", "013")[:1 + k % 3]}
    asked = [(n + tail, p, "", "") for n in names for tail in ("", "x", " é") for p in ("75001", "013", "")]
    known = spark.createDataFrame([(*k, v[0]) for k, v in answers.items()], [*MATCH_REQUEST_FIELDS, "listingId"])
    got = similar_answers(spark.createDataFrame(asked, MATCH_REQUEST_FIELDS), known).collect()
    want = [(*r, *(sim.similar_answer(r, answers) if r[0] and r[1] else ("[]", None))) for r in asked]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(r[4] != "[]" for r in want) > 20


class Watched:
    """Passes requests on and remembers what was asked."""

    def __init__(self, matcher):
        self.matcher, self.asked = matcher, []

    def resolve(self, requests):
        self.asked.append([tuple(r) for r in requests.collect()])
        return self.matcher.resolve(requests)


def test_a_failing_matcher_changes_nothing_and_another_is_asked_once(spark):
    def failing(requests):
        raise RuntimeError("the matching service is down")

    def known_to_all(requests):
        return pd.DataFrame({"listingId": "L-" + requests["name"].str[:3], "score": 50.0, "textMatch": None, "near": "x",
                             "notes": None})

    folder, run = sf_dir("sf0.01"), {"run_id": "with-service"}
    with pytest.raises(Exception, match="service is down"):
        reconcile.publish_with_matcher(spark, folder, FunctionMatcher(failing), **run)
    matcher = Watched(FunctionMatcher(known_to_all))
    got = reconcile.publish_with_matcher(spark, folder, matcher, **run)
    answers, posted = sim.recorded(folder), sim.rows(folder, "postedjobs")
    sim.publish(sim.rows(folder, "jobs"), posted, answers,
                lambda r: ("L-" + r[0][:3], (50.0, None, "x", None)) if r[0] else ("None", None))
    check(got, posted, POSTED_COLUMNS)
    asked, = matcher.asked
    assert asked and len(asked) == len(set(asked)) and all(r[0] and r not in answers for r in asked)


def simulated_months(folder):
    jobs, posted, answers = sim.rows(folder, "jobs"), sim.rows(folder, "postedjobs"), sim.recorded(folder)
    scrapes, log = sim.rows(folder, "scrapes"), []
    for month in sim.months(scrapes):
        counts = sim.sync(sim.latest_batches(scrapes, month), jobs, month)
        counts += sim.publish(jobs, posted, answers, ask_nobody)
        log.append((month, *counts, *(sum(r["isExpired"] is False for r in t) for t in (jobs, posted))))
    return log


@pytest.fixture
def committed(monkeypatch):
    """Names of the runs committed during a test, staged copies left out."""
    names, begin = [], TableStore.begin

    def watched(store, run_id):
        if not run_id.startswith("staged"):
            names.append(run_id)
        return begin(store, run_id)

    monkeypatch.setattr(TableStore, "begin", watched)
    return names
