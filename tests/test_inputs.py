"""Input that is large, odd or changes between runs. All messages are made up for the tests."""

import json
import shutil

import pyarrow.parquet as pq
import pytest

from table_checks import sf_dir
from snapledger.plans import reconcile
from snapledger.sources.store import TableStore


def flat(payload):
    return json.dumps({"request": "upsert", "data": payload})


def test_positions_have_no_gap(spark):
    got = [r.position for r in reconcile.rank_newest_postings(spark, sf_dir("sf0.1")).select("position").collect()]
    assert sorted(got) == list(range(1, len(got) + 1))


@pytest.mark.parametrize("job", [reconcile.keep_first, reconcile.collect_group_urls, reconcile.sync_jobs_first_match])
def test_storage_order_is_that_of_the_files(spark, tmp_path, job):
    whole = pq.read_table(f"{sf_dir('sf0.01')}/jobs.parquet")
    folder = tmp_path / "jobs.parquet"
    folder.mkdir()
    cuts = [0, 50, whole.num_rows // 3, whole.num_rows]  # the largest file, which Spark reads first, comes last
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        pq.write_table(whole.slice(a, b - a), folder / f"part-{k}.parquet")
    for name in ("scrapes", "job_inserts"):
        shutil.copyfile(f"{sf_dir('sf0.01')}/{name}.parquet", tmp_path / f"{name}.parquet")
    rows = lambda path: sorted(map(tuple, job(spark, path).select("_id", "isExpired").collect()))
    assert rows(str(tmp_path)) == rows(sf_dir("sf0.01"))


def test_interrupted_commit_leaves_the_run_open(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    (tmp_path / "runs" / "r1").mkdir(parents=True)
    (tmp_path / "runs" / "r1" / "_COMMITTED.draft").touch()
    assert store.committed_runs() == []
    store.begin("r1").commit(n=1)
    assert store.committed_runs() == ["r1"] and store.metadata("r1")["n"] == 1
    with pytest.raises(RuntimeError):
        store.begin("r1")
