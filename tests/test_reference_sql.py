"""Each job with an exactly stated result equals its DuckDB formulation,
on the regular tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from table_checks import assert_same_rows, sf_dir
from snapledger.plans import reference_sql, reference_sql_names
from snapledger.plans.catalog import JOBS

NAMES = reference_sql_names()


def test_every_reference_sql_names_a_job():
    assert NAMES and all(n in JOBS for n in NAMES)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, tables):
    d = sf_dir(tables)
    assert_same_rows(JOBS[name](spark, d), reference_sql(name), d)
