"""Test that every job with a SQL definition returns the same result as that SQL, on clean and messy data."""

import re
from importlib import resources

import pytest

from tests.support import to_multiset, current_plan, database
from tieout.plans.definitions import load_sql_definition
from tieout.plans.index import get_all_jobs

JOBS = {name: job for name, job in get_all_jobs().items() if load_sql_definition(job)}


@pytest.mark.parametrize("data", ["small_data", "messy_data"])
@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_matches_sql_definition(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    result = job(spark, data_dir)
    expected = database(data_dir).execute(load_sql_definition(job))
    assert result.columns == [column[0] for column in expected.description]
    assert to_multiset(result) == to_multiset(expected.fetchall())
    assert not re.search("Python|NestedLoop|Cartesian", current_plan(result))


def test_every_sql_file_belongs_to_a_job():
    files = (resources.files("tieout.plans") / "sql").glob("*/*.sql")
    assert {f"{file.parent.name}.{file.stem}" for file in files} == set(JOBS)
