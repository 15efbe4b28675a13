"""Each job with a stored SQL statement must return exactly what the SQL returns."""

import pytest

from clickbeam.plans.common import available_sql
from tests.compare import assert_same, duck
from tests.jobs import JOBS

STATEMENTS = available_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, folder, name):
    job = JOBS[name]
    con = duck(folder)
    assert_same(job(spark, folder), con, STATEMENTS[name])
