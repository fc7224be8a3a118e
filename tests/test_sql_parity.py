"""Compare every job that can be expressed in SQL with its reference query, row by row.

Query planning dominates the runtime on tables this small, so the selected jobs for each dataset
run concurrently before the first comparison.
"""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.datasets import write_tables
from tests.settings import LARGE_TABLE_CONF, configured
from tillcast.cli import find_jobs
from tillcast.sources.schemas import TABLE_SCHEMAS

JOBS = find_jobs()
DATA_SETS = {"sample_dir": {}, "awkward_dir": LARGE_TABLE_CONF, "empty_dir": {}}


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for ``module.job`` from ``module_sql.JOB``, or None if missing."""
    module_name = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture(scope="module", params=DATA_SETS)
def finished_runs(request, spark):
    """Run the selected jobs and return the data directory and completed futures by job name."""
    data_dir = request.getfixturevalue(request.param)
    tests = (test for test in request.session.items if test.module is request.module)
    job_names = sorted({test.callspec.params["name"] for test in tests})

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    with configured(spark, DATA_SETS[request.param]), ThreadPoolExecutor(8) as pool:
        return data_dir, {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(finished_runs, name):
    data_dir, futures = finished_runs
    assert_same_rows(futures[name].result(), run_sql(get_reference_sql(name), data_dir))
