"""Tests that each job with a reference SQL query matches its columns, types and rows."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewash import jobs, streaming
from tablewash.cli import find_jobs
from tests.support import assert_matches_sql, session_setting

JOBS = find_jobs()
SQL_BY_JOB = {
    constant.lower(): sql
    for package in (jobs, streaming)
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    if module_info.name.endswith("_sql")
    for constant, sql in vars(importlib.import_module(module_info.name)).items()
    if constant.lower() in JOBS
}

# Disable automatic broadcast joins for the edge-case tables to simulate large inputs.
BROADCAST_THRESHOLDS = {"medium_dir": "10m", "awkward_dir": "-1", "empty_dir": "10m"}


@pytest.fixture(scope="module", params=BROADCAST_THRESHOLDS)
def comparisons(spark, request):
    """Return a completed future for each selected job's SQL comparison.

    Comparisons run concurrently because they spend most of their time waiting.
    """
    input_dir = request.getfixturevalue(request.param)
    tests = [item for item in request.session.items if item.module is request.module]

    def compare(name):
        assert_matches_sql(JOBS[name](spark, input_dir), SQL_BY_JOB[name], input_dir)

    threshold = BROADCAST_THRESHOLDS[request.param]
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        with ThreadPoolExecutor(6) as pool:
            job_names = sorted({test.callspec.params["name"] for test in tests})
            return {name: pool.submit(compare, name) for name in job_names}


@pytest.mark.parametrize("name", sorted(SQL_BY_JOB))
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
