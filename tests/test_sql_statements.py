"""Check that every job with a SQL statement returns exactly the same rows as that statement."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tillroll import catalog
from tillroll.sql import build_job_sql

JOBS = catalog.jobs()
JOBS_WITH_SQL = sorted(
    name
    for name, job in JOBS.items()
    if Path(inspect.getfile(job)).with_name(f"{name}.sql").exists()
)
CASES = [
    *(
        (name, data_fixture)
        for data_fixture in ("sample_dir", "awkward_dir")
        for name in JOBS_WITH_SQL
    ),
    *((name, "empty_dir") for name in sorted(JOBS)),
]


def check(spark, name: str, data_dir: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result_df, build_job_sql(name), data_dir)
    else:
        assert result_df.isEmpty()


@pytest.fixture(scope="module")
def checks(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since on tables this small most time is spent waiting."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if getattr(item, "function", None) is test_job_returns_the_stated_rows
    ]
    executor = ThreadPoolExecutor(4)
    yield {
        (name, data_fixture): executor.submit(
            check, spark, name, request.getfixturevalue(data_fixture)
        )
        for name, data_fixture in selected_cases
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_returns_the_stated_rows(checks, case):
    checks[case].result()


def test_every_sql_file_is_colocated_with_its_job():
    package_dirs = (Path(package.__file__).parent for package in catalog.JOB_PACKAGES)
    assert (
        sorted(
            path.stem
            for package_dir in package_dirs
            for path in package_dir.rglob("*.sql")
        )
        == JOBS_WITH_SQL
    )
