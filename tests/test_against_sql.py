"""Test every job that has an equivalent SQL query against that reference query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from matinee.cli import JOBS
from tests.compare import assert_matches_sql


def get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]

END_TO_END_JOBS = [
    "source_tables_load",
    "csv_rejected_lines",
    "film_csv_import",
    "staff_list_csv_import",
    "staff_json_import",
    "rental_delivery_upsert",
    "final_data_asset",
    "final_data_asset_tsql",
    "campaign_questions_report",
]

EMPTY_INPUT_JOBS = [
    "campaign_questions_report",
    "join_key_profile",
    "join_step_audit",
    "source_column_profile",
    "dialect_differences",
]

CASES = [
    *((name, "untidy") for name in JOBS_WITH_SQL),
    *((name, "small") for name in END_TO_END_JOBS),
    *((name, "empty") for name in EMPTY_INPUT_JOBS),
]


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases in a thread pool, since jobs on such small tables spend most of their time waiting."""

    def compare_with_sql(job_name: str, source_dir: str) -> None:
        assert_matches_sql(
            JOBS[job_name](spark, source_dir),
            source_dir,
            get_reference_sql(JOBS[job_name]),
        )

    tests = [test for test in request.session.items if test.module is request.module]
    selected_cases = [test.callspec.params["case"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare_with_sql, case[0], request.getfixturevalue(case[1]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()
