"""Tests comparing each built-in query to its DuckDB reference SQL, where one exists."""

import importlib
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.comparison import assert_matches_sql

QUERY_MODULES = [
    "feedwarden.streaming.queries",
    "feedwarden.plans.audits.queries",
    "feedwarden.plans.calibration.queries",
    "feedwarden.plans.contacts.queries",
    "feedwarden.plans.discrepancy.queries",
    "feedwarden.plans.generation.queries",
    "feedwarden.plans.ingest.queries",
    "feedwarden.plans.monitoring.queries",
    "feedwarden.plans.notifications.queries",
    "feedwarden.plans.repeats.queries",
    "feedwarden.plans.silence.queries",
]
STEP_MODULES = [
    "feedwarden.plans.discrepancy.steps",
    "feedwarden.plans.repeats.steps",
    "feedwarden.plans.silence.steps",
]


class Case(NamedTuple):
    query: Callable[[SparkSession, str], DataFrame]
    statement: str
    session_fixture: str
    data_fixture: str


def generate_cases(
    module_names: list[str], session_fixture: str, data_fixture: str
) -> Iterator[Case]:
    """Yield a case for each query whose uppercased name is defined in the sibling `duckdb_sql`."""
    for module in map(importlib.import_module, module_names):
        statements = vars(importlib.import_module(".duckdb_sql", module.__package__))
        for name, query in vars(module).items():
            if (
                getattr(query, "__module__", None) == module.__name__
                and name.upper() in statements
            ):
                yield Case(
                    query, statements[name.upper()], session_fixture, data_fixture
                )


CASES = [
    *generate_cases(QUERY_MODULES + STEP_MODULES, "strained", "odd_dir"),
    *generate_cases(QUERY_MODULES, "spark", "sample_dir"),
    *generate_cases(QUERY_MODULES, "spark", "empty_dir"),
]


def compare(case: Case, session: SparkSession, data_dir: str) -> None:
    num_rows = assert_matches_sql(
        case.query(session, data_dir), data_dir, case.statement
    )
    assert (
        num_rows or case.data_fixture != "odd_dir"
    ), "the odd fleet has no case for this query"


@pytest.fixture(scope="module")
def comparisons(request: pytest.FixtureRequest) -> Iterator[dict[Case, Future]]:
    """Run the selected cases in a thread pool, since each is too small to saturate Spark."""
    tests = [test for test in request.session.items if test.module is request.module]
    selected_cases = [test.callspec.params["case"] for test in tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            case: pool.submit(
                compare,
                case,
                request.getfixturevalue(case.session_fixture),
                request.getfixturevalue(case.data_fixture),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda c: f"{c.query.__name__}-{c.data_fixture}"
)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
