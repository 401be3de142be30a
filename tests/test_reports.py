"""Every report with an SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, run_sql
from tickloom.plans import REPORTS
from tickloom.plans.definitions import load_report_sql

REPORTS_WITH_SQL = [name for name in REPORTS if load_report_sql(name)]
REPORTS_WITHOUT_SQL = [name for name in REPORTS if name not in REPORTS_WITH_SQL]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected case. Cases run concurrently as tiny inputs leave cores idle."""

    def run_report(data_dir, name):
        return REPORTS[name](spark.newSession(), data_dir).toArrow()

    tests = [test for test in request.session.items if "results" in test.fixturenames]
    test_params = [test.callspec.params for test in tests]
    cases = [
        (request.getfixturevalue(f"{p['data_dir']}_dir"), p["name"])
        for p in test_params
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_report, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
@pytest.mark.parametrize("data_dir", ["small", "awkward", "empty"], indirect=True)
def test_report_matches_sql_definition(results, data_dir, name):
    assert_same_rows(
        results[data_dir, name].result(), run_sql(data_dir, load_report_sql(name))
    )


@pytest.mark.parametrize("name", REPORTS_WITHOUT_SQL)
def test_models_and_estimates_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert REPORTS[name](spark, empty_dir).collect() == []


def test_documentation_lists_every_report():
    reports_doc = (Path(__file__).parents[1] / "docs" / "reports.md").read_text()
    assert [name for name in REPORTS if f"| `{name}` |" not in reports_doc] == []
