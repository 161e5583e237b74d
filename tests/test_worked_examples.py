"""Tests comparing job output with manually calculated results for edge cases."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from filmloom.plans import all_jobs
from tests.support import assert_same_rows, rows, write_tables
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_job(name, data_dir):
        tables, columns, _ = EXAMPLES[name]
        return rows(
            all_jobs()[name](spark, write_tables(data_dir, **tables)).select(
                columns.split()
            )
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_worked_example(results, name):
    _, columns, expected = EXAMPLES[name]
    assert_same_rows(
        results[name].result(), [dict(zip(columns.split(), row)) for row in expected]
    )
