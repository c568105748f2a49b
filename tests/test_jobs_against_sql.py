"""Check jobs with exact expected results against their reference SQL, on both typical and edge-case data."""

import pytest

from tests.support import assert_same_rows, run_sql, runnable_jobs, get_reference_sql


@pytest.mark.parametrize(
    "job", [job for job in runnable_jobs() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(job, any_chain, result):
    expected = run_sql(get_reference_sql(job), any_chain)
    assert expected.num_rows > 0
    assert_same_rows(result(job, any_chain), expected)


@pytest.mark.parametrize("job", runnable_jobs())
def test_empty_input_returns_no_rows(job, empty, result):
    assert result(job, empty).num_rows == 0
