"""Every job matches its SQL definition, handles empty tables and has scalable query plans."""

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame

from mailyield.definitions import load_sql_definition, has_sql_definition
from mailyield.jobs import JOBS
from mailyield.sources.exports import NoExportError
from tests.comparing import assert_matches_sql
from tests.explaining import assert_scalable, written_frames

JOBS_WITH_DEFINITIONS = [name for name in JOBS if has_sql_definition(name)]
NEVER_EMPTY_JOBS = ["health_score_weights"]
JOBS_REQUIRING_EXPORT = ["latest_export_load", "daily_review_run"]


@dataclass
class JobResults:
    """Job results for one source directory, plus all DataFrames written during the run."""

    source: str
    results: dict[str, Future]
    written: list[DataFrame]


@pytest.fixture(scope="module")
def run_jobs(request, spark):
    """Run the selected tests' jobs concurrently, since each is mostly idle on small tables."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = {
        item.callspec.params["name"]
        for item in selected_tests
        if hasattr(item, "callspec")
    }

    def run_job(name, source):
        result = JOBS[name](spark, source)
        result.collect()
        return result

    def run_all(source):
        with written_frames() as written_dfs, ThreadPoolExecutor(5) as pool:
            futures = {
                name: pool.submit(run_job, name, source)
                for name in sorted(job_names or JOBS)
            }
        return JobResults(source, futures, written_dfs)

    return run_all


@pytest.fixture(scope="module")
def on_awkward(run_jobs, awkward):
    return run_jobs(awkward)


@pytest.fixture(scope="module")
def on_sample(run_jobs, small_sample):
    return run_jobs(small_sample)


@pytest.fixture(scope="module")
def on_empty(run_jobs, empty):
    return run_jobs(empty)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition_on_edge_cases(on_awkward, name):
    result = on_awkward.results[name].result()
    assert assert_matches_sql(result, on_awkward.source, load_sql_definition(name)) > 0


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition_on_sample_data(on_sample, name):
    assert_matches_sql(
        on_sample.results[name].result(), on_sample.source, load_sql_definition(name)
    )


@pytest.mark.parametrize("name", JOBS)
def test_result_plan_is_scalable(on_sample, name):
    assert_scalable(on_sample.results[name].result())


def test_written_table_plans_are_scalable(on_sample):
    for df in on_sample.written:
        assert_scalable(df)


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - {*JOBS_REQUIRING_EXPORT, *NEVER_EMPTY_JOBS})
)
def test_empty_input_returns_no_rows(on_empty, name):
    assert on_empty.results[name].result().collect() == []


@pytest.mark.parametrize("name", JOBS_REQUIRING_EXPORT)
def test_job_fails_without_an_export(on_empty, name):
    with pytest.raises(NoExportError):
        on_empty.results[name].result()
