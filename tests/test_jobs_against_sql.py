"""Check that every job with a reference SQL query returns exactly the rows of that query.

Small jobs mostly wait on Spark's scheduler, so each class runs its selected jobs concurrently.
"""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from samefolk.cli import get_jobs
from tests.conftest import lower_skew_thresholds
from tests.support.tables import to_multiset, run_sql

JOBS = get_jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}


def run_selected(request, spark, data_dir):
    def run_job(name):
        df = JOBS[name](spark, data_dir)
        return df.columns, to_multiset(df)

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    yield data_dir, {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


def check(submitted_jobs, name):
    data_dir, futures = submitted_jobs
    columns, rows = futures[name].result()
    expected_columns, expected_rows = run_sql(data_dir, STATEMENTS[name])
    assert columns == expected_columns
    assert rows == to_multiset(expected_rows)
    return rows


class TestAwkwardTables:
    @pytest.fixture(scope="class")
    @classmethod
    def started(cls, request, spark, awkward_dir):
        yield from run_selected(request, spark, awkward_dir)

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_job_equals_sql(self, started, name):
        assert check(started, name), "the tables give this job nothing to do"


class TestHotRoutes:
    """The skew-handling code paths return the same rows as the default paths."""

    @pytest.fixture(scope="class")
    @classmethod
    def started(cls, request, spark, awkward_dir):
        with pytest.MonkeyPatch.context() as patch:
            lower_skew_thresholds(patch)
            yield from run_selected(request, spark, awkward_dir)

    @pytest.mark.parametrize(
        "name",
        [
            "all_pairs_agreement",
            "assign_best_bucket",
            "author_clusters",
            "blocking_pass_quality",
            "build_block_index",
            "dedupe_product_catalog",
            "entity_clusters",
            "entity_signatures",
            "ground_truth_pairs",
            "link_citations",
            "threshold_buckets",
            "typo_tolerant_join",
            "unmatched_records",
            "validate_match_requests",
        ],
    )
    def test_job_equals_sql(self, started, name):
        check(started, name)


class TestGeneratedTables:
    @pytest.fixture(scope="class")
    @classmethod
    def started(cls, request, spark, small_dir):
        yield from run_selected(request, spark, small_dir)

    @pytest.mark.parametrize(
        "name",
        [
            "answer_match_requests",
            "compare_presets",
            "golden_records",
            "multi_dataset_experiment",
            "normalize_records",
            "read_mixed_format_uploads",
            "resolve_entities",
        ],
    )
    def test_job_equals_sql(self, started, name):
        check(started, name)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def started(cls, request, spark, empty_dir):
        yield from run_selected(request, spark, empty_dir)

    @pytest.mark.parametrize("name", JOBS)
    def test_job_runs_and_equals_any_sql(self, started, name):
        if name in STATEMENTS:
            check(started, name)
        else:
            started[1][name].result()
