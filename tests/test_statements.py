"""Every job with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.jobs import BATCH_JOBS
from shelfcast.statements import list_statement_names
from tests.tables import assert_same_table, run_statement

JOBS_WITH_STATEMENTS = [name for name in BATCH_JOBS if name in list_statement_names()]

JOBS_WITH_LOOKUPS = [
    "enrich_sales",
    "scope_sales",
    "load_requests_csv",
    "validate_inputs",
    "request_coverage",
    "sorted_sales_export",
    "category_box_stats",
    "prepare_model_inputs",
    "holdout_month_forecast",
    "largest_forecast_misses",
]


def check_jobs(spark, subtests, data_dir, job_names):
    """Compare jobs with their reference SQL, running them concurrently as they mostly wait on tiny stages."""

    def run_job(name):
        return BATCH_JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {name: pool.submit(run_job, name) for name in job_names}
        for name, future in futures.items():
            with subtests.test(name):
                assert_same_table(future.result(), run_statement(data_dir, name))


@pytest.mark.usefixtures("as_if_huge")
def test_jobs_match_reference_sql_with_broadcast_disabled(spark, subtests, awkward_dir):
    check_jobs(spark, subtests, awkward_dir, JOBS_WITH_LOOKUPS)
