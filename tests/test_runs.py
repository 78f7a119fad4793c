import pytest

from dinerflow.plans import runs as R
from tests.compare import assert_same_rows

CASES = [
    (R.status_line_parse, R.STATUS_LINE_PARSE_SQL),
    (R.step_latest_status, R.STEP_LATEST_STATUS_SQL),
    (R.daily_run_restart, R.DAILY_RUN_RESTART_SQL),
    (R.run_duration_stats, R.RUN_DURATION_STATS_SQL),
    (R.daily_step_success_rate, R.DAILY_STEP_SUCCESS_RATE_SQL),
    (R.stuck_runs_report, R.STUCK_RUNS_REPORT_SQL),
    (R.run_log_reconcile, R.RUN_LOG_RECONCILE_SQL),
    (R.late_status_lines, R.LATE_STATUS_LINES_SQL),
    (R.log_retention_select, R.LOG_RETENTION_SELECT_SQL),
    (R.landing_file_dates, R.LANDING_FILE_DATES_SQL),
    (R.pending_batches, R.PENDING_BATCHES_SQL),
    (R.landing_late_arrivals, R.LANDING_LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)
