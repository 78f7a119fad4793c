"""Run-log jobs: status-line parsing, latest status per step, run statistics, log
retention, landing-folder checks and reconciliation of logs against the run-log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinerflow.operators import runlog as R
from dinerflow.sources.statuslog import PARSED_STATUS_LINES_SQL, parse_status_lines
from dinerflow.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_status_lines(read_table(spark, tables_dir, "status_lines"))


def status_line_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed run-log rows (with file name and line number) from every well-formed line."""
    return _parsed(spark, tables_dir)


STATUS_LINE_PARSE_SQL = PARSED_STATUS_LINES_SQL


def step_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest parsed status of each step and the action it implies."""
    return R.latest_per_step(_parsed(spark, tables_dir))


_LATEST_SQL = """
SELECT job_step, job_id, start_time, end_time, job_status,
       CASE job_status WHEN 'RUNNING' THEN 'wait' WHEN 'FAILED' THEN 'retry' ELSE 'run' END AS action
FROM (SELECT *, row_number() OVER (PARTITION BY job_step
        ORDER BY start_time DESC NULLS LAST, end_time DESC NULLS LAST, job_id DESC, job_status DESC) AS rn FROM {src})
WHERE rn = 1
"""
STEP_LATEST_STATUS_SQL = _LATEST_SQL.format(src=f"({PARSED_STATUS_LINES_SQL})")


def daily_run_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step of the daily run, its latest run-log row and whether to run, retry or wait."""
    return R.restart_plan(spark, read_table(spark, tables_dir, "run_log"))


DAILY_RUN_RESTART_SQL = """
WITH s AS (SELECT * FROM (VALUES ('Json_to_Csv'), ('Load-CSV-To-Listing-Table'), ('Load-Listing-Summary-Table')) v(job_step)),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_step
        ORDER BY start_time DESC NULLS LAST, end_time DESC NULLS LAST, job_id DESC, job_status DESC) AS rn
      FROM (SELECT DISTINCT * FROM run_log)) WHERE rn = 1)
SELECT s.job_step, l.job_id, l.job_status,
       CASE l.job_status WHEN 'RUNNING' THEN 'wait' WHEN 'FAILED' THEN 'retry' ELSE 'run' END AS action
FROM s LEFT JOIN l USING (job_step)
"""


def run_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, outcomes and duration statistics of finished runs per step."""
    return R.run_duration_stats(read_table(spark, tables_dir, "run_log"))


_RUNS_SQL = """(SELECT *, epoch(end_time) - epoch(start_time) AS duration_s FROM (SELECT DISTINCT * FROM run_log)
  WHERE job_status IN ('SUCCESS', 'FAILED') AND end_time IS NOT NULL)"""

RUN_DURATION_STATS_SQL = f"""
SELECT job_step, count(*) AS runs, count(CASE WHEN job_status = 'SUCCESS' THEN 1 END) AS succeeded,
       count(CASE WHEN job_status = 'FAILED' THEN 1 END) AS failed, avg(duration_s) AS avg_s,
       CAST(max(duration_s) AS BIGINT) AS max_s, CAST(quantile_disc(duration_s, 0.5) AS BIGINT) AS p50_s
FROM {_RUNS_SQL} GROUP BY job_step
"""


def daily_step_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished runs and their success rate per UTC day and step."""
    return R.daily_step_success_rate(read_table(spark, tables_dir, "run_log"))


DAILY_STEP_SUCCESS_RATE_SQL = f"""
SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, job_step, count(*) AS runs,
       count(CASE WHEN job_status = 'SUCCESS' THEN 1 END) AS succeeded,
       count(CASE WHEN job_status = 'SUCCESS' THEN 1 END) / count(*) AS success_rate
FROM {_RUNS_SQL} GROUP BY ALL
"""


def stuck_runs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs with a RUNNING row and no final row: candidates for a stuck or killed job."""
    return R.stuck_runs(read_table(spark, tables_dir, "run_log"))


STUCK_RUNS_REPORT_SQL = """
SELECT job_id, job_step, start_time, count(*) AS rows FROM run_log GROUP BY ALL
HAVING bool_or(job_status = 'RUNNING') AND NOT coalesce(bool_or(job_status IN ('SUCCESS', 'FAILED')), false)
"""


def run_log_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs seen in the status lines versus runs recorded in the run-log table."""
    return R.reconcile_runs(_parsed(spark, tables_dir), read_table(spark, tables_dir, "run_log"))


RUN_LOG_RECONCILE_SQL = f"""
WITH a AS (SELECT job_id, job_step, start_time,
             arg_max(job_status, coalesce(end_time, TIMESTAMP '0001-01-01')) FILTER (WHERE job_status IN ('SUCCESS', 'FAILED')) AS line_status
           FROM ({PARSED_STATUS_LINES_SQL}) GROUP BY ALL),
b AS (SELECT job_id, job_step, start_time,
             arg_max(job_status, coalesce(end_time, TIMESTAMP '0001-01-01')) FILTER (WHERE job_status IN ('SUCCESS', 'FAILED')) AS table_status
      FROM run_log GROUP BY ALL)
SELECT coalesce(a.job_id, b.job_id) AS job_id, coalesce(a.job_step, b.job_step) AS job_step,
       coalesce(a.start_time, b.start_time) AS start_time, a.job_id IS NOT NULL AS in_lines,
       b.job_id IS NOT NULL AS in_table, line_status, table_status
FROM a FULL OUTER JOIN b ON a.job_id IS NOT DISTINCT FROM b.job_id AND a.job_step IS NOT DISTINCT FROM b.job_step
  AND a.start_time IS NOT DISTINCT FROM b.start_time
"""


def late_status_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final status lines found in a log file other than their run's start-minute file."""
    return R.late_status_lines(_parsed(spark, tables_dir))


LATE_STATUS_LINES_SQL = f"""
WITH p AS ({PARSED_STATUS_LINES_SQL}),
x AS (SELECT *, regexp_extract(file_name, '([^/]*)$', 1) AS name FROM p
      WHERE job_status IN ('SUCCESS', 'FAILED') AND start_time IS NOT NULL)
SELECT file_name, line_no, job_id, job_step, start_time,
       CAST(floor((epoch(TRY_STRPTIME(regexp_extract(name, '^log_(\\d{{8}}_\\d{{4}})\\.log$', 1), '%d%m%Y_%H%M'))
                   - epoch(date_trunc('minute', start_time))) / 60) AS BIGINT) AS minutes_late
FROM x WHERE name <> 'log_' || strftime(start_time, '%d%m%Y_%H%M') || '.log'
"""


def log_retention_select(spark: SparkSession, tables_dir: str, as_of: str = "2019-07-30") -> DataFrame:
    """Log files dated two to seven days before `as_of`; a selection, nothing is deleted."""
    return R.expired_logs(read_table(spark, tables_dir, "status_lines"), as_of)


LOG_RETENTION_SELECT_SQL = """
WITH f AS (SELECT DISTINCT file_name FROM status_lines),
d AS (SELECT file_name, TRY_CAST(TRY_STRPTIME(regexp_extract(regexp_extract(file_name, '([^/]*)$', 1),
        '^log_(\\d{8})_\\d{4}\\.log$', 1), '%d%m%Y') AS DATE) AS log_date FROM f)
SELECT file_name, log_date, CAST(DATE '2019-07-30' - log_date AS INT) AS age_days FROM d
WHERE DATE '2019-07-30' - log_date BETWEEN 2 AND 7
"""


def landing_file_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing file with its base name and the yyyyMMdd date its name carries."""
    landing = read_table(spark, tables_dir, "landing_files")
    name = R.base_name("file_path")
    return landing.select("file_path", name.alias("name"), R.name_filedate(name).alias("filedate"))


LANDING_FILE_DATES_SQL = """
WITH n AS (SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM landing_files),
t AS (SELECT *, split_part(split_part(name, '_', 2), '.', 1) AS tok FROM n)
SELECT file_path, name,
       CASE WHEN regexp_matches(tok, '^\\d{8}$')
            THEN CAST(strftime(TRY_STRPTIME(tok, '%Y%m%d'), '%Y%m%d') AS INT) END AS filedate
FROM t
"""


def pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered extract dates the raw table does not hold yet."""
    return R.pending_extract_dates(read_table(spark, tables_dir, "landing_files"),
                                   read_table(spark, tables_dir, "raw_listings"))


PENDING_BATCHES_SQL = """
WITH e AS (SELECT CAST(strftime(TRY_STRPTIME(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1),
             '^listings_(\\d{8})\\.csv$', 1), '%Y%m%d'), '%Y%m%d') AS INT) AS filedate, size_bytes FROM landing_files)
SELECT filedate, count(*) AS files, sum(size_bytes) AS bytes FROM e
WHERE filedate IS NOT NULL AND filedate NOT IN (SELECT DISTINCT filedate FROM raw_listings)
GROUP BY filedate
"""


def landing_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract and feed files that landed two or more days after the date in their name."""
    return R.late_arrivals(read_table(spark, tables_dir, "landing_files"))


LANDING_LATE_ARRIVALS_SQL = """
WITH n AS (SELECT file_path, modified_at, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM landing_files),
d AS (SELECT file_path, modified_at,
        CASE WHEN regexp_matches(name, '^listings_\\d{8}')
               THEN TRY_CAST(TRY_STRPTIME(substr(name, 10, 8), '%Y%m%d') AS DATE)
             WHEN regexp_matches(name, '^file\\d+\\.json$') AND TRY_CAST(regexp_extract(name, '^file(\\d+)', 1) AS INT) >= 1
               THEN DATE '2019-06-09' + CAST(regexp_extract(name, '^file(\\d+)', 1) AS INT) - 1 END AS name_date
      FROM n)
SELECT file_path, name_date, modified_at, CAST(CAST(timezone('UTC', modified_at) AS DATE) - name_date AS INT) AS days_late
FROM d WHERE CAST(timezone('UTC', modified_at) AS DATE) - name_date >= 2
"""
