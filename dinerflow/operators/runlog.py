"""Run-log logic: latest status per step, run outcomes, retention and pending batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.functions.time import filedate_int, utc_date, utc_timestamp
from dinerflow.operators.joins import fits_broadcast
from dinerflow.schemas import FEED_FIRST_DATE, JOB_STEPS

FINAL = ["SUCCESS", "FAILED"]


def next_action(status: str | Column) -> Column:
    """What the latest status implies: wait on RUNNING, retry FAILED, run otherwise."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == "RUNNING", "wait").when(s == "FAILED", "retry").otherwise("run")


def latest_per_step(rows: DataFrame) -> DataFrame:
    """The latest row of every job step: largest start_time, then end_time (NULL last), then
    job_id descending.

    `max(struct(...))` orders NULL lowest, which is exactly "NULL last" for a descending
    pick; being an aggregate it is combined map-side, so a step with millions of rows
    costs one candidate per task.
    """
    best = rows.groupBy("job_step").agg(
        F.max(F.struct("start_time", "end_time", "job_id", "job_status")).alias("b"))
    return best.select("job_step", "b.job_id", "b.start_time", "b.end_time", "b.job_status",
                       next_action("b.job_status").alias("action"))


def restart_plan(spark: SparkSession, run_log: DataFrame, steps: list[str] = JOB_STEPS) -> DataFrame:
    """For each step of the daily run, its latest run-log row and the action to take next.

    Steps with no history get status NULL and action 'run'.
    """
    latest = latest_per_step(run_log.distinct())
    all_steps = spark.createDataFrame([(s, i) for i, s in enumerate(steps)], "job_step string, step_no int")
    joined = all_steps.join(latest, "job_step", "left")
    return joined.select("job_step", "job_id", "job_status",
                         F.coalesce("action", F.lit("run")).alias("action"))


def finished_runs(run_log: DataFrame) -> DataFrame:
    """Distinct finished runs (SUCCESS or FAILED with an end time) and their duration."""
    runs = run_log.distinct().where(F.col("job_status").isin(FINAL) & F.col("end_time").isNotNull())
    return runs.withColumn(
        "duration_s", F.col("end_time").cast("long") - F.col("start_time").cast("long"))


def run_duration_stats(run_log: DataFrame) -> DataFrame:
    runs = finished_runs(run_log)
    return runs.groupBy("job_step").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("job_status") == "SUCCESS", 1)).alias("succeeded"),
        F.count(F.when(F.col("job_status") == "FAILED", 1)).alias("failed"),
        F.avg("duration_s").alias("avg_s"),
        F.max("duration_s").alias("max_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_s)").cast("bigint").alias("p50_s"))


def daily_step_success_rate(run_log: DataFrame) -> DataFrame:
    runs = finished_runs(run_log).withColumn("day", utc_date("start_time"))
    ok = F.count(F.when(F.col("job_status") == "SUCCESS", 1))
    return runs.groupBy("day", "job_step").agg(
        F.count(F.lit(1)).alias("runs"), ok.alias("succeeded"), (ok / F.count(F.lit(1))).alias("success_rate"))


RUN_KEY = ["job_id", "job_step", "start_time"]


def stuck_runs(run_log: DataFrame) -> DataFrame:
    """Runs that logged RUNNING but never a final status, with their row counts."""
    g = run_log.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("job_status") == "RUNNING").alias("running"),
        F.max(F.col("job_status").isin(FINAL)).alias("finished"))
    return g.where(F.col("running") & ~F.coalesce("finished", F.lit(False))).select(*RUN_KEY, "rows")


def final_status_per_run(rows: DataFrame) -> DataFrame:
    """One row per run with its final status (largest end_time among final rows), or NULL."""
    final = F.when(F.col("job_status").isin(FINAL), F.struct("end_time", "job_status"))
    return rows.groupBy(*RUN_KEY).agg(F.max(final).alias("f")).select(
        *RUN_KEY, F.col("f.job_status").alias("status"))


def reconcile_runs(lines: DataFrame, table: DataFrame) -> DataFrame:
    """Runs seen in status lines versus runs in the run-log table, by (job, step, start)."""
    a = final_status_per_run(lines).withColumnRenamed("status", "line_status").withColumn("in_lines", F.lit(True))
    b = final_status_per_run(table).withColumnRenamed("status", "table_status").withColumn("in_table", F.lit(True))
    cond = [a[k].eqNullSafe(b[k]) for k in RUN_KEY]
    j = a.join(b, cond, "full_outer")
    return j.select(*[F.coalesce(a[k], b[k]).alias(k) for k in RUN_KEY],
                    F.coalesce("in_lines", F.lit(False)).alias("in_lines"),
                    F.coalesce("in_table", F.lit(False)).alias("in_table"),
                    "line_status", "table_status")


# ---------------------------------------------------------------- file names


def base_name(path: str | Column) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def log_file_date(name: Column) -> Column:
    """The date in `log_ddMMyyyy_HHmm.log`; NULL when the name does not match or is invalid."""
    digits = F.regexp_extract(name, r"^log_(\d{8})_\d{4}\.log$", 1)
    return F.when(digits != "", F.try_to_date(digits, "ddMMyyyy"))


def log_file_minute(name: Column) -> Column:
    """The UTC minute in `log_ddMMyyyy_HHmm.log`; NULL when it does not parse."""
    digits = F.regexp_extract(name, r"^log_(\d{8}_\d{4})\.log$", 1)
    return F.when(digits != "", utc_timestamp(digits, "ddMMyyyy_HHmm"))


def expired_logs(file_names: DataFrame, as_of: str, min_age: int = 2, max_age: int | None = 7) -> DataFrame:
    """Log files aged min_age..max_age days (inclusive) as of `as_of`; nothing is deleted."""
    f = file_names.select("file_name").distinct()
    d = log_file_date(base_name("file_name"))
    aged = f.select("file_name", d.alias("log_date"),
                    F.datediff(F.to_date(F.lit(as_of)), d).alias("age_days"))
    cond = F.col("age_days") >= min_age
    if max_age is not None:
        cond = cond & (F.col("age_days") <= max_age)
    return aged.where(cond)


def name_filedate(name: Column) -> Column:
    """The yyyyMMdd date in the second '_' token of a file name, cut at its first '.'."""
    tok = F.substring_index(F.get(F.split(name, "_"), 1), ".", 1)
    return F.when(tok.rlike(r"^\d{8}$"), filedate_int(F.try_to_date(tok, "yyyyMMdd")))


def ordinal_filedate(name: Column, first_date: str = FEED_FIRST_DATE) -> Column:
    """For `file<N>.json` (N >= 1) the date first_date + N - 1 as yyyyMMdd; NULL otherwise."""
    n = F.regexp_extract(name, r"^file(\d+)\.json$", 1).try_cast("int")
    return F.when(n >= 1, filedate_int(F.date_add(F.to_date(F.lit(first_date)), n - 1)))


def extract_date(name: Column) -> Column:
    """The date of an extract named exactly `listings_<yyyyMMdd>.csv`; NULL otherwise."""
    digits = F.regexp_extract(name, r"^listings_(\d{8})\.csv$", 1)
    return F.when(digits != "", filedate_int(F.try_to_date(digits, "yyyyMMdd")))


def pending_extract_dates(landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Delivered extract dates that the raw table does not hold yet, with files and bytes."""
    ext = landing.select(extract_date(base_name("file_path")).alias("filedate"), "size_bytes").where(
        F.col("filedate").isNotNull())
    loaded = raw.select("filedate").distinct()
    side = F.broadcast(loaded) if fits_broadcast(loaded) else loaded
    return ext.join(side, "filedate", "left_anti").groupBy("filedate").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))


def late_arrivals(landing: DataFrame, first_date: str = FEED_FIRST_DATE, min_days: int = 2) -> DataFrame:
    name = base_name("file_path")
    ext = F.regexp_extract(name, r"^listings_(\d{8})", 1)
    n = F.regexp_extract(name, r"^file(\d+)\.json$", 1).try_cast("int")
    name_date = (F.when(ext != "", F.try_to_date(ext, "yyyyMMdd"))
                 .when(n >= 1, F.date_add(F.to_date(F.lit(first_date)), n - 1)))
    x = landing.select("file_path", name_date.alias("name_date"), "modified_at")
    x = x.withColumn("days_late", F.datediff(utc_date("modified_at"), F.col("name_date")))
    return x.where(F.col("days_late") >= min_days)



def late_status_lines(parsed: DataFrame) -> DataFrame:
    """Final status lines written to a log file other than their run's start-minute file."""
    final = parsed.where(F.col("job_status").isin(FINAL) & F.col("start_time").isNotNull())
    start_utc = F.to_utc_timestamp(F.col("start_time"), F.current_timezone())
    expected = F.concat(F.lit("log_"), F.date_format(start_utc, "ddMMyyyy_HHmm"), F.lit(".log"))
    name = base_name("file_name")
    minutes = (log_file_minute(name).cast("long") - F.date_trunc("minute", "start_time").cast("long")) / 60
    return final.where(name != expected).select(
        "file_name", "line_no", "job_id", "job_step", "start_time",
        F.floor(minutes).cast("bigint").alias("minutes_late"))
