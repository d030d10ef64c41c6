"""Batch job health: latest run status, stuck runs and missed scheduled runs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import cron
from tidemark.functions.clock import age_micros, to_micros, utc_day
from tidemark.operators.relational.percentiles import compute_percentiles
from tidemark.operators.relational.top import latest_per_key, top_n_per_key

JOB_METRIC_COLUMNS = (
    "job_status",
    "job_exit_code",
    "job_duration_ms",
    "job_last_execution_at",
)
BASELINE_LOOKBACK = timedelta(days=14)

_SECONDS_PER_DAY = 86_400


def compute_duration_baselines(
    health: DataFrame, as_of: datetime, lookback: timedelta = BASELINE_LOOKBACK
) -> DataFrame:
    """Compute each job's baseline duration as the p95 over its recent snapshots, excluding unfinished runs."""
    finished = health.filter(F.col("collected_at") >= as_of - lookback).filter(
        "platform = 'job' AND job_duration_ms IS NOT NULL AND job_status NOT IN ('running', 'stuck')"
    )
    durations = finished.select("service_name", "job_duration_ms")
    return compute_percentiles(
        durations, ["service_name"], "job_duration_ms", {"baseline_ms": 0.95}
    )


def with_job_status(
    executions: DataFrame,
    jobs: DataFrame,
    baselines: DataFrame,
    as_of: datetime,
    stuck_after: timedelta = timedelta(minutes=15),
    stuck_factor: float = 3,
) -> DataFrame:
    """Add the status and metrics of each job's latest execution to `jobs`, or nulls if it never ran.

    An unfinished run is stuck once its elapsed time exceeds both `stuck_after` and `stuck_factor` times its baseline.
    """
    elapsed_ms = F.greatest(F.floor(age_micros("started_at", as_of) / 1000), F.lit(0))
    stuck_threshold_ms = F.greatest(
        F.lit(to_micros(stuck_after) / 1000), F.col("baseline_ms") * stuck_factor
    )
    is_unfinished = F.col("started_at").isNotNull() & F.col("outcome").isNull()
    unfinished_status = F.when(elapsed_ms > stuck_threshold_ms, "stuck").otherwise(
        "running"
    )
    duration_ms = F.expr(
        "(unix_micros(completion_time) - unix_micros(started_at)) DIV 1000"
    )
    joined = jobs.join(get_latest_executions(executions), "service_name", "left").join(
        baselines, "service_name", "left"
    )
    return joined.select(
        *jobs.columns,
        F.when(is_unfinished, unfinished_status)
        .otherwise(F.col("outcome"))
        .alias("job_status"),
        F.expr("int(outcome != 'succeeded') AS job_exit_code"),
        F.when(is_unfinished, elapsed_ms)
        .otherwise(duration_ms)
        .alias("job_duration_ms"),
        F.expr("coalesce(completion_time, started_at) AS job_last_execution_at"),
        "baseline_ms",
    )


def get_latest_executions(executions: DataFrame) -> DataFrame:
    """Return each job's latest execution. `outcome` is null until the execution finishes."""
    return latest_per_key(
        executions, ["job_name"], ["create_time", "execution_name"]
    ).selectExpr(
        "job_name AS service_name",
        "coalesce(start_time, create_time) AS started_at",
        "completion_time",
        """CASE WHEN completion_time IS NULL THEN NULL WHEN cancelled_count > 0 THEN 'cancelled'
                WHEN failed_count > 0 THEN 'failed' ELSE 'succeeded' END AS outcome""",
    )


def compute_expected_runs(
    executions: DataFrame,
    jobs: DataFrame,
    as_of: datetime,
    grace_period: timedelta = timedelta(minutes=60),
) -> DataFrame:
    """Compute the next expected run for each active trigger of an idle job, and whether that run is overdue.

    `expected_at` is null for a schedule that is malformed, never fires or has an unknown time zone.
    """
    triggers = (
        jobs.selectExpr("service_name", "inline(schedules)")
        .filter("active")
        .drop("active")
    )
    idle_jobs = (
        get_latest_executions(executions)
        .filter("outcome IS NOT NULL")
        .selectExpr("service_name", "completion_time last_run_at")
    )
    expected_runs = with_next_fire_time(
        triggers.join(idle_jobs, "service_name"), "last_run_at", "expected_at"
    )
    return expected_runs.withColumn(
        "missed", age_micros("expected_at", as_of) > to_micros(grace_period)
    )


def with_next_fire_time(
    schedules: DataFrame, after_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the first whole minute after `after_col` whose local time in `time_zone` matches `cron`.

    Input rows must be distinct. Candidate times on the next few matching days are generated for each UTC offset the
    zone uses around that day, and kept only if that offset is in effect at that instant. As a result, a local time
    skipped by a DST transition never fires, and a repeated one fires twice.
    """

    def utc_offset_at(epoch_seconds: Column) -> Column:
        return (
            F.unix_seconds(
                F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), F.col("_zone"))
            )
            - epoch_seconds
        )

    parsed = schedules.withColumns(
        {
            "_allowed": cron.parse_cron("cron"),
            "_either_day": cron.restricts_both_day_fields("cron"),
            "_zone": cron.valid_timezone_or_null(
                F.expr("coalesce(nullif(time_zone, ''), 'UTC')")
            ),
        }
    )
    is_valid_cron = F.forall("_allowed", lambda values: values.isNotNull())
    midnight = F.unix_date("_day").cast("long") * _SECONDS_PER_DAY
    offsets = F.array_distinct(
        F.array(
            utc_offset_at(midnight - _SECONDS_PER_DAY),
            utc_offset_at(midnight + 2 * _SECONDS_PER_DAY),
        )
    )
    candidates = (
        parsed.withColumn(
            "_today",
            F.when(
                is_valid_cron, utc_day(F.from_utc_timestamp(after_col, F.col("_zone")))
            ),
        )
        .withColumn(
            "_day",
            F.explode_outer(
                cron.next_matching_dates(
                    F.col("_today"), F.col("_allowed"), F.col("_either_day")
                )
            ),
        )
        .withColumn("_offset", F.explode_outer(offsets))
        .withColumn("_hour", F.explode_outer(F.col("_allowed")[cron.HOURS]))
        .withColumn("_minute", F.explode_outer(F.col("_allowed")[cron.MINUTES]))
        .withColumn("_at", midnight + F.expr("_hour * 3600 + _minute * 60 - _offset"))
    )
    is_fire_time = (F.col("_at") > F.unix_seconds(after_col)) & (
        utc_offset_at(F.col("_at")) == F.col("_offset")
    )
    next_fire_time = F.timestamp_seconds(F.min(F.when(is_fire_time, F.col("_at"))))
    return candidates.groupBy(*schedules.columns).agg(next_fire_time.alias(output_col))


def get_recent_executions(
    executions: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(days=2),
    limit: int = 200,
) -> DataFrame:
    """Return up to `limit` recent executions per job, ranked newest first."""
    runs = executions.selectExpr(
        "execution_name",
        "job_name",
        "coalesce(start_time, create_time) AS started_at",
        "completion_time AS completed_at",
        "IF(completion_time IS NULL, 'running', IF(failed_count > 0, 'failed', 'succeeded')) AS status",
    )
    recent = runs.filter(F.col("started_at") >= as_of - lookback).distinct()
    ranked = top_n_per_key(
        recent, ["job_name"], [F.desc("started_at"), F.desc("execution_name")], limit
    )
    return ranked.select(
        "execution_name", "job_name", "rank_no", "started_at", "completed_at", "status"
    )
