"""Dashboard views of services, jobs, alerts and spend, built from stored snapshots."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.values import percent
from tidemark.operators.operations.anomalies import JOB_PROBLEM_SEVERITY
from tidemark.operators.relational.summary import combine_single_row_frames
from tidemark.operators.relational.top import latest_per_key


def build_service_rollup(
    health: DataFrame,
    active_services: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each active service's latest gauges and recent totals. The error rate is recomputed from those totals."""
    snapshots = health.filter("platform = 'service'").withColumn(
        "recent", F.col("collected_at") >= as_of - lookback
    )
    totals = snapshots.groupBy("service_name").agg(
        F.expr("max(struct(collected_at, region, instance_count)) AS latest"),
        *(
            F.expr(f"coalesce(sum({col_name}) FILTER (WHERE recent), 0) AS {col_name}")
            for col_name in ("request_count", "error_count", "error_log_count")
        ),
        F.expr("max(p95_latency_ms) FILTER (WHERE recent) AS p95_latency_ms"),
        F.expr(
            "count_if(recent AND array_size(bad_endpoints) > 0) > 0 AS had_bad_endpoint"
        ),
    )
    return totals.join(active_services.select("service_name"), "service_name").select(
        "service_name",
        "latest.region",
        "latest.instance_count",
        "latest.collected_at",
        "request_count",
        "error_count",
        percent("error_count", "request_count").alias("error_rate_pct"),
        "p95_latency_ms",
        "error_log_count",
        "had_bad_endpoint",
    )


def build_job_board(health: DataFrame, active_services: DataFrame) -> DataFrame:
    """Return the latest stored snapshot of each active job, regardless of its age."""
    latest = latest_per_key(
        health.filter("platform = 'job'"), ["service_name"], ["collected_at"]
    )
    return latest.join(active_services.select("service_name"), "service_name").select(
        "service_name",
        "region",
        "job_status",
        "job_duration_ms",
        "job_last_execution_at",
        "collected_at",
    )


def build_ops_summary(
    active_services: DataFrame,
    health: DataFrame,
    alert_queue: DataFrame,
    weekly_costs: DataFrame,
) -> DataFrame:
    """Return a one-row summary of active services and jobs, failing jobs, unacknowledged alerts and weekly spend."""
    latest_jobs = latest_per_key(
        health.filter("platform = 'job'"), ["service_name"], ["collected_at"]
    )
    return combine_single_row_frames(
        active_services.selectExpr(
            "count_if(platform = 'service') active_services",
            "count_if(platform = 'job') active_jobs",
        ),
        latest_jobs.select(
            F.count_if(F.col("job_status").isin(*JOB_PROBLEM_SEVERITY)).alias(
                "jobs_failing"
            )
        ),
        alert_queue.filter("acknowledged_at IS NULL").selectExpr(
            "count(*) AS open_alerts",
            "count_if(severity = 'critical') AS critical_alerts",
        ),
        weekly_costs.selectExpr("coalesce(sum(cost_usd), 0) AS weekly_spend_usd"),
        health.selectExpr("max(collected_at) AS last_collection"),
    )
