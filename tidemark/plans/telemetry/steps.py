"""Build the hourly health snapshots for services, jobs and hosts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.operations import batch_jobs, listings, logs, metrics
from tidemark.session import run_concurrently, materialize
from tidemark.sources import tables
from tidemark.sources.workspace import Workspace

# Columns that a rerun overwrites in an existing snapshot. Job duration keeps its first measured value.
SERVICE_MEASUREMENT_COLUMNS = (
    *metrics.SERVICE_METRIC_COLUMNS,
    "error_log_count",
    "bad_endpoints",
    "job_status",
    "job_exit_code",
    "job_last_execution_at",
)
HOST_MEASUREMENT_COLUMNS = (*metrics.HOST_GAUGES, "instance_state")

_IDENTITY_COLUMNS = ("service_name", "platform", "region")


def monitored(
    workspace: Workspace, as_of: datetime, platform: str | None = None
) -> DataFrame:
    """Return the registry rows monitored at `as_of`, optionally filtered by platform."""
    return listings.get_monitored_resources(
        workspace.read(tables.REGISTRY), as_of, platform
    )


def get_job_statuses(workspace: Workspace, as_of: datetime) -> DataFrame:
    """Return the status of the latest execution of each active job."""
    health_df = workspace.read(
        tables.SERVICE_HEALTH, as_of - batch_jobs.BASELINE_LOOKBACK
    )
    jobs_df = monitored(workspace, as_of, "job").select(*_IDENTITY_COLUMNS)
    baselines_df = batch_jobs.compute_duration_baselines(health_df, as_of)
    return batch_jobs.with_job_status(
        workspace.read(tables.JOB_EXECUTIONS), jobs_df, baselines_df, as_of
    )


def evaluate_schedules(workspace: Workspace, as_of: datetime) -> DataFrame:
    """Return the next expected run time for each trigger of an idle job, and report invalid schedules."""
    executions_df = workspace.read(tables.JOB_EXECUTIONS)
    expected_df = materialize(
        batch_jobs.compute_expected_runs(
            executions_df, monitored(workspace, as_of, "job"), as_of
        )
    )
    invalid_df = expected_df.filter("expected_at IS NULL").select(
        "service_name", "scheduler_name", "cron", "time_zone"
    )
    workspace.report("invalid_schedules", invalid_df)
    return expected_df.filter("expected_at IS NOT NULL")


def build_service_and_job_snapshots(workspace: Workspace, as_of: datetime) -> DataFrame:
    """Build one snapshot per active service and job. A job with an overdue trigger is marked as missed."""

    def compute_service_metrics() -> DataFrame:
        services_df = monitored(workspace, as_of, "service").select(*_IDENTITY_COLUMNS)
        metrics_df = metrics.with_service_metrics(
            workspace.read(tables.METRIC_POINTS), services_df, as_of
        )
        return materialize(
            logs.with_log_signals(workspace.read(tables.LOG_ENTRIES), metrics_df, as_of)
        )

    services_df, jobs_df, schedules_df = run_concurrently(
        workspace.spark,
        compute_service_metrics,
        lambda: materialize(get_job_statuses(workspace, as_of)),
        lambda: evaluate_schedules(workspace, as_of),
    )
    overdue_df = (
        schedules_df.filter("missed").select("service_name", "missed").distinct()
    )
    status = F.expr("IF(missed, 'missed', job_status)")
    job_status_df = jobs_df.join(overdue_df, "service_name", "left").withColumn(
        "job_status", status
    )
    snapshots_df = services_df.unionByName(
        job_status_df.select(*_IDENTITY_COLUMNS, *batch_jobs.JOB_METRIC_COLUMNS),
        allowMissingColumns=True,
    )
    return snapshots_df.withColumn("collected_at", F.lit(as_of))


def build_host_snapshots(workspace: Workspace, as_of: datetime) -> DataFrame:
    """Build one snapshot per active host with a known instance, and report hosts without one."""
    hosts_df = monitored(workspace, as_of, "host").select(
        *_IDENTITY_COLUMNS, "instance_id"
    )
    machines_df = listings.get_current_machines(workspace.read(tables.API_RESPONSES))
    metrics_df = materialize(
        metrics.with_host_metrics(
            workspace.read(tables.METRIC_POINTS), hosts_df, machines_df, as_of
        )
    )
    workspace.report(
        "hosts_without_instance",
        metrics_df.filter("instance_id IS NULL").select("service_name", "region"),
    )
    return metrics_df.filter("instance_id IS NOT NULL").withColumn(
        "collected_at", F.lit(as_of)
    )
