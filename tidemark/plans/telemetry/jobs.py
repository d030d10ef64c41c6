"""Hourly collectors, standalone jobs for their individual steps, and the service and job dashboards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.clock import DEFAULT_AS_OF, WEEK, to_utc_date
from tidemark.operators.operations import batch_jobs, boards, logs, metrics
from tidemark.plans.checks import steps as check_steps
from tidemark.plans.costs import steps as cost_steps
from tidemark.plans.providers import steps as provider_steps
from tidemark.plans.telemetry import steps
from tidemark.session import run_concurrently, materialize
from tidemark.sources import tables
from tidemark.sources.workspace import Workspace


def service_collector_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert and return one hourly health snapshot per active service and job.

    The same run stores provider statuses and error counts, syncs the registry and the trigger inventory, extends the
    watch list and checks the freshness of its tables. These phases are independent, so they run concurrently.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:

        def collect_snapshots() -> DataFrame:
            snapshots = steps.build_service_and_job_snapshots(workspace, as_of)
            workspace.upsert(
                tables.SERVICE_HEALTH,
                snapshots,
                steps.SERVICE_MEASUREMENT_COLUMNS,
                as_of,
            )
            return snapshots

        def monitor_table_freshness() -> None:
            check_steps.extend_watch_list(workspace)
            check_steps.record_freshness(workspace, as_of)

        def count_provider_errors() -> None:
            counts = logs.count_current_provider_errors(
                workspace.read(tables.LOG_ENTRIES), as_of
            )
            workspace.append(tables.API_HEALTH, counts, as_of)

        snapshots, *_ = run_concurrently(
            spark,
            collect_snapshots,
            monitor_table_freshness,
            count_provider_errors,
            lambda: provider_steps.poll_providers(workspace),
            lambda: provider_steps.sync_registry(workspace, as_of),
            lambda: provider_steps.sync_triggers(workspace),
        )
    return snapshots.selectExpr(
        "service_name",
        "collected_at",
        "platform",
        "region",
        *metrics.SERVICE_METRIC_COLUMNS,
        "error_log_count",
        "array_join(bad_endpoints.path, '|') AS bad_paths",
        *batch_jobs.JOB_METRIC_COLUMNS,
    )


def host_collector_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert and return an hourly snapshot of each host's instance state and mean CPU, memory and disk usage."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        snapshots = steps.build_host_snapshots(workspace, as_of)
        workspace.upsert(
            tables.SERVICE_HEALTH, snapshots, steps.HOST_MEASUREMENT_COLUMNS, as_of
        )
    return snapshots.select(
        "service_name",
        "collected_at",
        "instance_id",
        "instance_state",
        *metrics.HOST_GAUGES,
    )


def service_health_backfill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill service snapshots for every hour covered by the raw metrics, for example after a collector outage."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        services = workspace.read(tables.REGISTRY).filter(
            "active AND platform = 'service'"
        )
        service_dimensions = services.select("service_name", "platform", "region")
        snapshots = materialize(
            metrics.compute_hourly_service_metrics(
                workspace.read(tables.METRIC_POINTS), service_dimensions
            )
        )
        workspace.upsert(
            tables.SERVICE_HEALTH, snapshots, metrics.SERVICE_METRIC_COLUMNS
        )
    return snapshots.select(
        "service_name", "collected_at", *metrics.SERVICE_METRIC_COLUMNS
    )


def service_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the last hour's traffic, error rate, latency percentiles and instance count for every active service."""
    workspace = Workspace(spark, input_dir, output_dir)
    services = steps.monitored(workspace, as_of, "service").select("service_name")
    return metrics.with_service_metrics(
        workspace.read(tables.METRIC_POINTS), services, as_of
    )


def job_duration_baseline(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute each job's baseline duration as the p95 of its completed runs over two weeks of snapshots."""
    snapshots = Workspace(spark, input_dir, output_dir).read(
        tables.SERVICE_HEALTH, as_of - batch_jobs.BASELINE_LOOKBACK
    )
    return batch_jobs.compute_duration_baselines(snapshots, as_of)


def current_job_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each active job's latest execution status, marked as stuck if it runs far beyond its baseline duration."""
    return steps.get_job_statuses(Workspace(spark, input_dir, output_dir), as_of).drop(
        "platform", "region"
    )


def missed_schedules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the next expected cron run time for each trigger of an idle job, and whether that run was missed."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        schedule_statuses = steps.evaluate_schedules(workspace, as_of)
    return schedule_statuses.select(
        "service_name",
        "scheduler_name",
        "state",
        "last_run_at",
        "expected_at",
        "missed",
    )


def recent_executions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each job's executions from the last two days, newest first."""
    return batch_jobs.get_recent_executions(
        Workspace(spark, input_dir, output_dir).read(tables.JOB_EXECUTIONS), as_of
    )


def service_rollup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the service dashboard from the latest gauges and 24-hour traffic, errors and peak latency."""
    workspace = Workspace(spark, input_dir, output_dir)
    active_resources = workspace.read(tables.REGISTRY).filter("active")
    return boards.build_service_rollup(
        workspace.read(tables.SERVICE_HEALTH), active_resources, as_of
    )


def job_board(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the job dashboard from the latest stored snapshot of every active job."""
    workspace = Workspace(spark, input_dir, output_dir)
    return boards.build_job_board(
        workspace.read(tables.SERVICE_HEALTH),
        workspace.read(tables.REGISTRY).filter("active"),
    )


def ops_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return a single-row summary of services, failing jobs, open alerts and this week's spend."""
    workspace = Workspace(spark, input_dir, output_dir)
    return boards.build_ops_summary(
        workspace.read(tables.REGISTRY).filter("active"),
        workspace.read(tables.SERVICE_HEALTH),
        workspace.read(tables.ALERT_QUEUE),
        cost_steps.build_daily_costs(workspace, to_utc_date(as_of - WEEK)),
    )
