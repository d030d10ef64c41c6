"""Jobs for log ingestion and drill-down analysis.

Drill-downs cover the last `hours` (1 to 168) for all services, or only for `service` if given.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import DEFAULT_AS_OF
from tidemark.operators.operations import endpoints, explain, listings, logs
from tidemark.operators.operations.endpoints import MAX_WINDOW_HOURS
from tidemark.session import materialize
from tidemark.sources import tables
from tidemark.sources.workspace import Workspace


def _read_log_entries(workspace: Workspace, service: str | None) -> DataFrame:
    entries = workspace.read(tables.LOG_ENTRIES)
    return (
        entries if service is None else entries.filter(F.col("service_name") == service)
    )


def _read_log_window(
    workspace: Workspace, as_of: datetime, hours: int, service: str | None
) -> DataFrame:
    return endpoints.get_recent_service_lines(
        _read_log_entries(workspace, service), as_of, hours
    )


def log_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw log export into a table of cleaned lines partitioned by day. The load is idempotent."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        workspace.append(
            tables.LOG_LINES,
            workspace.read(tables.LOG_ENTRIES),
            prepare=logs.clean_lines,
        )
    return workspace.read(tables.LOG_LINES)


def log_signals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each active service's silent error count and mostly failing endpoints for the last hour."""
    workspace = Workspace(spark, input_dir, output_dir)
    services = listings.get_monitored_resources(
        workspace.read(tables.REGISTRY), as_of, "service"
    ).select("service_name")
    return logs.with_log_signals(
        workspace.read(tables.LOG_ENTRIES), services, as_of
    ).selectExpr(
        "service_name",
        "error_log_count",
        "array_join(bad_endpoints.path, '|') AS bad_paths",
        "aggregate(bad_endpoints, 0L, (total, bad) -> total + bad.requests) AS bad_requests",
        "aggregate(bad_endpoints, 0L, (total, bad) -> total + bad.errors) AS bad_errors",
    )


def log_tail(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    limit: int = 200,
    errors_only: bool = False,
    execution: str | None = None,
    service: str | None = None,
) -> DataFrame:
    """Return the latest readable lines (at most 500) for each service and each job's latest or given execution."""
    entries = _read_log_entries(Workspace(spark, input_dir, output_dir), service)
    return logs.tail_logs(entries, as_of, limit, errors_only, execution)


def provider_log_errors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    patterns: Sequence[logs.ProviderPattern] = logs.PROVIDER_PATTERNS,
) -> DataFrame:
    """Compute and store hourly counts of error log lines for each third-party API, up to `as_of`."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        counts = materialize(
            logs.count_hourly_provider_errors(
                workspace.read(tables.LOG_ENTRIES), as_of, patterns
            )
        )
        workspace.append(tables.API_HEALTH, counts)
    return counts


def approx_latency_percentiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each service's daily p50, p95 and p99 request latency from all its request logs."""
    return logs.estimate_daily_latency_percentiles(
        Workspace(spark, input_dir, output_dir).read(tables.LOG_ENTRIES)
    )


def trace_attribution(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = MAX_WINDOW_HOURS,
    service: str | None = None,
) -> DataFrame:
    """Attribute silent failures (errors logged during requests that returned normally) to the requested endpoint."""
    return endpoints.find_silent_failures(
        _read_log_window(Workspace(spark, input_dir, output_dir), as_of, hours, service)
    )


def background_errors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = MAX_WINDOW_HOURS,
    service: str | None = None,
) -> DataFrame:
    """Return application errors that match no request by trace or timestamp."""
    return endpoints.find_background_errors(
        _read_log_window(Workspace(spark, input_dir, output_dir), as_of, hours, service)
    )


def error_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = MAX_WINDOW_HOURS,
    service: str | None = None,
) -> DataFrame:
    """Group consecutive background errors within two seconds of each other into a single event."""
    return endpoints.summarize_error_bursts(
        materialize(
            background_errors(spark, input_dir, output_dir, as_of, hours, service)
        )
    )


def endpoint_breakdown(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = MAX_WINDOW_HOURS,
    service: str | None = None,
) -> DataFrame:
    """Count requests, server errors, timeouts and silent failures per endpoint, ranked within each service."""
    workspace = Workspace(spark, input_dir, output_dir)
    return endpoints.rank_endpoints_by_failures(
        _read_log_window(workspace, as_of, hours, service),
        workspace.read(tables.REGISTRY),
    )


def failure_reasons(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = MAX_WINDOW_HOURS,
    service: str | None = None,
) -> DataFrame:
    """Derive reasons for each endpoint's five latest failures from their log message, trace or concurrent logs."""
    workspace = Workspace(spark, input_dir, output_dir)
    return endpoints.get_failure_reasons(
        _read_log_window(workspace, as_of, hours, service),
        workspace.read(tables.REGISTRY),
    )


def endpoint_log_sample(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = MAX_WINDOW_HOURS,
    service: str | None = None,
) -> DataFrame:
    """Sample 50 recent requests per endpoint, always including its 20 latest failures and their reasons."""
    workspace = Workspace(spark, input_dir, output_dir)
    return endpoints.sample_endpoint_logs(
        _read_log_window(workspace, as_of, hours, service),
        workspace.read(tables.REGISTRY),
    )


def describe_endpoint_errors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = MAX_WINDOW_HOURS,
    service: str | None = None,
) -> DataFrame:
    """Generate a one-sentence explanation for each failing endpoint and each service's background errors."""
    workspace = Workspace(spark, input_dir, output_dir)
    return explain.describe_endpoints(
        _read_log_window(workspace, as_of, hours, service),
        workspace.read(tables.REGISTRY),
    )
