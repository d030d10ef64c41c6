"""Anomaly detection rules over stored health snapshots, and backtests of them over the full history.

A rule returns one finding per `subject`: `alert_type`, `severity` and `message`, followed by its evidence columns.
`alerts.as_alerts` converts findings into alert queue rows.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import qualified_name
from tidemark.functions.text import look_up
from tidemark.operators.relational.moving_percentiles import compute_rolling_percentiles
from tidemark.operators.relational.percentiles import compute_percentiles
from tidemark.operators.relational.timeline import compute_rolling_sums
from tidemark.operators.relational.top import latest_per_key, top_n_per_key

JOB_PROBLEM_SEVERITY = {
    "failed": "critical",
    "missed": "critical",
    "cancelled": "warn",
    "stuck": "warn",
}
_JOB_PROBLEM_MESSAGES = {
    "failed": "the last run failed",
    "missed": "a scheduled run did not start",
    "cancelled": "the last run was cancelled",
    "stuck": "the current run is taking far longer than usual",
}

# Matches a service that logs errors while its HTTP error rate stays low.
_HAS_SILENT_FAILURES = "error_log_count >= 3 AND coalesce(error_rate_pct, 0) < 5"
_HAS_BAD_ENDPOINT = "coalesce(array_size(bad_endpoints), 0) > 0"


@dataclass(frozen=True)
class BaselineDeviationRule:
    """A rule that fires when a metric over the `recent` window exceeds both `floor` and `factor` times its baseline."""

    recent: timedelta
    baseline: timedelta
    floor: float
    factor: float


ERROR_RATE_SPIKE = BaselineDeviationRule(
    timedelta(hours=2), timedelta(days=7), floor=5, factor=2
)
JOB_DURATION_DRIFT = BaselineDeviationRule(
    timedelta(hours=4), timedelta(days=14), floor=60_000, factor=1.5
)


def _to_findings(
    df: DataFrame, alert_type: str, severity: str, message: str, *evidence_cols: str
) -> DataFrame:
    """Project a rule's output to the findings schema. All arguments after `df` are SQL expressions over it."""
    alert_cols = (
        f"{alert_type} AS alert_type",
        f"{severity} AS severity",
        f"{message} AS message",
    )
    return df.selectExpr("service_name AS subject", *alert_cols, *evidence_cols)


def _get_latest_snapshots(health: DataFrame, platform: str) -> DataFrame:
    return latest_per_key(
        health.filter(F.col("platform") == platform), ["service_name"], ["collected_at"]
    )


def _filter_spikes(sums: DataFrame, rule: BaselineDeviationRule) -> DataFrame:
    """Keep the spikes, comparing means via decimal sums and counts so that rounding cannot turn a tie into an alert."""
    return (
        sums.selectExpr(
            "*",
            "all_sum - recent_sum AS base_sum",
            "all_count - recent_count AS base_count",
        )
        .filter(f"recent_sum > {rule.floor} * recent_count")
        .filter(
            f"base_count > 0 AND recent_sum * base_count > {rule.factor} * base_sum * recent_count"
        )
        .selectExpr(
            "*",
            "double(recent_sum) / recent_count recent_avg",
            "double(base_sum) / base_count baseline_avg",
        )
    )


def detect_error_rate_spikes(
    health: DataFrame, as_of: datetime, rule: BaselineDeviationRule = ERROR_RATE_SPIKE
) -> DataFrame:
    """Flag services whose recent mean error rate exceeds both the rule's floor and a multiple of their baseline."""
    snapshots = health.filter("platform = 'service'").filter(
        F.col("collected_at") >= as_of - rule.baseline
    )
    recent_rate = F.when(
        F.col("collected_at") >= as_of - rule.recent, F.col("error_rate_pct")
    )
    sums = snapshots.groupBy("service_name").agg(
        F.sum(recent_rate).alias("recent_sum"),
        F.count(recent_rate).alias("recent_count"),
        F.expr("sum(error_rate_pct) AS all_sum"),
        F.expr("count(error_rate_pct) AS all_count"),
    )
    message = """format_string('%s: %.1f%% of requests fail, against %.1f%% before',
                               service_name, recent_avg, baseline_avg)"""
    return _to_findings(
        _filter_spikes(sums, rule),
        "'error_rate_spike'",
        "'critical'",
        message,
        "recent_avg",
        "baseline_avg",
    )


def backtest_error_rate_spikes(
    health: DataFrame, rule: BaselineDeviationRule = ERROR_RATE_SPIKE
) -> DataFrame:
    """Return every snapshot at which `detect_error_rate_spikes` would have fired, using only data up to that point."""
    windows = {"recent": rule.recent, "all": rule.baseline}
    services = health.filter("platform = 'service'")
    sums = compute_rolling_sums(
        services, ["service_name"], "collected_at", "error_rate_pct", windows
    )
    return _filter_spikes(sums, rule).select(
        "service_name", "collected_at", "recent_avg", "baseline_avg"
    )


def _filter_duration_drift(
    durations: DataFrame, rule: BaselineDeviationRule
) -> DataFrame:
    return durations.filter(
        f"recent_p95_ms > {rule.floor} AND recent_p95_ms > {rule.factor} * baseline_p95_ms"
    )


def detect_job_duration_drift(
    health: DataFrame, as_of: datetime, rule: BaselineDeviationRule = JOB_DURATION_DRIFT
) -> DataFrame:
    """Flag jobs whose recent p95 duration is well above their baseline. Unfinished runs are included."""
    durations = (
        health.filter("platform = 'job' AND job_duration_ms IS NOT NULL")
        .filter(F.col("collected_at") >= as_of - rule.baseline)
        .select(
            "service_name",
            (F.col("collected_at") >= as_of - rule.recent).alias("is_recent"),
            "job_duration_ms",
        )
    )
    p95_by_period = compute_percentiles(
        durations, ["service_name", "is_recent"], "job_duration_ms", {"p95": 0.95}
    )
    p95_by_job = p95_by_period.groupBy("service_name").agg(
        F.expr("max(p95) FILTER (WHERE is_recent) AS recent_p95_ms"),
        F.expr("max(p95) FILTER (WHERE NOT is_recent) AS baseline_p95_ms"),
    )
    message = """format_string('%s: slow runs take %.0f s, against %.0f s before',
                               service_name, recent_p95_ms / 1000, baseline_p95_ms / 1000)"""
    evidence_cols = "recent_p95_ms", "baseline_p95_ms"
    return _to_findings(
        _filter_duration_drift(p95_by_job, rule),
        "'job_duration_drift'",
        "'warn'",
        message,
        *evidence_cols,
    )


def backtest_job_duration_drift(
    health: DataFrame, rule: BaselineDeviationRule = JOB_DURATION_DRIFT
) -> DataFrame:
    """Return every snapshot at which `detect_job_duration_drift` would have fired, using only data up to that point."""
    windows = {
        "recent_p95_ms": (rule.recent, timedelta(0)),
        "baseline_p95_ms": (rule.baseline, rule.recent + timedelta(microseconds=1)),
    }
    jobs = health.filter("platform = 'job'")
    return _filter_duration_drift(
        compute_rolling_percentiles(
            jobs, "service_name", "collected_at", "job_duration_ms", 0.95, windows
        ),
        rule,
    )


def detect_host_pressure(
    health: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=2),
    cpu_limit: float = 85,
    memory_limit: float = 90,
    disk_limit: float = 85,
) -> DataFrame:
    """Flag hosts whose mean CPU, memory or disk usage exceeds its limit. Memory is critical, as it causes OOM kills."""
    limits = {"cpu": cpu_limit, "memory": memory_limit, "disk": disk_limit}
    recent = health.filter("platform = 'host'").filter(
        F.col("collected_at") >= as_of - lookback
    )
    avg_usage = recent.groupBy("service_name").agg(
        *(F.expr(f"double(avg({metric}_pct)) AS {metric}_avg") for metric in limits),
        *(
            F.expr(f"sum({metric}_pct) > {limit} * count({metric}_pct) {metric}_high")
            for metric, limit in limits.items()
        ),
    )
    reasons = ", ".join(
        f"IF({metric}_high, format_string('{metric} at %.0f%%', {metric}_avg), NULL)"
        for metric in limits
    )
    return _to_findings(
        avg_usage.filter("cpu_high OR memory_high OR disk_high"),
        "'host_pressure'",
        "IF(memory_high, 'critical', 'warn')",
        f"concat(service_name, ': ', concat_ws(', ', {reasons}))",
        *(f"{metric}_avg AS {metric}_pct" for metric in limits),
    )


def detect_job_problems(health: DataFrame, active_services: DataFrame) -> DataFrame:
    """Flag active jobs whose latest status is failed, missed, cancelled or stuck."""
    latest = _get_latest_snapshots(health, "job").join(
        active_services.select("service_name"), "service_name", "left_semi"
    )
    problem_jobs = latest.filter(
        F.col("job_status").isin(*JOB_PROBLEM_SEVERITY)
    ).withColumns(
        {
            "level": look_up("job_status", JOB_PROBLEM_SEVERITY),
            "wording": look_up("job_status", _JOB_PROBLEM_MESSAGES),
        }
    )
    evidence_cols = "job_status", "job_last_execution_at", "job_duration_ms"
    return _to_findings(
        problem_jobs,
        "concat('job_', job_status)",
        "level",
        "concat(service_name, ': ', wording)",
        *evidence_cols,
    )


def detect_silent_failures(health: DataFrame) -> DataFrame:
    """Flag services whose latest snapshot shows logged errors despite a healthy HTTP error rate."""
    message = "format_string('%s: %d errors logged while responses look healthy', service_name, error_log_count)"
    failing = _get_latest_snapshots(health, "service").filter(_HAS_SILENT_FAILURES)
    return _to_findings(
        failing,
        "'silent_failure'",
        "'warn'",
        message,
        "error_log_count",
        "error_rate_pct",
    )


def detect_endpoint_failures(health: DataFrame) -> DataFrame:
    """Report the worst endpoint in each service's latest snapshot that has a failing endpoint.

    `recovered` is true if a later snapshot has no failing endpoints.
    """
    failure_struct = "struct(collected_at, get(bad_endpoints, 0) AS worst, size(bad_endpoints) - 1 AS others)"
    per_service = (
        health.filter("platform = 'service'")
        .groupBy("service_name")
        .agg(
            F.expr(f"max({failure_struct}) FILTER (WHERE {_HAS_BAD_ENDPOINT}) AS bad"),
            F.expr("max(collected_at) AS last_seen"),
        )
    )
    message = """format_string('%s: %s failed %d of %d requests%s', service_name, bad.worst.path,
                               bad.worst.errors, bad.worst.requests,
                               IF(bad.others > 0, concat(', and ', bad.others, ' more fail'), ''))"""
    return _to_findings(
        per_service.filter("bad IS NOT NULL"),
        "'endpoint_failure'",
        "'warn'",
        message,
        "bad.collected_at",
        "bad.worst.path",
        "bad.worst.requests",
        "bad.worst.errors",
        "bad.others AS other_endpoints",
        "last_seen > bad.collected_at AS recovered",
    )


def detect_api_degradation(
    api_stats: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=2),
    limit_pct: float = 10,
) -> DataFrame:
    """Flag providers whose latest API call statistics within `lookback` show an error rate above `limit_pct`."""
    recent = api_stats.filter(
        F.col("fetched_at") >= as_of - lookback
    ).withColumnRenamed("subject", "service_name")
    latest = latest_per_key(recent, ["service_name"], ["fetched_at", "response_id"])
    message = (
        "format_string('%s: %.1f%% of API calls fail', service_name, error_rate_pct)"
    )
    evidence_cols = "error_rate_pct", "avg_latency_ms"
    return _to_findings(
        latest.filter(f"error_rate_pct > {limit_pct}"),
        "'api_degradation'",
        "'warn'",
        message,
        *evidence_cols,
    )


def detect_idle_sinks(
    freshness: DataFrame,
    as_of: datetime,
    static_after: timedelta = timedelta(days=30),
    max_listed: int = 10,
) -> DataFrame:
    """Summarize all stale or dead monitored tables in a single finding, to avoid sending one alert per table.

    Auto-discovered tables with no writes within `static_after` are assumed to be static and are excluded.
    """
    is_actionable = (F.col("last_write_at") > as_of - static_after) | ~F.col(
        "auto_discovered"
    )
    idle = freshness.filter("freshness_status IN ('stale', 'dead')").filter(
        is_actionable
    )
    tables = idle.select(
        F.col("freshness_status").alias("state"), qualified_name().alias("name")
    )
    listed_tables = top_n_per_key(tables, ["state"], ["name"], max_listed).selectExpr(
        "state", "name", "0L AS count"
    )
    names_and_counts = listed_tables.unionByName(
        tables.groupBy("state").count(), allowMissingColumns=True
    )
    states = ("dead", "stale")
    summary = names_and_counts.groupBy(
        F.lit("data_freshness_summary").alias("service_name")
    ).agg(
        *(
            F.expr(f"sum(IF(state = '{state}', count, 0)) AS {state}_count")
            for state in states
        ),
        *(
            F.expr(
                f"array_join(sort_array(collect_list(name) FILTER (WHERE state = '{state}')), '|') {state}_tables"
            )
            for state in states
        ),
    )
    message = """format_string('Tables gone quiet: %d dead (%s), %d stale (%s)', dead_count,
                               replace(dead_tables, '|', ', '), stale_count, replace(stale_tables, '|', ', '))"""
    evidence_cols = "dead_count", "stale_count", "dead_tables", "stale_tables"
    return _to_findings(
        summary,
        "'idle_sink'",
        "IF(dead_count > 0, 'critical', 'warn')",
        message,
        *evidence_cols,
    )


def build_alert_candidates(health: DataFrame) -> DataFrame:
    """Return the alerts that each snapshot would raise without a cooldown. Also supports streaming DataFrames."""
    is_job_problem = (F.col("platform") == "job") & F.col("job_status").isin(
        *JOB_PROBLEM_SEVERITY
    )
    alert_types = F.array(
        F.when(is_job_problem, F.concat(F.lit("job_"), "job_status")),
        F.expr(
            f"IF(platform = 'service' AND {_HAS_SILENT_FAILURES}, 'silent_failure', NULL)"
        ),
        F.expr(
            f"IF(platform = 'service' AND {_HAS_BAD_ENDPOINT}, 'endpoint_failure', NULL)"
        ),
    )
    candidates = health.select(
        F.explode(alert_types).alias("alert_type"),
        "service_name",
        F.expr("collected_at AS fired_at"),
    )
    return candidates.filter("alert_type IS NOT NULL")


def candidate_severity() -> Column:
    """Return the severity expression for rows from `build_alert_candidates`."""
    severity_by_type = {
        f"job_{status}": severity for status, severity in JOB_PROBLEM_SEVERITY.items()
    }
    return F.coalesce(look_up("alert_type", severity_by_type), F.lit("warn"))
