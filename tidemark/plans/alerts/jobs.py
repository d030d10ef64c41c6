"""Hourly anomaly detector and alerter jobs, standalone jobs for each anomaly rule, and rule backtests."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import DAY, DEFAULT_AS_OF
from tidemark.operators.operations import alerts, anomalies, explain
from tidemark.operators.relational.chains import throttle
from tidemark.plans.alerts import steps
from tidemark.sources import tables
from tidemark.sources.workspace import Workspace


def _run_rule(
    rule_name: str, workspace: Workspace, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    return steps.RULES[rule_name](workspace, as_of).drop("message", "provider")


def anomaly_detector_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Mapping[str, steps.Rule] = steps.RULES,
) -> DataFrame:
    """Run the hourly detector: apply the anomaly rules, suppress duplicates within four hours and enqueue the rest."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        new_alerts = steps.detect(workspace, as_of, rules)
    return new_alerts.result.select(
        "alert_type", alerts.subject_of().alias("subject"), "severity", "message"
    )


def alerter_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    dry_run: bool = False,
) -> DataFrame:
    """Run the hourly alerter: move recent unacknowledged alerts to the outbox, most urgent first. No email is sent."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        outbox = steps.send(workspace, as_of, dry_run)
    return outbox.result.select(
        "alert_id",
        "send_order",
        "severity",
        "subject",
        "provider",
        "provider_status",
        "acknowledged_at",
        "ack_by",
    )


def triage_critical_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Suggest a likely cause and next action for each critical alert in this run's outbox, pending or already written."""
    workspace = Workspace(spark, input_dir, output_dir)
    outbox = steps.pending(workspace, as_of)
    if workspace.holds(tables.OUTBOX):
        written_alerts = workspace.read(tables.OUTBOX, as_of).filter(
            F.col("acknowledged_at") == as_of
        )
        outbox = outbox.union(written_alerts.select(*outbox.columns))
    return explain.triage_alerts(
        outbox, workspace.read(tables.ALERT_QUEUE, as_of - DAY), as_of
    )


def acknowledge_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge recorded acknowledgements into the alert queue, applying the first for each alert and reporting the rest."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        merged = steps.acknowledge(workspace)
    newly_acknowledged_sql = "applied_response_id IS NOT NULL AS newly_acknowledged"
    return merged.result.selectExpr(
        "alert_id", "acknowledged_at", "ack_by", newly_acknowledged_sql
    )


def alert_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    limit: int = 50,
    unacknowledged_only: bool = True,
) -> DataFrame:
    """Return the most urgent alerts, by default only unacknowledged ones."""
    queue = Workspace(spark, input_dir, output_dir).read(tables.ALERT_QUEUE)
    return alerts.alert_feed(queue, limit, unacknowledged_only)


def error_rate_spike(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Detect services whose two-hour error rate exceeds both 5% and twice their weekly mean."""
    return _run_rule("error_rate_spike", Workspace(spark, input_dir, output_dir), as_of)


def job_duration_drift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Detect jobs whose slow runs in the last four hours exceed both one minute and 1.5x their baseline duration."""
    return _run_rule(
        "job_duration_drift", Workspace(spark, input_dir, output_dir), as_of
    )


def host_pressure(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Detect hosts that have been under CPU, memory or disk pressure for two hours."""
    return _run_rule("host_pressure", Workspace(spark, input_dir, output_dir), as_of)


def job_problems(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Detect active jobs whose current status is failed, missed, cancelled or stuck."""
    return _run_rule("job_problems", Workspace(spark, input_dir, output_dir), as_of)


def silent_failures(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect services that log errors while their responses look healthy."""
    return _run_rule("silent_failures", Workspace(spark, input_dir, output_dir))


def endpoint_failures(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each service's worst failing endpoint and whether the service has since recovered."""
    return _run_rule("endpoint_failures", Workspace(spark, input_dir, output_dir))


def api_degradation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Detect third-party APIs whose latest reported error rate exceeds 10%."""
    return _run_rule("api_degradation", Workspace(spark, input_dir, output_dir), as_of)


def idle_sinks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return one summary finding for all monitored tables that stopped receiving data, or no rows if there are none."""
    return _run_rule(
        "idle_sinks", Workspace(spark, input_dir, output_dir), as_of
    ).select(
        "alert_type",
        "subject",
        "severity",
        "dead_count",
        "stale_count",
        "dead_tables",
        "stale_tables",
    )


def error_rate_spike_backtest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the error rate spike rule over the full snapshot history to show when it would have fired."""
    return anomalies.backtest_error_rate_spikes(
        Workspace(spark, input_dir, output_dir).read(tables.SERVICE_HEALTH)
    )


def job_duration_drift_backtest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the job duration drift rule over the full snapshot history to show when it would have fired."""
    return anomalies.backtest_job_duration_drift(
        Workspace(spark, input_dir, output_dir).read(tables.SERVICE_HEALTH)
    )


def alert_cooldown_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the four-hour cooldown over all snapshots, returning the emitted alerts and how many each suppresses."""
    candidates = anomalies.build_alert_candidates(
        Workspace(spark, input_dir, output_dir).read(tables.SERVICE_HEALTH)
    )
    return throttle(
        candidates, ["alert_type", "service_name"], "fired_at", alerts.COOLDOWN
    )
