"""Jobs that load the check result history and derive incidents, alerts and rollups from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import start_of_day, utc_day
from tidemark.operators.warehouse import incidents, reports
from tidemark.plans.incidents import steps
from tidemark.session import materialize
from tidemark.sources import tables
from tidemark.sources.workspace import Workspace


def check_history_append(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, retries: int = 1
) -> DataFrame:
    """Load exported check results into a history table partitioned by run date, and return a daily summary.

    Completed days are loaded in one batch. The latest day, which the export may still be writing, is loaded separately
    and retried to pick up rows that arrived in the meantime.
    """
    workspace = Workspace(spark, input_dir, output_dir)

    def read_exported_results() -> DataFrame:
        return workspace.read_export(tables.CHECK_RESULTS.export)

    latest_day = read_exported_results().agg(utc_day(F.max("run_ts"))).first()[0]
    is_latest_day = (
        F.col("run_ts") >= start_of_day(latest_day) if latest_day else F.lit(False)
    )
    steps.load_history(workspace, read_exported_results().filter(~is_latest_day))
    for _ in range(1 + retries):
        steps.load_history(workspace, read_exported_results().filter(is_latest_day))
    return reports.results_by_day(workspace.read(tables.CHECK_HISTORY))


def incident_lifecycle(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the incident table from the full result history, as required after late-arriving results."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        rebuild_change = steps.rebuild(workspace, steps.implied_incidents)
    return rebuild_change.result.drop("attached_on")


def incident_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue exactly one alert for every incident in the result history, including its scope and evidence."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        results = workspace.read(tables.CHECK_RESULTS)
        evidence = results.filter("status != 'ok'").selectExpr(
            "result_id AS opened_result_id", "observed"
        )
        incidents_with_evidence = incidents.incident_lifecycle(results).join(
            evidence, "opened_result_id"
        )
        alerts = materialize(incidents.incident_alerts(incidents_with_evidence))
        workspace.append(tables.ALERT_QUEUE, alerts)
    return alerts.drop("alert_id")


def incident_rollup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild incidents day by day, grouping incident storms under one parent per database, and return the children."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        rebuild_change = steps.rebuild(workspace, steps.replayed_incidents)
    return incidents.attached_incidents(rebuild_change.result)


def incident_board(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, limit: int = 200
) -> DataFrame:
    """Return up to `limit` incidents, ordered with open ones first and then by recency."""
    return incidents.incident_board(
        steps.known_incidents(Workspace(spark, input_dir, output_dir)), limit
    )
