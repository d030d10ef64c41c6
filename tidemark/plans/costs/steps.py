"""Steps for loading daily costs from each source and queuing cost alerts."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.clock import start_of_day
from tidemark.operators.operations import alerts, costs
from tidemark.sources import tables
from tidemark.sources.workspace import Workspace


def read_billing_costs(
    workspace: Workspace, start_date: date | None = None
) -> DataFrame:
    """Read daily costs from the billing export, optionally from `start_date` onward."""
    billing = workspace.read(tables.BILLING_EXPORT)
    return costs.aggregate_daily_billing_costs(
        costs.filter_billing_since(billing, start_date) if start_date else billing
    )


def read_vendor_reports(
    workspace: Workspace, start_date: date | None = None
) -> DataFrame:
    """Read vendor cost reports, optionally from `start_date` onward. Undated ones are kept for error reporting."""
    responses = workspace.read(tables.API_RESPONSES)
    if start_date:
        responses = responses.filter(
            F.col("report_day").isNull() | (F.col("report_day") >= start_date)
        )
    return costs.parse_cost_reports(responses)


def report_invalid_responses(workspace: Workspace, reports: DataFrame) -> None:
    """Report the vendor responses that failed or cannot be parsed."""
    details = reports.select(
        "response_id", "subject", "report_day", "http_status", "problem"
    )
    workspace.report("unusable_cost_reports", details.filter("problem IS NOT NULL"))


def build_daily_costs(
    workspace: Workspace, start_date: date | None = None
) -> DataFrame:
    """Combine all cost sources into one row per source, resource and day, optionally from `start_date` onward."""
    vendor_costs = costs.aggregate_daily_vendor_costs(
        read_vendor_reports(workspace, start_date)
    )
    return costs.combine_costs(
        read_billing_costs(workspace, start_date).unionByName(vendor_costs)
    )


def queue_alerts(
    workspace: Workspace, evaluated_costs: DataFrame, day: date, as_of: datetime
) -> None:
    """Queue a day's spike and budget alerts, skipping any already queued by an earlier run for the same day."""
    cost_alerts = alerts.as_alerts(
        costs.build_cost_findings(evaluated_costs), as_of, start_of_day(day)
    )
    queued_alerts = workspace.read(tables.ALERT_QUEUE, min(start_of_day(day), as_of))
    workspace.append(
        tables.ALERT_QUEUE,
        cost_alerts.join(queued_alerts, "alert_id", "left_anti"),
        as_of,
    )
