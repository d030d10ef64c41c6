"""Jobs for daily cost collection, the weekly digest and historical cost reports."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import DAY, DEFAULT_AS_OF, WEEK, to_utc_date
from tidemark.operators.operations import costs
from tidemark.plans.costs import steps
from tidemark.session import run_concurrently, materialize, union_successful_parts
from tidemark.sources import tables
from tidemark.sources.workspace import Workspace


def _load_active_budgets(workspace: Workspace) -> DataFrame:
    return costs.get_active_budgets(workspace.read(tables.REGISTRY))


def cost_collector_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    day: date | None = None,
) -> DataFrame:
    """Upsert the costs for `day` (default: yesterday) and queue spike and budget alerts.

    An unreadable source is reported without blocking the others. Rerunning a day updates its stored costs.
    """
    day = day or to_utc_date(as_of) - DAY
    start_date = day - timedelta(days=costs.BASELINE_DAYS)
    with Workspace(spark, input_dir, output_dir) as workspace:

        def load_vendor_costs() -> DataFrame:
            reports = steps.read_vendor_reports(workspace, start_date)
            steps.report_invalid_responses(workspace, reports)
            return costs.aggregate_daily_vendor_costs(reports)

        loaders = {
            "billing_export": lambda: steps.read_billing_costs(workspace, start_date),
            "vendor_reports": load_vendor_costs,
        }
        source_costs, errors = union_successful_parts(spark, loaders)
        evaluated_costs = materialize(
            costs.evaluate_daily_costs(
                costs.combine_costs(source_costs), _load_active_budgets(workspace), day
            )
        )
        history_rows = evaluated_costs.select(
            *source_costs.columns, "monthly_budget_usd", "budget_pct"
        )
        run_concurrently(
            spark,
            lambda: workspace.upsert(
                tables.COST_HISTORY, history_rows, update=["cost_usd", "budget_pct"]
            ),
            lambda: steps.queue_alerts(workspace, evaluated_costs, day, as_of),
            lambda: workspace.report_errors("unreadable_cost_sources", errors),
        )
    metric_columns = (
        "cost_usd",
        "monthly_budget_usd",
        "budget_pct",
        "burn_severity",
        "avg_30d",
        "is_spike",
    )
    return evaluated_costs.select(*costs.RESOURCE_DAY_KEY, *metric_columns)


def weekly_cost_digest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    day: date | None = None,
) -> DataFrame:
    """Write each source's week-over-week spend for the week up to `day` (default: today), highest first."""
    day = day or to_utc_date(as_of)
    with Workspace(spark, input_dir, output_dir) as workspace:
        digest = costs.build_weekly_digest(
            steps.build_daily_costs(workspace, day - 2 * WEEK),
            _load_active_budgets(workspace),
            day,
        )
        return workspace.replace(
            tables.COST_DIGEST, digest.orderBy(F.desc("this_week_usd"), "cost_source")
        )


def billing_daily_costs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the billing export to daily USD cost and usage per account and cloud service."""
    return steps.read_billing_costs(Workspace(spark, input_dir, output_dir))


def vendor_daily_costs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten vendor cost reports and upsert them into a daily table. Later reports supersede earlier ones."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        reports = steps.read_vendor_reports(workspace)
        run_concurrently(
            spark,
            lambda: workspace.upsert(
                tables.VENDOR_COSTS,
                costs.aggregate_daily_vendor_costs(reports),
                update=["cost_usd"],
            ),
            lambda: steps.report_invalid_responses(workspace, reports),
        )
    return workspace.read(tables.VENDOR_COSTS)


def budget_burn(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare projected monthly spend with each budget's thresholds for every budgeted day."""
    workspace = Workspace(spark, input_dir, output_dir)
    return costs.compute_budget_burn(
        steps.build_daily_costs(workspace), _load_active_budgets(workspace)
    )


def cost_spike_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every day on which a resource cost more than twice its trailing 30-day mean."""
    costs_with_baseline = costs.with_baseline(
        steps.build_daily_costs(Workspace(spark, input_dir, output_dir))
    )
    return costs_with_baseline.filter("is_spike").select(
        *costs.RESOURCE_DAY_KEY, "cost_usd", "avg_30d", "baseline_days"
    )


def cost_trend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the past week's top 50 resources by cost, with their prior-week cost and budget."""
    workspace = Workspace(spark, input_dir, output_dir)
    day = to_utc_date(as_of)
    return costs.compute_cost_trend(
        steps.build_daily_costs(workspace, day - 2 * WEEK),
        _load_active_budgets(workspace),
        day,
    )
