"""Daily spend from the billing export and vendor reports, compared with budgets and historical baselines.

Both sources are first aggregated to one row per source, resource and day, so every downstream window contains at
most one row per calendar day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json
from tidemark.functions.clock import start_of_day, utc_day
from tidemark.functions.values import finite_or_null, is_number, percent
from tidemark.operators.relational.sums import exact_sums
from tidemark.operators.relational.top import top_n_overall

RESOURCE_KEY = ["cost_source", "resource_name"]
RESOURCE_DAY_KEY = [*RESOURCE_KEY, "period_start"]
BASELINE_DAYS = 30

# JSON path and schema of the amounts in each kind of vendor report. Amounts are read as strings, as some are quoted.
_REPORT_SCHEMAS = {
    "cost_groups": (
        "ResultsByTime[0].Groups",
        "array<struct<Keys array<string>, Metrics struct<UnblendedCost struct<Amount string>>>>",
    ),
    "cost_credits": ("result.grandTotalCHC", "string"),
    "cost_nested": (
        "data",
        "array<struct<results array<struct<amount struct<value string>>>>>",
    ),
    "cost_flat": ("data", "array<struct<results array<struct<amount string>>>>"),
}


def filter_billing_since(billing: DataFrame, start_date: date) -> DataFrame:
    """Keep line items whose usage starts on or after `start_date` (UTC), using a filter that supports pushdown."""
    return billing.filter(F.col("usage_start_time") >= start_of_day(start_date))


def aggregate_daily_billing_costs(billing: DataFrame) -> DataFrame:
    """Aggregate USD cost and usage per account, cloud service and day.

    Credits are excluded. Identical line items are separate charges, so they are not deduplicated.
    """
    charges = billing.filter("cost > 0 AND service.description IS NOT NULL")
    resource = F.expr("service.description AS resource_name")
    day = utc_day("usage_start_time").alias("period_start")
    return charges.groupBy("cost_source", resource, day).agg(
        F.expr(
            "coalesce(sum(try_divide(double(cost), double(currency_conversion_rate))), 0) AS cost_usd"
        ),
        F.expr("coalesce(sum(usage.amount), 0) AS units_consumed"),
        F.expr("max(usage.unit) AS unit_type"),
    )


def parse_cost_reports(responses: DataFrame) -> DataFrame:
    """Parse the JSON body of vendor cost responses and set `problem` on those that cannot be used."""
    reports = json.with_parsed_json(
        responses.filter(F.col("kind").isin(*_REPORT_SCHEMAS)), "body"
    )
    return reports.selectExpr(
        "*",
        """CASE WHEN NOT http_status <=> 200 THEN 'call_failed' WHEN report_day IS NULL THEN 'no_report_day'
                WHEN doc IS NULL THEN 'unreadable' END AS problem""",
    )


def _extract_report_amounts(reports: DataFrame) -> DataFrame:
    """Explode reports of any of the four schemas into one row per item, with `resource_name` and a string `amount`."""
    payload_cols = {
        kind: json.value_at("doc", *path_and_schema)
        for kind, path_and_schema in _REPORT_SCHEMAS.items()
    }
    items_expr = """CASE kind
        WHEN 'cost_groups' THEN transform(cost_groups, g -> array(get(g.Keys, 0), g.Metrics.UnblendedCost.Amount))
        WHEN 'cost_credits' THEN array(array('*', cost_credits))
        WHEN 'cost_nested' THEN transform(flatten(array_compact(cost_nested.results)), r -> array('*', r.amount.value))
        WHEN 'cost_flat' THEN transform(flatten(array_compact(cost_flat.results)), r -> array('*', r.amount))
    END"""
    exploded = reports.withColumns(payload_cols).selectExpr(
        *reports.columns, f"explode({items_expr}) AS item"
    )
    raw_amount = F.expr("item[1]")
    double_amount = finite_or_null(F.expr("try_cast(item[1] AS double)"))
    amount = (
        F.when(double_amount.isNull(), "0")
        .when(is_number(raw_amount), raw_amount)
        .otherwise(double_amount.cast("string"))
    )
    return exploded.select(
        "*", F.expr("item[0] AS resource_name"), amount.alias("amount")
    )


def aggregate_daily_vendor_costs(reports: DataFrame) -> DataFrame:
    """Aggregate `parse_cost_reports` output to daily cost per vendor account. Grand totals use the resource '*'.

    Vendors restate recent days, so cost comes from the latest report for each day. Units come from the earliest.
    """
    amounts = (
        _extract_report_amounts(reports.filter("problem IS NULL"))
        .filter(
            "resource_name IS NOT NULL AND (double(amount) > 0 OR kind != 'cost_groups')"
        )
        .selectExpr(
            "*",
            "subject AS cost_source",
            "report_day AS period_start",
            "kind = 'cost_credits' AS in_credits",
        )
    )
    totals = exact_sums(
        amounts,
        [*RESOURCE_DAY_KEY, "fetched_at", "response_id", "in_credits"],
        F.col("amount"),
    )
    per_report = totals.withColumnRenamed("total", "amount").filter(
        "amount > 0 OR in_credits"
    )
    version = "struct(fetched_at, response_id, amount, in_credits)"
    per_day = per_report.groupBy(*RESOURCE_DAY_KEY).agg(
        F.expr(f"min({version}) AS first"), F.expr(f"max({version}) AS last")
    )
    return per_day.selectExpr(
        *RESOURCE_DAY_KEY,
        "last.amount AS cost_usd",
        "IF(first.in_credits, first.amount, NULL) AS units_consumed",
        "IF(first.in_credits, 'CHC', 'USD') AS unit_type",
    )


def combine_costs(costs: DataFrame) -> DataFrame:
    """Aggregate a union of daily costs from several sources to one row per source, resource and day."""
    return costs.groupBy(*RESOURCE_DAY_KEY).agg(
        F.expr("sum(cost_usd) AS cost_usd"),
        F.expr("sum(units_consumed) AS units_consumed"),
        F.expr("max(unit_type) AS unit_type"),
    )


def get_active_budgets(registry: DataFrame) -> DataFrame:
    """Return the active budgets per cost source and resource."""
    return (
        registry.selectExpr("service_name AS cost_source", "inline(budgets)")
        .filter("active")
        .drop("active")
    )


def with_budgets(costs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add each resource's budget and thresholds, falling back to the source's '*' budget if it is missing or zero."""
    budget_struct = (
        "struct(monthly_budget_usd, warn_threshold_pct, critical_threshold_pct)"
    )
    resource_budgets = budgets.filter("monthly_budget_usd != 0").selectExpr(
        *RESOURCE_KEY, f"{budget_struct} AS own"
    )
    fallback_budgets = budgets.filter("resource_name = '*'").selectExpr(
        "cost_source", f"{budget_struct} AS fallback"
    )
    joined = costs.join(resource_budgets, RESOURCE_KEY, "left").join(
        fallback_budgets, "cost_source", "left"
    )
    return joined.withColumn("budget", F.coalesce("own", "fallback")).select(
        *costs.columns, "budget.*"
    )


def _projected_budget_pct(spend_col: str) -> Column:
    """Extrapolate spend to date to the full month, as a percentage of the budget. Null unless the budget is positive."""
    scaled_spend = (
        f"100 * {spend_col} * day(last_day(period_start)) / day(period_start)"
    )
    return F.expr(
        f"IF(monthly_budget_usd > 0, {scaled_spend} / double(monthly_budget_usd), NULL)"
    )


def _burn_severity(
    pct_col: str, warn_pct: Column | float, critical_pct: Column | float
) -> Column:
    return F.when(F.col(pct_col) >= critical_pct, "critical").when(
        F.col(pct_col) >= warn_pct, "warn"
    )


def with_baseline(
    costs: DataFrame, floor_usd: float = 5, factor: float = 2
) -> DataFrame:
    """Add each day's trailing mean and a spike flag. Missing days are excluded from the mean, not counted as zero."""
    trailing_window = (
        Window.partitionBy(*RESOURCE_KEY)
        .orderBy(F.unix_date("period_start"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline_cols = {
        "avg_30d": F.avg("cost_usd").over(trailing_window),
        "baseline_days": F.count("*").over(trailing_window),
    }
    is_spike = F.expr(
        f"coalesce(cost_usd > {floor_usd} AND cost_usd > {factor} * avg_30d, false)"
    )
    return costs.withColumns(baseline_cols).withColumn("is_spike", is_spike)


def evaluate_daily_costs(
    costs: DataFrame,
    budgets: DataFrame,
    day: date,
    warn_pct: float = 70,
    critical_pct: float = 90,
) -> DataFrame:
    """Return one day's costs with a spike flag and the budget percentage projected from that day's spend."""
    day_costs = with_budgets(
        with_baseline(costs).filter(F.col("period_start") == day), budgets
    )
    projected = day_costs.withColumn("budget_pct", _projected_budget_pct("cost_usd"))
    return projected.withColumn(
        "burn_severity", _burn_severity("budget_pct", warn_pct, critical_pct)
    )


def build_cost_findings(evaluated_costs: DataFrame) -> DataFrame:
    """Convert spikes and high burn rates from `evaluate_daily_costs` into findings for `alerts.as_alerts`."""
    candidates = evaluated_costs.selectExpr(
        "*", "concat(cost_source, '/', resource_name) AS subject"
    ).selectExpr(
        "subject",
        "cost_source AS provider",
        """stack(2,
            'cost_daily_spike', IF(is_spike, 'warn', NULL),
            format_string('%s: $%.2f in a day, against a mean of $%.2f', subject, cost_usd, avg_30d),
            'cost_budget_burn_rate', burn_severity,
            format_string('%s: on course for %.0f%% of its monthly budget', subject, budget_pct)
        ) AS (alert_type, severity, message)""",
        *RESOURCE_DAY_KEY,
        "cost_usd",
        "avg_30d",
        "monthly_budget_usd",
        "budget_pct",
    )
    return candidates.filter("severity IS NOT NULL")


def compute_budget_burn(costs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Project each day's month-to-date spend to month end and compare it with the budget's own thresholds."""
    month_window = Window.partitionBy(
        *RESOURCE_KEY, F.trunc("period_start", "month")
    ).orderBy("period_start")
    month_to_date = costs.withColumn(
        "month_to_date_usd", F.sum("cost_usd").over(month_window)
    )
    budgeted = with_budgets(month_to_date, budgets).filter("monthly_budget_usd > 0")
    severity = _burn_severity(
        "projected_pct", F.col("warn_threshold_pct"), F.col("critical_threshold_pct")
    )
    return budgeted.withColumn(
        "projected_pct", _projected_budget_pct("month_to_date_usd")
    ).select(
        *RESOURCE_DAY_KEY,
        "month_to_date_usd",
        "monthly_budget_usd",
        "projected_pct",
        severity.alias("severity"),
    )


def _aggregate_week_over_week(
    costs: DataFrame, keys: list[str], today: date
) -> DataFrame:
    """Sum spend for this week (from 7 days before `today` onward) and the prior week, for keys with rows this week."""
    is_this_week = F.col("period_start") >= today - timedelta(days=7)
    weekly_totals = (
        costs.filter(F.col("period_start") >= today - timedelta(days=14))
        .groupBy(*keys)
        .agg(
            F.sum(F.when(is_this_week, F.col("cost_usd"))).alias("this_week_usd"),
            F.sum(F.when(is_this_week, 0.0).otherwise(F.col("cost_usd"))).alias(
                "last_week_usd"
            ),
        )
    )
    return weekly_totals.filter("this_week_usd IS NOT NULL")


def compute_cost_trend(
    costs: DataFrame, budgets: DataFrame, today: date, limit: int = 50
) -> DataFrame:
    """Return the top resources by this week's spend, with last week's spend and their budget."""
    top_resources = top_n_overall(
        _aggregate_week_over_week(costs, RESOURCE_KEY, today),
        [F.desc("this_week_usd"), *RESOURCE_KEY],
        limit,
    )
    budgeted = with_budgets(top_resources, budgets)
    return budgeted.select(
        *RESOURCE_KEY, "rank_no", "this_week_usd", "last_week_usd", "monthly_budget_usd"
    )


def build_weekly_digest(costs: DataFrame, budgets: DataFrame, today: date) -> DataFrame:
    """Return week-over-week spend per source with its trend, band and overall budget, plus a '(total)' row."""
    sum_exprs = [
        F.sum(col_name).alias(col_name)
        for col_name in ("this_week_usd", "last_week_usd")
    ]
    with_total = (
        _aggregate_week_over_week(costs, ["cost_source"], today)
        .rollup("cost_source")
        .agg(*sum_exprs)
    )
    change_pct = F.when(
        F.col("cost_source").isNotNull(),
        percent(F.expr("this_week_usd - last_week_usd"), "last_week_usd"),
    )
    source_budgets = budgets.filter("resource_name = '*'").select(
        "cost_source", "monthly_budget_usd"
    )
    digest = with_total.filter("this_week_usd IS NOT NULL").withColumn(
        "change_pct", change_pct
    )
    return digest.join(source_budgets, "cost_source", "left").selectExpr(
        "coalesce(cost_source, '(total)') AS cost_source",
        "this_week_usd",
        "last_week_usd",
        "change_pct",
        """CASE WHEN change_pct > 5 THEN 'up' WHEN change_pct < -5 THEN 'down'
                WHEN change_pct IS NOT NULL THEN 'stable' END AS trend""",
        """CASE WHEN change_pct > 20 THEN 'red' WHEN change_pct > 5 THEN 'amber'
                WHEN change_pct IS NOT NULL THEN 'green' END AS band""",
        "monthly_budget_usd",
    )
