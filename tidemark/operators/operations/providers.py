"""Third-party provider status, parsed from recorded status pages, incident feeds and account probes.

Every poll produces a row. Failed or malformed polls are reported in the output and never fail the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json
from tidemark.functions.text import look_up

# Maps a status page's overall indicator to a provider status.
INDICATOR_STATUS = {
    "none": "operational",
    "minor": "degraded",
    "major": "partial_outage",
    "critical": "major_outage",
}

_POLL_COLUMNS = ("response_id", "provider", "polled_at")


def _parse_poll_responses(responses_df: DataFrame, *kinds: str) -> DataFrame:
    """Filter responses to the given kinds and parse the body of each successful one into `doc`."""
    polls_df = responses_df.filter(F.col("kind").isin(*kinds))
    renamed_df = polls_df.withColumnsRenamed(
        {"subject": "provider", "fetched_at": "polled_at"}
    )
    return json.with_parsed_json(
        renamed_df, F.expr("IF(http_status < 400, body, NULL)")
    )


def parse_status_pages(responses_df: DataFrame) -> DataFrame:
    """Return one status per recorded status page, listing affected components unless the provider is operational."""
    mapped_status = look_up(json.value_at("doc", "status.indicator"), INDICATOR_STATUS)
    pages_df = _parse_poll_responses(responses_df, "status_page").select(
        *_POLL_COLUMNS,
        F.coalesce(mapped_status, F.lit("unknown")).alias("status"),
        json.value_at(
            "doc", "components", "array<struct<name string, status string>>"
        ).alias("components"),
    )
    affected_sql = (
        "concat_ws('|', filter(components, c -> NOT c.status <=> 'operational').name)"
    )
    return pages_df.selectExpr(
        *_POLL_COLUMNS,
        "status AS overall_status",
        f"IF(status = 'operational', '', {affected_sql}) affected",
    )


def parse_incident_feeds(responses_df: DataFrame) -> DataFrame:
    """Return one status per recorded incident feed, derived from its active incidents."""
    incidents_schema = (
        "array<struct<end string, most_recent_update struct<status string>, "
        "affected_products array<struct<title string>>>>"
    )
    active_incidents = F.filter(
        json.value_at("doc", "", incidents_schema),
        lambda incident: incident["end"].isNull(),
    )
    titles_sql = "flatten(transform(active, incident -> coalesce(incident.affected_products.title, array())))"
    return (
        _parse_poll_responses(responses_df, "incident_feed")
        .withColumn("active", active_incidents)
        .selectExpr(
            *_POLL_COLUMNS,
            """CASE WHEN active IS NULL THEN 'unknown'
                WHEN size(active) = 0 THEN 'operational'
                WHEN array_contains(active.most_recent_update.status, 'SERVICE_UNAVAILABLE') THEN 'major_outage'
                ELSE 'partial_outage' END AS overall_status""",
            "array_size(active) AS active_incidents",
            f"concat_ws('|', sort_array(array_distinct({titles_sql}))) AS affected",
        )
    )


def parse_account_probes(responses_df: DataFrame) -> DataFrame:
    """Check each probe for a valid API key and remaining balance, reporting the first matching failure as `reason`."""
    probes_df = _parse_poll_responses(
        responses_df, "key_probe", "balance_probe"
    ).withColumns(
        {
            "readable": json.is_object("doc"),
            "refused": json.value_at("doc", "errorId").isNotNull()
            & ~json.number_at("doc", "errorId").eqNullSafe(0),
            "balance": json.value_at("doc", "balance", "double"),
        }
    )
    failure_reason = F.expr("""CASE WHEN http_status IS NULL THEN 'no_connection'
                WHEN http_status = 401 THEN 'invalid_key'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN NOT readable THEN 'unreadable'
                WHEN refused THEN 'vendor_error'
                WHEN balance IS NULL AND kind = 'balance_probe' THEN 'no_balance'
                WHEN balance <= 0 THEN 'exhausted' END""")
    return probes_df.withColumn("reason", failure_reason).selectExpr(
        *_POLL_COLUMNS,
        "IF(reason IS NULL, 'operational', 'major_outage') AS overall_status",
        "reason",
        "IF(reason IS NULL OR reason = 'exhausted', balance, NULL) AS balance",
    )


def build_provider_status_history(responses_df: DataFrame) -> DataFrame:
    """Union status pages, incident feeds and account probes into one status history with a common schema."""
    probes_df = parse_account_probes(responses_df).selectExpr(
        *_POLL_COLUMNS, "overall_status", "'' AS affected"
    )
    feeds_df = parse_incident_feeds(responses_df).drop("active_incidents")
    return parse_status_pages(responses_df).unionByName(feeds_df).unionByName(probes_df)


def provider_board(statuses_df: DataFrame) -> DataFrame:
    """Return each provider's latest poll, even if it failed, and its total poll count."""
    latest_poll = F.expr(
        "max(struct(polled_at, response_id, overall_status, affected)) AS newest"
    )
    return (
        statuses_df.groupBy("provider")
        .agg(latest_poll, F.expr("count(*) AS polls"))
        .select(
            "provider",
            "newest.polled_at",
            "newest.overall_status",
            "newest.affected",
            "polls",
        )
    )


def parse_call_statistics(responses_df: DataFrame) -> DataFrame:
    """Parse the reported error rate and latency of each provider's API. Missing values are null."""
    reports_df = json.with_parsed_json(
        responses_df.filter("kind = 'call_stats'"), "body"
    )
    return reports_df.select(
        "response_id",
        "subject",
        "fetched_at",
        json.number_at("doc", "error_rate_pct").alias("error_rate_pct"),
        json.value_at("doc", "avg_latency_ms", "double").alias("avg_latency_ms"),
    )
