"""Operators on the raw log export: cleaning, tailing, and the counts that feed health snapshots.

The export delivers some lines twice. Rows sharing a `log_id` are duplicates, so every operator first selects the
columns it needs and then calls `distinct`. That runs as a hash aggregate, which drops duplicates before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.clock import (
    COLLECTION_LOOKBACK,
    covering_collection_hours,
    hourly_sequence,
    utc_day,
)
from tidemark.functions.text import any_word_pattern, null_if_empty, strip
from tidemark.functions.values import parse_number
from tidemark.operators.relational.skew import join_skewed_lookup
from tidemark.operators.relational.top import latest_per_key, top_n_per_key

MAX_MESSAGE_LENGTH = 4000
MAX_TAIL_LINES = 500
SERVICE_TAIL_LOOKBACK = timedelta(hours=24)
JOB_TAIL_LOOKBACK = timedelta(days=2)

# Predicates use raw columns so that they can be pushed down to the Parquet scan.
IS_SERVICE_LINE = "(kind = 'service' AND service_name IS NOT NULL)"
IS_REQUEST = "(http_request.status > 0)"
IS_SERVER_ERROR = "(http_request.status >= 500)"
IS_APP_LINE = "(http_request.status IS NULL)"
IS_SEVERE = "(severity IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY'))"
IS_APP_ERROR = f"({IS_APP_LINE} AND {IS_SEVERE})"
IS_LOGGED_ERROR = f"({IS_SEVERE} AND ({IS_APP_LINE} OR http_request.status < 500))"

_MESSAGE_PATHS = ("message", "msg", "status.message")
_URL_PATH_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)"
# Matches a whole path segment that is a number, a long token or a UUID.
_ID_SEGMENT_PATTERN = r"(?<![^/])(?:\d++|[0-9A-Za-z]{20,}+|\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12})(?![^/])"


@dataclass(frozen=True)
class ProviderPattern:
    """Matches third-party API errors in lines that name the provider: by marker, or by severity if none are defined."""

    name: str
    markers: tuple[str, ...] = ()

    def matches(self) -> Column:
        text = F.col("text_payload")
        return text.contains(self.name) & (
            text.rlike(any_word_pattern(self.markers))
            if self.markers
            else F.expr(IS_SEVERE)
        )


PROVIDER_PATTERNS = (
    ProviderPattern("textvendor", ("RateLimitError", "APIError", "Timeout")),
    ProviderPattern("rankvendor", ("429", "TooManyRequestsError")),
    ProviderPattern("chatvendor"),
)


def normalize_endpoint(url: Column | str) -> Column:
    """Return the URL path with identifiers replaced by '{id}', so that requests can be grouped by route."""
    return F.coalesce(
        F.regexp_replace(
            null_if_empty(F.regexp_extract(url, _URL_PATH_PATTERN, 1)),
            _ID_SEGMENT_PATTERN,
            "{id}",
        ),
        F.lit("/"),
    )


def parse_latency_seconds() -> Column:
    """Parse request latency from a string like '0.120s', defaulting to 0 if it is missing or malformed."""
    return F.coalesce(parse_number(F.col("http_request.latency"), unit="s"), F.lit(0.0))


def with_message(
    entries: DataFrame, length: int | None = MAX_MESSAGE_LENGTH
) -> DataFrame:
    """Add `message`, truncated to `length`: the JSON payload's message field if present, otherwise the raw payload.

    Only JSON string values count as messages. If `entries` already has a `message` column, it is returned unchanged.
    """
    if "message" in entries.columns:
        return entries
    variant_exprs = (
        f"try_variant_get(_payload, '$.{path}', 'variant')" for path in _MESSAGE_PATHS
    )
    candidates_sql = ", ".join(
        f"IF(schema_of_variant({v}) = 'STRING', nullif(string({v}), ''), NULL)"
        for v in variant_exprs
    )
    message = F.expr(f"coalesce({candidates_sql}, json_payload, text_payload, '')")
    parsed_df = entries.withColumn("_payload", F.try_parse_json("json_payload"))
    return parsed_df.withColumn(
        "message", message.substr(1, length) if length else message
    ).drop("_payload")


def filter_service_lines(
    entries: DataFrame, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Return the raw log lines of named services between `since` and `until`, inclusive."""
    lines_df = entries.filter(IS_SERVICE_LINE)
    if since:
        lines_df = lines_df.filter(F.col("ts") >= since)
    return lines_df.filter(F.col("ts") <= until) if until else lines_df


def filter_app_errors(lines_df: DataFrame) -> DataFrame:
    """Return errors logged by applications, excluding the platform's request logs. Does not deduplicate."""
    return with_message(lines_df.filter(IS_APP_ERROR)).select(
        "log_id", "service_name", "ts", "trace", "message"
    )


def clean_lines(entries: DataFrame) -> DataFrame:
    """Return deduplicated log lines with a parsed message, line type and, for requests, status, endpoint and latency."""
    is_request = F.expr(IS_REQUEST)
    parsed_df = with_message(entries).select(
        "log_id",
        "ts",
        "kind",
        "service_name",
        "trace",
        F.when(is_request, "request")
        .when(F.expr(IS_APP_ERROR), "app_error")
        .otherwise("other")
        .alias("line_type"),
        "message",
        F.when(is_request, F.col("http_request.status")).alias("status"),
        F.when(is_request, normalize_endpoint("http_request.url")).alias("endpoint"),
        F.when(is_request, parse_latency_seconds()).alias("latency_s"),
    )
    return parsed_df.distinct()


def with_log_signals(
    entries: DataFrame,
    services_df: DataFrame,
    as_of: datetime,
    lookback: timedelta = COLLECTION_LOOKBACK,
    min_requests: int = 3,
    min_error_rate: float = 0.5,
) -> DataFrame:
    """Add two error signals to `services_df` that the overall 5xx rate does not capture.

    `error_log_count` counts errors logged without a 5xx response. `bad_endpoints` lists the endpoints that reach both
    `min_requests` and `min_error_rate`, sorted by error count descending.
    """
    lines_df = filter_service_lines(entries, as_of - lookback, as_of).filter(
        f"{IS_REQUEST} OR {IS_SEVERE}"
    )
    flagged_df = lines_df.select(
        "log_id",
        "service_name",
        F.when(F.expr(IS_REQUEST), normalize_endpoint("http_request.url")).alias(
            "path"
        ),
        F.expr(f"{IS_SERVER_ERROR} AS failed"),
        F.expr(f"{IS_LOGGED_ERROR} AS logged"),
    )
    endpoint_stats_df = (
        flagged_df.distinct()
        .groupBy("service_name", "path")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(failed) AS errors"),
            F.expr("count_if(logged) AS logged"),
        )
    )
    is_bad_endpoint = (
        f"requests >= {min_requests} AND errors >= {min_error_rate} * requests"
    )
    service_stats_df = endpoint_stats_df.groupBy("service_name").agg(
        F.expr("sum(logged) AS logged"),
        F.expr(
            f"sort_array(collect_list(struct(-errors, path, requests, errors)) FILTER (WHERE {is_bad_endpoint})) AS bad"
        ),
    )
    return services_df.join(service_stats_df, "service_name", "left").selectExpr(
        *services_df.columns,
        "coalesce(logged, 0) AS error_log_count",
        """coalesce(transform(bad, b -> named_struct(
            'path', b.path, 'requests', b.requests, 'errors', b.errors,
            'error_rate_pct', round(100D * b.errors / b.requests, 1))), array()) AS bad_endpoints""",
    )


def tail_logs(
    entries: DataFrame,
    as_of: datetime,
    limit: int = 200,
    errors_only: bool = False,
    execution: str | None = None,
) -> DataFrame:
    """Return the latest lines per service and job. Jobs are limited to `execution`, by default the last one to log."""
    since = F.when(F.col("kind") == "service", as_of - SERVICE_TAIL_LOOKBACK).when(
        F.col("kind") == "job", as_of - JOB_TAIL_LOOKBACK
    )
    recent_df = entries.filter(
        F.col("ts") >= as_of - max(SERVICE_TAIL_LOOKBACK, JOB_TAIL_LOOKBACK)
    ).filter(F.col("ts") >= since)
    lines_df = recent_df.filter("service_name IS NOT NULL").selectExpr(
        "*", "labels['execution_name'] AS execution"
    )

    job_lines_df = lines_df.filter("kind = 'job'")
    if execution:
        job_lines_df = job_lines_df.filter(F.col("execution") == execution)
    else:
        latest_lines_df = latest_per_key(
            job_lines_df, ["service_name"], ["ts", "log_id"]
        )
        latest_executions_df = latest_lines_df.selectExpr(
            "service_name", "nullif(execution, '') AS chosen"
        )
        job_lines_df = (
            join_skewed_lookup(job_lines_df, latest_executions_df, ["service_name"])
            .filter("chosen IS NULL OR execution = chosen")
            .drop("chosen")
        )
    filtered_df = lines_df.filter("kind = 'service'").unionByName(job_lines_df)
    if errors_only:
        filtered_df = filtered_df.filter(IS_SEVERE)

    columns = [
        "log_id",
        "kind",
        "service_name",
        "ts",
        "severity",
        "http_request",
        "json_payload",
        "text_payload",
    ]
    order_by = [F.desc("ts"), F.desc("log_id")]
    limit = min(max(limit, 1), MAX_TAIL_LINES)
    tail_df = top_n_per_key(
        filtered_df.select(*columns).distinct(),
        ["service_name", "kind"],
        order_by,
        limit,
    )
    request_line = F.expr(
        """concat_ws('', http_request.method, ' ', http_request.url, ' → ', string(http_request.status),
                     ' (', http_request.latency, ') ', message)"""
    )
    line = F.when(F.col("http_request").isNull(), F.col("message")).otherwise(
        strip(request_line)
    )
    return with_message(tail_df).select(
        "log_id",
        "kind",
        "service_name",
        "rank_no",
        "ts",
        F.expr("coalesce(severity, 'DEFAULT') AS severity"),
        F.substring(line, 1, MAX_MESSAGE_LENGTH).alias("line"),
    )


def generate_hourly_windows(entries: DataFrame, until: datetime) -> DataFrame:
    """Return one `window_end` row for every whole hour from the first log line to `until`."""
    return entries.agg(F.min("ts").alias("ts")).select(
        F.explode(hourly_sequence(F.col("ts"), F.lit(until))).alias("window_end")
    )


def count_provider_errors(
    entries: DataFrame,
    windows_df: DataFrame,
    window_ends: Column,
    patterns: Sequence[ProviderPattern] = PROVIDER_PATTERNS,
) -> DataFrame:
    """Count error lines per provider and `window_end`, including zeros. `window_ends` lists each line's windows."""
    matched_providers = F.array(
        *(F.when(pattern.matches(), pattern.name) for pattern in patterns)
    )
    matches_df = entries.filter("text_payload IS NOT NULL").select(
        "log_id", "ts", F.explode(matched_providers).alias("provider")
    )
    errors_df = (
        matches_df.filter("provider IS NOT NULL")
        .distinct()
        .select(
            "provider",
            F.explode(window_ends).alias("window_end"),
            F.lit(1).alias("lines"),
        )
    )
    provider_names = F.lit([pattern.name for pattern in patterns])
    zero_counts_df = windows_df.select(
        F.explode(provider_names).alias("provider"),
        "window_end",
        F.lit(0).alias("lines"),
    )
    grouped = errors_df.unionByName(zero_counts_df).groupBy("provider", "window_end")
    return grouped.agg(F.expr("sum(lines) AS error_count"))


def count_hourly_provider_errors(
    entries: DataFrame,
    as_of: datetime,
    patterns: Sequence[ProviderPattern] = PROVIDER_PATTERNS,
) -> DataFrame:
    """Count provider errors for every hourly collection window from the start of the logs to `as_of`."""
    counts_df = count_provider_errors(
        entries,
        generate_hourly_windows(entries, as_of),
        covering_collection_hours("ts"),
        patterns,
    )
    return counts_df.filter(F.col("window_end") <= as_of)


def count_current_provider_errors(
    entries: DataFrame,
    as_of: datetime,
    patterns: Sequence[ProviderPattern] = PROVIDER_PATTERNS,
) -> DataFrame:
    """Count provider errors for the single collection window that ends at `as_of`."""
    recent_df = entries.filter(F.col("ts").between(as_of - COLLECTION_LOOKBACK, as_of))
    window_df = entries.sparkSession.range(1, numPartitions=1).select(
        F.lit(as_of).alias("window_end")
    )
    return count_provider_errors(recent_df, window_df, F.array(F.lit(as_of)), patterns)


def estimate_daily_latency_percentiles(
    entries: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency per service with mergeable sketches, accurate to `rank_error` in rank."""
    latencies_df = (
        filter_service_lines(entries)
        .filter(IS_REQUEST)
        .select(
            "log_id",
            "service_name",
            utc_day("ts").alias("request_day"),
            parse_latency_seconds().alias("latency_s"),
        )
    )
    approx_percentiles = F.percentile_approx(
        "latency_s", [0.5, 0.95, 0.99], round(1 / rank_error)
    )
    grouped = (
        latencies_df.distinct()
        .filter("latency_s > 0")
        .groupBy("service_name", "request_day")
    )
    return grouped.agg(
        F.count("*").alias("requests"), approx_percentiles.alias("found")
    ).selectExpr(
        "service_name",
        "request_day",
        "requests",
        "found[0] AS p50_s",
        "found[1] AS p95_s",
        "found[2] AS p99_s",
    )
