"""Aggregation of raw monitoring samples into service and host metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.clock import COLLECTION_LOOKBACK, covering_collection_hours
from tidemark.functions.values import finite_or_null, percent
from tidemark.operators.relational.percentiles import compute_percentiles
from tidemark.operators.relational.skew import join_skewed_lookup

LATENCY_PERCENTILES = {
    "p50_latency_ms": 0.5,
    "p95_latency_ms": 0.95,
    "p99_latency_ms": 0.99,
}
SERVICE_METRIC_COLUMNS = (
    "request_count",
    "error_count",
    "error_rate_pct",
    *LATENCY_PERCENTILES,
    "instance_count",
)
HOST_GAUGES = ("cpu_pct", "memory_pct", "disk_pct")


def _filter_finite_points(points_df: DataFrame) -> DataFrame:
    return points_df.filter("metric_value IS NOT NULL").filter(
        finite_or_null(F.col("metric_value")).isNotNull()
    )


def with_service_metrics(
    points_df: DataFrame,
    services_df: DataFrame,
    as_of: datetime,
    lookback: timedelta = COLLECTION_LOOKBACK,
) -> DataFrame:
    """Add traffic, error rate, latency and instance count. Services without data get zero counts and null latency."""
    recent_df = _filter_finite_points(points_df).filter(
        F.col("ts").between(as_of - lookback, as_of)
    )
    metrics_df = _aggregate_series(
        recent_df.distinct(), ["resource_name"], census=recent_df
    )
    joined_df = services_df.join(
        metrics_df.withColumnRenamed("resource_name", "service_name"),
        "service_name",
        "left",
    )
    return joined_df.fillna(
        0, ["request_count", "error_count", "error_rate_pct", "instance_count"]
    )


def compute_hourly_service_metrics(
    points_df: DataFrame,
    services_df: DataFrame,
    lookback: timedelta = COLLECTION_LOOKBACK,
) -> DataFrame:
    """Compute the metrics of `with_service_metrics` at each whole hour (`collected_at`) with data for the service."""
    finite_df = _filter_finite_points(points_df)
    hourly_df = finite_df.distinct().withColumn(
        "collected_at", F.explode(covering_collection_hours("ts", lookback))
    )
    raw_hourly_df = finite_df.withColumn(
        "collected_at", F.explode(covering_collection_hours("ts", lookback))
    )
    metrics_df = _aggregate_series(
        hourly_df, ["resource_name", "collected_at"], raw_hourly_df
    )
    return services_df.join(
        metrics_df.withColumnRenamed("resource_name", "service_name"), "service_name"
    )


def _aggregate_series(
    points_df: DataFrame, keys: list[str], census: DataFrame
) -> DataFrame:
    """Aggregate each time series (one per service revision), then roll the series up by `keys`.

    Latency is the mean of the per-series percentiles. Instance count is the sum of the per-series means, computed as
    decimals so that rounding error does not floor a sum such as 1/3 + 1/3 + 1/3 to zero.
    """
    with_latency_df = points_df.selectExpr(
        "*", "IF(metric = 'request_latency_ms', metric_value, NULL) AS latency"
    )
    count_aggs = [
        F.expr("sum(metric_value) FILTER (WHERE metric = 'request_count') AS requests"),
        F.expr(
            "sum(metric_value) FILTER (WHERE metric = 'request_count' AND response_class = '5xx') AS errors"
        ),
        F.expr(
            """try_cast(sum(metric_value) FILTER (WHERE metric = 'instance_count') AS decimal(24, 9))
               / CAST(nullif(count_if(metric = 'instance_count'), 0) AS decimal(13, 0)) AS instances"""
        ),
    ]
    series_df = compute_percentiles(
        with_latency_df,
        ["series_id", *keys],
        "latency",
        LATENCY_PERCENTILES,
        count_aggs,
        census,
    )
    totals_df = series_df.groupBy(*keys).agg(
        F.expr(
            "try_cast(round(coalesce(sum(requests), 0)) AS bigint) AS request_count"
        ),
        F.expr("try_cast(round(coalesce(sum(errors), 0)) AS bigint) AS error_count"),
        *(F.avg(name).alias(name) for name in LATENCY_PERCENTILES),
        F.expr(
            "try_cast(floor(round(coalesce(sum(instances), 0), 14)) AS int) AS instance_count"
        ),
    )
    return totals_df.withColumn(
        "error_rate_pct", percent("error_count", "request_count")
    ).select(*keys, *SERVICE_METRIC_COLUMNS)


def with_host_metrics(
    points_df: DataFrame,
    hosts_df: DataFrame,
    machines_df: DataFrame,
    as_of: datetime,
    lookback: timedelta = COLLECTION_LOOKBACK,
) -> DataFrame:
    """Add each host's machine state and mean CPU, memory and disk utilization.

    A host registered without an instance id falls back to the id of the running or stopped machine with the same
    name. If there is no match, its `instance_id` stays null.
    """
    eligible_machines_df = machines_df.filter(
        "state IN ('running', 'stopped') AND instance_id != ''"
    )
    id_lookup_df = eligible_machines_df.groupBy(
        F.col("name").alias("service_name")
    ).agg(F.expr("min(instance_id) AS named_id"))
    states_df = machines_df.groupBy("instance_id").agg(
        F.expr("min(state) AS instance_state")
    )
    recent_df = _filter_finite_points(points_df).filter(
        F.col("ts").between(as_of - lookback, as_of)
        & F.col("metric").isin(*HOST_GAUGES)
    )
    gauges_df = (
        recent_df.drop("response_class")
        .distinct()
        .groupBy(F.col("resource_name").alias("instance_id"))
        .agg(
            *(
                F.expr(f"avg(metric_value) FILTER (WHERE metric = '{name}') AS {name}")
                for name in HOST_GAUGES
            )
        )
    )
    return (
        hosts_df.join(id_lookup_df, "service_name", "left")
        .withColumn(
            "instance_id", F.expr("coalesce(nullif(instance_id, ''), named_id)")
        )
        .drop("named_id")
        .transform(join_skewed_lookup, states_df, ["instance_id"], "left")
        .transform(join_skewed_lookup, gauges_df, ["instance_id"], "left")
    )
