"""Exact, linearly interpolated percentiles over a rolling time window."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.clock import to_micros
from tidemark.operators.relational.order_statistics import make_window_percentile_fn
from tidemark.operators.relational.skew import join_skewed_lookup, split_hot_keys
from tidemark.operators.relational.timeline import Timeline, with_rank
from tidemark.session import materialize
from tidemark.settings import HOT_KEY_ROWS

_POINTS_PER_CALL = 20_000


def compute_rolling_percentiles(
    points_df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    quantile: float,
    windows: Mapping[str, tuple[timedelta, timedelta]],
) -> DataFrame:
    """For every point, compute a percentile of its key's non-null values in each named window (null if empty).

    Each window is an inclusive (max age, min age) pair relative to the point. Timestamps must be unique per key.
    Spark's range frames would re-sort every window; here each task indexes its values once and evaluates all of its
    windows against that index.
    """
    series_df = points_df.select(
        key,
        F.unix_micros(time_col).alias("at"),
        F.col(value_col).cast("double").alias("value"),
    )
    bounds_sql = ", ".join(
        f"{index}, at - {to_micros(max_age)}, at - {to_micros(min_age)}"
        for index, (max_age, min_age) in enumerate(windows.values())
    )

    def split_windows_and_values(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        windows_df = df.selectExpr(
            key, "at", f"stack({len(windows)}, {bounds_sql}) AS (window, start, end)"
        )
        return windows_df, df.filter("value IS NOT NULL")

    def evaluate_windows(
        windows_df: DataFrame, values_df: DataFrame, task_keys: Sequence[str]
    ) -> DataFrame:
        # Union window and value rows, since Spark cannot always cogroup two DataFrames that share a source.
        grouped = windows_df.unionByName(values_df, allowMissingColumns=True).groupBy(
            *task_keys
        )
        schema = windows_df.selectExpr(
            key, "at", "window", "double(NULL) AS found"
        ).schema
        return grouped.applyInArrow(make_window_percentile_fn(key, quantile), schema)

    regular_df, hot_df = split_hot_keys(series_df, [key])
    # Hash small keys into shared buckets to amortize the Python UDF call overhead, which would otherwise dominate.
    bucket_sql = (
        f"pmod(xxhash64({key}), {series_df.count() // _POINTS_PER_CALL + 1}) AS bundle"
    )
    windows_df, values_df = (
        df.selectExpr("*", bucket_sql) for df in split_windows_and_values(regular_df)
    )
    percentiles_df = evaluate_windows(
        windows_df.selectExpr("*", "0L AS below", "0L AS above"), values_df, ["bundle"]
    )
    if hot_df is not None:
        percentiles_df = percentiles_df.unionByName(
            evaluate_windows(
                *_partition_hot_key_windows(
                    *split_windows_and_values(materialize(hot_df)), key, quantile
                )
            )
        )
    pivot_aggs = [
        F.expr(f"max(IF(window = {index}, found, NULL)) AS {name}")
        for index, name in enumerate(windows)
    ]
    return percentiles_df.groupBy(key, F.timestamp_micros("at").alias(time_col)).agg(
        *pivot_aggs
    )


def _partition_hot_key_windows(
    windows_df: DataFrame, values_df: DataFrame, key: str, quantile: float
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Partition the windows of hot keys into tasks that each need only a bounded number of values.

    A key's values are split into equal-sized chunks by time and equal-sized bands by value. All windows in a task have
    the same first and last chunk, so they share the chunks in between, called the core. Adding at most two chunks to
    the core shifts its percentile by at most a few bands. Each task therefore receives its two boundary chunks, those
    few bands of the core, and only counts of the core values `below` and `above` them.
    """
    chunk_size = max(HOT_KEY_ROWS.of(windows_df.sparkSession) // 4, 4)
    span_keys = [key, "first_chunk", "last_chunk"]
    task_keys = [*span_keys, "batch"]

    boundaries_df = windows_df.selectExpr(
        "*", "stack(2, start, 0, end, 2) AS (mark_at, mark)"
    )
    markers_df = boundaries_df.unionByName(
        values_df.selectExpr("*", "at AS mark_at", "1 AS mark"),
        allowMissingColumns=True,
    )
    running_sums = {
        "values_seen": F.expr("int(mark = 1)"),
        "starts_seen": F.expr("int(mark = 0)"),
    }
    markers_df = materialize(
        Timeline.of(markers_df, [key], ["mark_at", "mark", "window"])
        .running(sums=running_sums)
        .rows
    )
    assigned_windows_df = materialize(
        markers_df.filter("mark != 1")
        .groupBy(*windows_df.columns)
        .agg(
            F.expr(f"min(values_seen) DIV {chunk_size} AS first_chunk"),
            F.expr(f"max(values_seen) DIV {chunk_size} AS last_chunk"),
            F.expr(f"min(starts_seen) DIV {chunk_size} AS batch"),
        )
    )
    chunked_df = markers_df.filter("mark = 1").selectExpr(
        key, "at", "value", f"(values_seen - 1) DIV {chunk_size} AS chunk"
    )
    ranked_df = with_rank(chunked_df, [key], ["value", "at"], "place")
    binned_df = materialize(
        ranked_df.selectExpr(
            key, "at", "value", "chunk", f"(place - 1) DIV {chunk_size} AS band"
        )
    )

    tasks_df = assigned_windows_df.select(*task_keys).distinct()
    bands_df = _classify_core_bands(
        tasks_df.select(*span_keys).distinct(), binned_df, key, quantile, chunk_size
    )
    pruned_counts_df = bands_df.groupBy(*span_keys).agg(
        F.expr("sum(IF(side < 0, held, 0)) AS below"),
        F.expr("sum(IF(side > 0, held, 0)) AS above"),
    )
    boundary_chunks_df = tasks_df.selectExpr(
        "*", "explode(array_distinct(array(first_chunk, last_chunk))) AS chunk"
    )
    core_bins_df = tasks_df.join(bands_df.filter("side = 0"), span_keys).selectExpr(
        *task_keys,
        "band",
        "explode(sequence(first_chunk + 1, last_chunk - 1)) AS chunk",
    )
    task_values_df = binned_df.join(boundary_chunks_df, [key, "chunk"]).unionByName(
        binned_df.join(core_bins_df, [key, "chunk", "band"])
    )
    task_windows_df = join_skewed_lookup(
        assigned_windows_df, pruned_counts_df, span_keys, "left"
    ).fillna(0, ["below", "above"])
    return task_windows_df, task_values_df.drop("chunk", "band"), task_keys


def _classify_core_bands(
    spans_df: DataFrame,
    binned_df: DataFrame,
    key: str,
    quantile: float,
    chunk_size: int,
) -> DataFrame:
    """Count core values per span and band (`held`), and set `side` to below (-1), near (0) or above (1) the percentile."""
    bin_counts_df = binned_df.groupBy(key, "band", "chunk").count()
    max_band_df = binned_df.groupBy(key).agg(F.expr("max(band) AS top_band"))
    boundaries_df = (
        spans_df.filter("last_chunk > first_chunk + 1")
        .join(max_band_df, key)
        .selectExpr(*spans_df.columns, "explode(sequence(0, top_band)) AS band")
        .selectExpr(
            "*", "stack(2, first_chunk, -1, last_chunk - 1, 1) AS (chunk, sign)"
        )
    )
    prefix_sum = F.sum("count").over(Window.partitionBy(key, "band").orderBy("chunk"))
    prefix_sums_df = (
        boundaries_df.unionByName(bin_counts_df, allowMissingColumns=True)
        .withColumn("upto", prefix_sum)
        .filter("sign IS NOT NULL")
    )
    band_counts_df = prefix_sums_df.groupBy(*spans_df.columns, "band").agg(
        F.expr("sum(sign * coalesce(upto, 0)) AS held")
    )

    span_window = Window.partitionBy(*spans_df.columns)
    cumulative_count = F.sum("held").over(span_window.orderBy("band"))
    target_rank = F.sum("held").over(span_window) * quantile
    rank_margin = 2 * chunk_size + 2
    side = (
        F.when(cumulative_count < target_rank - rank_margin, -1)
        .when(cumulative_count - F.col("held") > target_rank + rank_margin, 1)
        .otherwise(0)
    )
    return materialize(band_counts_df.filter("held > 0").withColumn("side", side))
