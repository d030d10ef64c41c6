"""Exact, linearly interpolated percentiles per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.relational.skew import join_skewed_lookup, split_hot_keys
from tidemark.operators.relational.timeline import Timeline
from tidemark.session import materialize


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    also: Sequence[Column] = (),
    census: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key with the named percentiles of its non-null values, plus the extra aggregates in `also`.

    Spark's `percentile` buffers all of a key's values in one task's memory, so it is used only for small keys. A hot
    key's values are ranked across tasks instead. `census` is used for hot key detection; see `split_hot_keys`.
    """
    keys = list(keys)
    regular_df, hot_df = split_hot_keys(df, keys, census)
    aggregated_df = regular_df.groupBy(*keys).agg(
        F.percentile(value_col, list(quantiles.values())).alias("_found"), *also
    )
    result_df = aggregated_df.withColumns(
        {name: F.col("_found")[index] for index, name in enumerate(quantiles)}
    ).drop("_found")
    if hot_df is None:
        return result_df

    hot_df = materialize(hot_df)
    totals_df = hot_df.groupBy(*keys).agg(F.count(value_col).alias("_size"), *also)
    value_counts_df = (
        hot_df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    ranked_df = (
        Timeline.of(value_counts_df, keys, [value_col])
        .running(sums={"_upto": "count"})
        .rows
    )

    def interpolate_percentile(quantile: float) -> Column:
        position = (F.col("_size") - 1) * quantile
        lower = F.min(F.when(F.col("_upto") > F.floor(position), F.col(value_col)))
        upper = F.min(F.when(F.col("_upto") > F.ceil(position), F.col(value_col)))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    with_size_df = join_skewed_lookup(ranked_df, totals_df.select(*keys, "_size"), keys)
    hot_percentiles_df = with_size_df.groupBy(*keys).agg(
        *(
            interpolate_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )
    return result_df.unionByName(
        totals_df.drop("_size").join(hot_percentiles_df, keys, "left")
    )
