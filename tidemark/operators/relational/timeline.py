"""Running totals, ranks, rolling sums and sessionization over the ordered rows of each key.

A window partitioned by key sorts all of a key's rows in one task. `Timeline` does that only for keys whose row count
is known to be small. Rows of hot keys are range-partitioned into blocks; the window runs per block, and its result is
combined with the aggregate of the preceding blocks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.clock import to_micros
from tidemark.operators.relational.skew import split_hot_keys
from tidemark.session import materialize


def _add(*terms: Column) -> Column:
    return reduce(
        lambda acc, term: acc + term, (F.coalesce(term, F.lit(0)) for term in terms)
    )


def _greatest(*values: Column) -> Column:
    return F.greatest(*values) if len(values) > 1 else values[0]


@dataclass(frozen=True)
class Timeline:
    """Rows with a total order within each key, partitioned for skew-safe running aggregates."""

    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    whole: DataFrame | None
    blocks: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        count_source_df: DataFrame | None = None,
    ) -> Self:
        """Build a timeline, passing `count_source_df` to `split_hot_keys`. Without keys, the table is one hot key."""
        cold_df, hot_df = (
            split_hot_keys(df, keys, count_source_df) if keys else (None, df)
        )
        if hot_df is not None:
            # Range bounds are sampled, so materialize the blocks to give every downstream read the same partitioning.
            hot_df = materialize(
                hot_df.repartitionByRange(*keys, *order_by).withColumn(
                    "_block", F.spark_partition_id()
                )
            )
        return cls(tuple(keys), tuple(order_by), cold_df, hot_df)

    def running(
        self,
        sums: Mapping[str, Column | str] | None = None,
        maxima: Mapping[str, Column | str] | None = None,
        own_row: bool = True,
    ) -> Self:
        """Add named running sums and maxima, including the current row if `own_row` is set. An empty sum is 0."""
        measures = [(name, value, F.sum, _add) for name, value in (sums or {}).items()]
        measures += [
            (name, value, F.max, _greatest) for name, value in (maxima or {}).items()
        ]

        def running_window(*partition_cols: str):
            ordered_window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            return ordered_window.rowsBetween(
                Window.unboundedPreceding, 0 if own_row else -1
            )

        cold_df, blocks_df = self.whole, self.blocks
        if cold_df is not None:
            window = running_window(*self.keys)
            cold_df = cold_df.withColumns(
                {
                    name: merge_fn(agg_fn(value).over(window))
                    for name, value, agg_fn, merge_fn in measures
                }
            )
        if blocks_df is not None:
            block_key = [*self.keys, "_block"]
            preceding_blocks = (
                Window.partitionBy(*self.keys)
                .orderBy("_block")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            block_totals_df = blocks_df.groupBy(*block_key).agg(
                *(agg_fn(value).alias(name) for name, value, agg_fn, _ in measures)
            )
            prefix_aggs = F.struct(
                *(
                    agg_fn(name).over(preceding_blocks).alias(name)
                    for name, _, agg_fn, _ in measures
                )
            )
            window = running_window(*block_key)
            running_cols = {
                name: merge_fn(agg_fn(value).over(window), F.col("_carry")[name])
                for name, value, agg_fn, merge_fn in measures
            }
            with_prefix_df = blocks_df.join(
                block_totals_df.select(*block_key, prefix_aggs.alias("_carry")),
                block_key,
            )
            blocks_df = with_prefix_df.withColumns(running_cols).drop("_carry")
        return replace(self, whole=cold_df, blocks=blocks_df)

    @property
    def rows(self) -> DataFrame:
        """All rows, including the running aggregate columns added so far."""
        dfs = [df.drop("_block") for df in (self.whole, self.blocks) if df is not None]
        return reduce(DataFrame.unionByName, dfs)


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    count_source_df: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number in the given total order, per key or, without keys, across the whole table."""
    return (
        Timeline.of(df, keys, order_by, count_source_df)
        .running(sums={output_col: F.lit(1)})
        .rows
    )


def sessionize(
    intervals_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    end_col: str,
    gap: timedelta,
    output_col: str,
    count_source_df: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based session number per key.

    An interval that starts more than `gap` after all earlier intervals have ended begins a new session. The first
    `order_by` column is the interval's start. Unlike `session_window`, this distributes a hot key across many tasks.
    """
    timeline = Timeline.of(intervals_df, keys, order_by, count_source_df).running(
        maxima={"_quiet_from": end_col}, own_row=False
    )
    is_same_session = F.unix_micros(order_by[0]) - F.unix_micros(
        "_quiet_from"
    ) <= to_micros(gap)
    return timeline.running(
        sums={output_col: F.when(is_same_session, 0).otherwise(1)}
    ).rows.drop("_quiet_from")


def compute_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    windows: Mapping[str, timedelta],
) -> DataFrame:
    """Compute `<window>_sum` and `<window>_count` of the non-null values in each trailing window, for every row.

    Both window bounds are inclusive, and each key must have at most one row per timestamp. A sliding range frame would
    re-aggregate the whole frame for each row; subtracting two running totals makes the cost independent of its length.
    """
    time_micros = F.unix_micros(time_col)
    boundaries = [
        F.struct(
            time_micros.alias("_at"),
            F.lit(len(windows)).alias("_mark"),
            F.col(value_col).alias("_value"),
        )
    ]
    boundaries += [
        F.struct(
            (time_micros - to_micros(duration)).alias("_at"),
            F.lit(index).alias("_mark"),
            F.lit(None).alias("_value"),
        )
        for index, duration in enumerate(windows.values())
    ]
    timeline = Timeline.of(
        df.select(*keys, time_col, F.inline(F.array(*boundaries))),
        keys,
        ["_at", "_mark"],
    )
    totals_df = timeline.running(
        sums={"sum": "_value", "count": F.expr("int(_value IS NOT NULL)")}
    ).rows
    differences = [
        F.expr(
            f"max(IF(_mark = {len(windows)}, {metric}, NULL)) - max(IF(_mark = {index}, {metric}, NULL)) {name}_{metric}"
        )
        for index, name in enumerate(windows)
        for metric in ("sum", "count")
    ]
    return totals_df.groupBy(*keys, time_col).agg(*differences)
