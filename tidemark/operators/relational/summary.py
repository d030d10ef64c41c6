"""Combine aggregates from several tables into a single summary row."""

from functools import reduce

from pyspark.sql import DataFrame


def combine_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row. Unlike a chain of joins, a union evaluates them all in parallel."""
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return unioned_df.selectExpr(
        *(f"max({name}) AS {name}" for name in unioned_df.columns)
    )
