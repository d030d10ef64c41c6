"""Upserting source rows into a target DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
) -> DataFrame:
    """Insert source rows with new keys; on a match, overwrite only the `update` columns, even with null.

    Both sides must have the same columns and one row per key. An empty `update` means insert-if-absent.
    """
    value_cols = [name for name in target_df.columns if name not in keys]
    old_df = target_df.select(*keys, F.struct(*value_cols).alias("old"))
    new_df = source_df.select(*keys, F.struct(*value_cols).alias("new"))

    def build_merge_expr(name: str) -> str:
        preferred, fallback = ("new", "old") if name in update else ("old", "new")
        return (
            f"IF({preferred} IS NULL, {fallback}.{name}, {preferred}.{name}) AS {name}"
        )

    joined_df = old_df.join(new_df, list(keys), "full")
    return joined_df.selectExpr(
        *(
            name if name in keys else build_merge_expr(name)
            for name in target_df.columns
        )
    )
