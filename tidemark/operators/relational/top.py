"""Top-N selection per key or across a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top `limit` rows per key, with a 1-based rank in `rank_col`.

    Spark applies the limit in every map task before the shuffle, so a hot key sends at most `limit` rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"{rank_col} <= {limit}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls rank lowest."""
    return top_n_per_key(
        df, keys, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def top_n_overall(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows, with a 1-based rank in `rank_no`. Only those rows are ranked in a single task."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))
    )
