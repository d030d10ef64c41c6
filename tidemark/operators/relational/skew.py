"""Hot key detection and skew-tolerant joins for keys that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize
from tidemark.settings import HOT_KEY_ROWS

MAX_BROADCAST_KEYS = 100_000
NUM_SALT_BUCKETS = 16


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], census: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into regular-key and hot-key DataFrames. The second is None if there are no hot keys.

    Rows per key are counted eagerly. If `rows` is expensive to compute, pass as `census` a cheaper DataFrame to count
    instead, with at least as many rows for every key. `rows` is then computed only once, whether or not any key is
    hot. Keys must not be null.
    """
    keys = list(keys)
    key_counts_df = (rows if census is None else census).groupBy(*keys).count()
    hot_keys_df = key_counts_df.filter(
        f"count > {HOT_KEY_ROWS.of(rows.sparkSession)}"
    ).select(*keys)
    if hot_keys_df.isEmpty():
        return rows, None
    hot_keys_df = materialize(hot_keys_df)
    rows = rows if census is None else materialize(rows)
    if hot_keys_df.count() <= MAX_BROADCAST_KEYS:
        hot_keys_df = F.broadcast(hot_keys_df)
    return rows.join(hot_keys_df, keys, "left_anti"), rows.join(
        hot_keys_df, keys, "left_semi"
    )


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup so that adaptive query execution (AQE) can split skewed partitions.

    AQE splits a skewed join only if both sides come directly from a shuffle. A lookup that was just aggregated by the
    join keys would reuse its partitioning, leaving all rows of a hot key in one task. Passing its keys through a
    generator hides that partitioning from the planner. A small lookup is still broadcast.
    """
    non_key_cols = [name for name in lookup.columns if name not in keys]
    return rows.join(
        lookup.select(F.stack(F.lit(1), *keys).alias(*keys), *non_key_cols),
        list(keys),
        how,
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to a much smaller lookup, salting the join key with a hash of `salt_cols` to spread it across tasks.

    This also works in streaming queries, which have no AQE. In batch jobs, AQE can split the salted partitions further.
    """
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*salt_cols), NUM_SALT_BUCKETS))
    replicated_lookup_df = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))")
    )
    return salted_df.join(replicated_lookup_df, [*keys, "_salt"], how).drop("_salt")
