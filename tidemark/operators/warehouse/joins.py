"""Measuring the fan-out and row loss of joins declared in the catalog, without executing them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import TABLE_KEY, qualified_name
from tidemark.operators.warehouse.cdc import dedup_settings, deduplicated
from tidemark.operators.warehouse.mirror import TableRows, prune_to_tables
from tidemark.operators.warehouse.relationships import LINK
from tidemark.session import materialize

_CHILD_KEY = [*TABLE_KEY, "on_column"]
_PARENT_KEY = ["to_table", "on_column"]


def get_declared_joins(catalog_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the distinct relationships of non-retired catalog entries, with `new_rule` set if no rule exists yet."""
    relationships_df = catalog_df.filter("NOT retired").selectExpr(
        *TABLE_KEY, "inline(array_distinct(relationships))"
    )
    integrity_rules_df = (
        rules_df.filter("metric = 'referential_integrity'")
        .select(*TABLE_KEY, "table_b", "dimension")
        .toDF(*LINK)
    )
    existing_rules_df = integrity_rules_df.distinct().withColumn(
        "new_rule", F.lit(False)
    )
    return (
        relationships_df.filter("to_table != '' AND on_column != ''")
        .join(existing_rules_df, LINK, "left")
        .fillna({"new_rule": True})
    )


def _count_join_key_values(
    df: DataFrame, join_keys_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Count the deduplicated rows per non-null `value` of each table and column in `join_keys_df`."""
    table_columns_df = join_keys_df.groupBy(*TABLE_KEY).agg(
        F.collect_set("on_column").alias("columns")
    )
    settings_df = materialize(
        table_columns_df.join(dedup_settings(catalog_df), TABLE_KEY, "left")
    )
    table_rows = TableRows(
        prune_to_tables(df, settings_df), settings_df, ["dedup_key", "columns"]
    )
    exploded_df = table_rows.frame.withColumn("on_column", F.explode("columns"))
    typed_key_cols = [
        F.when(F.col("on_column") == name, table_rows.column(name))
        for name in table_rows.used["columns"]
    ]
    deduped_df = deduplicated(
        table_rows, exploded_df, typed_key_cols, within=["on_column"]
    )
    values_df = deduped_df.select(
        *_CHILD_KEY, table_rows.text("columns", F.col("on_column")).alias("value")
    )
    return values_df.filter("value IS NOT NULL").groupBy(*values_df.columns).count()


def validate_joins(
    relationships_df: DataFrame,
    df: DataFrame,
    listing_df: DataFrame,
    catalog_df: DataFrame,
) -> DataFrame:
    """Add join cardinality metrics and a `verdict` to each relationship.

    `child_rows` counts the rows with a non-null join key, `matched_rows` those that match a parent, and `joined_rows`
    the rows the join would produce. The `verdict` is 'broken' if `listing_df` lacks the join column on either side, and
    otherwise 'empty', 'multiplies', 'loses' or 'safe'.

    Each side is aggregated to a count per key value, once for all of its relationships. Output sizes are products of
    these counts, so a key with a million rows on both sides is still a single row here.
    """
    columns_df = listing_df.selectExpr(
        *TABLE_KEY, "explode(column_list.column_name) AS on_column"
    )
    columns_df = columns_df.withColumn("to_table", qualified_name())
    valid_df = materialize(
        relationships_df.select(*LINK)
        .join(columns_df, _CHILD_KEY, "left_semi")
        .join(columns_df, _PARENT_KEY, "left_semi")
    )
    join_keys_df = valid_df.select(*_CHILD_KEY).union(
        columns_df.join(valid_df, _PARENT_KEY, "left_semi").select(*_CHILD_KEY)
    )
    key_counts_df = materialize(_count_join_key_values(df, join_keys_df, catalog_df))

    parent_counts_df = key_counts_df.select(
        qualified_name().alias("to_table"),
        "on_column",
        "value",
        F.col("count").alias("partners"),
    )
    joined_df = key_counts_df.join(valid_df, _CHILD_KEY).join(
        parent_counts_df, [*_PARENT_KEY, "value"], "left"
    )
    metric_exprs = {
        "child_rows": "count",
        "matched_rows": "IF(partners > 0, count, 0)",
        "joined_rows": "count * partners",
    }
    metrics_df = (
        joined_df.unionByName(valid_df, allowMissingColumns=True)
        .groupBy(*LINK)
        .agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in metric_exprs.items()
            )
        )
    )
    return relationships_df.join(metrics_df, LINK, "left").selectExpr(
        "*",
        """CASE WHEN child_rows IS NULL THEN 'broken' WHEN child_rows = 0 THEN 'empty'
                WHEN joined_rows > matched_rows THEN 'multiplies' WHEN matched_rows < child_rows THEN 'loses'
                ELSE 'safe' END AS verdict""",
    )
