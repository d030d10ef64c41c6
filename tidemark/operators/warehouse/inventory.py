"""Table inventory, change detection and discovery of mirrored tables, based on the warehouse's table listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import SYNC_COLUMN, TABLE_KEY

# Bump this to make discovery reclassify every table that has not been manually pinned.
CLASSIFIER_VERSION = "3"
# One day, plus a two-hour grace period for slow loads.
DEFAULT_CADENCE_MINUTES = 1560

_SYSTEM_DATABASES = ("system", "INFORMATION_SCHEMA", "information_schema", "default")
_DERIVED_ENGINES = ("MaterializedView", "LiveView", "WindowView")
_IS_STAGING_OR_BACKUP = "(startswith(table_name, '_peerdb_raw_mirror') OR contains(table_name, '_backup_2'))"


def build_table_inventory(listing_df: DataFrame) -> DataFrame:
    """Return base tables and regular views with an `is_view` flag, excluding system, staging and backup objects."""
    is_user_table = (
        f"database_name NOT IN {_SYSTEM_DATABASES} AND engine NOT IN {_DERIVED_ENGINES}"
    )
    return listing_df.filter(
        f"{is_user_table} AND NOT {_IS_STAGING_OR_BACKUP}"
    ).selectExpr("*", "engine = 'View' AS is_view")


def schema_hash() -> Column:
    """Return an order-independent hash of the column names and types in `column_list`."""
    return F.expr(
        "sha2(concat_ws(';', transform(sort_array(column_list), c -> concat(c.column_name, ':', c.column_type))), 256)"
    )


def detect_catalog_changes(
    inventory_df: DataFrame,
    catalog_df: DataFrame,
    classifier_version: str = CLASSIFIER_VERSION,
    full_scan: bool = True,
) -> DataFrame:
    """Label each table as new, changed, unchanged, skipped or dropped, so that only changes are reclassified.

    A table missing from the inventory counts as dropped only on a `full_scan`. A manually pinned table keeps its
    catalog entry when dropped, but its targets are still retired.
    """
    current_df = inventory_df.select(
        *TABLE_KEY,
        F.size("column_list").alias("columns"),
        schema_hash().alias("current_hash"),
    )
    stored_df = catalog_df.select(
        *TABLE_KEY,
        "structure_hash",
        "updated_by",
        (F.col("classifier_version") == classifier_version).alias("same_version"),
    )
    changes_df = current_df.join(
        stored_df, TABLE_KEY, "full" if full_scan else "left"
    ).selectExpr(
        "*",
        """CASE WHEN current_hash IS NULL THEN 'dropped'
                WHEN columns = 0 THEN 'skipped'
                WHEN updated_by IS NULL THEN 'new'
                WHEN structure_hash = current_hash AND (same_version OR updated_by = 'human') THEN 'unchanged'
                ELSE 'changed' END AS change_type""",
    )
    return changes_df.selectExpr(
        *TABLE_KEY,
        "change_type",
        "change_type = 'dropped' AND updated_by != 'human' AS retire_entry",
        "change_type = 'dropped' AS retire_targets",
    )


def extend_watch_list(
    watch_list_df: DataFrame,
    listing_df: DataFrame,
    cadence_minutes: int = DEFAULT_CADENCE_MINUTES,
) -> DataFrame:
    """Add every non-empty mirrored table to the watch list, marked `is_new`. Existing entries keep their settings."""
    mirrored_df = listing_df.filter(
        f"total_rows > 0 AND array_contains(column_list.column_name, '{SYNC_COLUMN}') AND NOT {_IS_STAGING_OR_BACKUP}"
    )
    new_entries_df = mirrored_df.join(watch_list_df, TABLE_KEY, "left_anti").selectExpr(
        *TABLE_KEY,
        f"{cadence_minutes} AS cadence_minutes",
        "true AS active",
        "true AS auto_discovered",
        "true AS is_new",
    )
    return watch_list_df.selectExpr("*", "false AS is_new").unionByName(new_entries_df)
