"""Jobs that profile all warehouse tables and derive segments, segment values and monitoring targets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.clock import DEFAULT_AS_OF
from tidemark.functions.names import SEGMENT_KEY, TABLE_KEY
from tidemark.operators.warehouse import inventory, profiles, segments
from tidemark.session import materialize
from tidemark.sources import tables
from tidemark.sources.workspace import Workspace


def _read_inventory(workspace: Workspace) -> DataFrame:
    return inventory.build_table_inventory(workspace.read(tables.WAREHOUSE_TABLES))


def _read_rows_and_tables(
    workspace: Workspace, how: str = "left"
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of all mirrored tables, and the table inventory joined to the catalog."""
    table_metadata = _read_inventory(workspace).join(
        workspace.read(tables.CATALOG), TABLE_KEY, how
    )
    return workspace.read(tables.MIRROR_ROWS), table_metadata


def safe_value_samples(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Sample the values of enum-like columns without exposing free text, identifiers or sensitive databases."""
    return profiles.sample_column_values(
        *_read_rows_and_tables(Workspace(spark, input_dir, output_dir)), as_of
    )


def measure_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the sum, range, mean and negative values of every column that is numeric or named like a measure."""
    workspace = Workspace(spark, input_dir, output_dir)
    return profiles.profile_measures(
        workspace.read(tables.MIRROR_ROWS), _read_inventory(workspace)
    )


def date_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Profile the range, future values and recently active days of every date-like column."""
    workspace = Workspace(spark, input_dir, output_dir)
    return profiles.profile_dates(
        workspace.read(tables.MIRROR_ROWS), _read_inventory(workspace), as_of
    )


def pick_event_date(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate each table's proposed business date column against its data, falling back to a better one if needed."""
    workspace = Workspace(spark, input_dir, output_dir)
    rows, table_metadata = _read_rows_and_tables(workspace)
    proposals = table_metadata.withColumnRenamed(
        "event_date_column", "proposal"
    ).fillna(False, ["is_static"])
    selected_columns = profiles.select_event_date_column(
        proposals, profiles.profile_dates(rows, _read_inventory(workspace), as_of)
    )
    return selected_columns.select(*TABLE_KEY, "proposal", "picked_column")


def segment_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each table's low-cardinality string columns and their most frequent values."""
    return profiles.profile_segments(
        *_read_rows_and_tables(Workspace(spark, input_dir, output_dir)), as_of
    )


def approx_column_cardinality(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Estimate the cardinality of every string column in a single pass, to distinguish segments from identifiers."""
    return profiles.estimate_cardinalities(
        *_read_rows_and_tables(Workspace(spark, input_dir, output_dir)), as_of
    )


def approx_top_values(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Estimate the most frequent values of every segment-like column without shuffling values from other columns."""
    return profiles.estimate_top_values(
        *_read_rows_and_tables(Workspace(spark, input_dir, output_dir)), as_of
    )


def rank_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rank each catalog table's variables by business priority, including clear segment columns the catalog omits."""
    return segments.rank_segments(
        *_read_rows_and_tables(Workspace(spark, input_dir, output_dir), "inner"), as_of
    )


def select_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Select up to three business segment columns to track for each table in the catalog."""
    return segments.select_segments(
        *_read_rows_and_tables(Workspace(spark, input_dir, output_dir), "inner"), as_of
    )


def value_cadence(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Estimate the reporting cadence of each tracked segment value from its last 180 days."""
    workspace = Workspace(spark, input_dir, output_dir)
    active_segments = segments.filter_active_segments(workspace.read(tables.TARGETS))
    return segments.estimate_value_cadence(
        workspace.read(tables.MIRROR_ROWS), active_segments, as_of
    )


def segment_value_lifecycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Update each tracked segment's expected values: add new ones, retire missing ones, reactivate returning ones."""

    def refresh_values() -> DataFrame:
        active_segments = segments.filter_active_segments(
            workspace.read(tables.TARGETS)
        )
        stored_values = workspace.read(tables.SEGMENT_VALUES)
        rows = workspace.read(tables.MIRROR_ROWS)
        updated_values = materialize(
            segments.update_value_lifecycle(stored_values, rows, active_segments, as_of)
        )
        workspace.replace(tables.SEGMENT_VALUES, updated_values.drop("change_type"))
        return updated_values

    with Workspace(spark, input_dir, output_dir) as workspace:
        values_change = workspace.redoable(refresh_values)
    return values_change.result


def sync_targets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Sync the stored monitoring targets with the catalog and the currently selected segments."""

    def update_targets() -> DataFrame:
        rows, table_metadata = _read_rows_and_tables(workspace, "right")
        selected_segments = segments.select_segments(
            rows, table_metadata.filter("NOT is_view"), as_of
        )
        targets = materialize(
            segments.sync_targets(
                workspace.read(tables.TARGETS), table_metadata, selected_segments
            )
        )
        workspace.replace(tables.TARGETS, targets.drop("previous_status"))
        return targets

    with Workspace(spark, input_dir, output_dir) as workspace:
        targets_change = workspace.redoable(update_targets)
    return targets_change.result.select(
        *SEGMENT_KEY, "previous_status", "status", "event_date_column", "is_static"
    )
