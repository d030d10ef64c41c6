"""Jobs that compute current rows, deduplicated totals and normalized event dates for the mirrored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.warehouse import cdc, mirror, totals
from tidemark.sources import tables
from tidemark.sources.workspace import Workspace


def live_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the mirrored rows without tombstones. These are the input to the freshness checks and most profiles."""
    return mirror.drop_tombstones(
        Workspace(spark, input_dir, output_dir).read(tables.MIRROR_ROWS)
    )


def cdc_current_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = cdc.SHOWN_COLUMNS,
    tie_breakers: Sequence[str] = cdc.TIE_BREAKERS,
) -> DataFrame:
    """Return `columns` from the latest row for each business key in the versioned tables, excluding deleted keys."""
    workspace = Workspace(spark, input_dir, output_dir)
    latest_rows = cdc.winning_rows(
        workspace.read(tables.MIRROR_ROWS), workspace.read(tables.CATALOG), tie_breakers
    )
    return cdc.current_rows(latest_rows, columns)


def deduped_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    measures: Sequence[str] = ("net_sales", "gross_sales"),
) -> DataFrame:
    """Compute each mirrored table's row count and exact sums of `measures` after removing CDC duplicates."""
    workspace = Workspace(spark, input_dir, output_dir)
    return totals.deduped_totals(
        workspace.read(tables.MIRROR_ROWS), workspace.read(tables.CATALOG), measures
    )


def normalize_event_dates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    keep: Sequence[str] = ("order_id",),
) -> DataFrame:
    """Normalize each row's event date to a UTC timestamp, from either a native type or any supported string format."""
    workspace = Workspace(spark, input_dir, output_dir)
    return mirror.extract_event_times(
        workspace.read(tables.MIRROR_ROWS), workspace.read(tables.CATALOG), keep
    )
