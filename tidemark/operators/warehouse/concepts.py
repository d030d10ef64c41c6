"""Querying a business concept from its authoritative table. Concepts with an ambiguous source stay unresolved."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import values
from tidemark.functions.clock import utc_day
from tidemark.functions.names import TABLE_KEY, qualified_name, quote_identifier
from tidemark.operators.relational.skew import join_skewed_lookup
from tidemark.operators.relational.sums import exact_sums
from tidemark.operators.warehouse.cdc import dedup_settings, deduplicated
from tidemark.operators.warehouse.mirror import TableRows, prune_to_tables
from tidemark.session import materialize

CONCEPT_GROUP_KEY = ["concept", "scope", "source_type"]

_RESERVED_COLUMNS = [*CONCEPT_GROUP_KEY, "event_time"]


def _get_group_members(catalog_df: DataFrame) -> DataFrame:
    return (
        catalog_df.filter("NOT retired")
        .fillna({"scope": ""})
        .dropna(subset=CONCEPT_GROUP_KEY)
    )


def resolve_concept_groups(catalog_df: DataFrame) -> DataFrame:
    """Return each concept group with its `outcome` and its authoritative table, if it has exactly one.

    `catalog_df` must already have its authoritative tables selected. `outcome` is 'ready' or the reason the group is
    unresolved.
    """
    authority_struct = f"struct({', '.join(TABLE_KEY)}, event_date_column, conflict_type, review_status)"
    groups_df = (
        _get_group_members(catalog_df)
        .groupBy(*CONCEPT_GROUP_KEY)
        .agg(
            F.expr("count_if(authoritative) AS authorities"),
            F.expr(
                f"IF(count_if(authoritative) = 1, max({authority_struct}) FILTER (WHERE authoritative), NULL) AS authority"
            ),
        )
    )
    return (
        groups_df.select("*", "authority.*")
        .withColumn("source_table", qualified_name())
        .selectExpr(
            *CONCEPT_GROUP_KEY,
            """CASE WHEN authorities = 0 THEN 'authority_gap' WHEN authorities > 1 THEN 'authority_collision'
                WHEN conflict_type != 'none' THEN conflict_type
                WHEN review_status = 'needs_review' THEN review_status ELSE 'ready' END AS outcome""",
            "source_table",
            *TABLE_KEY,
            "event_date_column",
        )
    )


def list_unresolved_group_options(
    groups_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return one row per unresolved group and candidate table (`option`), with supporting evidence for manual review."""
    unresolved_df = groups_df.filter("outcome != 'ready'").select(
        *CONCEPT_GROUP_KEY, "outcome"
    )
    evidence_cols = (
        "authoritative",
        "authority_confidence",
        "conflict_type",
        "review_status",
        "updated_by",
    )
    options_df = join_skewed_lookup(
        _get_group_members(catalog_df), unresolved_df, CONCEPT_GROUP_KEY
    )
    return options_df.select(
        *unresolved_df.columns, qualified_name().alias("option"), *evidence_cols
    )


def _rename_if_reserved(col_name: str) -> str:
    return (
        f"{col_name}_in_source" if col_name.lower() in _RESERVED_COLUMNS else col_name
    )


def current_rows(
    groups_df: DataFrame, df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return the deduplicated rows of each ready group's table, with all columns, the group key and `event_time`.

    A business column whose name collides with the group key or `event_time` gets the suffix `_in_source`.
    """
    ready_df = groups_df.filter("outcome = 'ready'").select(
        *TABLE_KEY, *CONCEPT_GROUP_KEY, "event_date_column"
    )
    settings_df = materialize(
        ready_df.join(dedup_settings(catalog_df), TABLE_KEY, "left")
    )
    table_rows = TableRows(
        prune_to_tables(df, settings_df),
        settings_df,
        ["dedup_key", "event_date_column"],
    )
    deduped_df = deduplicated(
        table_rows, table_rows.with_event_time(table_rows.frame), [F.col("event_time")]
    )
    return deduped_df.select(
        *_RESERVED_COLUMNS,
        *TABLE_KEY,
        *(
            table_rows.column(name).alias(_rename_if_reserved(name))
            for name in table_rows.types
        ),
    )


def aggregate_daily_totals(
    groups_df: DataFrame, current_df: DataFrame, measure: str
) -> DataFrame:
    """Return the row count and exact sum of `measure` per group and UTC day.

    An unresolved group gets a single row with null totals.
    """
    measure_col = _rename_if_reserved(measure)
    measure_value = F.lit(None)
    if measure_col in current_df.columns:
        measure_value = values.keep_if_numeric(
            F.col(quote_identifier(measure_col)),
            current_df.schema[measure_col].dataType,
        )
    measure_df = current_df.select(
        *CONCEPT_GROUP_KEY,
        utc_day("event_time").alias("event_day"),
        measure_value.alias("number"),
    )
    return groups_df.join(
        exact_sums(measure_df, [*CONCEPT_GROUP_KEY, "event_day"], F.col("number")),
        CONCEPT_GROUP_KEY,
        "left",
    ).select(
        *CONCEPT_GROUP_KEY,
        "event_day",
        "outcome",
        "source_table",
        F.expr("IF(outcome = 'ready', coalesce(count, 0), NULL)").alias("row_count"),
        F.expr("IF(outcome = 'ready', coalesce(total, 0), NULL)").alias(
            f"{measure}_sum"
        ),
    )
