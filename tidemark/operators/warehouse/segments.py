"""Select the segments to monitor in each table, such as platform or brand, and track their values and cadence."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.clock import to_utc_date, utc_day
from tidemark.functions.names import (
    SEGMENT_KEY,
    TABLE_KEY,
    is_category,
    is_entity,
    is_identifier,
    is_technical,
)
from tidemark.functions.text import contains_any, first_match_index
from tidemark.operators.relational.top import top_n_per_key
from tidemark.operators.warehouse import profiles
from tidemark.operators.warehouse.mirror import TableRows

# Column name keywords. High-priority ones mark segments, most important first; low-priority ones mark status flags.
HIGH_PRIORITY_KEYWORDS = (
    "platform",
    "brand",
    "channel",
    "marketplace",
    "region",
    "store",
    "division",
    "currency",
)
LOW_PRIORITY_KEYWORDS = ("type", "status", "flag", "is_", "mmm")
_DEFAULT_SCORE = 50
_LOW_PRIORITY_SCORE = 90

MAX_SEGMENTS_PER_TABLE = 3
CADENCE_LOOKBACK = timedelta(days=180)
MIN_GAPS = 3
MIN_CADENCE_WEEKS = 0.14
MAX_CADENCE_WEEKS = 8

SEGMENT_VALUE_KEY = [*SEGMENT_KEY, "segment_value"]
TARGET_SETTINGS = (
    "event_date_column",
    "is_static",
    "monitor_frequency_weeks",
    "expected_cadence_weeks",
)


def _is_trackable(name: Column, role: Column) -> Column:
    is_excluded = (
        is_technical(name) | is_category(name) | is_identifier(name) | is_entity(name)
    )
    return (F.lower(role) == "segment") & ~is_excluded


def _with_candidates(tables: DataFrame) -> DataFrame:
    """Add `proposed` (deduplicated variables found in the schema) and `missed` (high-priority columns not proposed)."""
    proposed = F.expr(
        """coalesce(filter(variables, (v, i) -> array_contains(column_list.column_name, v.column_name)
                                                AND array_position(variables.column_name, v.column_name) = i + 1),
                    array())"""
    )
    is_profilable = ~profiles.is_sensitive(tables.sparkSession)
    priority_columns = F.filter(
        profiles.segment_candidates(),
        lambda name: is_profilable & contains_any(name, HIGH_PRIORITY_KEYWORDS),
    )
    return tables.withColumn("proposed", proposed).withColumn(
        "missed", F.array_except(priority_columns, "proposed.column_name")
    )


def _rank_candidates(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Rank each table's variables. `distinct_count` is set only for columns with 3 to 65 distinct values in `counts`."""
    min_cardinality_sql = f"distinct_count >= {profiles.MIN_SEGMENT_VALUES}"
    segment_counts = counts.filter(
        f"purpose = 'ranking' AND value_rank = 1 AND {min_cardinality_sql}"
    )
    cardinalities = segment_counts.groupBy(*TABLE_KEY).agg(
        F.expr(
            "map_from_entries(collect_list(struct(column_name, distinct_count))) AS sizes"
        )
    )
    added_variables_sql = """transform(filter(missed, name -> sizes[name] IS NOT NULL),
                         name -> struct(name AS column_name, 'segment' AS role))"""
    variables = (
        candidates.select(*TABLE_KEY, "proposed", "missed")
        .join(cardinalities, TABLE_KEY, "left")
        .selectExpr(
            "*", f"posexplode(concat(proposed, {added_variables_sql})) AS (position, v)"
        )
        .selectExpr(
            *TABLE_KEY,
            "v.*",
            "position",
            "position >= size(proposed) AS added",
            "sizes[v.column_name] AS size",
        )
    )
    fallback_score = F.when(
        contains_any("column_name", LOW_PRIORITY_KEYWORDS), _LOW_PRIORITY_SCORE
    ).otherwise(_DEFAULT_SCORE)
    score_window = Window.partitionBy(*TABLE_KEY).orderBy("score", "position")
    return (
        variables.withColumn(
            "score",
            F.coalesce(
                first_match_index("column_name", HIGH_PRIORITY_KEYWORDS), fallback_score
            ),
        )
        .withColumns(
            {
                "rank_no": F.row_number().over(score_window),
                "best": F.min("score").over(score_window),
            }
        )
        .filter(f"score < {_LOW_PRIORITY_SCORE} OR best = {_LOW_PRIORITY_SCORE}")
        .selectExpr(
            *TABLE_KEY,
            "column_name",
            "role",
            "added",
            "score",
            "rank_no",
            "size AS distinct_count",
        )
    )


def rank_segments(rows: DataFrame, tables: DataFrame, as_of: datetime) -> DataFrame:
    """Rank each table's proposed `variables` by business priority, adding high-priority segments that were not proposed.

    Status flags are kept only if the table has no higher-priority candidate.
    """
    candidates = _with_candidates(tables)
    counts = profiles.count_low_cardinality_values(
        rows,
        profiles.build_value_count_request(candidates, "ranking", F.col("missed")),
        as_of,
    )
    return _rank_candidates(candidates, counts).drop("distinct_count")


def build_selection_request(tables: DataFrame) -> DataFrame:
    """Build the `profiles.count_low_cardinality_values` request for `select_segments_from_counts`."""
    trackable_columns = F.filter(
        "proposed", lambda v: _is_trackable(v["column_name"], v["role"])
    )["column_name"]
    return profiles.build_value_count_request(
        _with_candidates(tables), "ranking", F.concat("missed", trackable_columns)
    )


def select_segments(rows: DataFrame, tables: DataFrame, as_of: datetime) -> DataFrame:
    """Select each table's top-ranked low-cardinality business segments, up to `MAX_SEGMENTS_PER_TABLE`."""
    return select_segments_from_counts(
        profiles.count_low_cardinality_values(
            rows, build_selection_request(tables), as_of
        ),
        tables,
    )


def select_segments_from_counts(counts: DataFrame, tables: DataFrame) -> DataFrame:
    """Derive the `select_segments` result from the counts for `build_selection_request`."""
    ranked = _rank_candidates(_with_candidates(tables), counts)
    eligible = ranked.filter(
        F.col("distinct_count").isNotNull()
        & _is_trackable(F.col("column_name"), F.col("role"))
    )
    selected_segments = top_n_per_key(
        eligible, TABLE_KEY, ["rank_no"], MAX_SEGMENTS_PER_TABLE, "segment_no"
    )
    return selected_segments.select(
        *TABLE_KEY, "segment_no", "column_name", "distinct_count"
    )


def filter_active_segments(targets: DataFrame) -> DataFrame:
    """Return the active segment-level targets, excluding table-level ones."""
    return targets.filter("status = 'active' AND variable != ''")


def extract_observations(
    rows: DataFrame, targets: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per live row and target, with `segment_value`, `event_time`, `synced_at` and any `extra_columns`.

    Segment-level targets skip rows where the segment is null. Table-level targets include all rows, with a null
    `segment_value`. Also supports streaming DataFrames.
    """
    settings = targets.groupBy(*TABLE_KEY).agg(
        F.expr("collect_set(variable) AS variables"),
        F.expr("max(event_date_column) AS event_date_column"),
    )
    table_rows = TableRows(rows, settings, ["variables", "event_date_column"])
    timestamped_rows = table_rows.with_event_time(table_rows.frame.filter("is_live"))
    segment_value = table_rows.text("variables", F.col("variable")).alias(
        "segment_value"
    )
    per_target = timestamped_rows.withColumn("variable", F.explode("variables"))
    passthrough_columns = [
        table_rows.column(name).alias(name) for name in extra_columns
    ]
    observations = per_target.select(
        *SEGMENT_KEY,
        segment_value,
        "event_date_column",
        "event_time",
        "synced_at",
        *passthrough_columns,
    )
    return observations.filter("segment_value IS NOT NULL OR variable = ''")


def _compute_value_histories(
    rows: DataFrame, segments: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute whether each segment value occurred in the last year, and gap statistics for its recent active days."""
    event_day = utc_day("event_time")
    cadence_day = F.when(
        event_day >= to_utc_date(as_of) - CADENCE_LOOKBACK, event_day
    ).alias("day")
    has_recent_rows = F.bool_or(profiles.is_recent(as_of)).alias("is_recent")
    per_day = (
        extract_observations(rows, segments)
        .groupBy(*SEGMENT_VALUE_KEY, cadence_day)
        .agg(has_recent_rows)
    )
    active_days = per_day.groupBy(*SEGMENT_VALUE_KEY).agg(
        F.expr("bool_or(is_recent) AS is_recent"),
        F.expr("sort_array(collect_list(day)) AS days"),
    )
    gaps_sql = "sort_array(transform(slice(days, 2, size(days)), (day, i) -> datediff(day, days[i])))"
    median_sql = f"IF(size(gaps) < {MIN_GAPS}, NULL, (gaps[int((size(gaps) - 1) / 2)] + gaps[int(size(gaps) / 2)]) / 2)"
    cadence_sql = f"round(least(greatest(median_gap_days / 7, {MIN_CADENCE_WEEKS}), {MAX_CADENCE_WEEKS}), 3)"
    return (
        active_days.selectExpr(*SEGMENT_VALUE_KEY, "is_recent", f"{gaps_sql} AS gaps")
        .selectExpr(
            *SEGMENT_VALUE_KEY,
            "is_recent",
            "bigint(size(gaps)) AS gap_count",
            f"{median_sql} AS median_gap_days",
        )
        .selectExpr(
            "*", f"IF(median_gap_days IS NULL, NULL, {cadence_sql}) AS cadence_weeks"
        )
    )


def estimate_value_cadence(
    rows: DataFrame, segments: DataFrame, as_of: datetime
) -> DataFrame:
    """Estimate each segment value's cadence as the median gap between active days. Requires at least `MIN_GAPS` gaps."""
    histories = _compute_value_histories(
        rows, segments.filter("event_date_column IS NOT NULL"), as_of
    )
    return histories.filter(f"gap_count >= {MIN_GAPS}").drop("is_recent")


def update_value_lifecycle(
    stored_values: DataFrame, rows: DataFrame, segments: DataFrame, as_of: datetime
) -> DataFrame:
    """Update the expected values: mark those seen in the last year as active and retire all other `stored_values`."""
    return merge_recent_values(
        stored_values, get_recent_segment_values(rows, segments, as_of)
    )


def get_recent_segment_values(
    rows: DataFrame, segments: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each segment's values from the last year, with their cadence."""
    histories = _compute_value_histories(rows, segments, as_of)
    recent_values = histories.filter(
        f"is_recent AND length(segment_value) <= {profiles.MAX_VALUE_LENGTH}"
    )
    return recent_values.select(
        *SEGMENT_VALUE_KEY,
        F.lit(as_of).alias("seen_at"),
        F.col("cadence_weeks").alias("seen_cadence"),
    )


def merge_recent_values(
    stored_values: DataFrame, recent_values: DataFrame
) -> DataFrame:
    """Upsert the output of `get_recent_segment_values` into `stored_values`, retiring values that no longer appear."""
    return stored_values.join(recent_values, SEGMENT_VALUE_KEY, "full").selectExpr(
        *SEGMENT_VALUE_KEY,
        "IF(seen_at IS NULL, 'retired', 'active') AS lifecycle",
        "coalesce(first_seen, seen_at) AS first_seen",
        "coalesce(seen_at, last_seen) AS last_seen",
        "IF(seen_at IS NULL, cadence_weeks, seen_cadence) AS cadence_weeks",
        """CASE WHEN lifecycle IS NULL THEN 'new'
                WHEN seen_at IS NULL THEN IF(lifecycle = 'active', 'retired', 'unchanged')
                ELSE IF(lifecycle = 'active', 'refreshed', 'revived') END AS change_type""",
    )


def sync_targets(
    targets: DataFrame, tables: DataFrame, selected_segments: DataFrame
) -> DataFrame:
    """Sync the targets of `tables` with `selected_segments` and add each target's `previous_status`.

    `tables` contains catalog rows with `is_view`, which is null for dropped tables. Every physical table gets a
    table-level target; views get no targets. A desired target is reactivated unless it was manually paused. Targets of
    other tables are unchanged.
    """
    physical_tables = tables.filter("NOT is_view").select(*TABLE_KEY)
    segment_targets = selected_segments.join(
        physical_tables, TABLE_KEY, "left_semi"
    ).selectExpr(*TABLE_KEY, "column_name AS variable")
    desired_targets = (
        physical_tables.selectExpr("*", "'' AS variable")
        .unionByName(segment_targets)
        .selectExpr("*", "true AS wanted")
    )
    entries = tables.selectExpr(
        *TABLE_KEY,
        f"struct(is_view IS NULL AS gone, {', '.join(TARGET_SETTINGS)}) AS entry",
    )
    return (
        targets.join(desired_targets, SEGMENT_KEY, "full")
        .join(entries, TABLE_KEY, "left")
        .selectExpr(
            *SEGMENT_KEY,
            "status AS previous_status",
            """CASE WHEN wanted THEN IF(status = 'paused', 'paused', 'active')
                WHEN entry.gone OR (entry IS NOT NULL AND variable != '' AND status = 'active') THEN 'retired'
                ELSE status END AS status""",
            *(
                f"IF(entry IS NULL, {name}, entry.{name}) AS {name}"
                for name in TARGET_SETTINGS
            ),
            "next_due_at",
        )
    )


def refresh_target_settings(targets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Update each target with its table's current settings from the catalog."""
    entries = catalog.selectExpr(
        *TABLE_KEY, f"struct({', '.join(TARGET_SETTINGS)}) AS entry"
    )
    settings = {
        name: F.expr(f"IF(entry IS NULL, {name}, entry.{name})")
        for name in TARGET_SETTINGS
    }
    return targets.join(entries, TABLE_KEY, "left").withColumns(settings).drop("entry")
