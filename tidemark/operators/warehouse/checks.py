"""Data quality checks: freshness, volume, schema drift, and segment coverage and freshness.

Only `compute_activity` reads warehouse rows. It pre-aggregates them, before any shuffle, to the latest timestamps per
table and segment value, which feed three of the checks. No check deduplicates, because an old row version cannot make
data look fresher.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json
from tidemark.functions.clock import WEEK, age_micros, to_micros, utc_day
from tidemark.functions.names import (
    SEGMENT_KEY,
    SYNC_COLUMN,
    TABLE_KEY,
    is_category,
    is_entity,
)
from tidemark.functions.text import casefold_key
from tidemark.operators.relational.skew import NUM_SALT_BUCKETS, join_skewed_lookup
from tidemark.operators.relational.timeline import Timeline
from tidemark.operators.relational.top import latest_per_key, top_n_per_key
from tidemark.operators.warehouse.inventory import schema_hash
from tidemark.operators.warehouse.segments import (
    SEGMENT_VALUE_KEY,
    extract_observations,
)
from tidemark.session import materialize

# Avoid flagging a daily feed as stale over weekends and short holidays.
MIN_STALENESS_THRESHOLD = timedelta(days=3)
DEAD_THRESHOLD_MULTIPLIER = 3
INACTIVE_AFTER = timedelta(days=365)
BATCH_MAX_AGE = timedelta(days=45)
BATCH_MIN_VALUES = 3
MAX_LISTED_VALUES = 50

_IS_TABLE_VOLUME_CHECK = "check_type = 'volume' AND coalesce(variable, '') = ''"


def compute_activity(
    df: DataFrame, targets_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest event and sync times of each target's live rows, per segment value and `group_cols`."""
    return merge_activity(
        _select_activity_timestamps(
            extract_observations(df, targets_df, group_cols), group_cols
        ),
        group_cols,
    )


def aggregate_observations(
    observations_df: DataFrame, previous_activity_df: DataFrame
) -> DataFrame:
    """Incrementally update a previous activity result with the output of `extract_observations`."""
    return merge_activity(
        previous_activity_df.unionByName(_select_activity_timestamps(observations_df))
    )


def merge_activity(
    partial_activity_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge partial activity results, keeping the latest timestamps per segment value and `group_cols`."""
    max_timestamps = F.expr("max(last_event) AS last_event"), F.expr(
        "max(last_sync) AS last_sync"
    )
    return partial_activity_df.groupBy(*group_cols, *SEGMENT_VALUE_KEY).agg(
        *max_timestamps
    )


def _select_activity_timestamps(
    observations_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    return observations_df.selectExpr(
        *extra_cols,
        *SEGMENT_VALUE_KEY,
        "event_time AS last_event",
        "synced_at AS last_sync",
    )


def _staleness_threshold_micros(*week_cols: str) -> Column:
    """Return the staleness threshold in microseconds, from the first of `week_cols` that is neither null nor zero."""
    cadence_weeks = F.expr(
        f"coalesce({', '.join(f'nullif(double({name}), 0)' for name in week_cols)})"
    )
    return F.greatest(
        cadence_weeks * to_micros(WEEK), F.lit(to_micros(MIN_STALENESS_THRESHOLD))
    )


def _classify_freshness(
    timestamp_col: str, threshold: Column, as_of: datetime
) -> Column:
    age = age_micros(timestamp_col, as_of)
    return (
        F.when(age <= threshold, "fresh")
        .when(age <= threshold * DEAD_THRESHOLD_MULTIPLIER, "stale")
        .otherwise("dead")
    )


def _classify_event_freshness(threshold: Column, as_of: datetime) -> Column:
    """Classify `last_event` by age. Data with no event in the last year is treated as inactive, not as a broken feed."""
    is_active = F.col("last_event") >= as_of - INACTIVE_AFTER
    return F.when(
        is_active, _classify_freshness("last_event", threshold, as_of)
    ).otherwise("inactive")


def check_table_freshness(
    tables_df: DataFrame, listing_df: DataFrame, activity_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Check the freshness of each table's writes (`sync_status`) and business dates (`data_status`).

    The last write time comes from storage metadata when `listing_df` has it. `activity_df` is the output of
    `compute_activity` for the tables.
    """
    table_activity_df = activity_df.filter("variable = ''").select(
        *TABLE_KEY, "last_event", "last_sync"
    )
    joined_df = tables_df.join(
        listing_df.select(*TABLE_KEY, "storage_modified_at"), TABLE_KEY, "left"
    ).join(table_activity_df, TABLE_KEY, "left")
    threshold = _staleness_threshold_micros(
        "expected_cadence_weeks", "monitor_frequency_weeks"
    )
    is_static = F.col("is_static")
    classified_df = joined_df.withColumn(
        "last_write", F.coalesce("storage_modified_at", "last_sync")
    ).select(
        *TABLE_KEY,
        F.expr(
            "IF(storage_modified_at IS NULL, 'max_col', 'system_parts') AS mechanism"
        ),
        "last_write",
        F.expr("IF(is_static, NULL, last_event) AS last_event"),
        F.when(is_static, "static")
        .otherwise(_classify_freshness("last_write", threshold, as_of))
        .alias("sync_status"),
        F.when(
            ~is_static & F.col("event_date_column").isNotNull(),
            _classify_event_freshness(threshold, as_of),
        ).alias("data_status"),
    )
    return classified_df.selectExpr(
        "*",
        """CASE WHEN 'dead' IN (sync_status, data_status) THEN 'fail'
                WHEN 'stale' IN (sync_status, data_status) THEN 'warn' ELSE 'ok' END AS status""",
    )


def count_daily_writes(df: DataFrame) -> DataFrame:
    """Return the row count (`written`) and latest sync time (`newest`), grouped by UTC day and all other columns."""
    grouped = df.groupBy(
        *(name for name in df.columns if name != SYNC_COLUMN),
        utc_day(SYNC_COLUMN).alias("day"),
    )
    return grouped.agg(
        F.max(SYNC_COLUMN).alias("newest"), F.count("*").alias("written")
    )


def check_adaptive_freshness(
    daily_writes_df: DataFrame, watch_list_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Run the hourly freshness check of watched tables, using full or partial `count_daily_writes` results.

    An auto-discovered table with writes on only 2 to 9 of the last 21 days is treated as loading intermittently, and
    its cadence is raised to at least a week.
    """
    active_day = F.when(F.col("newest") >= as_of - timedelta(days=21), F.col("day"))
    write_stats_df = daily_writes_df.groupBy(*TABLE_KEY).agg(
        F.expr(
            "max(newest) FILTER (WHERE newest >= TIMESTAMP '1971-01-01 00:00:00Z') AS last_write_at"
        ),
        F.expr("sum(written) AS row_count"),
        F.count_distinct(active_day).alias("active_days"),
    )
    cadence_expr = "IF(auto_discovered AND active_days BETWEEN 2 AND 9, greatest(cadence_minutes, 10080), cadence_minutes)"
    tables_df = (
        watch_list_df.filter("active")
        .join(write_stats_df, TABLE_KEY, "left")
        .selectExpr(
            *TABLE_KEY,
            "last_write_at",
            "coalesce(row_count, 0) AS row_count",
            "coalesce(active_days, 0) AS active_days",
            f"{cadence_expr} AS cadence_minutes",
            "auto_discovered",
        )
    )
    threshold = F.col("cadence_minutes").cast("long") * to_micros(timedelta(minutes=1))
    return tables_df.withColumn(
        "freshness_status", _classify_freshness("last_write_at", threshold, as_of)
    )


def get_recorded_row_counts(results_df: DataFrame) -> DataFrame:
    """Return the table-level volume results that contain a row count, with that count as `recorded`."""
    volume_results_df = json.with_parsed_json(
        results_df.filter(_IS_TABLE_VOLUME_CHECK), "observed"
    )
    recorded_count = json.value_at("doc", "row_count", "bigint").alias("recorded")
    return volume_results_df.select(
        *TABLE_KEY, "run_ts", "result_id", recorded_count
    ).filter("recorded IS NOT NULL")


def _classify_volume_drop(
    counts_df: DataFrame, warn_pct: float, fail_pct: float
) -> DataFrame:
    status_expr = f"CASE WHEN drop_pct >= {fail_pct} THEN 'fail' WHEN drop_pct >= {warn_pct} THEN 'warn' ELSE 'ok' END"
    drop_pct_df = counts_df.selectExpr(
        "*", "100 * (double(baseline) - row_count) / baseline AS drop_pct"
    )
    return drop_pct_df.selectExpr("*", f"{status_expr} AS status")


def check_volume_drop(
    tables_df: DataFrame,
    listing_df: DataFrame,
    results_df: DataFrame,
    warn_pct: float = 5,
    fail_pct: float = 30,
) -> DataFrame:
    """Check how far each table's row count dropped since it was last recorded. A table with no baseline is ok."""
    latest_df = latest_per_key(
        get_recorded_row_counts(results_df), TABLE_KEY, ["run_ts", "result_id"]
    ).select(*TABLE_KEY, "recorded")
    joined_df = (
        tables_df.select(*TABLE_KEY)
        .join(listing_df.select(*TABLE_KEY, "total_rows"), TABLE_KEY, "left")
        .join(latest_df, TABLE_KEY, "left")
    )
    counts_df = joined_df.selectExpr(
        *TABLE_KEY,
        "coalesce(total_rows, 0) AS row_count",
        "nullif(recorded, 0) AS baseline",
    )
    return _classify_volume_drop(counts_df, warn_pct, fail_pct)


def backtest_volume_drop(
    results_df: DataFrame, warn_pct: float = 5, fail_pct: float = 30
) -> DataFrame:
    """Return every recorded row count that `check_volume_drop` would have flagged against the preceding count."""
    timeline = Timeline.of(
        get_recorded_row_counts(results_df),
        TABLE_KEY,
        ["run_ts", "result_id"],
        results_df.filter(_IS_TABLE_VOLUME_CHECK),
    )
    counts_df = timeline.running(
        maxima={"before": F.struct("run_ts", "result_id", "recorded")}, own_row=False
    ).rows
    baseline_expr = "nullif(before.recorded, 0) AS baseline"
    with_baseline_df = counts_df.selectExpr(
        "result_id", *TABLE_KEY, "run_ts", "recorded AS row_count", baseline_expr
    )
    return _classify_volume_drop(with_baseline_df, warn_pct, fail_pct).filter(
        "status != 'ok'"
    )


def check_schema_drift(
    tables_df: DataFrame, listing_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Check whether each table's schema differs from the catalog's. A dropped table counts as having no columns."""
    hashes_df = (
        tables_df.select(*TABLE_KEY)
        .join(catalog_df.select(*TABLE_KEY, "structure_hash"), TABLE_KEY, "left")
        .join(listing_df.select(*TABLE_KEY, "column_list"), TABLE_KEY, "left")
        .withColumn("current_hash", schema_hash())
    )
    has_drifted = "structure_hash != current_hash"
    return hashes_df.selectExpr(
        *TABLE_KEY,
        f"IF({has_drifted}, 'warn', 'ok') AS status",
        f"IF({has_drifted}, left(structure_hash, 12), NULL) AS stored_prefix",
        f"IF({has_drifted}, left(current_hash, 12), NULL) AS current_prefix",
    )


def _get_expected_values(
    segments_df: DataFrame, values_df: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Return the active segment values, joined to their segment's settings and their observed activity."""
    expected_df = (
        values_df.filter("lifecycle = 'active'")
        .select(*SEGMENT_VALUE_KEY, "cadence_weeks")
        .join(segments_df, SEGMENT_KEY)
    )
    return expected_df.join(
        activity_df.selectExpr(*SEGMENT_VALUE_KEY, "last_event", "true AS present"),
        SEGMENT_VALUE_KEY,
        "left",
    )


def _summarize_segment_values(
    values_df: DataFrame, count_conditions: Mapping[str, str], verdicts: Sequence[str]
) -> DataFrame:
    """Count each segment's values per named condition and per verdict, and list the first values with each verdict.

    Uses a salted two-stage aggregation, because an imported catalog may expect any number of values in a segment.
    """
    count_conditions = {
        **count_conditions,
        **{f"{verdict}_count": f"verdict = '{verdict}'" for verdict in verdicts},
    }
    list_template = f"slice(sort_array({{}}), 1, {MAX_LISTED_VALUES}) AS {{}}_values"
    partial_agg_df = values_df.groupBy(
        *SEGMENT_KEY, F.pmod(F.hash("segment_value"), NUM_SALT_BUCKETS)
    ).agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ),
        *(
            F.expr(
                list_template.format(
                    f"collect_list(segment_value) FILTER (WHERE verdict = '{v}')", v
                )
            )
            for v in verdicts
        ),
    )
    return partial_agg_df.groupBy(*SEGMENT_KEY).agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        *(
            F.expr(
                list_template.format(
                    f"flatten(collect_list({verdict}_values))", verdict
                )
            )
            for verdict in verdicts
        ),
    )


def check_segment_coverage(
    segments_df: DataFrame,
    values_df: DataFrame,
    activity_df: DataFrame,
    since: datetime | None = None,
) -> DataFrame:
    """Check each segment for expected values with no live rows or, if `since` is set, none dated on or after it.

    `activity_df` is the output of `compute_activity` for the segments. A value whose rows have no business date always
    counts as present.
    """
    if since is not None:
        activity_df = activity_df.filter(
            F.col("last_event").isNull() | (F.col("last_event") >= since)
        )
    expected_df = _get_expected_values(
        segments_df.filter(~is_entity("variable")).select(*SEGMENT_KEY),
        values_df,
        activity_df,
    )
    classified_df = expected_df.selectExpr(
        *SEGMENT_VALUE_KEY, "IF(present, 'present', 'missing') AS verdict"
    )
    summary_df = _summarize_segment_values(
        classified_df, {"expected_count": "true"}, ["missing"]
    )
    return (
        segments_df.select(*SEGMENT_KEY)
        .join(summary_df, SEGMENT_KEY, "left")
        .fillna(0)
        .selectExpr(
            "*",
            """CASE WHEN missing_count >= greatest(3, expected_count DIV 2) THEN 'fail'
                WHEN missing_count > 0 THEN 'warn' ELSE 'ok' END AS status""",
        )
    )


def check_segment_freshness(
    segments_df: DataFrame,
    values_df: DataFrame,
    activity_df: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Assign a freshness `verdict` to each expected value, to detect stale values in an otherwise fresh table.

    Values are deduplicated by case-folded key, keeping the one with the latest event. A value's own cadence takes
    precedence if set. Recent late values whose last event is within a day of several others are treated as a periodic
    batch upload (`in_batch`) rather than as failures.
    """
    expected_df = _get_expected_values(
        segments_df.filter("event_date_column IS NOT NULL"), values_df, activity_df
    )
    normalized_df = expected_df.withColumn("spelling", casefold_key("segment_value"))
    deduped_df = top_n_per_key(
        normalized_df,
        [*SEGMENT_KEY, "spelling"],
        [F.desc("last_event"), "segment_value"],
        1,
    )
    threshold = _staleness_threshold_micros(
        "cadence_weeks", "expected_cadence_weeks", "monitor_frequency_weeks"
    )
    day = F.unix_date(utc_day("last_event")).alias("day")
    classified_df = materialize(
        deduped_df.select(
            *SEGMENT_VALUE_KEY,
            "last_event",
            day,
            _classify_event_freshness(threshold, as_of).alias("verdict"),
        )
    )

    daily_counts_df = classified_df.groupBy(*SEGMENT_KEY, "day").agg(
        F.expr("count_if(verdict != 'inactive') AS ended")
    )
    adjacent_days_window = (
        Window.partitionBy(*SEGMENT_KEY).orderBy("day").rangeBetween(-1, 1)
    )
    rolling_counts_df = daily_counts_df.withColumn(
        "ended", F.sum("ended").over(adjacent_days_window)
    )
    in_batch = (
        F.col("verdict").isin("stale", "dead")
        & (F.col("last_event") >= as_of - BATCH_MAX_AGE)
        & (F.col("ended") >= BATCH_MIN_VALUES)
    )
    verdict = F.when(in_batch, "in_batch").otherwise(F.col("verdict")).alias("verdict")
    return join_skewed_lookup(
        classified_df, rolling_counts_df, [*SEGMENT_KEY, "day"], "left"
    ).select(*SEGMENT_VALUE_KEY, "last_event", verdict)


def summarize_segment_freshness(
    segments_df: DataFrame,
    values_df: DataFrame,
    activity_df: DataFrame,
    available_cols: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Roll up per-value verdicts into one status per segment, with verdict counts and a `reason`.

    If every active value is late, the whole table has stopped. `check_table_freshness` reports that, so the segment is
    ok. A business date column missing from `available_cols` sets `error` and produces a warning.
    """
    is_checkable = ~is_entity("variable") & ~is_category("variable")
    verdicts_df = check_segment_freshness(
        segments_df.filter(is_checkable), values_df, activity_df, as_of
    )
    count_conditions = {
        "active_count": "verdict != 'inactive'",
        "inactive_count": "verdict = 'inactive'",
        "in_batch_count": "verdict = 'in_batch'",
        "late_count": "verdict IN ('stale', 'dead')",
    }
    summary_df = _summarize_segment_values(
        verdicts_df, count_conditions, ["stale", "dead"]
    )
    skip_reason = (
        F.when(is_entity("variable"), "entity_like")
        .when(is_category("variable"), "category")
        .when(F.isnull("event_date_column"), "no_date")
        .when(~F.col("event_date_column").isin(*available_cols), "error")
    )
    error = F.when(
        skip_reason == "error",
        F.expr("concat('no such date column: ', event_date_column)"),
    )
    joined_df = segments_df.select(
        *SEGMENT_KEY, skip_reason.alias("unjudged"), error.alias("error")
    ).join(summary_df, SEGMENT_KEY, "left")
    return joined_df.fillna(0).selectExpr(
        *summary_df.columns,
        "error",
        "try_divide(100 * late_count, active_count) AS affected_pct",
        """CASE WHEN unjudged IS NOT NULL THEN unjudged
                WHEN active_count + inactive_count = 0 THEN 'no_values' WHEN active_count = 0 THEN 'dormant'
                WHEN late_count = active_count THEN 'table_stopped' WHEN late_count = 0 THEN 'none_late'
                ELSE 'late' END AS reason""",
        """CASE WHEN error IS NOT NULL THEN 'warn'
                WHEN late_count IN (0, active_count) THEN 'ok'
                WHEN 100 * late_count >= IF(dead_count > 0, 20, 50) * active_count THEN 'fail'
                ELSE 'warn' END AS status""",
    )
