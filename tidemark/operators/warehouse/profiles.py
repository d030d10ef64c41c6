"""Column profiles used to infer and validate table semantics.

Every profile takes `rows`, the unioned rows of all tables, and `tables`, which has one row per table with its
`column_list` and, for profiles limited to recent rows, its `event_date_column`. Sensitive databases are never profiled.

All profiles derive from two scans, `compute_column_statistics` and `count_low_cardinality_values`. Each handles any
number of tables and columns at once, so a job that needs several profiles can share the scans between them.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import (
    DAY,
    DEFAULT_AS_OF,
    to_utc_date,
    start_of_day,
    utc_day,
)
from tidemark.functions.evaluation import evaluate_once
from tidemark.functions.names import TABLE_KEY, is_audit, is_technical
from tidemark.functions.text import contains_any
from tidemark.operators.warehouse.mirror import TableRows
from tidemark.session import materialize
from tidemark.settings import SENSITIVE_DATABASES

MAX_DATE_CANDIDATES = 12
MAX_SEGMENT_CANDIDATES = 40
MIN_SEGMENT_VALUES = 3
MAX_SEGMENT_VALUES = 65
MAX_VALUE_LENGTH = 64
NUM_TOP_VALUES = 8
MAX_SKETCH_ITEMS = 384
RECENT_LOOKBACK = timedelta(days=365)

# Column name keywords that suggest a measure, even if the column is stored as a string.
MEASURE_KEYWORDS = (
    "sales",
    "mrp",
    "amount",
    "revenue",
    "value",
    "price",
    "qty",
    "quantity",
    "net",
    "gross",
    "disc",
    "tax",
    "margin",
    "bfd",
    "total",
    "cost",
    "markdown",
    "rebate",
    "promo",
    "coupon",
    "gmv",
)

# Common event date column names, in priority order.
EVENT_DATE_NAMES = (
    "salesdate",
    "postingdate",
    "invoicedate",
    "transactiondate",
    "orderdate",
    "documentdate",
    "billdate",
    "eventdate",
    "shipdate",
    "deliverydate",
)

COLUMN_KEY = [*TABLE_KEY, "column_name"]
_IS_TOP_SEGMENT_VALUE = (
    f"distinct_count >= {MIN_SEGMENT_VALUES} AND value_rank <= {NUM_TOP_VALUES}"
)


def filter_column_names(predicate: Callable[[Column, Column], Column]) -> Column:
    """Return the names in `column_list` whose name and warehouse type satisfy `predicate`, in column order."""
    return F.filter(
        "column_list",
        lambda column: predicate(column["column_name"], column["column_type"]),
    )["column_name"]


def date_columns() -> Column:
    """Return a table's non-technical columns that have a date type or a date-like name."""

    def is_date_like(name: Column, column_type: Column) -> Column:
        has_date_keyword = contains_any(
            name, ("date", "time", "day", "month", "period")
        )
        return ~is_technical(name) & (column_type.contains("Date") | has_date_keyword)

    return filter_column_names(is_date_like)


def text_columns() -> Column:
    """Return a table's non-technical string and enum columns."""
    return filter_column_names(
        lambda name, column_type: ~is_technical(name)
        & column_type.rlike("String|LowCardinality|Enum")
    )


def measure_columns() -> Column:
    """Return a table's columns that have a numeric type or a measure-like name. The result is empty for views."""

    def is_measure(name: Column, column_type: Column) -> Column:
        is_measure_like = column_type.rlike("Int|Float|Decimal") | contains_any(
            name, MEASURE_KEYWORDS
        )
        return is_measure_like & ~name.startswith("_peerdb") & ~F.col("is_view")

    return filter_column_names(is_measure)


def date_candidates() -> Column:
    """Return the columns covered by the date profile: the first `MAX_DATE_CANDIDATES` of `date_columns`."""
    return F.slice(date_columns(), 1, MAX_DATE_CANDIDATES)


def segment_candidates() -> Column:
    """Return the columns covered by the segment profile: the first `MAX_SEGMENT_CANDIDATES` of `text_columns`."""
    return F.slice(text_columns(), 1, MAX_SEGMENT_CANDIDATES)


def is_sensitive(spark: SparkSession) -> Column:
    """Return whether a table belongs to a sensitive database, whose values must not be exposed."""
    return F.col("database_name").isin(*SENSITIVE_DATABASES.of(spark))


def filter_profilable_tables(tables: DataFrame) -> DataFrame:
    """Exclude tables in sensitive databases from profiling."""
    return tables.filter(~is_sensitive(tables.sparkSession))


def is_recent(as_of: datetime) -> Column:
    """Return whether a row is within the one-year lookback. Always true for tables without an event date column."""
    return F.col("event_date_column").isNull() | (
        F.col("event_time") >= start_of_day(to_utc_date(as_of) - RECENT_LOOKBACK)
    )


def build_value_count_request(
    tables: DataFrame, purpose: str, columns: Column
) -> DataFrame:
    """Build a `count_low_cardinality_values` request for `columns`. Requests with different purposes can be unioned."""
    return tables.select(
        *TABLE_KEY,
        "event_date_column",
        F.lit(purpose).alias("purpose"),
        F.explode(columns).alias("name"),
    )


def build_sample_request(tables: DataFrame) -> DataFrame:
    """Build the count request for `samples_from_counts`. Its counts include tombstones and exclude long values."""
    enum_like_columns = filter_column_names(
        lambda name, column_type: column_type.rlike("LowCardinality|Enum|Bool|UInt8")
    )
    return build_value_count_request(
        filter_profilable_tables(tables), "samples", enum_like_columns
    )


def build_segment_request(tables: DataFrame) -> DataFrame:
    """Build the count request for `top_values_from_counts`."""
    return build_value_count_request(
        filter_profilable_tables(tables), "segments", segment_candidates()
    )


def _deduplicate_count_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by column and row filter, giving each a `tally` ID and the list of `purposes` it serves."""
    by_purpose = requests.repartition(*TABLE_KEY).groupBy(*TABLE_KEY, "name", "purpose")
    by_purpose = by_purpose.agg(
        F.expr("sort_array(collect_list(struct(event_date_column))) AS dates")
    )
    by_row_filter = by_purpose.groupBy(
        *TABLE_KEY,
        F.expr("name AS column_name"),
        F.expr("purpose = 'samples' AS is_sample"),
        "dates",
    )
    deduplicated = by_row_filter.agg(F.expr("collect_list(purpose) AS purposes"))
    return materialize(
        deduplicated.withColumn("tally", F.monotonically_increasing_id())
    )


def count_low_cardinality_values(
    rows: DataFrame, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Count values in recent live rows for each requested column that has at most 65 distinct values.

    Returns one row per `purpose`, column and `value` with its `row_count` and `value_rank`, plus the column's
    `distinct_count` and `value_count`. Values are aggregated in fixed-size frequent-item sketches, so free text is
    never shuffled. A sketch's capacity is several times 65, and its counts sum to the row count only if no value was
    evicted. The result therefore contains exactly the low-cardinality columns, and their counts are exact.

    A task that processes very many columns falls back to sorting its cells. To keep that cheap, each cell carries only
    its `tally` ID instead of the table and column names, and is counted once for all purposes that share a row filter.
    """
    unique_requests = _deduplicate_count_requests(requests)
    requests_by_date = (
        unique_requests.selectExpr("*", "inline(dates)")
        .repartition(*TABLE_KEY)
        .groupBy(*TABLE_KEY, "event_date_column")
    )
    requests_by_date = requests_by_date.agg(
        F.expr("collect_list(struct(tally, is_sample, column_name)) AS asked")
    )
    settings = requests_by_date.groupBy(*TABLE_KEY).agg(
        F.expr("collect_list(struct(event_date_column, asked)) AS by_date"),
        F.expr("collect_list(event_date_column) AS date_columns"),
        F.expr("array_distinct(flatten(collect_list(asked.column_name))) AS columns"),
    )
    table_rows = TableRows(rows, materialize(settings), ["date_columns", "columns"])
    per_date_column = table_rows.frame.selectExpr("*", "inline(by_date)")
    recent_rows = table_rows.with_event_time(
        per_date_column, "date_columns", F.col("event_date_column")
    ).filter(is_recent(as_of))
    per_request = recent_rows.selectExpr("*", "inline(asked)")
    cells = per_request.withColumn(
        "value", evaluate_once(table_rows.text("columns", F.col("column_name")))
    ).filter("value IS NOT NULL")
    eligible_cells = cells.filter(
        f"IF(is_sample, length(value) <= {MAX_VALUE_LENGTH}, is_live)"
    )
    sketches = eligible_cells.groupBy("tally").agg(
        F.expr("count(*) AS value_count"),
        F.expr(
            f"approx_top_k(value, {MAX_SEGMENT_VALUES}, {MAX_SKETCH_ITEMS}) AS sketch"
        ),
    )
    exact_sketches = sketches.filter(
        "aggregate(sketch, 0L, (total, entry) -> total + entry.count) = value_count"
    )
    sorted_entries_sql = "array_sort(transform(sketch, entry -> struct(-entry.count AS fewer, entry.item)))"
    column_sketches = exact_sketches.join(unique_requests.hint("merge"), "tally")
    return column_sketches.selectExpr(
        "*", f"posexplode({sorted_entries_sql}) AS (position, entry)"
    ).selectExpr(
        *COLUMN_KEY,
        "explode(purposes) AS purpose",
        "entry.item AS value",
        "-entry.fewer AS row_count",
        "position + 1 AS value_rank",
        "bigint(size(sketch)) AS distinct_count",
        "value_count",
    )


def samples_from_counts(counts: DataFrame) -> DataFrame:
    """Derive the `sample_column_values` result from the counts for `build_sample_request`."""
    return counts.filter("purpose = 'samples'").selectExpr(
        *COLUMN_KEY, "value AS sample_value"
    )


def top_values_from_counts(counts: DataFrame) -> DataFrame:
    """Derive the `profile_segments` result from the counts for `build_segment_request`."""
    truncated_value_sql = f"left(value, {MAX_VALUE_LENGTH}) AS top_value"
    top_values = counts.filter(f"purpose = 'segments' AND {_IS_TOP_SEGMENT_VALUE}")
    return top_values.selectExpr(
        *COLUMN_KEY, "value_rank", truncated_value_sql, "row_count", "distinct_count"
    )


def sample_column_values(
    rows: DataFrame, tables: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the short values of enum-like columns. High-cardinality columns are excluded because they may hold PII."""
    return samples_from_counts(
        count_low_cardinality_values(rows, build_sample_request(tables), as_of)
    )


def profile_segments(rows: DataFrame, tables: DataFrame, as_of: datetime) -> DataFrame:
    """Return the most frequent values of text columns whose cardinality is within the segment range."""
    return top_values_from_counts(
        count_low_cardinality_values(rows, build_segment_request(tables), as_of)
    )


def estimate_top_values(
    rows: DataFrame, tables: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the most frequent values of segment-like columns, untruncated, with their sketch counts."""
    top_values = count_low_cardinality_values(
        rows, build_segment_request(tables), as_of
    ).filter(_IS_TOP_SEGMENT_VALUE)
    return top_values.selectExpr(
        *COLUMN_KEY,
        "value_rank",
        "value_count",
        "value AS top_value",
        "row_count AS approx_count",
    )


def estimate_cardinalities(
    rows: DataFrame, tables: DataFrame, as_of: datetime
) -> DataFrame:
    """Estimate the distinct count of each text column using HyperLogLog sketches, with a standard error under 1%.

    Each table's columns are aggregated in wide format and only then unpivoted.
    """
    settings = filter_profilable_tables(tables).select(
        *TABLE_KEY,
        "event_date_column",
        evaluate_once(segment_candidates()).alias("columns"),
    )
    table_rows = TableRows(
        rows, settings.filter("size(columns) > 0"), ["event_date_column", "columns"]
    )
    recent_rows = table_rows.with_event_time(table_rows.frame.filter("is_live")).filter(
        is_recent(as_of)
    )

    def summarize_column(name: str) -> Column:
        value = F.when(F.array_contains("columns", name), table_rows.fixed_text(name))
        # Hash the values first because the sketch ignores empty strings.
        approx_distinct = F.hll_sketch_estimate(
            F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 14)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            approx_distinct.alias("approx_distinct"),
        )

    per_table = recent_rows.groupBy(*TABLE_KEY).agg(
        F.array(*map(summarize_column, table_rows.used["columns"] or [""])).alias(
            "summaries"
        )
    )
    return per_table.selectExpr(*TABLE_KEY, "inline(summaries)").filter(
        "value_count > 0"
    )


def compute_column_statistics(
    rows: DataFrame,
    tables: DataFrame,
    as_of: datetime,
    dates: Column | None = None,
    measures: Column | None = None,
) -> DataFrame:
    """Compute the statistics used by the date and measure profiles for each column in `dates` or `measures`."""
    requested = {"dates": dates, "measures": measures}
    column_lists = {
        name: F.array().cast("array<string>") if columns is None else columns
        for name, columns in requested.items()
    }
    settings = (
        filter_profilable_tables(tables)
        .withColumns(column_lists)
        .selectExpr(
            *TABLE_KEY, *column_lists, "array_union(dates, measures) AS columns"
        )
    )
    table_rows = TableRows(rows, settings, list(column_lists))
    column_name = F.col("column_name")
    per_column = table_rows.frame.withColumn("column_name", F.explode("columns"))
    cells = table_rows.with_event_time(per_column, "dates", column_name).select(
        *COLUMN_KEY,
        F.when(
            F.col("is_live") & F.array_contains("dates", column_name),
            F.col("event_time"),
        ).alias("time"),
        F.when(
            F.array_contains("measures", column_name),
            table_rows.number("measures", column_name),
        ).alias("number"),
    )
    active_day = F.when(F.col("time") >= as_of - timedelta(days=90), utc_day("time"))
    per_day = cells.groupBy(*COLUMN_KEY, active_day.alias("active_day")).agg(
        *(
            F.expr(f"{agg_func}(time) AS {agg_func}_time")
            for agg_func in ("min", "max", "count")
        ),
        *(
            F.expr(f"{agg_func}(number) AS {agg_func}_number")
            for agg_func in ("min", "max", "count", "sum")
        ),
        F.count_if(F.col("time") > as_of + DAY).alias("future"),
        F.expr("count_if(number < 0) AS negative"),
    )
    return per_day.groupBy(*COLUMN_KEY).agg(
        utc_day(F.min("min_time")).alias("min_date"),
        utc_day(F.max("max_time")).alias("max_date"),
        F.expr("sum(count_time) AS date_count"),
        F.expr("sum(future) AS future_count"),
        F.expr("count(active_day) AS active_days_90"),
        F.expr("sum(count_number) AS number_count"),
        F.expr("sum(negative) AS negative_count"),
        *(
            F.expr(f"{agg_func}({agg_func}_number) AS value_{agg_func}")
            for agg_func in ("sum", "min", "max")
        ),
    )


def date_profile_from_statistics(statistics: DataFrame) -> DataFrame:
    """Derive the `profile_dates` result from the output of `compute_column_statistics`."""
    stat_columns = (
        "min_date",
        "max_date",
        "date_count",
        "future_count",
        "active_days_90",
    )
    return statistics.filter("date_count > 0").select(*COLUMN_KEY, *stat_columns)


def measure_profile_from_statistics(statistics: DataFrame) -> DataFrame:
    """Derive the `profile_measures` result from the output of `compute_column_statistics`."""
    stat_columns = (
        "number_count",
        "negative_count",
        "value_sum",
        "value_min",
        "value_max",
    )
    return statistics.filter("number_count > 0").selectExpr(
        *COLUMN_KEY, *stat_columns, "value_sum / number_count AS value_avg"
    )


def profile_measures(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Compute the sum, range, mean and negative count of each measure column over all rows. Views are skipped."""
    return measure_profile_from_statistics(
        compute_column_statistics(
            rows, tables, DEFAULT_AS_OF, measures=measure_columns()
        )
    )


def profile_dates(rows: DataFrame, tables: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the range, future-date count and recent active days of each date-like column over live rows."""
    return date_profile_from_statistics(
        compute_column_statistics(rows, tables, as_of, dates=date_candidates())
    )


def select_event_date_column(tables: DataFrame, dates: DataFrame) -> DataFrame:
    """Add `picked_column`: the table's `proposal` unless the date profile invalidates it, else the best match by name.

    A column is valid if its dates are neither epoch placeholders nor mostly in the future. Static tables get null.
    """
    validation_results = dates.groupBy(*TABLE_KEY).agg(
        F.expr("collect_list(column_name) AS profiled"),
        F.expr(
            """collect_list(column_name)
               FILTER (WHERE max_date >= DATE '2000-01-01' AND 2 * future_count < date_count) AS valid"""
        ),
    )
    column_names = F.col("column_list.column_name")
    proposal = F.col("proposal")

    def is_valid(name: Column) -> Column:
        return F.array_contains("valid", name)

    is_rejected = F.array_contains("profiled", proposal) & ~is_valid(proposal)
    accepted_proposal = F.when(
        F.array_contains(column_names, proposal)
        & ~is_technical(proposal)
        & ~is_rejected.eqNullSafe(True),
        proposal,
    )

    def match_ignoring_case(known_name: Column) -> Column:
        return F.filter(
            F.reverse(column_names), lambda name: F.lower(name) == known_name
        )

    priority_matches = F.flatten(
        F.transform(F.lit(list(EVENT_DATE_NAMES)), match_ignoring_case)
    )
    suffix_matches = F.filter(
        column_names, lambda name: F.lower(name).endswith("date") & ~is_audit(name)
    )
    fallbacks = F.when(
        (F.size(priority_matches) == 0) & (F.size(suffix_matches) == 1), suffix_matches
    ).otherwise(priority_matches)
    selected_column = F.when(
        ~F.col("is_static"),
        F.coalesce(accepted_proposal, F.get(F.filter(fallbacks, is_valid), 0)),
    )
    return tables.join(validation_results, TABLE_KEY, "left").select(
        *tables.columns, selected_column.alias("picked_column")
    )
