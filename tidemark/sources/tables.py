"""Definitions of all tables that jobs read or write: keys, partitioning and source exports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemark.functions.names import TABLE_KEY
from tidemark.sources import schemas


@dataclass(frozen=True)
class Export:
    """A file or directory named `<name>.<format>` in the input directory.

    If `schema` is None, it is inferred from the files. A missing `optional` export is read as an empty DataFrame.
    `partitioned_by` lists the string columns that a directory may be partitioned by.
    """

    name: str
    schema: str | None
    optional: bool = False
    partitioned_by: Sequence[str] = ()


@dataclass(frozen=True)
class Table:
    """A table in the output directory.

    Before the first write, reads return its `export` transformed by `shape`, or else an empty DataFrame with `schema`.
    History tables set `timed_by` to a timestamp or date column, so a run reads and rewrites only the affected range.
    With `by_day`, every write is partitioned by UTC day. With `by_bucket`, rows have a `bucket` column derived from
    their key, and each directory holds a single bucket.
    """

    name: str
    key: Sequence[str] = ()
    timed_by: str | None = None
    by_day: bool = False
    export: Export | None = None
    shape: Callable[[DataFrame], DataFrame] | None = None
    schema: str | None = None
    by_bucket: bool = False


def _define_export_table(name: str, schema: str, optional: bool = False) -> Table:
    return Table(name, export=Export(name, schema, optional))


def _define_history_table(
    name: str, schema: str, key_cols: Sequence[str], time_col: str
) -> Table:
    return Table(name, key_cols, time_col, export=Export(name, schema, optional=True))


def _transform_registry(export: DataFrame) -> DataFrame:
    return export.selectExpr(
        "*",
        "timestamp(NULL) AS first_listed_at",
        "timestamp(NULL) AS changed_at",
        "boolean(NULL) AS was_active",
    )


def _transform_catalog_entries(export: DataFrame) -> DataFrame:
    entries_df = export.drop(
        "target_status",
        "next_due_at",
        "segment_targets",
        "segment_values",
        "recon_rules",
        "watch",
    )
    missing_cols = {
        "description": schemas.DESCRIPTION,
        "grain": "string",
        "quirks": "array<string>",
    }
    return entries_df.selectExpr(
        "*",
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in missing_cols.items()),
    )


def _extract_targets(export: DataFrame) -> DataFrame:
    table_target_expr = "array(named_struct('variable', '', 'status', target_status))"
    return export.selectExpr(
        *TABLE_KEY,
        f"inline(concat({table_target_expr}, coalesce(segment_targets, array())))",
        "event_date_column",
        "is_static",
        "monitor_frequency_weeks",
        "expected_cadence_weeks",
        "next_due_at",
    ).filter("status IS NOT NULL")


def _extract_segment_values(export: DataFrame) -> DataFrame:
    return export.selectExpr(*TABLE_KEY, "inline(segment_values)")


def _extract_rules(export: DataFrame) -> DataFrame:
    return export.selectExpr(*TABLE_KEY, "inline(recon_rules)")


def _extract_watch_list(export: DataFrame) -> DataFrame:
    return export.filter("watch IS NOT NULL").selectExpr(*TABLE_KEY, "watch.*")


# Read-only source tables exported from external systems.
LOG_ENTRIES = _define_export_table("log_entries", schemas.LOG_ENTRIES)
METRIC_POINTS = _define_export_table("metric_points", schemas.METRIC_POINTS)
JOB_EXECUTIONS = _define_export_table("job_executions", schemas.JOB_EXECUTIONS)
BILLING_EXPORT = _define_export_table("billing_export", schemas.BILLING_EXPORT)
API_RESPONSES = _define_export_table(
    "api_responses", schemas.API_RESPONSES, optional=True
)
WAREHOUSE_TABLES = _define_export_table("warehouse_tables", schemas.WAREHOUSE_TABLES)
VIEW_DEFINITIONS = _define_export_table("view_definitions", schemas.VIEW_DEFINITIONS)
ANNOTATION_ADDENDA = _define_export_table(
    "annotation_addenda", schemas.ANNOTATION_ADDENDA, optional=True
)
MIRROR_ROWS = Table(
    "mirror_rows", export=Export("mirror_rows", None, partitioned_by=TABLE_KEY)
)

# Monitoring state tables. Each is initialized from an export of earlier state, or starts empty if there is none.
SERVICE_HEALTH = _define_history_table(
    "service_health",
    schemas.SERVICE_HEALTH,
    ("service_name", "collected_at"),
    "collected_at",
)
ALERT_QUEUE = _define_history_table(
    "alert_queue", schemas.ALERT_QUEUE, ("alert_id",), "fired_at"
)
CHECK_RESULTS = _define_history_table(
    "check_results", schemas.CHECK_RESULTS, ("result_id",), "run_ts"
)
_REGISTRY_EXPORT = Export("service_registry", schemas.SERVICE_REGISTRY, optional=True)
REGISTRY = Table(
    "service_registry",
    ("service_name",),
    export=_REGISTRY_EXPORT,
    shape=_transform_registry,
)

# The catalog export nests five tables in one row per warehouse table. Jobs store them as separate tables.
_CATALOG_EXPORT = Export("table_catalog", schemas.TABLE_CATALOG, optional=True)
CATALOG = Table(
    "catalog", TABLE_KEY, export=_CATALOG_EXPORT, shape=_transform_catalog_entries
)
TARGETS = Table(
    "monitor_targets",
    (*TABLE_KEY, "variable"),
    export=_CATALOG_EXPORT,
    shape=_extract_targets,
)
SEGMENT_VALUES = Table(
    "segment_values",
    (*TABLE_KEY, "variable", "segment_value"),
    export=_CATALOG_EXPORT,
    shape=_extract_segment_values,
)
RULES = Table(
    "reconciliation_rules",
    (*TABLE_KEY, "rule_id"),
    export=_CATALOG_EXPORT,
    shape=_extract_rules,
)
WATCH_LIST = Table(
    "watch_list", TABLE_KEY, export=_CATALOG_EXPORT, shape=_extract_watch_list
)

# Tables that exist only once a job has written them.
LOG_LINES = Table("log_lines", ("log_id",), "ts", by_day=True)
PROVIDER_STATUS = Table("provider_status", ("response_id",), "polled_at")
API_HEALTH = Table("api_health", ("provider", "window_end"), "window_end")
TRIGGERS = Table("scheduler_triggers", ("scheduler_name",))
OUTBOX = Table("outbox", ("alert_id",), "acknowledged_at")
OUTBOX_PREVIEW = Table("outbox_preview")
VENDOR_COSTS = Table(
    "vendor_costs", ("cost_source", "resource_name", "period_start"), "period_start"
)
COST_HISTORY = Table(
    "cost_history", ("cost_source", "resource_name", "period_start"), "period_start"
)
COST_DIGEST = Table("cost_digest")
FRESHNESS_HISTORY = Table("freshness_history", (*TABLE_KEY, "checked_at"), "checked_at")
FILE_WRITES = Table("file_writes", schema=schemas.FILE_WRITES)
FILE_ACTIVITY = Table("file_activity", schema=schemas.FILE_ACTIVITY)
CHECK_HISTORY = Table("check_history", ("result_id",), "run_ts", by_day=True)
INCIDENTS = Table("incidents", ("incident_id",), "open_until")
ANNOTATIONS = Table("annotations", ("response_id",))
QUARANTINE = Table("rejected_annotations", ("response_id",))
SOURCE_TYPES = Table("source_types", ("source_type",))
REVIEW_OUTCOMES = Table("review_outcomes")
PROFILED_TABLES = Table("profiled_tables", TABLE_KEY)
DATE_PROFILES = Table("date_profiles")
VALUE_SAMPLES = Table("value_samples")
SEGMENT_PROFILES = Table("segment_profiles")
MEASURE_PROFILES = Table("measure_profiles")
CATALOG_FINDINGS = Table("catalog_findings")
MEASURED_LINKS = Table("measured_links")
MEASURED_JOINS = Table("measured_joins")
CONCEPT_ROWS = Table("concept_rows")
REJECTED_CONCEPTS = Table("refused_concepts")
VIEW_LINEAGE = Table("view_lineage")

# History tables that gain a small directory on each run. The cycle jobs compact those from previous days.
RUN_HISTORIES = (
    SERVICE_HEALTH,
    ALERT_QUEUE,
    CHECK_RESULTS,
    PROVIDER_STATUS,
    API_HEALTH,
    OUTBOX,
    FRESHNESS_HISTORY,
)

# Tables used by the streaming jobs.
COUNTED_LINES = Table("counted_lines", ("log_id",), "ts", by_day=True)
HOURLY_COUNTS = Table(
    "hourly_counts", timed_by="window_start", by_day=True, schema=schemas.HOURLY_COUNTS
)
ERROR_LINES = Table("error_lines", ("log_id",), "ts", by_day=True)
ERROR_BURSTS = Table(
    "error_bursts", timed_by="ended_at", by_day=True, schema=schemas.ERROR_BURSTS
)
ALERT_CANDIDATES = Table("alert_candidates", timed_by="fired_at", by_bucket=True)
EMITTED_ALERTS = Table(
    "emitted_alerts", timed_by="fired_at", schema=schemas.EMITTED_ALERTS, by_bucket=True
)
SCOPED_RESULTS = Table("scoped_results", timed_by="run_ts", by_bucket=True)
INCIDENT_EVENTS = Table(
    "incident_events",
    timed_by="event_at",
    schema=schemas.INCIDENT_EVENTS,
    by_bucket=True,
)
OPEN_INCIDENT_EVENTS = Table(
    "open_incident_events", schema=schemas.INCIDENT_EVENTS, by_bucket=True
)
SEGMENT_ACTIVITY = Table("segment_activity", schema=schemas.SEGMENT_ACTIVITY)
SEGMENT_VERDICTS = Table("segment_verdicts")
CURRENT_ROWS = Table("current_rows")
