"""Helpers for building small test exports. All names, log entries and response bodies in the tests are synthetic."""

import itertools
import json
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import NOW, ago, sorted_tuples
from tidemark.plans import sql
from tidemark.sources import schemas

EXPORT_NAMES = (
    "log_entries",
    "metric_points",
    "job_executions",
    "service_registry",
    "service_health",
    "alert_queue",
    "billing_export",
    "api_responses",
    "mirror_rows",
    "warehouse_tables",
    "table_catalog",
    "check_results",
    "view_definitions",
    "annotation_addenda",
)

# Schema of the unioned tables of a retail warehouse. The jobs infer these columns from the files.
MIRROR_ROWS_SCHEMA = """
    database_name string, table_name string, order_id bigint, line_no int, customer_id bigint, platform string,
    brand string, channel string, order_status string, item_category string, campaign_name string, salesdate string,
    report_date string, postingdate date, due_date date, created_at timestamp, net_sales string,
    gross_sales decimal(14, 2), quantity int, is_return boolean, remark string,
    _peerdb_version bigint, _peerdb_is_deleted tinyint, _peerdb_synced_at timestamp
"""

_ORDERS_TABLE = {"database_name": "shop", "table_name": "orders"}
_DEFAULTS = {
    "log_entries": {
        "ts": ago(minutes=10),
        "received_at": NOW,
        "kind": "service",
        "service_name": "web",
    },
    "metric_points": {"series_id": 1, "resource_name": "web", "ts": NOW},
    "job_executions": {"job_name": "nightly", "create_time": ago(hours=1)},
    "service_registry": {"platform": "service", "region": "north", "active": True},
    "service_health": {
        "service_name": "web",
        "collected_at": ago(hours=1),
        "platform": "service",
        "region": "north",
    },
    "alert_queue": {
        "alert_type": "job_failed",
        "severity": "warn",
        "message": "made up",
        "fired_at": ago(minutes=30),
    },
    "billing_export": {
        "cost_source": "cloud",
        "export_time": NOW,
        "currency_conversion_rate": 1,
    },
    "api_responses": {
        "subject": "vendor",
        "fetched_at": ago(minutes=5),
        "http_status": 200,
    },
    "mirror_rows": _ORDERS_TABLE,
    "warehouse_tables": {**_ORDERS_TABLE, "engine": "MergeTree", "column_list": []},
    "table_catalog": {
        **_ORDERS_TABLE,
        "authoritative": False,
        "conflict_type": "none",
        "is_static": False,
        "monitor_frequency_weeks": 1,
        "requires_dedup": False,
        "retired": False,
        "review_status": "confirmed",
        "updated_by": "llm",
    },
    "check_results": {
        **_ORDERS_TABLE,
        "run_ts": ago(days=1),
        "check_type": "freshness",
        "status": "ok",
    },
    "view_definitions": {"database_name": "shop", "defined_at": NOW},
    "annotation_addenda": {**_ORDERS_TABLE, "written_at": NOW},
}
_ID_COLUMNS = {
    "log_entries": ("log_id", int),
    "api_responses": ("response_id", int),
    "check_results": ("result_id", int),
    "view_definitions": ("definition_id", int),
    "annotation_addenda": ("addendum_id", int),
    "alert_queue": ("alert_id", "alert-{}".format),
    "job_executions": ("execution_name", "run-{}".format),
}
_JSON_COLUMNS = ("body", "observed", "json_payload", "context_json")

VERSIONED_TABLE_CONFIG = {
    "requires_dedup": True,
    "dedup_key": ["order_id"],
    "version_col": "_peerdb_version",
    "delete_col": "_peerdb_is_deleted",
}


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(
            MIRROR_ROWS_SCHEMA
            if name == "mirror_rows"
            else getattr(schemas, name.upper())
        )
    )


def columns(**column_types: str) -> list[dict]:
    """Build a `column_list` value from column names and types."""
    return [
        {"column_name": name, "column_type": column_type}
        for name, column_type in column_types.items()
    ]


def request_log_entry(
    status: int | None, url: str = "/pay", latency: str = "0.1s", **fields
) -> dict:
    """Build an HTTP request log entry."""
    return {
        "http_request": {
            "method": "GET",
            "url": url,
            "status": status,
            "latency": latency,
        },
        **fields,
    }


def error(text: str, **fields) -> dict:
    """Build an application error log entry."""
    return {"severity": "ERROR", "text_payload": text, **fields}


def select_sorted(data: pa.Table | DataFrame, *column_names: str) -> list:
    """Return the selected columns as sorted tuples, or as sorted scalars if only one column is selected."""
    table = (
        data.select(*column_names).toArrow()
        if isinstance(data, DataFrame)
        else data.select(list(column_names))
    )
    sorted_rows = sorted(
        sorted_tuples(table),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if len(column_names) == 1 else sorted_rows
