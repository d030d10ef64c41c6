"""Helpers for locating the sample exports and comparing results."""

import math
import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

from tidemark.functions.clock import DEFAULT_AS_OF
from tidemark.plans import sql
from tidemark.settings import HOT_KEY_ROWS

NOW = DEFAULT_AS_OF


def sample_data_dir(scale: str) -> str:
    """Return the directory of the sample exports for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def ago(**delta_kwargs: float) -> datetime:
    """Return the timestamp that is the given duration before `NOW`."""
    return NOW - timedelta(**delta_kwargs)


def hot_key_settings(row_threshold: int) -> dict[str, str]:
    """Return Spark settings that treat keys with more than `row_threshold` rows as hot.

    Partition coalescing is disabled so that even a small hot key spans several blocks.
    """
    return {
        HOT_KEY_ROWS.key: str(row_threshold),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def run_reference_sql(input_dir: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB against the exports in `input_dir`."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql.build_statement(job_name)).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return float(value) if isinstance(value, Decimal) else value


def sorted_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    rows = [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sorted(
        rows,
        key=lambda row: (
            repr([value for value in row if not isinstance(value, float)]),
            repr(row),
        ),
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def diff_tables(actual: pa.Table, expected: pa.Table) -> str:
    """Describe how two tables differ, or return an empty string if they match.

    Row order is ignored and floats are compared with a tolerance.
    """
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    actual_rows = sorted_tuples(actual)
    expected_rows = sorted_tuples(expected)
    if len(actual_rows) != len(expected_rows):
        extra = list(set(actual_rows) - set(expected_rows))[:3]
        missing = list(set(expected_rows) - set(actual_rows))[:3]
        return f"{len(actual_rows)} rows instead of {len(expected_rows)}; extra {extra}; missing {missing}"
    mismatches = [
        (row, other)
        for row, other in zip(actual_rows, expected_rows)
        if not all(map(_values_match, row, other))
    ]
    return (
        f"{len(mismatches)} rows differ, first {mismatches[0][0]} instead of {mismatches[0][1]}"
        if mismatches
        else ""
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables match, using the output of `diff_tables` as the failure message."""
    diff = diff_tables(actual, expected)
    assert not diff, diff
