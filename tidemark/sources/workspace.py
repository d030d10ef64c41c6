"""Job I/O: read exports from an input directory, and read and write the monitor's tables in an output directory."""

import logging
import re
import threading
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructType

from tidemark.functions.clock import utc_day, utc_midnight
from tidemark.functions.names import quote_identifier
from tidemark.operators.relational.upsert import upsert
from tidemark.session import apply_job_defaults, create_scratch_path
from tidemark.sources.changes import PendingChange, ChangeSet
from tidemark.sources.files import HadoopFileSystem
from tidemark.sources.store import (
    ALL_TIME,
    NO_TIME,
    Span,
    Spans,
    Store,
    Written,
    span_bounds,
)
from tidemark.sources.tables import Export, Table

log = logging.getLogger(__name__)

EXPORT_FORMATS = ("parquet", "orc", "json")
# For JSON: fail on malformed records instead of returning null rows, and parse timestamps without an offset as UTC.
EXPORT_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}


class Workspace:
    """Table access for a single job run.

    As a context manager, it publishes all of the run's writes atomically when the block exits without an error.
    Without an `output_dir` it is a dry run: output goes under `spark.checkpoint.dir` and is not visible to later runs.

    Runs may be concurrent. If another run publishes a table first, this run's appends, upserts and reports on that
    table are retried against the new version, as is every `redoable` change that read or wrote it. A run that did a
    blind append or replaced the table in any other way fails instead.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        apply_job_defaults(spark)
        self.spark, self.is_trial = spark, not output_dir
        self._input_dir = str(input_dir).rstrip("/")
        self._files = HadoopFileSystem(spark)
        if not self._files.exists(self._input_dir):
            raise FileNotFoundError(f"There is no input folder {input_dir}.")
        self._store = Store(spark, str(output_dir), self._redo) if output_dir else None
        self._changes = ChangeSet()
        self._lock = threading.Lock()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.publish()

    def publish(self) -> None:
        """Commit all pending writes, making them visible to later runs."""
        self.store.publish()
        self._changes.clear()

    def redoable[Result](
        self, apply_change: Callable[[], Result]
    ) -> PendingChange[Result]:
        """Apply a change, and retry it at publish time if another job modified a table that it read or wrote.

        The callback must `read` those tables on every attempt. Do expensive work that doesn't depend on them first.
        """
        return self._changes.make(apply_change)

    @property
    def store(self) -> Store:
        with self._lock:
            if self._store is None:
                self._store = Store(
                    self.spark, create_scratch_path(self.spark, "output")
                )
            return self._store

    def holds(self, table: Table) -> bool:
        """Return whether any job has written the table."""
        return self._store is not None and table.name in self._store

    def version(self, table: Table) -> list[str]:
        """Return a version token that changes with every write to the table that is visible to this run."""
        return self.store.paths(table.name)

    def locate(self, export: Export) -> tuple[str, str] | None:
        """Return the path and format of an export, or None if it is not in the input directory."""
        candidates = (
            (f"{self._input_dir}/{export.name}.{fmt}", fmt) for fmt in EXPORT_FORMATS
        )
        return next(
            ((path, fmt) for path, fmt in candidates if self._files.exists(path)), None
        )

    def read_export(self, export: Export, **options: str) -> DataFrame:
        """Read the raw export, ignoring anything that jobs have stored since."""
        reader = self.spark.read.options(**EXPORT_OPTIONS | options)
        if export.schema:
            reader = reader.schema(export.schema)
        location = self.locate(export)
        if location is None and export.optional:
            return reader.parquet()
        return _load_export(reader, export, *(location or self._usual_place(export)))

    def read_export_file(self, export: Export, path: str) -> DataFrame:
        """Read a single `path` from `export_files`, including its partition columns."""
        base_path, fmt = self.locate(export)
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        return _load_export(
            self.spark.read.options(**EXPORT_OPTIONS, basePath=base_path),
            export,
            escaped_path,
            fmt,
        )

    def export_files(self, export: Export) -> DataFrame:
        """Return one row per export file, with its partition columns. Files are opened only if `content` is read."""
        path, _ = self.locate(export) or self._usual_place(export)
        return _load_export(self.spark.read, export, path, "binaryFile")

    def read(
        self,
        table: Table,
        since: datetime | None = None,
        within: Span | Spans = ALL_TIME,
    ) -> DataFrame:
        """Read the stored table, falling back to its export.

        `since` and `within` only prune directories; they do not filter rows.
        """
        self._changes.note_read(table.name)
        if self.holds(table):
            return self.store.read(table.name, Span.since(since) if since else within)
        if table.schema:
            return self.spark.read.schema(table.schema).parquet()
        if table.export is None:
            raise LookupError(f"No job has written {table.name} yet.")
        df = self.read_export(table.export)
        return table.shape(df) if table.shape else df

    def replace(
        self,
        table: Table,
        df: DataFrame,
        since: datetime | None = None,
        within: Span | Spans = ALL_TIME,
    ) -> DataFrame:
        """Overwrite the rows that `read` returns for the same `since` or `within`, and return the written rows."""
        self._changes.check_replaceable(table.name)
        return self._write(table, df, Span.since(since) if since else within).rows

    def add(self, table: Table, df: DataFrame) -> Written:
        """Append rows without checking for existing keys (a blind append)."""
        return self._write(table, df)

    def append(
        self,
        table: Table,
        df: DataFrame,
        timestamp: datetime | None = None,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Written:
        """Append only the rows whose key is not in the table yet, so that loads are idempotent.

        The key lookup covers only the days present in `df`. If all rows share one `timestamp`, pass it to avoid an
        extra scan. `prepare` runs on the new rows only, and can fill in columns beyond their key and time.
        """

        def append_new_rows() -> Written:
            if not self.holds(table) and table.export is None:
                return self._write(table, prepare(df))
            existing_df, _ = self._split(table, self._spans(table, df, timestamp))
            new_df = prepare(
                df.join(existing_df.select(*table.key), list(table.key), "left_anti")
            )
            new_df = self._conform(table, new_df, existing_df.schema)
            return self._write(
                table,
                new_df if self.holds(table) else self.read(table).unionByName(new_df),
            )

        return self.redoable(append_new_rows).result

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        update: Sequence[str] | None = None,
        timestamp: datetime | None = None,
    ) -> None:
        """Insert rows with new keys. For existing keys, overwrite the `update` columns (default: all in `df`)."""

        def merge_rows() -> Written:
            if not self.holds(table) and table.export is None:
                return self._write(table, df)
            spans = self._spans(table, df, timestamp)
            existing_df, unaffected_df = self._split(table, spans)
            incoming_df = self._conform(table, df, existing_df.schema)
            merged_df = upsert(
                existing_df,
                incoming_df,
                table.key,
                df.columns if update is None else update,
            )
            return self._write(table, merged_df.unionByName(unaffected_df), spans)

        self.redoable(merge_rows)

    def amend(self, table: Table, inserts_df: DataFrame, deletes_df: DataFrame) -> None:
        """Apply inserts and deletes, rewriting only the directories that may contain the deleted rows."""
        if spans := self._spans(table, deletes_df, None):
            existing_df = self.read(table, within=spans)
            inserts_df = existing_df.exceptAll(
                deletes_df.select(*existing_df.columns)
            ).unionByName(inserts_df)
        self._write(table, inserts_df, spans)

    def compact(self, table: Table, within: Span = ALL_TIME) -> None:
        """Compact a history table, or a time range of it, into one directory per day.

        Days that are already in a single directory are neither read nor rewritten, and jobs may append concurrently.
        """
        if table.timed_by is None:
            raise ValueError(f"{table.name} is not a history.")

        def compact_days() -> None:
            if fragmented_days := self.store.scattered_days(table.name, within):
                self.replace(
                    table,
                    self.read(table, within=fragmented_days),
                    within=fragmented_days,
                )

        self.redoable(compact_days)

    def report(self, name: str, df: DataFrame) -> None:
        """Write a run's skipped or rejected rows to the table `name`, and log the row count if there are any."""

        def write_report() -> None:
            observation = Observation()
            self._write(
                Table(name),
                df.observe(observation, F.count("*").alias("rows")),
                ALL_TIME,
            )
            if observation.get["rows"]:
                log.warning(
                    "%s: %d, listed in %s",
                    name,
                    observation.get["rows"],
                    self.store.paths(name)[0],
                )

        self.redoable(write_report)

    def report_errors(self, name: str, errors: Mapping[str, str]) -> None:
        """Write the errors from a run's failed parts to the table `name`, overwriting those of any earlier run."""
        if errors or name in self.store:
            self.report(
                name,
                self.spark.createDataFrame(
                    list(errors.items()), "part string, error string"
                ),
            )

    def _usual_place(self, export: Export) -> tuple[str, str]:
        return f"{self._input_dir}/{export.name}.parquet", "parquet"

    def _redo(self, changed_tables: set[str]) -> set[str]:
        return self._changes.redo(changed_tables, self.store.revert)

    def _split(self, table: Table, spans: Spans) -> tuple[DataFrame, DataFrame]:
        """Return the existing rows that may share a key with new rows in `spans`, and the rest of their directories."""
        df = self.read(table, within=spans)
        in_range = F.lit(True)
        if table.timed_by:
            in_range = _get_time_column(table, df).between(
                *(F.timestamp_micros(F.lit(ts)) for ts in spans.hull[:2])
            )
        return df.filter(in_range), df.filter(~in_range)

    def _write(
        self, table: Table, df: DataFrame, replacing: Span | Spans = NO_TIME
    ) -> Written:
        previous_state = self.holds(table), self.version(table)
        write_result = self._write_folders(table, df, replacing)
        if previous_state != (True, self.version(table)):
            self._changes.note_write(table.name)
        return write_result

    def _write_folders(
        self, table: Table, df: DataFrame, replacing: Span | Spans
    ) -> Written:
        time_col = _get_time_column(table, df) if table.timed_by else None
        if time_col is None or table.by_bucket:
            return self.store.write(
                table.name, df, time_col, replacing=replacing, by_bucket=table.by_bucket
            )
        # Partition rewritten rows by day too, so that the next change to them rewrites at most one day.
        by_day = table.by_day or bool(self.store.paths(table.name, replacing))
        if by_day:
            # Rebalance to write few files per day, while still splitting a day that is too large for one task.
            df = (
                df.withColumn("_day", utc_day(time_col))
                .hint("rebalance", "_day")
                .drop("_day")
            )
        return self.store.write(table.name, df, time_col, by_day, replacing)

    def _spans(self, table: Table, df: DataFrame, timestamp: datetime | None) -> Spans:
        """Return the time range of the rows for each day (and bucket, if bucketed) present in `df`."""
        if table.timed_by is None:
            return Spans([ALL_TIME])
        if timestamp is not None:
            return Spans([Span.at(timestamp)])
        time_col = _get_time_column(table, df)
        keys = ["bucket"] if table.by_bucket else []
        bounds_df = (
            df.groupBy(utc_day(time_col), *keys)
            .agg(*span_bounds(time_col))
            .select("first", "last", *keys)
        )
        return Spans(Span(*row) for row in bounds_df.collect())

    def _conform(self, table: Table, df: DataFrame, schema: StructType) -> DataFrame:
        """Cast `df` to the table's schema, filling missing columns with null.

        Numeric values that overflow also become null, and the original rows are reported in `<table>_overflows`.
        """
        dtypes = {field.name: field.dataType for field in df.schema}
        cols = {
            field.name: (
                F.col(quote_identifier(field.name))
                if field.name in dtypes
                else F.lit(None)
            )
            for field in schema
        }
        overflow_checks = [
            cols[field.name].isNotNull()
            & cols[field.name].try_cast(field.dataType).isNull()
            for field in schema
            if isinstance(field.dataType, NumericType)
            and dtypes.get(field.name, field.dataType) != field.dataType
        ]
        if (
            overflow_checks
            and not (
                overflow_df := df.filter(F.array_max(F.array(*overflow_checks)))
            ).isEmpty()
        ):
            self.report(f"{table.name}_overflows", overflow_df)
        return df.select(
            *(
                cols[field.name].try_cast(field.dataType).alias(field.name)
                for field in schema
            )
        )


def _load_export(
    reader: DataFrameReader, export: Export, path: str, file_format: str
) -> DataFrame:
    df = reader.load(path, file_format)
    # Spark infers partition column types, and would read a table named '007' as the number 7.
    mistyped_columns = [
        name
        for name, dtype in df.dtypes
        if name in export.partitioned_by and dtype != "string"
    ]
    if mistyped_columns:
        return reader.schema(
            df.withColumns(dict.fromkeys(mistyped_columns, F.lit(""))).schema
        ).load(path, file_format)
    return df


def _get_time_column(table: Table, df: DataFrame) -> Column:
    is_date = isinstance(df.schema[table.timed_by].dataType, DateType)
    return utc_midnight(table.timed_by) if is_date else F.col(table.timed_by)
