"""Read the combined rows of all warehouse tables while tolerating corrupt files."""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import orc, parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from tidemark.functions.names import TABLE_KEY, quote_identifier
from tidemark.session import SPARK_ERRORS, materialize
from tidemark.sources import tables
from tidemark.sources.workspace import Workspace

log = logging.getLogger(__name__)

FILE_PATH = "_metadata.file_path"
# A file with no rows contains little more than its schema.
MAX_EMPTY_FILE_BYTES = 16 << 20
# The corruption scan loads each compressed file into memory. A truncated file above this size costs an extra retry.
MAX_UNPACKED_FILE_BYTES = 64 << 20

# Codec for each compressed text file extension.
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
_FAILED_FILE_PATTERN = re.compile(
    r"\[FAILED_READ_FILE[^]]*] Encountered error while reading file (\S+)\.\s"
)


def _parse_table_from_path(path: str) -> tuple[str | None, ...]:
    """Parse the database and table names from a file's partition directories, using None for missing values."""
    partition_values = dict(
        part.split("=", 1) for part in unquote(path).split("/")[:-1] if "=" in part
    )
    return tuple(
        unquote(partition_values[name], "latin-1") if name in partition_values else None
        for name in TABLE_KEY
    )


def matches_any_path(path_col: str, paths: Iterable[str]) -> Column:
    """Check whether `path_col` is in `paths`, ignoring URI scheme and authority. On `FILE_PATH`, this prunes files."""
    return F.regexp_replace(path_col, "^[^/]*(//[^/]*)?", "").isin(
        [urlsplit(path).path for path in paths]
    )


def _infer_readable_schema(workspace: Workspace, export: tables.Export) -> StructType:
    """Merge the schemas of an export's readable files, or use the first one if Spark cannot skip a corrupt footer."""
    try:
        return workspace.read_export(
            export, mergeSchema="true", ignoreCorruptFiles="true", mode="DROPMALFORMED"
        ).schema
    except SPARK_ERRORS:
        for file in workspace.export_files(export).select("path").toLocalIterator():
            with suppress(*SPARK_ERRORS):
                return workspace.read_export_file(export, file.path).schema
        raise


def _has_empty_footer(file_format: str) -> Column:
    """Check whether a Parquet or ORC file's `content` has a valid footer with a row count of zero.

    Spark skips both empty and corrupt files, so a scan alone cannot distinguish them.
    """

    def is_empty(reader: pa.BufferReader) -> bool:
        try:
            return (
                orc.ORCFile(reader).nrows
                if file_format == "orc"
                else parquet.read_metadata(reader).num_rows
            ) == 0
        except (pa.ArrowException, OSError):
            return False

    @F.arrow_udf("boolean")
    def is_empty_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [is_empty(pa.BufferReader(content.as_buffer())) for content in contents],
            pa.bool_(),
        )

    return is_empty_udf("content")


def _find_corrupt_archives(files_df: DataFrame) -> DataFrame:
    """Return compressed files that cannot be fully decompressed. A permissive scan silently reads fewer rows."""

    def can_decompress(content: pa.Buffer, extension: str) -> bool:
        try:
            with pa.CompressedInputStream(
                pa.BufferReader(content), _CODECS[extension]
            ) as stream:
                while stream.read(1 << 20):
                    pass
        except (pa.ArrowException, OSError):
            return False
        return True

    @F.arrow_udf("boolean")
    def can_decompress_udf(contents: pa.Array, extensions: pa.Array) -> pa.Array:
        return pa.array(
            [
                can_decompress(content.as_buffer(), ext.as_py())
                for content, ext in zip(contents, extensions)
            ],
            pa.bool_(),
        )

    extension = F.substring_index(FILE_PATH, ".", -1)
    compressed_df = files_df.filter(extension.isin(*_CODECS)).filter(
        f"length <= {MAX_UNPACKED_FILE_BYTES}"
    )
    return compressed_df.filter(~can_decompress_udf("content", extension))


class FaultTolerantReader:
    """Reader for `mirror_rows` whose `rows` exclude any data found to be unreadable.

    If the export is partitioned by database and table, a corrupt file excludes its entire table but no others.
    Otherwise only that file is excluded, and the affected tables cannot be identified.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        export = tables.MIRROR_ROWS.export
        self._damaged: dict[str, str] = {}
        try:
            df = workspace.read_export(export)
        except SPARK_ERRORS:
            # The single file that Spark uses for schema inference may itself be corrupt.
            df = workspace.read_export(
                tables.Export(
                    export.name, _infer_readable_schema(workspace, export).toDDL()
                )
            )
        self.rows = self._all_rows = df

    def compute(
        self,
        query: Callable[[DataFrame], DataFrame],
        get_input_columns: Callable[[], Sequence[str]],
        file_filter: Column | str = "true",
    ) -> DataFrame:
        """Materialize `query` over the rows, excluding files or tables that cannot be read.

        The first failure triggers one scan of all files for corruption in the columns from `get_input_columns`, so any
        number of corrupt files costs a single retry. Files that the scan misses are excluded as they fail.
        `file_filter` is a predicate on `_metadata` and partition columns; files that do not match are not read.
        """
        while True:
            try:
                return materialize(query(self.rows.filter(file_filter)))
            except SPARK_ERRORS as error:
                path_match = _FAILED_FILE_PATTERN.search(str(error))
                if not path_match or urlsplit(path_match[1]).path in self._damaged:
                    raise
                self._leave_out(
                    [
                        path_match[1],
                        *(
                            []
                            if self._damaged
                            else self._search(get_input_columns(), file_filter)
                        ),
                    ]
                )

    @property
    def damaged_files(self) -> list[str]:
        """The corrupt files found so far. The driver already holds all file paths in order to plan the scan."""
        return sorted(self._damaged.values())

    @property
    def untraced_files(self) -> list[str]:
        """The corrupt files whose paths do not identify a table, so they may contain rows from any table."""
        return [
            path for path in self.damaged_files if None in _parse_table_from_path(path)
        ]

    def losses(self) -> DataFrame:
        """Return one row per table known to have corrupt files, with an example path in `file`."""
        path_by_table = {
            _parse_table_from_path(path): path for path in reversed(self.damaged_files)
        }
        records = [
            (*table, path) for table, path in path_by_table.items() if None not in table
        ]
        return self._workspace.spark.createDataFrame(
            records, "database_name string, table_name string, file string"
        )

    def without_losses(self, df: DataFrame, path_col: str) -> DataFrame:
        """Filter out rows whose `path_col` refers to a corrupt file or whose table has one."""
        corrupt_tables = {
            "\0".join(table)
            for table in map(_parse_table_from_path, self.damaged_files)
            if None not in table
        }
        if corrupt_tables:
            df = df.filter(~F.concat_ws("\0", *TABLE_KEY).isin(corrupt_tables))
        return (
            df.filter(~matches_any_path(path_col, self.untraced_files))
            if self.untraced_files
            else df
        )

    def report(self, report_name: str) -> None:
        """Report the corrupt files in the table `report_name`."""
        errors = {
            tables.MIRROR_ROWS.name: f"cannot read {', '.join(self.damaged_files)}"
        }
        self._workspace.report_errors(report_name, errors if self._damaged else {})

    def _leave_out(self, paths: Sequence[str]) -> None:
        self._damaged |= {urlsplit(path).path: path for path in paths}
        log.error("Cannot read %d files, such as %s", len(self._damaged), paths[0])
        self.rows = self.without_losses(self._all_rows, FILE_PATH)

    def _search(self, columns: Sequence[str], file_filter: Column | str) -> list[str]:
        """Find files that have an invalid footer or yield fewer rows than their footer or line count indicates.

        Spark is configured to skip unreadable data. A row count decodes no columns, so a checksum forces decoding.
        Compressed JSON files have no row count metadata and are decompressed to verify their integrity.
        """
        export = tables.Export(tables.MIRROR_ROWS.name, self.rows.schema.toDDL())
        checksum_cols = [
            field.name
            for field in self.rows.schema
            if field.name in columns and isinstance(field.dataType, AtomicType)
        ]
        path_col = F.col(FILE_PATH).alias("file")
        files_df = self._workspace.export_files(tables.MIRROR_ROWS.export)

        def aggregate_by_file(mode: str, *aggregates: Column) -> DataFrame:
            readable_df = self._workspace.read_export(
                export, ignoreCorruptFiles="true", mode=mode
            )
            return readable_df.filter(file_filter).groupBy(path_col).agg(*aggregates)

        checksum = F.max(F.hash(*map(quote_identifier, checksum_cols))).alias(
            "checksum"
        )
        expected_df = aggregate_by_file("PERMISSIVE", F.count("*").alias("stated"))
        decoded_df = aggregate_by_file(
            "DROPMALFORMED", F.count("*").alias("decoded"), checksum
        )
        paths_df = files_df.filter(file_filter).select(path_col)
        counts_df = materialize(
            paths_df.join(expected_df, "file", "left").join(decoded_df, "file", "left")
        )
        suspect_counts = dict(
            counts_df.filter("stated IS NULL OR NOT decoded <=> stated")
            .select("file", "stated")
            .collect()
        )

        empty_paths, (_, file_format) = {
            path for path in suspect_counts if suspect_counts[path] is None
        }, self._workspace.locate(export)
        if empty_paths and file_format != "json":
            small_files_df = files_df.filter(
                matches_any_path(FILE_PATH, empty_paths)
            ).filter(f"length <= {MAX_EMPTY_FILE_BYTES}")
            empty_paths = {
                row.file
                for row in small_files_df.filter(_has_empty_footer(file_format))
                .select(path_col)
                .collect()
            }
        corrupt_archives = (
            _find_corrupt_archives(files_df.filter(file_filter))
            .select(path_col)
            .collect()
            if file_format == "json"
            else []
        )
        return [
            *(suspect_counts.keys() - empty_paths),
            *(row.file for row in corrupt_archives),
        ]
