"""Tests for which warehouse export files a job reads. All file corruption here is synthetic."""

import gzip
import json
import os
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import orc

from tests.exports import select_sorted
from tidemark.plans.alerts.jobs import idle_sinks
from tidemark.sources.damage import FaultTolerantReader
from tidemark.sources.workspace import Workspace

PARTITION_COLUMNS = ["database_name", "table_name"]
WATCH_CONFIG = {"cadence_minutes": 60, "active": True, "auto_discovered": False}


def corrupt_file(path: Path, column: str | None = None) -> None:
    """Overwrite a file, or one Parquet column chunk, so that reading it fails. File size and mtime are preserved."""
    content = bytearray(path.read_bytes())
    file_stat = path.stat()
    start, size = 0, len(content)
    if column:
        chunk = (
            pq.read_metadata(path)
            .row_group(0)
            .column(pq.read_schema(path).names.index(column))
        )
        start = chunk.dictionary_page_offset or chunk.data_page_offset
        size = chunk.total_compressed_size
    content[start : start + size] = b"\xff" * size
    path.write_bytes(content)
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


WRITERS = {
    "parquet": pq.write_table,
    "orc": lambda table, path: orc.write_table(table, path, compression="zlib"),
    "json": lambda table, path: path.write_text(
        "\n".join(map(json.dumps, table.to_pylist())) + "\n"
    ),
}
CORRUPTIONS = {
    "overwritten": lambda content: b"\xff" * len(content),
    "cut": lambda content: content[:-10],
    "footer": lambda content: content[:-200] + b"\xff" * 170 + content[-30:],
}


@pytest.mark.parametrize("file_format", WRITERS)
def test_detects_corrupt_files_in_one_pass_without_flagging_empty_files(
    spark, tmp_path, file_format
):
    export_dir = tmp_path / f"mirror_rows.{file_format}"
    export_dir.mkdir()
    table = pa.Table.from_pylist(
        [
            {"database_name": "shop", "table_name": "orders", "quantity": n}
            for n in range(100)
        ]
    )
    WRITERS[file_format](table, export_dir / "whole")
    WRITERS[file_format](table.slice(0, 0), export_dir / "without-rows")
    corruptions_by_file = {
        f"{name}-{n}": corrupt
        for name, corrupt in CORRUPTIONS.items()
        for n in range(4)
    }
    for name, corrupt in corruptions_by_file.items():
        (export_dir / name).write_bytes(corrupt((export_dir / "whole").read_bytes()))

    reader = FaultTolerantReader(Workspace(spark, str(tmp_path)))
    attempts = []
    total_df = reader.compute(
        lambda df: attempts.append(1) or df.selectExpr("sum(quantity) AS n"),
        lambda: ["quantity"],
    )
    assert (select_sorted(total_df, "n"), len(attempts)) == ([4950], 2)
    assert [Path(path).name for path in reader.damaged_files] == sorted(
        corruptions_by_file
    )


def test_detects_gzip_files_truncated_at_any_offset_in_one_pass(spark, tmp_path):
    export_dir = tmp_path / "mirror_rows.json"
    export_dir.mkdir()
    rows = (
        {"database_name": "shop", "table_name": "orders", "quantity": n}
        for n in range(5000)
    )
    intact = gzip.compress("".join(f"{json.dumps(row)}\n" for row in rows).encode())
    truncated = {
        f"cut-{size}.gz": intact[:size]
        for size in (5, 30, len(intact) // 3, len(intact) // 2, len(intact) - 20)
    }
    for name, content in {
        "whole.gz": intact,
        "joined.gz": intact * 2,
        "empty.gz": gzip.compress(b""),
        **truncated,
    }.items():
        (export_dir / name).write_bytes(content)

    reader = FaultTolerantReader(Workspace(spark, str(tmp_path)))
    attempts = []
    total_df = reader.compute(
        lambda df: attempts.append(1) or df.selectExpr("sum(quantity) AS n"),
        lambda: ["quantity"],
    )
    assert (select_sorted(total_df, "n"), len(attempts)) == ([3 * sum(range(5000))], 2)
    assert [Path(path).name for path in reader.damaged_files] == sorted(truncated)
