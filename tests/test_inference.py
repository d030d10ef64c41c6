"""Tests for annotation inference: accuracy on held-out catalog entries and behavior on hand-built tables."""

import json
import random
import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from tests.exports import columns
from tests.support import sample_data_dir
from tidemark.plans.catalog import jobs
from tidemark.plans.reconciliation.jobs import reconcile_references

CDC_COLUMN_EXPRS = (
    "1L AS _peerdb_version",
    "0Y AS _peerdb_is_deleted",
    "timestamp(NULL) AS _peerdb_synced_at",
)


def test_inference_accuracy_on_held_out_catalog_entries(standard_session, tmp_path):
    sample_dir = sample_data_dir("sf0.1")
    for name in ("warehouse_tables", "mirror_rows"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    entries = pq.read_table(f"{sample_dir}/table_catalog.parquet").sort_by(
        "database_name"
    )
    split_index = entries.num_rows // 2
    pq.write_table(entries.slice(0, split_index), tmp_path / "table_catalog.parquet")

    inferred = {
        (row.database_name, row.table_name): row
        for row in jobs.infer_table_annotations(standard_session, tmp_path).collect()
    }
    held_out = [
        (entry, inferred.get((entry["database_name"], entry["table_name"])))
        for entry in entries.slice(split_index).to_pylist()
    ]

    def accuracy(is_correct, entry_filter=lambda entry: True) -> float:
        results = [
            is_correct(entry, row)
            for entry, row in held_out
            if row and entry_filter(entry)
        ]
        assert len(results) > 100
        return sum(results) / len(results)

    assert (
        accuracy(
            lambda entry, row: row.concept == re.sub(r"_\d+$", "", entry["concept"]),
            lambda e: e["concept"],
        )
        > 0.9
    )
    assert (
        accuracy(
            lambda entry, row: row.business_key == ",".join(entry["dedup_key"]),
            lambda e: e["dedup_key"],
        )
        > 0.9
    )
    assert (
        accuracy(lambda entry, row: row.requires_dedup == entry["requires_dedup"]) > 0.9
    )
    assert accuracy(lambda entry, row: row.is_static == entry["is_static"]) > 0.9
