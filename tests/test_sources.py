"""Tests for output directory guarantees, alternative input formats, warehouse export and the CLI."""

import json
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.exports import select_sorted
from tests.support import NOW, ago
from tidemark import session
from tidemark.plans.alerts import jobs as alerts
from tidemark.plans.catalog import jobs as catalog
from tidemark.plans.cdc import jobs as cdc
from tidemark.plans.profiling import jobs as profiling
from tidemark.sources.files import HadoopFileSystem
from tidemark.sources.tables import Table
from tidemark.sources.warehouse import (
    MonitoredTable,
    list_catalog_tables,
    export_warehouse,
)

READINGS_TABLE = Table("readings", ("name", "ts"), "ts")
NAMES_TABLE = Table("names", ("name",))


def make_readings_df(spark, value: int, *days_ago: float):
    return spark.createDataFrame(
        [("a", ago(days=days), value) for days in days_ago],
        "name string, ts timestamp, value int",
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = session.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_checkpoint_scope_deletes_only_its_own_checkpoints_on_failure(spark):
    def write_checkpoint():
        return session.materialize(spark.range(1, numPartitions=1)).inputFiles()[0]

    outer_path = write_checkpoint()
    with pytest.raises(RuntimeError, match="made-up stop"), session.checkpoint_scope(
        spark
    ):
        scoped_paths = [
            write_checkpoint(),
            *session.run_concurrently(spark, write_checkpoint, write_checkpoint),
        ]
        assert all(map(HadoopFileSystem(spark).exists, scoped_paths))
        raise RuntimeError("made-up stop")
    assert list(
        map(
            HadoopFileSystem(spark).exists,
            [outer_path, *scoped_paths, write_checkpoint()],
        )
    ) == [True, False, False, False, True]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.create_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "step"
        )


def test_union_successful_parts_raises_when_all_parts_fail(spark):
    with pytest.raises(session.SPARK_ERRORS):
        session.union_successful_parts(
            spark, {"only": lambda: spark.range(1).select("no_such_column")}
        )


def test_missing_input_dir_raises_instead_of_returning_empty_report(spark, tmp_path):
    assert alerts.alert_feed(spark, tmp_path).count() == 0
    with pytest.raises(FileNotFoundError):
        alerts.alert_feed(spark, tmp_path / "typo")


def test_reads_json_lines_exports(spark, tmp_path):
    alert = {
        "alert_id": "a",
        "severity": "warn",
        "fired_at": "2024-01-31T00:00:00Z",
        "undeclared": 1,
    }
    (tmp_path / "alert_queue.json").write_text(json.dumps(alert))
    assert select_sorted(
        alerts.alert_feed(spark, tmp_path), "alert_id", "fired_at"
    ) == [("a", NOW)]


def test_exports_profiles_and_catalogs_arbitrary_dataframes(spark, tmp_path):
    schema = "id int, rev int, gone boolean, `Net. Amount` double, kind string"
    orders_df = spark.createDataFrame(
        [(1, 1, False, 2.5, "x"), (1, 2, False, -1.0, "y")], schema
    )
    spark.sql(f"CREATE DATABASE made_up LOCATION '{tmp_path}/made_up'")
    spark.sql(
        "CREATE VIEW made_up.days AS SELECT DATE '2024-01-05' AS day, 'first' AS id"
    )
    monitored_table = MonitoredTable(
        "shop",
        "orders",
        orders_df,
        key=["id"],
        version_column="rev",
        delete_column="gone",
        enum_columns=["kind"],
    )
    export_warehouse(
        spark,
        [monitored_table, *list_catalog_tables(spark, ["made_up"])],
        str(tmp_path),
    )

    inventory = select_sorted(
        catalog.table_inventory(spark, tmp_path), "table_name", "engine", "total_rows"
    )
    assert inventory == [("days", "View", 1), ("orders", "ReplacingMergeTree", 2)]
    assert select_sorted(
        profiling.measure_profile(spark, tmp_path), "column_name", "value_sum"
    ) == [
        ("Net. Amount", 1.5),
        ("id", 2),
    ]
    assert select_sorted(
        profiling.date_profile(spark, tmp_path), "column_name", "max_date"
    ) == [("day", date(2024, 1, 5))]
    assert select_sorted(
        profiling.safe_value_samples(spark, tmp_path), "sample_value"
    ) == ["x", "y"]

    catalog.catalog_discovery_run(spark, tmp_path, tmp_path / "out", infer_missing=True)
    current_df = cdc.cdc_current_rows(
        spark, tmp_path, tmp_path / "out", columns=["kind"], tie_breakers=[]
    )
    assert select_sorted(current_df, "record_key", "row_version", "kind") == [
        ("1", 2, "y")
    ]


def test_export_preserves_numeric_and_path_like_names(spark, tmp_path):
    df = spark.range(1).toDF("order_id")
    export_warehouse(
        spark,
        [MonitoredTable("007", name, df) for name in ("a/b=c %41", "Lager Süd")],
        str(tmp_path),
    )
    actual = select_sorted(
        cdc.deduped_totals(spark, tmp_path), "database_name", "table_name", "row_count"
    )
    assert actual == [("007", "Lager Süd", 1), ("007", "a/b=c %41", 1)]
