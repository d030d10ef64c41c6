"""Tests for physical plan properties that matter at scale."""

import re
from collections import Counter

import pytest

from tests.exports import columns
from tidemark.operators.relational.skew import join_skewed_lookup, join_salted
from tidemark.session import apply_job_defaults


def find_file_scans(plan: str, export_name: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{export_name}.parquet" in line
    ]


def has_orders_partition_filter(scan: str) -> bool:
    return bool(re.search(r"PartitionFilters: \[[^]]*table_name#\d+ = orders", scan))


def test_skew_joins_split_hot_key_against_aggregated_lookup(standard_session):
    session = standard_session.newSession()
    apply_job_defaults(session)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id % 70, 0) AS key", "id"
    )
    lookup_df = skewed_df.groupBy("key").count()

    def max_partition_fraction(joined_df) -> float:
        partition_sizes = Counter(
            joined_df.selectExpr("spark_partition_id() AS task", "id")
            .toArrow()["task"]
            .to_pylist()
        )
        assert partition_sizes.total() == 60_000
        return max(partition_sizes.values()) / 60_000

    assert max_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.9
    assert (
        max_partition_fraction(join_skewed_lookup(skewed_df, lookup_df, ["key"])) < 0.25
    )
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    assert (
        max_partition_fraction(join_salted(skewed_df, lookup_df, ["key"], ["id"]))
        < 0.25
    )
