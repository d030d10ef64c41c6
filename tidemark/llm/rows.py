"""Helpers for joining results back to their source documents and materializing intermediate DataFrames."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize
from tidemark.settings import BROADCAST_BYTES

# Composite key that identifies a document even if IDs are null or duplicated. Rows with equal keys get the same result.
ROW_KEY = ("doc_id", "text_hash")

# Size of one row key in the hash table of a broadcast join.
_KEY_BYTES = 80
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key() -> list[Column]:
    """Return the column expressions that compute a document's `ROW_KEY`."""
    return [F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash")]


def _join_on_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    left_hash, right_id, right_hash = (f"_{uuid.uuid4().hex}" for _ in range(3))
    renamed = results.withColumnsRenamed({"doc_id": right_id, "text_hash": right_hash})
    join_condition = F.col("doc_id").eqNullSafe(F.col(right_id)) & (
        F.col(left_hash) == F.col(right_hash)
    )
    return (
        docs.withColumn(left_hash, F.xxhash64("text"))
        .join(renamed, join_condition, how)
        .drop(left_hash, right_id, right_hash)
    )


def attach_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the non-key columns of `results` onto `docs` by row key. Unmatched documents get nulls."""
    return _join_on_row_key(
        docs.drop(*(name for name in results.columns if name not in ROW_KEY)),
        results,
        "left",
    )


def anti_join_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents with no matching row key in `rejected`, preserving all columns.

    Triggers a count of the rejected keys. If they fit within the broadcast limit, no text is shuffled; otherwise all
    text is shuffled once.
    """
    return _join_on_row_key(docs, _broadcast_keys_if_small(rejected), "left_anti")


def semi_join_rows(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return the documents with a matching row key in `selected`, preserving all columns.

    Uses the same join strategy as `anti_join_rows`.
    """
    return _join_on_row_key(docs, _broadcast_keys_if_small(selected), "left_semi")


def _broadcast_keys_if_small(df: DataFrame) -> DataFrame:
    keys = materialize_and_free_shuffle(df.select(*ROW_KEY))
    return (
        F.broadcast(keys)
        if keys.count() * _KEY_BYTES <= BROADCAST_BYTES.of(df.sparkSession)
        else keys
    )


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` and immediately delete its upstream shuffle files, so they do not accumulate on local disk."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")
