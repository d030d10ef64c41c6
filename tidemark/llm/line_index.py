"""Incremental index of the line hashes in a corpus, stored as levels of sorted runs like an LSM tree."""

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.files import HadoopFileSystem

_RUN_SCHEMA = "line_hash binary, n_docs bigint, keeper bigint"
# Lets Spark use the sort order of a bucketed table, provided that each bucket has a single file.
_BUCKET_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def _merge_runs(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two runs with a sort-merge join that reuses the stored order of each bucket."""
    joined_df = older.join(
        newer.toDF("line_hash", "more_docs", "other_keeper").hint("merge"),
        "line_hash",
        "full",
    )
    n_docs_expr = "coalesce(n_docs, 0) + coalesce(more_docs, 0) AS n_docs"
    return joined_df.selectExpr(
        "line_hash", n_docs_expr, "greatest(keeper, other_keeper) AS keeper"
    )


class LineIndex:
    """Tracks each line's document count (exact up to at least `min_docs`) and the largest `doc_id` that contains it.

    Each batch adds a run at level 0, and `fanout` runs at one level are compacted into one run at the next. Runs are
    Parquet tables with identical bucketing and sort order, so joining them to a batch or to each other does not
    shuffle or sort them.

    Each batch commits a numbered manifest of the runs under `index_dir`, so a failed batch leaves the index unchanged.
    A reopened index keeps its original `min_docs` and `buckets`; the latter defaults to `spark.sql.shuffle.partitions`.
    Superseded runs are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        min_docs: int = 3,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("Compaction needs a fanout of at least 2.")
        self._spark = spark
        self._folder = index_dir.rstrip("/")
        self._fanout = fanout
        self._files = HadoopFileSystem(spark)
        if spark.conf.get(_BUCKET_ORDERING_CONF, None) is None:
            spark.conf.set(_BUCKET_ORDERING_CONF, "true")
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._state = {
            "min_docs": min_docs,
            "buckets": buckets,
            "batches": [],
            "levels": [],
        }
        if manifests := self._files.names(f"{self._folder}/listings"):
            self._state = json.loads(
                self._files.read_text(f"{self._folder}/listings/{manifests[-1]}")
            )

    @property
    def runs_per_level(self) -> list[int]:
        return [len(runs) for runs in self._state["levels"]]

    def add(self, batch_name: str, occurrences_df: DataFrame) -> None:
        """Index the `doc_id` and `line_hash` rows of new documents. Does nothing if `batch_name` was already added.

        The new run omits lines that cannot affect the result: those that an existing run already records as common
        and with a larger id. Adding batches in descending id order is therefore the most efficient.
        """
        if batch_name in self._state["batches"]:
            return
        line_docs_df = occurrences_df.select(
            "line_hash", F.col("doc_id").cast("bigint").alias("keeper")
        ).distinct()
        counts_df = line_docs_df.groupBy("line_hash").agg(
            F.count("*").alias("n_docs"), F.max("keeper").alias("keeper")
        )
        updates_df = counts_df.repartition(self._state["buckets"], "line_hash")
        for run_name in sum(self._state["levels"], []):
            common_df = self._read(run_name).filter(
                F.col("n_docs") >= self._state["min_docs"]
            )
            common_df = common_df.selectExpr(
                "line_hash AS settled_hash", "keeper AS settled_keeper"
            )
            is_redundant = F.expr(
                "line_hash = settled_hash AND keeper <= settled_keeper"
            )
            updates_df = updates_df.join(
                common_df.hint("merge"), is_redundant, "left_anti"
            )
        batches = [*self._state["batches"], batch_name]
        state = {
            **self._state,
            "batches": batches,
            "levels": self._levels_with(self._write(updates_df)),
        }
        self._files.create_text(
            f"{self._folder}/listings/{len(batches):010d}.json", json.dumps(state)
        )
        self._state = state

    def common_lines(self) -> DataFrame:
        """Return the `line_hash` and `keeper` of each line that occurs in at least `min_docs` documents."""
        totals_df = self._merge(sum(self._state["levels"], []))
        return totals_df.filter(F.col("n_docs") >= self._state["min_docs"]).drop(
            "n_docs"
        )

    def _levels_with(self, run_name: str) -> list[list[str]]:
        """Return the levels after adding a run at level 0 and compacting each full level into the next."""
        levels = [list(runs) for runs in self._state["levels"]]
        for runs in levels:
            runs.append(run_name)
            if len(runs) < self._fanout:
                return levels
            run_name = self._write(self._merge(runs))
            runs.clear()
        return [*levels, [run_name]]

    def _merge(self, run_names: list[str]) -> DataFrame:
        """Merge runs pairwise, smaller ones first. Spark only treats a result as bucketed once it has been written."""
        while len(run_names) > 2:
            run_names = [self._write(self._merge(run_names[:2])), *run_names[2:]]
        run_dfs = list(map(self._read, run_names)) or [
            self._spark.read.schema(_RUN_SCHEMA).parquet()
        ]
        return reduce(_merge_runs, run_dfs)

    def _write(self, df: DataFrame) -> str:
        run_name = f"run_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(self._state["buckets"], "line_hash").sortBy(
            "line_hash"
        )
        writer.saveAsTable(run_name, "parquet", path=f"{self._folder}/{run_name}")
        self._spark.sql(f"DROP TABLE {run_name}")
        return run_name

    def _read(self, run_name: str) -> DataFrame:
        """Read a run through a temporary table, because Spark only gets bucketing metadata from the catalog.

        The table is external, so dropping it does not delete the files.
        """
        table_name = f"run_{uuid.uuid4().hex}"
        location = f"{self._folder}/{run_name}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._state['buckets']} BUCKETS"
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
