"""Cross-document deduplication of boilerplate lines, such as menus and notices, using only native Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.evaluation import evaluate_once
from tidemark.llm.columns import WHITE_SPACE, ascii_lower, let, lines, index_range
from tidemark.llm.line_index import LineIndex
from tidemark.llm.rows import (
    ROW_KEY,
    attach_results,
    row_key,
    materialize_and_free_shuffle,
)
from tidemark.session import create_scratch_path
from tidemark.sources.files import HadoopFileSystem

# Target size of the stored line occurrences per index bucket.
BUCKET_BYTES = 256 << 20


def extract_line_occurrences(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return the row key, `line_no` and 128-bit `line_hash` of each trimmed line of at least `min_chars` code points.

    The hash ignores leading and trailing ASCII whitespace and ASCII case.
    """
    keyed_df = docs.select(*row_key(), "text")
    lines_df = keyed_df.select(
        *ROW_KEY, F.posexplode(lines("text")).alias("line_no", "line")
    )
    trimmed_df = lines_df.select(
        *ROW_KEY,
        "line_no",
        evaluate_once(F.btrim("line", F.lit(WHITE_SPACE))).alias("line"),
    )
    line_hash = F.substring(F.unhex(F.sha2(ascii_lower(F.col("line")), 256)), 1, 16)
    return trimmed_df.filter(F.length("line") >= min_chars).select(
        *ROW_KEY, "line_no", line_hash.alias("line_hash")
    )


def strip_lines(
    docs: DataFrame, occurrences_df: DataFrame, common_lines: DataFrame
) -> DataFrame:
    """Remove each of an index's `common_lines` from all documents but its `keeper`; add `n_lines` and `n_dropped`."""
    duplicates_df = occurrences_df.join(
        materialize_and_free_shuffle(common_lines), "line_hash"
    ).filter("NOT doc_id <=> keeper")
    # Reuse an output column name for the line numbers to avoid a collision with any other input column.
    dropped_df = materialize_and_free_shuffle(
        duplicates_df.groupBy(*ROW_KEY).agg(F.collect_set("line_no").alias("n_lines"))
    )
    dropped_line_nos = F.col("n_lines")

    def remove_lines(doc_lines: Column) -> Column:
        return F.array_join(
            F.transform(
                F.array_except(index_range(F.size(doc_lines)), dropped_line_nos),
                lambda i: doc_lines[i],
            ),
            "\n",
        )

    return attach_results(docs, dropped_df).withColumns(
        {
            "text": F.when(dropped_line_nos.isNull(), F.col("text")).otherwise(
                let(lines("text"), remove_lines)
            ),
            "n_lines": F.size(lines("text")).cast("bigint"),
            "n_dropped": F.coalesce(F.array_size(dropped_line_nos), F.lit(0)).cast(
                "bigint"
            ),
        }
    )


def _batch_number(docs: DataFrame, batches: int) -> Column:
    """Assign batch numbers to `doc_id` ranges of roughly equal size, starting from 0 for the largest ids."""
    boundaries = docs.approxQuantile(
        "doc_id", [i / batches for i in range(batches)], 0.01
    )[1:]
    return sum(
        (
            F.when(F.col("doc_id") <= boundary, 1).otherwise(0)
            for boundary in boundaries
        ),
        F.lit(0),
    )


def deduplicate_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Deduplicate lines found in at least `min_docs` documents, keeping each only in the document with the largest id.

    Returns the documents with deduplicated `text`, the original line count `n_lines`, and `n_dropped`. A new
    `LineIndex` is built in the given number of `batches`; for incremental loads, maintain your own index and call
    `strip_lines` directly.

    A null or empty text counts as one line and is unchanged, and a text whose lines are all removed becomes empty. Rows
    with the same id count as one document, as do all rows with a null id, which rank lowest. Empty input produces empty
    output. Texts and lines are never truncated. Existing `n_lines` and `n_dropped` columns are overwritten.
    """
    spark = docs.sparkSession
    scratch_dir = create_scratch_path(spark, "lines")
    batched_df = extract_line_occurrences(docs, min_chars).withColumn(
        "batch", _batch_number(docs, batches)
    )
    batched_df.write.partitionBy("batch").parquet(f"{scratch_dir}/sightings")
    occurrences_df = spark.read.schema(batched_df.schema).parquet(
        f"{scratch_dir}/sightings"
    )
    min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        min_buckets,
        HadoopFileSystem(spark).size(f"{scratch_dir}/sightings") // BUCKET_BYTES,
    )
    index = LineIndex(spark, f"{scratch_dir}/index", min_docs, buckets=n_buckets)
    for batch in range(batches):
        index.add(str(batch), occurrences_df.filter(F.col("batch") == batch))
    return strip_lines(docs, occurrences_df, index.common_lines())
