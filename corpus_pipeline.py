"""Corpus preprocessing pipeline: quality filtering, line dedup, near-dedup, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the input directory. Its result is checkpointed
as Parquet under `spark.checkpoint.dir` and read back, so an executor loss only recomputes work in the current stage.

All stages process texts of any length without truncation, ignore columns outside the document schema, and return an
empty output for an empty input. Rows with the same id and text are either all kept or all dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.evaluation import evaluate_once
from tidemark.llm.columns import has_min_words
from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.jobs import read_table, read_vocabulary
from tidemark.llm.line_dedup import deduplicate_lines
from tidemark.llm.pieces import encode_pieces
from tidemark.llm.quality import MIN_WORDS, drop_low_quality
from tidemark.llm.rows import materialize_and_free_shuffle
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.session import apply_job_defaults

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Apply the job defaults to the session and select only the document columns present in `docs`."""
    apply_job_defaults(spark)
    return docs.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null, empty and very short texts."""
    return drop_low_quality(_select_document_columns(spark, docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least three documents from all but the last one, and recompute `n_chars`.

    A document is dropped only if it loses lines and ends up below the quality rules' minimum word count.
    """
    docs = _select_document_columns(spark, docs)
    deduped_df = deduplicate_lines(docs).withColumn(
        "text", evaluate_once(F.col("text"))
    )
    filtered_df = deduped_df.filter(
        (F.col("n_dropped") == 0) | has_min_words("text", MIN_WORDS)
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *docs.columns
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        _select_document_columns(spark, docs), shingle_words=4, max_distance=4
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a question from the input `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(
        _select_document_columns(spark, docs), read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and verify the round trip. Null and empty texts produce no ids.

    Train on `model_ids`: they match the model's own encoder, and therefore how prompts will be tokenized. `ids` and
    `alternatives` are the most likely segmentations, for subword regularisation.
    """
    return encode_pieces(docs, read_vocabulary(spark), with_model_ids=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input `documents` table and return the encodings of the remaining documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs
