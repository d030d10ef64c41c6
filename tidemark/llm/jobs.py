"""Corpus jobs. Each applies one operator to a full table in the input directory and reports results for every row."""

import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import DEFAULT_AS_OF
from tidemark.functions.evaluation import evaluate_once
from tidemark.llm import (
    chat,
    decontamination,
    language,
    line_dedup,
    pieces,
    quality,
    secret_scan,
    simhash,
    warc,
)
from tidemark.llm.alignment import TokenizerPair
from tidemark.llm.columns import null_to_empty, words
from tidemark.llm.lattice import Vocabulary
from tidemark.llm.packing import Capacity, tokenize_and_chunk, pack_pieces
from tidemark.llm.resampling import Features, sample_by_weight, importance_weights
from tidemark.llm.substrings import remove_repeated_substrings
from tidemark.session import apply_job_defaults, create_scratch_path

DEFAULT_MODEL = "piece_bpe_32k.model"
DEFAULT_BYTE_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Apply the job defaults to the session and read a Parquet table from the input directory."""
    apply_job_defaults(spark)
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{name}.parquet")


def read_vocabulary(spark: SparkSession, model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, defaulting to `DEFAULT_MODEL` in the local TOKENIZER_DIR directory."""
    if model_path:
        return pieces.load_vocabulary(spark, model_path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a SentencePiece model, or set TOKENIZER_DIR.")
    return Vocabulary(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes())


def read_tokenizer(
    spark: SparkSession, path: str | None, default_filename: str
) -> bytes:
    """Read a tokenizer file from any Spark-readable path, defaulting to `default_filename` in local TOKENIZER_DIR."""
    if path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer's file, or set TOKENIZER_DIR.")
    return Path(os.environ["TOKENIZER_DIR"], default_filename).read_bytes()


def audit_chats(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse them back to compute counts and digests of the turns and the masked text."""
    formatted = F.col("formatted")
    parsed = chat.format_chats(turns).withColumn(
        "turns", evaluate_once(chat.parse_turns(formatted))
    )
    parsed = parsed.withColumn(
        "loss",
        evaluate_once(
            F.array_join(chat.extract_masked_texts(formatted, F.col("loss_spans")), "")
        ),
    )
    serialised_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(serialised_turns, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
        "n_blocks",
        "formatted",
        "loss_spans",
    )


def formatted_chats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format `conversations` for training, with digests to verify that no turn was changed."""
    return audit_chats(read_table(spark, input_dir, "conversations"))


def predicted_languages(
    spark: SparkSession, input_dir: str, folds: int = 5
) -> DataFrame:
    """Predict the language of all `documents`, holding out one of `folds` folds from training for evaluation.

    `lang_pred` is the top prediction, even when it is `rejected` because its margin is too small.
    """
    docs = read_table(spark, input_dir, "documents")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False)
    )
    predictions = language.identify_languages(
        docs, language.fit_dictionaries(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        (F.col("lang") == language.UNDETERMINED).alias("rejected"),
    )


def near_duplicates(
    spark: SparkSession, input_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the SimHash fingerprint of each row in `documents` and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, input_dir, "documents"), shingle_words, max_distance
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the `benchmark` questions found in each row of `documents`, either verbatim or with changed values."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "leaks"
    )


def secret_findings(
    spark: SparkSession,
    input_dir: str,
    owner: str = "source",
    repository: str = "doc_id",
) -> DataFrame:
    """Scan `documents` for credentials, using ownership to distinguish likely live secrets from copied examples.

    `spans` lists every full match as kind:start:end, and `base_sha256` is the digest of that list excluding speculative
    kinds. `findings` also records where each secret starts within its match.
    """
    scanned = secret_scan.scan_secrets(
        read_table(spark, input_dir, "documents"), F.col(owner), F.col(repository)
    )
    base_kinds = [
        detector.kind for detector in secret_scan.DETECTORS if not detector.speculative
    ]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def to_sortable_span(finding: Column) -> Column:
        rank = F.array_position(
            F.lit([detector.kind for detector in secret_scan.DETECTORS]), finding.kind
        )
        span = F.concat_ws(":", finding.kind, finding.match_start, finding.end)
        return F.struct(
            finding.match_start.alias("start"), rank.alias("rank"), span.alias("span")
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["span"], ","
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        *(
            F.size(filter_findings("verdict", verdict))
            .cast("bigint")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
        "findings",
    )


def quality_verdicts(
    spark: SparkSession, input_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Score the quality of all `documents` using a weighted vote of heuristic rules."""
    scored = quality.score_quality(
        read_table(spark, input_dir, "documents"), min_probability=min_probability
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "quality_probability",
        "objections",
    )


def repeated_substrings(
    spark: SparkSession, input_dir: str, window: int = 35
) -> DataFrame:
    """Remove every repeated run of `window` words from `documents`, and report what was removed and retained."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, input_dir, "documents").select("doc_id", "text"), window
    )
    return deduplicated.withColumn("kept", evaluate_once(words("text"))).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
        "repeated_spans",
    )


def repeated_lines(
    spark: SparkSession, input_dir: str, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Remove lines shared by many `documents`, and report line counts and a digest of the retained text."""
    deduplicated = line_dedup.deduplicate_lines(
        read_table(spark, input_dir, "documents"), min_chars, min_docs
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write `pages` to WARC archives with deduplicated payloads, then read them back and report each record."""
    raw_archives = warc.write_archives(
        read_table(spark, input_dir, "pages"),
        create_scratch_path(spark, "crawl"),
        as_of,
    )
    archives = warc.deduplicate_archives(
        raw_archives, output_dir or create_scratch_path(spark, "archives"), as_of
    )
    return warc.read_pages(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encoded_pieces(
    spark: SparkSession,
    input_dir: str,
    model_path: str | None = None,
    n_best: int = 4,
    with_model_ids: bool = False,
) -> DataFrame:
    """Encode `documents` as SentencePiece ids with their n-best segmentations, and verify that they decode."""
    docs = read_table(spark, input_dir, "documents")
    return pieces.encode_pieces(
        docs, read_vocabulary(spark, model_path), n_best, with_model_ids
    )


def aligned_tokens(
    spark: SparkSession,
    input_dir: str,
    a_path: str | None = None,
    b_path: str | None = None,
) -> DataFrame:
    """Align the tokens of two tokenizers across `documents`, and report corpus-wide support for each document's links.

    `groups_sha256` is the digest of the groups as serialised by `TokenizerPair.align`, or empty for a text without
    tokens.
    """
    tokenizer_files = read_tokenizer(
        spark, a_path, DEFAULT_BYTE_TOKENIZER
    ), read_tokenizer(spark, b_path, DEFAULT_MODEL)
    aligned = TokenizerPair(spark, *tokenizer_files).align_with_support(
        read_table(spark, input_dir, "documents")
    )
    return aligned.selectExpr(
        "doc_id",
        "bigint(size(a_ids)) AS n_a",
        "bigint(size(b_ids)) AS n_b",
        "bigint(size(a_groups)) AS n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "IF(groups = '', '', sha2(groups, 256)) AS groups_sha256",
    )


def packed_pieces(
    spark: SparkSession,
    input_dir: str,
    tokenizer_path: str | None = None,
    sequence_tokens: int = 4096,
    sequence_documents: int = 512,
    end_id: int = 1,
) -> DataFrame:
    """Pack all `documents` into sequences with best-fit bin packing, and report each chunk's position and checksum."""
    capacity = Capacity(sequence_tokens, sequence_documents)
    docs = read_table(spark, input_dir, "documents")
    chunks = tokenize_and_chunk(
        docs,
        read_tokenizer(spark, tokenizer_path, DEFAULT_WORD_TOKENIZER),
        end_id,
        sequence_tokens,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def resampled_documents(
    spark: SparkSession,
    input_dir: str,
    percent: float = 5,
    min_words: int = 20,
    seed: int = 42,
    max_words: int = 3,
    buckets: int = 10_000,
) -> DataFrame:
    """Compute importance weights for `documents` against `benchmark`, and rank those selected by weighted sampling."""
    docs, target = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    sampled = sample_by_weight(
        importance_weights(docs, target, Features(max_words, buckets)),
        percent,
        min_words,
        seed,
    )
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")
