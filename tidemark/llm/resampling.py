"""Sample documents that resemble a target dataset, using importance resampling on hashed word n-grams.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The first pass counts
corpus and target features per hash bucket, and the second weights each document by the log ratio of the two
distributions. Adding Gumbel noise and taking the top scores yields a sample without replacement. Neither text nor
features are shuffled. Logarithms are stored as integer thousandths, so sums do not depend on evaluation order.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    from_bytes,
    map_batches,
    map_partitions,
    offsets,
    concat_ranges,
    run_sums,
    split_batches,
    text_bytes,
)
from tidemark.llm.crc_matrix import crc32
from tidemark.llm.rows import (
    ROW_KEY,
    semi_join_rows,
    row_key,
    materialize_and_free_shuffle,
)
from tidemark.operators.relational.timeline import with_rank

# Counts and log ratios take one value per bucket and must fit in memory on the driver and in every task.
MAX_BUCKETS = 1 << 22
LOG_SCALE = 1000

_QUANTILE_ERROR = 0.001
_SPACE = ord(" ")
# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = np.frombuffer(
    bytes(byte if byte in _WORD_BYTES else _SPACE for byte in range(256)).lower(),
    np.uint8,
)


def _representative_indices(ids: np.ndarray) -> np.ndarray:
    indices = np.empty(ids.max(initial=-1) + 1, np.int64)
    indices[ids] = np.arange(len(ids))
    return indices


@dataclass(frozen=True)
class Features:
    """Word n-grams of size 1 to `max_words`, ASCII-lowercased, space-joined and hashed into `buckets` by CRC-32."""

    max_words: int = 3
    buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need at least one word, and 1 to {MAX_BUCKETS} buckets."
            )

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size from 1 up, yield the bucket of every n-gram and each text's offset into that array."""
        data, word_offsets, text_offsets = _normalize_words(texts)
        word_ids = (
            from_bytes(data, word_offsets)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        # Equal n-grams get the same ID, derived from the IDs of their (n-1)-gram prefix and their last word.
        ngram_ids = word_ids
        starts = np.arange(len(word_ids))
        id_by_start = word_ids.copy()
        for size in range(1, self.max_words + 1):
            ngram_counts = np.maximum(np.diff(text_offsets) - size + 1, 0)
            if size > 1:
                starts = concat_ranges(text_offsets[:-1], ngram_counts)
                ngram_ids = np.unique_inverse(
                    id_by_start[starts] << 32 | word_ids[starts + size - 1]
                ).inverse_indices
                id_by_start[starts] = ngram_ids
            unique_starts = starts[_representative_indices(ngram_ids)]
            hashes = crc32(
                data,
                word_offsets[unique_starts],
                word_offsets[unique_starts + size] - 1 - word_offsets[unique_starts],
            )
            yield (hashes % self.buckets)[ngram_ids], offsets(ngram_counts)


def _normalize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of normalized words, the byte offsets of those words, and the index of each text's first word.

    Each word is followed by a single space, so any n-gram is a contiguous slice of the buffer.
    """
    data, byte_offsets = text_bytes(texts)
    normalized = np.insert(_NORMALIZATION_TABLE[data], byte_offsets, _SPACE)
    in_word = normalized != _SPACE
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:])
    word_buffer = normalized[1:][in_word[:-1] | in_word[1:]]
    word_offsets = np.concatenate([[0], np.flatnonzero(word_buffer == _SPACE) + 1])
    return (
        word_buffer,
        word_offsets,
        np.searchsorted(word_ends, byte_offsets + np.arange(len(byte_offsets))),
    )


def count_features(texts: DataFrame, features: Features = Features()) -> np.ndarray:
    """Count the features of the `text` column per bucket. Only per-partition totals are shuffled."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in split_batches(batches):
            for buckets, _ in features.of(batch["text"]):
                counts += np.bincount(buckets, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    bucket_counts = (
        map_partitions(texts.select("text"), count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(features.buckets, np.int64)
    totals[bucket_counts[0].to_numpy()] = bucket_counts[1].to_numpy()
    return totals


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log ratio of target to corpus probability, add-one smoothed and scaled by `LOG_SCALE`."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * corpus_total / ((corpus_counts + 1.0) * target_total)
    )
    return np.array(
        [math.floor(LOG_SCALE * math.log(ratio)) for ratio in ratios.tolist()], np.int64
    )


def importance_weights(
    docs: DataFrame, target: DataFrame, features: Features = Features()
) -> DataFrame:
    """Return each document's row key, `n_words`, `n_features` and `weight`, the sum of its features' log ratios.

    Null or empty text has no features and weight 0. Texts and words are never truncated. Duplicate rows are counted in
    both corpus and target, and each input document gets an output row. Only `doc_id` and `text` are read. An empty
    target is treated as the uniform distribution, and an empty corpus produces an empty result.
    """
    log_ratios = bucket_log_ratios(
        count_features(docs, features), count_features(target, features)
    )
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(batch: pa.RecordBatch) -> pa.RecordBatch:
        ngram_stats = [
            (
                np.diff(doc_offsets),
                run_sums(broadcast_ratios.value[buckets], doc_offsets),
            )
            for buckets, doc_offsets in features.of(batch["text"])
        ]
        columns = [
            *batch.select(ROW_KEY).columns,
            ngram_stats[0][0],
            *np.sum(ngram_stats, axis=0),
        ]
        return pa.record_batch(columns, [*ROW_KEY, "n_words", "n_features", "weight"])

    schema = "doc_id long, text_hash long, n_words long, n_features long, weight long"
    return map_batches(docs.select(*row_key(), "text"), compute_weights, schema)


def gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and `doc_id` only, so task retries are deterministic. A null ID acts as ""."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-LOG_SCALE * F.log(-F.log(uniform)))


def sample_by_weight(
    weights: DataFrame, percent: float = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Add a `score` and a 1-based `rank` to the output of `importance_weights`. Unsampled rows have a null rank.

    Samples the top-scoring `percent` of the rows with at least `min_words` words, rounded down. Ties are broken by
    ascending ID, nulls last, and duplicate rows get separate ranks. An approximate quantile with bounded error prunes
    rows that cannot be sampled. Only the rest are sorted, using range partitions rather than a single task.
    """
    score = F.col("weight") + gumbel_noise(seed)
    row_id = F.monotonically_increasing_id()
    scored = materialize_and_free_shuffle(
        weights.drop("rank").withColumns({"score": score, "_serial": row_id})
    )
    is_eligible = F.col("n_words") >= min_words
    quantile = max(0.0, 1 - percent / 100 - 2 * _QUANTILE_ERROR)
    score_cutoff = F.percentile_approx(
        F.when(is_eligible, F.col("score")), quantile, round(1 / _QUANTILE_ERROR)
    )
    n_eligible, min_score = scored.agg(F.count_if(is_eligible), score_cutoff).first()
    sample_size = math.floor(Fraction(str(percent)) * n_eligible / 100)

    is_candidate = is_eligible & (F.col("score") >= (min_score or 0))
    order_by = [F.desc("score"), F.asc_nulls_last("doc_id"), "text_hash", "_serial"]
    ranked = with_rank(scored.filter(is_candidate), [], order_by, "rank")
    candidates = ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return candidates.unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    ).drop("_serial")


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    **sample_kwargs: float,
) -> DataFrame:
    """Return the documents selected by `sample_by_weight`, preserving all columns.

    Rows with the same ID and text are all kept if any of them is sampled.
    """
    return semi_join_rows(
        docs,
        sample_by_weight(
            importance_weights(docs, target, features), **sample_kwargs
        ).filter("rank IS NOT NULL"),
    )
