"""Test importance resampling against a pure Python reference that uses zlib's CRC-32."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    sorted_tuples,
    generate_fuzz_texts,
    generate_prose,
)
from tests.support import sample_data_dir
from tidemark.llm import jobs
from tidemark.llm.crc_matrix import crc32
from tidemark.llm.resampling import (
    Features,
    sample_by_weight,
    importance_weights,
    resample,
)

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_gumbel_noise(doc_id: int | None) -> int:
    hash_value = int(
        hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
            :8
        ],
        16,
    )
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def brute_force(
    rows, target_texts, max_words=3, n_buckets=10_000, percent=5, min_words=20
) -> list[tuple]:
    def hash_ngrams(text):
        words = split_words(text)
        ngrams = [
            words[start : start + size]
            for size in range(1, max_words + 1)
            for start in range(len(words) - size + 1)
        ]
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    doc_buckets = [hash_ngrams(text) for _, text in rows]
    source_counts = Counter(b for buckets in doc_buckets for b in buckets)
    target_counts = Counter(b for text in target_texts for b in hash_ngrams(text))
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    weights = [sum(map(log_ratios.get, buckets)) for buckets in doc_buckets]
    scores = [
        weight + reference_gumbel_noise(doc_id)
        for weight, (doc_id, _) in zip(weights, rows)
    ]
    eligible = [
        n for n, (_, text) in enumerate(rows) if len(split_words(text)) >= min_words
    ]
    eligible.sort(key=lambda n: (-scores[n], rows[n][0] is None, rows[n][0] or 0))
    ranks = {
        n: rank for rank, n in enumerate(eligible[: percent * len(eligible) // 100], 1)
    }
    return [
        (rows[n][0], len(doc_buckets[n]), weights[n], scores[n], ranks.get(n))
        for n in range(len(rows))
    ]


def test_crc32_matches_zlib_across_lengths():
    rng = np.random.default_rng(5)
    data = rng.integers(0, 256, 300_000, np.uint8)
    lengths = np.array([*range(400), *range(400), 4096, 250_001])
    starts = rng.integers(0, len(data) - lengths + 1)
    assert crc32(data, starts, lengths).tolist() == [
        zlib.crc32(data[s : s + n]) for s, n in zip(starts, lengths)
    ]


@pytest.mark.parametrize(
    ("max_words", "n_buckets", "percent"), [(3, 10_000, 30), (1, 7, 100), (5, 64, 0)]
)
def test_matches_brute_force_on_edge_cases(
    spark, key_size, max_words, n_buckets, percent
):
    texts = [
        *EDGE_CASE_TEXTS,
        "A_b-C@[`{z9",
        "中" * 40_000 + " b c",
        generate_prose(0, 9000),
        *generate_fuzz_texts(200),
    ]
    rows = [
        *enumerate(texts),
        *[(None, generate_prose(1, 30))] * 3,
        *[(4, generate_prose(2, 30))] * 40,
    ]
    target_texts = [
        None,
        "",
        generate_prose(2, 40),
        generate_prose(2, 40),
        generate_prose(1, 25),
    ]
    docs_df = documents(spark, rows, "weight", "rank")
    target_df = frame(spark, [(text,) for text in target_texts], text="string")
    sampled_df = sample_by_weight(
        importance_weights(docs_df, target_df, Features(max_words, n_buckets)),
        percent,
        min_words=2,
    )
    expected = brute_force(
        rows, target_texts, max_words, n_buckets, percent, min_words=2
    )
    assert sorted_tuples(sampled_df.select(*COLUMNS).collect()) == sorted_tuples(
        expected
    )


def test_score_ties_are_broken_by_smallest_id(spark):
    rows = [
        (doc_id, 0, 20, -reference_gumbel_noise(doc_id)) for doc_id in (None, 9, 3, 5)
    ]
    weights_df = frame(
        spark, rows, doc_id="int64", text_hash="int64", n_words="int64", weight="int64"
    )
    assert dict(
        sample_by_weight(weights_df, 75).select("doc_id", "rank").collect()
    ) == {3: 1, 5: 2, 9: 3, None: None}


def test_sampling_is_proportional_to_importance(spark):
    weights_df = spark.range(40_000).selectExpr(
        "id doc_id", "0L text_hash", "20L n_words", "id % 2 * 1099 AS weight"
    )
    sample_counts = Counter(
        row.doc_id % 2
        for row in sample_by_weight(weights_df, 2.5)
        .filter("rank IS NOT NULL")
        .collect()
    )
    assert (
        sample_counts.total() == 1000
        and 2.5 < sample_counts[1] / sample_counts[0] < 3.5
    )


@pytest.mark.parametrize(
    ("rows", "target"),
    [([], ["some words"]), ([(1, generate_prose(1, 30)), (2, None)], [])],
)
def test_handles_empty_source_or_target(spark, rows, target):
    weights_df = importance_weights(
        documents(spark, rows),
        frame(spark, [(text,) for text in target], text="string"),
    )
    assert sorted_tuples(
        sample_by_weight(weights_df).select(*COLUMNS).collect()
    ) == sorted_tuples(brute_force(rows, target))


def test_resample_matches_target_distribution_and_preserves_columns(spark):
    rare_words = "xu yo zi".split()
    rows = [
        (n, generate_prose(n, 60, rare_words) if n % 10 == 0 else generate_prose(n, 60))
        for n in range(200)
    ]
    target_df = frame(
        spark,
        [(generate_prose(n, 200, rare_words),) for n in range(1000, 1050)],
        text="string",
    )
    sample = resample(documents(spark, rows, "score"), target_df, percent=10).collect()
    assert sorted_tuples(sample) == sorted_tuples(
        (*row, "unrelated") for row in rows[::10]
    )


def test_job_matches_brute_force_on_sample_data(standard_session):
    data_dir = sample_data_dir("sf0.01")
    docs, benchmark_items = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    expected = brute_force(
        [(doc["doc_id"], doc["text"]) for doc in docs],
        [item["text"] for item in benchmark_items],
    )
    assert sorted_tuples(
        jobs.resampled_documents(standard_session, data_dir).collect()
    ) == sorted_tuples(expected)
