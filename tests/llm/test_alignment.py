"""Tests for token alignment, using a reference that encodes whole texts and compares tokens byte by byte."""

import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    generate_fuzz_texts,
    model_path,
    generate_prose,
)
from tests.support import sample_data_dir
from tidemark.llm import alignment, batches, jobs
from tidemark.llm.alignment import TokenizerPair, label_groups, find_overlaps
from tidemark.settings import BROADCAST_BYTES

TOKENIZER_A_FILE = "byte_bpe_50k.json"


@cache
def load_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(str(model_path(TOKENIZER_A_FILE)))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=str(model_path()))


def reference_alignment(
    text: str | None,
) -> tuple[list[tuple[list, list]], list[tuple[int, int]]]:
    """Return the aligned token groups and the links (overlapping token id pairs) for a text."""
    tokenizer_a, tokenizer_b = load_tokenizers()
    if not text or tokenizer_b.decode(tokenizer_b.encode(text)) != text:
        return [], []
    a_ids = tokenizer_a.encode(" " + text, add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text)
    b_sizes = [
        (
            1
            if tokenizer_b.is_byte(n)
            else len(tokenizer_b.id_to_piece(n).replace("▁", " ").encode())
        )
        for n in b_ids
    ]
    a_spans = list(
        zip(
            a_ids,
            pairwise(
                accumulate((len(tokenizer_a.id_to_token(n)) for n in a_ids), initial=0)
            ),
        )
    )
    b_spans = list(zip(b_ids, pairwise(accumulate(b_sizes, initial=0))))
    a_by_byte, b_by_byte = (
        [n for n, (_, span) in enumerate(spans) for _ in range(*span)]
        for spans in (a_spans, b_spans)
    )
    boundaries = sorted(
        {0} | {end for _, (_, end) in a_spans} & {end for _, (_, end) in b_spans}
    )
    groups = [
        (
            a_ids[a_by_byte[s] : a_by_byte[e - 1] + 1],
            b_ids[b_by_byte[s] : b_by_byte[e - 1] + 1],
        )
        for s, e in pairwise(boundaries)
    ]
    return groups, [
        (a_ids[i], b_ids[j]) for i, j in set(zip(a_by_byte, b_by_byte, strict=True))
    ]


def brute_force(rows: list[tuple]) -> list[tuple]:
    alignments = [reference_alignment(text) for _, text in rows]
    counts = Counter(pair for _, links in alignments for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            doc_id,
            *([n for group in groups for n in group[side]] for side in (0, 1)),
            *([len(group[side]) for group in groups] for side in (0, 1)),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
        )
        for (doc_id, _), (groups, links) in zip(rows, alignments)
    ]


@pytest.fixture(scope="module")
def pair(spark):
    return TokenizerPair(
        spark, model_path(TOKENIZER_A_FILE).read_bytes(), model_path().read_bytes()
    )


def edge_case_rows() -> list[tuple]:
    texts = [
        *EDGE_CASE_TEXTS,
        "a ▁ mark that one side reads as a space",
        "ab" * 3000,
        generate_prose(1, 4000),
        *generate_fuzz_texts(1500),
    ]
    return [
        *enumerate(texts),
        (None, "no id"),
        (None, "no id"),
        (3, "the same id again"),
    ]


def test_chained_overlaps_form_single_group():
    a_ends = np.array([*range(2, 2001, 2), 2001, 2005])
    b_ends = np.array([*range(1, 2002, 2), 2003, 2005])
    a_labels, b_labels = label_groups(a_ends, b_ends)
    assert a_labels.tolist() == [0] * 1001 + [1] and b_labels.tolist() == [0] * 1001 + [
        1,
        1,
    ]
    assert len(find_overlaps(a_ends, b_ends)[0]) == len(a_ends) + len(b_ends) - 2


@pytest.mark.parametrize("broadcast_bytes", [1 << 26, 4000, 0])
def test_matches_brute_force_for_any_broadcast_threshold(spark, pair, broadcast_bytes):
    spark.conf.set(BROADCAST_BYTES.key, broadcast_bytes)
    try:
        actual = pair.align_with_support(
            documents(spark, edge_case_rows(), "n_best", "pair", "text_hash")
        ).collect()
    finally:
        spark.conf.unset(BROADCAST_BYTES.key)
    assert sorted_tuples(actual) == sorted_tuples(brute_force(edge_case_rows()))


def test_align_avoids_shuffle_and_splits_large_batches(spark, pair, monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 2000)
    aligned_df = pair.align(documents(spark, edge_case_rows(), "groups"))
    assert "Exchange" not in aligned_df._jdf.queryExecution().executedPlan().toString()
    assert sorted_tuples(aligned_df.collect()) == sorted_tuples(
        row[:-2] for row in brute_force(edge_case_rows())
    )


def test_counts_pair_once_per_document_despite_early_flush(spark, pair, monkeypatch):
    monkeypatch.setattr(alignment, "MAX_PENDING_PAIRS", 2)
    rows = [(1, "the the the"), (2, "the cat"), (3, "the ▁")]
    (the_link,), (cat_link,) = (reference_alignment(word)[1] for word in ("the", "cat"))
    assert sorted_tuples(
        pair.count_pairs(documents(spark, rows)).collect()
    ) == sorted_tuples([(*the_link, 2, True), (*cat_link, 1, True)])


def test_pairs_missing_from_precomputed_counts_default_to_zero(spark, pair):
    counts = pair.count_pairs(documents(spark, [(1, "the"), (2, "the")]))
    (row,) = pair.align_with_support(
        documents(spark, [(9, "the cat the")]), counts
    ).collect()
    assert (row.n_links, row.n_best, row.count_sum) == (3, 2, 4)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(spark, pair, rows):
    assert sorted_tuples(
        pair.align_with_support(documents(spark, rows)).collect()
    ) == sorted_tuples(brute_force(rows))


def test_job_hashes_alignment_of_every_sample_document(standard_session):
    sf_dir = sample_data_dir("sf0.001")
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{sf_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            len(a_ids),
            len(b_ids),
            len(group_sizes),
            *metrics,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for doc_id, a_ids, b_ids, group_sizes, _, groups, *metrics in brute_force(rows)
    ]
    assert sorted_tuples(
        jobs.aligned_tokens(standard_session, sf_dir).collect()
    ) == sorted_tuples(expected)
