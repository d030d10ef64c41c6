"""Test the FM-index and substring deduplication against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    generate_prose,
    split_words,
)
from tidemark.llm.fm_index import FMIndex, WaveletTree
from tidemark.llm.substrings import remove_repeated_substrings


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    doc_words = [split_words(text) for _, text in rows]
    doc_ngrams = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in doc_words
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = []
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        results.append(
            (
                doc_id,
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return results


def kept(spark, rows: list[tuple], **options) -> list[tuple]:
    deduplicated_df = remove_repeated_substrings(
        documents(spark, rows, "repeated_spans", "n_removed", "wanted"), **options
    )
    return [
        (row.doc_id, row.n_removed, split_words(row.text))
        for row in deduplicated_df.collect()
    ]


def test_wavelet_tree_rank_matches_prefix_counts():
    symbols = np.unique(np.random.default_rng(1).zipf(1.5, 256), return_inverse=True)[1]
    query_symbols, positions = (
        grid.ravel()
        for grid in np.meshgrid(
            np.arange(symbols.max() + 1), np.arange(len(symbols) + 1)
        )
    )
    expected = [
        np.count_nonzero(symbols[:end] == symbol)
        for symbol, end in zip(query_symbols, positions)
    ]
    assert (
        WaveletTree(symbols).rank(query_symbols, positions[None, :])[0].tolist()
        == expected
    )


@pytest.mark.parametrize("alphabet", ["a", "ab", "abcdefgh"])
@pytest.mark.parametrize("min_occurrences", [1, 2, 3])
def test_matching_statistics_match_brute_force(alphabet, min_occurrences):
    rng = random.Random(min_occurrences)
    texts = [
        alphabet,
        *("".join(rng.choices(alphabet, k=rng.randint(1, 25))) for _ in range(20)),
    ]
    indexed_texts = texts[:14]
    duplicate_flags = [rng.random() < 0.2 for _ in range(14)]
    substring_counts = Counter()
    for text, is_duplicated in zip(indexed_texts, duplicate_flags):
        substring_counts.update(
            [text[a:b] for a in range(len(text)) for b in range(a + 1, len(text) + 1)]
            * (1 + is_duplicated)
        )
    expected = [
        sum(
            substring_counts[text[a:b]] >= min_occurrences
            for b in range(a + 1, len(text) + 1)
        )
        for text in texts
        for a in range(len(text))
    ]

    def encode_texts(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.array(
            [alphabet.index(letter) for letter in "".join(strings)]
        ), np.array(list(map(len, strings)))

    index = FMIndex(*encode_texts(indexed_texts), np.array(duplicate_flags))
    assert (
        index.matching_statistics(*encode_texts(texts), min_occurrences).tolist()
        == expected
    )


@pytest.mark.parametrize("shard_words", [400_000, 300])
def test_removal_matches_brute_force_with_single_and_oversized_shards(
    spark, shard_words
):
    boilerplate = generate_prose(0, 60).split()
    texts = [
        f"{generate_prose(n, n)} {' '.join(boilerplate[n % 5 : 33 + n])} {generate_prose(500 + n, 20)}"
        for n in range(1, 25)
    ]
    for size in (34, 35, 36):
        texts += [
            f"{side} {generate_prose(size + 100, size)} {side}"
            for side in ("left", "right")
        ]
        texts += [f"same{size} " * size, f"tick{size} tock{size} " * (size // 2 + 1)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_prose(70, 40)} between {generate_prose(70, 40)}",
        generate_prose(71, 50),
        generate_prose(71, 50).upper(),
    ]
    rows = [
        *enumerate(texts),
        *[(900, generate_prose(72, 40))] * 2,
        (None, generate_prose(73, 90)),
        (None, generate_prose(73, 50)),
    ]
    assert sorted_tuples(kept(spark, rows, shard_words=shard_words)) == sorted_tuples(
        reference_substring_dedup(rows, 35)
    )


@pytest.mark.parametrize("window", [1, 6, 12])
def test_removal_matches_brute_force_on_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (size, " ".join(rng.choices(["x", "y"], k=size))) for size in range(window * 4)
    ]
    assert sorted_tuples(kept(spark, rows, window=window)) == sorted_tuples(
        reference_substring_dedup(rows, window)
    )


def test_removal_matches_brute_force_on_long_texts(spark):
    rows = [
        (1, f"{generate_prose(1, 30_000)} {generate_prose(2, 60)}"),
        (2, generate_prose(2, 60)),
        (3, "again " * 30_000),
    ]
    assert sorted_tuples(kept(spark, rows)) == sorted_tuples(
        reference_substring_dedup(rows, 35)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(
        spark,
        [(1, "  keep\tthis a b c\nand  this\n"), (2, "a b c"), (3, None)],
        "source",
    )
    assert sorted(remove_repeated_substrings(docs_df, window=3).collect()) == [
        (1, "  keep\tthis and  this\n", "unrelated", [(2, 5)], 3),
        (2, "", "unrelated", [(0, 3)], 3),
        (3, None, "unrelated", [], 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert kept(spark, []) == []
