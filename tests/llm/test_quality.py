"""Test the quality rules and their label model. The junk texts are intentionally corrupted."""

import random
from collections import Counter
from unicodedata import category

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    generate_prose,
    split_words,
)
from tidemark.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tidemark.llm.quality import (
    RULES,
    Rule,
    drop_low_quality,
    score_quality,
    text_statistics,
)

JUNK_TRANSFORMS = [
    lambda text: " ".join(f"{word}###" for word in text.split()),
    lambda text: " | ".join(text.split()),
    lambda text: "!! ".join(text.upper().split()),
    lambda text: "buy now " * 60,
]


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(6)
    fragments = ["a ", "a ", "b ", "b\n", "É<\r\n", " \n", "x#y\t", "a "]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 20_000) * 2,
        *("".join(rng.choices(fragments, k=size)) for size in range(150)),
    ]
    scored_df = score_quality(
        documents(spark, list(enumerate(texts)), "words", "n_words", "kept")
    ).orderBy("doc_id")
    counts = scored_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert counts == [reference_statistics(text) for text in texts]


def test_partial_hash_collisions_are_not_counted_as_repeats(spark):
    text = " ".join(f"w{n}" for n in (*range(300_000), *range(5)))
    assert text_statistics(documents(spark, [(1, text)])).first().n_repeat_words == 10


def test_characters_are_counted_by_unicode_category(spark):
    text = "Éa ñé ЖУК жук 中文 e\u0301e 😀 «12» €5 -- \U0001d400\U0001d41a\U0001d41b\xa0x_y"
    category_counts = Counter(
        category(character)[0] for character in text.replace(" ", "")
    )
    stats = text_statistics(documents(spark, [(1, text)])).first()
    assert (
        stats.n_non_letters
        == category_counts.total() - category_counts["L"] - category_counts["M"]
    )
    assert (stats.n_punctuation, stats.n_capitals, stats.n_letterless_words) == (
        category_counts["P"] + category_counts["S"],
        5,
        4,
    )


def test_base_filter_at_threshold_boundaries(spark):
    repeated = "one two three four five"
    texts = [
        generate_prose(1, 9),
        generate_prose(1, 10),
        f"{repeated} {generate_prose(2, 40)} {repeated}",
        f"{repeated} {generate_prose(2, 39)} {repeated}",
        None,
    ]
    scored = (
        score_quality(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in scored] == [True, False, False, True, True]
    assert [row.kept for row in scored] == [False, True, True, False, False]


def test_drops_junk_and_overrides_noisy_rule(spark):
    clean_rows = [(n, generate_prose(n, 80 + n)) for n in range(200)]
    junk_rows = [
        (1000 + n, JUNK_TRANSFORMS[n % len(JUNK_TRANSFORMS)](generate_prose(n, 80 + n)))
        for n in range(40)
    ]
    rules = (*RULES, Rule("whim", "n_words % 3 = 0", "n_words % 3 = 1"))
    scored = score_quality(documents(spark, clean_rows + junk_rows), rules).collect()
    assert {row.doc_id for row in scored if row.kept} == set(range(200))
    assert sum(row.kept and row.objections == ["whim"] for row in scored) > 50


def test_preserves_clean_rows_and_columns_with_null_and_duplicate_ids(spark):
    rows = [
        *((n, generate_prose(n, 50)) for n in range(30)),
        (3, generate_prose(3, 50)),
        (None, generate_prose(99, 50)),
    ]
    filtered_df = drop_low_quality(
        documents(spark, [*rows, (None, None), (3, "too short")], "kept")
    )
    assert sorted_tuples(filtered_df.collect()) == sorted_tuples(
        (*row, "unrelated") for row in rows
    )
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(7)
    accuracies = [(0.95, 0.9), (0.9, 0.6), (0.99, 0.5), (0.7, 0.8), (0.6, 0.55)]

    def simulate_votes(true_label: int) -> tuple[int, ...]:
        correct_flags = (
            rng.random() < (on_good if true_label == GOOD else on_bad)
            for on_good, on_bad in accuracies
        )
        return tuple(
            ABSTAIN if rng.random() < 0.2 else true_label if is_correct else -true_label
            for is_correct in correct_flags
        )

    model = fit_label_model(
        Counter(
            simulate_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(40_000)
        ),
        5,
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(zip(model.accuracy_on_good, model.accuracy_on_bad)) == [
        pytest.approx(a, abs=0.02) for a in accuracies
    ]
