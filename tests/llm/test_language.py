"""Tests for compression-based language identification, using synthetic languages."""

import string

import pytest
import zstandard

from tests.llm.corpus import documents, frame, generate_prose
from tidemark.llm.language import (
    COMPRESSION_PARAMS,
    PASSAGE_CHARS,
    fit_dictionaries,
    identify_languages,
)

SYLLABLES = {
    "aa": "ka ti mo ra su ne".split(),
    "bb": "sch ung ber ö keit ein".split(),
    "cc": "ра но ти ко ле".split(),
}


def make_labelled_df(spark, rows):
    return frame(spark, rows, text="string", lang="string")


def training_rows():
    return [
        (generate_prose(seed, 150, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(8)
    ]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(make_labelled_df(spark, training_rows()))


def test_identifies_language_of_unseen_texts_of_any_length(spark, dictionaries):
    cases = [(lang, size) for lang in SYLLABLES for size in (8, 200, 40_000)]
    docs = documents(
        spark,
        [
            (n, generate_prose(100 + n, size, SYLLABLES[lang]))
            for n, (lang, size) in enumerate(cases)
        ],
    )
    predictions = identify_languages(docs, dictionaries).orderBy("doc_id").collect()
    assert [row.lang for row in predictions] == [lang for lang, _ in cases]
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_scores_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    misleading_prefix_text = generate_prose(50, 2000, SYLLABLES["aa"]) + generate_prose(
        51, 40_000, SYLLABLES["bb"]
    )
    docs = documents(
        spark,
        [(1, misleading_prefix_text), (2, "日本語の文章"), (2, "日本語の文章")],
        "lang",
        "score",
    )
    predictions = identify_languages(docs, dictionaries).orderBy("doc_id").collect()
    assert [(row.best_lang, row.lang) for row in predictions] == [
        ("bb", "bb"),
        ("aa", "und"),
        ("aa", "und"),
    ]
    assert (predictions[1].margin, predictions[1].score) == (0, pytest.approx(1 / 3))


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    docs = documents(spark, [(1, None), (2, ""), (None, "12 + 3 = 15 😀")])
    assert {
        tuple(row)[1:] for row in identify_languages(docs, dictionaries).collect()
    } == {("und", 0, 0, "und")}


def test_dictionaries_are_bounded_and_ignore_row_order_duplicates_and_invalid_rows(
    spark,
):
    rows = training_rows()
    noisy_rows = [
        *reversed(rows),
        *rows[:1] * 50,
        (None, "dd"),
        ("123", "dd"),
        ("unlabelled", None),
    ]
    baseline = fit_dictionaries(
        make_labelled_df(spark, rows), sample_docs=4, passages=3
    )
    assert (
        fit_dictionaries(make_labelled_df(spark, noisy_rows), sample_docs=4, passages=3)
        == baseline
    )
    assert all(
        0 < len(content.decode()) <= 3 * (PASSAGE_CHARS + 1)
        for content in baseline.values()
    )


def test_handles_empty_inputs_and_single_language(spark, dictionaries):
    docs = documents(spark, [(1, "some words")])
    assert fit_dictionaries(make_labelled_df(spark, [])) == {}
    assert identify_languages(documents(spark, []), dictionaries).collect() == []
    assert identify_languages(docs, {}).collect() == [(1, "und", 0, 0, "und")]
    assert identify_languages(docs, {"aa": b"a"}).collect() == [(1, "aa", 1, 1, "aa")]


def test_prediction_margin_and_score_match_per_text_compression(spark, dictionaries):
    def get_compressed_size(text: str, dict_bytes: bytes) -> int:
        letters = "".join(
            c for c in text.lower() if c not in string.punctuation + string.digits
        )
        normalized = " ".join(letters.split()).encode()
        parameters = zstandard.ZstdCompressionParameters.from_level(
            6, **COMPRESSION_PARAMS
        )
        dictionary = zstandard.ZstdCompressionDict(
            dict_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        blocks = (
            normalized[offset : offset + 4096]
            for offset in range(0, len(normalized), 4096)
        )
        return sum(
            len(compressor.compress(b"\0 " + block + b" " + bytes(64)))
            for block in blocks
        )

    texts = [
        f"{generate_prose(n, n * n, SYLLABLES['aa'])} 42 {generate_prose(n, 30 * n, SYLLABLES['bb'])}"
        for n in range(1, 60)
    ]
    predictions = (
        identify_languages(documents(spark, list(enumerate(texts))), dictionaries, 0.1)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, predictions, strict=True):
        (best_size, best_lang), (second_size, _), _ = sizes = sorted(
            (get_compressed_size(text, dict_bytes), lang)
            for lang, dict_bytes in dictionaries.items()
        )
        margin = 1 - best_size / second_size
        score = 1 / sum(2.0 ** (best_size - size) for size, _ in sizes)
        assert row[1:] == (
            best_lang,
            pytest.approx(margin),
            pytest.approx(score),
            best_lang if margin >= 0.1 else "und",
        )
    assert len({row.lang for row in predictions}) > 1
