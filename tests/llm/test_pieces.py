"""Test n-best SentencePiece encoding against brute force, and decoding against the SentencePiece library."""

import heapq

import pytest
import sentencepiece

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_tuples,
    model_path,
    generate_prose,
)
from tidemark.llm.pieces import (
    decode_pieces,
    encode_pieces,
    list_segmentations,
    load_vocabulary,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "Hello wonderful world",
    "  two  spaces   \r\nand a tab\t ",
    "the the the the the the",
    "<s>control</s> <0x41> ▁marks▁",
    "Привет, 世界! 𝔘𝔫𝔦 1234",
    "a" * 700,
    "7",
    generate_prose(1, 60),
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark, str(model_path()))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=str(model_path()))


def reference_n_best_scores(
    text: str | None, n: int, vocabulary, processor
) -> list[float]:
    """Return the top n segmentation scores, tracking the n best at each character position of the full text."""
    text = f" {text}" if text else ""
    best_scores = [[0.0]]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(max(0, end - 16), end):
            piece_id = (
                0
                if "▁" in text[start:end]
                else processor.piece_to_id(text[start:end].replace(" ", "▁"))
            )
            if not (
                processor.is_unknown(piece_id)
                or processor.is_control(piece_id)
                or processor.is_byte(piece_id)
            ):
                candidates += [
                    score + vocabulary.scores[piece_id] for score in best_scores[start]
                ]
            elif start == end - 1:
                byte_fallback_score = vocabulary.scores[
                    vocabulary.byte_ids[list(text[start].encode())]
                ].sum()
                candidates += [
                    score + byte_fallback_score for score in best_scores[start]
                ]
        best_scores.append(heapq.nlargest(n, candidates))
    return best_scores[-1]


@pytest.mark.parametrize("n_best", [1, 2, 4, 30])
def test_segmentations_are_optimal_distinct_and_decode_to_input(
    spark, vocabulary, library, n_best
):
    encoded_df = encode_pieces(
        documents(spark, list(enumerate(TEXTS))), vocabulary, n_best
    )
    rows = list_segmentations(encoded_df).orderBy("rank").collect()
    for doc_id, text in enumerate(TEXTS):
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        assert [row.score for row in doc_rows] == reference_n_best_scores(
            text, n_best, vocabulary, library
        )
        assert [row.score for row in doc_rows] == [
            vocabulary.scores[row.ids].sum() for row in doc_rows
        ]
        assert len({tuple(row.ids) for row in doc_rows}) == len(doc_rows)
        assert {library.decode(row.ids) or "" for row in doc_rows} == {text or ""}


def test_round_trip_preserves_long_texts_and_edge_cases(spark, vocabulary):
    rows = [
        *enumerate(
            [
                *TEXTS,
                generate_prose(2, 60_000),
                "ab" * 3000,
                " " * 1000,
                "世界" * 200_000,
            ]
        )
    ]
    rows += [(None, "no id"), *[(50, "twice")] * 2]
    encoded_df = encode_pieces(documents(spark, rows, "ids", "score"), vocabulary)
    assert encoded_df.filter("NOT round_trips").collect() == []
    assert sorted_tuples(
        decode_pieces(encoded_df, vocabulary).collect()
    ) == sorted_tuples((doc_id, text or "") for doc_id, text in rows)


def test_model_ids_match_sentencepiece_on_full_texts(spark, vocabulary, library):
    texts = [
        *TEXTS,
        generate_prose(2, 20_000),
        "ab" * 3000,
        " " * 1000,
        "def f(x):\n        return x ** 2  # 100%",
    ]
    encoded_df = encode_pieces(
        documents(spark, list(enumerate(texts)), "model_ids"),
        vocabulary,
        with_model_ids=True,
    )
    assert [row.model_ids for row in sorted(encoded_df.collect())] == library.encode(
        [text or "" for text in texts]
    )


def test_batch_of_empty_texts_returns_empty_ids(spark, vocabulary):
    encoded_df = encode_pieces(
        documents(spark, [(1, None), (2, "")]), vocabulary, with_model_ids=True
    )
    assert encoded_df.select("ids", "model_ids").collect() == [([], [])] * 2


def test_encoding_is_independent_of_other_rows_in_batch(spark, vocabulary):
    texts = ["aaaaaaa aaaaaaa bbbbb", *TEXTS]
    isolated_df = encode_pieces(
        documents(spark, [(0, texts[0]), (1, None)]), vocabulary
    ).filter("doc_id < 2")
    batched_df = encode_pieces(
        documents(spark, list(enumerate(texts))[::-1]), vocabulary
    ).filter("doc_id < 2")
    assert sorted_tuples(isolated_df.collect()) == sorted_tuples(batched_df.collect())


def test_decodes_sentencepiece_ids_and_skips_control_tokens_and_nulls(
    spark, vocabulary, library
):
    rows = [
        (0, [1, *library.encode("Grüße  aus 𝔘lm\n"), None, 2]),
        (1, None),
        (2, [library.piece_to_id("<0xC3>")]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id int, ids array<int>").coalesce(1),
        vocabulary,
    )
    assert sorted(decoded_df.collect()) == [(0, "Grüße  aus 𝔘lm\n"), (1, ""), (2, "�")]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
