"""Fuzz word- and byte-level steps with unusual characters, comparing against reference libraries run on full texts."""

import random
import re
import string
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import documents, model_path
from tidemark.llm.alignment import TokenizerPair
from tidemark.llm.packing import tokenize_and_chunk
from tidemark.llm.resampling import Features

# Synthetic fragments: assorted whitespace and control characters, combining marks, letters whose length changes under
# case conversion or Unicode normalization, contractions, and special token strings.
FRAGMENTS = [
    *[" ", "\n", "a", "word", "."] * 6,
    *"\t\r\x00\x0b\x0c\x1c\x1f\x7f\x85\xa0\xad  ​  　﻿�",
    *"̸́;İΣẞKﬁ가٣世\U0001f600",
    *",;:!?<>|[]'=_-7Z",
    *(
        "'s",
        "'ll",
        "'T",
        "  ",
        "\n\n",
        "2024",
        "x" * 70,
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|EndOfText|>"),
]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(20_000)
    ]


def shortest_mismatches(
    texts: list[str], actual_values: list, expected_values: list
) -> list[str]:
    return sorted(
        (
            text
            for text, actual, expected in zip(
                texts, actual_values, expected_values, strict=True
            )
            if actual != expected
        ),
        key=len,
    )[:5]


def test_aligned_ids_match_both_reference_tokenizers(spark, texts):
    a_model_bytes = model_path().with_name("byte_bpe_50k.json").read_bytes()
    b_model_bytes = model_path().read_bytes()
    a_tokenizer = Tokenizer.from_buffer(a_model_bytes)
    b_tokenizer = SentencePieceProcessor(model_proto=b_model_bytes)
    a_tokenizer.encode_special_tokens = True
    expected = [
        (
            a_tokenizer.encode(f" {text}", add_special_tokens=False).ids,
            b_tokenizer.encode(text),
        )
        for text in texts
    ]
    rows = (
        TokenizerPair(spark, a_model_bytes, b_model_bytes)
        .align(documents(spark, list(enumerate(texts))))
        .collect()
    )
    assert (
        shortest_mismatches(
            texts, [(row.a_ids, row.b_ids) for row in sorted(rows)], expected
        )
        == []
    )


def test_packed_ids_match_reference_tokenizer(spark, texts):
    model_bytes = model_path().with_name("word_bpe_49k.json").read_bytes()
    expected = [
        [*encoding.ids, 1]
        for encoding in Tokenizer.from_buffer(model_bytes).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    rows = tokenize_and_chunk(
        documents(spark, list(enumerate(texts))), model_bytes, 1, 4096
    ).collect()
    assert (
        shortest_mismatches(
            texts,
            [np.frombuffer(row.ids, "<u4").tolist() for row in sorted(rows)],
            expected,
        )
        == []
    )


def test_feature_buckets_match_zlib(texts):
    def hash_ngrams(text: str) -> list[int]:
        lowered = text.translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        ngrams = (
            words[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(words) - size + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]

    buckets_by_ngram_size = [
        np.split(buckets, bounds[1:-1])
        for buckets, bounds in Features().of(pa.array(texts))
    ]
    assert (
        shortest_mismatches(
            texts,
            [list(chain(*doc_buckets)) for doc_buckets in zip(*buckets_by_ngram_size)],
            list(map(hash_ngrams, texts)),
        )
        == []
    )
