"""Tests that word-by-word encoding matches encoding the full text."""

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_fuzz_texts,
    model_path,
    generate_prose,
)
from tidemark.llm import word_cache
from tidemark.llm.encoders import Speller, json_encoder
from tidemark.llm.word_cache import WordCache, split_words, supports_wordwise_encoding


def encode_with_cache(cache: WordCache, texts: list[str | None]) -> list[list]:
    entries, word_indices, offsets = cache.look_up(pa.array(texts, pa.string()))
    return [
        entries[0].take(word_indices[start:end]).flatten().to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]


def make_cache(encode, by_word: bool = True) -> WordCache:
    return WordCache(
        lambda words: pa.record_batch(
            {"ids": pa.array(encode(words), pa.list_(pa.int32()))}
        ),
        by_word,
    )


def test_splits_words_on_spaces_newlines_and_punctuation():
    words, offsets = split_words(
        pa.array(["skipped", "It is,  so.\nYes 3.5", None, "x"]).slice(1)
    )
    assert words.to_pylist() == ["It", " is", ",  so", ".", "\n", "Yes", " 3.5", "x"]
    assert offsets.tolist() == [0, 7, 7, 8]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_cached_token_ids_match_full_text_encoding(name):
    model_bytes = model_path(name).read_bytes()
    encode = (
        json_encoder(model_bytes, special_as_text=False)
        if name.endswith("json")
        else Speller.of(model_bytes).encode
    )
    texts = [*EDGE_CASE_TEXTS, *generate_fuzz_texts(20_000), generate_prose(2, 500)]
    cache = make_cache(encode)
    assert supports_wordwise_encoding(encode)
    for start in range(0, len(texts), 1000):
        batch = texts[start : start + 1000]
        assert encode_with_cache(cache, batch) == encode([text or "" for text in batch])


def test_cross_word_tokenizer_receives_full_texts():
    def encode(texts):
        return [[len(text)] for text in texts]

    assert not supports_wordwise_encoding(encode)
    assert encode_with_cache(make_cache(encode, by_word=False), ["one two", ""]) == [
        [7],
        [],
    ]


@pytest.mark.parametrize(
    ("limit", "computed"),
    [(1 << 20, ["a", " b", " c"]), (1, ["a", " b", "a", " b", " c"])],
)
def test_encodes_each_word_once_until_cache_is_full(monkeypatch, limit, computed):
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", limit)
    cache_misses = []
    cache = make_cache(
        lambda words: cache_misses.extend(words)
        or [list(word.encode()) for word in words]
    )
    assert encode_with_cache(cache, ["a b b"]) + encode_with_cache(
        cache, ["a b c"]
    ) == [list(b"a b b"), list(b"a b c")]
    assert cache_misses == computed
