"""Cache tokenizer output so that it is computed once per distinct word instead of once per occurrence.

Subword tokenizers take a microsecond or more per byte, and most words in a corpus are repeats. Texts are therefore
split at boundaries that no token crosses, and each Python worker caches the result for each word.
"""

import string
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tidemark.llm.batches import from_bytes, offsets, text_bytes

# A cache is cleared once it exceeds this size, which bounds worker memory usage.
MAX_CACHE_BYTES = 192 << 20

_BYTES_PER_ENTRY = 120
# Synthetic text covering every type of boundary at which `split_words` splits.
_PROBE = " One word, two. Yes!\nA line?\n\n3 more: (it's so); é,\t x.y\r\n  \nend..."

type Encode = Callable[[list[str]], Sequence[Sequence[int]]]


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER = _build_byte_mask(string.ascii_letters.encode())
_STOP = _build_byte_mask(b".,;:!?")
# ASCII control characters, space, and the leading bytes of special tokens and non-ASCII whitespace.
_MAYBE_NO_WORD = _build_byte_mask(bytes(range(0x21)) + b"<[\xc2\xe1\xe2\xe3")


def split_words(texts: pa.Array, by_word: bool = True) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words, returning the words and each text's offset into them. Empty texts have no words.

    A word includes its single leading space. A newline before a word becomes a separate word, and punctuation is split
    from a preceding letter. If `by_word` is false, each text is treated as one word.
    """
    data, bounds = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds] = True
    if by_word:
        space_idx = (
            np.flatnonzero((data[1:-1] == ord(" ")) | (data[1:-1] == ord("\n"))) + 1
        )
        space_idx = space_idx[
            ~_MAYBE_NO_WORD[data[space_idx + 1]]
            & ~is_boundary[space_idx + 1]
            & (data[space_idx - 1] != ord(" "))
        ]
        punct_idx = np.flatnonzero(_STOP[data[1:]]) + 1
        is_boundary[space_idx] = is_boundary[
            space_idx[data[space_idx] == ord("\n")] + 1
        ] = is_boundary[punct_idx[_LETTER[data[punct_idx - 1]]]] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_bytes(data, word_offsets, pa.large_string()), np.searchsorted(
        word_offsets, bounds
    )


def supports_wordwise_encoding(encode: Encode) -> bool:
    """Check whether encoding a probe text word by word gives the same token ids as encoding it whole."""
    words, _ = split_words(pa.array([_PROBE]))
    return list(chain.from_iterable(encode(words.to_pylist()))) == list(
        encode([_PROBE])[0]
    )


class WordCache:
    """Memoizes `compute`, which returns one row per word, so that it runs only on cache misses."""

    def __init__(self, compute: Callable[[list[str]], pa.RecordBatch], by_word: bool):
        self._compute, self._by_word = compute, by_word
        self._clear()

    def look_up(self, texts: pa.Array) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        """Return one row per distinct word in `texts`, the row index of each word occurrence, and each text's word offset."""
        if self._size > MAX_CACHE_BYTES:
            self._clear()
        words, bounds = split_words(texts, self._by_word)
        words = words.dictionary_encode()
        word_ids = self._number(words.dictionary)
        order = np.argsort(word_ids)
        part_offsets = offsets([part.num_rows for part in self._parts])
        ids_by_part = np.split(
            word_ids[order], np.searchsorted(word_ids[order], part_offsets[1:-1])
        )
        rows = pa.concat_batches(
            [
                part.take(ids - offset)
                for part, ids, offset in zip(self._parts, ids_by_part, part_offsets)
            ]
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return rows, inverse_order[words.indices.to_numpy()], bounds

    def _number(self, distinct_words: pa.Array) -> np.ndarray:
        words = distinct_words.to_numpy(zero_copy_only=False)
        word_to_id = self._numbers
        word_ids = np.array([word_to_id.get(word, -1) for word in words], np.int64)
        if len(miss_idx := np.flatnonzero(word_ids < 0)):
            self._add(self._compute(words[miss_idx].tolist()))
            word_ids[miss_idx] = len(word_to_id) + np.arange(len(miss_idx))
            word_to_id.update(zip(words[miss_idx], word_ids[miss_idx].tolist()))
            self._size += distinct_words.take(miss_idx).nbytes + _BYTES_PER_ENTRY * len(
                miss_idx
            )
        return word_ids

    def _add(self, rows: pa.RecordBatch) -> None:
        """Append rows, merging batches of similar size to keep both the batch count and the copies per row low."""
        self._size += rows.nbytes
        while self._parts and self._parts[-1].num_rows <= 2 * rows.num_rows:
            rows = pa.concat_batches([self._parts.pop(), rows])
        self._parts.append(rows)

    def _clear(self) -> None:
        self._numbers: dict[str, int] = {}
        self._parts, self._size = [self._compute([])], 0


def cache_per_worker[Built](
    spark: SparkSession, build: Callable[..., Built], *files: bytes
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily computes `build(*files)` once per Python worker.

    Workers retain broadcast values across tasks, so the result is cached in the broadcast value alongside its files.
    """
    broadcast = spark.sparkContext.broadcast({"files": files})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(*broadcast.value["files"])
        return broadcast.value["built"]

    return get_or_build
