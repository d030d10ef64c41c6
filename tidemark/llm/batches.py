"""Shared helpers for NumPy code in Spark tasks: size-bounded batches, word splitting, hashing and ragged arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

# Processing a batch takes a few dozen bytes per byte of text, so this bounds Python worker memory.
BATCH_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_batches(
    df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `step` to non-empty batches of about `BATCH_BYTES`. An oversized row gets its own batch."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(step, split_batches(batches))

    return map_partitions(df, process_partition, schema)


def map_partitions(
    df: DataFrame, func: Callable[[Iterable], Iterable], schema: str
) -> DataFrame:
    """Run `mapInArrow`, setting the session's Arrow batch size to `BATCH_BYTES` unless it is already configured."""
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return df.mapInArrow(func, schema)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split oversized batches into chunks of about `BATCH_BYTES` and drop empty ones."""
    return (chunk for batch in batches for chunk in _bisect_batch(batch))


def _bisect_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > 2 * BATCH_BYTES:
        yield from _bisect_batch(batch.slice(0, batch.num_rows // 2))
        yield from _bisect_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index of each word occurrence, and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), list_lengths(word_lists)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Build a zero-copy Arrow array from the byte ranges of `data` between consecutive `bounds`."""
    return pa.Array.from_buffers(
        kind, len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` hashes starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for shift in range(width):
        combined += padded[shift : shift + len(hashes)]
        combined *= _ODD_MULTIPLIER
    return combined


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: the start of each run, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer `values` between consecutive `bounds`. An empty run sums to 0."""
    return np.diff(offsets(values)[bounds])
