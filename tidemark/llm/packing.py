"""Pack documents into training sequences with best-fit vector bin packing, splitting only those too long to fit.

Each sequence has a limit on tokens, documents and attention cost, which is the sum of the squared document lengths
when documents do not attend to each other. Pieces (document chunks) are hash-partitioned into shards of bounded size,
so that each shard has the length distribution of the corpus. The packing step receives only lengths, not token ids.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    from_bytes,
    map_batches,
    offsets,
    run_indices,
    concat_ranges,
)
from tidemark.llm.encoders import flatten_ids, json_encoder
from tidemark.llm.rows import materialize_and_free_shuffle
from tidemark.llm.word_cache import (
    WordCache,
    supports_wordwise_encoding,
    cache_per_worker,
)

# Trade-off: each shard leaves about one underfilled sequence, but each placement scans all its open sequences.
SHARD_PIECES = 16_384

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits on `tokens`, `documents` and `attention` (by default the cost of one full-length piece).

    `fit` selects among the sequences where a piece fits within all three limits. It compares their residual capacities
    after placement, normalized by the limits and scaled by `weights`: `norm` minimizes the residual's L2 norm, and
    `dot` minimizes its dot product with the piece's demand. Tokens have the highest weight, as they fill the sequences.
    """

    tokens: int = 4096
    documents: int = 512
    attention: int | None = None
    fit: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)

    def __post_init__(self):
        if self.limits.min() < 1 or self.fit not in ("norm", "dot"):
            raise ValueError(
                "Every capacity must be at least 1, and the fit 'norm' or 'dot'."
            )

    @property
    def limits(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        """Maximum number of tokens in a single piece."""
        return min(self.tokens, math.isqrt(int(self.limits[2])))


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces by best-fit decreasing. Returns, per piece, the index of its sequence's first piece and its offset.

    Pieces of equal length are placed in input order. A sequence is closed once even the shortest piece would not fit.
    """
    limits = capacity.limits
    min_length = int(lengths.min(initial=capacity.tokens))
    scale = np.array(capacity.weights) / limits
    remaining = np.empty((3, len(lengths)), np.int64)
    open_seq_ids = np.empty(len(lengths), np.int64)
    n_open = 0
    seq_ids, piece_offsets = np.empty((2, len(lengths)), np.int64)
    for piece_idx in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece_idx])
        demand = np.array([length, 1, length * length])
        candidates = np.flatnonzero(
            (remaining[0, :n_open] >= length)
            & (remaining[2, :n_open] >= length * length)
        )
        if len(candidates):
            residuals = (remaining.take(candidates, axis=1) - demand[:, None]) * scale[
                :, None
            ]
            multipliers = (
                residuals if capacity.fit == "norm" else (demand * scale)[:, None]
            )
            slot = candidates[(residuals * multipliers).sum(axis=0).argmin()]
        else:
            slot, n_open = n_open, n_open + 1
            remaining[:, slot], open_seq_ids[slot] = limits, piece_idx
        seq_ids[piece_idx], piece_offsets[piece_idx] = (
            open_seq_ids[slot],
            limits[0] - remaining[0, slot],
        )
        remaining[:, slot] -= demand
        free_tokens, free_documents, free_attention = remaining[:, slot].tolist()
        if (
            free_tokens < min_length
            or free_documents == 0
            or free_attention < min_length * min_length
        ):
            n_open -= 1
            remaining[:, slot], open_seq_ids[slot] = (
                remaining[:, n_open],
                open_seq_ids[n_open],
            )
    return seq_ids, piece_offsets


def _build_word_cache(special_as_text: bool, file: bytes) -> WordCache:
    encode = json_encoder(file, special_as_text)

    def encode_words(words: list[str]) -> pa.RecordBatch:
        ids, bounds = flatten_ids(encode(words))
        return pa.record_batch({"ids": pa.LargeListArray.from_arrays(bounds, ids)})

    return WordCache(encode_words, supports_wordwise_encoding(encode))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: bytes,
    end_id: int,
    piece_tokens: int,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each document with a `tokenizers` file, append `end_id`, and split into pieces of `piece_tokens` ids.

    Returns `doc_id`, the zero-based `piece` index, its `start` in the document, its `length`, and its `ids` as
    little-endian uint32 values. Special token strings in a text are encoded as special tokens unless `special_as_text`.

    A null or empty text yields one piece containing only `end_id`. Texts are never truncated. Rows with a null or
    duplicate id are processed normally, other columns are ignored, and empty input produces empty output.
    """
    get_cache = cache_per_worker(
        docs.sparkSession, partial(_build_word_cache, special_as_text), tokenizer_file
    )

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        entries, word_indices, word_bounds = get_cache().look_up(batch["text"])
        encoded = entries["ids"].take(word_indices)
        bounds = encoded.offsets.to_numpy()[word_bounds]
        ids = np.insert(encoded.values.to_numpy(), bounds[1:], end_id).astype("<u4")
        doc_lengths = np.diff(bounds) + 1
        n_pieces = -(-doc_lengths // piece_tokens)
        doc_idx = run_indices(n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(
            doc_lengths[doc_idx] - piece_idx * piece_tokens, piece_tokens
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * piece_tokens,
                "length": lengths,
                "ids": from_bytes(ids, 4 * offsets(lengths)).cast(pa.binary()),
            }
        )

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return map_batches(texts_df, chunk_batch, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: Capacity = Capacity(), shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and an `offset` in that sequence, contiguous from 0.

    Existing columns with these two names are overwritten and all others are preserved. Duplicate rows are sharded and
    packed as separate pieces. A null length counts as 0, and a piece too long for a sequence raises an error. Sequence
    ids are unique but not consecutive. The result is deterministic for the same input and partitioning.
    """
    row = F.struct(pieces.drop("sequence_id", "offset")["*"])
    length = F.coalesce("length", F.lit(0)).cast("bigint")
    # Materialize so that the generated row ids stay stable across task retries.
    row_id = F.monotonically_increasing_id()
    indexed_df = materialize_and_free_shuffle(
        pieces.select(row.alias("row"), length.alias("length"), row_id.alias("serial"))
    )
    is_full = F.col("length") == capacity.tokens
    n_short, max_length = indexed_df.agg(F.count_if(~is_full), F.max("length")).first()
    if (max_length or 0) > capacity.longest_piece:
        raise ValueError(
            f"A piece has {max_length} tokens, but a sequence takes none over {capacity.longest_piece}."
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        first_idx, offset = best_fit(shard["length"].to_numpy(), capacity)
        return pa.table(
            {
                "serial": shard["serial"],
                "sequence_id": shard["serial"].take(first_idx),
                "offset": offset,
            }
        )

    # The hash in `lot` also breaks ties, so adjacent input rows, which are often similar, rarely share a sequence.
    hashed_df = indexed_df.filter(~is_full).select(
        "serial", "length", F.xxhash64("serial").alias("lot")
    )
    n_shards = max(1, math.ceil(n_short / shard_pieces))
    shards = hashed_df.withColumn("shard", F.pmod("lot", F.lit(n_shards))).groupBy(
        "shard"
    )
    assignments_df = shards.applyInArrow(
        pack_shard, "serial bigint, sequence_id bigint, offset bigint"
    )
    return indexed_df.join(assignments_df, "serial", "left").select(
        "row.*",
        F.coalesce("sequence_id", "serial").alias("sequence_id"),
        F.expr("coalesce(offset, 0) AS offset"),
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: bytes, end_id: int, capacity: Capacity = Capacity()
) -> DataFrame:
    """Build training sequences: `sequence_id`, `ids` in the `tokenize_and_chunk` format, and the ordered `pieces`."""
    packed_df = pack_pieces(
        tokenize_and_chunk(docs, tokenizer_file, end_id, capacity.longest_piece),
        capacity,
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "start", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )
