"""SimHash near-duplicate detection, using an inverted index keyed by fingerprint byte position and value.

Fingerprints within Hamming distance d share at least 8 - d of their 8 bytes. The search counts the shared bytes of each
pair, keeps the pairs that reach this minimum as candidates, and verifies their distance.

The posting list of a single byte holds 1/256 of the corpus, far too much to self-join. The first few shared bytes are
therefore used as the shuffle key, making each index shard the intersection of that many posting lists. Tasks then count
matches at the later positions within their shards.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    list_lengths,
    map_batches,
    offsets,
    run_indices,
    concat_ranges,
)
from tidemark.llm.components import connected_components
from tidemark.llm.rows import (
    ROW_KEY,
    row_key,
    materialize_and_free_shuffle,
    anti_join_rows,
)
from tidemark.operators.relational.skew import join_skewed_lookup

FINGERPRINT_BYTES = 8
# Maximum number of pairs whose shared-byte counts a task holds in memory at once. May be exceeded by up to one tile.
TALLY_PAIRS = 1 << 19
_SHINGLES_AT_ONCE = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 4, seed: int = 42
) -> DataFrame:
    """Return each row's key and 64-bit `fingerprint`, the bitwise strict majority of its shingles' XXH64 hashes.

    Shingles are ASCII-lowercased n-grams of `shingle_words` words, including duplicates. A shorter text forms a single
    shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        packed = b"".join(
            _compute_fingerprint(text or b"", shingle_words, seed) for text in texts
        )
        return batch.select(ROW_KEY).append_column(
            "fingerprint", pa.array(np.frombuffer(packed, np.int64))
        )

    return map_batches(
        docs.select(*row_key(), "text"),
        fingerprint_batch,
        "doc_id bigint, text_hash bigint, fingerprint bigint",
    )


def _shard_masks(lead_bytes: int, max_distance: int) -> list[int]:
    """Return a bitmask for each set of positions that can hold a near-duplicate pair's first `lead_bytes` matches."""
    position_sets = combinations(range(lead_bytes + max_distance), lead_bytes)
    masks = (
        bytes(255 * (position in positions) for position in range(FINGERPRINT_BYTES))
        for positions in position_sets
    )
    return [int.from_bytes(mask, "little", signed=True) for mask in masks]


def _tiles(
    distinct: DataFrame, lead_bytes: int, max_distance: int, block_size: int
) -> DataFrame:
    """Split the search into tiles: `left` and `right` arrays of about `block_size` fingerprints from one shard.

    A skewed shard, such as one containing a large near-duplicate cluster, is split into blocks, and each pair of
    blocks forms a tile.
    """
    shard_key = ["mask", "lead"]
    masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in _shard_masks(lead_bytes, max_distance))
    )
    postings = distinct.select("fingerprint", F.explode(masks).alias("mask"))
    postings = postings.withColumn("lead", F.expr("fingerprint & mask"))
    block_counts = postings.groupBy(*shard_key).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    salted = postings.join(
        materialize_and_free_shuffle(block_counts.filter("blocks > 1")),
        shard_key,
        "left",
    ).fillna({"blocks": 1})
    salted = salted.withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
    by_block = salted.repartition(*shard_key, "block").groupBy(
        *shard_key, "block", "blocks"
    )
    blocks = by_block.agg(F.collect_list("fingerprint").alias("members")).filter(
        "blocks > 1 OR size(members) > 1"
    )
    blocks = blocks.selectExpr("*", "explode(sequence(0, blocks - 1)) AS partner")
    blocks = blocks.selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    )
    side_aggs = (
        F.expr("flatten(collect_list(members) FILTER (WHERE block = low))").alias(
            "left"
        ),
        F.expr("flatten(collect_list(members) FILTER (WHERE block = high))").alias(
            "right"
        ),
    )
    return (
        blocks.repartition(*shard_key, "low", "high")
        .groupBy(*shard_key, "low", "high")
        .agg(*side_aggs)
    )


def _count_shared_bytes(
    tiles: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs in each tile that share a byte after their shard key's positions, and how many they share."""
    left, right = (
        tiles[side].flatten().to_numpy().view(np.uint64) for side in ("left", "right")
    )
    left_tile, right_tile = (
        run_indices(list_lengths(tiles[side])) for side in ("left", "right")
    )
    left_mask = tiles["mask"].to_numpy().view(np.uint64)[left_tile]
    is_cross_block = (tiles["low"].to_numpy() != tiles["high"].to_numpy())[left_tile]
    pair_ids = []
    for shift in np.arange(0, 64, 8, dtype=np.uint64):
        index_keys = right_tile << 8 | (right >> shift).astype(np.uint8)
        postings = np.argsort(index_keys)
        probe_idx = np.flatnonzero(left_mask >> shift == 0)
        probe_keys = left_tile[probe_idx] << 8 | (left[probe_idx] >> shift).astype(
            np.uint8
        )
        starts, stops = np.searchsorted(
            index_keys[postings], [probe_keys, probe_keys + 1]
        )
        left_idx = np.repeat(probe_idx, stops - starts)
        right_idx = postings[concat_ranges(starts, stops - starts)]
        is_canonical_pair = is_cross_block[left_idx] | (
            left[left_idx] < right[right_idx]
        )
        pair_ids.append((left_idx * len(right) + right_idx)[is_canonical_pair])
    unique_pair_ids, shared_counts = np.unique(
        np.concatenate(pair_ids), return_counts=True
    )
    left_idx, right_idx = np.divmod(unique_pair_ids, max(len(right), 1))
    return left[left_idx], right[right_idx], shared_counts


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges `(a, b)` to a forest with the same connected components and fewer edges than nodes."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def link_fingerprints(
    distinct: DataFrame, max_distance: int = 4, block_size: int = 512
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all distinct `fingerprint` values within Hamming distance `max_distance`.

    Each task reduces its verified pairs to a spanning forest. This preserves the connected components, but the two
    endpoints of an edge are not necessarily within `max_distance` of each other.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError("Fingerprints more than 7 bits apart need not share a byte.")
    min_shared = FINGERPRINT_BYTES - max_distance
    # Use enough key bytes for a typical shard to fit in one block. Like a partition count, this only affects performance.
    lead_bytes = min(
        min_shared - 1,
        max(2, math.ceil(math.log(1 + 2 * distinct.count() / block_size, 256))),
    )

    def find_edges(tiles: pa.RecordBatch) -> pa.RecordBatch:
        chunk_ids = (
            offsets(list_lengths(tiles["left"]) * list_lengths(tiles["right"]))[:-1]
            // TALLY_PAIRS
        )
        chunk_bounds = [*np.unique(chunk_ids, return_index=True)[1], tiles.num_rows]
        forests = []
        for start, stop in zip(chunk_bounds, chunk_bounds[1:]):
            a, b, shared_counts = _count_shared_bytes(tiles.slice(start, stop - start))
            is_candidate = lead_bytes + shared_counts >= min_shared
            a, b = a[is_candidate], b[is_candidate]
            within_distance = np.bitwise_count(a ^ b) <= max_distance
            forests.append(_spanning_forest(a[within_distance], b[within_distance]))
        a, b = _spanning_forest(*np.concatenate(forests, axis=1))
        return pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return map_batches(
        _tiles(distinct, lead_bytes, max_distance, block_size),
        find_edges,
        "a bigint, b bigint",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 512,
) -> DataFrame:
    """Return each row's key, `fingerprint` and `component_id`, the minimum `doc_id` in its connected component.

    Rows are linked if their fingerprints differ in at most `max_distance` bits. Null and blank texts have fingerprint 0
    and are linked like any other. Fingerprints are deduplicated before the search. Rows with a null ID still link other
    rows, and `component_id` is null only if every ID in the component is null. Text is never truncated, other columns
    are not read, and empty input produces empty output.
    """
    fingerprints = materialize_and_free_shuffle(
        compute_fingerprints(docs, shingle_words)
    )
    distinct = materialize_and_free_shuffle(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        link_fingerprints(distinct, max_distance, block_size)
    )
    members = distinct.join(components, F.col("fingerprint") == F.col("node"), "left")
    members = members.select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    labeled = join_skewed_lookup(
        members,
        members.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    return fingerprints.join(labeled, "fingerprint").select(
        *ROW_KEY, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the minimum ID in each of the `near_duplicate_groups`, preserving all columns.

    Rows that share that ID count as one document and are all kept, as are the rows of a group whose IDs are all null.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return anti_join_rows(docs, groups.filter("NOT doc_id <=> component_id"))
