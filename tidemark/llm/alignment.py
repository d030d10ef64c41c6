"""Token alignment between two tokenizers, as needed for cross-tokenizer distillation.

Two tokens are linked if their byte ranges overlap. Linked tokens form groups that cover the same bytes on both sides.
Groups are found by pointer jumping and never cross a word boundary, so each worker aligns a distinct word only once.

Linked id pairs are counted over the whole corpus. The most frequent pairs, up to the broadcast limit, are broadcast
and looked up inside the tasks. Only the remaining rare pairs are joined, which keeps hot keys out of the join.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    from_bytes,
    map_batches,
    map_partitions,
    offsets,
    run_indices,
    concat_ranges,
    run_sums,
    split_batches,
    text_bytes,
)
from tidemark.llm.encoders import Speller, flatten_ids
from tidemark.llm.rows import (
    ROW_KEY,
    attach_results,
    row_key,
    materialize_and_free_shuffle,
)
from tidemark.llm.word_cache import WordCache, cache_per_worker
from tidemark.settings import BROADCAST_BYTES

# A task pre-aggregates its buffered pairs above this limit, and flushes them if over half the limit remains.
MAX_PENDING_PAIRS = 1 << 22

_BYTES_PER_PAIR = 17
_SIDES = ("a_ids", "b_ids", "a_groups", "b_groups")
_ALIGNED = f"doc_id bigint, {', '.join(f'{side} array<int>' for side in _SIDES)}, groups string, n_links bigint"
_PAIR = "shiftleft(bigint(a_id), 32) + b_id"


def label_groups(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's zero-based group index, given the end offsets of two tokenizations of the same bytes.

    Each token points to the last token it overlaps on the other side. Pointers move right until two tokens share an
    end offset, where the A token points to itself. Pointer jumping reaches that terminal in log(group size) steps.
    """
    n_a = len(a_ends)
    last_b = np.searchsorted(b_ends, a_ends)
    is_terminal = b_ends[last_b] == a_ends
    successor = np.concatenate(
        [
            np.where(is_terminal, np.arange(n_a), n_a + last_b),
            np.searchsorted(a_ends, b_ends),
        ]
    )
    while not np.array_equal(next_successor := successor[successor], successor):
        successor = next_successor
    labels = (np.cumsum(is_terminal) - 1)[successor]
    return labels[:n_a], labels[n_a:]


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of every link. There is one link per byte range between token boundaries."""
    first_b = np.searchsorted(b_ends, np.concatenate([[0], a_ends])[:-1], "right")
    n_links = np.searchsorted(b_ends, a_ends) - first_b + 1
    return run_indices(n_links), concat_ranges(first_b, n_links)


def _to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def _align_words(a: Speller, b: Speller, words: list[str]) -> pa.RecordBatch:
    """Return each word's tokens, groups and links. A word is `lost`, and has none, if either round trip fails."""
    encoded = [flatten_ids(tokenizer.encode(words)) for tokenizer in (a, b)]
    expected = pa.array(words, pa.large_binary())
    is_lossy, token_lengths = np.zeros(len(words), bool), []
    for tokenizer, (ids, bounds) in zip((a, b), encoded):
        data, starts = text_bytes(tokenizer.spells.take(ids))
        is_lossy |= pc.not_equal(from_bytes(data, starts[bounds]), expected).to_numpy(
            zero_copy_only=False
        )
        token_lengths.append(np.diff(starts))

    def drop_lossy(
        ids: np.ndarray, bounds: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        is_valid = np.repeat(~is_lossy, np.diff(bounds))
        return ids[is_valid], offsets(is_valid)[bounds], np.cumsum(lengths[is_valid])

    (a_ids, a_bounds, a_ends), (b_ids, b_bounds, b_ends) = (
        drop_lossy(*tokens, n) for tokens, n in zip(encoded, token_lengths)
    )
    (a_labels, b_labels), (a_linked, b_linked) = label_groups(
        a_ends, b_ends
    ), find_overlaps(a_ends, b_ends)
    a_sizes = np.bincount(a_labels)
    b_sizes = np.bincount(b_labels)
    group_bounds = np.searchsorted(offsets(a_sizes), a_bounds)

    def format_groups(ids: np.ndarray, group_sizes: np.ndarray) -> pa.Array:
        return pc.binary_join(
            _to_list_array(offsets(group_sizes), pa.array(ids).cast(pa.string())), ","
        )

    groups = pc.binary_join_element_wise(
        format_groups(a_ids, a_sizes), format_groups(b_ids, b_sizes), "|"
    )
    return pa.record_batch(
        {
            "lost": is_lossy,
            "a_ids": _to_list_array(a_bounds, a_ids),
            "b_ids": _to_list_array(b_bounds, b_ids),
            "a_groups": _to_list_array(group_bounds, a_sizes.astype(np.int32)),
            "b_groups": _to_list_array(group_bounds, b_sizes.astype(np.int32)),
            "groups": pc.binary_join(_to_list_array(group_bounds, groups), ";"),
            "links": _to_list_array(
                np.searchsorted(a_linked, a_bounds),
                _pack_id_pairs(a_ids[a_linked], b_ids[b_linked]),
            ),
        }
    )


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _build_word_cache(a_file: bytes, b_file: bytes) -> WordCache:
    a, b = Speller.of(a_file), Speller.of(b_file)
    return WordCache(partial(_align_words, a, b), a.by_word and b.by_word)


class _AlignedBatch:
    """A batch of texts as sequences of aligned words. A text containing a `lost` word is treated as empty."""

    def __init__(self, cache: WordCache, texts: pa.Array):
        data, starts = text_bytes(texts)
        is_nonempty = np.diff(starts) > 0
        prefixed = from_bytes(
            np.insert(data, starts[:-1][is_nonempty], ord(" ")),
            starts + offsets(is_nonempty),
        )
        self._rows, words, bounds = cache.look_up(prefixed)
        is_lossless = (
            run_sums(self._rows["lost"].to_numpy(zero_copy_only=False)[words], bounds)
            == 0
        )
        self._words = words[np.repeat(is_lossless, np.diff(bounds))]
        self._bounds = offsets(np.diff(bounds) * is_lossless)

    def _places(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all texts' elements in the flattened per-word `column`, and the per-text offsets."""
        starts = self._rows[column].offsets.to_numpy()
        lengths = np.diff(starts)[self._words]
        return (
            concat_ranges(starts[self._words], lengths),
            offsets(lengths)[self._bounds],
        )

    def alignments(self) -> list[pa.Array]:
        """Return the columns of the `_ALIGNED` schema, excluding `doc_id`."""
        sides = (self._rows[column].take(self._words) for column in _SIDES)
        n_links = np.diff(self._rows["links"].offsets.to_numpy())[self._words]
        return [
            *(
                _to_list_array(side.offsets.to_numpy()[self._bounds], side.values)
                for side in sides
            ),
            pc.binary_join(
                _to_list_array(self._bounds, self._rows["groups"].take(self._words)),
                ";",
            ),
            pa.array(run_sums(n_links, self._bounds)),
        ]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct linked id pairs, the pair index of each link, and the per-text link offsets."""
        indices, bounds = self._places("links")
        pairs = self._rows["links"].values.dictionary_encode()
        return pairs.dictionary.to_numpy(), pairs.indices.to_numpy()[indices], bounds

    def held_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct pairs, plus the text index, pair index and link count of each distinct (text, pair)."""
        pairs, links, bounds = self.links()
        packed_keys, n_links = np.unique(
            run_indices(np.diff(bounds)) << 32 | links, return_counts=True
        )
        return pairs, packed_keys >> 32, packed_keys & 0xFFFFFFFF, n_links


def _count_pairs(
    cache: Callable[[], WordCache], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("pair", use_threads=False)
            .aggregate([("n_docs", "sum")])
        )
        return sums.select(["pair", "n_docs_sum"]).rename_columns(["pair", "n_docs"])

    pending: list[pa.Table] = []
    for batch in split_batches(batches):
        pairs, _, pair_indices, _ = _AlignedBatch(cache(), batch["text"]).held_pairs()
        pending.append(
            pa.table(
                {
                    "pair": pairs,
                    "n_docs": np.bincount(pair_indices, minlength=len(pairs)),
                }
            )
        )
        if sum(map(len, pending)) > MAX_PENDING_PAIRS:
            pending = [merge_counts(pending)]
            if 2 * len(pending[0]) > MAX_PENDING_PAIRS:
                yield from pending.pop().to_batches()
    if pending:
        yield from merge_counts(pending).to_batches()


def _lookup_pair_counts(
    frequent_pairs: Broadcast, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's document count and `is_best` flag, or 0 and False if the pair was not broadcast."""
    sorted_pairs, n_docs, is_best = frequent_pairs.value
    indices = np.searchsorted(sorted_pairs[:-1], pairs)
    found = sorted_pairs[indices] == pairs
    return n_docs[indices] * found, is_best[indices] & found


class TokenizerPair:
    """Aligns tokenizers A and B, each given as the bytes of a byte-level `tokenizers` file or a SentencePiece model.

    Texts are encoded with a leading space. A text that is null, empty or does not round-trip through both tokenizers
    has no tokens: its arrays and `groups` are empty and its counts are zero. Texts are never truncated, and alignment
    needs on the order of a hundred bytes of memory per input byte. Only `doc_id` and `text` are read, so other column
    names cannot collide. Duplicate rows count as separate documents, and empty input produces an empty result.
    """

    def __init__(self, spark: SparkSession, a_file: bytes, b_file: bytes):
        self._cache = cache_per_worker(spark, _build_word_cache, a_file, b_file)

    def align(self, docs: DataFrame) -> DataFrame:
        """Return one alignment row per document, without a shuffle.

        `a_ids` and `b_ids` hold the token ids, and `a_groups` and `b_groups` the number of tokens in each group.
        `groups` serializes the alignment as `a1,a2|b1;a3|b2,b3`. `n_links` counts the overlapping token pairs.
        """
        cache = self._cache

        def align_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            columns = _AlignedBatch(cache(), batch["text"]).alignments()
            return pa.record_batch(
                [batch["doc_id"], *columns], ["doc_id", *_SIDES, "groups", "n_links"]
            )

        return map_batches(_select_texts(docs), align_batch, _ALIGNED)

    def count_pairs(self, docs: DataFrame) -> DataFrame:
        """Build the token id mapping table: each linked `a_id` and `b_id` with its document frequency, `n_docs`.

        `is_best` marks the pair with the highest count for each `a_id`, including ties. Counts are pre-aggregated
        within each task, and the number of rows per `a_id` is bounded by B's vocabulary size.
        """
        partial_counts = map_partitions(
            _select_texts(docs).select("text"),
            partial(_count_pairs, self._cache),
            "pair long, n_docs long",
        )
        return (
            partial_counts.filter("n_docs > 0")
            .groupBy(
                F.expr("int(shiftright(pair, 32)) AS a_id"),
                F.expr("int(pair & 2147483647) AS b_id"),
            )
            .agg(F.sum("n_docs").alias("n_docs"))
            .withColumn(
                "is_best", F.expr("n_docs = max(n_docs) OVER (PARTITION BY a_id)")
            )
        )

    def align_with_support(
        self, docs: DataFrame, counts: DataFrame | None = None
    ) -> DataFrame:
        """Return the output of `align` with corpus support metrics for each document's links.

        `n_best` is the number of links whose pair is marked `is_best`, and `count_sum` sums `n_docs` over all links.
        `counts` is the output of `count_pairs`, computed from `docs` by default. Missing pairs count as 0.
        """
        spark = docs.sparkSession
        cache = self._cache
        texts = _select_texts(docs)
        counts = materialize_and_free_shuffle(
            (self.count_pairs(docs) if counts is None else counts).withColumn(
                "pair", F.expr(_PAIR)
            )
        )
        max_pairs = BROADCAST_BYTES.of(spark) // _BYTES_PER_PAIR
        if counts.count() <= max_pairs:
            frequent_pairs = _broadcast_pairs(counts)
            texts = texts.selectExpr("*", "0L AS n_best", "0L AS count_sum")
        else:
            min_count = _min_count_threshold(counts, max_pairs)
            frequent_pairs = _broadcast_pairs(
                counts.filter(F.col("n_docs") >= min_count)
            )
            rare_support = self._rare_support(
                texts, frequent_pairs, counts.filter(F.col("n_docs") < min_count)
            )
            texts = attach_results(texts, rare_support).fillna(
                0, ["n_best", "count_sum"]
            )

        def align_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            aligned = _AlignedBatch(cache(), batch["text"])
            pairs, links, bounds = aligned.links()
            n_docs, is_best = _lookup_pair_counts(frequent_pairs, pairs)
            n_best = run_sums(is_best[links], bounds) + batch["n_best"].to_numpy()
            count_sum = run_sums(n_docs[links], bounds) + batch["count_sum"].to_numpy()
            names = ["doc_id", *_SIDES, "groups", "n_links", "n_best", "count_sum"]
            return pa.record_batch(
                [batch["doc_id"], *aligned.alignments(), n_best, count_sum], names
            )

        return map_batches(
            texts, align_batch, f"{_ALIGNED}, n_best bigint, count_sum bigint"
        )

    def _rare_support(
        self, texts: DataFrame, frequent_pairs: Broadcast, rare_counts: DataFrame
    ) -> DataFrame:
        """Compute each document's `n_best` and `count_sum` over the pairs that were not broadcast."""
        cache = self._cache

        def extract_rare_links(batch: pa.RecordBatch) -> pa.RecordBatch:
            pairs, text_indices, pair_indices, n_links = _AlignedBatch(
                cache(), batch["text"]
            ).held_pairs()
            is_rare = (_lookup_pair_counts(frequent_pairs, pairs)[0] == 0)[pair_indices]
            columns = [
                *batch.select(ROW_KEY).take(text_indices[is_rare]).columns,
                pairs[pair_indices[is_rare]],
                n_links[is_rare],
            ]
            return pa.record_batch(columns, [*ROW_KEY, "pair", "n"])

        links = map_batches(
            texts.select(*row_key(), "text"),
            extract_rare_links,
            "doc_id long, text_hash long, pair long, n long",
        )
        sums = F.expr("sum(IF(is_best, n, 0)) AS n_best"), F.expr(
            "sum(n * n_docs) AS count_sum"
        )
        return materialize_and_free_shuffle(
            links.distinct().join(rare_counts, "pair").groupBy(*ROW_KEY).agg(*sums)
        )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )


def _min_count_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most `max_pairs` pairs have a count at or above it."""
    histogram = dict(counts.groupBy(F.length(F.bin("n_docs"))).count().collect())
    return 1 << next(
        bits
        for bits in range(63)
        if sum(n for bit_length, n in histogram.items() if bit_length > bits)
        <= max_pairs
    )


def _broadcast_pairs(counts: DataFrame) -> Broadcast:
    """Broadcast the sorted pairs with their counts and `is_best` flags, followed by a sentinel that never matches."""
    table = counts.select("pair", "n_docs", "is_best").toArrow().sort_by("pair")
    columns = (
        np.append(column.to_numpy(), sentinel)
        for column, sentinel in zip(table.columns, (-1, 0, False))
    )
    return counts.sparkSession.sparkContext.broadcast(tuple(columns))
