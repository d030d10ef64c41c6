"""Exact substring deduplication: remove long word sequences that repeat in the corpus, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so shards are partitioned by content. A window's
anchor (its minimizer) is the minimum hash of its word n-grams. Identical windows have the same anchor, so each document
is split into overlapping passages whose windows share an anchor, and each passage is searched only in that anchor's shard.

Passages are first shuffled as hashes. Text is fetched only for one copy of each passage whose anchor occurs more than once.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.evaluation import evaluate_once
from tidemark.llm.batches import (
    hash_strings,
    hash_windows,
    map_batches,
    offsets,
    run_indices,
    concat_ranges,
    split_words,
)
from tidemark.llm.columns import let, matches, index_range, words
from tidemark.llm.fm_index import FMIndex
from tidemark.llm.rows import (
    ROW_KEY,
    attach_results,
    row_key,
    materialize_and_free_shuffle,
)
from tidemark.operators.relational.skew import join_skewed_lookup

ANCHOR_WORDS = 8

_PASSAGE_KEY = ["anchor", "digest"]
_ENTRY_KEY = ["route", "entry"]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_passages(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Split documents into passages so that every window belongs to exactly one passage.

    Returns each passage's position, anchor, digest, and the number of times its anchor occurs in it (`sightings`).
    """
    vocabulary, indices, n_words = split_words(docs["text"])
    word_hashes = hash_strings(vocabulary)[indices]
    doc_starts = offsets(n_words)[:-1]
    n_windows = np.maximum(n_words - window + 1, 0)
    ngram_size = min(ANCHOR_WORDS, window)
    doc_idx = run_indices(n_windows)
    starts = concat_ranges(doc_starts, n_windows)
    ngram_hashes = hash_windows(word_hashes, ngram_size)
    anchors = _sliding_minimum(ngram_hashes, window - ngram_size + 1)[starts]
    change_points = np.flatnonzero(
        (np.diff(doc_idx, prepend=-1) != 0) | (anchors != np.roll(anchors, 1))
    )
    # Only periodic text keeps the same anchor for longer than a window. Split those runs too, to bound passage length.
    n_passages = -(-np.diff(change_points, append=len(starts)) // window)
    first_windows = np.repeat(change_points, n_passages) + window * concat_ranges(
        np.zeros_like(n_passages), n_passages
    )
    lengths = np.diff(first_windows, append=len(starts)) + window - 1
    starts = starts[first_windows]
    n_ngrams = lengths - ngram_size + 1
    cumulative_hits = offsets(
        ngram_hashes[concat_ranges(starts, n_ngrams)]
        == np.repeat(anchors[first_windows], n_ngrams)
    )[offsets(n_ngrams)]
    passage_views = map(
        memoryview(word_hashes).__getitem__,
        map(slice, starts.tolist(), (starts + lengths).tolist()),
    )
    return pa.record_batch(
        {
            **{name: docs[name].take(doc_idx[first_windows]) for name in ROW_KEY},
            "start": (starts - doc_starts[doc_idx[first_windows]]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchors[first_windows].view(np.int64),
            "digest": np.fromiter(
                map(xxhash.xxh3_64_intdigest, passage_views),
                np.uint64,
                len(first_windows),
            ).view(np.int64),
            "sightings": np.diff(cumulative_hits).astype(np.int32),
        }
    )


def _candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return passages that may contain a repeated window: those whose anchor recurs in the same or another passage."""
    schema = "doc_id bigint, text_hash bigint, start int, length int, anchor bigint, digest bigint, sightings int"
    passages = materialize_and_free_shuffle(
        map_batches(
            docs.select(*row_key(), "text"),
            partial(_split_passages, window=window),
            schema,
        )
    )
    repeated_anchors = (
        passages.groupBy("anchor")
        .agg(F.sum("sightings").alias("total"))
        .filter("total > 1")
        .select("anchor")
    )
    return materialize_and_free_shuffle(
        join_skewed_lookup(
            passages.drop("sightings"), repeated_anchors, ["anchor"], "left_semi"
        )
    )


def _distinct_passages(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deduplicate passages, returning each one's `length`, number of `copies`, and `text` read from a single copy."""
    location_aggs = [
        F.first(name).alias(name) for name in (*ROW_KEY, "start", "length")
    ]
    deduplicated = candidates.groupBy(*_PASSAGE_KEY).agg(
        F.count("*").alias("copies"), *location_aggs
    )
    passage_struct = F.struct(*_PASSAGE_KEY, "copies", "length", "start")
    passages_by_doc = (
        deduplicated.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(passage_struct).alias("wanted"))
    )

    def add_passage_text(doc_words: Column) -> Column:
        return F.transform(
            "wanted",
            lambda passage: passage.withField(
                "text",
                F.array_join(
                    F.slice(doc_words, passage.start + 1, passage.length), " "
                ),
            ),
        )

    source_docs = attach_results(docs.select("doc_id", "text"), passages_by_doc).filter(
        "wanted IS NOT NULL"
    )
    return materialize_and_free_shuffle(
        source_docs.select(F.inline_outer(let(words("text"), add_passage_text))).drop(
            "start"
        )
    )


def _route_to_shards(passages: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Build the index entries for each passage: a `text`, its `offset` in the passage and a shard key (`route`).

    Normally the entry is the whole passage, routed by its anchor. If a skewed anchor's passages would overflow a shard,
    as with boilerplate in many different contexts, they are exploded into windows, each routed by its own text hash.
    """
    anchor_skew = passages.groupBy("anchor").agg(
        (F.sum("length") > shard_words).alias("crowded")
    )
    flagged = passages.join(
        materialize_and_free_shuffle(anchor_skew.filter("crowded")), "anchor", "left"
    ).fillna({"crowded": False})

    def split_into_windows(passage_words: Column) -> Column:
        starts = index_range(F.size(passage_words) - window + 1)
        return F.transform(
            starts,
            lambda start: F.array_join(F.slice(passage_words, start + 1, window), " "),
        )

    entry_texts = F.when(
        F.col("crowded"), let(F.split("text", " "), split_into_windows)
    ).otherwise(F.array("text"))
    entries = flagged.select(
        *_PASSAGE_KEY,
        "copies",
        "crowded",
        F.posexplode_outer(entry_texts).alias("offset", "text"),
    )
    return entries.withColumn("entry", F.xxhash64("text")).withColumn(
        "route", F.expr("if(crowded, entry, anchor)")
    )


def _search_shard(entries: pa.Table, window: int) -> pa.Table:
    """Index a shard, query the index with the shard's own entries, and return their intervals of repeated windows."""
    _, symbols, lengths = split_words(entries["text"].combine_chunks())
    index = FMIndex(symbols, lengths, entries["copies"].to_numpy() > 1)
    # Every entry matches itself, so a repeat requires at least two occurrences.
    match_positions = np.flatnonzero(
        index.matching_statistics(symbols, lengths, min_occurrences=2) >= window
    )
    entry_idx = run_indices(lengths)[match_positions]
    starts = (match_positions - offsets(lengths)[entry_idx]).astype(np.int32)
    is_interval_start = (np.diff(entry_idx, prepend=-1) != 0) | (
        np.diff(starts, prepend=0) > window
    )
    matched_keys = entries.select(_ENTRY_KEY).take(entry_idx[is_interval_start])
    return matched_keys.append_column("low", [starts[is_interval_start]]).append_column(
        "high", [starts[np.roll(is_interval_start, -1)] + window]
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans.

    Starts and ends are sorted independently, so there is a gap wherever a start is greater than the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts = F.filter(
            bounds.starts,
            lambda start, i: (i == 0) | (start > F.get(bounds.ends, i - 1)),
        )
        ends = F.filter(
            bounds.ends,
            lambda end, i: F.coalesce(end < F.get(bounds.starts, i + 1), F.lit(True)),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.struct(
            F.sort_array(spans.start).alias("starts"),
            F.sort_array(spans.end).alias("ends"),
        ),
        merge_sorted_bounds,
    )


def repeated_spans(
    docs: DataFrame, window: int = 35, shard_words: int = 400_000
) -> DataFrame:
    """Return the row key and `repeated_spans` of each document with a `window`-word sequence that also occurs elsewhere.

    Spans are zero-based, end-exclusive word ranges that are neither adjacent nor overlapping. `shard_words` sets the
    target size of each index.
    """
    candidates = _candidate_passages(docs, window)
    passages = _distinct_passages(docs, candidates)
    routed = _route_to_shards(passages, window, shard_words)
    entries = routed.groupBy(*_ENTRY_KEY, "crowded", "text").agg(
        F.sum("copies").alias("copies")
    )
    entries = materialize_and_free_shuffle(
        entries.filter("copies > 1 OR NOT crowded").drop("crowded")
    )
    estimated_words = entries.count() * 3 * window // 2
    shard_id = F.pmod(
        F.xxhash64("route"), F.lit(max(1, math.ceil(estimated_words / shard_words)))
    )
    intervals = entries.groupBy(shard_id.alias("shard")).applyInArrow(
        lambda shard_entries: _search_shard(shard_entries, window),
        "route bigint, entry bigint, low int, high int",
    )
    passage_intervals = routed.join(intervals, _ENTRY_KEY).selectExpr(
        *_PASSAGE_KEY, "offset + low AS low", "offset + high AS high"
    )
    doc_intervals = join_skewed_lookup(
        candidates, passage_intervals.distinct(), _PASSAGE_KEY
    )
    spans = doc_intervals.selectExpr(
        *ROW_KEY, "struct(start + low AS start, start + high AS end) AS span"
    )
    spans_by_doc = spans.distinct().repartition(*ROW_KEY).groupBy(*ROW_KEY)
    return materialize_and_free_shuffle(
        spans_by_doc.agg(_merge_spans(F.collect_list("span")).alias("repeated_spans"))
    )


def remove_repeated_substrings(
    docs: DataFrame, window: int = 35, shard_words: int = 400_000
) -> DataFrame:
    """Remove all words in repeated spans from each document, and add the columns `repeated_spans` and `n_removed`.

    Every occurrence is removed, including repeats within one document. Each word is removed with its trailing whitespace.
    Null texts and texts shorter than a window are unchanged. Duplicate rows count as repeats, regardless of id. Empty
    input gives empty output. Long texts are never truncated. Existing columns with either new name are overwritten.
    """
    spans = F.col("repeated_spans")

    def remove_spans(doc_tokens: Column) -> Column:
        # The first token is the text's leading whitespace.
        starts = F.array_prepend(spans.end, -1)
        ends = F.array_append(spans.start, F.size(doc_tokens) - 1)
        return F.array_join(
            F.flatten(
                F.zip_with(
                    starts,
                    ends,
                    lambda start, end: F.slice(doc_tokens, start + 2, end - start),
                )
            ),
            "",
        )

    docs_with_spans = attach_results(docs, repeated_spans(docs, window, shard_words))
    docs_with_spans = docs_with_spans.withColumn(
        "repeated_spans", evaluate_once(F.coalesce(spans, F.array()))
    )
    tokens = F.array_prepend(
        matches("text", r"\S+\s*"), F.regexp_extract("text", r"^\s*", 0)
    )
    return docs_with_spans.withColumns(
        {
            "text": F.when(F.size(spans) > 0, let(tokens, remove_spans)).otherwise(
                F.col("text")
            ),
            "n_removed": F.aggregate(
                spans,
                F.lit(0).cast("bigint"),
                lambda total, span: total + span.end - span.start,
            ),
        }
    )
