"""Detect benchmark questions in documents, even when their numbers, names or units were changed.

Both sides are converted to templates and joined on window hashes. A match counts only if the document fills the
question's slots consistently: a name or number repeated in the question must map to a single value in the document.

Boilerplate can appear in thousands of questions and a third of all documents, so each question is matched on its
distinctive part only. Questions are never joined directly to documents. Instead, classes of questions with the same
template are joined to the distinct excerpts that documents share with the benchmark, after filtering out excerpts
whose template cannot produce a leak.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches
from tidemark.llm.question_classes import QuestionClasses, window_tokens
from tidemark.llm.rows import (
    ROW_KEY,
    attach_results,
    row_key,
    materialize_and_free_shuffle,
    anti_join_rows,
)
from tidemark.llm.templates import LITERAL, NAME, SIGN, Templates
from tidemark.operators.relational.skew import join_skewed_lookup

# Maximum number of 8-byte cells in the benchmark Bloom filter. Overfilling it only sends more rows to the join.
MAX_FILTER_CELLS = 1 << 22

_FILTER_SHIFTS = (34, 40, 46, 52, 58)
_WINDOW_COLUMNS = (
    "n_tokens bigint, start bigint, window_hash bigint, kinds array<tinyint>, values array<bigint>, "
    "edges array<bigint>, joined boolean"
)
# XOR mask that distinguishes the hash of a standalone window from that of the same window in running text.
_STANDING_OUT = np.uint64(0x5555555555555555)
_PLACES = "sequence(edges[0], edges[size(kinds)] - 1)"
_CLASS = ("form", "n_tokens")
_LEAK = (
    "item_id",
    "matched_tokens",
    "coverage",
    "reparameterised",
    "n_items",
    "quoted_ids",
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds that determine when a match counts as a leak.

    - `window`, `min_tokens`: shared windows of width `window` must cover `min_tokens` tokens of the question, or all
      tokens of a shorter question.
    - `min_consistency`: the minimum fraction of slots filled without conflict at each match location.
    - `max_sharing`: a passage shared by more distinct question templates than this, such as an instruction, is ignored
      as boilerplate. A question made up entirely of boilerplate keeps its least shared passages.
    - `min_embedded_tokens`: to distinguish it from ordinary text, a shorter question matches only as a standalone line,
      sentence or quotation, or if it ends in a question mark. Set to 1 to match every question anywhere.
    """

    window: int = 8
    min_tokens: int = 13
    min_consistency: float = 0.8
    max_sharing: int = 20
    min_embedded_tokens: int = 5

    def must_stand_out(self, n_tokens: int | np.ndarray) -> bool | np.ndarray:
        return n_tokens < min(self.min_embedded_tokens, self.window + 1)


def _template_windows(
    df: DataFrame,
    keys: Sequence[str],
    widths: Sequence[int],
    config: Thresholds,
    select_windows: Callable,
) -> DataFrame:
    """Return the template windows of each `text` chosen by `select_windows`, with names as both slots and literals.

    A third variant merges multi-word values. It cannot replace the other two, because a capitalised word next to a
    quoted question would be merged into the question's first or last name.
    """

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        base_templates = Templates.of(batch["text"])
        parts = []
        variants = (
            (base_templates, False),
            (base_templates, True),
            (base_templates.with_runs_joined(), True),
        )
        for width in widths:
            for templates, names_as_slots in variants:
                starts, hashes = templates.window_hashes(width, names_as_slots)
                window_sets = [(starts, hashes, False)]
                if config.must_stand_out(width):
                    standalone_mask = templates.stand_out(starts, width)
                    window_sets.append(
                        (
                            starts[standalone_mask],
                            hashes[standalone_mask] ^ _STANDING_OUT,
                            True,
                        )
                    )
                for starts, hashes, standalone in window_sets:
                    selected = select_windows(
                        templates, width, starts, hashes, standalone
                    )
                    parts.append(
                        templates.describe(
                            starts[selected], hashes[selected], width, names_as_slots
                        )
                    )
        text_idx, *columns = (windows := pa.concat_batches(parts)).columns
        return pa.record_batch(
            [*batch.select(keys).take(text_idx).columns, *columns],
            [*keys, *windows.column_names[1:]],
        )

    texts = df.withColumn("text", F.make_valid_utf8("text"))
    return map_batches(
        texts,
        process_batch,
        ", ".join([*(f"{key} bigint" for key in keys), _WINDOW_COLUMNS]),
    )


def _benchmark_windows(benchmark: DataFrame, config: Thresholds) -> DataFrame:
    """Return all windows of all questions. A question shorter than the window width yields a single window."""

    def select_windows(
        templates: Templates,
        width: int,
        starts: np.ndarray,
        _: np.ndarray,
        standalone: bool,
    ) -> np.ndarray:
        lengths = np.diff(templates.bounds)
        eligible = (np.minimum(lengths, config.window) == width) & (
            config.must_stand_out(lengths) == standalone
        )
        return np.repeat(eligible, lengths)[starts]

    items = benchmark.select(
        F.col("item_id").cast("bigint"), F.xxhash64("text").alias("item_hash"), "text"
    ).distinct()
    return _template_windows(
        items,
        ["item_id", "item_hash"],
        range(1, config.window + 1),
        config,
        select_windows,
    )


def _distinctive_windows(windows: DataFrame, max_sharing: int) -> DataFrame:
    """Drop windows that overlap boilerplate, and set `n_tokens` to the length of each question's distinctive part."""
    joined_windows = windows.filter("joined").selectExpr(
        "item_hash", "window_hash", f"{_PLACES} AS places"
    )
    template = F.expr("xxhash64(sort_array(collect_set(window_hash))) AS template")
    with_template = joined_windows.join(
        joined_windows.groupBy("item_hash").agg(template), "item_hash"
    )
    template_counts = with_template.groupBy("window_hash").agg(
        F.count_distinct("template").alias("sharing")
    )
    boilerplate = materialize_and_free_shuffle(
        template_counts.filter(F.col("sharing") > max_sharing)
    )
    if boilerplate.isEmpty():
        return windows
    with_counts = join_skewed_lookup(
        joined_windows, boilerplate, ["window_hash"], "left"
    ).fillna({"sharing": 0})
    flagged = with_counts.selectExpr(
        "*", "sharing = min(sharing) OVER (PARTITION BY item_hash) AS is_own"
    )
    boilerplate_expr = "array_except(flatten(collect_list(places)), flatten(collect_list(places) FILTER (WHERE is_own)))"
    annotated = windows.join(
        flagged.groupBy("item_hash").agg(F.expr(boilerplate_expr).alias("stock")),
        "item_hash",
    )
    distinctive = annotated.filter(f"NOT arrays_overlap({_PLACES}, stock)").withColumn(
        "n_tokens", F.expr("n_tokens - size(stock)")
    )
    return materialize_and_free_shuffle(distinctive.drop("stock"))


def _build_question_classes(
    benchmark: DataFrame, config: Thresholds
) -> QuestionClasses:
    return QuestionClasses.of(
        _distinctive_windows(
            materialize_and_free_shuffle(_benchmark_windows(benchmark, config)),
            config.max_sharing,
        )
    )


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter: the low bits of a hash select a cell, and the high bits select the bits to set."""
    cells = np.zeros(min(MAX_FILTER_CELLS, 2 << n_windows.bit_length()), np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(window_hash, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    cell_masks = (
        windows.groupBy(F.expr(f"window_hash & {len(cells) - 1}"))
        .agg(F.expr(f"bit_or({mask_expr})"))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells.view(np.uint64)


def _candidate_windows(
    docs: DataFrame, item_windows: DataFrame, config: Thresholds
) -> DataFrame:
    """Return the document windows that pass the benchmark Bloom filter, so the rest are never shuffled."""
    n_windows, widths = item_windows.agg(
        F.count("*"), F.collect_set(F.size("kinds"))
    ).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_windows)
    )

    def select_windows(
        _templates: Templates,
        _width: int,
        _starts: np.ndarray,
        hashes: np.ndarray,
        _: bool,
    ) -> np.ndarray:
        cells = bloom_filter.value.take(
            hashes.view(np.int64) & (len(bloom_filter.value) - 1)
        )
        candidates = np.flatnonzero(cells)
        for shift in map(np.uint64, _FILTER_SHIFTS):
            candidates = candidates[
                cells[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates

    return _template_windows(
        docs.select(*row_key(), "text"),
        list(ROW_KEY),
        widths or [config.window],
        config,
        select_windows,
    )


def _build_excerpts(candidates: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Collect the `windows` each document shares with the benchmark, with offsets relative to the first one.

    `excerpt` hashes the windows with their positions and values, while `template` hashes only the set of window hashes.
    """
    shared = join_skewed_lookup(
        candidates,
        item_windows.select("window_hash").distinct(),
        ["window_hash"],
        "left_semi",
    )
    windows = F.sort_array(
        F.collect_set(F.struct("start", "window_hash", "values", "joined"))
    )
    origins = F.expr(
        "map(false, min(start) FILTER (WHERE NOT joined), true, min(start) FILTER (WHERE joined))"
    )
    grouped = shared.groupBy(*ROW_KEY).agg(
        windows.alias("windows"), origins.alias("origins")
    )
    relative_windows = F.transform(
        "windows", lambda w: w.withField("start", w.start - F.col("origins")[w.joined])
    )
    template = F.xxhash64(F.sort_array(F.array_distinct("windows.window_hash")))
    normalised = grouped.select(
        *ROW_KEY, template.alias("template"), relative_windows.alias("windows")
    )
    return normalised.withColumn("excerpt", F.xxhash64("windows"))


def _filter_by_coverage(
    tokens: DataFrame, key: str, min_tokens: int, *extra_aggs: Column
) -> DataFrame:
    """Keep the (`key`, class) groups that cover enough token positions (`at`), with `matched_tokens` and `extra_aggs`.

    Tokens in one slot share a `head` and count once towards `min_tokens`, since a longer name is not stronger evidence.
    """
    count_aggs = F.size(F.collect_set("at")).alias("matched_tokens"), F.size(
        F.collect_set("head")
    ).alias("heads")
    counts = tokens.groupBy(key, *_CLASS).agg(*count_aggs, *extra_aggs)
    return counts.filter(
        (F.col("heads") >= min_tokens) | (F.col("matched_tokens") == F.col("n_tokens"))
    )


def _candidate_excerpts(
    excerpts: DataFrame, item_windows: DataFrame, min_tokens: int
) -> DataFrame:
    """Return the distinct excerpts that would be leaks given consistent slots, checking coverage once per template."""
    templates = excerpts.selectExpr(
        "template", "explode(windows.window_hash) AS window_hash"
    ).distinct()
    tokens = item_windows.selectExpr(*_CLASS, "window_hash", f"{_PLACES} AS places")
    covered = templates.join(tokens, "window_hash").withColumn(
        "at", F.explode("places")
    )
    candidate_templates = (
        _filter_by_coverage(
            covered.withColumn("head", F.col("at")), "template", min_tokens
        )
        .select("template")
        .distinct()
    )
    return (
        join_skewed_lookup(excerpts, candidate_templates, ["template"], "left_semi")
        .select("excerpt", "windows")
        .distinct()
    )


def _aligned_tokens(excerpts: DataFrame, classes: QuestionClasses) -> DataFrame:
    """Collect the matched tokens, with the excerpt's values, for each alignment of a question class to an excerpt."""
    doc_windows = excerpts.selectExpr(
        "excerpt", "inline(windows) AS (doc_start, window_hash, `values`, doc_joined)"
    )
    alignment_key = ["excerpt", *_CLASS, "joined", "shift"]
    matched = doc_windows.join(classes.windows, "window_hash").withColumn(
        "shift", F.expr("doc_start - start")
    )
    paired = classes.with_variables(
        matched.select(*alignment_key, F.inline(window_tokens())).distinct()
    )
    token = F.struct("head", "tail", "kind", "value", "variable", "renamed")
    return paired.groupBy(*alignment_key).agg(F.collect_list(token).alias("tokens"))


def _with_slot_consistency(aligned: DataFrame) -> DataFrame:
    """Add `consistency`, the fraction of slots filled without conflict.

    Each extra value mapped to one question variable is a conflict, as is each reuse of a name for another person.
    """

    def count_distinct(array_col: str, *fields: str):
        return F.size(
            F.array_distinct(
                F.transform(
                    array_col, lambda slot: F.xxhash64(*(slot[name] for name in fields))
                )
            )
        )

    value_conflicts = count_distinct("slots", "variable", "value") - count_distinct(
        "slots", "variable"
    )
    name_conflicts = count_distinct("names", "variable", "value") - count_distinct(
        "names", "value"
    )
    n_slots = F.size(F.filter("tokens", lambda token: token.kind != LITERAL))
    with_slots = aligned.withColumn(
        "slots", F.filter("tokens", lambda token: ~token.kind.isin(LITERAL, SIGN))
    )
    with_names = with_slots.withColumn(
        "names", F.filter("slots", lambda slot: slot.kind == NAME)
    )
    return with_names.withColumn(
        "consistency",
        1 - (value_conflicts + name_conflicts) / F.greatest(n_slots, F.lit(1)),
    ).drop("slots", "names")


def _has_enough_literal_words(window: int) -> Column:
    """Check whether a match with changed values retains enough of the question's wording.

    On slots alone, any date would match a subtraction, so unchanged words must fill a third of a window. A match of the
    full question only needs more unchanged words than renamed ones.
    """

    def count_tokens(condition: Callable[[Column], Column]) -> Column:
        return F.size(F.array_distinct(F.filter("tokens", condition)["head"]))

    n_unchanged = count_tokens(
        lambda token: token.kind.isin(LITERAL, NAME) & ~token.renamed
    )
    n_renamed = count_tokens(lambda token: token.renamed)
    has_enough_words = (n_unchanged > 1) & (
        3 * n_unchanged
        >= F.least(count_tokens(lambda token: token.kind != SIGN), F.lit(window))
    )
    is_full_match = F.expr(
        "size(array_distinct(flatten(transform(tokens, t -> sequence(t.head, t.tail))))) = n_tokens"
    )
    return has_enough_words | ((n_unchanged > n_renamed) & is_full_match)


def _match_excerpts(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> tuple[DataFrame, DataFrame]:
    """Return the row key and `excerpt` of each candidate document, and the question classes found in each excerpt."""
    config = Thresholds(**thresholds)
    classes = _build_question_classes(benchmark, config)
    excerpts = materialize_and_free_shuffle(
        _build_excerpts(
            _candidate_windows(docs, classes.windows, config), classes.windows
        )
    )
    alignments = _with_slot_consistency(
        _aligned_tokens(
            _candidate_excerpts(excerpts, classes.windows, config.min_tokens), classes
        )
    )
    consistent = classes.with_quoted(
        alignments.filter(F.col("consistency") >= config.min_consistency)
    )
    valid_matches = consistent.filter(
        ~F.col("changed") | _has_enough_literal_words(config.window)
    )
    tokens = valid_matches.select(
        "excerpt", *_CLASS, "joined", "changed", "quoted_id", F.inline("tokens")
    )
    covered = tokens.withColumn("at", F.explode(F.sequence("head", "tail")))
    # A joined slot may differ only by a word next to a verbatim quote, so count it as changed only if it adds coverage.
    changed_expr = "max(changed AND NOT joined) OR size(collect_set(IF(changed, NULL, at))) < size(collect_set(at))"
    quoted_ids = F.expr(
        "sort_array(collect_set(quoted_id) FILTER (WHERE NOT joined)) AS quoted_ids"
    )
    leaks = _filter_by_coverage(
        covered,
        "excerpt",
        config.min_tokens,
        F.expr(changed_expr).alias("reparameterised"),
        quoted_ids,
    )
    leaks = join_skewed_lookup(leaks, classes.summary, ["form"]).withColumn(
        "coverage", F.expr("matched_tokens / n_tokens")
    )
    return excerpts.select(*ROW_KEY, "excerpt"), leaks.select("excerpt", *_LEAK)


def classify_questions(benchmark: DataFrame, **thresholds: float) -> DataFrame:
    """Map each question's `item_id` to its `class_id`, the `item_id` under which `find_leaks` reports it.

    Questions without tokens belong to no class, and duplicate rows are listed once.
    """
    classes = _build_question_classes(benchmark, Thresholds(**thresholds))
    class_ids = classes.summary.selectExpr("form", "item_id AS class_id")
    return join_skewed_lookup(classes.members, class_ids, ["form"]).drop("form")


def find_leaks(docs: DataFrame, benchmark: DataFrame, **thresholds: float) -> DataFrame:
    """Return one row per document and question class it contains, given a `benchmark` of `item_id` and `text`.

    See `Thresholds` for the match criteria. The result has the row key, `item_id`, `matched_tokens`, their `coverage`
    of the question's distinctive part, and a `reparameterised` flag. A name, spelled-out number or list of numbers may
    be replaced by a longer or shorter one. A question with no words, such as "6 * 7", matches only with its values
    unchanged.

    Questions that differ only in their values form one class of size `n_items`, reported under its smallest `item_id`.
    For each match location with slots, `quoted_ids` lists the first question with exactly those values, if any.

    Null texts and texts without tokens match nothing, and long texts are never truncated. Duplicate rows on either side
    are reported once, and other columns are not read. If either table is empty, the result is empty.
    """
    doc_excerpts, leaks = _match_excerpts(docs, benchmark, **thresholds)
    return join_skewed_lookup(doc_excerpts, leaks, ["excerpt"]).drop("excerpt")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of `find_leaks` results, sorted by question, to every document.

    Existing columns with these two names are overwritten, and all others are preserved.
    """
    doc_excerpts, leaks = _match_excerpts(docs, benchmark, **thresholds)
    leaks_by_excerpt = leaks.groupBy("excerpt").agg(
        F.sort_array(F.collect_list(F.struct(*_LEAK))).alias("leaks")
    )
    flagged = attach_results(
        docs,
        materialize_and_free_shuffle(
            join_skewed_lookup(doc_excerpts, leaks_by_excerpt, ["excerpt"]).drop(
                "excerpt"
            )
        ),
    )
    return flagged.withColumns(
        {
            "contaminated": F.col("leaks").isNotNull(),
            "leaks": F.coalesce("leaks", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Return the documents for which `find_leaks` reports no leaks, preserving all columns."""
    doc_excerpts, leaks = _match_excerpts(docs, benchmark, **thresholds)
    return anti_join_rows(
        docs,
        join_skewed_lookup(
            doc_excerpts, leaks.select("excerpt").distinct(), ["excerpt"], "left_semi"
        ),
    )
