"""Weakly supervised quality filtering, implemented with native Spark expressions only.

Each rule votes for or against a document, or abstains. Rule accuracies are estimated from their agreement across the
corpus, and documents are filtered on the resulting quality probability instead of having to pass every rule.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.evaluation import evaluate_once
from tidemark.llm.columns import (
    WHITE_SPACE,
    let,
    lines,
    null_to_empty,
    index_range,
    words,
)
from tidemark.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from tidemark.llm.rows import (
    ROW_KEY,
    row_key,
    materialize_and_free_shuffle,
    anti_join_rows,
)

REPEAT_WINDOW = 5
# Hard limits that apply regardless of the votes: the minimum word count and the maximum percentage of repeated words.
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
# The model is fitted on one count per vote pattern, and n rules produce up to 3 ** n patterns.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by two SQL predicates over `text_statistics`. It abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str

    @property
    def vote(self) -> Column:
        label = F.when(F.col("n_words") == 0, ABSTAIN).when(F.expr(self.bad_if), BAD)
        return label.when(F.expr(self.good_if), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols > 2 + 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule(
        "letters",
        "n_non_letters > 0.4 * word_chars",
        "n_non_letters <= 0.1 * word_chars",
    ),
    Rule(
        "punctuation",
        "n_punctuation > 2 + 0.5 * n_words",
        "n_punctuation <= 0.35 * n_words",
    ),
    Rule(
        "letterless_words",
        "n_letterless_words > 2 + 0.25 * n_words",
        "n_letterless_words <= 0.1 * n_words",
    ),
    Rule("capitals", "n_capitals > 0.4 * word_chars", "n_capitals <= 0.1 * word_chars"),
    Rule(
        "word_length",
        "word_chars / n_words NOT BETWEEN 3 AND 10",
        "word_chars / n_words BETWEEN 4 AND 7",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words >= pow(n_words, 0.85)",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 1 + 0.3 * n_lines",
        "n_dup_lines = 0 AND n_lines > 1",
    ),
    Rule(
        "repeated_passages",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words <= 0.05 * n_words",
    ),
)


def _window_hashes(tokens: Column) -> Column:
    """Hash each window of `REPEAT_WINDOW` words. Combines hashes of shorter n-grams to avoid building the windows."""

    def extend_ngrams(ngram_hashes: Column, step: int) -> Column:
        count = F.greatest(F.size(ngram_hashes) - step, F.lit(0))
        return F.zip_with(
            F.slice(ngram_hashes, 1, count),
            F.slice(ngram_hashes, step + 1, count),
            lambda a, b: F.xxhash64(a, b),
        )

    hashes, width = tokens, 1
    while step := min(width, REPEAT_WINDOW - width):
        hashes = let(hashes, partial(extend_ngrams, step=step))
        width = width + step
    return hashes


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                *(key(F.get(sorted_items, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a window of `REPEAT_WINDOW` words that occurs more than once.

    Hashes are only used to find candidates. Each window is packed into one sortable long, with 32 hash bits in the high
    half and its start offset in the low half. Windows that share those hash bits are then compared by their text.
    """

    def decode_window(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**32 - 1).cast("int")
        text = F.array_join(F.slice(tokens, start + 1, REPEAT_WINDOW), " ")
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        packed = F.transform(
            hashes, lambda value, start: F.shiftleft(value, 32).bitwiseOR(start)
        )
        candidates = _filter_duplicate_keys(
            packed, lambda value: F.shiftright(value, 32)
        )
        repeated = _filter_duplicate_keys(
            F.transform(candidates, decode_window), lambda window: window.text
        )
        exact_count = let(F.sort_array(repeated.start), count_covered_words)
        # Skip the sort when all window hashes are distinct, which is the common case.
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), exact_count
        ).otherwise(0)

    return let(_window_hashes(tokens), count_from_hashes)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's key and the counts the rules vote on, computed over the full text. Blank lines are ignored."""
    non_blank_lines = F.filter(
        lines("text"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    )
    # Text is mostly lowercase letters. Collapsing each run to one character leaves less for the other regexes to scan.
    collapsed_text = F.regexp_replace(
        null_to_empty("text"), r"\p{Ll}[\p{Ll} ]*\p{Ll}", "a"
    )
    derived_cols = F.stack(
        F.lit(1), words("text"), non_blank_lines, collapsed_text
    ).alias("words", "lines", "outline")
    non_letters = F.regexp_replace("outline", r"[\s\p{L}\p{M}]+", "")
    parsed = docs.select(*row_key(), derived_cols).withColumn(
        "non_letters", evaluate_once(non_letters)
    )

    def count_chars(col_name: str, char_class: str) -> Column:
        return F.length(F.regexp_replace(col_name, f"[^{char_class}]+", ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_chars("non_letters", "#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_non_letters": F.length("non_letters"),
        "n_punctuation": count_chars("non_letters", r"\p{P}\p{S}"),
        "n_capitals": count_chars("outline", r"\p{Lu}"),
        "n_letterless_words": F.regexp_count(
            "outline", F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")
        ),
    }
    return parsed.select(
        *ROW_KEY, *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def fit_rules(statistics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all documents."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote.")
    pattern_counts = statistics.groupBy(F.array(*(rule.vote for rule in rules))).count()
    return fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts.collect()}, len(rules)
    )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the `text_statistics` of each row with these additional columns:

    - `quality_probability`: the probability that the document is good, given its votes.
    - `objections`: the names of the rules that voted against it.
    - `base_failed`: whether it has under `MIN_WORDS` words or over `MAX_REPEAT_PERCENT` of them in repeated windows.
    - `kept`: whether it passes those hard limits and reaches `min_probability`.

    Null or blank text has all counts 0, gets no votes and fails the hard limits. Duplicate rows are each used in the
    fit and returned. Text is never truncated. Other columns are ignored, and empty input produces empty output.
    """
    statistics = materialize_and_free_shuffle(text_statistics(docs))
    model = fit_rules(statistics, rules)
    log_odds_terms = (
        F.when(rule.vote == GOOD, weight[GOOD])
        .when(rule.vote == BAD, weight[BAD])
        .otherwise(0.0)
        for rule, weight in zip(rules, model.vote_weights)
    )
    probability = (1 + F.tanh(sum(log_odds_terms, F.lit(model.prior_log_odds)) / 2)) / 2
    scored = statistics.select(
        "*",
        evaluate_once(probability).alias("quality_probability"),
        F.array_compact(
            F.array(*(F.when(rule.vote == BAD, rule.name) for rule in rules))
        ).alias("objections"),
        F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ).alias("base_failed"),
    )
    return scored.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the documents that `score_quality` marks as `kept`, preserving all columns."""
    return anti_join_rows(
        docs, score_quality(docs, rules, min_probability).filter("NOT kept")
    )
