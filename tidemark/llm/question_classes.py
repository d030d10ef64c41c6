"""Equivalence classes of benchmark questions that differ only in their template slot values.

A generated benchmark instantiates one template with thousands of values, and a corpus may contain millions of variants.
Texts are therefore aligned once per class, and a hash of their slot values looks up the quoted question, if any.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import materialize_and_free_shuffle
from tidemark.llm.templates import LITERAL, NAME, SIGN
from tidemark.operators.relational.skew import join_skewed_lookup

_QUESTION_KEY = ("item_id", "item_hash")
_POSITION_KEY = ("form", "joined", "head")


def window_tokens() -> Column:
    """Return a window's tokens as structs of first position (`head`), last position (`tail`), `kind` and `value`."""
    token_sql = "struct(edges[n] AS head, edges[n + 1] - 1 AS tail, kind AS kind, `values`[n] AS value)"
    return F.expr(f"transform(kinds, (kind, n) -> {token_sql})")


@dataclass(frozen=True)
class QuestionClasses:
    """The `tokens` of all questions, tagged with their class ID (`form`), and the distinct `windows` of each class.

    Questions share a form if they have the same literal words, the same slot kinds and the same pattern of repeated
    slot values. A slot's `variable` is the first position at which its value occurs; it is null for literal words.
    """

    tokens: DataFrame
    windows: DataFrame

    @classmethod
    def of(cls, item_windows: DataFrame) -> Self:
        exploded = item_windows.repartition("item_hash").select(
            *_QUESTION_KEY, "n_tokens", "joined", F.inline(window_tokens())
        )
        # A name is also parsed as a literal word. Literals have the lowest kind, so max() prefers the name.
        deduplicated = exploded.groupBy(
            *_QUESTION_KEY, "n_tokens", "joined", "head", "value"
        ).agg(F.max("kind").alias("kind"))
        first_position_sql = (
            "min(head) OVER (PARTITION BY item_hash, joined, kind, value)"
        )
        variable_tokens = deduplicated.selectExpr(
            "*",
            f"IF(kind IN ({LITERAL}, {SIGN}), NULL, {first_position_sql}) AS variable",
        )
        token_hash_sql = (
            "xxhash64(n_tokens, joined, head, kind, coalesce(variable, value))"
        )
        tokens = materialize_and_free_shuffle(
            variable_tokens.selectExpr(
                "*",
                f"bit_xor({token_hash_sql}) OVER (PARTITION BY item_hash, item_id) form",
            )
        )
        class_windows = item_windows.join(
            tokens.select("item_hash", "form").distinct(), "item_hash"
        )
        return cls(
            tokens,
            materialize_and_free_shuffle(
                class_windows.drop(*_QUESTION_KEY, "values").distinct()
            ),
        )

    @property
    def members(self) -> DataFrame:
        """The `item_id` and `form` of each question."""
        return self.tokens.select(*_QUESTION_KEY, "form").distinct().drop("item_hash")

    @property
    def summary(self) -> DataFrame:
        """One row per `form`, with its minimum `item_id` and its question count, `n_items`."""
        return self.members.groupBy("form").agg(
            F.min("item_id").alias("item_id"), F.count("*").alias("n_items")
        )

    def with_variables(self, aligned_tokens: DataFrame) -> DataFrame:
        """Add each aligned token's `variable`, and flag as `renamed` the names no question has at that position."""
        slots = self.tokens.filter("variable IS NOT NULL")
        known_names = (
            slots.filter(F.col("kind") == NAME)
            .selectExpr(*_POSITION_KEY, "value", "true AS known")
            .distinct()
        )
        with_variable = join_skewed_lookup(
            aligned_tokens,
            slots.select(*_POSITION_KEY, "variable").distinct(),
            list(_POSITION_KEY),
            "left",
        )
        with_known_flag = join_skewed_lookup(
            with_variable, known_names, [*_POSITION_KEY, "value"], "left"
        )
        return with_known_flag.withColumn(
            "renamed", F.expr(f"kind = {NAME} AND known IS NULL")
        ).drop("known")

    def with_quoted(self, alignments: DataFrame) -> DataFrame:
        """Add `quoted_id`, the question whose slot values match an alignment's `tokens`, or flag them as `changed`.

        Question values are hashed once per distinct set of covered slots, however many alignments cover that set.
        """
        filled_slots_sql = "array_distinct(transform(filter(tokens, t -> t.variable IS NOT NULL), t -> struct(t.head, t.value)))"
        slot_hash_sql = "aggregate(filled, 0L, (so_far, slot) -> so_far ^ xxhash64(slot.head, slot.value)) AS filling"
        hashed = materialize_and_free_shuffle(
            alignments.selectExpr("*", f"{filled_slots_sql} AS filled").selectExpr(
                "*", slot_hash_sql
            )
        )
        slot_sets = hashed.selectExpr(
            "form", "joined", "sort_array(filled.head) AS heads"
        ).distinct()
        slot_positions = slot_sets.selectExpr(
            "form", "joined", "xxhash64(heads) AS cover", "explode(heads) AS head"
        )
        per_question = slot_positions.join(self.tokens, list(_POSITION_KEY)).groupBy(
            "form", "joined", "cover", *_QUESTION_KEY
        )
        question_hashes = per_question.agg(
            F.bit_xor(F.xxhash64("head", "value")).alias("filling")
        )
        join_keys = ["form", "joined", "filling"]
        question_lookup = question_hashes.groupBy(*join_keys).agg(
            F.min("item_id").alias("quoted_id"), F.lit(False).alias("changed")
        )
        with_question = join_skewed_lookup(hashed, question_lookup, join_keys, "left")
        return with_question.withColumn(
            "changed", F.expr("coalesce(changed, size(filled) > 0)")
        ).drop("filled", "filling")
