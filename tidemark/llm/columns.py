"""Column expressions for strings and arrays. A word is a run of characters other than ASCII whitespace."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract the given capture group from each leftmost, non-overlapping regex match."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), group)


def words(text: Column | str) -> Column:
    """Split a text into words."""
    return matches(text, r"\S+")


def has_min_words(text: Column | str, count: int) -> Column:
    """Check whether a text has at least `count` words, without scanning past them."""
    return null_to_empty(text).rlike(rf"\A(?:\s*+\S++){{{count}}}")


def lines(text: Column | str) -> Column:
    """Split a text into lines. An empty text yields one empty line."""
    return F.split(null_to_empty(text), "\n")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. `translate` is slow, so it is used only for texts with non-ASCII characters."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it for every element of an array."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 up to but excluding `count`."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def running_sum(numbers: Column) -> Column:
    """Return the inclusive prefix sums. Doubling the stride takes log n passes; appending would copy n arrays."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def compute_prefix_sums(values: Column) -> Column:
        return F.aggregate(
            index_range(F.ceil(F.log2(F.size(values) + 1)).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers.cast("array<bigint>"), compute_prefix_sums)
