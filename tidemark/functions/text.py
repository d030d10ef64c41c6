"""String helpers for trimming, case folding, keyword matching and deterministic IDs."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim removes only the space character. U+3000 is the highest Unicode whitespace code point.
_WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def casefold_key(text: Column | str) -> Column:
    """Return a trimmed, case-folded comparison key. For example, 'ß' and 'SS' have the same key."""
    return F.upper(F.replace(F.lower(strip(text)), F.lit("ß"), F.lit("ss")))


def any_word_pattern(words: Iterable[str]) -> str:
    """Build a regex that matches any of the words literally."""
    return "|".join(re.escape(word) for word in words)


def contains_any(text: Column | str, words: Iterable[str]) -> Column:
    """Return whether the text contains any of `words`, ignoring case. `words` must be lowercase."""
    return F.lower(text).rlike(any_word_pattern(words))


def first_match_index(text: Column | str, words: Sequence[str]) -> Column:
    """Return the index of the first of `words` found in the text, ignoring case, or null. `words` must be lowercase."""
    lowered = F.lower(text)
    return F.coalesce(
        *(F.when(lowered.contains(word), index) for index, word in enumerate(words))
    )


def look_up(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up `key` in a small static mapping, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )


def _digest(parts: Sequence[Column | str]) -> Column:
    columns = [F.col(part) if isinstance(part, str) else part for part in parts]
    return F.sha2(
        F.to_json(F.array(*(column.cast("string") for column in columns))), 256
    )


def deterministic_uuid(*parts: Column | str) -> Column:
    """Hash `parts` into a UUID-formatted ID that is stable across reruns."""
    return F.regexp_replace(
        _digest(parts), "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def deterministic_numeric_id(*parts: Column | str) -> Column:
    """Hash `parts` into a stable numeric ID. It is at least 2**62 to avoid collisions with auto-increment IDs."""
    return F.conv(F.substring(_digest(parts), 1, 15), 16, 10).cast("long") + 2**62
