"""Normalize texts into templates: tokens without case, accents or punctuation, with numbers, names and units as slots."""

import re
import string
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.batches import (
    hash_strings,
    hash_windows,
    list_lengths,
    offsets,
    concat_ranges,
    split_words,
)

LITERAL, NUMBER, UNIT, NAME, SIGN, LIST = range(6)

# English number words, and units of length, mass, volume, time, money and proportion.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree
""".split()
UNIT_FORMS = """
    inch inches foot feet mm cm m km ft yd mi mph kph mg g kg oz lb lbs ml l gal sec min h hr hrs
    yen usd eur gbp $ € £ ¥ ₹ percent %
""".split()
# Words that are capitalised only because they start a sentence, and are not part of a name that follows.
OPENING_WORDS = """
    a an the and but or so if then when while after before since because although as at by for from in of on to with
    is are was were do does did has have had can could should would how what which who why where
    now later next today yesterday tomorrow finally suppose assume let help
""".split()
# Lowercase particles that can appear inside a personal name.
NAME_PARTICLES = (
    "al bin da de del della den der di dos du el ibn la le ter van von zu".split()
)

_OPERATOR_VARIANTS = {"-": "[−–]", "*": "[×⋅]", "/": "[÷⁄]"}
# Doubled symbols (**, //, --) are formatting, and a hyphen between letters is not a minus sign.
_OPERATOR_PATTERN = r"[+=^]|\*(?<!\*\*)(?!\*)|/(?<!//)(?!/)|-(?<!--)(?!-)(?:(?<![^\W\d_]-)|(?![^\W\d_]))"
# Matches a number, a unit symbol, one Chinese or Japanese character, a run of other letters, or an arithmetic operator.
_TOKEN_PATTERN = re.compile(
    rf"\d+(?:[.,]\d+)*|[$€£¥₹%]|[\u3040-\u9fff]|[^\W\d_\u3040-\u9fff]+|{_OPERATOR_PATTERN}"
)
_SINGLE_TOKEN_PATTERN = r"^[\p{Lu}\p{Ll}]+$"
_PUNCTUATION = _TOKEN_PATTERN.sub("", string.punctuation)
_CLAUSE_END_PATTERN = r"[.,;:!?…。，；：！？][^\pL\pN]*$"
_SENTENCE_END_PATTERN = r"""[.:!?…。：！？"'”’»][^\pL\pN]*$"""
_QUESTION_MARK_PATTERN = r"[?？][^\pL\pN]*$"
_OPENING_QUOTE_PATTERN = r"""^[^\pL\pN]*["'“‘«]"""
_ABBREVIATION_PATTERN = r"^\PL*(?:Mr|Mrs|Ms|Dr|Prof|(?:\p{Lu}\.)*\p{Lu})\.$"


def _tokenise(words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a string array that holds each word's tokens contiguously, and each word's start index and token count.

    Most words are a single run of letters once punctuation is trimmed, so only the rest go through the token regex.
    """
    unaccented = pc.replace_substring_regex(
        pc.utf8_normalize(words, "NFKD"), r"\p{M}+", ""
    )
    trimmed = pc.ascii_trim(unaccented, _PUNCTUATION)
    mixed_idx = np.flatnonzero(
        ~pc.match_substring_regex(trimmed, _SINGLE_TOKEN_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    mixed_words = trimmed.take(mixed_idx)
    for operator, variants in _OPERATOR_VARIANTS.items():
        mixed_words = pc.replace_substring_regex(mixed_words, variants, operator)
    token_lists = list(
        map(_TOKEN_PATTERN.findall, mixed_words.to_numpy(zero_copy_only=False))
    )
    starts = np.arange(len(words))
    counts = np.ones(len(words), np.int64)
    counts[mixed_idx] = list(map(len, token_lists))
    starts[mixed_idx] = len(words) + offsets(counts[mixed_idx])[:-1]
    return (
        pa.concat_arrays(
            [trimmed, pa.array(chain.from_iterable(token_lists), trimmed.type)]
        ),
        starts,
        counts,
    )


def _casefold_tokens(tokens: pa.Array) -> pa.Array:
    is_non_ascii = pc.invert(pc.string_is_ascii(tokens))
    casefolded = map(
        str.casefold, tokens.filter(is_non_ascii).to_numpy(zero_copy_only=False)
    )
    return pc.replace_with_mask(
        pc.ascii_lower(tokens), is_non_ascii, pa.array(casefolded, tokens.type)
    )


def _classify_tokens(tokens: pa.Array, casefolded: pa.Array) -> np.ndarray:
    units = pa.array([*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *UNIT_FORMS])
    starts_with_digit = pc.utf8_is_decimal(pc.utf8_slice_codeunits(tokens, 0, 1))
    masks = (
        pc.or_(starts_with_digit, pc.is_in(casefolded, pa.array(NUMBER_WORDS))),
        pc.is_in(casefolded, units),
        pc.utf8_is_title(tokens),
    )
    masks = *masks, pc.is_in(tokens, pa.array(list("+-*/=^")))
    return np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks],
        [NUMBER, UNIT, NAME, SIGN],
        LITERAL,
    )


def _regex_mask(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def _word_membership_mask(token_hashes: np.ndarray, words: list[str]) -> np.ndarray:
    return np.isin(token_hashes, hash_strings(pa.array(words)))


def _non_operator_mask(
    kinds: np.ndarray, values: np.ndarray, clause_breaks: np.ndarray
) -> np.ndarray:
    """Return the indices of `SIGN` tokens that are punctuation, i.e. not between two numbers or variables in one clause."""

    def is_operand(idx: np.ndarray) -> np.ndarray:
        return (kinds[idx] == NUMBER) | _word_membership_mask(
            values[idx], [*string.ascii_lowercase, *"π$€£¥₹"]
        )

    sign_idx = np.flatnonzero(kinds == SIGN)
    non_sign_idx = np.concatenate([[-1], np.flatnonzero(kinds != SIGN), [len(kinds)]])
    next_non_sign = np.searchsorted(non_sign_idx, sign_idx)
    clause_ends = np.flatnonzero(clause_breaks)
    left = non_sign_idx[next_non_sign - 1]
    right = non_sign_idx[next_non_sign]
    within_clause = np.flatnonzero(
        np.searchsorted(clause_ends, left, "right")
        == np.searchsorted(clause_ends, right, "right")
    )
    left = left[within_clause]
    right = right[within_clause]
    return np.delete(
        sign_idx,
        within_clause[(is_operand(left) | (kinds[left] == UNIT)) & is_operand(right)],
    )


def _hash_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the windows at `starts`, which must be ascending. Only values inside those windows are read, once each."""
    lengths = np.minimum(np.diff(starts, append=len(values)), width)
    return hash_windows(values[concat_ranges(starts, lengths)], width)[
        offsets(lengths)[:-1]
    ]


@dataclass(frozen=True)
class Templates:
    """A tokenised batch of texts: token types (`kinds`), case-folded token hashes (`values`) and text offsets (`bounds`).

    Any capitalised word is a potential name regardless of position, so a passage tokenises the same in any context.
    `pauses`, `stops` and `asks` are masks over token boundaries: `pauses` marks the end of a clause or text, `stops`
    marks line, sentence and quotation boundaries, and `asks` marks question marks. `edges` maps each boundary to its
    position in the original token sequence, which differs from its index once runs of tokens are merged (`joined`).
    """

    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    pauses: np.ndarray
    stops: np.ndarray
    asks: np.ndarray
    edges: np.ndarray
    joined: bool = False

    @classmethod
    def of(cls, texts: pa.Array) -> "Templates":
        lines = pc.split_pattern(texts, "\n")
        vocabulary, indices, n_words = split_words(lines.flatten())
        tokens, token_starts, token_counts = _tokenise(vocabulary)
        casefolded = _casefold_tokens(tokens)
        token_idx = concat_ranges(token_starts[indices], token_counts[indices])
        kinds = _classify_tokens(tokens, casefolded).astype(np.int8)[token_idx]
        values = hash_strings(casefolded)[token_idx]
        word_bounds = offsets(token_counts[indices])
        line_starts = offsets(n_words)
        text_starts = line_starts[offsets(list_lengths(lines))]

        def mark_boundaries_before(
            bounds: np.ndarray, *word_indices: np.ndarray
        ) -> np.ndarray:
            mask = np.zeros(bounds[-1] + 1, bool)
            mask[bounds[np.concatenate(word_indices)]] = True
            return mask

        clause_ends, sentence_ends, quote_starts = (
            np.flatnonzero(_regex_mask(vocabulary, pattern)[indices])
            for pattern in (
                _CLAUSE_END_PATTERN,
                _SENTENCE_END_PATTERN,
                _OPENING_QUOTE_PATTERN,
            )
        )
        non_operator_idx = _non_operator_mask(
            kinds,
            values,
            mark_boundaries_before(word_bounds, text_starts, clause_ends + 1),
        )
        kinds = np.delete(kinds, non_operator_idx)
        values = np.delete(values, non_operator_idx)
        word_bounds -= np.searchsorted(non_operator_idx, word_bounds)
        is_abbreviation = _regex_mask(
            vocabulary.take(indices[clause_ends]), _ABBREVIATION_PATTERN
        )
        clause_breaks = mark_boundaries_before(
            word_bounds, text_starts, clause_ends[~is_abbreviation] + 1
        )
        sentence_breaks = mark_boundaries_before(
            word_bounds, line_starts, sentence_ends + 1, quote_starts
        )
        question_breaks = mark_boundaries_before(
            word_bounds,
            sentence_ends[
                _regex_mask(
                    vocabulary.take(indices[sentence_ends]), _QUESTION_MARK_PATTERN
                )
            ]
            + 1,
        )
        return cls(
            kinds,
            values,
            word_bounds[text_starts],
            clause_breaks,
            sentence_breaks,
            question_breaks,
            np.arange(len(clause_breaks)),
        )

    def with_runs_joined(self) -> "Templates":
        """Return templates with each multi-word name, multi-word number or list of numbers merged into one slot and value."""
        merged = self._joining(self._continuations())
        list_continuations = merged._list_continuations()
        merged.kinds[list_continuations - 1] = LIST
        return (
            merged._joining(list_continuations) if len(list_continuations) else merged
        )

    def _joining(self, continuations: np.ndarray) -> "Templates":
        retained_idx = np.delete(np.arange(len(self.edges)), continuations)
        values = self.values[retained_idx[:-1]]
        run_idx = np.searchsorted(retained_idx, continuations) - 1
        np.add.at(
            values,
            run_idx,
            self.values[continuations]
            * (2 * (continuations - retained_idx[run_idx]) + 1).astype(np.uint64),
        )
        kinds = self.kinds[retained_idx[:-1]]
        bounds = np.searchsorted(retained_idx, self.bounds)
        boundary_arrays = (
            array[retained_idx]
            for array in (self.pauses, self.stops, self.asks, self.edges)
        )
        return Templates(kinds, values, bounds, *boundary_arrays, joined=True)

    def _list_continuations(self) -> np.ndarray:
        """Return indices of tokens after the first number in a run of numbers and units, e.g. "3, 7, 8" or "5 km 300 m"."""
        idx = np.flatnonzero((self.kinds == NUMBER) | (self.kinds == UNIT))
        is_run_start = (np.diff(idx, prepend=-2) > 1) | self.stops[idx]
        is_number = self.kinds[idx] == NUMBER
        run_idx = np.cumsum(is_run_start) - 1
        numbers_before = offsets(is_number)[:-1]
        return idx[
            (numbers_before > numbers_before[is_run_start][run_idx])
            & (np.bincount(run_idx, is_number)[run_idx] > 1)
        ]

    def _continuations(self) -> np.ndarray:
        """Return indices of tokens that continue a name or number, e.g. in "Li Wei", "twenty-five" or "one hundred and five"."""
        kinds = self.kinds
        values = self.values
        clause_breaks = self.pauses
        candidates = np.flatnonzero(
            ((kinds == NAME) | (kinds == NUMBER)) & ~clause_breaks[:-1]
        )
        name_idx = candidates[
            (kinds[candidates] == NAME) & (kinds[candidates - 1] == NAME)
        ]
        name_idx = name_idx[~_word_membership_mask(values[name_idx - 1], OPENING_WORDS)]
        number_word_idx = candidates[
            _word_membership_mask(values[candidates], NUMBER_WORDS)
        ]
        and_idx = (
            number_word_idx[
                _word_membership_mask(values[number_word_idx - 1], ["and"])
                & ~clause_breaks[number_word_idx - 1]
            ]
            - 1
        )
        and_idx = and_idx[
            _word_membership_mask(
                values[and_idx - 1], ["hundred", "thousand", "million", "billion"]
            )
        ]
        # Treat "one hundred and two hundred" as two separate numbers.
        and_idx = and_idx[
            clause_breaks[and_idx + 2]
            | (values.take(and_idx + 2, mode="clip") != values[and_idx - 1])
        ]
        number_continuations = (
            number_word_idx[kinds[number_word_idx - 1] == NUMBER],
            and_idx,
            and_idx + 1,
        )
        return np.concatenate(
            [
                np.union1d(
                    name_idx,
                    self._particles_before(candidates[kinds[candidates] == NAME]),
                ),
                *number_continuations,
            ]
        )

    def _particles_before(self, name_idx: np.ndarray) -> np.ndarray:
        """Return indices of the one or two particles linking two names, e.g. in "Jan van der Meer", and of the second name."""

        def is_particle(idx: np.ndarray) -> np.ndarray:
            return (
                _word_membership_mask(self.values[idx], NAME_PARTICLES)
                & ~self.pauses[idx]
            )

        last_particle = name_idx[is_particle(name_idx - 1)] - 1
        first_particle = last_particle - (
            is_particle(last_particle - 1) & (self.kinds[last_particle - 1] != NAME)
        )
        follows_name = (
            self.kinds[first_particle - 1] == NAME
        ) & ~_word_membership_mask(self.values[first_particle - 1], OPENING_WORDS)
        return np.concatenate(
            [
                first_particle[follows_name],
                last_particle[follows_name],
                last_particle[follows_name] + 1,
            ]
        )

    def window_hashes(
        self, width: int, names_as_slots: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each template window.

        If `names_as_slots` is false, names are treated as literals, which makes matching case-insensitive.
        `joined` templates number their positions differently, so they get distinct hashes. A window made up only of
        slots would match any table, so it is hashed by its capitalised words, or by its token values if it has none.
        """
        is_slot = (
            (self.kinds != LITERAL)
            & (self.kinds != SIGN)
            & (names_as_slots | (self.kinds != NAME))
        )
        placeholders = hash_strings(
            pa.array(["", "<number>", "<unit>", "<name>", "", "<list>"])
        )
        starts = concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )
        slots_before = offsets(is_slot)
        hashes = hash_windows(
            np.where(is_slot, placeholders[self.kinds], self.values), width
        )[starts]
        slot_only_idx = np.flatnonzero(
            slots_before[starts + width] - slots_before[starts] == width
        )
        if len(slot_only_idx):
            names_before = offsets(self.kinds == NAME)
            has_name = (
                names_before[starts[slot_only_idx] + width]
                > names_before[starts[slot_only_idx]]
            )
            values_with_names = np.where(
                self.kinds == NAME, self.values, placeholders[self.kinds]
            )
            for values, window_idx in (
                (values_with_names, slot_only_idx[has_name]),
                (self.values, slot_only_idx[~has_name]),
            ):
                hashes[window_idx] = _hash_windows(values, starts[window_idx], width)
        return starts, ~hashes if self.joined else hashes

    def stand_out(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return whether each window spans whole lines, sentences or quotations, or ends in a question mark."""
        # Ignore `SIGN` tokens at the start or end of a line, such as the bullet before an exercise.
        sentence_breaks = self.stops.copy()
        sign_idx = np.flatnonzero(self.kinds == SIGN)
        run_ids = sign_idx - np.arange(len(sign_idx))
        boundary_signs = sign_idx[
            np.isin(
                run_ids,
                run_ids[sentence_breaks[sign_idx] | sentence_breaks[sign_idx + 1]],
            )
        ]
        sentence_breaks[boundary_signs] = sentence_breaks[boundary_signs + 1] = True
        return (
            sentence_breaks[starts] & sentence_breaks[starts + width]
            | self.asks[starts + width]
        )

    def describe(
        self, starts: np.ndarray, hashes: np.ndarray, width: int, names_as_slots: bool
    ) -> pa.RecordBatch:
        """Return one row per window with its `text_no`, that text's `n_tokens`, its `start`, `window_hash` and tokens."""
        text_no = np.searchsorted(self.bounds, starts, "right") - 1
        token_idx = (starts[:, None] + np.arange(width)).ravel()
        kinds = np.where(
            names_as_slots | (self.kinds[token_idx] != NAME),
            self.kinds[token_idx],
            LITERAL,
        )
        edges = (
            self.edges[starts[:, None] + np.arange(width + 1)]
            - self.edges[self.bounds[text_no], None]
        )
        row_idx = np.arange(len(starts) + 1, dtype=np.int32)
        list_offsets = row_idx * width
        return pa.record_batch(
            {
                "text_no": text_no,
                "n_tokens": np.diff(self.edges[self.bounds])[text_no],
                "start": starts - self.bounds[text_no],
                "window_hash": hashes.view(np.int64),
                "kinds": pa.ListArray.from_arrays(list_offsets, kinds.astype(np.int8)),
                "values": pa.ListArray.from_arrays(
                    list_offsets, self.values[token_idx].view(np.int64)
                ),
                "edges": pa.ListArray.from_arrays(
                    list_offsets + row_idx, edges.ravel()
                ),
                "joined": np.full(len(starts), self.joined),
            }
        )
