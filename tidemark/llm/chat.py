"""Chat formatting: one training text and loss mask per conversation, using only native Spark expressions."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.evaluation import evaluate_once
from tidemark.llm.columns import let, matches, null_to_empty, index_range, running_sum


def _any_text_pattern(texts: Iterable[str]) -> str:
    return "|".join(map(re.escape, texts))


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit the roles and turns of a conversation.

    Consecutive turns with the same role form a block, wrapped in that role's opening and closing markers and separated
    by `next_turn`. For a role not in `roles`, the role name is written between the first two `other_role` markers,
    and the third closes the block.

    A marker that occurs in a text is escaped by inserting a backslash after its first character, even if it already
    has backslashes there. Escaping is reversible and leaves all other text unchanged.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    other_role: tuple[str, str, str]
    next_turn: str

    def __post_init__(self):
        markers = self.markers
        reserved = {marker[:1] for marker in markers} | {"\\"}
        if any(
            len(marker) < 2 or marker[0] == "\\" or reserved & set(marker[1:])
            for marker in markers
        ):
            raise ValueError(
                "A marker needs two characters, no backslash, and a first one found inside no marker."
            )
        if any(
            sum(other.startswith(marker) for other in markers) > 1 for marker in markers
        ):
            raise ValueError("No marker may equal or begin another.")

    @property
    def markers(self) -> list[str]:
        role_markers = [marker for pair in self.roles.values() for marker in pair]
        return [self.begin, *role_markers, *self.other_role, self.next_turn]

    def _first_character(self, backslash_pattern: str) -> str:
        """Build a regex matching a marker's first character when `backslash_pattern` and the rest of it follow."""
        return "|".join(
            f"{re.escape(first)}(?={backslash_pattern}(?:{_any_text_pattern(m[1:] for m in self.markers if m[0] == first)}))"
            for first in sorted({marker[0] for marker in self.markers})
        )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._first_character(r"\\*"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, "(" + self._first_character(r"\\+") + r")\\", "$1"
        )

    def opening(self, role: Column) -> Column:
        fallback = F.concat(
            F.lit(self.other_role[0]), self.escape(role), F.lit(self.other_role[1])
        )
        return _lookup(
            role, {name: pair[0] for name, pair in self.roles.items()}, fallback
        )

    def closing(self, role: Column) -> Column:
        return _lookup(
            role,
            {name: pair[1] for name, pair in self.roles.items()},
            F.lit(self.other_role[2]),
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other_role=("[ROLE]", "[SAYS]", "[/ROLE]"),
    next_turn="[MORE]",
)


def _lookup(key: Column, mapping: Mapping[str, str], default: Column) -> Column:
    return F.coalesce(
        *(F.when(key == name, value) for name, value in mapping.items()), default
    )


def _split_array(items: Column, starts: Column) -> Column:
    """Split an array into subarrays that begin at the indices in `starts`."""

    def slice_at(indices: Column) -> Column:
        return F.transform(
            indices,
            lambda start, i: F.slice(
                items,
                start + 1,
                F.coalesce(F.get(indices, i + 1), F.size(items)) - start,
            ),
        )

    return let(starts, slice_at)


def _group_turns_by_role(turns: Column) -> Column:
    """Group consecutive turns with the same role into blocks."""
    block_starts = F.filter(
        index_range(F.size(turns)),
        lambda i: ~turns[i].role.eqNullSafe(F.get(turns, i - 1).role),
    )
    return _split_array(turns, block_starts)


def _render_block(
    block: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Render each turn of a block as a struct of its escaped text, surrounding markers and `trained` flag."""
    return F.transform(
        block,
        lambda turn, i: F.struct(
            F.when(i == 0, template.opening(turn.role))
            .otherwise(template.next_turn)
            .alias("before"),
            template.escape(turn.text).alias("text"),
            F.when(i == F.size(block) - 1, template.closing(turn.role))
            .otherwise("")
            .alias("after"),
            turn.role.isin(*trained_roles).alias("trained"),
        ),
    )


def _loss_spans(parts: Column, offset: int) -> Column:
    def to_span(part: Column, cumulative_length: Column) -> Column:
        end = offset + cumulative_length - F.length(part.after)
        return F.when(
            part.trained,
            F.struct((end - F.length(part.text)).alias("start"), end.alias("end")),
        )

    lengths = F.transform(
        parts,
        lambda part: F.length(part.before) + F.length(part.text) + F.length(part.after),
    )
    return F.array_compact(F.zip_with(parts, running_sum(lengths), to_span))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `formatted`, `loss_spans` and `n_blocks`.

    `loss_spans` holds the half-open code point range of each text from one of the `trained_roles`, excluding markers.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input produces an empty result.

    Each conversation is collected into a single value, so it must fit in task memory and within 2 GB. If
    `turns_per_part` is set, each range of that many turn numbers is formatted as a separate row with a `part` column.
    """
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    keys = [
        F.col("conv_id"),
        *(
            [F.floor(F.col("turn") / turns_per_part).alias("part")]
            if turns_per_part
            else []
        ),
    ]
    conversations = turns.groupBy(F.struct(*keys).alias("key")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    merged = conversations.select(
        "key", evaluate_once(let(F.col("turns"), _group_turns_by_role)).alias("blocks")
    )
    parts = F.flatten(
        F.transform(
            "blocks", lambda block: _render_block(block, template, trained_roles)
        )
    )
    rendered = merged.select(
        "key", F.size("blocks").alias("n_blocks"), evaluate_once(parts).alias("parts")
    )
    body = F.array_join(
        F.transform("parts", lambda part: F.concat(part.before, part.text, part.after)),
        "",
    )
    return rendered.select(
        "key.*",
        F.concat(F.lit(template.begin), body).alias("formatted"),
        _loss_spans(F.col("parts"), len(template.begin)).alias("loss_spans"),
        "n_blocks",
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Parse a formatted conversation back into the `role` and `text` of each turn."""
    role_by_marker = {opening: role for role, (opening, _) in template.roles.items()}

    def parse_block(block: Column) -> Column:
        role = _lookup(block[0].marker, role_by_marker, block[0].text)
        texts = F.filter(
            block,
            lambda part: part.marker.isin(
                *role_by_marker, template.other_role[1], template.next_turn
            ),
        )
        return F.transform(
            texts, lambda part: F.struct(role.alias("role"), part.text.alias("text"))
        )

    def split_blocks(parts: Column) -> Column:
        block_starts = F.filter(
            index_range(F.size(parts)),
            lambda i: parts[i].marker.isin(*role_by_marker, template.other_role[0]),
        )
        return _split_array(parts, block_starts)

    def attach_markers(texts: Column) -> Column:
        return F.transform(
            matches(formatted, _any_text_pattern(template.markers)),
            lambda marker, i: F.struct(
                marker.alias("marker"), template.unescape(texts[i + 1]).alias("text")
            ),
        )

    return F.flatten(
        F.transform(
            let(
                let(
                    F.split(formatted, _any_text_pattern(template.markers)),
                    attach_markers,
                ),
                split_blocks,
            ),
            parse_block,
        )
    )


def extract_masked_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""

    def extract_span(utf32_bytes: Column, span: Column) -> Column:
        # Start the slice one character early, since decoding would strip a leading byte order mark.
        span_bytes = F.substring(
            utf32_bytes, 4 * span.start - 3, 4 * (span.end - span.start + 1)
        )
        return template.unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    # Use fixed-width UTF-32: with UTF-8, every substring would scan from the start of the conversation.
    return let(
        F.encode(formatted, "UTF-32"),
        lambda encoded: F.transform(
            loss_spans, lambda span: extract_span(encoded, span)
        ),
    )
