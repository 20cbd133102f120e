"""Format conversations with any chat template and compute the loss mask in a template-agnostic way.

The template is treated as a black-box function from turns to a string. Rendering one additional turn and diffing the
outputs shows what that turn added. If the earlier output is not a prefix of the later one, the template has rewritten
history (e.g. by dropping earlier reasoning), and the model would be trained on a context it never sees at inference.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    sequence,
)
from pyspark.sql.types import StructType

from millrace.functions.numbers import floor_div
from millrace.llm.chat_templates import (
    Template,
    Turn,
    parse_tagged,
    tagged_template,
    unescape,
)
from millrace.operators.skew import broadcast_if_small, join_on_group
from millrace.operators.sorted_groups import scan_groups
from millrace.session import materialize

TURNS_PER_PART = 64

# Two context turns preserve role alternation for templates that require it.
_CONTEXT_TURNS = 2
_TURNS_PER_RANGE = 4096
_PROBE_TEXTS = ("a", "b")

_FORMATTED_SCHEMA = """conv_id long, part long, formatted string, rewrites_history boolean,
    turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int, in_loss: boolean>>"""
_AUDIT_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, rewrites_history boolean"""


def format_chats(
    turns: DataFrame,
    template: Template = tagged_template,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one output row per ``part_turns`` turns.

    The output has ``conv_id``, ``part``, the ``formatted`` text, ``rewrites_history`` and ``turns``. Each element of
    ``turns`` holds the turn's span and its text span in code points, and whether that text is ``in_loss``. Every part
    after the first is rendered with the previous two turns as context, so the parts concatenate to the full rendering
    unless the template rewrites history or looks further back. This bounds task memory and keeps the cost linear in
    the number of turns.

    Rows are ordered by turn (nulls last), then by role and text; duplicate rows count as separate turns. A null role
    or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input produces an empty result.
    """
    if part_turns < _CONTEXT_TURNS:
        raise ValueError(f"A part holds at least {_CONTEXT_TURNS} turns")
    id_cols = (col(name).cast("long") for name in ("conv_id", "turn"))
    rows = turns.select(
        *id_cols, *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    )
    rows = rows.withColumn("is_unnumbered", col("turn").isNull())
    sort_cols = ["is_unnumbered", "turn", "role", "text"]
    long_conv_ids = (
        rows.groupBy("conv_id")
        .count()
        .filter(col("count") > part_turns)
        .select("conv_id")
    )
    long_conv_ids = broadcast_if_small(materialize(long_conv_ids))

    short_df = join_on_group(rows, long_conv_ids, ["conv_id"], "left_anti")
    short_df = short_df.withColumns({"part": lit(0), "is_context": lit(False)})
    primary_part = floor_div(col("position"), part_turns)
    parts = sequence(
        primary_part, floor_div(col("position") + _CONTEXT_TURNS, part_turns)
    )
    long_df = _with_positions(
        join_on_group(rows, long_conv_ids, ["conv_id"], "left_semi"), sort_cols
    )
    long_df = long_df.withColumn("part", explode(parts)).withColumn(
        "is_context", col("part") != primary_part
    )
    render = partial(_format_part, template, frozenset(loss_roles))
    parts_df = short_df.unionByName(long_df.select(short_df.columns))
    return scan_groups(
        parts_df,
        ["conv_id", "part"],
        sort_cols,
        render,
        StructType.fromDDL(_FORMATTED_SCHEMA),
    )


def audit_tagged_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse the tagged-template output of :func:`format_chats` and compute checksums for each conversation.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. Hashing is sequential, so a conversation's parts
    are streamed through a single task in constant memory.
    """
    return scan_groups(
        formatted_df,
        ["conv_id"],
        ["part"],
        _audit_conversation,
        StructType.fromDDL(_AUDIT_SCHEMA),
    )


def locate_turns(
    template: Template, turns: Sequence[Turn]
) -> tuple[str, bool, list[tuple[int, int, int, int]]]:
    """Return the rendered text, whether history was rewritten, and each turn's start, end, text start and text end."""
    rendered, ends, rewrites_history = "", [], False
    for count in range(1, len(turns) + 1):
        previous = rendered
        rendered = template(turns[:count])
        rewrites_history = rewrites_history or not rendered.startswith(previous)
        ends.append(len(rendered))
    if not rewrites_history:
        text_spans = [
            _find_text_span(template, turns[: i + 1], i, end) or (end, end)
            for i, end in enumerate(ends)
        ]
    else:
        # Prefix offsets don't apply to the final output, so assume each turn ends where its text ends.
        text_spans, end = [], 0
        for i in range(len(turns)):
            text_spans.append(
                _find_text_span(template, turns, i, len(rendered)) or (end, end)
            )
            end = text_spans[-1][1]
        ends = [*(end for _, end in text_spans[:-1]), len(rendered)]
    return (
        rendered,
        rewrites_history,
        [(*bounds, *span) for bounds, span in zip(pairwise([0, *ends]), text_spans)],
    )


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, length: int
) -> tuple[int, int] | None:
    """Find a turn's text span in a rendering of ``length`` characters by substituting two probe texts and diffing."""
    left, right = (
        template([*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]])
        for probe in _PROBE_TEXTS
    )
    if left == right:
        return None
    start = _common_prefix_length(left, right)
    return start, max(
        start, length - _common_prefix_length(left[start:][::-1], right[start:][::-1])
    )


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(min(len(left), len(right))),
        True,
        key=lambda i: left[: i + 1] != right[: i + 1],
    )


def _with_positions(rows: DataFrame, sort_cols: list[str]) -> DataFrame:
    """Add each row's zero-based ``position`` in its conversation, partitioning by turn range to spread the work."""
    bucketed_df = rows.withColumn("range", floor_div(col("turn"), _TURNS_PER_RANGE))
    running_count = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy(asc_nulls_last("range"))
    )
    counts_df = bucketed_df.groupBy("conv_id", "range").count()
    offsets_df = counts_df.select(
        "conv_id", "range", (running_count - col("count")).alias("first")
    )
    row_index = (
        row_number().over(Window.partitionBy("conv_id", "range").orderBy(sort_cols)) - 1
    )
    return join_on_group(bucketed_df, offsets_df, ["conv_id", "range"]).withColumn(
        "position", col("first") + row_index
    )


def _format_part(
    template: Template, loss_roles: frozenset[str], key: tuple, rows: Iterator[tuple]
) -> Iterator[tuple]:
    rows = list(rows)
    n_context = sum(row.is_context for row in rows)
    if n_context < len(rows):
        turns = [Turn(row.role, row.text) for row in rows]
        rendered, rewrites_history, spans = locate_turns(template, turns)
        part_start = spans[n_context][0]
        turn_spans = [
            (
                turn.role,
                *(offset - part_start for offset in span),
                turn.role in loss_roles,
            )
            for turn, span in zip(turns[n_context:], spans[n_context:])
        ]
        yield *key, rendered[part_start:], rewrites_history, turn_spans


def _audit_conversation(key: tuple, parts: Iterator[tuple]) -> Iterator[tuple]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for part in parts:
        turns = parse_tagged(part.formatted)
        segments = (
            part.formatted[turn["text_start"] : turn["text_end"]]
            for turn in part.turns
            if turn["in_loss"]
        )
        loss_text = "".join(map(unescape, segments))
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part.formatted)
        rewrites_history |= part.rewrites_history
    yield *key, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars, rewrites_history
