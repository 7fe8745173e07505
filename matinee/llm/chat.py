"""Reconstruct conversations from an event log and render them as training text.

Each event has a `conv_id`, a `turn` number, a `seq` that orders the events within that turn,
a `kind`, a `role` and a `text`. The kinds are:

    message      starts a message with a role and its initial text
    delta        appends streamed text to the turn's latest message
    edit         replaces its text
    regenerate   discards it for a new attempt, which may stream again
    delete       soft-deletes it; a later edit or regeneration restores it

A turn is rendered as `<turn>role<text>text</turn>` and a line feed. Roles and texts are escaped by
doubling backslashes and inserting one after the `<` of any literal marker. Markers in the output
are therefore unambiguous, and unescaping recovers the original text.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit

from matinee.operators.batches import Batches, Columns, map_batches

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 64

_TURN_PATTERN = re.compile(f"{OPEN}(.*?){BODY}(.*?){CLOSE}", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\|<(?=turn>|text>|/turn>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROWS_PER_BATCH = 256


@dataclass
class _Message:
    role: str
    chunks: list[str]
    deleted: bool = False


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to an event log with one complete message per row."""
    return turns.selectExpr(
        "conv_id", "turn", "bigint(NULL) AS seq", "'message' AS kind", "role", "text"
    )


def render_conversations(
    events: DataFrame, *, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay and render each conversation, returning conv_id, part, formatted and loss_spans.

    Concatenating the parts in order gives the full conversation. Each covers `turns_per_part` turn
    numbers, so most conversations are one row and very long ones are spread across tasks.
    `loss_spans` are the half-open [`start`, `end`) code point ranges of assistant text in the part.

    A null `turn` or `seq` sorts first, a null id forms its own group, and a null role or text is empty.
    Ties on `seq` are broken by kind (message first), role and text. Identical events with a `seq` are
    deduplicated as redeliveries; those with a null `seq` are all kept. Unknown kinds, events before
    a turn's first message, and extra columns are ignored.
    """
    normalized_events = events.select(
        col("conv_id").cast("bigint"),
        floor(col("turn") / turns_per_part).alias("part"),
        "turn",
        "seq",
        "kind",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    sorted_events = normalized_events.repartition(
        "conv_id", "part"
    ).sortWithinPartitions(
        "conv_id",
        "part",
        "turn",
        "seq",
        col("kind") != "message",
        "kind",
        "role",
        "text",
    )

    def render_parts(batches: Batches) -> Iterator[Columns]:
        parts = groupby(_rows(batches), itemgetter("conv_id", "part"))
        return _to_column_batches((*key, *_render_part(part)) for key, part in parts)

    schema = "conv_id bigint, part bigint, formatted string, loss_spans array<struct<start: int, end: int>>"
    return map_batches(sorted_events, render_parts, schema)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse rendered text into unescaped (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def summarize_rendered(rendered: DataFrame) -> DataFrame:
    """Return one row of counts and checksums per conversation, computed from its rendered parts.

    `turns_sha256` hashes the role and text, each followed by a line feed, of all `n_turns` turns.
    `loss_chars` and `loss_sha256` cover the unescaped text within the loss spans. Hashing is
    order-dependent, so a conversation's parts are streamed sequentially through a single task.
    """

    def summarize_conversations(batches: Batches) -> Iterator[Columns]:
        conversations = groupby(_rows(batches), itemgetter("conv_id"))
        return _to_column_batches(
            (conv_id, *_summarize_parts(parts)) for conv_id, parts in conversations
        )

    return map_batches(
        rendered.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        summarize_conversations,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
        " formatted_chars bigint",
    )


def _replay_events(events: Iterable[dict]) -> Iterator[tuple[str, str]]:
    """Replay one turn's events and return the final (role, text) of each non-deleted message."""
    messages, previous = [], None
    for event in events:
        if event == previous and event["seq"] is not None:
            continue
        previous, kind = event, event["kind"]
        if kind == "message":
            messages.append(_Message(event["role"], [event["text"]]))
        elif messages and kind == "delta":
            messages[-1].chunks.append(event["text"])
        elif messages and kind in ("edit", "regenerate"):
            messages[-1] = _Message(messages[-1].role, [event["text"]])
        elif messages and kind == "delete":
            messages[-1].deleted = True
    return (
        (message.role, "".join(message.chunks))
        for message in messages
        if not message.deleted
    )


def _render_part(events: Iterable[dict]) -> tuple[str, list[tuple[int, int]]]:
    rendered_turns, loss_spans, offset = [], [], 0
    for _, turn_events in groupby(events, itemgetter("turn")):
        for role, text in _replay_events(turn_events):
            header = OPEN + escape(role) + BODY
            body = escape(text)
            if role == TRAINED_ROLE:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            rendered_turns.append(header + body + CLOSE)
            offset += len(rendered_turns[-1])
    return "".join(rendered_turns), loss_spans


def _summarize_parts(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in parse(part["formatted"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_column_batches(rows: Iterator[tuple]) -> Iterator[Columns]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield list(zip(*chunk))
