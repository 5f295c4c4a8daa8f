"""Chat conversations rebuilt from their event log and rendered for training.

A log holds one row per event: ``conv_id``, ``turn``, ``reply``, ``seq``,
``role``, ``event`` and ``text``.  ``reply`` numbers the messages of one turn.  The
events of a message are folded in order of ``seq``:

* ``delta`` appends streamed text,
* ``edit`` replaces the text so far,
* ``regenerate`` discards the text so far; the deltas after it form the new answer.

Log rows are partitioned by conversation and message and sorted within their
partition, and the fold streams over them, so it holds one message at a time
however long a conversation is.  The digests of whole conversations depend on the
order of all their turns; they are updated turn by turn in the same way.

The template writes ``<|turn|>role<|text|>message<|end|>``.  Control strings
inside roles and texts get a backslash after their first character, which
``read_back`` removes, so a message can neither end its turn nor open another.

Defined results for odd input: a null text is empty; a null role is an empty
role; null turns come first; rows that are equal in every column are one event
delivered twice and count once; events of equal ``seq`` are folded in order of
kind and text; an unknown kind of event fails the job; an empty log gives no
conversations.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# This template's marks and those of other common chat templates.
CONTROL = r"\|(?:turn|text|end|im_start|im_end|endoftext)\|>|/?s>|/?INST\]|/?SYS>>"
ESCAPE = re.compile(rf"([<\[])(\\*)(?={CONTROL})")
UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={CONTROL})")
RENDERED = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

EVENTS = ["conv_id", "turn", "reply", "seq", "event", "role", "text"]
MESSAGE = ["conv_id", "turn", "reply"]
TURN_SCHEMA = ("conv_id bigint, turn bigint, reply bigint, role string, rendered string, "
               "loss_start bigint, loss_end bigint")


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def fold(events: Iterator[tuple[str, str]]) -> str:
    """The final text of a message from its ordered (event, text) pairs."""
    parts: list[str] = []
    for event, text in events:
        if event == "regenerate":
            parts = []
        elif event == "edit":
            parts = [text]
        elif event == "delta":
            parts.append(text)
        else:
            raise ValueError(f"unknown chat event: {event!r}")
    return "".join(parts)


def render(role: str, text: str) -> tuple[str, int | None, int | None]:
    """A message in the template, and where its loss mask starts and ends (assistants only)."""
    head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
    mask = (len(head), len(head) + len(body)) if role == "assistant" else (None, None)
    return f"{head}{body}{END}", *mask


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, chars: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(v, f.type) for v, f in zip(zip(*held), schema)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size >= chars:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def rendered_turns(log: DataFrame) -> DataFrame:
    """One row per final message, rendered, with the loss mask's range within it.

    A conversation's training text is its rows' ``rendered`` in order of
    ``turn`` and ``reply``.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("reply", pa.int64()),
                        ("role", pa.string()), ("rendered", pa.string()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def folded() -> Iterator[tuple]:
            for key, events in groupby(_rows(batches), key=lambda row: row[:3]):
                role = ""

                def once() -> Iterator[tuple[str, str]]:
                    nonlocal role
                    for row, _ in groupby(events):
                        role = row[5] or ""
                        yield row[4], row[6] or ""

                text = fold(once())
                yield *key, role, *render(role, text)
        yield from _batches(folded(), schema)

    return (log.select(EVENTS).repartition(*MESSAGE).sortWithinPartitions(*EVENTS)
            .mapInArrow(messages, TURN_SCHEMA))


def read_back(turns: DataFrame) -> DataFrame:
    """One row per conversation with counts and digests parsed from the rendered text."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()),
                        ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summaries() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
                n_turns = loss_chars = chars = 0
                turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
                for _, _, _, rendered, start, end in rows:
                    chars += len(rendered)
                    for role, text in RENDERED.findall(rendered):
                        n_turns += 1
                        turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                    if start is not None:
                        learned = unescape(rendered[start:end])
                        loss_chars += len(learned)
                        loss_hash.update(learned.encode())
                yield (conv_id, n_turns, turns_hash.hexdigest(), loss_chars,
                       loss_hash.hexdigest(), chars)
        yield from _batches(summaries(), schema)

    return (turns.select(*MESSAGE, "rendered", "loss_start", "loss_end")
            .repartition("conv_id").sortWithinPartitions(*MESSAGE)
            .mapInArrow(conversations, "conv_id bigint, n_turns bigint, turns_sha256 string, "
                                       "loss_chars bigint, loss_sha256 string, formatted_chars bigint"))


def formatted_conversations(log: DataFrame) -> DataFrame:
    """Rebuild, render and read back every conversation of an event log."""
    return read_back(rendered_turns(log))
