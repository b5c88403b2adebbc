"""Formatting conversations from their event logs.

A chat service logs what happens: a message begins, text arrives in pieces, a
message is edited or generated anew.  Each conversation's log is replayed in
order into its final messages, which are then written in one training format:

    <turn user>
    Hello</turn>
    <turn assistant>
    Hi</turn>

Backslashes escape the marks inside texts, so the format can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of log events; ``append`` adds text, the others start the message over.
EVENTS = ("message", "append", "edit", "regenerate")
#: A conversation longer than this many characters continues in another row.
PART_CHARS = 4_000_000
#: So many turns are replayed and formatted together; a long conversation is
#: divided among tasks at these bounds.
RANGE_TURNS = 256

_MARKS = re.compile(r"\\|<(?=/?turn)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<turn ((?:[^>\\]|\\.)*)>\n(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with its backslashes doubled and one inside everything that could
    be taken for a mark, so no mark is left in it."""
    return _MARKS.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A message in the training format, and where its escaped text starts and ends."""
    head = f"<turn {escape(role).replace('>', chr(92) + '>')}>\n"
    body = escape(text)
    return f"{head}{body}</turn>\n", len(head), len(head) + len(body)


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """The ``(role, text)`` of each message in a formatted conversation."""
    for m in _TURN.finditer(formatted):
        yield unescape(m[1]), unescape(m[2])


def _messages(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Replays log rows ``(conv_id, turns, turn, seq, kind, role, text)``, sorted so,
    into ``((conv_id, turns), role, text)``; holds one message at a time."""
    key, role, parts = None, "", []
    for conv_id, turns, turn, _, kind, said_by, text in rows:
        if kind == "message" or (conv_id, turns, turn) != key:
            if key is not None:
                yield key[:2], role, "".join(parts)
            key, role, parts = (conv_id, turns, turn), "", []
        if kind != "append":
            parts = []
        role = role if said_by is None else said_by
        parts.append(text or "")
    if key is not None:
        yield key[:2], role, "".join(parts)


def _by_row(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _by_batch(rows: Iterable[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """``rows`` in Arrow batches of bounded size; ``text`` is the column that may be long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text])
        if len(held) >= 1000 or size >= PART_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_FORMATTED = pa.schema([("conv_id", pa.int64()), ("turns", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()),
                        ("loss_spans", _SPANS)])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def format_conversations(log: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, turns, part, formatted, loss_spans`` from an event log.

    ``log`` has ``conv_id``, ``turn`` (which message), ``seq`` (order of events),
    ``kind`` (one of EVENTS), ``role`` and ``text``.  ``loss_spans`` are the
    character ranges of ``trained_role``'s texts.  A null text is empty and a
    null role keeps the one named before, or is empty; events without
    ``conv_id`` are left out.

    Turns are formatted in ranges of RANGE_TURNS, so one long conversation is
    shared by many tasks, and a task holds one message and the row it is
    writing.  A conversation's rows follow each other by ``turns`` (the number
    of the range) and ``part``; most have a single row."""
    def rows(batches):
        now, part, texts, spans, size = None, 0, [], [], 0
        for key, role, text in _messages(_by_row(batches)):
            if texts and (key != now or size > PART_CHARS):
                yield *now, part, "".join(texts), spans
                part, texts, spans, size = part + 1, [], [], 0
            if key != now:
                now, part = key, 0
            turn, start, stop = render(role, text)
            if role == trained_role:
                spans.append({"start": size + start, "stop": size + stop})
            texts.append(turn)
            size += len(turn)
        if texts:
            yield *now, part, "".join(texts), spans

    def write(batches):
        return _by_batch(rows(batches), _FORMATTED, text=3)

    turn = F.col("turn").cast("long")
    return (log.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.floor(turn / RANGE_TURNS).alias("turns"),
                    turn.alias("turn"), F.col("seq").cast("long").alias("seq"), "kind", "role", "text")
            .repartition("conv_id", "turns")
            .sortWithinPartitions("conv_id", "turns", "turn", "seq", "kind", "role", "text")
            .mapInArrow(write, "conv_id long, turns long, part int, formatted string, "
                               "loss_spans array<struct<start: long, stop: long>>"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What reading formatted conversations back gives, for comparing with the source.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, line break, text,
    line break of each turn; ``loss_chars`` and ``loss_sha256`` of all text under
    the loss spans without escapes; ``formatted_chars``.  A digest of a whole
    conversation needs its rows one after the other, so they are streamed
    through one task, which holds one row at a time."""
    def rows(batches):
        now = None
        for conv_id, text, spans in _by_row(batches):
            if conv_id != now:
                if now is not None:
                    yield now, n, turns.hexdigest(), chars, loss.hexdigest(), size
                now, n, turns, chars, loss, size = conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0
            for role, said in parse(text):
                n += 1
                turns.update(f"{role}\n{said}\n".encode())
            for span in spans:
                learned = unescape(text[span["start"]:span["stop"]])
                chars += len(learned)
                loss.update(learned.encode())
            size += len(text)
        if now is not None:
            yield now, n, turns.hexdigest(), chars, loss.hexdigest(), size

    def read(batches):
        return _by_batch(rows(batches), _DIGESTS, text=2)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turns", "part")
            .select("conv_id", "formatted", "loss_spans")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long"))
