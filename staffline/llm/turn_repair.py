"""Repairing conversations into an optional system turn and user-assistant pairs.

Blank and repeated turns must go, and what remains is aligned with the pattern
"system?, user, assistant, user, assistant..." at every length it can have
(Wagner-Fischer).  The cheapest repair found so far bounds how far another can
stray from the diagonal, so only a band of each table is filled (Ukkonen).  Of
equally cheap repairs the one whose audit, one letter an edit, comes first in
ASCII order is taken.

Long conversations are aligned in blocks of turns, from the last to the first,
knowing what the repair costs from each block's end on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.chat import _by_batch, _by_row
from staffline.llm.tables import stored

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: What a truncated turn costs on top unless it is deleted.
TRUNCATED_COST = 5
#: So many turns are aligned together.
BLOCK_TURNS = 8
NEVER = 1 << 40

#: Roles by initial that may follow one another; the pattern ends before or after a pair.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDINGS = {"", "a"}
NAMES = {"u": "user", "a": "assistant"}


@cache
def _patterns(before: str, length: int) -> tuple[str, ...]:
    """Every stretch of the pattern with ``length`` turns that can follow ``before``."""
    if not length:
        return ("",)
    return tuple(role + rest for role in FOLLOWING[before] for rest in _patterns(role, length - 1))


def _align(turns: tuple[str, ...], target: str, most: int, last: bool) -> tuple[int, str]:
    """Cost and audit of the best edits, if they cost ``most`` or less, that give
    ``turns`` the roles ``target``.

    A turn is its role's initial and its fault's, or ``-``.  ``rest`` holds what
    is left to pay from each turn and place in the target; from it the audit is
    traced forward, least letter first.  Turns are inserted before others, and
    at the end only in the ``last`` block."""
    n, m = len(turns), len(target)
    deleted, inserted = most // COSTS[DELETE], most // COSTS[INSERT]
    if not -inserted <= n - m <= deleted:
        return NEVER, ""

    def edits(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        role, fault = turns[i]
        yield DELETE, COSTS[DELETE], i + 1, j
        if j < m and target[j] != "s":
            yield INSERT, COSTS[INSERT], i, j + 1
        if j < m and fault not in "bd":
            edit = KEEP if role == target[j] else REROLE
            if edit == KEEP or target[j] != "s":
                yield edit, COSTS[edit] + TRUNCATED_COST * (fault == "t"), i + 1, j + 1

    rest = {(n, j): (m - j) * COSTS[INSERT] for j in range(m + 1) if j == m or last and target[j] != "s"}
    for i in range(n - 1, -1, -1):
        for j in range(min(m, i + inserted), max(0, i - deleted) - 1, -1):
            rest[i, j] = min(cost + rest.get((k, l), NEVER) for _, cost, k, l in edits(i, j))
    if rest[0, 0] > most:
        return NEVER, ""
    i, j, audit = 0, 0, ""
    while i < n:
        edit, _, i, j = min(e for e in edits(i, j) if e[1] + rest.get(e[2:], NEVER) == rest[i, j])
        audit += edit
    return rest[0, 0], audit + INSERT * (m - j)


@lru_cache(maxsize=200_000)
def _repair_block(turns: tuple[str, ...], before: str, after: tuple[int, ...], last: bool) -> tuple[int, str, str]:
    """The best repair of a block behind a turn with role ``before``: its cost up to
    the end of the conversation, its audit and the last role then.  ``after`` is
    what the turns behind the block cost, by the role they follow."""
    onward = dict(zip(FOLLOWING, after))
    best = (len(turns) * COSTS[DELETE] + onward[before], DELETE * len(turns), before)
    length = len(turns)
    lengths = sorted(range(1, 2 * length + 2), key=lambda m: abs(m - length))
    for target in (t for m in lengths for t in _patterns(before, m)):
        most = min(best[0], NEVER - 1) - onward[target[-1]]
        if most >= 0:
            cost, audit = _align(turns, target, most, last)
            best = min(best, (cost + onward[target[-1]], audit, target[-1]))
    return best


def best_repair(turns: list[str]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation (see ``_align``)."""
    blocks = [tuple(turns[k:k + BLOCK_TURNS]) for k in range(0, len(turns), BLOCK_TURNS)]
    after, later = [tuple(0 if role in ENDINGS else NEVER for role in FOLLOWING)], 0
    for k in range(len(blocks) - 1, 0, -1):
        costs = [_repair_block(blocks[k], role, after[-1], k == len(blocks) - 1)[0] for role in FOLLOWING]
        later += min(costs)  # what every repair pays from here on, so equal blocks stay equal
        after.append(tuple(c - min(costs) for c in costs))
    role, steps = "", []
    for k, block in enumerate(blocks):
        cost, audit, role = _repair_block(block, role, after.pop(), k == len(blocks) - 1)
        steps.append((cost, audit))
    return (steps[0][0] + later if steps else 0), "".join(audit for _, audit in steps)


def _marked(rows: DataFrame) -> DataFrame:
    """``rows`` with a digest of the text, the turn's first ``fault`` and its number
    among equal ones, which together with turn and role set their order."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    return (rows.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                    role.alias("role"), F.md5(text.cast("binary")).alias("digest"),
                    F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "b").when(
                        ~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("-").alias("fault"))
            .withColumn("copy", F.row_number().over(seen))
            .withColumn("fault", F.when((F.col("copy") > 1) & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))))


_AUDIT = pa.schema([("conv_id", pa.int64())] + [(c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])
_TURN = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
_HASH = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def audit_conversations(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation and its cheapest repair.

    ``rows`` has ``conv_id, turn, role, text``; turns are taken in order, null
    first, and equal ones by role and text digest.  A null role or text is
    empty; rows without ``conv_id`` are left out.  Returns per conversation
    ``gaps`` in the turn numbers, turns that are ``blank``, else ``duplicate`` of
    an earlier one, else ``truncated`` (no closing ``.``, ``!`` or ``?``), ``illegal``
    neighbours by role, and the repair's ``cost`` and ``audit``.

    A task holds two letters a turn of one conversation, as much as the audit."""
    def audits(batches):
        for conv_id, turns in groupby(_by_row(batches), itemgetter(0)):
            codes, numbers, first, now = [], 0, None, None
            for _, turn, role, fault in turns:
                codes.append(role + fault)
                if turn is not None and turn != now:
                    numbers, now = numbers + 1, turn
                    first = turn if first is None else first
            faults = [sum(c[1] == f for c in codes) for f in "bdt"]
            illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:]))
            yield conv_id, now - first + 1 - numbers if numbers else 0, *faults, illegal, *best_repair(codes)

    # A turn without a role, or with a blank one, has the initial " ".
    initial = F.substring(F.concat("role", F.lit(" ")), 1, 1)
    return (_marked(rows).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "digest", "copy")
            .select("conv_id", "turn", initial.alias("role"), "fault")
            .mapInArrow(lambda batches: _by_batch(audits(batches), _AUDIT, text=7),
                        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                        "cost long, audit string"))


def _apply(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The repaired turns of conversations whose audit comes before their turns."""
    for conv_id, turns in groupby(rows, itemgetter(0)):
        edits, place, before = iter(next(turns)[1]), 0, ""
        for _, _, role, text in turns:
            for edit in edits:
                if edit == INSERT:
                    before = FOLLOWING[before][-1]
                    yield conv_id, place, NAMES[before], ""
                    place += 1
                    continue
                if edit != DELETE:
                    before = role[0] if edit == KEEP else FOLLOWING[before][-1]
                    yield conv_id, place, role if edit == KEEP else NAMES[before], text
                    place += 1
                break
        for _ in edits:
            before = FOLLOWING[before][-1]
            yield conv_id, place, NAMES[before], ""
            place += 1


def repair_conversations(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the repaired conversations, numbered from 0.

    ``audits`` is what ``audit_conversations`` says of the same ``rows``.  Turns
    stream through the task behind their audit, in order; one that loses all its
    turns has no row."""
    turns = (rows.where(F.col("conv_id").isNotNull())
             .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                     F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    heads = audits.select("conv_id", "audit")
    return (heads.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", F.md5(F.col("text").cast("binary")))
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(lambda batches: _by_batch(_apply(_by_row(batches)), _TURN, text=3),
                        "conv_id long, turn long, role string, text string"))


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of each ``conv_id`` in ``conversations`` and a SHA-256 over its
    repaired ``role:text`` lines; zeros and an empty audit if ``rows`` has none of it."""
    def hashes(batches):
        for conv_id, turns in groupby(_by_row(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for _, turn, role, text in turns:
                digest.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    audits = stored(audit_conversations(rows), "conversation_audits")
    digests = repair_conversations(rows, audits).mapInArrow(
        lambda batches: _by_batch(hashes(batches), _HASH, text=1), "conv_id long, repaired_sha256 string")
    known = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return (known.join(audits, "conv_id", "left").join(digests, "conv_id", "left")
            .na.fill(0).na.fill({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}))
