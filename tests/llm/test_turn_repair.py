"""Conversation repair against an enumeration of every possible audit."""

import hashlib
import random

import pytest

from staffline.llm import turn_repair
from staffline.llm.turn_repair import COSTS, audit_conversations, best_repair, repair_conversations, repair_report


def every_audit(turns, before=""):
    """Costs and audits of all repairs with at most two turns inserted in a row."""
    if not turns and before in ("", "a"):
        yield 0, ""
    for added in range(3):
        head, last = "I" * added, before
        for _ in head:
            last = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        if not turns:
            if added and last == "a":
                yield 5 * added, head
            continue
        (role, fault), rest = turns[0], turns[1:]
        choices = [("D", 2, last)]
        if fault not in "bd":
            for new in {"": "su", "s": "u", "u": "a", "a": "u"}[last]:
                if role == new:
                    choices.append(("K", 5 * (fault == "t"), new))
                elif new != "s":
                    choices.append(("R", 1 + 5 * (fault == "t"), new))
        for edit, cost, new in choices:
            for more, audit in every_audit(rest, new):
                yield 5 * added + cost + more, head + edit + audit


@pytest.mark.parametrize("block", [32, 2, 1])
def test_cheapest_audit_of_all(block, monkeypatch):
    monkeypatch.setattr(turn_repair, "BLOCK_TURNS", block)
    made_up = random.Random(block)
    for _ in range(150):
        turns = [made_up.choice("suuaa ") + made_up.choice("---btd") for _ in range(made_up.randint(0, 5))]
        assert best_repair(turns) == min(every_audit(turns)), turns


def test_long_conversations_take_linear_time():
    made_up = random.Random(1)
    turns = [made_up.choice("uuaas") + made_up.choice("-----btd") for _ in range(5000)]
    cost, audit = best_repair(turns)
    assert cost == sum({"D": 2, "I": 5, "K": 0, "R": 1}[e] for e in audit) + 5 * sum(
        f[1] == "t" and e != "D" for f, e in zip(turns, audit.replace("I", "")))
    assert len(audit.replace("I", "")) == 5000


# Conversations made up for the test.
ROWS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "  "), (2, 4, "assistant", "Two"),
        (3, None, None, None), (3, 5, "assistant", "Yes!"), (None, 1, "user", "lost"),
        (4, None, "user", "Why?"), (4, None, "assistant", "So. \n")]


def test_repaired_turns_and_report(spark):
    rows = spark.createDataFrame([r + ("x",) for r in ROWS], "conv_id int, turn int, role string, text string, audit string")
    audits = audit_conversations(rows)
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 8, "DDDD"), 3: (0, 1, 0, 0, 1, 4, "DD"), 4: (0, 0, 0, 0, 0, 2, "RR")}
    repaired = {}
    for r in sorted(repair_conversations(rows, audits).collect()):
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert repaired == {1: ["system:Be kind.", "user:Hi?", "assistant:Hello."], 4: ["user:So. \n", "assistant:Why?"]}
    asked = spark.createDataFrame([(1,), (2,), (4,), (9,), (9,), (None,)], "conv_id long")
    report = {r.conv_id: (r.audit, r.repaired_sha256) for r in repair_report(rows, asked).collect()}
    digest = lambda turns: hashlib.sha256("\n".join(turns).encode()).hexdigest()
    assert report == {1: ("KKK", digest(repaired[1])), 2: ("DDDD", digest([])), 4: ("RR", digest(repaired[4])), 9: ("", digest([]))}


def test_inserted_turns_and_repeated_rows(spark):
    """Many equal rows of one conversation, over several partitions."""
    rows = [(1, k // 2, "user" if k // 2 % 2 == 0 else "assistant", f"Said {k // 2}.") for k in range(60)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    audits = audit_conversations(frame)
    found = audits.first()
    assert (found.duplicate, found.cost, found.audit) == (30, 60, "KD" * 30)
    turns = [f"{r.role}:{r.text}" for r in sorted(repair_conversations(frame, audits).collect())]
    assert turns == [f"{r[2]}:{r[3]}" for r in rows[::2]]
    alone = [(2, 0, "assistant", "Yes."), (2, 1, "system", "Rule."), (2, 2, "user", "Who?"), (2, 3, "assistant", "Me."),
             (2, 4, "user", "Ok."), (2, 5, "assistant", "Sure."), (2, 6, "user", "Bye.")]
    frame = spark.createDataFrame(alone, "conv_id long, turn long, role string, text string")
    assert audit_conversations(frame).first().audit == "DKKKKKD"


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(none, none).count() == 0
