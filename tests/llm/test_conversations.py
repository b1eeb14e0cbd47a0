"""Repaired conversations against a plain dynamic program over whole audits."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from moradia.llm import conversations
from moradia.llm.conversations import cheapest_edits, conversation_hashes, repair_conversations, repaired_turns, with_every_conversation

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(rows):
    """Report and repaired lines of one conversation's (turn, role, text), keeping the best audit for every start of a sound one."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2][:100], hashlib.md5(r[2].encode()).digest()))
    faults, seen = [], set()
    for _, role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))

    def inserted(best):
        for _ in range(3):
            for roles, (cost, audit, lines) in list(best.items()):
                for role in ("user", "assistant"):
                    offer(best, roles + role[0], cost + 2, audit + "I", [*lines, role + ":"])
        return best

    def offer(best, roles, cost, audit, lines):
        # What may follow depends on the end alone.
        key = {"s": "s", "u": "u", "su": "u", "uau": "u", "ua": "ua"}.get(roles)
        if key and (key not in best or (cost, audit) < best[key][:2]):
            best[key] = (cost, audit, lines)

    best = {"": (0, "", [])}
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for roles, (cost, audit, lines) in inserted(best).items():
            if roles not in after or (cost + 3, audit + "D") < after[roles][:2]:
                after[roles] = (cost + 3, audit + "D", lines)
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                if role:
                    offer(after, roles + role[0], cost, audit + "K", [*lines, f"{role}:{text}"])
                for new in ("user", "assistant"):
                    offer(after, roles + new[0], cost + 2, audit + "R", [*lines, f"{new}:{text}"])
        best = after
    cost, audit, lines = min((v for k, v in inserted(best).items() if k in ("", "ua")), key=lambda v: v[:2])
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(x) for x in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("seed, span", [(1, 1000), (2, 3), (3, 1)])
def test_repairs_equal_a_plain_search(spark, monkeypatch, seed, span):
    monkeypatch.setattr(conversations, "SPAN_TURNS", span)
    rng = random.Random(seed)
    # Made-up turns with every fault; long starts that agree, and repeated rows.
    texts = ["Yes.", "yes", "", " \n", None, "Why?", "x" * 150 + "a.", "x" * 150 + "é!", "cut off", "End. \n", "é."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, "", "User"]
    turns = {}
    for conv in range(150):
        turns[conv] = [(rng.choice([None, -3, *range(12)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 12))]
    turns[1000] = [(i, ("user", "assistant")[i % 2], f"Turn {i}." if i % 7 else "") for i in range(300)]
    rows = [(conv, *row) for conv, own in turns.items() for row in own]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    repairs = repair_conversations(df)
    hashes = conversation_hashes(repaired_turns(df, repairs)).withColumnRenamed("sha256", "repaired_sha256")
    every = spark.createDataFrame([(c,) for c in (*turns, 5000)], "conv_id long")
    found = with_every_conversation(repairs.drop("edits").join(hashes, "conv_id", "left"), every)
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    got = {r.conv_id: tuple(r[c] for c in columns) for r in found.collect()}
    assert got == {conv: plain(own) for conv, own in turns.items()} | {5000: plain([])}


def test_repairs_by_hand():
    # Role and fault: 0 system, 4 user, 8 assistant, 12 other; plus 1 blank, 2 cut off, 3 repeated.
    assert cheapest_edits([]) == (0, "")
    assert cheapest_edits([0, 4, 8, 4, 8]) == (0, "KKKKK")
    assert cheapest_edits([4]) == (2, "KI")
    assert cheapest_edits([4, 4, 8]) == (2, "KIKK")
    assert cheapest_edits([0]) == (2 + 2, "KII") or cheapest_edits([0]) == (3, "D")
    assert cheapest_edits([4, 9]) == (5, "KDI")


def test_a_very_long_conversation_is_searched_in_time():
    cost, audit = cheapest_edits([4, 8, 4, 4, 9, 8] * 20_000)
    assert len(audit) >= 120_000 and cost == 100_000


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    repairs = repair_conversations(empty)
    assert repairs.collect() == [] and repaired_turns(empty, repairs).collect() == []
    assert conversation_hashes(repaired_turns(empty, repairs)).where(F.lit(True)).collect() == []
