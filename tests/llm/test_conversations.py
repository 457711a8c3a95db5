"""Repairs are the cheapest ones, found for whole conversations and for pieces of long ones alike."""

from __future__ import annotations

import hashlib
import random

import pytest

from paymart.llm import conversations
from paymart.llm.conversations import ASSISTANT, NOTHING, SYSTEM, USER, Turn, cheapest_edits, conversation_digests, repair_conversations

NAMES = {"s": "system", "u": "user", "a": "assistant"}


def _by_table(turns: list[Turn]) -> tuple[int, str, str]:
    """Cheapest edits by keeping the best path to each state after each turn."""

    def put(best, state, way):
        best[state] = min(best.get(state, way), way)

    def inserted(best):
        best = dict(best)
        for state, (cost, letters, roles) in list(best.items()):
            for _ in range(3):
                role, state = ("a", ASSISTANT) if state == USER else ("u", USER)
                cost, letters, roles = cost + 3, letters + "I", roles + role
                put(best, state, (cost, letters, roles))
        return best

    best = {NOTHING: (0, "", "")}
    for turn in turns:
        after: dict[int, tuple[int, str, str]] = {}
        for state, (cost, letters, roles) in inserted(best).items():
            put(after, state, (cost + 4, letters + "D", roles + "-"))
            if turn.must_go:
                continue
            extra = 3 * turn.unfinished
            role, then = ("a", ASSISTANT) if state == USER else ("u", USER)
            put(after, then, (cost + 3 + extra, letters + "R", roles + role))
            if turn.initial == role:
                put(after, then, (cost + extra, letters + "K", roles + role))
            if turn.initial == "s" and state == NOTHING:
                put(after, SYSTEM, (cost + extra, letters + "K", roles + "s"))
        best = after
    best = inserted(best)
    return min(best[state] for state in (NOTHING, ASSISTANT) if state in best)


def test_search_finds_the_cheapest_first_path():
    random.seed(3)
    for _ in range(4_000):
        speakers = random.choice(["ua", "suax", "uuuua", "s", "ux"])
        turns = [Turn(random.choice(speakers), random.random() < 0.2, random.random() < 0.3) for _ in range(random.randrange(9))]
        assert cheapest_edits(turns) == _by_table(turns)


# Made-up turns: sound ones, blank, cut off and repeated ones, and speakers that do not exist.
SAID = ["Yes.", "No!", "Why?", "cut off", "", " \t", "Yes.  "]
SPEAKERS = ["user", "assistant", "system", "tool", None]


def _expected(rows: list[tuple]) -> dict:
    grouped: dict = {}
    for conv, turn, role, text in rows:
        grouped.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in grouped.items():
        turns.sort()
        seen, judged, faults = set(), [], []
        for _, _, role, text in turns:
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "truncated" if text.strip()[-1] not in ".!?" else ""
            seen.add((role, text))
            faults.append(fault)
            judged.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        cost, audit, roles = _by_table(judged)
        numbers = {number for known, number, _, _ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        lines, at = [], 0
        for edit, role in zip(audit, roles, strict=True):
            if edit != "D":
                lines.append(f"{turns[at][2] if edit == 'K' else NAMES[role]}:{'' if edit == 'I' else turns[at][3]}")
            at += edit != "I"
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
        out[conv] = (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest)
    return out


@pytest.mark.parametrize("bits", [9, 2])
def test_repair_of_odd_conversations(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "STRETCH_BITS", bits)
    random.seed(bits)
    rows = [(random.choice([None, *range(12)]), random.choice([None, *range(9)]), random.choice(SPEAKERS), random.choice([*SAID, None])) for _ in range(150)]
    # One conversation holds most turns.
    rows += [(77, i, ("user", "assistant")[i % 2], f"Turn {i}{'.' * (i % 7 > 0)}") for i in range(400) if i % 11]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, place string, fault int").repartition(6)
    repair = repair_conversations(turns)
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repair.turns).collect()}
    got = {r["conv_id"]: (*tuple(r)[1:], digests.get(r["conv_id"])) for r in repair.report.collect()}
    assert got == _expected(rows)


def test_no_conversations(spark):
    repair = repair_conversations(spark.createDataFrame([], "conv_id string, turn long, role string, text string"))
    assert repair.report.count() == repair.turns.count() == conversation_digests(repair.turns).count() == 0
