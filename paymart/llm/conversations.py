"""Repair conversations whose turns were lost, emptied, cut off, repeated or given to the wrong speaker.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn.  The cheapest edits that lead there are found by
iterative-deepening A*: a depth-first search, in the order of the edits'
letters, under a growing bound of the cost, that remembers how much every
failed state still needs.  The first path that fits is the answer.

All turns are sorted together and searched in stretches of bounded length, so
a conversation may be longer than a task could hold.  A stretch that reaches
its end is solved for every state it may begin and end in, and the pieces are
joined by their costs alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.cluster import stored

#: Consecutive turns searched together, as a power of two.
STRETCH_BITS = 9
DELETE, INSERT, REROLE, FINISH = 4, 3, 3, 3
_NEVER = 1 << 60

#: What a conversation's kept turns end with: nothing, the system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The whole conversation ends with the stretch.
END = 4
_NAMES = {"s": "system", "u": "user", "a": "assistant"}
_BLANKS = " \t\n\x0b\f\r"


class Turn(NamedTuple):
    """A turn as the search sees it."""

    initial: str
    must_go: bool
    unfinished: bool


def _next(state: int) -> tuple[str, int]:
    """The speaker that has to follow ``state``, and the state after that."""
    return ("a", ASSISTANT) if state == USER else ("u", USER)


def _edits(turn: Turn | None, state: int) -> list[tuple[str, str, int, int, int]]:
    """Edits at a turn (None: behind the last) by letter: letter, speaker, cost, turns used, next state."""
    speaker, after = _next(state)
    edits = [("I", speaker, INSERT, 0, after)]
    if turn is None:
        return edits
    edits.insert(0, ("D", "-", DELETE, 1, state))
    if not turn.must_go:
        extra = FINISH * turn.unfinished
        if turn.initial == speaker:
            edits.append(("K", speaker, extra, 1, after))
        elif turn.initial == "s" and state == NOTHING:
            edits.append(("K", "s", extra, 1, SYSTEM))
        edits.append(("R", speaker, REROLE + extra, 1, after))
    return edits


def _bounds(turns: list[Turn], goal: int) -> list[int]:
    """Least costs from every turn and state to ``goal``, at place 4 * turn + state; never too high.

    Faulty turns have their own cost, and two kept neighbours with one speaker
    cost at least one edit, counted for pairs that share no turn.
    """
    n = len(turns)
    least = [0] * (4 * n + 4)
    if goal in (NOTHING, SYSTEM):
        free = None  # the cheapest system turn that could be kept
        for i in range(n, -1, -1):
            if i < n and turns[i].initial == "s" and not turns[i].must_go:
                free = min(FINISH * turns[i].unfinished, _NEVER if free is None else free)
            gone = DELETE * (n - i)
            least[4 * i : 4 * i + 4] = [gone, _NEVER, _NEVER, _NEVER] if goal == NOTHING else [_NEVER if free is None else gone - DELETE + free, gone, _NEVER, _NEVER]
        return least
    own, pairs, pairs_after, system = 0, 0, 0, 0
    follows, follows_cost = ("a" if goal == USER else "u"), REROLE
    if goal == END:
        least[4 * n : 4 * n + 4] = [0, 2 * INSERT, INSERT, 0]
    else:
        least[4 * n : 4 * n + 4] = [0 if state == goal else _NEVER for state in range(4)]
    for i in range(n - 1, -1, -1):
        turn = turns[i]
        if turn.must_go:
            own += DELETE
        elif turn.initial in "ua":
            own += FINISH * turn.unfinished
            edit = DELETE - FINISH if turn.unfinished else REROLE
            clash = min(edit, follows_cost) if turn.initial == follows else 0
            pairs, pairs_after = max(pairs, clash + pairs_after), pairs
            follows, follows_cost = turn.initial, edit
        else:
            own += min(DELETE, REROLE + FINISH * turn.unfinished)
            system = REROLE if turn.initial == "s" else system
            pairs_after, follows = pairs, "-"
        for state in range(4):
            clash = follows_cost if follows in "ua" and follows != _next(state)[0] else 0
            least[4 * i + state] = max(0, own + max(pairs, clash + pairs_after) - (system if state == NOTHING else 0))
    return least


def cheapest_edits(turns: list[Turn], state: int = NOTHING, goal: int = END) -> tuple[int, str, str] | None:
    """Cost, edit letters and resulting speakers of the cheapest, then alphabetically first, path."""
    least = _bounds(turns, goal)
    n = len(turns)
    while (bound := least[state]) < _NEVER:
        path: list[tuple[str, str]] = []
        stack = [(0, state, bound, iter(_edits(turns[0] if n else None, state)))]
        while stack:
            i, at, left, edits = stack[-1]
            if i == n and (at == goal or (goal == END and at in (NOTHING, ASSISTANT))):
                return bound - left, "".join(e[0] for e in path), "".join(e[1] for e in path)
            if i == n and goal != END:
                edits = iter(())
            for letter, speaker, cost, used, after in edits:
                if cost + least[4 * (i + used) + after] <= left:
                    path.append((letter, speaker))
                    i += used
                    stack.append((i, after, left - cost, iter(_edits(turns[i] if i < n else None, after))))
                    break
            else:
                if i < n or goal == END:
                    needs = min(cost + least[4 * (i + used) + after] for _, _, cost, used, after in _edits(turns[i] if i < n else None, at))
                    least[4 * i + at] = max(least[4 * i + at], needs)
                stack.pop()
                if path:
                    path.pop()
    return None


_SLICE = (
    "first long, whole boolean, costs array<long>, ranks array<int>, audits array<string>, speakers array<string>, "
    "illegal long, turns long, first_turn long, last_turn long, first_initial string, last_initial string"
)


def _search(rows: pa.Table) -> pa.Table:
    """Solve every conversation of a stretch of sorted turns."""
    rows = rows.sort_by("place")
    conv, place, turn, initial, fault = (rows[c].to_pylist() for c in ("conv_id", "place", "turn", "initial", "fault"))
    n, out, begin = len(conv), [], 0
    for end in range(1, n + 1):
        if end < n and conv[end] == conv[begin]:
            continue
        turns = [Turn(initial[i], fault[i] in ("blank", "duplicate"), fault[i] == "truncated") for i in range(begin, end)]
        states = range(4) if begin == 0 else (NOTHING,)
        goals = range(4) if end == n else (END,)
        found = {(s, g): cheapest_edits(turns, s, g) for s in states for g in goals}
        known = [found.get((s, g)) for s in range(4) for g in range(5)]
        letters = sorted({f[1] for f in known if f})
        said = [t for t in turn[begin:end] if t is not None]
        out.append(
            {
                "conv_id": conv[begin],
                "first": place[begin],
                "whole": begin > 0 and end < n,
                "costs": [f and f[0] for f in known],
                "ranks": [f and letters.index(f[1]) for f in known],
                "audits": [f and f[1] for f in known],
                "speakers": [f and f[2] for f in known],
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initial[begin : end - 1], initial[begin + 1 : end], strict=True)),
                "turns": len(set(said)),
                "first_turn": said[0] if said else None,
                "last_turn": said[-1] if said else None,
                "first_initial": initial[begin],
                "last_initial": initial[end - 1],
            }
        )
        begin = end
    types = {"whole": pa.bool_(), "costs": pa.list_(pa.int64()), "ranks": pa.list_(pa.int32()), "audits": pa.list_(pa.string()), "speakers": pa.list_(pa.string())}
    types |= {"first_initial": pa.string(), "last_initial": pa.string(), "conv_id": rows.schema.field("conv_id").type}
    return pa.table({c: pa.array([r[c] for r in out], types.get(c, pa.int64())) for c in out[0]})


def _join(slices: pa.Table) -> pa.Table:
    """Choose, for every slice of one long conversation, the states between which its cheapest edits run.

    Paths to different states differ before either ends, so among equal costs
    their order never depends on what follows.
    """
    rows = slices.sort_by("first").to_pylist()
    best = {NOTHING: (0, 0)}  # state: cost so far, rank of the letters so far
    steps = []
    for row in rows:
        ways: dict[int, tuple] = {}
        for state, (cost, rank) in best.items():
            for goal in range(5):
                more = row["costs"][5 * state + goal]
                if more is not None:
                    way = (cost + more, rank, row["ranks"][5 * state + goal], state)
                    ways[goal] = min(ways.get(goal, way), way)
        order = sorted(ways, key=lambda g: ways[g][1:3])
        best = {goal: (ways[goal][0], order.index(goal)) for goal in ways}
        steps.append({goal: way[3] for goal, way in ways.items()})
    closing = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0, END: 0}
    goal = min(best, key=lambda g: (best[g][0] + INSERT * closing[g], best[g][1]))
    out, added = [], closing[goal]
    for row, step in zip(reversed(rows), reversed(steps), strict=True):
        out.append({"first": row["first"], "choice": 5 * step[goal] + goal, "added": added})
        goal, added = step[goal], 0
    out.reverse()
    turn = initial = None
    for row, chosen in zip(rows, out, strict=True):
        chosen["crossing"] = int(initial is not None and initial + row["first_initial"] not in ("su", "ua", "au"))
        chosen["shared"] = int(turn is not None and turn == row["first_turn"])
        initial = row["last_initial"]
        turn = turn if row["last_turn"] is None else row["last_turn"]
    types = {"first": pa.int64(), "choice": pa.int32(), "added": pa.int32(), "crossing": pa.int32(), "shared": pa.int32()}
    return pa.table({c: pa.array([r[c] for r in out], t) for c, t in types.items()})


def _placed(turns: DataFrame) -> DataFrame:
    """All turns in one order over conversations, numbered, with what the search needs to know."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("conv_id", "turn", "role", "text")
    last = F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1))
    conv = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    same = F.unhex(F.md5(F.concat_ws("\n", F.length(conv), F.length("role"), conv, "role", "text")))
    return rows.select(
        "*",
        F.monotonically_increasing_id().alias("place"),
        F.left("role", F.lit(1)).alias("initial"),
        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault"),
        same.alias("same"),
    )


class Repair(NamedTuple):
    """What was wrong with each conversation, and its turns after the repair."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair ``turns`` (conv_id, turn, role, text) at least cost.

    A conversation's turns are taken by turn, nulls first, then by role and
    text.  A turn is blank without a visible character, a duplicate when an
    earlier one has its role and text, or truncated when it ends in none of
    ``.!?``; the first that holds counts.  Null roles and texts are empty, and
    rows without conv_id are one conversation.

    ``report`` has per conversation: conv_id, gaps (turn numbers missing
    between the first and last), blank, duplicate, truncated, illegal
    (neighbours that may not follow each other), cost, and audit, a letter
    per edit: K keeps a turn (0), R gives it to the other speaker (3), D
    deletes it (4; a must for blank and duplicate ones), I inserts an empty
    one (3); a truncated turn that stays costs 3 more.  ``turns`` has what the
    edits leave: conv_id, place and slot (their order), edit, role, text.
    """
    rows = stored(_placed(turns))
    # A blank turn repeats nothing; its own place keeps it apart from all others.
    seen = rows.select("conv_id", "turn", "place", "initial", "fault", F.when(F.col("fault") == "blank", F.col("place").cast("string").cast("binary")).otherwise(F.col("same")).alias("same"))
    again = seen.groupBy("same").agg(F.min("place").alias("earliest"), F.count("*").alias("times")).where("times > 1").drop("times")
    judged = seen.join(again, "same", "left").select(
        "conv_id", "turn", "place", "initial",
        F.when(F.col("place") > F.col("earliest"), "duplicate").otherwise(F.coalesce("fault", F.lit(""))).alias("fault"),
        F.shiftright("place", STRETCH_BITS).alias("stretch"),
    )
    judged = stored(judged)
    conv = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    slices = stored(judged.groupBy("stretch").applyInArrow(_search, f"{conv}, {_SLICE}"))
    parts = slices.where("not whole").drop("audits", "speakers", "whole")
    joined = parts.groupBy("conv_id").applyInArrow(_join, "first long, choice int, added int, crossing int, shared int")
    none = F.lit(0)
    chosen = slices.join(joined, "first", "left").withColumns({"choice": F.coalesce("choice", F.lit(END)), "added": F.coalesce("added", none)})
    chosen = stored(
        chosen.select(
            "conv_id", "first", "first_turn", "last_turn",
            (F.get("costs", "choice") + INSERT * F.col("added")).alias("cost"),
            F.concat(F.get("audits", "choice"), F.repeat(F.lit("I"), "added")).alias("audit"),
            # What closes a conversation: an assistant turn, or a whole pair.
            F.concat(F.get("speakers", "choice"), F.right(F.lit("ua"), "added")).alias("speakers"),
            (F.col("illegal") + F.coalesce("crossing", none)).alias("illegal"),
            (F.col("turns") - F.coalesce("shared", none)).alias("turns"),
        )
    )
    faults = judged.groupBy("conv_id").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    edits = chosen.groupBy("conv_id").agg(
        F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), none).alias("gaps"),
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first", "audit"))), lambda s: s["audit"]), "").alias("audit"),
    )
    report = edits.alias("e").join(faults.alias("f"), F.col("e.conv_id").eqNullSafe(F.col("f.conv_id")))
    report = report.select("e.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    steps = chosen.mapInArrow(_steps, f"{conv}, place long, slot int, edit string, speaker string")
    name = F.element_at(F.create_map(*[F.lit(x) for pair in _NAMES.items() for x in pair]), F.col("speaker"))
    added = steps.where("edit = 'I'").select("conv_id", "place", "slot", "edit", name.alias("role"), F.lit("").alias("text"))
    kept = steps.where("edit <> 'I'").join(rows.select("place", F.col("role").alias("said_by"), "text"), "place")
    kept = kept.select("conv_id", "place", "slot", "edit", F.when(F.col("edit") == "K", F.col("said_by")).otherwise(name).alias("role"), "text")
    return Repair(report, kept.unionByName(added))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn that a slice's edits leave."""
    for batch in batches:
        source, place, slot, edit, speaker = [], [], [], [], []
        for row, (at, audit, speakers) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("first", "audit", "speakers")), strict=True)):
            for number, (letter, who) in enumerate(zip(audit, speakers, strict=True)):
                if letter != "D":
                    source.append(row)
                    place.append(at)
                    slot.append(number)
                    edit.append(letter)
                    speaker.append(who)
                at += letter != "I"
        columns = [batch.column("conv_id").take(pa.array(source, pa.int64())), pa.array(place, pa.int64()), pa.array(slot, pa.int32()), pa.array(edit, pa.string()), pa.array(speaker, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "slot", "edit", "speaker"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line breaks: conv_id, sha256.

    ``turns`` are those of :func:`repair_conversations`.  Texts stream through
    the digest, so a task holds no conversation.
    """
    conv = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    lines = turns.select("conv_id", "place", "slot", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "slot").mapInArrow(_digests, f"{conv}, sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = digest = None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
            if digest is None or conv != current:
                if digest is not None:
                    yield finished()
                current, digest = conv, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n")
                digest.update(line.encode())
    if digest is not None:
        yield finished()
