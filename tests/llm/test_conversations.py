"""Conversation repair against a search that keeps every cheapest sequence of edits whole.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from tablescope.llm.conversations import Repair, audit_conversations, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(rows: list[tuple[str, str, int]]) -> tuple[int, str, list[str]]:
    """Cost, edits and lines of the best repair of rows (role, text, fault), by trying all edits row by row."""
    states = {"": (0, "", ())}

    def inserted(states: dict) -> dict:
        for _ in range(3):
            for last, (cost, edits, lines) in list(states.items()):
                for role, name in (("u", "user"), ("a", "assistant")):
                    if (last, role) in AFTER:
                        way = (cost + 3, edits + "I", (*lines, f"{name}:"))
                        states[role] = min(states.get(role, way), way)
        return states

    for role, text, fault in rows:
        new = {}
        for last, (cost, edits, lines) in inserted(states).items():
            ways = [(last, (cost + 4, edits + "D", lines))]
            if fault in (0, 3):
                extra = 3 if fault else 0
                if role and (last, role[0]) in AFTER:
                    ways.append((role[0], (cost + extra, edits + "K", (*lines, f"{role}:{text}"))))
                ways += [
                    (r, (cost + extra + 3, edits + "R", (*lines, f"{name}:{text}")))
                    for r, name in (("u", "user"), ("a", "assistant"))
                    if (last, r) in AFTER
                ]
            for after, way in ways:
                new[after] = min(new.get(after, way), way)
        states = new
    ends = inserted(states)
    return min(ends[last] for last in ("", "a") if last in ends)


def test_repair_matches_search_over_whole_sequences():
    rng = random.Random(1)
    roles = ("user", "assistant", "system", " ", "tool")
    for _ in range(3_000):
        rows = [(rng.choice(roles[: rng.randint(1, 5)]), str(i), rng.choice((0, 0, 0, 1, 2, 3))) for i in range(rng.randint(0, 9))]
        edits, lines = [], []

        def write(edit, role, text):
            edits.append(edit)
            lines.extend([] if role is None else [f"{role}:{text}"])

        search = Repair(write)
        for row in rows:
            search.add(*row)
        assert (search.finish(), "".join(edits), tuple(lines)) == cheapest(rows)
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))


def test_sound_conversation_is_settled_row_by_row():
    edits = []
    search = Repair(lambda *edit: edits.append(edit))
    for i in range(10_000):
        search.add("assistant" if i % 2 else "user", "Yes.", 0)
        assert i - len(edits) < 4


def conversations() -> list[tuple]:
    rng = random.Random(2)
    texts = ("Yes.", "No!", "cut off", "", " \n", None, "Why? ", "é…", "x" * 50_000 + ".")
    rows = []
    for conv_id in (*range(40), None):
        for turn in range(rng.randint(1, 12)):
            row = (conv_id, rng.choice((turn, turn, turn, None)), rng.choice(("user", "assistant", "system", None)), rng.choice(texts), "clash")
            rows += [row] * rng.choice((1, 1, 1, 2))
    return rows


def test_audit_and_repaired_rows_match_brute_force(spark):
    rows = conversations()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    listed = spark.createDataFrame([(i,) for i in [*range(40), None, 99, 99]], "conv_id bigint")
    got = {r.conv_id: tuple(r)[1:] for r in audit_conversations(turns, listed).collect()}
    lines = {}
    for r in repair_conversations(turns).orderBy("position").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert got.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert len(got) == 41
    for conv_id, found in got.items():
        own = sorted(
            (-1 if t is None else t, " " if role is None else role, " " if text is None else text)
            for c, t, role, text, _ in rows if c == conv_id
        )
        seen, checked = set(), []
        for _, role, text in own:
            filled = text.strip(" \t\n\v\f\r")
            fault = 1 if not filled else 2 if (role, text) in seen else 0 if filled[-1] in ".!?" else 3
            seen.add((role, text))
            checked.append((role, text, fault))
        cost, edits, repaired = cheapest(checked)
        known = {t for t, *_ in own if t >= 0}
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        counts = [sum(fault == k for *_, fault in checked) for k in (1, 2, 3)]
        initials = [role[:1] for role, *_ in checked]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        digest = hashlib.sha256("\n".join(repaired).encode()).hexdigest()
        assert found == (gaps, *counts, illegal, cost, edits, digest), conv_id
        assert tuple(lines.get(conv_id, ())) == repaired


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(turns).count() == audit_conversations(turns, turns).count() == 0
    assert repair_conversations(turns).count() == 0
