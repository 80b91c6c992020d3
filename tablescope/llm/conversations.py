"""Repairing the structure of chat conversations at the least cost.

A sound conversation is a system message, if any, and then pairs of a user and
an assistant message. Damaged ones are repaired by keeping, re-roling and
deleting rows and inserting empty ones. A Viterbi search over the role last
written finds the cheapest edits; of equally cheap ones, those whose initials
come first in the alphabet.

Each role keeps one surviving sequence of edits, a path in a tree of back
pointers. As soon as all survivors descend from one step, its edits are certain
and leave the tree. So a conversation streams through its task, and only the
rows still open are held. Ties are decided on all that is open: survivors carry
their order among each other, and none is the beginning of another.

Rows are taken by ``turn``, NULL first, then by role and text. A NULL role or
text counts as one blank. Repeated rows are duplicates. Rows of a NULL
``conv_id`` form a conversation too. Columns other than ``conv_id``, ``turn``,
``role`` and ``text`` are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from .tables import BLANKS

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}  # roles that may follow the last one
CLOSING = {"": "", "s": "II", "u": "I", "a": ""}  # inserts that complete the last pair
NAMES = {"u": "user", "a": "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# From any last role, whatever follows another one can be written at this cost more: close the pair, drop a system row.
CATCH_UP = INSERT + DELETE
BLANK, DUPLICATE, CUT = 1, 2, 3
FLUSH = 2_000


@lru_cache(None)
def _moves(role: str, fault: int) -> dict[str, list[tuple[str, int, str]]]:
    """By last role, the cheapest way to each next one over a row of ``role``: last role then, cost, edits."""
    moves = {}
    for before in FOLLOWS:
        best, at = {}, before
        for inserted in range(3):
            cost, edits = INSERT * inserted, "I" * inserted
            ways = [(at, cost + DELETE, edits + "D")]
            if fault not in (BLANK, DUPLICATE):
                cost += TRUNCATED * (fault == CUT)
                ways += [(r, cost, edits + "K") if r == role else (r, cost + REROLE, edits + "R") for r in FOLLOWS[at] if r in (role, *NAMES)]
            for after, *way in ways:
                best[after] = min(best.get(after, way), way)
            at = FOLLOWS[at][-1]
        moves[before] = [(after, *way) for after, way in best.items()]
    return moves


class _Step:
    """A survivor's edits at one row, in the tree of back pointers; ``later`` are the steps that refer to it."""

    __slots__ = ("parent", "edits", "row", "later")

    def __init__(self, parent: _Step | None, edits: str, row: tuple[str, str]):
        self.parent, self.edits, self.row, self.later = parent, edits, row, []
        if parent:
            parent.later.append(self)


class Repair:
    """Cheapest repair of one conversation, given row by row; ``write(edit, role, text)`` gets each settled edit."""

    def __init__(self, write: Callable[[str, str | None, str | None], None]):
        self.write, self.last = write, ""
        self.root = _Step(None, "", ("", ""))
        self.survivors = {"": (0, 0, self.root)}  # by last role: cost, order among the survivors, step

    def add(self, role: str, text: str, fault: int) -> None:
        best = {}
        moves = _moves(role[:1], fault)
        for before, (total, order, step) in self.survivors.items():
            for after, cost, edits in moves[before]:
                way = (total + cost, order, edits)
                if after not in best or way < best[after][0]:
                    best[after] = way, step
        most = min(way[0] for way, _ in best.values()) + CATCH_UP
        ranked = sorted((item for item in best.items() if item[1][0][0] <= most), key=lambda item: item[1][0][1:])
        old = self.survivors.values()
        self.survivors = {
            after: (way[0], order, _Step(step, way[2], (role, text))) for order, (after, (way, step)) in enumerate(ranked)
        }
        for _, _, step in old:
            self._release(step)
        while len(self.root.later) == 1:
            self._settle(self.root.later[0])

    def _release(self, step: _Step) -> None:
        while not step.later and step is not self.root:
            step.parent.later.remove(step)
            step = step.parent

    def _settle(self, step: _Step) -> None:
        step.parent, self.root = None, step
        self._apply(step.edits, *step.row)

    def _apply(self, edits: str, role: str = "", text: str = "") -> None:
        for edit in edits:
            if edit == "D":
                self.write(edit, None, None)
                continue
            self.last = role[:1] if edit == "K" else FOLLOWS[self.last][-1]
            self.write(edit, role if edit == "K" else NAMES[self.last], "" if edit == "I" else text)

    def finish(self) -> int:
        """Settle what is open; the cost of all edits."""
        ends = ((cost + INSERT * len(CLOSING[last]), order, last) for last, (cost, order, _) in self.survivors.items())
        cost, _, last = min(ends)
        path, step = [], self.survivors[last][2]
        while step is not self.root:
            path.append(step)
            step = step.parent
        for step in reversed(path):
            self._settle(step)
        self._apply(CLOSING[last])
        return cost


def _checked(turns: DataFrame) -> DataFrame:
    """Every row with its first fault, each conversation's rows in order in one partition."""
    rows = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    filled = F.btrim("text", F.lit(BLANKS))
    fault = (
        F.when(filled == "", BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.right(filled, F.lit(1)).isin(*".!?"), CUT)
        .otherwise(0)
    )
    rows = rows.repartition("conv_id").withColumn("fault", fault)
    return rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", F.col("fault") == DUPLICATE)


def _by_conversation(turns: DataFrame, repair: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """Rows of ``columns`` that ``repair`` makes of each conversation's rows (turn, role, text, fault), behind its id."""
    schema = StructType([StructField("conv_id", turns.schema["conv_id"].dataType), *StructType.fromDDL(columns)])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = None

        def rows() -> Iterator[tuple]:
            nonlocal kinds
            for batch in batches:
                kinds = kinds or [batch.schema.field("conv_id").type, *(pa.string() if "string" in c else pa.int64() for c in columns.split(", "))]
                for at in range(0, batch.num_rows, FLUSH):
                    yield from zip(*(column.to_pylist() for column in batch.slice(at, FLUSH).columns))

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out), kinds)], schema.names)

        out = []
        for conv_id, members in groupby(rows(), key=lambda row: row[0]):
            for row in repair(row[1:] for row in members):
                out.append((conv_id, *row))
                if len(out) == FLUSH:
                    yield packed()
                    out = []
        if out:
            yield packed()

    return _checked(turns).mapInArrow(repaired, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 0, ``edit`` (K, R or I), ``role`` and ``text``."""

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        settled, position = [], 0

        def write(*edit: str | None) -> None:
            settled.append(edit)

        def ready() -> Iterator[tuple]:
            nonlocal position
            for edit, role, text in settled:
                if role is not None:
                    yield position, edit, role, text
                    position += 1
            settled.clear()

        search = Repair(write)
        for _, role, text, fault in rows:
            search.add(role, text, fault)
            yield from ready()
        search.finish()
        yield from ready()

    return _by_conversation(turns, repair, "position bigint, edit string, role string, text string")


AUDIT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation and its repair: one row per ``conv_id``.

    ``gaps`` counts the turns missing between the first and the last; ``blank``, ``duplicate`` and ``truncated`` the
    rows with that fault, the first one of a row counting; ``illegal`` the neighbours whose roles may not follow each
    other. ``cost`` and ``audit`` (initials of the edits) describe the repair, ``repaired_sha256`` its lines
    ``role:text``. Ids in ``conversations`` that have no rows get zeros.
    """

    def audit(rows: Iterator[tuple]) -> Iterator[tuple]:
        digest, separator, edits = hashlib.sha256(), "", []
        faults, illegal, last = [0] * 4, 0, None
        first_turn, last_turn, distinct = None, None, 0

        def write(edit: str, role: str | None, text: str | None) -> None:
            nonlocal separator
            edits.append(edit)
            if role is not None:
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"

        search = Repair(write)
        for turn, role, text, fault in rows:
            search.add(role, text, fault)
            faults[fault] += 1
            illegal += last is not None and last + role[:1] not in ("su", "ua", "au")
            last = role[:1]
            if turn is not None and turn != last_turn:
                first_turn, last_turn, distinct = first_turn if distinct else turn, turn, distinct + 1
        cost = search.finish()
        gaps = last_turn - first_turn + 1 - distinct if distinct else 0
        yield gaps, *faults[1:], illegal, cost, "".join(edits), digest.hexdigest()

    audited = _by_conversation(turns, audit, AUDIT)
    if conversations is None:
        return audited
    ids = conversations.select(F.col("conv_id").alias("listed")).distinct()
    filled = (
        F.coalesce(c.split()[0], F.lit(0).cast("bigint") if "bigint" in c else F.sha2(F.lit(""), 256) if "sha" in c else F.lit(""))
        for c in AUDIT.split(", ")
    )
    names = [c.split()[0] for c in AUDIT.split(", ")]
    joined = ids.join(audited, F.col("listed").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(F.col("listed").alias("conv_id"), *(column.alias(name) for column, name in zip(filled, names)))
