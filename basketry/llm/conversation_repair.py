"""Repairing the turns of conversations with the cheapest edits.

A repaired conversation is empty, or holds an optional system turn and then pairs of a user's and
an assistant's turn. Turns may be deleted (D), inserted (I), kept (K) or given another role (R).
The cheapest edits are found by iterative-deepening A*: a depth-first search that tries edits in ASCII order
within a cost bound, which rises until a path is accepted. The first path accepted is
therefore the cheapest, and the first in ASCII order among equally cheap ones.

Turns are streamed through the search in order. Of a long conversation, only the turns are held whose edits still depend on later ones.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE_COST, INSERT_COST, REROLE_COST = 2, 5, 1
# A cut-off turn that stays needs its text written anew.
TRUNCATED_COST = 5

_SPACE = " \t\n\v\f\r"

# Where a repaired conversation can stand: at its start, after a system, a user's or an assistant's turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# The role due next in each place, and the place that follows it.
_DUE = ("user", "user", "assistant", "user")
_AFTER = (_USER, _USER, _ASSISTANT, _USER)
_LEGAL_NEIGHBOURS = {"su", "ua", "au"}

# Turns that are searched at a time.
_STRETCH = 12


class Turn(NamedTuple):
    """A turn as the search sees it; ``fault`` is blank, duplicate, truncated or empty."""

    role: str
    text: str
    fault: str

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")


def cheapest_edits(turns: list[Turn], place: int = _START, end: int | None = None) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits of ``turns``, starting at ``place`` of a repaired conversation.

    They end a whole conversation, or lead to the place ``end``; None where no edits do.
    """
    least = [0] * (len(turns) + 1)  # cost that the turns from here on have at least
    for i in range(len(turns) - 1, -1, -1):
        least[i] = least[i + 1] + (DELETE_COST if turns[i].fault else 0)
    failed: dict[tuple[int, int], int] = {}  # the largest budget that led nowhere

    def search(i: int, place: int, budget: int) -> str | None:
        if budget < least[i] or failed.get((i, place), -1) >= budget:
            return None
        ended = i == len(turns)
        if ended and (place == end if end is not None else place in (_START, _ASSISTANT)):
            return ""
        steps = []
        if not ended:
            steps.append(("D", DELETE_COST, i + 1, place))
        if not ended or end is None:
            steps.append(("I", INSERT_COST, i, _AFTER[place]))
        if not ended and not turns[i].must_go:
            initial, extra = turns[i].role[:1], TRUNCATED_COST if turns[i].fault else 0
            if initial == _DUE[place][0]:
                steps.append(("K", extra, i + 1, _AFTER[place]))
            elif initial == "s" and place == _START:
                steps.append(("K", extra, i + 1, _SYSTEM))
            steps.append(("R", REROLE_COST + extra, i + 1, _AFTER[place]))
        for edit, cost, after, then in steps:
            rest = search(after, then, budget - cost)
            if rest is not None:
                return edit + rest
        failed[i, place] = budget
        return None

    # deleting every turn and inserting up to two leads to any place that can be reached
    for bound in range(least[0], DELETE_COST * len(turns) + 2 * INSERT_COST + 1):
        found = search(0, place, bound)
        if found is not None:
            return bound, found
    return None


@dataclass
class ConversationRepair:
    """Takes the turns of one conversation in order and gives the repaired ones as soon as they are certain."""

    cost: int = 0
    audit: list[str] = field(default_factory=list)
    _held: list[Turn] = field(default_factory=list)
    _unsearched: int = 0
    _place: int = _START
    # the cheapest edits of the held turns that were searched, for each place they lead to
    _ways: dict[int, tuple[int, str]] = field(default_factory=lambda: {_START: (0, "")})

    def add(self, turn: Turn) -> Iterator[tuple[str, str]]:
        if self._unsearched == _STRETCH:
            self._search(range(4))
            yield from self._settle(os.path.commonprefix([edits for _, edits in self._ways.values()]))
        self._held.append(turn)
        self._unsearched += 1

    def finish(self) -> Iterator[tuple[str, str]]:
        self._search([None])
        (self.cost, edits), = self._ways.values()
        yield from self._settle(edits)

    def _search(self, ends: Iterable[int | None]) -> None:
        """Extend every way by the turns not searched yet. Ways over the same turns never begin one another,
        so the least of their texts stays the least whatever follows."""
        turns, ways = self._held[len(self._held) - self._unsearched:], {}
        for place, (cost, edits) in self._ways.items():
            for end in ends:
                more = cheapest_edits(turns, place, end)
                if more is not None:
                    way = cost + more[0], edits + more[1]
                    ways[end] = min(way, ways.get(end, way))
        # from any place, two inserted turns and a deleted one allow whatever another place allows
        worst = min(ways.values())[0] + 2 * INSERT_COST + DELETE_COST
        self._ways, self._unsearched = {end: way for end, way in ways.items() if way[0] <= worst}, 0

    def _settle(self, edits: str) -> Iterator[tuple[str, str]]:
        """Carry out edits that every way has in common."""
        done = 0
        for edit in edits:
            turn = Turn("", "", "")
            if edit != "I":
                turn, done = self._held[done], done + 1
            if edit == "D":
                continue
            if edit == "K" and turn.role[:1] == "s":
                yield turn.role, turn.text
                self._place = _SYSTEM
            else:
                yield turn.role if edit == "K" else _DUE[self._place], turn.text
                self._place = _AFTER[self._place]
        self.audit.append(edits)
        del self._held[:done]
        self._ways = {place: (cost, way[len(edits):]) for place, (cost, way) in self._ways.items()}


@dataclass
class _Report:
    """Counts over the turns of one conversation before its repair, and the digest of what comes out."""

    conv_id: int | None
    gaps: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    _span: tuple[int, int, int] | None = None
    _initial: str | None = None
    _repair: ConversationRepair = field(default_factory=ConversationRepair)
    _digest: object = field(default_factory=hashlib.sha256)
    _joint: bytes = b""

    def add(self, number: int | None, turn: Turn) -> None:
        if number is not None:
            first, last, count = self._span or (number, number, 1)
            self._span = first, number, count + (number != last)
        if turn.fault:
            setattr(self, turn.fault, getattr(self, turn.fault) + 1)
        initial = turn.role[:1]
        self.illegal += self._initial is not None and self._initial + initial not in _LEGAL_NEIGHBOURS
        self._initial = initial
        self._write(self._repair.add(turn))

    def _write(self, repaired: Iterator[tuple[str, str]]) -> None:
        for role, text in repaired:
            self._digest.update(self._joint + f"{role}:{text}".encode())
            self._joint = b"\n"

    def row(self) -> tuple:
        self._write(self._repair.finish())
        if self._span is not None:
            first, last, count = self._span
            self.gaps = min(last - first + 1 - count, (1 << 63) - 1)
        return (self.conv_id, self.gaps, self.blank, self.duplicate, self.truncated, self.illegal, self._repair.cost,
                "".join(self._repair.audit), self._digest.hexdigest())


REPORT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")
REPAIRED_SCHEMA = "conv_id long, place long, role string, text string"

_REPORT_ARROW = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                           ("audit", pa.string()), ("repaired_sha256", pa.string())])
_REPAIRED_ARROW = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
_ROWS_OUT = 2048


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, _ROWS_OUT):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int | None, Turn]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            columns = [batch.column(n).slice(at, 256).to_pylist() for n in ("conv_id", "turn", "role", "text", "fault")]
            for conv_id, number, role, text, fault in zip(*columns):
                yield conv_id, number, Turn(role, text, fault)


def judge_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``fault`` in the order of each conversation, which lies in one partition.

    A turn is blank when it holds nothing but white space, a duplicate when an earlier turn has its role and text, and truncated
    when it ends in no ``.``, ``!`` or ``?``; the first of these counts. A null role or text counts as one space. Turns
    without a number come first, and those with the same number follow the order of role and text.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumn("_sum", F.sha2("text", 256)).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "_sum").orderBy(F.col("turn").asc_nulls_first()))
    last = F.right(F.btrim("text", F.lit(_SPACE)), F.lit(1))
    fault = (F.when(last == "", "blank").when(F.col("_seen") > 1, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated").otherwise(""))
    return (rows.withColumn("_seen", seen).withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "_seen")
            .select("conv_id", "turn", "role", "text", "fault"))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits with their cost, and a digest of the repaired turns.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbours that may not follow one
    another. The digest is the SHA-256 of the repaired ``role:text`` lines. Other columns are ignored; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            report = None
            for conv_id, number, turn in _turns(batches):
                if report is None or conv_id != report.conv_id:
                    if report is not None:
                        yield report.row()
                    report = _Report(conv_id)
                report.add(number, turn)
            if report is not None:
                yield report.row()
        return _in_batches(reports(), _REPORT_ARROW)

    return judge_turns(turns).mapInArrow(run, REPORT_SCHEMA)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns, numbered from 0 by ``place``; inserted ones have an empty text to be written.

    Takes the same rows as :func:`repair_report`. A conversation of which nothing is left gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            repair, current, place = None, None, 0
            for conv_id, _, turn in _turns(batches):
                if repair is None or conv_id != current:
                    if repair is not None:
                        yield from ((current, at, *out) for at, out in enumerate(repair.finish(), place))
                    repair, current, place = ConversationRepair(), conv_id, 0
                for out in repair.add(turn):
                    yield current, place, *out
                    place += 1
            if repair is not None:
                yield from ((current, at, *out) for at, out in enumerate(repair.finish(), place))
        return _in_batches(repaired(), _REPAIRED_ARROW)

    return judge_turns(turns).mapInArrow(run, REPAIRED_SCHEMA)
