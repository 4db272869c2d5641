"""Repairs the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant turns
in pairs, or no turn at all. Each row may be kept (K, free), given the role that is
due (R, 2) or deleted (D, 3); an empty turn of the role that is due may be inserted
anywhere (I, 2). Blank rows and repeats of an earlier role and text have to go. Rows
whose text breaks off cost 1 more if they stay. Of equally cheap repairs the one
whose edits spell the least string is taken.

The repair is found by branch and bound, depth first over an explicit stack. A node
is a row and the turn before it. A table holds the best prefix (cost and edits) that
reached each node, and worse ones are cut off; so is whatever cannot beat the best
end found, by a lower bound on what the rest must cost. Once the stack is empty, the
repair is proved to be the best.

Long conversations are searched in blocks of rows. A block ends with the best way to
each possible last turn, and the next one starts from all of them, so the result is
that of one search over all rows. Rows are given out as soon as all ways left agree
on them: memory holds some blocks and a digest per row, never a whole conversation.
One task reads a conversation from end to end, as the digest of its text has to be
taken in order; conversations are spread over tasks.

Defined results: rows are taken by turn (nulls first), then role and text. Null roles
and texts count as empty. Rows of a null conversation id form one conversation.
Columns other than the four named are not looked at.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
# By the turn before ("" at the start): the role that may be inserted or given.
DUE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
SOUND = {("", "s"), *((before, role[0]) for before, role in DUE.items())}
ENDS = {"", "a"}
SPREAD = 4  # two inserted turns lead from any last turn to any other, or do as well
BLOCK = 32  # rows searched at a time
WHITE = " \t\n\r\x0b\x0c"
OUT_ROWS = 4096


class Row(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Way(NamedTuple):
    """A prefix of a repair: what it costs, the place of its start among the starts by their edits, and its edits."""

    cost: int
    start: int
    edits: str


def lower_bounds(rows: list[Row]) -> list[int]:
    """For each row, what it and those after it must cost at least.

    Besides forced deletions and broken texts, two neighbours that may not follow
    each other need an edit between them or of one of them; pairs that share no
    row are counted.
    """
    bounds, after = [0], None
    for row in reversed(rows):
        cost = bounds[-1]
        if row.fault in ("blank", "duplicate"):
            cost += COSTS[DELETE]
        else:
            cost += TRUNCATED_COST if row.fault else 0
            if after is not None and (row.role[:1], after) not in SOUND:
                cost, after = cost + COSTS[INSERT], None
            else:
                after = row.role[:1]
        bounds.append(cost)
    return bounds[::-1]


def search(rows: list[Row], starts: dict[str, Way], last: bool) -> dict[str, Way]:
    """The best way to each last turn of a block, from any of `starts`; only sound ends if `last`."""
    bounds = lower_bounds(rows)
    best: dict[tuple[int, str], Way] = {}  # per node the best way that reached it
    stack = []

    def reach(at: int, before: str, way: Way) -> None:
        known = best.get((at, before))
        if known is None or way < known:
            best[at, before] = way
            stack.append((at, before, way))

    for before, way in starts.items():
        reach(0, before, way)
    incumbent = None
    while stack:
        at, before, way = stack.pop()
        if best[at, before] != way:
            continue
        if incumbent is not None:
            hoped = way._replace(cost=way.cost + bounds[at])
            if hoped > incumbent if last else hoped.cost > incumbent.cost + SPREAD:
                continue
        if at == len(rows) and (not last or before in ENDS):
            incumbent = way if incumbent is None else min(incumbent, way)
            continue
        moves = [(COSTS[INSERT], INSERT, at, DUE[before][0])]
        if at < len(rows):
            row = rows[at]
            moves.append((COSTS[DELETE], DELETE, at + 1, before))
            if row.fault not in ("blank", "duplicate"):
                broken = TRUNCATED_COST if row.fault else 0
                moves.append((COSTS[REROLE] + broken, REROLE, at + 1, DUE[before][0]))
                if (before, row.role[:1]) in SOUND:
                    moves.append((COSTS[KEEP] + broken, KEEP, at + 1, row.role[0]))
        for cost, edit, to, turn in sorted(moves, reverse=True):  # the cheapest move is followed first
            reach(to, turn, Way(way.cost + cost, way.start, way.edits + edit))
    found = {before: way for (at, before), way in best.items() if at == len(rows) and (not last or before in ENDS)}
    return {min(found, key=found.get): min(found.values())} if last else found


@dataclass
class _Block:
    rows: list[Row]
    ways: dict[str, tuple[str, str]]  # by last turn: the turn before the block, and the edits


@dataclass
class Repair:
    """The repair of one conversation, given its rows in order."""

    waiting: list[Row] = field(default_factory=list)
    blocks: list[_Block] = field(default_factory=list)
    ways: dict[str, Way] = field(default_factory=lambda: {"": Way(0, 0, "")})
    seen: set[bytes] = field(default_factory=set)

    def add(self, turn: int | None, role: str, text: str) -> Iterator[tuple[str, Row | None, str | None]]:
        """Take one more row; gives the edits that are settled by now."""
        words = text.strip(WHITE)
        fault = None if words else "blank"
        if words:
            key = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
            fault = "duplicate" if key in self.seen else None if words[-1] in ".!?" else "truncated"
            self.seen.add(key)
        if len(self.waiting) == BLOCK:
            yield from self._search(last=False)
        self.waiting.append(Row(turn, role, text, fault))

    def end(self) -> Iterator[tuple[str, Row | None, str | None]]:
        yield from self._search(last=True)

    @property
    def cost(self) -> int:
        return min(self.ways.values()).cost

    def _search(self, last: bool) -> Iterator[tuple[str, Row | None, str | None]]:
        entries = sorted(self.ways, key=lambda turn: self.ways[turn][1:])
        starts = {turn: Way(self.ways[turn].cost, i, "") for i, turn in enumerate(entries)}
        self.ways = search(self.waiting, starts, last)
        self.blocks.append(_Block(self.waiting, {turn: (entries[way.start], way.edits) for turn, way in self.ways.items()}))
        self.waiting = []
        # A block is settled when all ways that are left run through it alike.
        used = [set(self.ways)]
        for block in reversed(self.blocks):
            used.append({block.ways[turn][0] for turn in used[-1]})
        while self.blocks and len(used[len(self.blocks) - 1]) == 1:
            (turn,) = used[len(self.blocks) - 1]
            yield from _edits(self.blocks.pop(0), turn)


def _edits(block: _Block, last_turn: str) -> Iterator[tuple[str, Row | None, str | None]]:
    """Each edit of a block with the row it concerns and the role that results."""
    before, edits = block.ways[last_turn]
    rows = iter(block.rows)
    for edit in edits:
        row = None if edit == INSERT else next(rows)
        role = None if edit == DELETE else row.role if edit == KEEP else DUE[before]
        yield edit, row, role
        before = role[0] if role else before


EDIT_COLUMNS = "step bigint, edit string, turn bigint, fault string, role string, text string"
REPORT_COLUMNS = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
)


def _sorted_rows(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, every: DataFrame | None = None) -> DataFrame:
    """Rows of one conversation behind each other, in order; `every` adds ids as rows without a role."""
    empty = lambda c: F.coalesce(rows[c], F.lit(""))
    named = rows.select(rows[id_col].alias("conv_id"), rows[turn_col].cast("bigint").alias("turn"), empty(role_col).alias("role"), empty(text_col).alias("text"))
    if every is not None:
        none = F.lit(None)
        named = named.unionByName(every.select(every[id_col].alias("conv_id"), none.cast("bigint").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text")).distinct())
    return named.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's id and its rows; ids added without a row have none."""
    rows = (row for batch in batches for row in zip(*[batch.column(i).to_pylist() for i in range(4)], strict=True))
    for conv_id, own in groupby(rows, key=itemgetter(0)):
        yield conv_id, (row[1:] for row in own if row[2] is not None)


def _record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, OUT_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def repair_chats(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per edit: the conversation, `step` (its place, from 0) and the edit's initial.

    Then the turn and fault (blank, duplicate, truncated or null) of the row it
    concerns, null for an inserted one, and the role and text that result, null for
    a deleted one.
    """
    ordered = _sorted_rows(rows, id_col, turn_col, role_col, text_col)
    out = StructType([ordered.schema["conv_id"], *StructType.fromDDL(EDIT_COLUMNS)])
    schema = to_arrow_schema(out)

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, own in _conversations(batches):
            repair = Repair()
            edits = chain(chain.from_iterable(repair.add(*row) for row in own), repair.end())
            for step, (edit, row, role) in enumerate(edits):
                text = None if role is None else row.text if row else ""
                yield conv_id, step, edit, row and row.turn, row and row.fault, role, text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _record_batches(settled(batches), schema)

    return ordered.mapInArrow(run, out)


def report_repairs(
    rows: DataFrame, every: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: what is wrong with it and what its repair costs.

    gaps counts the turn numbers that are missing between the first and the last;
    blank, duplicate and truncated the rows with that fault; illegal the neighbours
    whose roles may not follow each other. cost and audit belong to the repair, audit
    spelling its edits. repaired_sha256 is the digest of the repaired turns as lines
    `role:text`. Ids in `every` that have no row get zeros and an empty audit.
    """
    ordered = _sorted_rows(rows, id_col, turn_col, role_col, text_col, every)
    out = StructType([ordered.schema["conv_id"], *StructType.fromDDL(REPORT_COLUMNS)])
    schema = to_arrow_schema(out)

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, own in _conversations(batches):
            repair, digest, faults, audit, line = Repair(), hashlib.sha256(), Counter(), [], ""
            turns, illegal = [], 0  # first, last and number of the distinct turns
            before = None

            def watched() -> Iterator[tuple]:
                nonlocal before, illegal, turns
                for turn, role, text in own:
                    illegal += before is not None and (before == "" or (before, role[:1]) not in SOUND)
                    before = role[:1]
                    if turn is not None and (not turns or turn != turns[1]):
                        turns = [turns[0] if turns else turn, turn, turns[2] + 1 if turns else 1]
                    yield turn, role, text

            for edit, row, role in chain(chain.from_iterable(repair.add(*row) for row in watched()), repair.end()):
                audit.append(edit)
                faults[row and row.fault] += 1
                if role is not None:
                    digest.update(f"{line}{role}:{row.text if row else ''}".encode())
                    line = "\n"
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            yield conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, repair.cost, "".join(audit), digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _record_batches(reports(batches), schema)

    return ordered.mapInArrow(run, out)
