"""Repair of conversations whose turns got lost, cut off, repeated or mislabelled.

A sound conversation starts with at most one system turn, then user and assistant take
turns, and the assistant speaks last. Four edits lead there, each at its cost: keep a
turn, give it another role, delete it, or insert an empty turn.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .common import WHITE_SPACE

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 60
# Where the repaired turns can stand: at the start, behind the system, behind a user,
# behind an assistant. By the first letter of a role, where its turn leads from there.
STATES = range(4)
LEADS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# The only role that a relabelled or inserted turn can have, and where it leads.
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (2, 2, 3, 2)
# Inserts that complete a conversation, by where its last turn stands.
ENDING = (0, 2, 1, 0)
# A turn as one letter: its role's first letter, upper case if cut off; "x" must go.
GONE, OTHER = "x", "o"
# Texts of one conversation that are held in memory before they go to a scratch file.
HELD_CHARS = 1 << 25

Costs = tuple[int, ...]


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: (edit, cost, state behind it)."""
    found = [("D", DELETE, state)]
    if symbol != GONE:
        extra = TRUNCATED if symbol.isupper() else 0
        kept = LEADS.get(symbol.lower(), {}).get(state)
        if kept is not None:
            found.append(("K", extra, kept))
        found.append(("R", extra + RELABEL, NEXT_STATE[state]))
    return found


@lru_cache(maxsize=None)
def power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Least cost from state to state over 2**k equal turns, as a min-plus matrix."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(row[m] + half[m][j] for m in STATES) for j in STATES) for row in half)
    cost = [[NEVER] * len(STATES) for _ in STATES]
    for start in STATES:
        state = start
        for inserted in range(len(STATES)):
            for _, price, after in _edits(symbol, state):
                cost[start][after] = min(cost[start][after], inserted * INSERT + price)
            state = NEXT_STATE[state]
    return tuple(map(tuple, cost))


@lru_cache(maxsize=1 << 16)
def before(symbol: str, length: int, after: Costs) -> tuple[int, Costs]:
    """Cost to finish from each state before a run of equal turns, given those behind it.

    Returned as the least of them and what each state costs above it, so that few
    different vectors occur and the cache answers for most runs.
    """
    k = 0
    while length:
        if length & 1:
            after = tuple(min(c + a for c, a in zip(row, after)) for row in power(symbol, k))
        length, k = length >> 1, k + 1
    least = min(after)
    return least, tuple(c - least for c in after)


@lru_cache(maxsize=1 << 14)
def choices(symbol: str, length: int, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits of a run, the least in ASCII order among equals, and the state behind it."""
    if length > 1:
        # The first part is a power of two, so that runs share their parts.
        part = 1 << (length - 1).bit_length() - 1
        first, state = choices(symbol, part, state, before(symbol, length - part, after)[1])
        rest, state = choices(symbol, length - part, state, after)
        return first + rest, state
    edits = ""
    while True:
        ways = [(edit, price + after[then], then) for edit, price, then in _edits(symbol, state)]
        ahead = NEXT_STATE[state]
        least, ahead_costs = before(symbol, 1, after)
        ways.append(("I", INSERT + least + ahead_costs[ahead], ahead))
        best = min(cost for _, cost, _ in ways)
        edit, state = min((edit, then) for edit, cost, then in ways if cost == best)
        edits += edit
        if edit != "I":
            return edits, state


def plan_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Least total cost and the edits, in order, for turns given as (letter, repeats)."""
    total, after = 0, tuple(n * INSERT for n in ENDING)
    behind = []
    for symbol, length in reversed(runs):
        behind.append(after)
        least, after = before(symbol, length, after)
        total += least
    total, state, edits = total + after[0], 0, []
    for (symbol, length), after in zip(runs, reversed(behind)):
        done, state = choices(symbol, length, state, after)
        edits.append(done)
    return total, "".join(edits) + "I" * ENDING[state]


class _Turns:
    """The (role, text) pairs of one conversation; a very long one waits in a scratch file."""

    def __init__(self) -> None:
        self.held, self.chars, self.file = [], 0, None

    def add(self, role: str, text: str) -> None:
        self.held.append((role, text))
        self.chars += len(text)
        if self.chars > HELD_CHARS:
            self.file = self.file or tempfile.TemporaryFile()
            pickle.dump(self.held, self.file)
            self.held, self.chars = [], 0

    def __iter__(self) -> Iterator[tuple[str, str]]:
        if self.file:
            end = self.file.seek(0, 2)
            self.file.seek(0)
            while self.file.tell() < end:
                yield from pickle.load(self.file)
        yield from self.held


class Repair(NamedTuple):
    """What was wrong with a conversation, and the edits that mend it."""

    conv_id: object
    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    turns: Iterable[tuple[str, str]]

    def result(self) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of every turn after the repair, deleted ones included."""
        turns, state = iter(self.turns), 0
        for edit in self.audit:
            role, text = ("", "") if edit == "I" else next(turns)
            if edit in "IR":
                role = NEXT_ROLE[state]
            if edit != "D":
                state = LEADS[role[0]][state]
            yield edit, role, text


class _Conversation:
    """Takes in the turns of one conversation in order."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.turns, self.runs = conv_id, _Turns(), []
        self.seen, self.last_initial = set(), None
        self.numbers, self.first, self.last = 0, None, None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        role, text = (" " if value is None else value for value in (role, text))
        self.turns.add(role, text)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.numbers, self.last = self.numbers + 1, turn
        if self.last_initial is not None and self.last_initial + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_initial = role[:1]

        said = text.rstrip(WHITE_SPACE)
        known = hashlib.blake2b(f"{len(role)} {role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if known in self.seen else "truncated" if said[-1] not in ".!?" else None
        self.seen.add(known)
        symbol = role[:1] if role[:1] in LEADS else OTHER
        if fault:
            self.counts[fault] += 1
            symbol = symbol.upper() if fault == "truncated" else GONE
        if self.runs and self.runs[-1][0] == symbol:
            self.runs[-1] = (symbol, self.runs[-1][1] + 1)
        else:
            self.runs.append((symbol, 1))

    def repaired(self) -> Repair:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return Repair(self.conv_id, gaps, **self.counts, **dict(zip(("cost", "audit"), plan_edits(self.runs))), turns=self.turns)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Repair]:
    """Repairs conversation by conversation; the turns of each come together and in order."""
    now = None
    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.conv_id != conv_id:
                if now:
                    yield now.repaired()
                now = _Conversation(conv_id)
            now.add(*turn)
    if now:
        yield now.repaired()


def _in_order(turns: DataFrame) -> DataFrame:
    columns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    return columns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == size or chars > HELD_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _schema(turns: DataFrame, counts: tuple[str, ...], texts: tuple[str, ...]) -> StructType:
    fields = [StructField(name, LongType()) for name in counts] + [StructField(name, StringType()) for name in texts]
    return StructType([turns.schema["conv_id"], *fields])


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), edit, role and text.

    Edits are K (kept), R (other role), D (deleted; such turns stay in the result to show
    what was lost) and I (inserted, with empty text). See ``report_repairs`` for the rules.
    """
    schema = _schema(turns, ("position",), ("edit", "role", "text"))

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r.conv_id, at, *turn) for r in _repairs(batches) for at, turn in enumerate(r.result()))
        return _in_batches(rows, to_arrow_schema(schema))

    return _in_order(turns).mapInArrow(mend, schema)


def report_repairs(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was mended, one row each.

    ``turns`` has conv_id, turn, role and text. Returns ``gaps`` (missing
    turn numbers), the number of ``blank``, ``duplicate`` and ``truncated`` turns (by the
    first fault that applies), ``illegal`` (neighbours whose roles may not follow one
    another), the least ``cost`` of a repair, its edits in order as ``audit``, and
    ``repaired_sha256``, a digest of the lines ``role:text`` that are left.

    Blank and duplicate turns must go. A turn that does not end with ".", "!" or "?" is
    taken for truncated; leaving it in costs as much as an insert. Of equally cheap
    repairs, the one whose audit comes first in ASCII order is taken.

    Equal neighbours are one run, so each run is a power of its min-plus transition. All
    turns of a conversation meet in one task, as its audit is one string and its digest
    one pass; the task holds a letter and a hash per turn, and long texts in a scratch file.

    * NULL roles and texts are read as one space, and so are faulty.
    * Turns without a number come first; turns of one number are ordered by role and text.
    * Repeated rows are duplicates. An empty table gives no rows.
    * Further columns are ignored.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = _schema(turns, counts, ("audit", "repaired_sha256"))

    def digest(repair: Repair) -> str:
        sha, separator = hashlib.sha256(), ""
        for edit, role, said in repair.result():
            if edit != "D":
                sha.update(f"{separator}{role}:{said}".encode("utf-8", "surrogatepass"))
                separator = "\n"
        return sha.hexdigest()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(((*r[:-1], digest(r)) for r in _repairs(batches)), to_arrow_schema(schema))

    return _in_order(turns).mapInArrow(report, schema)
