"""Repair of the turn order of conversations at the lowest cost.

A good conversation has an optional system turn and then pairs of a user and an
assistant turn.  Turns are kept, given another role, deleted or inserted so
that this holds.  Of the cheapest ways the one whose edit initials come first in
ASCII order is taken.

The search is a Viterbi pass over the turns with four states: nothing yet,
after the system turn, after a user turn, after an assistant turn.  Each state's
survivor is the end of a path in a tree of edits that point back to the edit
before.  Edits count how many others build on them, so dead paths go at once.
The edits that all survivors share are settled; they leave the task, and only
the unresolved rest stays in memory, where ties are decided by comparing it
whole.  A state whose best path can't catch up with another state's any more is
given up, which lets survivors meet soon.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\v\f\r"
#: Edits held back before the tree is first searched for settled ones.
SWEEP = 64

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
_AFTER_USER_TURN = {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}
_AFTER_ASSISTANT_TURN = {USER: ASSISTANT}
_KEPT = {"s": {EMPTY: SYSTEM}, "u": _AFTER_USER_TURN, "a": _AFTER_ASSISTANT_TURN}
_CHANGED = {**_AFTER_USER_TURN, **_AFTER_ASSISTANT_TURN}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
# What it costs at most to go on from the first state as well as from the second: turns
# are inserted to reach it, and a system turn that only EMPTY can keep is deleted.
_CATCH_UP = {
    (EMPTY, SYSTEM): 0, (EMPTY, USER): INSERT, (EMPTY, ASSISTANT): 0,
    (SYSTEM, EMPTY): 2 * INSERT, (SYSTEM, USER): INSERT, (SYSTEM, ASSISTANT): 2 * INSERT,
    (USER, EMPTY): INSERT + DELETE, (USER, SYSTEM): INSERT, (USER, ASSISTANT): INSERT,
    (ASSISTANT, EMPTY): DELETE, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): INSERT,
}

_EDIT = "conv_id long, edit string, cost long, turn long, role_before string, fault string, role string, text string"
_EDIT_FIELDS = pa.schema([(x.split()[0], pa.int64() if x.endswith("long") else pa.string()) for x in _EDIT.split(", ")])
_SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_SUMMARY_FIELDS = pa.schema([(x.split()[0], pa.int64() if x.endswith("long") else pa.string()) for x in _SUMMARY.split(", ")])
_LEGAL = {"su", "ua", "au"}


class _Edit:
    """A node of the tree of edits; ``users`` counts the edits and survivors that build on it."""

    __slots__ = ("before", "depth", "initial", "row", "users")

    def __init__(self, before: _Edit | None, initial: str, row: tuple):
        self.before, self.initial, self.row, self.users = before, initial, row, 0
        self.depth = before.depth + 1 if before else 0
        if before:
            before.users += 1


def _drop(edit: _Edit | None) -> None:
    """Take one user off an edit, and off those before it that nobody uses any more."""
    while edit:
        edit.users -= 1
        if edit.users:
            return
        edit = edit.before


def _comes_first(a: _Edit, x: str, b: _Edit, y: str) -> bool:
    """Whether path ``a`` and then edit ``x`` comes before ``b`` and ``y`` in ASCII order; an edit may be empty."""
    left, right = list(x), list(y)
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.initial)
            a = a.before
        else:
            right.append(b.initial)
            b = b.before
    return left[::-1] < right[::-1]


class Repair:
    """The search over one conversation, fed turn by turn; settled edits are taken from ``settled``."""

    def __init__(self) -> None:
        root = _Edit(None, "", ())
        root.users = 1
        self._best = {EMPTY: (0, root)}
        self._root, self._waiting, self._sweep_at = root, 0, SWEEP
        self.settled: list[tuple] = []

    def _replace(self, offers: dict[int, tuple], into: dict[int, tuple[int, _Edit]]) -> None:
        for state, (cost, before, initial, row) in offers.items():
            edit = _Edit(before, initial, row)
            edit.users = 1
            if state in into:
                _drop(into[state][1])
            into[state] = cost, edit

    def _offer(self, offers: dict[int, tuple], state: int, cost: int, before: _Edit, initial: str, row: tuple) -> None:
        held = offers.get(state)
        if held is None or cost < held[0] or (cost == held[0] and _comes_first(before, initial, held[1], held[2])):
            offers[state] = cost, before, initial, row

    def _insert(self) -> None:
        """Go on from each state by inserted turns where that is cheaper or comes first."""
        changed = True
        while changed:
            changed = False
            for state in [s for s in _CHANGED if s in self._best]:
                (cost, edit), after = self._best[state], _CHANGED[state]
                offers = {after: (*self._best[after], "")} if after in self._best else {}
                self._offer(offers, after, cost + INSERT, edit, "I", ("insert", INSERT, None, None, None, _ROLE[after], ""))
                if offers[after][2] == "I":
                    self._replace(offers, self._best)
                    changed = True

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        """Take the next turn; ``fault`` is ``blank``, ``duplicate``, ``truncated`` or None."""
        self._insert()
        offers: dict[int, tuple] = {}
        extra = TRUNCATED if fault == "truncated" else 0
        for state, (cost, edit) in self._best.items():
            self._offer(offers, state, cost + DELETE, edit, "D", ("delete", DELETE, turn, role, fault, None, None))
            if fault in ("blank", "duplicate"):
                continue
            after = _KEPT.get(role[:1], {}).get(state)
            if after is not None:
                self._offer(offers, after, cost + extra, edit, "K", ("keep", extra, turn, role, fault, role, text))
            after = _CHANGED[state]
            self._offer(offers, after, cost + REROLE + extra, edit, "R", ("rerole", REROLE + extra, turn, role, fault, _ROLE[after], text))
        costs = {state: offer[0] for state, offer in offers.items()}
        hopeless = [b for b in costs if any(a != b and costs[a] + _CATCH_UP[a, b] < costs[b] for a in costs)]
        best: dict[int, tuple[int, _Edit]] = {}
        self._replace({state: offer for state, offer in offers.items() if state not in hopeless}, best)
        for _, edit in self._best.values():
            _drop(edit)
        self._best = best
        self._waiting += 1
        if self._waiting >= self._sweep_at:
            self._settle()

    def _settle(self) -> None:
        """Move the edits that all survivors share out of the tree."""
        edit = next(iter(self._best.values()))[1]
        path = []
        while edit is not self._root:
            path.append(edit)
            edit = edit.before
        while path and self._root.users == 1:
            self._root = path.pop()
            self._root.before = None
            self.settled.append(self._root.row)
        self._waiting = len(path)
        self._sweep_at = max(SWEEP, 2 * len(path))

    def end(self) -> None:
        """Settle the whole path: the best of those that end empty or after an assistant turn."""
        self._insert()
        ends = [self._best[state] for state in (EMPTY, ASSISTANT) if state in self._best]
        chosen = ends[0]
        for cost, edit in ends[1:]:
            if cost < chosen[0] or cost == chosen[0] and _comes_first(edit, "", chosen[1], ""):
                chosen = cost, edit
        for cost, edit in self._best.values():
            if edit is not chosen[1]:
                _drop(edit)
        self._best = {ASSISTANT: chosen}
        self._settle()


def _faults(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, tuple]]:
    """Turns in order with their first fault."""
    last = None
    for batch in batches:
        for conv, turn, role, text, again in zip(*(column.to_pylist() for column in batch.columns)):
            said = text.rstrip(SPACE)
            if not said:
                fault = "blank"
            elif again or last == (conv, turn, role, text):
                fault = "duplicate"
            else:
                fault = None if said[-1] in ".!?" else "truncated"
            last = conv, turn, role, text
            yield conv, (turn, role, text, fault)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settled edits of sorted turns, as soon as they are known."""
    rows: list[tuple] = []
    repair, of, size = None, None, 0

    def out() -> pa.RecordBatch:
        columns = [pa.array(x, f.type) for x, f in zip(zip(*rows), _EDIT_FIELDS)]
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, schema=_EDIT_FIELDS)

    for conv, turn in _faults(batches):
        if repair and conv != of:
            repair.end()
            rows += [(of, *row) for row in repair.settled]
            repair = None
        repair, of = repair or Repair(), conv
        repair.add(*turn)
        size += len(turn[2])
        if repair.settled:
            rows += [(of, *row) for row in repair.settled]
            repair.settled.clear()
        if rows and (len(rows) >= 4096 or size > 1 << 22):
            yield out()
            size = 0
    if repair:
        repair.end()
        rows += [(of, *row) for row in repair.settled]
    if rows:
        yield out()


def edits(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (``conv_id, turn, role, text``).

    Returns a row per edit: ``conv_id``; ``edit`` (keep, rerole, delete or
    insert) and its ``cost``; ``turn``, ``role_before`` and ``fault`` of the
    turn, null for an inserted one; the repaired ``role`` and ``text``, null
    for a deleted one.  The edits of a conversation follow each other in one
    partition, in order; add a number before storing them.

    A turn's fault is the first that holds of: blank; duplicate, as an earlier
    turn has the same role and text; truncated, as it ends without ``.``,
    ``!`` or ``?``.  Blank and duplicate turns are always deleted.  A truncated
    one that stays costs extra.

    Turns go by ``turn``, nulls first, then role and text.  A null role or text
    is one space, null ids make up one conversation, and repeated rows are
    duplicates.  A conversation of any length streams through its task.
    """
    space = F.lit(" ")
    turns = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), space).alias("role"), F.coalesce(F.col("text").cast("string"), space).alias("text"),
    )
    said = F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256)
    first = turns.groupBy(F.col("conv_id").alias("of"), said.alias("said")).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
    first = first.where("n > 1").drop("n")
    joined = turns.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (said == F.col("said")), "left")
    again = F.col("said").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    joined = joined.select("conv_id", "turn", "role", "text", again.alias("again"))
    return joined.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_edits, _EDIT)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its edits in order."""
    out: list[tuple] = []
    started, of = False, None

    def end() -> None:
        gaps = high - low + 1 - distinct if distinct else 0
        out.append((of, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, "".join(audit), digest.hexdigest()))

    for batch in batches:
        for conv, edit, price, turn, before, fault, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if not started or conv != of:
                if started:
                    end()
                started, of, low, high, distinct, illegal, cost, last = True, conv, None, None, 0, 0, 0, None
                counts, audit, digest, written = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], hashlib.sha256(), False
            cost += price
            audit.append(edit[0].upper())
            if before is not None:
                illegal += last is not None and last + before[:1] not in _LEGAL
                last = before[:1]
                if fault:
                    counts[fault] += 1
                if turn is not None and turn != high:
                    low, high, distinct = turn if low is None else low, turn, distinct + 1
            if role is not None:
                digest.update(f"{chr(10) if written else ''}{role}:{text}".encode())
                written = True
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), _SUMMARY_FIELDS)], schema=_SUMMARY_FIELDS)
            out.clear()
    if started:
        end()
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), _SUMMARY_FIELDS)], schema=_SUMMARY_FIELDS)


def repair_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of every ``conv_id`` of ``conversations``, also of those without ``turns``.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the least
    and the greatest; the turns whose fault is ``blank``, ``duplicate`` and
    ``truncated``; ``illegal``, the neighbours whose roles can't follow each
    other; ``cost``; ``audit``, the initials of the edits; ``repaired_sha256``
    of the repaired turns as ``role:text`` lines.
    """
    found = edits(turns).mapInArrow(_summaries, _SUMMARY).withColumnRenamed("conv_id", "of")
    asked = conversations.select(F.col("conv_id").cast("long")).distinct()
    joined = asked.join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    none = dict.fromkeys(joined.columns[1:-2], 0) | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined.fillna(none)
