"""Repair of conversations whose turns are damaged or out of turn.

A sound conversation is empty, or a system turn or none and then pairs of a
user and an assistant turn.  Turns are kept, given the other role, deleted or
inserted so that this holds at the least cost.

The turns are aligned with the alternating role string by Wagner and Fischer's
table.  Shorter role strings are prefixes of longer ones, so one table holds the
alignment with every feasible length.  A greedy repair gives a first cost, and
cells that cost more are left out, which keeps the table to a narrow band.
Equal costs are settled by the audit, the string of edits.

A long conversation is aligned in parts.  A part can only hand on a few
states, so its best alignments per state are all that the next part needs, and
turns are let go as soon as all of them agree.  Conversations are therefore
streamed: a task holds a few parts of one of them, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
BLANKS = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}
PART = 64  # turns aligned at once
BATCH_ROWS, BATCH_CHARS = 10_000, 4_000_000
REPAIRED = ("turn", "role", "text", "fault", "edit", "repaired_role")

# What may come next: anything (no turn yet), a user turn after a system turn,
# a user turn or the end, an assistant turn.
START, SYSTEM, WHOLE, HALF = "start", "system", "whole", "half"
NEXT = {START: "u", SYSTEM: "u", WHOLE: "u", HALF: "a"}


def after(state: str, role: str) -> str:
    return SYSTEM if role == "s" else HALF if role == "u" else WHOLE


def greedy_cost(letters: str, state: str) -> int:
    """Cost of taking every turn as it comes, with the role that is due."""
    cost = 0
    for letter in letters:
        if letter == "x":
            cost += COSTS[DELETE]
            continue
        role = "s" if state == START and letter in "sS" else NEXT[state]
        cost += (letter.lower() != role) * COSTS[REROLE] + letter.isupper() * TRUNCATED_COST
        state = after(state, role)
    return cost + {START: 0, WHOLE: 0, HALF: 1, SYSTEM: 2}[state] * COSTS[INSERT]


@lru_cache(maxsize=100_000)
def align(letters: str, state: str, last: bool) -> dict[str, tuple[int, str]]:
    """The cheapest edits of a part, ties to the least audit, for each state
    that it can leave behind.

    A letter stands for a turn: the initial of its role (``o`` for any other
    role), in upper case for a truncated turn, and ``x`` for one that must go.
    Turns are inserted before others, and after all only in the last part: so
    no audit of a part begins another, and joined audits compare like parts.
    """
    # Two insertions and a deletion lead from any state to what another allows.
    limit = greedy_cost(letters, state) + (0 if last else 2 * COSTS[INSERT] + COSTS[DELETE])
    found: dict[str, tuple[int, str]] = {}
    for opening in ("", "s") if state == START else ("",):
        first = NEXT[state]
        other = "a" if first == "u" else "u"

        def role_at(place: int) -> str:
            if place < len(opening):
                return opening
            return other if (place - len(opening)) % 2 else first

        row = {0: (0, "")}
        for number in range(len(letters) + 1):
            if number < len(letters) or last:
                place = 0
                while place <= max(row):
                    if place in row and role_at(place) != "s":
                        cost, audit = row[place]
                        if cost + COSTS[INSERT] <= limit:
                            row[place + 1] = min(row.get(place + 1, (limit + 1, "")), (cost + COSTS[INSERT], audit + INSERT))
                    place += 1
            if number == len(letters):
                break
            letter, below = letters[number], {}
            for place, (cost, audit) in row.items():
                steps = [(place, cost + COSTS[DELETE], DELETE)]
                role = role_at(place)
                if letter != "x":
                    paid = cost + letter.isupper() * TRUNCATED_COST
                    if letter.lower() == role:
                        steps.append((place + 1, paid, KEEP))
                    elif role != "s":
                        steps.append((place + 1, paid + COSTS[REROLE], REROLE))
                for to, total, edit in steps:
                    if total <= limit:
                        below[to] = min(below.get(to, (limit + 1, "")), (total, audit + edit))
            row = below
            if not row:
                break
        for place, cell in row.items():
            if opening and not place:
                continue  # no turn at all: found without the system turn
            end = after(state, role_at(place - 1)) if place else state
            if end not in found or cell < found[end]:
                found[end] = cell
    return found


class Conversation:
    """Turns of one conversation, in order, and the repairs still possible."""

    def __init__(self):
        self.turns: list[tuple] = []  # not let go yet
        self.letters = ""  # of the turns not aligned yet
        self.repairs = {START: (0, [])}  # cost and audits of parts, per state
        self.state = START  # after the turns let go

    def extend(self, last: bool) -> None:
        """Align the waiting part after every repair so far."""
        repairs: dict[str, tuple[int, list[str]]] = {}
        for state, (cost, audits) in self.repairs.items():
            for end, (more, audit) in align(self.letters, state, last).items():
                repair = (cost + more, [*audits, audit])
                if end not in repairs or repair < repairs[end]:
                    repairs[end] = repair
        self.letters = ""
        if last:
            repairs = {START: min(repairs[s] for s in (START, WHOLE) if s in repairs)}
        self.repairs = repairs

    def add(self, turn: tuple, letter: str) -> Iterator[tuple]:
        """Take a turn; returns those whose edits are certain by now."""
        if len(self.letters) == PART:
            self.extend(last=False)
            yield from self.settled()
        self.turns.append(turn)
        self.letters += letter

    def end(self) -> Iterator[tuple]:
        self.extend(last=True)
        yield from self.settled()

    def settled(self) -> Iterator[tuple]:
        """Turns of the leading parts on whose edits all repairs agree."""
        while True:
            heads = {audits[0] if audits else None for _, audits in self.repairs.values()}
            if len(heads) > 1 or None in heads:
                return
            taken = 0
            for edit in heads.pop():
                turn = (None, None, "", None, None)
                if edit != INSERT:
                    turn, taken = self.turns[taken], taken + 1
                role = None
                if edit != DELETE:
                    initial = turn[-1] if edit == KEEP else NEXT[self.state]
                    role = turn[1] if edit == KEEP else ROLES[initial]
                    self.state = after(self.state, initial)
                yield (*turn[:4], edit, role)
            self.turns = self.turns[taken:]
            for _, audits in self.repairs.values():
                del audits[0]


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn and per inserted turn: the conversation's id, ``turn``,
    ``role`` and ``text`` as given (null, null and empty for an inserted one),
    ``fault`` (blank, duplicate, truncated or null), ``edit`` (K, R, D or I) and
    ``repaired_role`` (null for a deleted turn).  Rows of a conversation lie in
    one partition, together and in order.

    Turns are taken by number, those without one first; turns that share a
    number by role and text.  A missing text is blank, a missing role is none
    of the three, and rows without a conversation id form one conversation.
    """
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    body = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    # Partitioned by conversation, which serves the search for copies as well.
    copy = F.expr("row_number() over (partition by id, role, text order by turn) > 1")
    fault = F.when(body == "", "blank").when(F.col("copy"), "duplicate").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    marked = rows.repartition("id").withColumn("copy", copy).withColumn("fault", fault)
    ordered = marked.sortWithinPartitions("id", "turn", "role", "text", "copy").drop("copy")
    kinds = {conversation: rows.schema["id"].dataType, "turn": rows.schema["turn"].dataType}
    schema = T.StructType([T.StructField(n, kinds.get(n, T.StringType())) for n in (conversation, *REPAIRED)])
    return ordered.mapInArrow(lambda batches: in_batches(repaired_turns(batches), schema), schema)


def repaired_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    current, open_conversation = None, None
    for batch in batches:
        for key, number, role, text, fault in zip(*[c.to_pylist() for c in batch.columns]):
            if open_conversation is None or key != current:
                if open_conversation is not None:
                    yield from ((current, *t) for t in open_conversation.end())
                current, open_conversation = key, Conversation()
            initial = (role or "")[:1]
            letter = "x" if fault in ("blank", "duplicate") else initial if initial in ("s", "u", "a") else "o"
            if fault == "truncated":
                letter = letter.upper()
            yield from ((current, *t) for t in open_conversation.add((number, role, text, fault, initial), letter))
    if open_conversation is not None:
        yield from ((current, *t) for t in open_conversation.end())


def in_batches(rows: Iterable[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches of bounded size."""
    kinds = to_arrow_schema(schema)
    held, characters = [], 0
    for row in rows:
        held.append(row)
        characters += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == BATCH_ROWS or characters > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds.types)], schema=kinds)
            held, characters = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds.types)], schema=kinds)


class Report:
    """Figures of one conversation, from its repaired turns in order."""

    def __init__(self):
        self.first = self.latest = self.before = None
        self.numbers = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.edits: list[str] = []
        self.digest = hashlib.sha256()
        self.separator = ""

    def add(self, turn, role, text, fault, edit, repaired_role) -> None:
        self.edits.append(edit)
        self.cost += COSTS[edit]
        if edit != INSERT:
            if turn is not None and turn != self.latest:
                self.first = turn if self.first is None else self.first
                self.latest, self.numbers = turn, self.numbers + 1
            initial = (role or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        if fault:
            self.faults[fault] += 1
            self.cost += fault == "truncated" and edit != DELETE and TRUNCATED_COST
        if edit != DELETE:
            self.digest.update(f"{self.separator}{repaired_role}:{text}".encode())
            self.separator = "\n"

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.latest - self.first + 1 - self.numbers
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


def report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`, read in its order: missing
    turn numbers, faults, neighbouring turns whose roles may not follow each
    other, cost and edits of the repair, and the SHA-256 of the repaired
    conversation, a line ``role:text`` per turn."""

    def run(batches):
        current, figures = None, None
        for batch in batches:
            for key, *turn in zip(*[c.to_pylist() for c in batch.columns]):
                if figures is None or key != current:
                    if figures is not None:
                        yield (current, *figures.row())
                    current, figures = key, Report()
                figures.add(*turn)
        if figures is not None:
            yield (current, *figures.row())

    counts = [T.StructField(n, T.LongType()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    schema = T.StructType([repaired.schema[0], *counts, T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    return repaired.mapInArrow(lambda batches: in_batches(run(batches), schema), schema)
