"""Repair of conversations whose turns don't follow each other as they should.

A sound conversation is nothing at all, or an optional system turn and then pairs of a user and an
assistant turn. Turns may be kept (K), take another role (R) or be deleted (D), and empty ones may
be inserted (I). Wanted are the cheapest edits and, among equally cheap ones, those whose letters
come first in ASCII order.

A survivor for each state of the repaired part walks along the conversation. Their edits form a
tree of backpointers that counts references. As soon as all survivors share an ancestor, nothing
before it can change: those edits leave the tree, so a task only holds the stretch still open.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from memberlens.llm.common import WHITESPACE, prepare_workers

#: States of the repaired part: nothing yet, after the system turn, after a user turn, complete.
START, SYSTEM, USER, DONE = range(4)
#: The state that a turn with this initial leads to.
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): DONE, (DONE, "u"): USER}
#: The role that an inserted or renamed turn takes in each state.
ROLE = {START: "user", SYSTEM: "user", USER: "assistant", DONE: "user"}
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
#: For a turn that stays although its text breaks off.
TRUNCATED_COST = 1
#: More than this can't be made up for: what one survivor can still do, any other can for as much more.
HOPELESS = 5

BATCH_ROWS, BATCH_CHARS = 4096, 1 << 22
SOUND_PAIRS = {"su", "ua", "au"}
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class _Edit:
    """Edits up to and including one turn. ``after`` holds what refers to it."""

    __slots__ = ("after", "before", "letters", "turn")

    def __init__(self, before: _Edit | None, letters: str, turn: Turn | None):
        self.before, self.letters, self.turn, self.after = before, letters, turn, []
        if before is not None:
            before.after.append(self)


def _inserts(state: int) -> Iterator[tuple[str, int]]:
    """Up to two inserted turns, and the state after them."""
    for letters in ("", "I", "II"):
        yield letters, state
        state = AFTER[state, ROLE[state][0]]


@functools.cache
def _steps(initial: str, fault: str | None) -> list[list[tuple[int, str, int]]]:
    """For each state: cost, letters and next state of the best ways to deal with a turn."""
    table = []
    for state in range(4):
        best: dict[int, tuple[int, str]] = {}
        for inserted, at in _inserts(state):
            ways = [("D", at)]
            if fault not in ("blank", "duplicate"):
                ways += [("K", AFTER.get((at, initial))), ("R", AFTER[at, ROLE[at][0]])]
            for letter, to in ways:
                cost = (COSTS["I"] * len(inserted) + COSTS[letter]
                        + TRUNCATED_COST * (fault == "truncated" and letter != "D"))
                if to is not None:
                    best[to] = min(best.get(to, (99, "")), (cost, inserted + letter))
        table.append([(cost, letters, to) for to, (cost, letters) in best.items()])
    return table


class Repair:
    """Takes the turns of one conversation and yields its edits once they are settled.

    An edit is a letter, the turn it deals with (None if inserted), and the role and text that
    stand in the repaired conversation (None if deleted).
    """

    def __init__(self):
        self.root = _Edit(None, "", None)
        #: By state: cost, place among the survivors' letters in ASCII order, last edit.
        self.survivors = {START: (0, 0, self.root)}
        self.state = START

    def add(self, turn: Turn) -> Iterator[tuple[str, Turn | None, str | None, str | None]]:
        # No survivor's letters begin with all letters of another, as each ends with an edit of the
        # last turn. So two longer rows compare as the old ones do, or else by the new letters.
        best: dict[int, tuple[int, int, str, int]] = {}
        steps = _steps(turn.role[:1], turn.fault)
        for state, (cost, order, _) in self.survivors.items():
            for more, letters, to in steps[state]:
                way = (cost + more, order, letters, state)
                if to not in best or way < best[to]:
                    best[to] = way
        least = min(best.values())[0]
        ways = sorted((order, letters, state, to, cost) for to, (cost, order, letters, state) in best.items()
                      if cost <= least + HOPELESS)
        old = self.survivors
        self.survivors = {to: (cost, place, _Edit(old[state][2], letters, turn))
                          for place, (_, letters, state, to, cost) in enumerate(ways)}
        for _, _, edit in old.values():
            self._release(edit)
        yield from self._settled()

    def finish(self) -> Iterator[tuple[str, Turn | None, str | None, str | None]]:
        ends = [(cost + COSTS["I"] * len(letters), order, letters, state)
                for state, (cost, order, _) in self.survivors.items()
                for letters, at in _inserts(state) if at in (START, DONE)]
        _, _, letters, chosen = min(ends)
        for state, (_, _, edit) in self.survivors.items():
            if state != chosen:
                self._release(edit)
        yield from self._settled()
        yield from self._edits(letters, None)

    def _release(self, edit: _Edit) -> None:
        """Drop edits that no survivor refers to any more."""
        while not edit.after and edit is not self.root:
            edit.before.after.remove(edit)
            edit = edit.before

    def _settled(self) -> Iterator[tuple[str, Turn | None, str | None, str | None]]:
        while len(self.root.after) == 1:
            self.root = self.root.after[0]
            self.root.before = None
            yield from self._edits(self.root.letters, self.root.turn)

    def _edits(self, letters: str, turn: Turn | None) -> Iterator[tuple[str, Turn | None, str | None, str | None]]:
        for letter in letters:
            role = turn.role if letter == "K" else ROLE[self.state]
            if letter == "D":
                yield letter, turn, None, None
                continue
            self.state = AFTER[self.state, role[0]]
            yield (letter, None, role, "") if letter == "I" else (letter, turn, role, turn.text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` as batches of bounded size; their last column may hold long texts."""
    held, chars = [], 0

    def batch() -> pa.RecordBatch:
        columns = [pa.array(column, f.type) for column, f in zip(zip(*held, strict=True), schema, strict=True)]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) == BATCH_ROWS or chars > BATCH_CHARS:
            yield batch()
            held, chars = [], 0
    if held:
        yield batch()


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``fault``, each conversation in one partition in order.

    A fault is ``blank`` (nothing visible), ``duplicate`` (role and text stand earlier too) or
    ``truncated`` (the last visible character ends no sentence), the first that applies. Turns
    without a number come first; those of one number are ordered by role and text. NULL role and
    text count as one space.
    """
    whole = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    last = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    fault = (F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~last.isin(*".!?"), "truncated"))
    return (whole.repartition("conv_id").withColumn("copy", F.row_number().over(earlier))
            .select("conv_id", "turn", "role", "text", fault.alias("fault"))
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit, those of a conversation together and in order.

    ``edit`` is its letter; ``turn``, ``old_role`` and ``fault`` describe the turn it deals with
    (NULL if inserted); ``role`` and ``text`` stand in the repaired conversation (NULL if deleted).
    One task works through a conversation from its start to its end, however long it is.
    """
    prepare_workers(turns.sparkSession)
    kinds = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    schema = T.StructType.fromDDL(f"conv_id {kinds['conv_id']}, edit string, turn {kinds['turn']}, "
                                  "old_role string, fault string, role string, text string")

    def edits(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            repair = Repair()
            for row in group:
                for edit in repair.add(Turn(*row[1:])):
                    yield conv_id, *_listed(*edit)
            for edit in repair.finish():
                yield conv_id, *_listed(*edit)

    return with_faults(turns).mapInArrow(lambda batches: _batches(edits(_rows(batches)), to_arrow_schema(schema)),
                                         schema)


def _listed(letter: str, turn: Turn | None, role: str | None, text: str | None) -> tuple:
    return letter, turn and turn.turn, turn and turn.role, turn and turn.fault, role, text


def _report(edits: Iterator[tuple]) -> tuple:
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    letters, cost, illegal, distinct, low, high, initial = [], 0, 0, 0, None, None, None
    repaired, separator = hashlib.sha256(), ""
    for _, letter, turn, old_role, fault, role, text in edits:
        letters.append(letter)
        cost += COSTS[letter] + TRUNCATED_COST * (fault == "truncated" and letter != "D")
        if letter != "I":
            illegal += initial is not None and initial + old_role[:1] not in SOUND_PAIRS
            initial = old_role[:1]
            if fault:
                counts[fault] += 1
            if turn is not None and turn != high:
                low, high, distinct = turn if low is None else low, turn, distinct + 1
        if role is not None:
            repaired.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    gaps = 0 if low is None else high - low + 1 - distinct
    return gaps, *counts.values(), illegal, cost, "".join(letters), repaired.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of every ``conv_id`` in ``conversations``, and a digest of the repaired text.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles can't follow each
    other, both before the repair. Conversations without any row in ``turns`` need no edit.
    """
    schema = T.StructType.fromDDL(f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}")

    def reports(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, edits in groupby(rows, key=lambda row: row[0]):
            yield conv_id, *_report(edits)

    found = repair_conversations(turns).mapInArrow(
        lambda batches: _batches(reports(_rows(batches)), to_arrow_schema(schema)), schema)
    everyone = conversations.select(F.col("conv_id").alias("id")).distinct()
    return (everyone.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"),
                    *[F.coalesce(name, F.lit(0)).alias(name)
                      for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256")))
