"""Repair the structure of conversations: blank, repeated and cut-off turns, roles out of order.

Turns are sorted over the whole table and packed into fragments of bounded size, so a
very long conversation is read by many tasks.  Each conversation is then put together
from its few fragments in one pass: first a byte per turn, from which the cheapest edits
follow, and then the texts, a fragment at a time, for the digest of the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.components import stored
from footfall.llm.role_edits import (
    BLANK, DELETE, DUPLICATE, INITIALS, INSERT, KEPT, NOTHING, REROLE, SOUND, SPEAKER, TRUNCATED, USER, cheapest_edits,
)

FRAGMENT = 1 << 18                  # characters of text in a fragment, about
BATCH = 1 << 22                     # in a batch of fragments
SPACE = " \t\n\v\f\r"
OTHER = len(INITIALS) - 1
PROPER = {b"\0\1", b"\1\2", b"\2\1"}   # initials that may follow each other, by their place in INITIALS
PLACE = ["turn", "tie", "part"]     # the order of a conversation's fragments
ID, REPEATS, MARKS, TEXTS = range(4)  # kinds of rows that tell of a conversation


def symbol(fault: int, role: str) -> int:
    at = INITIALS.find(role[0]) if role else OTHER
    return 4 * fault + (at if at >= 0 else OTHER)


class Fragment:
    """Consecutive turns of one conversation; ``place`` is where the first of them stands."""

    def __init__(self, conversation, turn: int | None, tie: int, part: int):
        self.conversation, self.place = conversation, (turn, tie, part)
        self.marks, self.roles, self.texts, self.seen = bytearray(), [], [], {}
        self.turns, self.first, self.last, self.size = 0, None, None, 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        said, fault = text.rstrip(SPACE), SOUND
        if not said:
            fault = BLANK
        else:
            digest = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
            if self.seen.setdefault(digest, len(self.marks)) < len(self.marks):
                fault = DUPLICATE
            elif said[-1] not in ".!?":
                fault = TRUNCATED
        self.marks.append(symbol(fault, role))
        self.roles.append(role)
        self.texts.append(text)
        self.size += len(role) + len(text) + 1
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1


def packed(found: list[tuple[Fragment, bool]], kind: pa.DataType) -> pa.RecordBatch:
    """Fragments as rows.  Those of conversations that may have others also list their distinct turns."""
    rows = [(f.conversation, *f.place, bytes(f.marks), f.turns, f.first, f.last, f.roles, f.texts,
             *((None, None) if whole else (list(f.seen), list(f.seen.values())))) for f, whole in found]
    fields = {"conv_id": kind, "turn": pa.int64(), "tie": pa.int64(), "part": pa.int32(), "marks": pa.binary(),
              "turns": pa.int64(), "first": pa.int64(), "last": pa.int64(), "roles": pa.list_(pa.string()),
              "texts": pa.list_(pa.string()), "digests": pa.list_(pa.binary()), "positions": pa.list_(pa.int32())}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), fields.values())], list(fields))


def fragments(turns: DataFrame) -> DataFrame:
    """The turns of every conversation in order, packed into fragments."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, whole, found, held = None, False, [], 0
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conversation, turn, tie, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                ended = current is not None and current.conversation != conversation
                if current is None or ended or current.size >= FRAGMENT:
                    if current is not None:
                        found.append((current, whole and ended))
                        held += current.size
                    # The first and the last conversation of a task may go on in another one.
                    whole, part = ended, 0 if current is None or ended else current.place[2] + 1
                    current = Fragment(conversation, turn, tie, part)
                    if held >= BATCH:
                        yield packed(found, kind)
                        found, held = [], 0
                current.add(turn, role, text)
        if current is not None:
            yield packed([*found, (current, False)], kind)

    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("tie")]
    kind = dict(turns.dtypes)["conv_id"]
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.xxhash64("role", "text").alias("tie"),
                         *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
            .repartitionByRange(*order).sortWithinPartitions(*order, "role", "text")
            .mapInArrow(pack, f"conv_id {kind}, turn long, tie long, part int, marks binary, turns long, first long, last long, "
                              "roles array<string>, texts array<string>, digests array<binary>, positions array<int>"))


def repeats(found: DataFrame) -> DataFrame:
    """The positions in each fragment of turns that an earlier fragment of the conversation has too."""
    each = (found.where("digests is not null")
            .select("conv_id", *PLACE, F.explode(F.arrays_zip("digests", "positions")).alias("one"))
            .select("conv_id", *PLACE, F.col("one.digests").alias("digest"), F.col("one.positions").alias("position")))
    place = F.struct(*PLACE)
    same = Window.partitionBy("conv_id", "digest")   # a row per fragment at most
    return (each.withColumn("earliest", F.min(place).over(same)).where(F.col("earliest") < place)
            .groupBy("conv_id", *PLACE).agg(F.collect_list("position").alias("positions")))


class Conversation:
    """One conversation, put together from its rows in order."""

    def __init__(self, conversation):
        self.conversation, self.marks, self.repeats = conversation, bytearray(), []
        self.turns, self.first, self.last = 0, None, None
        self.cost, self.audit, self.at, self.state = 0, None, 0, NOTHING
        self.digest, self.said = hashlib.sha256(), False

    def read(self, kind: int, row: dict) -> None:
        if kind == REPEATS:
            self.repeats = row["positions"]
        elif kind == MARKS:
            marks = bytearray(row["marks"])
            for at in self.repeats:
                marks[at] = 4 * DUPLICATE + marks[at] % 4
            self.marks, self.repeats = self.marks + marks, []
            if row["turns"]:
                self.turns += row["turns"] - (self.last == row["first"])
                self.first, self.last = row["first"] if self.first is None else self.first, row["last"]
        elif kind == TEXTS:
            self.plan()
            for role, text in zip(row["roles"], row["texts"]):
                self.edit(role, text)

    def plan(self) -> None:
        if self.audit is None:
            self.cost, self.audit = cheapest_edits(bytes(self.marks))

    def insert(self) -> None:
        while self.audit[self.at:self.at + 1] == INSERT:
            self.at += 1
            self.say(None, "")

    def edit(self, role: str, text: str) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != DELETE:
            self.say(None if edit == REROLE else role, text)

    def say(self, role: str | None, text: str) -> None:
        """Add a turn to the repaired conversation, by default of whoever speaks next."""
        self.state = SPEAKER[self.state] if role is None else KEPT[self.state, symbol(SOUND, role)]
        role = role or ("user" if self.state == USER else "assistant")
        self.digest.update(f"{chr(10) * self.said}{role}:{text}".encode())
        self.said = True

    def report(self) -> tuple:
        self.plan()
        self.insert()
        faults = [mark // 4 for mark in self.marks]
        initials = bytes(mark % 4 for mark in self.marks)
        illegal = sum(initials[i:i + 2] not in PROPER for i in range(len(initials) - 1))
        return (self.conversation, self.last - self.first + 1 - self.turns if self.turns else 0, faults.count(BLANK),
                faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, self.cost, self.audit, self.digest.hexdigest())


def repair_report(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """What is wrong with every conversation, and the cheapest edits that repair it.

    Takes ``conv_id, turn, role, text``.  Turns are read by ``turn``, nulls first, those of
    the same number in an order that depends on their content alone.  A turn's first fault
    counts: blank; duplicate, when its role and text came before; truncated, when it does not
    end in a full stop, question mark or exclamation mark.  A null role or text is one space.
    Edits keep a turn (K, free), give it to the user or assistant (R, 3), delete it (D, 4,
    required for blank and duplicate ones) or insert an empty one (I, 3); a truncated turn that
    stays costs 3 more.  What remains is nothing, or a system turn if any, then pairs of a
    user's and an assistant's turn.

    Returns per conversation ``conv_id``; ``gaps``, the numbers missing between its first and
    last turn; ``blank, duplicate, truncated``; ``illegal``, neighbours whose roles may not
    follow each other; ``cost`` and ``audit``, the letters of the cheapest edits, ASCII-least
    among equals; and ``repaired_sha256``, a digest of the repaired turns as ``role:text``
    lines.  ``ids`` may name further conversations: without turns they have zeros, an empty
    audit and the digest of an empty text.  Other columns are ignored; no rows give no rows.

    A digest reads its text in order, so one task streams each conversation, by fragments.
    """
    found = stored(fragments(turns), "conversations")
    columns = ["positions", "marks", "turns", "first", "last", "roles", "texts"]

    def told(rows: DataFrame, kind: int, *used: str) -> DataFrame:
        types = dict(found.dtypes)
        return rows.select("conv_id", F.lit(kind).alias("kind"), *[
            F.col(name) if name in rows.columns and (name in PLACE or name in used) else F.lit(None).cast(types[name]).alias(name)
            for name in PLACE + columns])

    rows = (told(found, MARKS, "marks", "turns", "first", "last").union(told(found, TEXTS, "roles", "texts"))
            .union(told(repeats(found), REPEATS, "positions")))
    if ids is not None:
        rows = rows.union(told(ids.select("conv_id").distinct(), ID))

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conversation, what, *values in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current.conversation != conversation:
                    done += [current.report()] if current else []
                    current = Conversation(conversation)
                current.read(what, dict(zip(columns, values)))
            if done:
                yield reported(done, kind)
                done = []
        if current:
            yield reported([current.report()], kind)

    order = ["conv_id", F.col("kind") == TEXTS, *[F.asc_nulls_first(name) for name in PLACE], "kind"]
    return (rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "kind", *columns)
            .mapInArrow(put_together, f"conv_id {dict(found.dtypes)['conv_id']}, gaps long, blank long, duplicate long, "
                                      "truncated long, illegal long, cost long, audit string, repaired_sha256 string"))


def reported(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
