"""Repair of conversations whose turns are missing, repeated, cut off or attributed to the wrong speaker.

A sound conversation is empty, or an optional system turn and then one or more pairs of a user's and an
assistant's turn. A generalised LR parser of this grammar reads the roles. Where no turn fits, it goes on along all edits at
once: keep a turn, give it the other role, delete it, or insert an empty one before it. The stacks of all
ways form one graph. Ways that arrive at the same stack top can only go on alike, so the cheapest is kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.llm import hashing
from ecomlens.llm.linking import save

RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
ORDERED = {"su", "ua", "au"}
WHITE = " \t\n\x0b\x0c\r"

# The parser's table for: talk -> nothing | pairs | s pairs; pairs -> pairs u a | u a.
SHIFT = {(0, "s"): 3, (0, "u"): 4, (3, "u"): 4, (4, "a"): 8, (2, "u"): 6, (5, "u"): 6, (6, "a"): 7}
REDUCE = {8: 2, 7: 3}
AFTER_PAIRS = {0: 2, 3: 5}
COMPLETE = {0, 2, 5}
#: Two inserts and a delete take any stack top to where another one is. One that costs more than that is lost.
MOST_BEHIND = 2 * INSERT + DELETE

Stack = tuple[int, "Stack | None"]
#: (stack, cost above the cheapest, rank of its edits in ASCII order) for every live stack top.
Tops = tuple[tuple[Stack, int, int], ...]
START: Tops = (((0, None), 0, 0),)


def shifted(stack: Stack, role: str) -> Stack | None:
    """The stack after a turn by ``role``, or None where none fits. Complete pairs are reduced at once."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack[1]
        stack = (AFTER_PAIRS[stack[0]], stack)
    return stack


def _offer(ways: dict, stack: Stack, cost: int, rank: int, edits: str, source: int) -> bool:
    """Keep a way to a stack top if it is the first or the least by (cost, edits)."""
    known = ways.get(stack[0])
    if known is None or (cost, rank, edits) < known[1:4]:
        ways[stack[0]] = (stack, cost, rank, edits, source)
        return True
    return False


def _with_inserts(tops: Tops) -> dict:
    ways: dict = {}
    for i, (stack, cost, rank) in enumerate(tops):
        _offer(ways, stack, cost, rank, "", i)
    waiting = list(ways)
    while waiting:
        stack, cost, rank, edits, source = ways[waiting.pop()]
        for role in ROLES:
            after = shifted(stack, role)
            if after and _offer(ways, after, cost + INSERT, rank, edits + "I", source):
                waiting.append(after[0])
    return ways


@lru_cache(maxsize=1 << 16)
def advance(tops: Tops, role: str, fault: str) -> tuple[Tops, int, tuple[tuple[int, str], ...]]:
    """Live stack tops after one more turn, the cost that all share, and (earlier top, edits) for each.

    The edits of a turn are any inserts before it and then one other letter, so that no turn's edits begin with those
    of another. Hence edits of whole conversations compare turn by turn, through ranks.
    """
    ways: dict = {}
    for stack, cost, rank, edits, source in _with_inserts(tops).values():
        _offer(ways, stack, cost + DELETE, rank, edits + "D", source)
        if fault in ("blank", "duplicate"):
            continue
        cost += CUT_OFF if fault == "truncated" else 0
        for edit, new_role, price in (("K", role, 0), *(("R", new, RENAME) for new in ROLES)):
            after = shifted(stack, new_role)
            if after:
                _offer(ways, after, cost + price, rank, edits + edit, source)
    least = min(way[1] for way in ways.values())
    live = [way for _, way in sorted(ways.items()) if way[1] - least <= MOST_BEHIND]
    ranks = {key: i for i, key in enumerate(sorted({way[2:4] for way in live}))}
    return (tuple((stack, cost - least, ranks[rank, edits]) for stack, cost, rank, edits, _ in live), least,
            tuple((source, edits) for _, _, _, edits, source in live))


class Conversation:
    """Reads the turns of one conversation, in order, and counts their faults. Holds a few bytes for each turn."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.tops, self.cost = conv_id, START, 0
        self.moves: list[tuple[tuple[int, str], ...]] = []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.last_role = 0, None
        self.first_turn = self.last_turn = None
        self.turns = 0

    def read(self, turn: int | None, role: str, fault: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if fault:
            self.faults[fault] += 1
        if self.last_role is not None and self.last_role + role not in ORDERED:
            self.illegal += 1
        self.last_role = role
        self.tops, more, moves = advance(self.tops, role, fault)
        self.cost += more
        self.moves.append(moves)

    def repaired(self) -> tuple:
        """``conv_id, gaps``, counts of faults, cost and edits."""
        complete = [way for state, way in _with_inserts(self.tops).items() if state in COMPLETE]
        _, cost, _, edits, top = min(complete, key=lambda way: way[1:4])
        letters = [edits]
        for moves in reversed(self.moves):
            top, edits = moves[top]
            letters.append(edits)
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost + cost, "".join(reversed(letters)))


def _order() -> list[Column]:
    return [F.asc_nulls_first("turn"), F.asc("role"), F.asc("digest")]


def _keyed(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                        F.md5(text).alias("digest"))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` for each conversation in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``. Turns are read in order of ``turn``, null first, ties by role and
    text. Each has one fault at most: blank (nothing but white space), duplicate (role and text as in an
    earlier turn) or truncated (doesn't end in ``.``, ``!`` or ``?``). ``gaps`` counts missing numbers between the
    first and the last turn, ``illegal`` neighbours whose roles can't follow each other. Roles count by
    their first letter.

    ``audit`` has the cheapest edits in order, the first in ASCII order of equally cheap ones: K keeps a turn, R
    renames it to user or assistant (1), D deletes it (2; a must for blank and duplicate ones), I inserts an empty turn (5). A
    truncated turn that stays costs 5 more. Null roles and texts count as empty. Repeated rows are duplicates. Other
    columns are not read. Texts never reach Python, so their length doesn't matter.
    """
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    rows = (_keyed(turns).select("conv_id", "turn", "role", "digest", last.alias("last")).repartition("conv_id")
            .withColumn("copy", F.row_number().over(
                Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn")))))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise(""))
    rows = (rows.sortWithinPartitions("conv_id", *_order(), "copy")
            .select("conv_id", "turn", F.left("role", F.lit(1)).alias("role"), fault.alias("fault")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one = None
        for batch in batches:
            done = []
            for conv_id, turn, role, fault in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if open_one is None or open_one.conv_id != conv_id:
                    if open_one is not None:
                        done.append(open_one.repaired())
                    open_one = Conversation(conv_id)
                open_one.read(turn, role, fault)
            if done:
                yield _batch(done, REPAIRS)
        if open_one is not None:
            yield _batch([open_one.repaired()], REPAIRS)

    return rows.mapInArrow(read, REPAIRS)


REPAIRS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string")
REPAIRED = "conv_id long, place long, edit string, role string, text string"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind)
                                       in zip(zip(*rows, strict=True), fields, strict=True)], [n for n, _ in fields])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, place, edit, role, text``: the turns that are left or new after ``repairs`` (see above).

    A conversation's turns follow each other in one partition, in order of ``place`` (from 0). Its edits come first,
    then its turns, so that a task never holds more than a batch of them and the edits.
    """
    edits = repairs.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"),
                           F.lit("").alias("role"), F.col("audit").alias("text"), F.lit("").alias("digest"))
    rows = _keyed(turns).select("conv_id", F.lit(1).alias("part"), F.col("turn").cast("long").alias("turn"), "role",
                                "text", "digest")
    hashing.small_batches(turns)
    rows = (edits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", *_order())
            .select("conv_id", "part", "role", "text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, audit, at, place, spoken = None, "", 0, 0, 0
        for batch in batches:
            out = []

            def put(edit: str, role: str | None, text: str) -> None:
                nonlocal place, spoken
                out.append((conv_id, place, edit, role or ROLES["ua"[spoken % 2]], text))
                place += 1
                spoken += not (role or "").startswith("s")

            def put_inserts() -> None:
                nonlocal at
                while audit[at:at + 1] == "I":
                    put("I", None, "")
                    at += 1

            for row_id, part, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if part == 0:
                    conv_id, audit, at, place, spoken = row_id, text, 0, 0, 0
                    put_inserts()
                    continue
                if audit[at] != "D":
                    put(audit[at], role if audit[at] == "K" else None, text)
                at += 1
                put_inserts()
            if out:
                yield _batch(out, REPAIRED)

    return rows.mapInArrow(apply, REPAIRED)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of ``role:text`` lines, from turns that stand in order (``repaired_turns``)."""
    schema = "conv_id long, repaired_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, sha = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conv_id != open_id:
                    if open_id is not None:
                        done.append((open_id, sha.hexdigest()))
                    open_id, sha = conv_id, hashlib.sha256()
                sha.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield _batch(done, schema)
        if open_id is not None:
            yield _batch([(open_id, sha.hexdigest())], schema)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired text for each ``conv_id`` in ``conversations``, also without turns."""
    repairs = save(conversation_repairs(turns), "repairs")
    digests = transcript_digests(repaired_turns(turns, repairs))
    found = (conversations.select("conv_id").distinct().join(repairs, "conv_id", "left")
             .join(digests, "conv_id", "left"))
    return found.fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
