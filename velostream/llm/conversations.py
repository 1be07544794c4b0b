"""Repair the structure of conversations by the cheapest edits, shared between all of them.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Rows can be kept, given another role, deleted, or new ones put between them; each
edit has its price (see the constants), and blank and repeated rows have to go.

What the cheapest edits of a conversation are depends only on its *signature*: one sign a row for
its role and its first fault. The signatures are sorted by their reversed text, so that those
with equal ends stand next to each other. Read in this order they form a minimal acyclic automaton,
built from the end: a node is a distinct end of a signature, and holds for each state of the
grammar the cost to go, the first edit and where it leads. A node is made once for all the
conversations that share it, and forgotten as soon as the order has left it behind.

Rows of a conversation stand by turn, those without a turn first, equal turns by role and then by
a digest of the text. A null role or text counts as one space, an empty role is like any unknown
one, and rows without a conv_id are one conversation. Conversations are streamed through the tasks
row by row, never held as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostream.llm.tables import BLANKS, written

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

# States of the grammar: nothing yet, after the system turn, after a user, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# Where a row whose role can be chosen leads; the role follows from the state.
CHOSEN = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

# Signs of a signature: the role's initial (OTHER for any other role), in upper case if the text is cut
# off; MUST_GO for blank and repeated rows.
OTHER, MUST_GO = "o", "x"

FAULTS = ("blank", "duplicate", "truncated")
PLAN_SCHEMA = ("conv_id long, signature string, gaps long, blank long, duplicate long, truncated long, illegal long, "
               "cost long, audit string")
REPAIRED_SCHEMA = "conv_id long, place long, role string, text string, edit string"

Node = list[tuple[float, str, int]]  # for each state: the cost to go, the first edit and the state after it


def _with_inserts(best: Node) -> Node:
    """Let new rows come first where that is cheaper; more than two in a row never are."""
    for state in (USER, ASSISTANT):
        other = CHOSEN[state]
        best[state] = min(best[state], (INSERT_COST + best[other][0], INSERT, other))
    for state in (START, SYSTEM):
        best[state] = min(best[state], (INSERT_COST + best[USER][0], INSERT, USER))
    return best


def last_node() -> Node:
    """The end of every signature: nothing is left but to complete the last pair."""
    return _with_inserts([(0, "", state) if state in COMPLETE else (float("inf"), "", state) for state in range(4)])


def node(sign: str, rest: Node) -> Node:
    """The node in front of ``rest``; equal costs go to the edit that comes first in the alphabet."""
    best = []
    cut_off = TRUNCATED_COST if sign.isupper() else 0
    for state in range(4):
        edits = [(DELETE_COST + rest[state][0], DELETE, state)]
        if sign != MUST_GO:
            edits.append((REROLE_COST + cut_off + rest[CHOSEN[state]][0], REROLE, CHOSEN[state]))
            if (state, sign.lower()) in STEPS:
                kept = STEPS[state, sign.lower()]
                edits.append((cut_off + rest[kept][0], KEEP, kept))
        best.append(min(edits))
    return _with_inserts(best)


class SharedEnds:
    """The automaton's nodes on the way to the signature read last."""

    def __init__(self):
        self.ending = ""  # the signature read last, from its end
        self.nodes = [last_node()]

    def cheapest(self, signature: str) -> tuple[int, str]:
        """Cost and edits of a signature; nodes of the end it shares with the one before are not made anew."""
        ending = signature[::-1]
        shared, most = 0, min(len(ending), len(self.ending))
        while shared < most and ending[shared] == self.ending[shared]:
            shared += 1
        del self.nodes[shared + 1:]
        for sign in ending[shared:]:
            self.nodes.append(node(sign, self.nodes[-1]))
        self.ending = ending
        at, state, edits = len(ending), START, []
        while edit := self.nodes[at][state][1]:
            edits.append(edit)
            state = self.nodes[at][state][2]
            at -= edit != INSERT
        return int(self.nodes[-1][START][0]), "".join(edits)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    some: list[tuple] = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*some), schema)], schema=schema)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*some), schema)], schema=schema)


def _signed(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One (conv_id, signature, gaps, faults, illegal) for the sorted rows of each conversation."""
    def closed():
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return (conv, "".join(signs), gaps, *(faults[f] for f in FAULTS), illegal)

    conv, signs, turns, faults, illegal, before = None, [], None, {}, 0, None
    for conv_id, turn, initial, fault in rows:
        if not signs or conv_id != conv:
            if signs:
                yield closed()
            conv, signs, turns, faults, illegal, before = conv_id, [], None, dict.fromkeys(FAULTS, 0), 0, None
        if turn is not None:  # turns: least, greatest, how many different ones
            turns = (turn, turn, 1) if turns is None else (turns[0], turn, turns[2] + (turn != turns[1]))
        illegal += before is not None and before + initial not in LEGAL_NEIGHBOURS
        before = initial
        if fault in ("blank", "duplicate"):
            signs.append(MUST_GO)
        else:
            sign = initial if initial in ("s", "u", "a") else OTHER
            signs.append(sign.upper() if fault else sign)
        if fault:
            faults[fault] += 1
    if signs:
        yield closed()


SIGNED_SCHEMA = PLAN_SCHEMA.partition(", cost")[0]
_SIGNED = pa.schema([("conv_id", pa.int64()), ("signature", pa.string()),
                     *((name, pa.int64()) for name in ("gaps", *FAULTS, "illegal"))])
_PLAN = pa.schema([*_SIGNED, ("cost", pa.int64()), ("audit", pa.string())])
_REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                       ("edit", pa.string())])


def _turns(rows: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    return rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                       F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                       F.unhex(F.md5(text)).alias("digest"))


def plan_repairs(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``rows`` (conv_id, turn, role, text), and its cheapest repair.

    ``gaps`` are turn numbers missing between the least and the greatest; ``blank``, ``duplicate``
    and ``truncated`` count rows by their first fault; ``illegal`` counts neighbours whose roles
    don't follow each other. ``audit`` lists the edits in order, by their initials; of equally
    cheap ones it is the first in the alphabet. An empty table has no conversations.
    """
    bare = F.btrim("text", F.lit(BLANKS))
    marked = _turns(rows).select(
        "conv_id", "turn", "role", "digest", (bare == "").alias("blank"),
        (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated")).repartition("conv_id")
    # Copies of a row are told apart by their number; the window needs no other shuffle.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    fault = F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(F.col("truncated"), "truncated")
    ordered = (marked.withColumn("copy", copy).withColumn("fault", fault)
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest", "copy")
               .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault"))
    signed = ordered.mapInArrow(lambda batches: _batches(_signed(_rows(batches)), _SIGNED), SIGNED_SCHEMA)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = SharedEnds()
        yield from _batches(((*row, *ends.cheapest(row[1])) for row in _rows(batches)), _PLAN)

    # The conv_id spreads a signature that very many conversations have.
    ending = F.reverse("signature")
    return signed.repartitionByRange(ending, "conv_id").sortWithinPartitions(ending).mapInArrow(repair, PLAN_SCHEMA)


def _applied(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Carry out each conversation's edits, which come in front of its rows."""
    edits, at, state, place = "", 0, START, 0
    for conv_id, is_row, role, text in rows:
        if not is_row:
            edits, at, state, place = role, 0, START, 0
        # New rows come before the next old one, or after the last.
        while at < len(edits) and (edits[at] == INSERT or is_row):
            edit = edits[at]
            at += 1
            if edit in (INSERT, REROLE):
                state = CHOSEN[state]
                yield conv_id, place, ROLES[state], "" if edit == INSERT else text, edit
            elif edit == KEEP:
                state = STEPS[state, role[:1]]
                yield conv_id, place, role, text, edit
            place += edit != DELETE
            if edit != INSERT:
                is_row = False


def apply_repairs(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns of ``rows``, by the ``plans`` that :func:`plan_repairs` made for them.

    Returns conv_id, ``place`` (from 0), role, text and the edit that each turn comes from. The
    turns of a conversation stand together and in order in one partition.
    """
    plan = plans.select("conv_id", F.lit(False).alias("is_row"), F.lit(None).cast("long").alias("turn"),
                        F.col("audit").alias("role"), F.lit("").alias("text"), F.lit(None).cast("binary").alias("digest"))
    turns = _turns(rows).select("conv_id", F.lit(True).alias("is_row"), "turn", "role", "text", "digest")
    return (plan.unionByName(turns).repartition("conv_id")
            .sortWithinPartitions("conv_id", "is_row", F.asc_nulls_first("turn"), "role", "digest")
            .select("conv_id", "is_row", "role", "text")
            .mapInArrow(lambda batches: _batches(_applied(_rows(batches)), _REPAIRED, 500), REPAIRED_SCHEMA))


def _digested(rows: Iterator[tuple]) -> Iterator[tuple]:
    conv, digest = None, None
    for conv_id, place, role, text in rows:
        if place == 0:
            if digest:
                yield conv, digest.hexdigest()
            conv, digest = conv_id, hashlib.sha256()
        digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
    if digest:
        yield conv, digest.hexdigest()


def repair_report(rows: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns, ``role:text`` a line, of each conversation."""
    plans = written(plan_repairs(rows), "conversation-repairs")
    schema = pa.schema([("of", pa.int64()), ("repaired_sha256", pa.string())])
    digests = apply_repairs(rows, plans).select("conv_id", "place", "role", "text").mapInArrow(
        lambda batches: _batches(_digested(_rows(batches)), schema), "of long, repaired_sha256 string")
    return (plans.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left")
            .select("conv_id", "gaps", *FAULTS, "illegal", "cost", "audit",
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
