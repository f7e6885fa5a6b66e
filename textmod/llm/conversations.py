"""Repairing conversations whose turns are missing, repeated, cut off or in the wrong order.

A chat model trains on conversations of one form: an optional system turn, then
user and assistant in turn, the assistant last.  Each conversation is brought
into that form by the cheapest edits of its turns: keep one, give it another
role, delete it, or insert an empty turn.

The search is a shortest path through four states (nothing yet, after a system,
a user or an assistant turn).  Read from the last turn to the first, it holds
the cost of finishing from each state.  Less their minimum, only a few dozen
such cost vectors occur, so what BLOCK turns do to each of them is looked up in
a table made once.  Blocks are then expanded, again from their last turn, to
read the edits off from the first turn on; that way the alphabetically least
of equally cheap edits can be taken at every step.

Of a turn, the search needs one letter.  Texts stay in Spark's sorted rows and
stream past the edits, so a conversation of any length takes little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cost of giving a turn another role, of deleting it, of inserting one, and of keeping a truncated one.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns looked up at a time.
BLOCK = 4

# States: nothing yet, after a system, a user, an assistant turn.  The role that may follow each, besides an opening system turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
# A turn's letter is its role's initial (o: any other), a capital if it is truncated; x must go, and - is no turn at all.
_LETTERS = "suaoSUAOx-"
_END = (0, 2 * INSERT, INSERT, 0)


def _moves(after: tuple[int, ...], letter: str, state: int) -> list[tuple[int, str, int]]:
    """(cost to finish, edit, next state) of every edit that uses up a turn, given the costs after it."""
    if letter == "-":
        return [(after[state], "", state)]
    moves = [(DELETE + after[state], "D", state)]
    if letter != "x":
        extra, role, follows = TRUNCATED * letter.isupper(), letter.lower(), _NEXT[state]
        kept = role == {_USER: "u", _ASSISTANT: "a"}[follows]
        moves.append((extra + REROLE * (not kept) + after[follows], "K" if kept else "R", follows))
        if state == _START and role == "s":
            moves.append((extra + after[_SYSTEM], "K", _SYSTEM))
    return moves


def _before(after: tuple[int, ...], letter: str) -> tuple[int, ...]:
    """Costs to finish from each state before a turn, with insertions."""
    direct = [min(_moves(after, letter, state))[0] for state in range(4)]
    closed = [min(direct[s], INSERT + direct[_NEXT[s]], 2 * INSERT + direct[_NEXT[_NEXT[s]]]) for s in range(4)]
    return tuple(closed)


def _normalised(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    return tuple(c - min(costs) for c in costs), min(costs)


@cache
def _steps() -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], int]]:
    """What one turn does to every normalised cost vector that can occur: the vector before it, and the cost taken out."""
    steps, open_ = {}, [_END]
    while open_:
        costs = open_.pop()
        if (costs, "-") not in steps:
            for letter in _LETTERS:
                steps[costs, letter] = _normalised(_before(costs, letter))
                open_.append(steps[costs, letter][0])
    return steps


@cache
def _blocks() -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], int]]:
    """The same for every block of BLOCK turns."""
    steps, table = _steps(), {}
    for costs in {costs for costs, _ in steps}:
        table[costs, ""] = costs, 0
    for size in range(1, BLOCK + 1):
        for costs, letters in [key for key in table if len(key[1]) == size - 1]:
            middle, paid = table[costs, letters]
            for letter in _LETTERS:
                before, more = steps[middle, letter]
                table[costs, letter + letters] = before, paid + more
    return {key: value for key, value in table.items() if len(key[1]) == BLOCK}


@cache
def _edits(after: tuple[int, ...], letter: str, state: int) -> tuple[str, int]:
    """The alphabetically least of the cheapest edits from a state up to and with a turn, and the state then reached."""
    before, edits = _before(after, letter), ""
    while True:
        best = [move[1:] for move in _moves(after, letter, state) if move[0] == before[state]]
        if INSERT + before[_NEXT[state]] == before[state]:
            best.append(("I", _NEXT[state]))
        edit, state = min(best)
        edits += edit
        if edit != "I":
            return edits, state


def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and edits (Keep, Rerole, Delete, Insert) that bring turns, given by their letters, into form."""
    padded = "-" * (-len(letters) % BLOCK) + letters
    starts, blocks = range(len(padded) - BLOCK, -1, -BLOCK), _blocks()
    costs, total, right_of = _END, 0, {}
    for at in starts:
        right_of[at] = costs
        costs, paid = blocks[costs, padded[at:at + BLOCK]]
        total += paid
    total += costs[_START]
    edits, state, steps = [], _START, _steps()
    for at in reversed(starts):
        after = [right_of[at]]
        for letter in padded[at + BLOCK - 1:at:-1]:
            after.append(steps[after[-1], letter][0])
        for letter in padded[at:at + BLOCK]:
            found, state = _edits(after.pop(), letter, state)
            edits.append(found)
    while _END[state]:
        edits.append("I")
        state = _NEXT[state]
    return total, "".join(edits)


def _letter() -> Column:
    """The letter of a turn, from its role and its fault."""
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(F.col("blank") | F.col("duplicate"), "x").when(F.col("truncated"), F.upper(known)).otherwise(known)


def judged_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) with its place in the conversation and its fault.

    Turns are ordered by turn number, null first, then role and text, and ``n``
    counts them from 1.  A null role or text reads as one space.  A turn is at most one of blank,
    duplicate (an earlier one has the same role and text) and truncated (it ends
    in no full stop, exclamation or question mark).
    """
    space = r"[\x20\x09-\x0D]"
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = (rows.withColumn("n", F.row_number().over(order).cast("long"))
              .withColumn("previous_role", F.lag("role").over(order)).withColumn("previous_turn", F.lag("turn").over(order)))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("n")
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return (placed.withColumn("blank", blank)
            .withColumn("duplicate", ~F.col("blank") & (F.row_number().over(copies) > 1))
            .withColumn("truncated", ~F.col("blank") & ~F.col("duplicate") & ~F.col("text").rlike(rf"[.!?]{space}*\z")))


def conversation_audits(judged: DataFrame) -> DataFrame:
    """One row per conversation of :func:`judged_turns`: counts of faults, and the cheapest repair.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbours whose roles may not follow each other, and
    ``audit`` lists the edits: K(eep), R(erole), D(elete), I(nsert).
    """
    @F.pandas_udf("cost long, audit string")
    def repair(letters: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cheapest_edits(x) for x in letters], columns=["cost", "audit"])

    pair = F.concat(F.substring("previous_role", 1, 1), F.substring("role", 1, 1))
    new_turn = F.col("turn").isNotNull() & (F.col("previous_turn").isNull() | (F.col("turn") != F.col("previous_turn")))
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "letter"))), lambda x: x["letter"]), "")
    found = judged.withColumn("letter", _letter()).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn), F.lit(0)).alias("gaps"),
        *[F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        F.count_if(F.col("previous_role").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
        letters.alias("letters"))
    return found.withColumn("_repair", repair("letters")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "_repair.cost", "_repair.audit")


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns from sorted rows; the first row of each conversation (n = 0) carries its edits as text."""
    edits, at, place, previous = "", 0, 0, ""
    for batch in batches:
        ids, ns, roles, texts = (batch[c].to_pylist() for c in ("conv_id", "n", "role", "text"))
        rows: list[tuple] = []
        for conv, n, role, text in zip(ids, ns, roles, texts):
            if n == 0:
                edits, at, place, previous = text, 0, 0, ""
            else:
                edit, at = edits[at], at + 1
                if edit == "R":
                    role = "assistant" if previous == "u" else "user"
                if edit != "D":
                    rows.append((conv, place, role, text))
                    place, previous = place + 1, role[:1]
            while edits[at:at + 1] == "I":
                role = "assistant" if previous == "u" else "user"
                rows.append((conv, place, role, ""))
                at, place, previous = at + 1, place + 1, role[:1]
        if rows:
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field("conv_id").type), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())], ["conv_id", "turn", "role", "text"])


def repaired_turns(judged: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every conversation after its repair: conv_id, turn (from 0), role, text.

    Each conversation's rows lie together and in order in one partition.
    """
    edits = audits.select("conv_id", F.lit(0).cast("long").alias("n"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = edits.unionByName(judged.select("conv_id", "n", "role", "text"))
    kind = judged.schema["conv_id"].dataType.simpleString()
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "n")
            .mapInArrow(_apply_edits, f"conv_id {kind}, turn long, role string, text string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = conv = None

    def row(schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv], schema.field("conv_id").type), pa.array([digest.hexdigest()])],
                                          ["conv_id", "repaired_sha256"])

    for batch in batches:
        done = []
        for conv_id, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if turn == 0:
                if digest:
                    done.append(row(batch.schema))
                digest, conv = hashlib.sha256(), conv_id
            digest.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        schema = batch.schema
    if digest:
        yield row(schema)


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """The audit of every conversation with the SHA-256 of its repaired turns, one ``role:text`` a line."""
    judged = judged_turns(turns)
    audits = conversation_audits(judged)
    kind = judged.schema["conv_id"].dataType.simpleString()
    digests = repaired_turns(judged, audits).mapInArrow(_digests, f"conv_id {kind}, repaired_sha256 string").withColumnRenamed("conv_id", "_conv")
    return (audits.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))))
