"""Repair of damaged conversations by the cheapest edits.

Turns are put in order by a range partitioning, so that one very long
conversation spreads over many tasks.  Each of its parts is solved on its own for
every role that may come before it; joining the parts' edits then takes a few
steps per part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import saved
from ledgerline.llm.edits import AUDIT, FOLLOWS, ROLES, edit_part, join_parts

WHITE_SPACE = " \t\n\x0b\f\r"
# Turns of a part that is solved at once.
PART_TURNS = 4096

ORDERLY = ("su", "ua", "au")


@dataclass(frozen=True)
class Repair:
    """Conversations after their repair.

    ``audits`` has one row per conversation: conv_id, gaps (turn numbers missing
    between the first and the last), blank, duplicate, truncated (turns by their
    first fault), illegal (neighbouring turns whose roles don't follow each
    other), cost and audit (the initials of Keep, Rerole, Delete and Insert).
    ``turns`` has the repaired conversations: conv_id, place and step (their
    order), role and text.
    """

    audits: DataFrame
    turns: DataFrame


def ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns with their faults and places: conv_id, turn, role, text, fault, place.

    Faults are b (blank), d (role and text seen earlier in the conversation), t
    (cut off before the end of a sentence) or a space.  Turns are ordered by number
    (NULL first), then role, then text; blank turns and repeats have no text, and
    repeats come after what they repeat.
    """
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    turns = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("blank", end == "")
    # Texts are compared and shuffled once; repeats are then known by their number.
    first = turns.where("not blank").groupBy("conv_id", "role", "text").agg(
        F.min(F.struct(F.isnotnull("turn").alias("known"), "turn")).alias("first")).select(
        "conv_id", "first.turn", "role", "text",
        F.when(F.right(end, F.lit(1)).isin(*".!?"), " ").otherwise("t").alias("fault"))
    first = saved(first, "first-turns")
    others = turns.groupBy("conv_id", "turn", "role", "blank").agg(F.count("*").alias("n")).union(
        first.groupBy("conv_id", "turn", "role").agg((-F.count("*")).alias("n"))
        .select("conv_id", "turn", "role", F.lit(False), "n"))
    others = others.groupBy("conv_id", "turn", "role", "blank").agg(F.sum("n").alias("n")).where("n > 0").select(
        "conv_id", "turn", "role", F.lit("").alias("text"), F.when(F.col("blank"), "b").otherwise("d").alias("fault"),
        "blank", F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
    others = others.withColumn("copy", F.when(F.col("blank"), 0).otherwise(F.col("copy"))).drop("blank")
    order = ["conv_id", "turn", "role", "copy", "text"]
    return saved(first.withColumn("copy", F.lit(0).cast("long")).unionByName(others).repartitionByRange(*order)
                 .sortWithinPartitions(*order).drop("copy")
                 .withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best edits of every part, and the roles at its borders that count for the next part."""
    names = ["conv_id", "part", "start", "illegal", "initials", "before", "after", "cost", "moves"]
    for batch in batches:
        found = []
        for conv, part, start, first, turns in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
            initials = turns[::2]
            illegal = sum(a + b not in ORDERLY for a, b in zip(initials, initials[1:]))
            solved = edit_part(turns, "-" if first else FOLLOWS)
            ways = [(a, b, cost, moves) for a, ends in solved.items() for b, (cost, moves) in ends.items()]
            found.append((conv, part, start, illegal, initials[0] + initials[-1], *map(list, zip(*ways))))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's cost and audit, and the moves of its parts with their first places."""
    for batch in batches:
        found = []
        for conv, parts in zip(batch["conv_id"].to_pylist(), batch["parts"].to_pylist()):
            ways = []
            for part in parts:
                solved: dict[str, dict[str, tuple[int, str]]] = {}
                for a, b, cost, moves in zip(part["before"], part["after"], part["cost"], part["moves"]):
                    solved.setdefault(a, {})[b] = cost, moves
                ways.append(solved)
            cost, moves = join_parts(ways)
            borders = [a["initials"][1] + b["initials"][0] for a, b in zip(parts, parts[1:])]
            illegal = sum(part["illegal"] for part in parts) + sum(pair not in ORDERLY for pair in borders)
            found.append((conv, illegal, cost, "".join(moves).translate(AUDIT), [p["start"] for p in parts], moves))
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*found)], names=["conv_id", "illegal", "cost", "audit", "starts", "moves"])


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text) at the least cost.

    A repaired conversation is empty, or has an optional system turn and then
    user and assistant turns in alternation, ending with the assistant.  Keeping a
    turn is free, another role costs 1, deleting 2, inserting an empty turn 5;
    a turn that is cut off costs 5 more unless deleted.  Blank turns and repeats
    must go.  Of equally cheap repairs the one with the ASCII-least audit counts.

    NULL text is blank, and a NULL role fits nowhere.  A NULL turn comes first, and
    rows with a NULL conv_id are one conversation.  Other columns are ignored; no
    rows give no rows.
    """
    rows = ordered_turns(turns)
    part = F.struct(F.shiftright("place", 33).alias("task"), F.expr(
        f"(place & {2**33 - 1}) div {PART_TURNS}").alias("number"))
    parts = rows.groupBy("conv_id", part.alias("part")).agg(
        F.min("place").alias("start"), F.array_sort(F.collect_list(F.struct(
            "place", F.concat(F.rpad(F.substring("role", 1, 1), 1, " "), "fault").alias("code")))).alias("turns"))
    parts = parts.select(
        "conv_id", F.col("start").alias("part"), "start",
        (F.row_number().over(Window.partitionBy("conv_id").orderBy("start")) == 1).alias("first"),
        F.array_join("turns.code", "").alias("turns"))
    ways = "before array<string>, after array<string>, cost array<bigint>, moves array<string>"
    solved = parts.mapInArrow(
        _solve, f"conv_id bigint, part bigint, start bigint, illegal bigint, initials string, {ways}")
    joined = saved(solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "start", "illegal", "initials", "before", "after", "cost", "moves"))).alias("parts")).mapInArrow(
        _join, "conv_id bigint, illegal bigint, cost bigint, audit string, starts array<bigint>, moves array<string>"),
        "conversation-edits")

    def count(fault: str) -> Column:
        return F.count_if(F.col("fault") == fault)

    turn_numbers = rows.groupBy("conv_id", "turn").agg(*(
        count(fault).alias(name) for fault, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))))
    faults = turn_numbers.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")))
    audits = faults.withColumnRenamed("conv_id", "id").join(joined, F.col("id").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    # Moves up to and including a turn's own, and after the last turn what is added there.
    steps = joined.select(F.explode(F.arrays_zip("starts", "moves")).alias("part")).select(
        F.col("part.starts").alias("start"), F.posexplode(F.regexp_extract_all(
            "part.moves", F.lit("[UA]*[DKua](?:[UA]+$)?"), F.lit(0))).alias("number", "moves")).select(
        (F.col("start") + F.col("number")).alias("place"),
        F.posexplode(F.split("moves", "")).alias("step", "move")).where("move <> 'D'")
    role = F.when(F.col("move") == "K", F.col("role"))
    for initial, name in ROLES.items():
        role = role.when(F.lower("move") == initial, name)
    repaired = rows.join(steps, "place").select(
        "conv_id", "place", "step", role.alias("role"),
        F.when(F.col("move").isin(*"UA"), "").otherwise(F.col("text")).alias("text"))
    return Repair(audits, repaired)
