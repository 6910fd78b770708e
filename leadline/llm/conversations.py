"""Repairing the turn structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Turns may be kept, given another role, deleted or inserted; blank
and repeated turns must go. Which edits are cheapest is a shortest path over the turns and
the four places a conversation can be in (``PLACES``).

The costs from a turn to the end, one per place, are a small vector. Less their minimum,
only few such vectors exist, so all of them are listed once, and the vector before every
block of ``BLOCK`` turns is looked up from the vector behind it (the method of the Four
Russians). Blocks are looked up from the last to the first; then each is expanded backward
into the vectors of its turns, and the edits are read off from the first turn on. Since
the remaining costs are known at every turn, the first letter that keeps the total minimal
is right, which makes the choice among equally cheap edits exact.

A conversation of any length is spread over tasks by its turns. One task holds a single
letter per turn of a conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.sources.checkpoints import ScratchTables

#: Places: nothing yet, after the system turn, after a user turn, after an assistant turn.
PLACES = ("start", "system", "user", "assistant")
NO_WAY = 1 << 20
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
BLOCK = 4
ROLES = "sua"
FAULTS = ("none", "truncated", "blank", "duplicate")
#: One letter per role (system, user, assistant, other) and fault.
LETTERS = "ABCDEFGHIJKLMNOP"
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: log2 of the most turns that are gathered at once when letters are put together.
PIECE_BITS = 12


class Repair(NamedTuple):
    """``conversations``: one row each; ``turns``: the repaired turns in order of (position, part)."""
    conversations: DataFrame
    turns: DataFrame


class Tables(NamedTuple):
    """Transitions between cost vectors, numbered; see ``tables``."""
    end: int
    values: np.ndarray        # [vector, place]: cost above the vector's minimum
    before: np.ndarray        # [vector, symbol]: the vector before a turn with that symbol
    added: np.ndarray         # [vector, symbol]: by how much the minimum grows
    block_before: np.ndarray  # [vector, block]: the same for a whole block of symbols
    block_added: np.ndarray
    edits: list               # [vector][symbol][place]: edits at the turn, and the place after them


def follow(place: int, role: int) -> int | None:
    """The place after a turn of that role, if it may stand there."""
    return {(0, 0): 1, (0, 1): 2, (1, 1): 2, (3, 1): 2, (2, 2): 3}.get((place, role))


def with_inserts(costs: list[int]) -> list[int]:
    """Costs when turns may be inserted first; a second round covers inserting a pair."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[3 if place == 2 else 2]) for place, c in enumerate(costs)]
    return costs


def turn_options(symbol: int, place: int, after: list[int]) -> list[tuple[str, int, int]]:
    """(edit and role, cost to the end, next place) of everything that can be done with a turn."""
    options = [("D-", DELETE + after[place], place)]
    if symbol < 8:
        role, extra = symbol % 4, KEEP_TRUNCATED if symbol >= 4 else 0
        kept = follow(place, role)
        if kept is not None:
            options.append(("K-", extra + after[kept], kept))
        new = 2 if place == 2 else 1
        moved = follow(place, new)
        options.append(("R" + ROLES[new], REROLE + extra + after[moved], moved))
    return options


def edits_at(symbol: int, place: int, after: list[int], before: list[int]) -> tuple[str, int]:
    """The alphabetically first of the cheapest edits up to and including one turn."""
    text = ""
    while True:
        options = {o[0][0]: o for o in turn_options(symbol, place, after) if o[1] == before[place]}
        inserted = 3 if place == 2 else 2
        if "D" not in options and before[place] == INSERT + before[inserted]:
            text, place = text + "I" + ROLES[inserted - 1], inserted
            continue
        edit, _, place = options[min(options)]
        return text + edit, place


@lru_cache(maxsize=1)
def tables() -> Tables:
    """Every cost vector that can occur, and how turns and blocks of turns lead between them."""
    def number(costs: list[int]) -> tuple[int, int]:
        low = min(costs)
        return known.setdefault(tuple(c - low for c in costs), len(known)), low

    known: dict[tuple[int, ...], int] = {}
    end, _ = number(with_inserts([0, NO_WAY, NO_WAY, 0]))
    steps, edits, at = [], [], 0
    while at < len(known):
        after = list(list(known)[at])
        row, chosen = [], []
        for symbol in range(9):
            before = with_inserts([min(o[1] for o in turn_options(symbol, p, after)) for p in range(4)])
            row.append(number(before))
            chosen.append([edits_at(symbol, p, after, before) for p in range(4)])
        steps.append(row)
        edits.append(chosen)
        at += 1
    before, added = (np.array([[step[i] for step in row] for row in steps], np.int32) for i in (0, 1))
    vectors = np.arange(len(known), dtype=np.int32)[:, None]
    block_before, block_added = vectors, np.zeros_like(vectors)
    for _ in range(BLOCK):
        block_added = (block_added[:, :, None] + added[block_before]).reshape(len(known), -1)
        block_before = before[block_before].reshape(len(known), -1)
    return Tables(end, np.array(list(known), np.int32), before, added, block_before, block_added, edits)


def cheapest_edits(symbols: list[int]) -> tuple[int, list[str]]:
    """(cost, edits per turn) of turns given as symbols; without turns there are no edits.

    Edits are pairs of a letter (Delete, Insert, Keep, Rerole) and the new role's initial or
    ``-``. Turns inserted at the end stand with the last turn's edits.
    """
    t = tables()
    blocks = [symbols[i:i + BLOCK] for i in range(0, len(symbols), BLOCK)]
    vector, cost, behind = t.end, 0, []
    for block in reversed(blocks):
        behind.append(vector)
        if len(block) == BLOCK:
            code = 0
            for symbol in reversed(block):
                code = 9 * code + symbol
            cost, vector = cost + int(t.block_added[vector, code]), int(t.block_before[vector, code])
        else:
            for symbol in reversed(block):
                cost, vector = cost + int(t.added[vector, symbol]), int(t.before[vector, symbol])
    cost += int(t.values[vector, 0])
    place, edits = 0, []
    for block, vector in zip(blocks, reversed(behind)):
        inner = [vector]
        for symbol in block[:0:-1]:
            inner.append(int(t.before[inner[-1], symbol]))
        for symbol, after in zip(block, reversed(inner)):
            edit, place = t.edits[after][symbol][place]
            edits.append(edit)
    if edits:
        edits[-1] += {1: "IuIa", 2: "Ia"}.get(place, "")
    return cost, edits


# On Spark ------------------------------------------------------------------------------
def _letter(role: str, text: str, repeated: Column) -> Column:
    """The letter of a turn in ``LETTERS``; its first fault counts."""
    shown = F.rtrim(text, F.lit(WHITE_SPACE))
    fault = (F.when(shown == "", 2).when(repeated, 3).when(~F.right(shown, F.lit(1)).isin(*".!?"), 1).otherwise(0))
    initial = F.instr(F.lit(ROLES), F.substring(role, 1, 1))
    known = F.when((F.length(role) > 0) & (initial > 0), initial - 1).otherwise(3)
    return F.substring(F.lit(LETTERS), (4 * fault + known + 1).cast("int"), F.lit(1))


FOUND_COLUMNS = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "pieces"]
FOUND = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "pieces array<struct<first:long,edits:array<string>>>")


def _audit(pieces: list[dict]) -> dict:
    """The result of one conversation from its letters, which come in pieces in order."""
    letters = "".join(p["letters"] for p in pieces)
    numbers = [LETTERS.index(x) for x in letters]
    cost, edits = cheapest_edits([min(n, 8) for n in numbers])
    roles = "".join((ROLES + "-")[n % 4] for n in numbers)
    done, out = 0, []
    for p in pieces:
        out.append({"first": p["first"], "edits": edits[done:done + len(p["letters"])]})
        done += len(p["letters"])
    return {"blank": sum(8 <= n < 12 for n in numbers), "duplicate": sum(n >= 12 for n in numbers),
            "truncated": sum(4 <= n < 8 for n in numbers), "cost": cost, "audit": "".join(edits)[::2],
            "illegal": sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1)), "pieces": out}


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> Repair:
    """The faults of every conversation, its cheapest repair, and the repaired turns.

    Turns are taken by number, those without one first; turns of equal number by role and
    text. A null role or text counts as a single space. Counted faults are blank texts,
    turns whose role and text occurred before, and texts that end without ``.``, ``!`` or
    ``?``, each turn by the first that applies; ``illegal`` counts neighbours whose roles may
    not follow each other and ``gaps`` missing turn numbers. ``audit`` has one letter per
    edit. Roles other than system, user and assistant are changed or deleted. Rows without a
    conversation and further columns are ignored, an empty table gives empty results.
    """
    scratch = ScratchTables(turns.sparkSession, "conversations")
    rows = turns.select(F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text")).where("conv is not null")
    # Sorted by range, so that the turns of a long conversation are dealt to many tasks; positions rise by one within each.
    rows = scratch.write(rows.orderBy("conv", F.col("turn").asc_nulls_first(), "role", "text").select(
        "*", F.monotonically_increasing_id().alias("position"),
        F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary")).alias("digest")), "turns")
    first = rows.groupBy("conv", "digest").agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    letters = rows.join(first, "position", "left").select(
        "conv", "position", _letter("role", "text", F.col("first").isNull()).alias("letter"))
    pieces = (letters.groupBy("conv", F.shiftright("position", PIECE_BITS).alias("piece"))
              .agg(F.array_sort(F.collect_list(F.struct("position", "letter"))).alias("all"))
              .select("conv", F.struct(F.col("all")[0]["position"].alias("first"),
                                       F.array_join(F.col("all")["letter"], "").alias("letters")).alias("piece")))

    @F.pandas_udf(FOUND)
    def audit(conversations: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_audit(list(c)) for c in conversations], columns=FOUND_COLUMNS)

    found = scratch.write(pieces.groupBy("conv").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
                          .select("conv", audit("pieces").alias("r")).select("conv", "r.*"), "audits")
    gaps = rows.groupBy("conv").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
                                    .cast("long").alias("gaps"))
    conversations = found.drop("pieces").join(gaps, "conv").select(
        F.col("conv").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = (found.select("conv", F.explode("pieces").alias("p"))
             .select(F.col("p.first").alias("first"), F.posexplode("p.edits").alias("at", "edits"))
             .select((F.col("first") + F.col("at")).alias("position"), "edits"))
    single = F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"), F.lit(1))).alias("part", "edit")
    new_role = F.when(F.col("edit").endswith("u"), "user").when(F.col("edit").endswith("a"), "assistant")
    repaired = (rows.select("conv", "position", "role", "text").join(edits.select("position", single), "position")
                .where("edit != 'D-'")
                .select(F.col("conv").alias(id_col), "position", "part", F.coalesce(new_role, "role").alias(role_col),
                        F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias(text_col)))
    return Repair(conversations, repaired)


def conversation_digests(turns: DataFrame, id_col: str = "conv_id", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """(id, sha256) of every conversation as lines ``role:text``, in order of (position, part).

    The turns stream through the hash, so a conversation of any length takes no memory. A
    hash of a whole text can only be computed in order, hence by one task per conversation.
    """
    kind = turns.schema[id_col].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for batch in batches:
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or conv != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv, hashlib.sha256(line)
                else:
                    state.update(b"\n" + line)
            yield table(done, batch.schema)
            done = []
        if state is not None:
            yield table([(current, state.hexdigest())], batch.schema)

    def table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        ids, digests = zip(*rows) if rows else ((), ())
        return pa.record_batch([pa.array(ids, schema.field(0).type), pa.array(digests, pa.string())], ["id", "sha256"])

    line = F.concat_ws(":", role_col, text_col).cast("binary").alias("line")
    ordered = turns.repartition(id_col).sortWithinPartitions(id_col, "position", "part").select(F.col(id_col).alias("id"), line)
    return ordered.mapInArrow(digest, f"id {kind}, sha256 string").withColumnRenamed("id", id_col)
