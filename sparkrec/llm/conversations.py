"""Repair conversations at the least cost, so that an optional system turn is followed by pairs of
user and assistant turns.

A conversation is a path through states (nothing yet, after a system, user or assistant turn); each
step keeps, re-roles, deletes or inserts a turn.  First the least cost from every node to the end is
found, which leaves only the steps of cheapest repairs.  Then the nodes are ranked by the first 1, 2,
4, 8, ... letters of the audits that start there, each time from the ranks of half that length and a
pointer that jumps over it.  The ranks choose the least audit; the pointers list its steps.

Long conversations are cut into blocks of turns.  A table of the cost between any two states over a
block joins them, so no task has to hold all turns of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.session import materialize

BLOCK_TURNS = 4096
CELLS = 1 << 16
BATCH_BLOCKS = 256
BLANKS = " \t\n\x0b\f\r"
LEGAL = ("su", "ua", "au")
#: The edits by their letters, in the order that decides ties.  The first goes on without an edit.
EDITS = " DIKR"
PASS, DELETE, INSERT, KEEP, REROLE = range(5)
NEVER = 1 << 40
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after an inserted or re-roled turn, by state; and after a kept one, by state and role.
NEXT = np.array([USER, USER, ASSISTANT, USER])
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
        (ASSISTANT, "u"): USER}
#: Cost of ending in each state, where inserts are left to the last turn's end.
AT_END = (0, NEVER, NEVER, 0)

PARTS = ("conv_id long, block long, codes binary, blank long, duplicate long, truncated long, illegal long, "
         "first string, last string, costs array<long>")
WAYS = "conv_id long, block long, ways array<struct<exit: int, cost: long, audit: string, repaired: string>>"


def _edits(codes: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cost and next state of each edit, by block, place, state and edit.

    A code is 4 * place of the role in "sua" + fault; it is -1 beyond a block's end, which each row
    has.  Turns can be inserted before each turn, and at the end of a ``last`` block.
    """
    turn, role, fault = codes >= 0, codes >> 2, codes & 3
    whole = turn & ((fault == 0) | (fault == 3))
    extra = np.where(fault == 3, 3, 0)
    open_ = turn.copy()
    open_[np.arange(len(codes)), turn.sum(axis=1)] = last
    cost = np.full((*codes.shape, 4, 5), NEVER)
    to = np.broadcast_to(np.arange(4)[:, None], cost.shape).copy()
    to[..., INSERT] = to[..., REROLE] = NEXT
    cost[..., PASS] = np.where(turn, NEVER, 0)[..., None]
    cost[..., DELETE] = np.where(turn, 4, NEVER)[..., None]
    cost[..., INSERT] = np.where(open_, 3, NEVER)[..., None]
    cost[..., REROLE] = np.where(whole, 3 + extra, NEVER)[..., None]
    for (state, initial), after in KEPT.items():
        fits = whole & (role == "sua".index(initial))
        cost[..., state, KEEP] = np.where(fits, extra, cost[..., state, KEEP])
        to[..., state, KEEP] = np.where(fits, after, to[..., state, KEEP])
    return cost, to


def _least_costs(cost: np.ndarray, to: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least cost to the end from each place and state, given the costs from the end on."""
    blocks, width = cost.shape[:2]
    found = np.empty((blocks, width + 1, 4), np.int64)
    found[:, width] = ends
    rows = np.arange(blocks)[:, None]
    for i in range(width - 1, -1, -1):
        here = np.full((blocks, 4), NEVER)
        for edit in (PASS, DELETE, KEEP, REROLE):
            here = np.minimum(here, cost[:, i, :, edit] + found[:, i + 1][rows, to[:, i, :, edit]])
        for _ in range(2):
            here = np.minimum(here, cost[:, i, :, INSERT] + here[:, NEXT])
        found[:, i] = here
    return found


def block_costs(codes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Least cost over each block from every state to every state."""
    cost, to = _edits(codes, last)
    return np.stack([_least_costs(cost, to, np.where(np.arange(4) == s, 0, NEVER) + np.zeros((len(codes), 1), int))
                     [:, 0] for s in range(4)], axis=2)


def least_audits(codes: np.ndarray, last: np.ndarray, ends: np.ndarray,
                 starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least of each block's cheapest audits from its state in ``starts``.

    Returns the edits, and the place and state before each.  The last state is the block's exit.
    """
    cost, to = _edits(codes, last)
    value = _least_costs(cost, to, ends)
    blocks, places, _ = value.shape
    node = np.arange(value.size).reshape(value.shape)
    b, i = (x[..., None, None] for x in np.ogrid[:blocks, :places - 1])
    i = i + (np.arange(5) != INSERT)
    best = (cost < NEVER) & (value[:, :-1, :, None] < NEVER) & (cost + value[b, i, to] == value[:, :-1, :, None])
    target = np.repeat(node[..., None], 5, axis=3)
    target[:, :-1] = node[b, i, to]
    rank = np.full((*value.shape, 5), 5)
    rank[:, :-1] = np.where(best, np.arange(5), 5)
    rank[:, -1, :, PASS] = PASS

    least = rank.reshape(-1, 5).argmin(axis=1)
    jumps = [(5 * target + least[target]).ravel()]
    rank = rank.ravel()
    while 1 << len(jumps) < 2 * places + 2:
        rank = np.unique(rank * (rank.max() + 1) + rank[jumps[-1]], return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    start = node[np.arange(blocks), 0, starts]
    path = (5 * start + rank.reshape(-1, 5)[start].argmin(axis=1))[:, None]
    for jump in reversed(jumps):
        path = np.stack([path, jump[path]], axis=2).reshape(blocks, -1)
    return path % 5, path // 20 % places, path // 5 % 4


def turn_codes(turns: list[dict]) -> tuple[np.ndarray, list[int]]:
    """Code of each turn of a block, and how many are blank, duplicate and truncated."""
    seen, codes, faults = set(), [], [0, 0, 0, 0]
    for t in turns:
        said = t["role"], t["text"]
        words = t["text"].strip(BLANKS)
        fault = 1 if not words else 2 if t["seen"] or said in seen else 3 if words[-1] not in ".!?" else 0
        seen.add(said)
        faults[fault] += 1
        codes.append(4 * ("sua".find(t["role"][:1]) if t["role"] else -1) + fault & 15)
    return np.array(codes, np.int8), faults[1:]


def _stacked(codes: list[np.ndarray]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Blocks of like length together: their numbers, and their codes with -1 behind each."""
    order = sorted(range(len(codes)), key=lambda k: len(codes[k]))
    while order:
        width = len(codes[order[-1]]) + 1
        taken = [order.pop()]
        while order and (len(taken) + 1) * width <= CELLS and 2 * len(codes[order[-1]]) + 8 >= width:
            taken.append(order.pop())
        table = np.full((len(taken), width), -1)
        for row, k in zip(table, taken):
            row[:len(codes[k])] = codes[k]
        yield taken, table


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, BATCH_BLOCKS):
            yield batch.slice(i, BATCH_BLOCKS)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        rows = []
        for conv, block, turns in zip(*(c.to_pylist() for c in batch.columns)):
            codes, faults = turn_codes(turns)
            initials = [t["role"][:1] for t in turns]
            illegal = sum(x + y not in LEGAL for x, y in zip(initials, initials[1:]))
            rows.append([conv, block, codes.tobytes(), *faults, illegal, initials[0], initials[-1]])
        costs = [None] * len(rows)
        for taken, table in _stacked([np.frombuffer(r[2], np.int8) for r in rows]):
            for k, cost in zip(taken, block_costs(table, np.zeros(len(taken), bool))):
                costs[k] = cost.ravel().tolist()
        yield pa.RecordBatch.from_pylist([dict(zip(MEASURED.names, [*r, c])) for r, c in zip(rows, costs)],
                                         schema=MEASURED)


MEASURED = pa.schema([
    ("conv_id", pa.int64()), ("block", pa.int64()), ("codes", pa.binary()), ("blank", pa.int64()),
    ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()), ("first", pa.string()),
    ("last", pa.string()), ("costs", pa.list_(pa.int64()))])
WAY = pa.struct([("exit", pa.int32()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired", pa.string())])


def _outlooks(blocks: DataFrame) -> DataFrame:
    """For each block, the least cost from its end to the conversation's, by state; null for the last.

    ``blocks`` has an array of block numbers and cost tables per conversation.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, parts in zip(*(c.to_pylist() for c in batch.columns)):
                ends = None
                for k, part in enumerate(reversed(parts), 1):
                    rows.append({"conv_id": conv, "block": part["block"], "ends": ends, "opens": k == len(parts)})
                    # Missing turns at the end are inserted there: one after a user, two after a system turn.
                    after = np.array(ends if ends else [0, 6, 3, 0])
                    ends = np.minimum(NEVER, (np.reshape(part["costs"], (4, 4)) + after).min(axis=1)).tolist()
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("conv_id", pa.int64()), ("block", pa.int64()), ("ends", pa.list_(pa.int64())), ("opens", pa.bool_())]))

    return blocks.mapInArrow(fold, "conv_id long, block long, ends array<long>, opens boolean")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's way from every state that it can be entered in: the first block only from the start."""
    for batch in _slices(batches):
        rows = batch.to_pylist()
        tasks = [(r, state) for r in rows for state in ((START,) if r["opens"] else range(4))]
        codes = [np.frombuffer(r["codes"], np.int8) for r, _ in tasks]
        found = [None] * len(tasks)
        for taken, table in _stacked(codes):
            last = np.array([tasks[k][0]["ends"] is None for k in taken])
            ends = np.array([tasks[k][0]["ends"] or AT_END for k in taken])
            starts = np.array([tasks[k][1] for k in taken])
            for k, edits, places, states in zip(taken, *least_audits(table, last, ends, starts)):
                used = edits > 0
                found[k] = _written(tasks[k][0]["turns"], codes[k], edits[used].tolist(), places[used].tolist(),
                                    states[used].tolist()) | {"exit": int(states[-1])}
        ways, at = [], 0
        for r in rows:
            n = 1 if r["opens"] else 4
            ways.append(found[at:at + n])
            at += n
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ways, pa.list_(WAY))],
                                         names=["conv_id", "block", "ways"])


def _written(turns: list[dict], codes: np.ndarray, edits: list[int], places: list[int], states: list[int]) -> dict:
    """Cost, audit and repaired turns of a way; each repaired turn is ``role:text`` and a line end."""
    lines, cost = [], 0
    for edit, place, state in zip(edits, places, states):
        role = "assistant" if state == USER else "user"
        cost += (0, 4, 3, 0, 3)[edit]
        if edit in (KEEP, REROLE):
            cost += 3 * (codes[place] & 3 == 3)
            turn = turns[place]
            lines.append(f"{turn['role'] if edit == KEEP else role}:{turn['text']}\n")
        elif edit == INSERT:
            lines.append(f"{role}:\n")
    return {"cost": int(cost), "audit": "".join(EDITS[e] for e in edits), "repaired": "".join(lines)}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired turns of each conversation of ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text counts as one
    space.  A conversation is read by ``turn``, nulls first, then by role and text.  A turn is blank,
    a duplicate of an earlier one, or truncated (no ``.!?`` at its end); the first that holds counts.

    Keeping a turn costs 0, giving it the role user or assistant 3, deleting it 4 and inserting an
    empty one 3; a truncated turn that stays costs 3 more, and blank and duplicate ones are deleted.
    ``audit`` has the letters K, R, D and I of the cheapest edits that leave nothing, or an optional
    system turn and then pairs of user and assistant turns; of equally cheap ones the least.
    ``repaired`` holds lines ``role:text``.  ``gaps`` counts the missing turn numbers, ``illegal`` the
    neighbours whose roles do not follow each other.

    Repeated rows are duplicates.  An empty table gives no rows; other columns are left out.  One
    row holds a conversation's whole repaired text, which therefore has to stay below 2 GB.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text")) \
        .withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62))).cast("long")) \
        .withColumn("said", F.xxhash64("role", "text"))
    again = rows.groupBy("conv_id", "said").agg(F.min("block").alias("since"), F.max("block").alias("until")) \
        .where("since < until").select(F.struct("conv_id", "said").alias("copy"), "since")
    rows = rows.join(again, F.struct("conv_id", "said").eqNullSafe(F.col("copy")), "left")
    turn = F.struct("turn", "role", "text", F.coalesce(F.col("since") < F.col("block"), F.lit(False)).alias("seen"))
    blocks = materialize(rows.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.min("turn").alias("least"), F.max("turn").alias("most"),
        F.size(F.collect_set("turn")).alias("distinct_turns")), "conversation-blocks")

    parts = materialize(blocks.select("conv_id", "block", "turns").mapInArrow(
        _measure, PARTS), "conversation-costs")
    outlooks = _outlooks(parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "costs")))))
    same = F.col("k").eqNullSafe(F.struct("conv_id", "block"))

    def keyed(table: DataFrame, *columns: str) -> DataFrame:
        return table.select(F.struct("conv_id", "block").alias("k"), *columns)

    ways = blocks.select("conv_id", "block", "turns").join(keyed(parts, "codes"), same).drop("k") \
        .join(keyed(outlooks, "ends", "opens"), same).drop("k").mapInArrow(_repair, WAYS)

    sums = blocks.drop("turns").join(keyed(parts, "blank", "duplicate", "truncated", "illegal", "first", "last"), same) \
        .groupBy("conv_id").agg(
            F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("distinct_turns"), F.lit(0)).alias("gaps"),
            *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
            F.sort_array(F.collect_list(F.struct("block", "first", "last"))).alias("ends"))
    seams = F.zip_with(F.slice("ends", 1, F.size("ends") - 1), F.slice("ends", 2, F.size("ends")),
                       lambda a, b: F.concat(a["last"], b["first"]).isin(*LEGAL))
    sums = sums.withColumn("illegal", F.col("illegal") + F.size(F.filter(seams, lambda ok: ~ok))).drop("ends")

    first = F.struct(F.lit(0).alias("exit"), F.lit(0).cast("long").alias("cost"),
                     F.array().cast("array<string>").alias("audit"), F.array().cast("array<string>").alias("repaired"))

    def follow(state, part):
        way = F.get(part["ways"], state["exit"])
        return F.struct(way["exit"].alias("exit"), (state["cost"] + way["cost"]).alias("cost"),
                        F.array_append(state["audit"], way["audit"]).alias("audit"),
                        F.array_append(state["repaired"], way["repaired"]).alias("repaired"))

    whole = ways.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "ways"))).alias("parts")) \
        .select(F.col("conv_id").alias("id"), F.aggregate("parts", first, follow).alias("way")) \
        .select("id", "way.cost", F.array_join("way.audit", "").alias("audit"),
                F.array_join("way.repaired", "").alias("repaired")) \
        .withColumn("repaired", F.left("repaired", F.length("repaired") - 1))
    return sums.join(whole, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
