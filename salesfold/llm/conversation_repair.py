"""Repair of conversations: the cheapest edits after which user and assistant take turns.

A repaired conversation is empty, or has an optional system turn and then pairs of a user and an assistant
turn. The costs from a turn to the end form a short vector, one number for each state that the turns before it
may leave. Such vectors, taken backwards, are kept only at checkpoints, about as many as the square root of the turns.
A forward walk rebuilds one block between two checkpoints at a time and picks the edits that meet the costs exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

SPACES = " \t\n\v\f\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
#: States: nothing yet, system turn, user turn, assistant turn. ``FOLLOWS[state][initial]`` is the state after a role.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The user or assistant turn that may come in each state.
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT = tuple(FOLLOWS[state][role[0]] for state, role in enumerate(NEXT_ROLE))
#: What ending in each state costs: a lone system turn lacks a pair, a user turn its answer.
ENDINGS = (0, 2 * INSERT_COST, INSERT_COST, 0)
ROWS_OUT = 4096

Costs = tuple[int, ...]


def _costs_before(fault: str | None, initial: str, after: Costs) -> Costs:
    """The cheapest costs from just before a turn, given those from just after it."""
    own = TRUNCATED_COST if fault == "truncated" else 0
    best = []
    for state, follows in enumerate(FOLLOWS):
        cost = DELETE_COST + after[state]
        if fault not in ("blank", "duplicate"):
            cost = min(cost, REROLE_COST + own + after[NEXT[state]])
            if initial in follows:
                cost = min(cost, own + after[follows[initial]])
        best.append(cost)
    for _ in range(2):  # an insertion may follow another
        best = [min(cost, INSERT_COST + best[NEXT[state]]) for state, cost in enumerate(best)]
    return tuple(best)


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key`` and the costs after each block of a conversation, last block first; turns come in reverse order."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    keys, kept = [], []
    for key, turns in groupby(rows, lambda row: row[0]):
        costs, found, last = ENDINGS, [], None
        for _, block, initial, fault, *_ in turns:
            if block != last:
                found.append(costs)
                last = block
            costs = _costs_before(fault, initial, costs)
        keys.append(key)
        kept.append(found)
        if len(keys) == ROWS_OUT:
            yield pa.record_batch([pa.array(keys), pa.array(kept, pa.list_(pa.list_(pa.int64())))], ["key", "costs"])
            keys, kept = [], []
    yield pa.record_batch([pa.array(keys, pa.string()), pa.array(kept, pa.list_(pa.list_(pa.int64())))], ["key", "costs"])


def _edits(turns: Iterator[tuple], totals: dict) -> Iterator[tuple]:
    """``edit, role, text`` in order for one conversation, inserted turns included; ``totals`` receives its counts."""
    totals.update(blank=0, duplicate=0, truncated=0, illegal=0, gaps=0, cost=0)
    state = distinct = 0
    before = first = last = None

    def inserted() -> tuple:
        nonlocal state
        role, state = NEXT_ROLE[state], NEXT[state]
        totals["cost"] += INSERT_COST
        return INSERT, role, ""

    for _, block in groupby(turns, lambda row: row["block"]):
        block = list(block)
        costs = [tuple(block[0]["costs"])]
        for row in reversed(block):
            costs.append(_costs_before(row["fault"], row["role"][:1], costs[-1]))
        for row, after, here in zip(block, reversed(costs[:-1]), reversed(costs)):
            role, fault, turn = row["role"], row["fault"], row["turn"]
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            if fault:
                totals[fault] += 1
            if before is not None and before + role[:1] not in ("su", "ua", "au"):
                totals["illegal"] += 1
            before = role[:1]
            own = TRUNCATED_COST if fault == "truncated" else 0
            while DELETE_COST + after[state] != here[state] and INSERT_COST + here[NEXT[state]] == here[state]:
                yield inserted()
            if DELETE_COST + after[state] == here[state]:
                totals["cost"] += DELETE_COST
                yield DELETE, role, row["text"]
            elif (kept := FOLLOWS[state].get(role[:1])) is not None and own + after[kept] == here[state]:
                totals["cost"] += own
                state = kept
                yield KEEP, role, row["text"]
            else:
                totals["cost"] += REROLE_COST + own
                role, state = NEXT_ROLE[state], NEXT[state]
                yield REROLE, role, row["text"]
    while ENDINGS[state]:
        yield inserted()
    if distinct:
        totals["gaps"] = last - first + 1 - distinct


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple], dict]]:
    rows = (row for batch in batches for at in range(0, batch.num_rows, 64) for row in batch.slice(at, 64).to_pylist())
    for _, turns in groupby(rows, lambda row: row["key"]):
        head = next(turns)
        totals = {}
        yield head["conv_id"], _edits(chain([head], turns), totals), totals


def _checked_turns(turns: DataFrame) -> DataFrame:
    """Every turn in the order of its conversation, with its first fault and the costs after its block.

    All steps share one exchange by conversation. Sorting and numbering spill to disk, and nothing holds a whole
    conversation.
    """
    text = F.coalesce("text", F.lit(" "))
    shown = F.rtrim(text, F.lit(SPACES))
    rows = turns.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("key"),
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        F.when(shown == "", "blank").when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"),
    ).repartition("key")
    again = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    whole = Window.partitionBy("key")
    order = whole.orderBy(F.asc_nulls_first("turn"), "role", "text")
    block = F.ceil(F.sqrt(F.count("*").over(whole)))
    placed = rows.withColumn("again", again).withColumn("place", F.row_number().over(order)).withColumn("length", block)
    placed = placed.select(
        "key", "conv_id", "turn", "role", "text", "place", F.floor((F.col("place") - 1) / F.col("length")).alias("block"),
        F.when((F.col("fault") == "blank") | ~F.col("again"), F.col("fault")).when(F.col("again"), "duplicate").alias("fault"),
    )
    # ``conv_id`` goes along unused, so that both readers of the exchange have the same columns and share it.
    backwards = placed.select("key", "block", F.substring("role", 1, 1).alias("initial"), "fault", "conv_id", "place").sortWithinPartitions("key", F.desc("place"))
    costs = backwards.mapInArrow(_checkpoints, "key string, costs array<array<long>>")
    own = F.element_at("costs", (-F.col("block") - 1).cast("int")).alias("costs")
    return placed.join(costs, "key").select(*placed.columns, own).sortWithinPartitions("key", "place")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (``conv_id, turn, role, text``), one row for each in order.

    Returns ``conv_id, place`` (from 1), ``edit`` (``D`` delete, ``I`` insert, ``K`` keep, ``R`` change the role), and the
    ``role`` and ``text`` after it. Rows other than ``D`` are the repaired conversation. For costs, faults and null
    values see ``repair_audits``.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edited = ((conv, place, *edit) for conv, edits, _ in _conversations(batches) for place, edit in enumerate(edits, 1))
        while rows := list(islice(edited, 64)):
            columns = list(zip(*rows))
            yield pa.record_batch([pa.array(columns[0], kind), *map(pa.array, columns[1:])], ["conv_id", "place", "edit", "role", "text"])

    checked = _checked_turns(turns)
    kind = to_arrow_type(turns.schema["conv_id"].dataType)
    return checked.mapInArrow(repair, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, edit string, role string, text string")


def repair_audits(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (``conv_id, turn, role, text``) and how it is repaired.

    One row per ``conv_id``: ``gaps`` (turn numbers missing between the first and the last), ``blank``, ``duplicate`` and
    ``truncated`` (turns by their first fault: no text, role and text of an earlier turn, no final ``.``, ``!`` or ``?``),
    ``illegal`` (neighbours whose roles can't follow each other), ``cost``, ``audit`` (the edits' letters in order) and
    ``repaired_sha256`` of the repaired ``role:text`` lines.

    Deleting a turn costs 2 and must be done to blank and duplicate ones; changing its role costs 1, inserting an
    empty one 5, leaving a truncated one 5. Of equally cheap repairs the one with the alphabetically least letters counts.
    Turns follow each other by number, nulls first, then by role and text, so repeated rows are neighbours. A null role
    or text counts as one space, null ids form one conversation, and other columns are ignored. Empty input gives no row.
    A conversation passes through one task, since its checksum needs its text in order, but it is never held there.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv, edits, totals in _conversations(batches):
            letters, digest, opened = bytearray(), hashlib.sha256(), False
            for edit, role, text in edits:
                letters += edit.encode()
                if edit != DELETE:
                    digest.update(f"{'\n' if opened else ''}{role}:{text}".encode())
                    opened = True
            found.append((conv, *(totals[name] for name in names), letters.decode(), digest.hexdigest()))
            if len(found) == ROWS_OUT:
                yield packed(found)
                found = []
        if found:
            yield packed(found)

    def packed(found: list[tuple]) -> pa.RecordBatch:
        conv, *rest = zip(*found)
        return pa.record_batch([pa.array(conv, kind), *map(pa.array, rest)], ["conv_id", *names, "audit", "repaired_sha256"])

    kind = to_arrow_type(turns.schema["conv_id"].dataType)
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string"
    return _checked_turns(turns).mapInArrow(audit, schema)
