"""Repair the structure of chat conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by user and assistant turns in alternation. Repairs
are deduced by Knuth's generalisation of Dijkstra's algorithm. An item says that the turns so far can be edited so that
a given role comes last. An item and an edit of the next turn yield another item, and its weight, a cost and the edits'
letters, is never less than theirs. So the agenda pops items in order of weight, and the first weight popped for an item
is final.

Long conversations are cut into pieces. Each piece is first deduced from every role that may come before it; the results
are then edits of a whole piece at once, from which the same agenda deduces the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tablekit.llm.texts import sql_type, stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn that breaks off costs unless it is deleted.
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: The role that comes last so far.
START, SYSTEM, USER, ASSISTANT, END = range(5)
#: What follows when a turn whose role starts with this letter is kept.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
WHITE = " \t\n\v\f\r"

#: Turns and characters in a piece of a conversation, so that no task holds a whole long one.
PIECE_TURNS, PIECE_CHARACTERS = 2048, 1 << 24

Weight = tuple[int, str]


def made(last: int) -> int:
    """The role that a new or renamed turn takes after the last one."""
    return ASSISTANT if last == USER else USER


@lru_cache(maxsize=10_000)
def turn_edits(initial: str, fault: str | None) -> dict[int, list[tuple[int, int, str]]]:
    """For each role that comes last before a turn: the role after it, cost and letter of each way to edit the turn."""
    edits = {last: [(last, COST[DELETE], DELETE)] for last in (START, SYSTEM, USER, ASSISTANT)}
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for last, ways in edits.items():
            ways.append((made(last), COST[REROLE] + extra, REROLE))
            if (last, initial) in KEPT:
                ways.append((KEPT[last, initial], COST[KEEP] + extra, KEEP))
    return edits


#: A conversation may end before its first turn or after an assistant's.
THE_END = {START: [(END, 0, "")], ASSISTANT: [(END, 0, "")]}


def lightest(items: dict[int, Weight], steps: list[dict], insert: bool = True) -> dict[int, tuple[int, str, int]]:
    """The least cost, its edits and the first item behind them, for each role that can come last after all steps.

    ``steps`` has for each turn (or piece) its edits from each role. New turns can be put in before any step if
    ``insert`` is set. Two derivations of an item that cost the same never have letters of which one starts with the
    other, since letters beyond the edited turns are insertions and cost more. So appending letters keeps their order.
    """
    agenda: list[tuple[int, str, int, int, int]] = []
    for last, (cost, letters) in items.items():
        heappush(agenda, (cost, letters, 0, last, last))
    final, found = set(), {}
    while agenda:
        cost, letters, at, last, first = heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        if at == len(steps):
            found[last] = (cost, letters, first)
            if last == END:
                break
            continue
        for after, more, letter in steps[at].get(last, ()):
            if (at + 1, after) not in final:
                heappush(agenda, (cost + more, letters + letter, at + 1, after, first))
        if insert and (at, made(last)) not in final:
            heappush(agenda, (cost + COST[INSERT], letters + INSERT, at, made(last), first))
    return found


def find_faults(roles: list[str], texts: list[str], repeated: set[int] = frozenset()) -> list[str | None]:
    """Each turn's first fault. ``repeated`` holds the places of turns that an earlier piece has too."""
    seen, faults = set(), []
    for at, turn in enumerate(zip(roles, texts, strict=True)):
        visible = turn[1].rstrip(WHITE)
        if not visible:
            faults.append(BLANK)
        elif turn in seen or at in repeated:
            faults.append(DUPLICATE)
        else:
            faults.append(None if visible[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return faults


def apply_edits(roles: list[str], texts: list[str], letters: str, last: int) -> list[dict[str, str]]:
    """The turns after the edits; ``last`` is the role that comes last before them."""
    turns, rows = [], zip(roles, texts, strict=True)
    for letter in letters:
        role, text = ("", "") if letter == INSERT else next(rows)
        if letter == DELETE:
            continue
        last = KEPT[last, role[:1]] if letter == KEEP else made(last)
        turns.append({"role": role if letter == KEEP else ROLES[last], "text": text})
    return turns


def illegal_pairs(initials: list[str]) -> int:
    return sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:], strict=False))


def cut_into_pieces(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Conversations as lists of turns in order: one row each, or several ``piece`` rows where one is long.

    A range-partitioned sort splits even a conversation that holds much of the table. ``whole`` tells which rows are known
    to hold all of their conversation: those that neither begin nor end a partition.
    """
    kind = sql_type(turns, conv_col)
    rows = turns.select(
        turns[conv_col].alias("conv_id"), turns[turn_col].cast("long").alias("turn"),
        F.coalesce(turns[role_col], F.lit(" ")).alias("role"), F.coalesce(turns[text_col], F.lit(" ")).alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        schema = pa.schema([("conv_id", conv_type), ("piece", pa.int64()), ("whole", pa.bool_()), ("turns", pa.list_(pa.int64())), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])

        def pieces():
            nonlocal number
            rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
            for place, (conv, own) in enumerate(groupby(rows, key=lambda row: row[0])):
                lists, size, cut = ([], [], []), 0, False
                for _, *row in own:
                    if len(lists[0]) == PIECE_TURNS or size > PIECE_CHARACTERS:
                        yield place, (conv, number, False, *lists)
                        lists, size, cut, number = ([], [], []), 0, True, number + 1
                    for values, value in zip(lists, row, strict=True):
                        values.append(value)
                    size += len(row[2])
                yield place, (conv, number, not cut and place > 0, *lists)
                number += 1

        held, size, before = [], 0, None
        for _, piece in pieces():
            if before is not None:
                held.append(before)
                size += sum(map(len, before[5]))
                if len(held) == 1000 or size > PIECE_CHARACTERS:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in held], schema)
                    held, size = [], 0
            before = piece
        if before is not None:
            held.append((*before[:2], False, *before[3:]))  # the next partition may go on with it
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in held], schema)

    conv_type = to_arrow_type(rows.schema["conv_id"].dataType)
    columns = f"conv_id {kind}, piece long, whole boolean, turns array<long>, roles array<string>, texts array<string>"
    return rows.orderBy("conv_id", "turn", "role", "text").mapInArrow(run, columns)


def repeats_of_earlier_pieces(pieces: DataFrame) -> DataFrame:
    """``piece`` and the places ``repeated`` of its turns that an earlier piece of the conversation has too."""
    turn = F.posexplode(F.arrays_zip("roles", "texts")).alias("at", "turn")
    turns = stored(pieces.select("conv_id", "piece", turn).select("piece", "at", F.sha2(F.to_json(F.struct("conv_id", "turn")), 256).alias("key")))
    first = turns.groupBy("key").agg(F.min("piece").alias("first"), F.max("piece").alias("last")).where("first < last")
    return turns.join(first, "key").where("piece > first").groupBy("piece").agg(F.collect_list("at").alias("repeated"))


def plan_pieces(pieces: DataFrame) -> DataFrame:
    """The edits of each piece of conversations that may have several, with the role that comes last before it."""
    def deduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, piece, roles, texts, repeated in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                steps = [turn_edits(role[:1], fault) for role, fault in zip(roles, find_faults(roles, texts, set(repeated or ())), strict=True)]
                for first in (START, SYSTEM, USER, ASSISTANT):
                    for last, (cost, letters, _) in lightest({first: (0, "")}, steps).items():
                        rows.append({"conv_id": conv, "piece": piece, "first": first, "last": last, "cost": cost, "letters": letters, "final_role": roles[-1][:1]})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, deduced)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for _, own in groupby(rows, key=lambda row: row[0]):
            items, path, before = {START: (0, "")}, [], None
            for piece, ways in groupby(own, key=lambda row: row[1]):
                edits: dict[int, list] = {}
                for _, _, first, last, cost, letters, final_role in ways:
                    edits.setdefault(first, []).append((last, cost, letters))
                found = lightest(items, [edits], insert=False)
                path.append((piece, before, {last: (first, len(letters)) for last, (_, letters, first) in found.items()}))
                items, before = {last: (cost, letters) for last, (cost, letters, _) in found.items()}, final_role
            _, letters, last = lightest(items, [THE_END])[END]
            end, planned = len(letters), []
            for at in range(len(path) - 1, -1, -1):
                piece, before, ways = path[at]
                first = ways[last][0]
                start = path[at - 1][2][first][1] if at else 0
                planned.append({"piece": piece, "first": first, "edits": letters[start:end], "before": before})
                last, end = first, start
            for at in range(0, len(planned), 1000):
                yield pa.RecordBatch.from_pylist(planned[at : at + 1000], chosen)

    conv = to_arrow_type(pieces.schema["conv_id"].dataType)
    deduced = pa.schema([("conv_id", conv), ("piece", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("letters", pa.string()), ("final_role", pa.string())])
    chosen = pa.schema([("piece", pa.int64()), ("first", pa.int32()), ("edits", pa.string()), ("before", pa.string())])
    ways = pieces.select("conv_id", "piece", "roles", "texts", "repeated").mapInArrow(deduce, f"conv_id {sql_type(pieces, 'conv_id')}, piece long, first int, last int, cost long, letters string, final_role string")
    return ways.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(choose, "piece long, first int, edits string, before string")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every conversation with its faults and its cheapest repair, one row for each ``piece`` of up to 2,048 turns.

    ``turns`` are the repaired turns, ``edits`` the letters of what was done: turns kept, given a new role, deleted or
    inserted. Of the cheapest repairs, the one whose letters sort first is taken. ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, and ``illegal`` counts neighbours whose roles can't follow each other.

    Turns are taken in order of turn number, nulls first, then of role and text. A null role or text counts as a space.
    Rows with a null conversation form one conversation. Repeated rows are duplicates. Other columns are left out.
    """
    pieces = stored(cut_into_pieces(turns, conv_col, turn_col, role_col, text_col))
    cut = pieces.where("NOT whole")
    cut = stored(cut.join(repeats_of_earlier_pieces(cut), "piece", "left"))
    planned = cut.join(stored(plan_pieces(cut)), "piece")
    columns = ["conv_id", "piece", "whole", "turns", "roles", "texts", "first", "edits", "before", "repeated"]
    whole = pieces.where("whole").selectExpr(*columns[:6], "int(null) first", "string(null) edits", "string(null) before", "cast(null AS array<int>) repeated")
    counts = [BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, piece, is_whole, numbers, roles, texts, first, edits, before, repeated in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                faults = find_faults(roles, texts, set(repeated or ()))
                initials = [role[:1] for role in roles]
                if is_whole:
                    steps = [*map(turn_edits, initials, faults), THE_END]
                    first, (_, edits, _) = START, lightest({START: (0, "")}, steps)[END]
                undeleted = zip((letter for letter in edits if letter != INSERT), faults, strict=True)
                cost = sum(map(COST.__getitem__, edits)) + TRUNCATED_COST * sum(letter != DELETE and fault == TRUNCATED for letter, fault in undeleted)
                found = [*map(faults.count, counts[:3]), illegal_pairs(initials if before is None else [before, *initials]), cost]
                rows.append({"conv_id": conv, "piece": piece, "whole": is_whole, "turn_numbers": numbers, "edits": edits, "turns": apply_edits(roles, texts, edits, first)} | dict(zip(counts, found, strict=True)))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    schema = pa.schema([("conv_id", to_arrow_type(pieces.schema["conv_id"].dataType)), ("piece", pa.int64()), ("whole", pa.bool_()), ("turn_numbers", pa.list_(pa.int64())), ("edits", pa.string()), ("turns", turn), *((name, pa.int64()) for name in counts)])
    made_columns = f"conv_id {sql_type(pieces, 'conv_id')}, piece long, whole boolean, turn_numbers array<long>, edits string, turns array<struct<role string, text string>>, " + ", ".join(f"{name} long" for name in counts)
    return whole.union(planned.select(*columns)).mapInArrow(run, made_columns)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the digest of the repaired ``role:text`` lines of each conversation.

    A digest can only be computed in order. So one task reads a long conversation, as a stream of its pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for conv, own in groupby(rows, key=lambda row: row[0]):
            digest, between = hashlib.sha256(), b""
            for _, _, lines in own:
                for line in lines:
                    digest.update(between + line.encode())
                    between = b"\n"
            yield pa.RecordBatch.from_arrays([pa.array([conv], conv_type), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    conv_type = to_arrow_type(repaired.schema["conv_id"].dataType)
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    whole = repaired.where("whole").select("conv_id", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
    cut = repaired.where("NOT whole").select("conv_id", "piece", lines.alias("lines")).repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return whole.union(cut.mapInArrow(run, f"conv_id {sql_type(repaired, 'conv_id')}, repaired_sha256 string"))


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, cost, all edits in order, and the repaired turns' digest."""
    rows = stored(repaired)
    numbers = rows.select("conv_id", F.explode_outer("turn_numbers").alias("turn")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    in_order = F.array_sort(F.collect_list(F.struct("piece", "edits")))
    sums = rows.groupBy("conv_id").agg(*(F.sum(name).alias(name) for name in (BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")), F.array_join(in_order["edits"], "").alias("audit"))
    found = numbers.withColumnRenamed("conv_id", "of_numbers")
    digests = conversation_digests(rows).withColumnRenamed("conv_id", "of_digest")
    joined = sums.join(found, F.col("conv_id").eqNullSafe(F.col("of_numbers"))).join(digests, F.col("conv_id").eqNullSafe(F.col("of_digest")))
    return joined.select("conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256")
