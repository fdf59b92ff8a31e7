"""Delete passages that also stand in an earlier document, to the byte, by merging sorted suffixes.

Every string of ``LENGTH`` bytes has an anchor: the smallest of its hashed grams. Equal strings have equal anchors, so only
suffixes that start at anchors need comparing, one in about fourteen. Of these, only anchors whose gram occurs in several
documents go on. Tasks sort those suffixes and exchange them as front-coded runs. The runs are merged with a loser tree
that keeps, for each suffix, how long a prefix it shares with the last one out, and never compares that prefix again.
Suffixes with a common gram come out side by side; their surroundings then show which whole strings are equal.

Tasks send one suffix for each distinct surrounding, the one of the smallest document. The others are known to be
repeated. So a passage in a large part of all documents reaches the merge once for each run, not once for each document.
Where it stands between different neighbours, its surroundings are many, and Spark compares their strings in a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.texts import sql_type, stored

LENGTH, GRAM = 50, 24
#: Grams in a string, and so the farthest that an anchor can be from its start.
GRAMS = LENGTH - GRAM + 1
#: Bytes around an anchor that lie in strings with it: after the anchor first, then those before it.
AFTER, BEFORE = LENGTH, LENGTH - GRAM
#: Text that is searched at once, in bytes. Longer texts are searched by themselves.
SLICE = 1 << 22
#: Grams are told apart by 40 bits within a part; mistaken ones only cost a comparison.
GRAM_BITS = 40
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
NO_ID = -(1 << 63)
#: Suffixes with a common gram whose strings one task compares in memory. Spark compares those of larger groups.
GROUP = 10_000


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The minimum or maximum of each window, by doubling."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[: len(values) - width + size], values[width - size :]) if size < width else values


def find_anchors(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and gram hashes of all anchors in joined texts that end at ``ends``; strings don't cross texts."""
    count = len(data) - GRAM + 1
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = words[:count] * FACTORS[0] + words[8 : count + 8] * FACTORS[1] + words[16 : count + 16] * FACTORS[2]
    hashes ^= hashes >> np.uint64(32)
    hashes *= FACTORS[3]
    hashes = hashes ^ hashes >> np.uint64(29) | np.uint64(1)
    least = sliding(hashes, GRAMS, np.minimum)
    for start, end in pairwise([0, *ends.tolist()]):
        least[max(start, end - LENGTH + 1) : end] = 0
    edge = np.zeros(GRAMS - 1, np.uint64)
    found = np.flatnonzero(hashes == sliding(np.concatenate([edge, least, edge]), GRAMS, np.maximum))
    return found, hashes[found]


def slices(batch: pa.RecordBatch, text_at: int) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray]]:
    """Rows with their joined texts and where each ends."""
    first, parts, size = 0, [], 0
    for row, text in enumerate(batch.column(text_at), 1):
        parts.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
        size += len(parts[-1])
        if size >= SLICE or row == len(batch):
            yield batch.slice(first, row - first), b"".join(parts), np.cumsum([len(part) for part in parts])
            first, parts, size = row, [], 0


def id_numbers(ids: pa.Array) -> np.ndarray:
    return ids.cast(pa.int64()).fill_null(NO_ID).to_numpy()


def planes(numbers: np.ndarray, width: int = 8) -> bytes:
    """The numbers' bytes by significance, so that compression drops the leading zeros."""
    return np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def from_planes(data: bytes, width: int = 8) -> np.ndarray:
    found = np.zeros((len(data) // width, 8), np.uint8)
    found[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return found.view("<i8").ravel()


def parts_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes >> np.uint64(GRAM_BITS)).astype(np.int64) % parts


def shared_grams(docs: DataFrame, parts: int) -> DataFrame:
    """``doc_id`` (as a number) and ``gram`` for the anchors whose gram occurs in several documents."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in slices(batch, 1):
                at, hashes = find_anchors(data, ends)
                ids = id_numbers(rows.column(0))[np.searchsorted(ends, at, "right")]
                order = np.lexsort((ids, hashes))
                hashes, ids = hashes[order], ids[order]
                new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
                fresh = new | np.append(True, ids[1:] != ids[:-1])[: len(hashes)]
                hashes, ids, new = hashes[fresh], ids[fresh], new[fresh]
                several = ~new | np.append(~new[1:], False)[: len(new)]
                part, gram = parts_of(hashes, parts), (hashes & np.uint64((1 << GRAM_BITS) - 1)).astype(np.int64)
                for known, chosen in ((False, np.flatnonzero(new)), (True, np.flatnonzero(several))):
                    chosen = chosen[np.argsort(part[chosen], kind="stable")]
                    cuts = np.flatnonzero(np.diff(part[chosen], prepend=-1, append=parts))
                    for a, b in pairwise(cuts.tolist()):
                        some = chosen[a:b]
                        yield pa.RecordBatch.from_pydict({"part": [int(part[some[0]])], "known": [known], "grams": [planes(gram[some], 5)], "ids": [planes(ids[some])]}, sent)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for part, known, grams, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                pair = from_planes(ids), from_planes(grams, 5)
                if known:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in pair], ["doc_id", "gram"])
                else:
                    waiting.setdefault(part, []).append(pair)
        for part in list(waiting):
            ids, grams = map(np.concatenate, zip(*waiting.pop(part), strict=True))
            order = np.argsort(grams, kind="stable")
            ids, grams = ids[order], grams[order]
            same = np.append(grams[1:] == grams[:-1], False)
            same[1:] |= same[:-1].copy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[same]), pa.array(grams[same])], ["doc_id", "gram"])

    sent = pa.schema([("part", pa.int32()), ("known", pa.bool_()), ("grams", pa.binary()), ("ids", pa.binary())])
    runs = docs.mapInArrow(send, "part int, known boolean, grams binary, ids binary")
    return runs.repartition("part").mapInArrow(match, "doc_id long, gram long")


#: A suffix's key: the bytes after the anchor, those before it, and how many of either lie in the text.
KEY = AFTER + BEFORE + 2


def anchor_keys(data: bytes, at: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One key in each row; bytes outside of the text are zero."""
    around = np.frombuffer(b"\0" * BEFORE + data + b"\0" * AFTER, np.uint8)
    some = np.lib.stride_tricks.sliding_window_view(around, BEFORE + AFTER)[at]
    before, after = np.minimum(at - starts, BEFORE), np.minimum(ends - at, AFTER)
    keys = np.empty((len(at), KEY), np.uint8)
    keys[:, :AFTER] = some[:, BEFORE:] * (np.arange(AFTER) < after[:, None])
    keys[:, AFTER:-2] = some[:, :BEFORE] * (np.arange(BEFORE) >= BEFORE - before[:, None])
    keys[:, -2], keys[:, -1] = before, after
    return keys


def front_code(keys: np.ndarray) -> tuple[bytes, bytes]:
    """The length of the prefix that each sorted key shares with the one before, and the rest of each."""
    different = keys[1:] != keys[:-1]
    shared = np.append(0, np.where(different.any(1), different.argmax(1), KEY)).astype(np.uint8)[: len(keys)]
    return shared.tobytes(), keys[np.arange(KEY) >= shared[:, None]].tobytes()


def front_decode(shared: bytes, rest: bytes) -> Iterator[tuple[int, bytes]]:
    key, at = b"", 0
    for length in shared:
        key = key[:length] + rest[at : at + KEY - length]
        at += KEY - length
        yield length, key


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs: the prefix that each key shares with the one before, the key, and its run's number.

    Each place of the tree keeps the loser of a match and how much it shares with the winner. A run's next key knows how
    much it shares with the key just put out, as do the losers on its way up. The key that shares more is the smaller one;
    only on a draw are bytes compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    last = b"\xff" * (KEY + 1)
    heads = [next(run, (0, last)) for run in runs] + [(0, last)] * (size - len(runs))
    shares, keys = [0] * size, [key for _, key in heads]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then keeps what it shares with the winner."""
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        at, x, y = shares[a], keys[a], keys[b]
        end = min(len(x), len(y))
        while at < end and x[at] == y[at]:
            at += 1
        winner, loser = (a, b) if at == end or x[at] < y[at] else (b, a)
        shares[loser] = at
        return winner, loser

    tree = [0] * size

    def build(place: int) -> int:
        if place >= size:
            return place - size
        winner, tree[place] = play(build(2 * place), build(2 * place + 1))
        return winner

    winner = build(1)
    while keys[winner] is not last:
        yield shares[winner], keys[winner], winner
        shares[winner], keys[winner] = next(runs[winner], (0, last))
        place = (winner + size) // 2
        while place:
            winner, tree[place] = play(winner, tree[place])
            place //= 2


def equal_strings(group: list[tuple[bytes, list[tuple[int, int, int]]]]) -> Iterator[tuple[int, int]]:
    """Rows and spans of the strings around one gram that a smaller document also has.

    The group has distinct keys, each with the (document, row, position) of its anchors. A span is its start times 128
    plus its length.
    """
    first: dict[bytes, int] = {}
    windows = []
    for key, places in group:
        smallest = min(places)[0]
        if len(group) > 1:
            text, before, after = key[AFTER:-2] + key[:AFTER], key[-2], key[-1]
            own = [(start - BEFORE, text[start : start + LENGTH]) for start in range(BEFORE - before, after + BEFORE - LENGTH + 1) if start <= BEFORE]
            for _, string in own:
                if first.get(string, smallest) >= smallest:
                    first[string] = smallest
            windows.append(own)
        else:
            yield from ((row, (at - key[-2]) * 128 + key[-2] + key[-1]) for doc_id, row, at in places if doc_id > smallest)
    for own, (_, places) in zip(windows, group, strict=False):
        for doc_id, row, at in places:
            start = end = None
            for offset, string in own:
                if first[string] < doc_id:
                    if start is None:
                        start = offset
                    end = offset + LENGTH
                elif start is not None and offset >= end - LENGTH + 1:
                    yield row, (at + start) * 128 + end - start
                    start = None
            if start is not None:
                yield row, (at + start) * 128 + end - start


#: What the merge finds: spans of repeated strings, or the surroundings of anchors in large groups, in which strings start
#: from ``low`` to ``high``. ``span`` is then the anchor's position.
FOUND = pa.schema([("row", pa.int64()), ("span", pa.int64()), ("doc_id", pa.int64()), ("around", pa.binary()), ("low", pa.int32()), ("high", pa.int32())])


def found_spans(spans: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = [pa.array(column, pa.int64()) for column in zip(*spans, strict=True)]
    return pa.RecordBatch.from_arrays([*columns, *(pa.nulls(len(spans), kind) for kind in FOUND.types[2:])], schema=FOUND)


def surroundings(group: list[tuple[bytes, list[tuple[int, int, int]]]]) -> pa.RecordBatch:
    rows = []
    for key, places in group:
        strings = {"around": key[AFTER:-2] + key[:AFTER], "low": BEFORE - key[-2], "high": min(BEFORE, key[-1] + BEFORE - LENGTH)}
        rows += [{"row": row, "span": at, "doc_id": doc_id} | strings for doc_id, row, at in places]
    return pa.RecordBatch.from_pylist(rows, FOUND)


def compare_large_groups(around: DataFrame) -> DataFrame:
    """``row`` and ``span`` for the strings in these surroundings that a smaller document also has.

    The smallest document of each string combines before the shuffle, and it is written before the join back, so Spark can
    split the rows of a very common string.
    """
    starts = around.where("low <= high").select("*", F.explode(F.sequence("low", "high")).alias("start"))
    string = F.substring(F.col("around"), F.col("start") + 1, F.lit(LENGTH)).alias("string")
    strings = starts.select("row", "doc_id", ((F.col("span") + F.col("start") - BEFORE) * 128 + LENGTH).alias("span"), string)
    first = strings.groupBy("string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return strings.join(stored(first), "string").where("doc_id > first").select("row", "span")


def repeated_spans(suspects: DataFrame, parts: int) -> DataFrame:
    """``row`` and ``span`` for the strings that a smaller document also has, from texts with their shared ``grams``."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in slices(batch, 2):
                at, hashes = find_anchors(data, ends)
                starts, doc = np.append(0, ends[:-1]), np.searchsorted(ends, at, "right")
                gram, cuts = (hashes & np.uint64((1 << GRAM_BITS) - 1)).astype(np.int64), np.searchsorted(at, np.append(0, ends))
                keep = np.concatenate([np.isin(gram[a:b], shared.values.to_numpy()) for (a, b), shared in zip(pairwise(cuts.tolist()), rows.column(3), strict=True)])
                at, doc, part = at[keep], doc[keep], parts_of(hashes[keep], parts)
                keys = anchor_keys(data, at, starts[doc], ends[doc])
                ids, numbers = id_numbers(rows.column(1))[doc], rows.column(0).to_numpy()[doc]
                order = np.lexsort((ids, keys.view(f"S{KEY}").ravel(), part))
                keys, ids, numbers, at, part = keys[order], ids[order], numbers[order], (at - starts[doc])[order], part[order]
                new = np.append(True, (keys[1:] != keys[:-1]).any(1))[: len(keys)]
                smallest = ids == ids[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] if len(new) else new
                before, after = keys[:, -2].astype(np.int64), keys[:, -1].astype(np.int64)
                if not smallest.all():
                    known = ~smallest
                    spans = ((at - before) * 128 + before + after)[known]
                    yield pa.RecordBatch.from_pydict({"part": [int(numbers[known][0] % parts)], "shared": [None], "rest": [None], "ids": [None], "rows": [planes(numbers[known])], "places": [planes(spans)]}, sent)
                keys, ids, numbers, at, part = (x[smallest] for x in (keys, ids, numbers, at, part))
                for a, b in pairwise(np.flatnonzero(np.diff(part, prepend=-1, append=parts)).tolist()):
                    shared, rest = front_code(keys[a:b])
                    yield pa.RecordBatch.from_pydict({"part": [int(part[a])], "shared": [shared], "rest": [rest], "ids": [planes(ids[a:b])], "rows": [planes(numbers[a:b])], "places": [planes(at[a:b])]}, sent)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[dict]] = {}
        for batch in batches:
            for run in batch.to_pylist():
                if run["shared"] is None:
                    rows = pa.array(from_planes(run["rows"]))
                    yield pa.RecordBatch.from_arrays([rows, pa.array(from_planes(run["places"])), *(pa.nulls(len(rows), kind) for kind in FOUND.types[2:])], schema=FOUND)
                else:
                    waiting.setdefault(run["part"], []).append(run)
        found: list[tuple[int, int]] = []
        for part in list(waiting):
            runs = waiting.pop(part)
            places = [zip(*(from_planes(run[name]).tolist() for name in ("ids", "rows", "places")), strict=True) for run in runs]
            group: list = []
            held, large = 0, False
            for shared, key, run in merge_runs([front_decode(run["shared"], run["rest"]) for run in runs]):
                if shared < GRAM and group:
                    if large:
                        yield surroundings(group)
                    else:
                        found += equal_strings(group)
                    group, held = [], 0
                if shared < GRAM:
                    large = False
                if shared >= KEY and group:
                    group[-1][1].append(next(places[run]))
                else:
                    group.append((key, [next(places[run])]))
                held += 1
                if held > GROUP:
                    yield surroundings(group)
                    group, held, large = [], 0, True
                if len(found) > 100_000:
                    yield found_spans(found)
                    found = []
            if large:
                yield surroundings(group)
            else:
                found += equal_strings(group)
        if found:
            yield found_spans(found)

    sent = pa.schema([("part", pa.int32()), *((name, pa.binary()) for name in ("shared", "rest", "ids", "rows", "places"))])
    runs = suspects.select("row", "doc_id", "text", "grams").mapInArrow(send, "part int, shared binary, rest binary, ids binary, rows binary, places binary")
    merged = stored(runs.repartition("part").mapInArrow(match, "row long, span long, doc_id long, around binary, low int, high int"))
    return merged.where("around IS NULL").select("row", "span").union(compare_large_groups(merged.where("around IS NOT NULL")))


def cut_spans(data: bytes, spans: np.ndarray) -> tuple[bytes, int]:
    """What is left of the bytes without the spans, and how many separate runs were cut."""
    steps = np.zeros(len(data) + 1, np.int64)
    np.add.at(steps, spans >> 7, 1)
    np.add.at(steps, (spans >> 7) + (spans & 127), -1)
    gone = np.cumsum(steps)[:-1] > 0
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes of 50-byte strings that also start in a document with a smaller id.

    The result has doc_id, n_bytes, n_removed, n_spans (separate runs removed), kept_sha256 of what is left, and ``kept``:
    those bytes if any were removed, else null. Cuts may part a character, so ``kept`` is binary. Strings are judged on
    the whole input, and overlaps count. Null texts are empty. Ids are integers; null is smaller than all others, and rows
    that share an id don't repeat each other.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    chosen = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    grams = shared_grams(chosen, parts).groupBy(F.col("doc_id").alias("number")).agg(F.collect_set("gram").alias("grams"))
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID).cast("long"))
    text = F.coalesce("text", F.lit(""))
    judged = stored(chosen.join(grams, number == F.col("number"), "left").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.when(F.col("grams").isNotNull(), F.col("text")).alias("text"), "grams",
        F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text.cast("binary"), 256).alias("sha256"),
    ))
    suspects = judged.where("grams IS NOT NULL")
    spans = stored(repeated_spans(suspects, parts).groupBy("row").agg(F.collect_set("span").alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_py().encode("utf-8", "surrogatepass")
                kept, runs = cut_spans(data, spans.values.to_numpy())
                rows.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True))], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    schema = f"doc_id {sql_type(docs, id_col)}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    changed = suspects.select("row", "doc_id", "text").join(spans, "row").select("doc_id", "text", "spans").mapInArrow(cut, schema)
    zero = F.lit(0).cast("long")
    whole = judged.select("row", "doc_id", "n_bytes", "sha256").join(spans.select("row"), "row", "left_anti")
    return changed.union(whole.select("doc_id", "n_bytes", zero, zero, "sha256", F.lit(None).cast("binary")))
