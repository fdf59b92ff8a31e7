"""Delete runs of lines, and long single lines, that already occur earlier in the corpus.

Short lines such as headings repeat in texts that have nothing else in common, so they count only in a run. A long line
is a passage of its own: it counts as a window by itself, whatever its neighbours.

Each window of consecutive lines selects its smallest line hash as a fingerprint. Equal runs select equal fingerprints,
so runs without a repeated fingerprint are new and need no more work. The other windows are grouped by the hash of all
their lines, and every window but the first of its group is deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.texts import map_texts, stored

SPACES = " \t\n\v\f\r"
#: Words of a line that counts by itself.
LONG = 8
#: Scripts without spaces between words: Thai to Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
#: A word has a letter or digit. Up to three characters of an unspaced script count as one.
WORD = re.compile(rf"[{UNSPACED}]{{1,3}}|[^\W_{UNSPACED}][^\s{UNSPACED}]*")


def is_long(line: str, words: int) -> bool:
    return next(islice(WORD.finditer(line), words - 1, None), None) is not None


def line_windows(text: str | None, run: int, words: int) -> tuple[list[str], list[int], list[dict]]:
    """The text's lines, the positions of those that aren't blank, and the windows: ``run`` such lines, or a long one.

    Lines count as equal if they differ only in white space at their ends. A window has its ``start`` among the worded
    lines, its ``size``, its ``hash``, and the ``fingerprint`` that it selects with that line's ``place``; of equal
    minima, the last.
    """
    lines = (text or "").split("\n")
    stripped = [line.strip(SPACES) for line in lines]
    worded = [i for i, line in enumerate(stripped) if line]
    hashes = [xxhash.xxh3_64_intdigest(stripped[i].encode("utf-8", "surrogatepass")) - (1 << 63) for i in worded]
    windows = []
    spans = [(start, run) for start in range(len(hashes) - run + 1)]
    if run > 1:
        spans += [(start, 1) for start, i in enumerate(worded) if is_long(stripped[i], words)]
    for start, size in spans:
        some = hashes[start : start + size]
        place = max(range(size), key=lambda i: (-some[i], i))
        whole = xxhash.xxh3_64_intdigest(b"".join(value.to_bytes(8, "big", signed=True) for value in some)) - (1 << 63)
        windows.append({"start": start, "size": size, "hash": whole, "fingerprint": some[place], "place": start + place})
    return lines, worded, windows


def repeated_windows(docs: DataFrame, run: int, words: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and the ``windows`` (start and hash) that occur earlier: in a smaller id, or above in the same text."""
    def make():
        return lambda text: (line_windows(text, run, words)[2],)

    found = map_texts(docs, id_col, text_col, make, "windows array<struct<start: int, hash: bigint, fingerprint: bigint, place: int>>")
    windows = stored(found.select("doc_id", F.inline("windows")))
    place, start = F.struct("doc_id", "place"), F.struct("doc_id", "start")
    shared = stored(windows.groupBy("fingerprint").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low < high").select("fingerprint"))
    candidates = windows.join(shared, "fingerprint", "left_semi")
    first = stored(candidates.groupBy("hash").agg(F.min(start).alias("first"), F.max(start).alias("last")).where("first < last").select("hash", "first"))
    later = candidates.join(first, "hash").where(start > F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_set(F.struct("start", "hash")).alias("windows"))


def without_windows(text: str | None, repeated: list[dict], run: int, words: int) -> tuple[str | None, int]:
    """The text without the repeated windows that it has, and how many worded lines that takes."""
    if not repeated:
        return text, 0
    lines, worded, windows = line_windows(text, run, words)
    found, gone, count = {(w["start"], w["hash"]) for w in repeated}, set(), set()
    for window in windows:
        if (start := window["start"], window["hash"]) in found:
            end = start + window["size"]
            gone.update(range(worded[start], worded[end - 1] + 1))
            count.update(range(start, end))
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(count)


def drop_repeated_lines(
    docs: DataFrame, run: int = 2, id_col: str = "doc_id", text_col: str = "text", removed_col: str | None = None, words: int = LONG
) -> DataFrame:
    """All rows of ``docs`` without the lines that lie in a run of ``run`` or more lines which occurs earlier.

    A line of ``words`` or more words also goes if it occurs earlier by itself, between whatever lines.
    The first occurrence stays, by id and then position. Lines without a word don't count, and go only between deleted
    ones. Null, empty and shorter texts stay as they are. Rows with the same id count as one place, so copies of a row
    keep their lines; a null id is the smallest. ``removed_col`` adds the number of worded lines deleted.
    """
    text_at, schema = docs.columns.index(text_col), docs.schema
    if removed_col:
        schema = docs.limit(0).withColumn(removed_col, F.lit(0).cast("long")).schema
    repeated = stored(repeated_windows(docs, run, words, id_col, text_col))
    joined = docs.join(repeated, docs[id_col].eqNullSafe(repeated["doc_id"]), "left").toDF(*map(str, range(len(docs.columns) + 2)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = [without_windows(text.as_py(), windows.as_py(), run, words) for text, windows in zip(batch.column(text_at), batch.columns[-1], strict=True)]
            columns = batch.columns[:-2]
            columns[text_at] = pa.array([text for text, _ in cuts], columns[text_at].type)
            if removed_col:
                columns.append(pa.array([count for _, count in cuts], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return joined.mapInArrow(cut, schema)
