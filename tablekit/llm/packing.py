"""Pack tokenized documents into fixed-size training sequences with the sum-of-squares rule.

A level array counts the open sequences at each fill. A piece goes where the sum of the squared counts grows least, so
no fill becomes common and fitting partners for later pieces stay at hand. Every task packs its own documents while it
tokenizes them. It holds at most one open sequence for each fill pattern in use, never the whole partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tablekit.llm.texts import sql_type
from tablekit.llm.tokens import piece_encoder

TOKEN_BYTES = 4
#: Sequence ids are the task's number times this, plus a count within the task.
SEQUENCES_PER_TASK = 1 << 33


class SquaresPacker:
    """Places pieces (document, start, token bytes) and hands out sequences as they fill up."""

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self.open: defaultdict[int, list[list]] = defaultdict(list)

    def level_for(self, length: int) -> int:
        """The fill of the open sequence that the piece joins; 0 starts a new one. Ties go to the fullest."""
        fills = np.append(0, np.flatnonzero(self.levels[: self.size - length + 1]))
        left = np.where(fills > 0, 1 - 2 * self.levels[fills], 0)
        reached = np.where(fills + length < self.size, 2 * self.levels[fills + length] + 1, 0)
        cost = left + reached
        return int(fills[len(fills) - 1 - np.argmin(cost[::-1])])

    def place(self, piece: tuple) -> list | None:
        """Place a piece; returns the pieces of the sequence that it completed, if any."""
        length = len(piece[2]) // TOKEN_BYTES
        level = self.level_for(length) if length < self.size else 0
        sequence = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        sequence.append(piece)
        if level + length == self.size:
            return sequence
        self.levels[level + length] += 1
        self.open[level + length].append(sequence)
        return None

    def rest(self) -> Iterator[list]:
        """What is still open at the end: cut anew into full sequences, then into ones whose length is a power of two."""
        pieces = [piece for level in sorted(self.open, reverse=True) for sequence in self.open[level] for piece in sequence]
        left = sum(len(piece[2]) for piece in pieces) // TOKEN_BYTES
        sequence, room = [], 0
        for document, start, ids in pieces:
            while ids:
                room = room or (self.size if left >= self.size else 1 << (left.bit_length() - 1))
                part, ids = ids[: room * TOKEN_BYTES], ids[room * TOKEN_BYTES :]
                count = len(part) // TOKEN_BYTES
                sequence.append((document, start, part))
                start, room, left = start + count, room - count, left - count
                if not room:
                    yield sequence
                    sequence = []


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per packed piece: doc_id, start, length, doc_tokens, sequence_id, offset and ``token_bytes``.

    ``token_bytes`` holds the ids as little-endian unsigned 32-bit integers. Each document ends with ``end_id``, so a
    null or empty text is that id alone. Documents longer than a sequence fill whole ones first, and only their rest
    is packed. Every sequence is full, but for a few at the end of each task whose lengths are powers of two, so that
    no padding is needed. Rows are packed one by one; repeated rows or ids are packed as often as they occur.
    ``tokenizer`` is the path of a tokenizers file, which every executor must be able to read.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, step = piece_encoder(tokenizer), SquaresPacker(size), size * TOKEN_BYTES
        number, rows, waiting = TaskContext.get().partitionId() * SEQUENCES_PER_TASK, [], 0

        def close(sequence: list) -> None:
            nonlocal number, waiting
            offset = 0
            for (doc_id, tokens), start, ids in sequence:
                rows.append((doc_id, start, len(ids) // TOKEN_BYTES, tokens, number, offset, ids))
                offset += len(ids) // TOKEN_BYTES
                waiting += len(ids)
            number += 1

        def flush() -> pa.RecordBatch:
            nonlocal waiting
            columns = list(zip(*rows, strict=True))
            rows.clear()
            waiting = 0
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [id_type, *[pa.int64()] * 5, pa.binary()], strict=True)], names)

        id_type = None
        for batch in batches:
            id_type = batch.schema.types[0]
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                document = (doc_id.as_py(), len(ids) // TOKEN_BYTES)
                for at in range(0, len(ids), step):
                    if sequence := packer.place((document, at // TOKEN_BYTES, ids[at : at + step])):
                        close(sequence)
                if waiting > 1 << 24:
                    yield flush()
        for sequence in packer.rest():
            close(sequence)
        if rows:
            yield flush()

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_bytes"]
    chosen = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return chosen.mapInArrow(run, f"doc_id {sql_type(docs, id_col)}, start long, length long, doc_tokens long, sequence_id long, offset long, token_bytes binary")
