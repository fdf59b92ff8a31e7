"""Near-duplicate documents by SimHash fingerprints, joined by walking a binary trie against itself.

A fingerprint is a path of 64 bits. The join visits pairs of nodes of equal depth, adds up the bits in which their paths
differ, and leaves a pair once the sum exceeds the budget. Two fingerprints that differ in at most k bits agree on at
least one of k + 1 blocks of bits. So one trie is walked for each block, with that block's bits first and no budget
while they last; what remains below each value of the block is a task's independent share of the walk.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.llm.texts import map_texts, sql_type, stored

#: Shingles whose bits are counted at once, so that very long texts need no more memory.
COUNTED = 1 << 16
#: Node pairs that are expanded at once, and the pairs of fingerprints below which they are compared directly.
FRONTIER, DIRECT = 1 << 18, 32


def fingerprint(text: str | None, width: int = 3, seed: int = 42) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles.

    A-Z count as lower case, and words are separated by ASCII white space. A text with fewer words than a shingle is one
    shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False)) if len(words) >= width else iter([b" ".join(words)])
    total = max(1, len(words) - width + 1)
    hashes, ones = map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.zeros(64, np.int64)
    for at in range(0, total, COUNTED):
        some = np.fromiter(hashes, ">u8", min(COUNTED, total - at))
        ones += np.unpackbits(some.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint``, as a signed long, of every document."""
    def make():
        return lambda text: (((value := fingerprint(text, width, seed)) ^ 1 << 63) - (1 << 63),)

    return map_texts(docs, id_col, text_col, make, "fingerprint long")


def trie_pairs(values: np.ndarray, starts: np.ndarray, budget: int, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs of sorted, distinct values that differ in at most ``budget`` bits below ``depth``.

    ``starts`` bounds the subtrees to walk, whose values share the first ``depth`` bits. A node is a range of positions.
    """
    ones = lambda bit: np.append(0, np.cumsum(values >> np.uint64(63 - bit) & np.uint64(1)))
    counts: dict[int, np.ndarray] = {}
    own = np.stack([starts[:-1], starts[1:], starts[:-1], starts[1:], np.zeros(len(starts) - 1, np.int64)])
    stack = [(depth, own)]
    while stack:
        depth, nodes = stack.pop()
        a, a_end, b, b_end, spent = nodes
        sizes = (a_end - a) * (b_end - b)
        direct = (sizes <= DIRECT) | (depth == 64)
        if direct.any():
            some, n = nodes[:, direct], sizes[direct]
            at = np.repeat(np.arange(len(n)), n)
            i = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
            across = (some[3] - some[2])[at]
            left, right = some[0][at] + i // across, some[2][at] + i % across
            near = (left < right) & (np.bitwise_count(values[left] ^ values[right]) <= budget)
            yield left[near], right[near]
            nodes = nodes[:, ~direct]
        if not nodes.shape[1]:
            continue
        if nodes.shape[1] > FRONTIER:
            stack += [(depth, part) for part in np.array_split(nodes, 2, axis=1)]
            continue
        a, a_end, b, b_end, spent = nodes
        if depth not in counts:
            counts[depth] = ones(depth)
        zeros = lambda start, end: end - (counts[depth][end] - counts[depth][start]).astype(np.int64)  # where the children part
        a_mid, b_mid = zeros(a, a_end), zeros(b, b_end)
        same = (a == b) & (a_end == b_end)
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, spent]), np.stack([a_mid, a_end, b_mid, b_end, spent]),
            np.stack([a, a_mid, b_mid, b_end, spent + 1]), np.stack([a_mid, a_end, b, b_mid, spent + 1])[:, ~same],
        ], axis=1)
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget)
        stack.append((depth + 1, children[:, alive]))


def forest(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``count`` positions, the smallest position that the pairs link it to, over any number of steps."""
    root = np.arange(count)
    for left, right in pairs:
        while len(left):
            left, right = root[left], root[right]
            apart = left != right
            left, right = np.minimum(left, right)[apart], np.maximum(left, right)[apart]
            np.minimum.at(root, right, left)
            while (root[root] != root).any():
                root = root[root]
    return root


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits, over one or more steps.

    ``prints`` has distinct ``fingerprint`` values with a ``node`` each. Every task links the fingerprints of its subtrees
    with as few links as keep them connected, so large groups don't give all their pairs.
    """
    blocks = distance + 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]

    def turned(i: int):  # the fingerprint with block i in front
        if i == 0:
            return F.col("fingerprint")
        return F.shiftleft("fingerprint", cuts[i]).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - cuts[i]))

    copies = F.array(*(F.struct(F.lit(i).alias("block"), F.lit(cuts[i + 1] - cuts[i]).alias("width"), turned(i).alias("path"), F.shiftrightunsigned(turned(i), 64 - cuts[i + 1] + cuts[i]).alias("top")) for i in range(blocks)))
    paths = prints.select("node", F.explode(copies).alias("copy")).select("node", "copy.*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        block, width, path = (table.column(name).to_numpy() for name in ("block", "width", "path"))
        path = path.view(np.uint64)
        for i in np.unique(block):
            chosen = np.flatnonzero(block == i)
            chosen = chosen[np.argsort(path[chosen])]
            values, depth = path[chosen], int(width[chosen[0]])
            top = values >> np.uint64(64 - depth)
            starts = np.concatenate([[0], np.flatnonzero(top[1:] != top[:-1]) + 1, [len(top)]])
            root = forest(len(values), trie_pairs(values, starts, distance, depth))
            linked = np.flatnonzero(root != np.arange(len(root)))
            nodes = table.column("node").take(chosen).combine_chunks()
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(linked)), nodes.take(pa.array(root[linked]))], ["a", "b"])

    kind = sql_type(prints, "node")
    return paths.repartition("block", "top").drop("top").mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id among documents linked over any number of steps.

    Documents link if their fingerprints differ in at most ``distance`` bits; null, empty and wordless texts have
    fingerprint 0. Equal fingerprints are joined as one. Rows with a null id belong to a component, but never name it
    unless all of its ids are null. Repeated rows stay.
    """
    found = stored(fingerprints(docs, width, id_col=id_col, text_col=text_col))
    nodes = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = stored(connected_components(near_links(nodes.where("node IS NOT NULL"), distance)))
    named = stored(nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
