"""Repeated passages against a direct search, and the merge of sorted runs."""

import hashlib
import random

import numpy as np
import pytest

from tablekit.llm import suffix_dedup


@pytest.mark.parametrize("group", [10_000, 3])
def test_passages_of_smaller_documents_go(docs, texts, no_docs, odd_docs, group, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "GROUP", group)  # larger groups are compared by Spark
    size, first = suffix_dedup.LENGTH, {}
    data = {i: (texts[i] or "").encode() for i in sorted(texts)}
    for i, own in data.items():
        for at in range(len(own) - size + 1):
            first.setdefault(own[at : at + size], i)
    found = {row["doc_id"]: row for row in suffix_dedup.drop_repeated_passages(docs).collect()}
    assert found.keys() == texts.keys()
    for i, own in data.items():
        gone = np.zeros(len(own) + 1, bool)
        for at in range(len(own) - size + 1):
            if first[own[at : at + size]] < i:
                gone[at : at + size] = True
        kept = bytes(byte for byte, out in zip(own, gone, strict=False) if not out)
        spans = sum(gone[at] and not gone[at - 1] for at in range(len(own)))
        row = found[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], row["kept_sha256"]) == (len(own), gone.sum(), spans, hashlib.sha256(kept).hexdigest()), i
        assert row["kept"] is None if not gone.any() else bytes(row["kept"]) == kept
    assert sum(row["n_removed"] > 0 for row in found.values()) > 10
    assert suffix_dedup.drop_repeated_passages(no_docs).count() == 0
    assert suffix_dedup.drop_repeated_passages(odd_docs).count() == odd_docs.count()


def test_runs_merge_in_order_with_their_shared_prefixes():
    draw = random.Random(5)
    for count in (1, 2, 3, 7, 12):
        runs = [sorted(bytes(draw.choices(b"ab", k=suffix_dedup.KEY - 60)) + b"c" * 60 for _ in range(draw.randrange(60))) for _ in range(count)]
        coded = [suffix_dedup.front_code(np.frombuffer(b"".join(run), np.uint8).reshape(-1, suffix_dedup.KEY)) for run in runs]
        merged = list(suffix_dedup.merge_runs([suffix_dedup.front_decode(*run) for run in coded]))
        assert [key for _, key, _ in merged] == sorted(key for run in runs for key in run)
        for (_, before, _), (shared, key, _) in zip(merged, merged[1:], strict=False):
            assert before[:shared] == key[:shared] and (shared == len(key) or before[shared] != key[shared])
