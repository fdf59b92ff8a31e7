"""The corpus jobs' columns over stored tables, against plain Python over the same rows."""

import base64
import hashlib
import os
import re
from binascii import crc32
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tablekit.llm import jobs

KINDS = ["email", "ip", "card", "phone"]
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def column_of(folder, table, key, value):
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=[key, value])
    return dict(zip(*(column.to_pylist() for column in rows.columns), strict=True))


@pytest.fixture(scope="module")
def stored_texts(folder):
    return {i: text or "" for i, text in column_of(folder, "documents", "doc_id", "text").items()}


def by_id(table, key="doc_id"):
    rows = table.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [2 * d - 9 * (d > 4) if at % 2 else d for at, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_personal_data(spark, folder, stored_texts):
    found = by_id(jobs.personal_data_spans(spark, folder))
    assert found.keys() == stored_texts.keys()
    for i, text in stored_texts.items():
        spans = [(m.start(), KINDS.index(kind), m.end()) for kind in KINDS for m in re.finditer(BASE[kind], text) if valid(kind, m[0])]
        base = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans)]
        row = found[i]
        assert row["base_sha256"] == sha256(",".join(base)), i
        assert set(base) <= set(row["spans"].split(",")) | {""}
        assert all(row[f"n_{kind}"] == sum(span.startswith(kind + ":") for span in base) for kind in KINDS)


def token_ids(name, text, end):
    return np.array([*TOKENIZERS[name].encode(text, add_special_tokens=False).ids, end], "<u4")


TOKENIZERS = {name: Tokenizer.from_file(jobs.tokenizer_file(name)) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")}


def test_packed_sequences(spark, folder, stored_texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in jobs.packed_sequences(spark, folder).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert pieces.keys() == stored_texts.keys()
    for i, own in pieces.items():
        ids, at = token_ids("word_bpe_49k.json", stored_texts[i], 1), 0
        for row in sorted(own, key=lambda row: row["start"]):
            assert (row["start"], row["doc_tokens"]) == (at, len(ids)) and row["length"] > 0
            at += row["length"]
            assert row["ids_crc32"] == crc32(ids[row["start"] : at].tobytes())
        assert at == len(ids)
    padding = 0
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
        padding += 0 if at & at - 1 == 0 else 2048 - at
    assert padding < 4096


def test_token_file_index(spark, folder, stored_texts):
    found, at = by_id(jobs.token_file_index(spark, folder)), 0
    assert found.keys() == stored_texts.keys()
    for i in sorted(stored_texts):
        ids = token_ids("byte_bpe_50k.json", stored_texts[i], 2)
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (at, len(ids), crc32(ids.tobytes())), i
        at += len(ids)


def test_url_verdicts(spark, folder):
    found, urls = by_id(jobs.url_verdicts(spark, folder), "page_id"), column_of(folder, "pages", "page_id", "url")
    assert found.keys() == urls.keys()
    for i, url in urls.items():
        host, rest = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2], re.S).groups()
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = [rule for rule in jobs.URL_RULES if rest.startswith("/" + rule.partition("/")[2]) and f".{host}".endswith("." + rule.partition("/")[0])]
        best = max(fits, key=len, default=None)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) == (host, rest, best, jobs.URL_RULES.get(best, "allow")), url


def test_archived_captures(spark, folder):
    found, pages = by_id(jobs.archived_captures(spark, folder), "page_id"), column_of(folder, "pages", "page_id", "html")
    assert found.keys() == pages.keys()
    last = {}
    for i in sorted(pages):
        last[pages[i] or ""] = i
    for i, html in pages.items():
        payload, first = (html or "").encode(), last[html or ""]
        expected = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *(("response", None) if i == first else ("revisit", first))
        assert tuple(found[i][name] for name in ("payload_bytes", "payload_digest", "record_type", "refers_to")) == expected


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, folder, stored_texts):
    found, ids = by_id(jobs.near_duplicate_groups(spark, folder)), sorted(stored_texts)
    prints = {i: fingerprint(stored_texts[i]) for i in ids}
    group = {}
    for i in ids:
        todo = [i] if i not in group else []
        while todo:
            j = todo.pop()
            if j not in group:
                group[j] = i
                todo += [k for k in ids if k not in group and (prints[j] ^ prints[k]).bit_count() <= 3]
    assert {i: (row["fingerprint"], row["component_id"]) for i, row in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in ids}


def test_quality_verdicts(spark, folder, stored_texts):
    found = by_id(jobs.quality_verdicts(spark, folder))
    assert found.keys() == stored_texts.keys()
    for i, text in stored_texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[at : at + 3]) for at in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {at + step for at, window in enumerate(windows) if often[window] > 1 for step in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed
        row = found[i]
        assert tuple(row[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected, i
        assert row["kept"] in ((False,) if failed else (False, True))


def test_benchmark_hits(spark, folder, stored_texts):
    plain = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    rows = pq.read_table(f"{folder}/benchmark.parquet")
    for item, text in zip(rows["item_id"].to_pylist(), rows["text"].to_pylist(), strict=True):
        words = plain(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[at : at + 10])].add(item)
    found = by_id(jobs.benchmark_hits(spark, folder))
    assert found.keys() == stored_texts.keys()
    for i, text in stored_texts.items():
        words, hit, items = plain(text), set(), set()
        for length in {len(window) for window in windows}:
            for at in range(len(words) - length + 1):
                if own := windows.get(tuple(words[at : at + length])):
                    hit.update(range(at, at + length))
                    items |= own
        names = sorted(str(item) for item in items if item is not None)
        row = found[i]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == (len(words), len(hit), len(names), sha256(",".join(names)), bool(hit)), i


def test_repeated_passages(spark, folder, stored_texts):
    data, first = {i: stored_texts[i].encode() for i in sorted(stored_texts)}, {}
    for i, own in data.items():
        for at in range(len(own) - 49):
            first.setdefault(own[at : at + 50], i)
    found = by_id(jobs.repeated_passages(spark, folder))
    assert found.keys() == data.keys()
    for i, own in data.items():
        gone = bytearray(len(own))
        for at in range(len(own) - 49):
            if first[own[at : at + 50]] < i:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(byte for byte, out in zip(own, gone, strict=True) if not out)
        expected = len(own), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()
        assert tuple(found[i][name] for name in ("n_bytes", "n_removed", "n_spans", "kept_sha256")) == expected, i


def test_pipeline_stages(spark, folder):
    """Each stage keeps the columns of documents, adds no rows and also takes an empty table; the last one packs the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, by_id(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        after = by_id(docs)
        assert docs.columns == columns and after.keys() <= before.keys() and after, name
        if name != "line dedup":
            assert all(before[i] == row for i, row in after.items()), name
        assert stage(spark, docs.limit(0), folder).count() == 0
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {row["doc_id"] for row in packed.select("doc_id").collect()} == before.keys()
