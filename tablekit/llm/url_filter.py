"""Exact URL lists as a cascade of Bloom filters, tested without joins.

The first level encodes the listed keys. The second encodes the corpus's own keys that pass the first by mistake, the
third the listed keys that pass the second, and so on until a level lets nothing wrong through. For every key that
occurs in the corpus, the first level that rejects it then tells whether it is listed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.texts import map_texts, stored

BITS_PER_KEY, HASHES = 16, 8
#: A cascade is sent to every task, so its size is checked.
MOST_MB = 256


@dataclass
class Cascade:
    """Levels of (bit words, number of bits); levels alternate between listed keys and false positives."""

    levels: list[tuple[np.ndarray, int]] = field(default_factory=list)

    def passes(self, key: str, level: int) -> bool:
        words, bits = self.levels[level]
        return all(int(words[p >> 6]) >> (p & 63) & 1 for p in positions(key, level, bits))

    def __contains__(self, key: str) -> bool:
        for level in range(len(self.levels)):
            if not self.passes(key, level):
                return level % 2 == 1
        return len(self.levels) % 2 == 1


def positions(key: str, level: int, bits: int) -> list[int]:
    wide = xxhash.xxh3_128_intdigest(key, seed=level)
    low, high = wide & (1 << 64) - 1, wide >> 64 | 1
    return [(low + i * high) % bits for i in range(HASHES)]


def encode_level(keys: DataFrame, level: int) -> tuple[np.ndarray, int]:
    """The bits of all distinct keys; tasks set them and Spark merges the words, so only the filter reaches the driver."""
    count = keys.count()
    bits = max(64, math.ceil(count * BITS_PER_KEY / 64) * 64)
    if bits / 8e6 > MOST_MB:
        raise ValueError(f"{count} keys need a filter of {bits / 8e6:.0f} MB in every task; split the list, or join it")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([p for key in batch.column(0) for p in positions(key.as_py(), level, bits)], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found >> 6), pa.array(np.left_shift(np.uint64(1), (found & 63).astype(np.uint64)).view(np.int64))], ["word", "bit"])

    words = np.zeros(bits // 64, np.uint64)
    for word, value in keys.mapInArrow(run, "word long, bit long").groupBy("word").agg(F.bit_or("bit")).toLocalIterator():
        words[word] = value & (1 << 64) - 1
    return words, bits


def build_cascade(listed: DataFrame, corpus: Callable[[Callable[[str], bool]], DataFrame]) -> Cascade:
    """A cascade that is exact for every key of the corpus.

    ``listed`` has the distinct listed keys as ``key``. ``corpus`` takes a test and returns the corpus's keys that pass
    it, so the corpus is read once and only false positives are shuffled. An empty list contains nothing.
    """
    cascade = Cascade()
    if listed.isEmpty():
        return cascade
    cascade.levels.append(encode_level(listed, 0))
    right, wrong = listed, stored(corpus(lambda key: key in cascade).distinct().join(listed, "key", "left_anti"))
    while not wrong.isEmpty():
        level = len(cascade.levels)
        cascade.levels.append(encode_level(wrong, level))
        passing = F.udf(lambda key, level=level: cascade.passes(key, level), "boolean")
        right, wrong = wrong, stored(right.where(passing("key")))
    return cascade


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host after the first ``://``, with A-Z in lower case, and the path without query and fragment.

    A null url, or one without ``://``, has neither.
    """
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((at for c in "/?#" if (at := rest.find(c)) >= 0), default=len(rest))
    path = rest[end:]
    for c in "?#":
        path = path.partition(c)[0]
    return rest[:end].translate(LOWER), path


LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def rule_keys(host: str, path: str, longest: int) -> Iterator[str]:
    """Every rule that would fit the url: a domain that holds the host, and a folder that holds the path; longest first."""
    folders = [path[: i + 1] for i, c in enumerate(path[:longest]) if c == "/"] if path.startswith("/") else []
    first = max(0, len(host) - longest)  # longer domains fit no rule, however long the host is
    domains, at = [host] if first == 0 else [], host.find(".", max(0, first - 1))
    while at >= 0:
        domains.append(host[at + 1 :])
        at = host.find(".", at + 1)
    keys = {domain + folder for domain in domains if domain for folder in folders if len(domain) + len(folder) <= longest}
    return iter(sorted(keys, key=lambda key: (-len(key), key)))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Each page's host, path, deciding rule and verdict, ``allow`` or ``block``.

    ``rules`` has ``key``, a domain and a folder such as ``example.com/en/``, and ``verdict``. The longest rule that fits
    decides; of two verdicts for one rule, ``block``. Pages that no rule fits, pages without a url among them, are
    allowed and have a null rule. The result has one row per page as ``doc_id``, repeated rows included.
    """
    longest = rules.agg(F.max(F.length("key"))).first()[0] or 0

    def corpus_keys(passes: Callable[[str], bool]) -> DataFrame:
        def make():
            return lambda url: ([key for key in rule_keys(*host_and_path(url), longest) if passes(key)],)

        return map_texts(pages, id_col, url_col, make, "keys array<string>").select(F.explode("keys").alias("key"))

    blocked = rules.where("verdict = 'block'").select("key").distinct()
    allowed = rules.where("verdict = 'allow'").select("key").distinct().join(blocked, "key", "left_anti")
    block, allow = build_cascade(blocked, corpus_keys), build_cascade(allowed, corpus_keys)

    def make():
        def judge(url: str | None) -> tuple:
            host, path = host_and_path(url)
            for key in rule_keys(host, path, longest):
                if key in block:
                    return host, path, key, "block"
                if key in allow:
                    return host, path, key, "allow"
            return host, path, None, "allow"

        return judge

    return map_texts(pages, id_col, url_col, make, "host string, path string, rule string, verdict string")
