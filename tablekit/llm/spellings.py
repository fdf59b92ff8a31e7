"""Group spelling variants: words that differ from a much more frequent word by one letter.

Letters are hashed to a few symbols. The reduced words are far fewer than the words, and their neighbourhoods of one edit
are small enough to be written out in full and joined with the reduced words of the vocabulary. Words that are one edit
apart always meet there. The words that meet are then compared as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.texts import stored

#: Symbols that letters are hashed to. More symbols give larger neighbourhoods, but fewer words that meet by chance.
SYMBOLS = 8
#: Letters whose neighbourhoods are made at once.
LETTERS = 1 << 18
#: A reduced word is hashed as the sum of its symbols' values, each times this odd number to the power of its place.
BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))
VALUES = np.random.default_rng(0).integers(1, 1 << 63, SYMBOLS, np.uint64)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters in the texts, with A-Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all(F.translate(docs[text_col], UPPER, LOWER), F.lit(r"[A-Za-zÀ-ÿ]+"), F.lit(0))
    return docs.select(docs[id_col].alias("doc_id"), F.explode(runs).alias("word"))


def count_words(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Each distinct ``word`` of some length that occurs often enough, and its number of occurrences ``n``."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def reduced_neighbours(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' reduced hashes, then the place of a word and a hash for every reduced word one edit away.

    An edit is a deleted symbol or one that a greater symbol replaces. For the other edits, the neighbour has the word
    in its own neighbourhood.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4") % SYMBOLS
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word, start = np.repeat(np.arange(len(words)), lengths), np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - start[word]
    power = np.cumprod(np.append(np.uint64(1), np.full(int(lengths.max(initial=0)), BASE, np.uint64)))[place]
    terms = VALUES[letters] * power
    until = np.append(np.uint64(0), np.cumsum(terms))
    total = until[start + lengths] - until[start]
    before = until[:-1] - until[start][word]
    hashes, places = [before + INVERSE * (total[word] - before - terms)], [word]
    for symbol in range(1, SYMBOLS):
        less = letters < symbol
        hashes.append(total[word[less]] + (VALUES[symbol] - VALUES[letters[less]]) * power[less])
        places.append(word[less])
    return total, np.concatenate(places), np.concatenate(hashes)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every pair ``word``, ``near`` of words in the vocabulary one inserted, deleted or replaced letter apart, both ways.

    ``near_n`` is the count of ``near``. ``vocabulary`` has each ``word`` once, with its count ``n``.
    """
    def reduce_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            if words:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reduced_neighbours(words)[0].view(np.int64))], ["word", "n", "reduced"])

    def neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(1).to_pylist()
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) // LETTERS
            for part in np.split(np.arange(len(words)), np.flatnonzero(np.diff(ends)) + 1):
                if len(part):
                    own, places, hashes = reduced_neighbours([words[at] for at in part])
                    yield pa.RecordBatch.from_arrays([pa.array(own[places].view(np.int64)), pa.array(hashes.view(np.int64))], ["reduced", "near"])

    reduced = stored(vocabulary.select("word", "n").mapInArrow(reduce_words, "word string, n long, reduced long"))
    one_each = reduced.groupBy("reduced").agg(F.min("word").alias("word"))
    known = one_each.select(F.col("reduced").alias("near"))
    meet = one_each.mapInArrow(neighbourhoods, "reduced long, near long").join(known, "near").distinct()
    meet = stored(meet.union(known.selectExpr("near", "near")).select("near", "reduced"))
    others = reduced.selectExpr("reduced near", "word other", "n other_n")
    pairs = meet.join(reduced, "reduced").join(others, "near")
    once = (F.col("near") != F.col("reduced")) | (F.col("word") < F.col("other"))
    found = stored(pairs.where(once & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n"))
    return found.selectExpr("word", "n", "other near", "other_n near_n").union(found.selectExpr("other", "other_n", "word", "n")).distinct()


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from each over the links ``word`` to ``form``, which have no cycle.

    Each round doubles the links followed, so the rounds grow with the logarithm of the longest chain.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of the vocabulary with the more frequent word it is a variant of, and the last of such words.

    ``words`` has a row for each occurrence of a ``word``; nulls and other columns are left out. A word's ``form`` is the
    most frequent word one letter away, the first in code-point order among equals, if it occurs at least ``ratio`` times
    as often; else null. ``root`` follows the forms to the last, and is the word itself if it has none. ``n_near`` counts
    the words one letter away.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants, or they could go round in a circle")
    vocabulary = stored(count_words(words, least_length, least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = vocabulary.join(near, "word", "left")
    is_form = -F.col("best.order") >= ratio * F.col("n")
    found = stored(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n"),
    ))
    roots = follow(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
