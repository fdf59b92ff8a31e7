"""Judge text quality with many weak rules instead of one hard filter.

Each rule votes good or bad, or abstains. Expectation-maximisation over the counts of all vote patterns in the corpus
estimates how often each rule is right, without labels. A document is kept unless its votes make bad quality more likely
than good, so one unlucky measure needn't reject it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.line_dedup import UNSPACED
from tablekit.llm.texts import map_texts

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
#: Very common words of English, French, German and Spanish. Prose is full of them.
COMMON_WORDS = frozenset(
    "the of and to in a is that for it was on with as by at this are be from or "
    "le la les de des et un une en que qui est dans pour par sur au pas du ce "
    "der die das und von zu den mit ist im nicht ein eine auf für dem sich "
    "el los las que y por con una su para se del al como más".encode().split()
)
#: Thai to Lao, Burmese and Khmer end sentences without a mark.
SENTENCE_END = re.compile(r"[.!?:\"'»”)。！？…」』\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]\s*$")
UNSPACED_LETTERS = re.compile(f"[{UNSPACED}]+")
BAD, ABSTAIN, GOOD = 0, 1, 2
NEVER = float("-inf")

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_common long, n_distinct long, n_ended_lines long, n_lines long, n_unspaced long"


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in ``MEASURES``; all are 0 for a null or empty text. Words are separated by ASCII white space."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words, lines = data.split(), text.split("\n")
    worded = [line for line in lines if line.strip(SPACES)]
    repeated, n = 0, len(words)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        until = 0  # words before it are already counted
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, until)
                until = i + 3
    word_chars = len(text) - sum(map(text.count, SPACES))
    unspaced = sum(map(len, UNSPACED_LETTERS.findall(text))) if word_chars > 10 * n else 0  # only there it matters
    return (
        n, word_chars, sum(map(text.count, SYMBOLS)), len(worded) - len(set(worded)), repeated,
        len(data) - len(data.translate(None, UPPER)), sum(map(COMMON_WORDS.__contains__, words)), len(set(words)),
        sum(SENTENCE_END.search(line[-8:]) is not None for line in worded), len(worded), unspaced,
    )


def too_little(m: dict) -> bool:
    """Fewer than 50 words, or over half of them in repeated passages of three words."""
    return m["n_words"] < 50 or 100 * m["n_repeat_words"] > 50 * m["n_words"]


def too_little_in_any_script(m: dict) -> bool:
    """The same, but three letters of a script without spaces count as a word."""
    return too_little(m | {"n_words": m["n_words"] + m["n_unspaced"] // 3})


#: No rule is taken to be worse than chance, nor to be beyond doubt, however common its votes are.
ACCURACIES = 0.55, 0.95
#: For each rule: what it measures, up to where that speaks for good quality, and from where on for bad. Most rules only
#: know faults.
RULES: dict[str, tuple[Callable[[dict], float], float, float]] = {
    "symbols": (lambda m: m["n_symbols"] / m["n_words"], NEVER, 0.1),
    "capitals": (lambda m: m["n_upper"] / m["word_chars"], NEVER, 0.35),
    "repeated passages": (lambda m: m["n_repeat_words"] / m["n_words"], NEVER, 0.3),
    "repeated lines": (lambda m: m["n_dup_lines"] / m["n_lines"], NEVER, 0.45),
    "few distinct words": (lambda m: -m["n_distinct"] / min(m["n_words"], 200), NEVER, -0.2),
    "word length": (lambda m: abs((m["word_chars"] - m["n_unspaced"]) / m["n_words"] - 6), NEVER, 12),
    "common words": (lambda m: -m["n_common"] / m["n_words"], -0.08, -NEVER),
    "unfinished lines": (lambda m: -m["n_ended_lines"] / m["n_lines"], NEVER, -0.1),
}


def votes(m: dict) -> tuple[int, ...]:
    """Each rule's vote. A document without words gets none."""
    if not m["n_words"]:
        return (ABSTAIN,) * len(RULES)
    values = [(value(m), good, bad) for value, good, bad in RULES.values()]
    return tuple(GOOD if x <= good else BAD if x >= bad else ABSTAIN for x, good, bad in values)


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How often each rule's votes are right, learnt from vote patterns, one row each, and their counts.

    It starts from rules that are right four times in five. Each round judges all patterns with the present accuracies,
    good and bad being equally likely before the votes, and then takes each rule's share of right votes anew.
    """
    good_votes, bad_votes = patterns == GOOD, patterns == BAD
    accuracies = np.full(patterns.shape[1], 0.8)
    for _ in range(rounds):
        good = probabilities(patterns, accuracies)
        right = counts @ (good_votes * good[:, None] + bad_votes * (1 - good[:, None]))
        accuracies = np.clip((right + 4) / (counts @ (good_votes | bad_votes) + 5), *ACCURACIES)
    return accuracies


def probabilities(patterns: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """The probability of good quality for each vote pattern; one half without votes."""
    return 1 / (1 + np.exp(-(patterns - ABSTAIN) @ np.log(accuracies / (1 - accuracies))))


def learn_qualities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> dict[tuple[int, ...], float]:
    """The probability of good quality for each vote pattern of the corpus.

    All documents count. Spark counts the patterns, of which there are at most 3 to the number of rules.
    """
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def make():
        return lambda text: (bytes(votes(dict(zip(names, measure(text), strict=True)))),)

    found = map_texts(docs, id_col, text_col, make, "votes binary").groupBy("votes").count().collect()
    if not found:
        return {}
    patterns = np.array([list(row["votes"]) for row in found])
    good = probabilities(patterns, fit_accuracies(patterns, np.array([row["count"] for row in found], float)))
    return dict(zip(map(tuple, patterns.tolist()), good.tolist(), strict=True))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's measures, ``base_failed``, ``quality`` (the probability that it is good) and ``kept``.

    Documents with under 50 words, null and empty texts among them, fail the base rules and aren't kept.
    """
    qualities, names = learn_qualities(docs, id_col, text_col), [part.split()[0] for part in MEASURES.split(", ")]

    def make():
        def judge(text: str | None) -> tuple:
            m = dict(zip(names, measure(text), strict=True))
            failed, quality = too_little(m), qualities.get(votes(m), 0.5)
            return *m.values(), failed, quality, not failed and quality >= 0.5

        return judge

    return map_texts(docs, id_col, text_col, make, f"{MEASURES}, base_failed boolean, quality double, kept boolean")


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is long enough and more likely good than bad.

    Scripts without spaces between words are judged as fairly as others. Null and empty texts go; repeated rows stay.
    """
    qualities, names, at = learn_qualities(docs, id_col, text_col), [part.split()[0] for part in MEASURES.split(", ")], docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (dict(zip(names, measure(text.as_py()), strict=True)) for text in batch.column(at))
            yield batch.filter(pa.array([not too_little_in_any_script(m) and qualities.get(votes(m), 0.5) >= 0.5 for m in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
