"""Spelling variants against a comparison of all words. The words are made up."""

import random

import pytest

from tablekit.llm import spellings


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def counts():
    draw = random.Random(5)
    letters = "abcdeèÿ÷"
    made = {"".join(draw.choice(letters) for _ in range(draw.choice([4, 5, 5, 6, 7]))): draw.choice([1, 2, 3, 4, 6, 8, 13, 30]) for _ in range(400)}
    for word in list(made)[:300]:
        at = draw.randrange(len(word))
        made.setdefault(word[:at] + draw.choice(["", draw.choice(letters), word[at] + "f"]) + word[at + 1 :], draw.choice([3, 5, 9]))
    long = "ab" * 5000
    return made | {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24, "aaaaaaaaa": 48, "🙂bcdefg": 3, "bcdefg": 6, long: 3, long + "b": 7}


def test_variants(spark, counts):
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in words if abs(len(other) - len(word)) < 2 and one_apart(word, other)] for word in words}
    best = {word: min(others, key=lambda other: (-words[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if words[other] >= 2 * words[word]}

    def root(word):
        return root(form[word]) if word in form else word

    rows = [(word, None) for word, n in counts.items() for _ in range(n)] + [(None, 1), ("", 2)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "word string, n int").repartition(3)
    found = {row["word"]: tuple(row)[1:] for row in spellings.group_spellings(table).collect()}
    assert found == {word: (form.get(word), root(word), n, len(near[word]), words.get(form.get(word))) for word, n in words.items()}
    assert len(form) > 50 and root("aaaaa") == "aaaaaaaaa"
    assert spellings.group_spellings(table.limit(0)).count() == 0


def test_letter_runs(spark, odd_docs):
    table = spark.createDataFrame([(1, "Éa-B×c d1É Āx", 0), (None, "İK", 0), (3, None, 0)], "doc_id long, text string, word int")
    found = sorted((row["doc_id"] or 0, row["word"]) for row in spellings.letter_runs(table).collect())
    assert found == [(0, "k"), (1, "b×c"), (1, "d"), (1, "x"), (1, "É"), (1, "Éa")]
    assert spellings.group_spellings(spellings.letter_runs(odd_docs)).count() > 0
