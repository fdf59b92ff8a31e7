"""Rows for the corpus operators. All texts, names and secrets in these tests are made up."""

import random

import pytest
from pyspark.sql import DataFrame

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu Nu XI ömikron пи rho".split()


@pytest.fixture(scope="session")
def texts():
    """Texts by id: copies, near copies, shared lines, odd characters, very long, empty and null ones."""
    draw = random.Random(7)
    prose = lambda n: "".join(draw.choice(WORDS) + draw.choice(["", "", ".", ","]) + draw.choice([" ", " ", " ", "\n"]) for _ in range(n))
    found = {i: prose(draw.choice([3, 30, 80, 200])) for i in range(60)}
    found |= {60 + i: found[i] for i in range(8)}
    found |= {70 + i: found[i].replace("beta", "BETA", 1) + " tail" for i in range(8)}
    found |= {80: None, 81: "", 82: " \n \t", 83: "x", 84: "\n\n" + found[3], 85: "a  b   c \n d\u00a0e \x1c f", 86: found[5][:60] * 40, 87: prose(6000), 88: "é" * 300, 89: "aa" * 200, 90: "don't I'LL 3rd 12 x--- <|endoftext|> y  "}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts) -> DataFrame:
    """The texts as a table in several partitions, with other columns of awkward names."""
    rows = [(i, text, "en", i % 3, None) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, start long, windows string").repartition(5, "doc_id")


@pytest.fixture(scope="session")
def no_docs(docs) -> DataFrame:
    return docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Null and repeated ids, repeated rows, null texts."""
    text = "\n".join(f"line {i} of a longer text that repeats" for i in range(12))
    return spark.createDataFrame([(None, text), (1, text), (1, text), (1, None), (None, None), (2, text + "\nmore")], "doc_id long, text string")
