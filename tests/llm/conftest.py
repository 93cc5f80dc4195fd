from __future__ import annotations

import random

import pytest


def made_up_text(seed: int, words: int) -> str:
    """Words without meaning, made up for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("ba", "den", "ko", "ri", "su", "tel")) for _ in range(
        rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and long texts, copies, a repeated row, a clashing column."""
    long = made_up_text(1, 200)
    near = " ".join(long.split()[:190] + ["end"] * 2)
    rows = [(1, long, "xx", "s", 5, "a"), (2, long, "xx", None, 5, "b"), (3, near, None, "s", 0, "c"),
            (4, None, "xx", "s", None, None), (5, "", "xx", "s", 0, "d"), (6, " \n\t ", "xx", "s", 0, "d"),
            (7, "One two", "xx", "s", 7, "d"), (8, "one TWO", "yy", "s", 7, "d"),
            (9, made_up_text(2, 30_000), "yy", "t", 7, "d"), (10, "x" * 100_000, "yy", "t", 7, "d"),
            (11, "é 漢字 1/2 😀 don't" + " " * 60_000 + "x", "yy", "t", 7, "d"),
            (12, made_up_text(3, 80), "yy", "t", 7, "d"), (12, made_up_text(3, 80), "yy", "t", 7, "d")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       "n long, id string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
