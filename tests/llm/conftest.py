import os

import pytest

#: Rows made up for these tests, odd ones included: null, empty and repeated texts, repeated and null ids.
WORDS = "the of and to in is that for it with river stone window garden copper lantern".split()


def sentence(seed: int, length: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i) % len(WORDS)] + str((seed + i) % 3) for i in range(length))


def texts() -> list[tuple]:
    base, other = sentence(1, 80), sentence(2, 60)
    near = base.split()
    near[40] = "changed"
    return [
        (1, base), (2, base), (3, " ".join(near)), (4, "Start here. " + base + "\n\tEnd here."), (5, other),
        (6, other.upper()), (7, None), (8, ""), (9, " \t\n "), (10, "one two three"), (11, "ONE two\nthree"),
        (12, sentence(3, 30) + " " + other), (13, other + " " + other), (14, "é▁ß ünï 漢字 \U0001f600"), (None, base), (None, None),
        (5, other), (5, sentence(4, 40)), (15, "a b c d e f g h i"), (16, "a b c d e f g h i j"), (17, "x " * 3000 + base),
        (18, " ".join(f"w{i}" for i in range(100))), (19, " ".join(f"w{i}" for i in range(2, 101))), (20, " ".join(f"w{i}" for i in range(30, 101))),
    ]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(texts(), "doc_id long, text string")


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
