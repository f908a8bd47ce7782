import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, component string, kept boolean, row bigint, word string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with extra columns whose names the operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "x", None, 7, None) for i, t in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def texts():
    """Invented texts: null, empty, blank, repeated, nearly repeated, with long words and a long text."""
    rnd = random.Random(4)
    words = ["alpha", "Beta,", "gamma.", "d'être", "naïve", "12", "x", "漢字", "the", "of", "\n", "\t tab", "  two"]
    prose = [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 80))) for _ in range(40)]
    long = " ".join(rnd.choice(words) + str(rnd.randint(0, 400)) for _ in range(20000))
    return [None, "", " \n\t ", "one", "One", *prose, *prose[:5], prose[0] + " ", long, long + " end", "a" * 5000, "same line\n" * 30]


@pytest.fixture(scope="session")
def odd_docs(make_docs, texts):
    return make_docs([*enumerate(texts), (3, "one"), (None, "no id")])


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
