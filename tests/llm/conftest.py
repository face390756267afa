"""A small corpus with odd rows, and the folder of tokenizer files."""

from __future__ import annotations

import os
import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "sen", "ver") for b in ("ra", "po", "li", "den", "sto", "ium", "ax")]


@pytest.fixture(scope="session")
def corpus():
    """(doc_id, text) rows, all made up: prose, copies, near copies, shared passages, odd ones."""
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    texts = [prose(rng.randint(20, 300)) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1].upper(), texts[2] + " end", " ".join(["new", *texts[3].split()[1:]])]
    passage = prose(60)
    texts += [f"{prose(40)} {passage} {prose(30)}" for _ in range(4)] + [f"{passage}\n{passage}"]
    texts += [None, "", "  \n\t ", "one two", "One  two", "é ñ ß 漢字 " * 30, "x" * 900, "a <|endoftext|> b  c", prose(6000), "  odd\x0bspaces\r\n here "]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with columns whose names operators also use inside."""
    return spark.createDataFrame([(i, t, "n", 1) for i, t in corpus], "doc_id long, text string, node string, start int").repartition(3).cache()


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
