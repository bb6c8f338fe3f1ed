"""Small corpora for tests; all texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="session")
def words():
    rng = random.Random(5)
    return ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 8))) for _ in range(900)]


@pytest.fixture(scope="session")
def corpus(spark, words):
    """Copies, near copies, shared passages, and the odd rows every operator must take."""
    rng = random.Random(8)
    rows = []
    base = [rng.choices(words, k=rng.randint(60, 160)) for _ in range(12)]
    passage = rng.choices(words, k=60)
    for i, text in enumerate(base):
        rows.append((i, " ".join(text)))
        for copy in range(3 if i < 6 else 0):
            near = list(text)
            near[rng.randrange(len(near))] = "changed" * (copy > 0) or near[0]
            rows.append((100 + 10 * i + copy, " ".join(near)))
        if i % 3 == 0:
            rows.append((300 + i, " ".join(text[:20] + passage + rng.choices(words, k=30))))
    rows += [(400, None), (401, ""), (402, " \n\t "), (403, "two words"), (404, "Two WORDS"), (None, "no key but a text"),
             (405, "ha " * 400), (406, "x" * 30_000), (407, "Füße ÉTÉ 漢字 🎉 ▁ ok"), rows[0], rows[0], (408, " a  b   c ")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with columns whose names operators use themselves."""
    frame = spark.createDataFrame(corpus, SCHEMA).repartition(4)
    return frame.select("doc_id", "text", *[F.lit("other").alias(c) for c in ("key", "node", "size", "spans", "n_words", "score", "hash")])


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
