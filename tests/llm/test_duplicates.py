"""Repeated passages, similar documents and benchmark leaks against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fixturehouse.llm.batches import BATCH_ROWS, stored
from fixturehouse.llm.components import components
from fixturehouse.llm.decontamination import contaminated, item_shingles
from fixturehouse.llm.jaccard_join import SKETCH, bits_apart, folded, similar_groups, sketch_of
from fixturehouse.llm.repeated_passages import without_repeats


def _order(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages(docs, corpus, window):
    texts = [(k, (t or "").encode().split()) for k, t in corpus]
    seen = Counter(tuple(w[i:i + window]) for _, w in texts for i in range(len(w) - window + 1))
    want = []
    for key, w in texts:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        want.append((key, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    assert _order(map(tuple, without_repeats(docs, window).collect())) == _order(want)


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (2, 60)])
def test_similar_documents(docs, corpus, n, percent):
    sets = []
    for _, text in corpus:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    want = []
    for i, (key, _) in enumerate(corpus):
        keys = [k for (k, _), g in zip(corpus, group) if g == group[i] and k is not None]
        want.append((key, len(sets[i]), min(keys, default=None) if sets[i] else key))
    assert _order(map(tuple, similar_groups(docs, n, percent).collect())) == _order(want)


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40, 60)] + [(9, i) for i in range(10, 30)] + [(3, 9), (70, 70)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 40 for i in range(40, 61)} | {i: 3 for i in [3, 9, *range(10, 30)]}


def test_benchmark_items_are_found(spark, words):
    item = words[:30]
    near = item[:28] + ["other", "end"]  # 24 of 26 shingles
    half = item[:15]
    items = [(1, " ".join(item)), (2, "Just, three words!"), (3, None), (4, ""), (1, " ".join(item))]
    rows = [(1, " ".join(words[100:400] + item + words[400:500])), (2, " ".join(near).upper()), (3, " ".join(half)),
            (4, "and just three words here"), (5, "just three other words"), (6, None), (None, " ".join(item)), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.n_shared, r.n_shingles) for r in contaminated(docs, benchmark).collect()}
    assert got == {(1, 1): (26, 26), (2, 1): (24, 26), (4, 2): (1, 1), (None, 1): (26, 26)}
    assert contaminated(docs, benchmark.limit(0)).count() == 0


def test_items_with_a_common_opening(spark, words):
    """Many items open alike, as exam questions do; each is found only where it stands."""
    rng = random.Random(3)
    opening = words[:9]
    items = [(i, opening + rng.choices(words, k=rng.randint(2, 40))) for i in range(60)] + [(60, opening), (None, words[50:70])]
    docs = [(i, opening + rng.choices(words, k=50) + (items[i][1] if i % 3 else items[i][1][:-rng.randint(1, 9)])) for i in range(62)]

    def shingles(w, n):
        return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}

    want = {(d, i) for d, w in docs for i, x in items
            if len(shingles(w, 5) & shingles(x, 5)) >= 0.8 * len(shingles(x, 5))}
    rows = [spark.createDataFrame([(k, " ".join(w)) for k, w in t], f"{name} long, text string").withColumn("hash", F.lit("other"))
            for t, name in ((docs, "doc_id"), (items, "item_id"))]
    assert {(r.doc_id, r.item_id) for r in contaminated(*rows).collect()} == want
    sketch = item_shingles(rows[1], "item_id", "text", 5, 0.8).filter("in_sketch AND n_shingles > 12")
    assert not sketch.filter(F.col("shingle") == " ".join(opening[:5])).count()


def test_empty_tables(nothing):
    assert without_repeats(nothing).count() == similar_groups(nothing).count() == 0


def test_folded_sketches_bound_the_difference_too(spark):
    rng = np.random.default_rng(3)
    grams = np.unique(rng.integers(0, 1 << 62, 900).astype(np.uint64))
    rows = [(sketch_of(grams[:-k]).tolist(), sketch_of(grams[k:]).tolist(), 2 * k) for k in (1, 40, 300)]
    pairs = spark.createDataFrame(rows, "x array<long>, y array<long>, apart int")
    short = pairs.select(folded("x").alias("fx"), folded("y").alias("fy"), bits_apart("x", "y").alias("whole"), "apart")
    for row in short.withColumn("part", bits_apart("fx", "fy")).collect():
        assert len(row.fx) == SKETCH // 256
        assert 0 < row.part <= row.whole <= row.apart


def test_python_code_gets_few_rows_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    got = [r.n for r in stored(spark.range(0, 3500, 1, 1).mapInArrow(sizes, "n long")).collect()]
    assert sum(got) == 3500 and max(got) <= BATCH_ROWS
