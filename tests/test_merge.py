"""Folding a run history equals upserting run by run."""

import random

from pyspark.sql import functions as F

from fixturehouse.operators import merge


def test_fold_equals_sequential_upserts(spark):
    rnd = random.Random(7)
    rows = []
    for run in range(6):
        for key in rnd.sample(range(12), 7):
            rows.append((f"r{run}", key, rnd.choice([None, "a", "b"]), rnd.randint(0, 9)))
    schema = "run_id string, k int, frozen string, mutable int"
    df = spark.createDataFrame(rows, schema)
    state = spark.createDataFrame([], "k int, frozen string, mutable int")
    for run in range(6):
        batch = df.where(F.col("run_id") == f"r{run}").drop("run_id")
        state = merge.upsert(state, batch, ["k"], ["mutable"])
    folded = merge.fold_history(df, ["k"], "run_id", ["mutable"])
    assert sorted(state.collect()) == sorted(folded.select("k", "frozen", "mutable").collect())


def test_upsert_null_overwrites_and_absent_keys_stay(spark):
    target = spark.createDataFrame([(1, "x", 5), (2, "y", 6)], "k int, f string, m int")
    source = spark.createDataFrame([(1, "z", None), (3, "w", 7)], "k int, f string, m int")
    got = sorted(merge.upsert(target, source, ["k"], ["m"]).collect())
    assert got == [(1, "x", None), (2, "y", 6), (3, "w", 7)]


def test_upsert_refuses_repeated_source_keys(spark):
    import pytest

    target = spark.createDataFrame([], "k int, m int")
    source = spark.createDataFrame([(1, 1), (1, 2)], "k int, m int")
    with pytest.raises(merge.DuplicateKeyError):
        merge.upsert(target, source, ["k"], ["m"])
