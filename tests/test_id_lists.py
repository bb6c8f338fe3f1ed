"""Reading requested IDs, skew-safe positions and request batches."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from fixturehouse.operators.ranking import positions
from fixturehouse.sources.id_lists import batch_event_ids, read_event_ids
from tests import builders


def test_cells_are_cleaned_and_kept(spark):
    cells = [" 100111 ", '"100071 "', "\t42　", "", "n/a", "１２３", "100111", '"a""b"']
    lines = builders.id_lines(spark, "r1", cells)
    got = [r.event_id for r in read_event_ids(lines).orderBy("position").collect()]
    assert got == ["100111", "100071", "42", "", "n/a", "１２３", "100111", 'a"b']


def test_positions_match_row_number_on_a_hot_group(spark):
    # one group holds most rows, the rest are small
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string")))
        .alias("run_id"),
        (F.col("id") * 7 % 5003).alias("line_no"),
    )
    got = positions(df, ["run_id"], ["line_no"], F.floor(F.col("line_no") / 500))
    expected = df.withColumn("expected", F.row_number().over(Window.partitionBy("run_id").orderBy("line_no")) - 1)
    diff = got.join(expected, ["run_id", "line_no"]).where(F.col("position") != F.col("expected"))
    assert got.count() == 5000 and diff.count() == 0


def test_batches_of_fifty_rebuild_the_list(spark):
    ids = [str(i % 37) for i in range(123)]
    ev = read_event_ids(builders.id_lines(spark, "r1", ids))
    batches = batch_event_ids(ev).orderBy("batch_no").collect()
    assert [b.n_ids for b in batches] == [50, 50, 23]
    assert [x for b in batches for x in b.ids] == ids


def test_long_list_keeps_every_line_and_place(spark):
    # a hot run with most lines beside a small one, long enough for many buckets and partitions
    lines = spark.range(0, 200_000, numPartitions=16).select(
        F.when(F.col("id") % 50 == 0, F.lit("small")).otherwise(F.lit("hot")).alias("run_id"),
        (F.col("id") + 1).alias("line_no"), F.concat(F.lit(" e"), F.col("id").cast("string")).alias("line"))
    ids = read_event_ids(lines)
    placed = ids.select("run_id", "line_no", "event_id", "position").toPandas().sort_values(["run_id", "line_no"])
    assert len(placed) == 200_000
    assert (placed.event_id == "e" + (placed.line_no - 1).astype(str)).all()
    assert (placed.position == placed.groupby("run_id").cumcount()).all()
    sizes = batch_event_ids(ids).groupBy("run_id").agg(F.sum("n_ids").alias("n"), F.max("n_ids").alias("most")).collect()
    assert {(r.run_id, r.n, r.most) for r in sizes} == {("hot", 196_000, 50), ("small", 4_000, 50)}
