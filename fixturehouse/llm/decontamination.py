"""Benchmark decontamination: finds short test items inside long documents.

Item shingles are ordered by how many items share them, then by a hash (a MinHash
order). Items are partitioned by size, and each keeps its bottom-k shingles, with k such
that a document that holds the wanted share of an item holds at least one of them.
Such pairs, and no others, are verified by exact containment. Everything is DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturehouse.llm.batches import stored

WIDTH, CONTAINMENT = 5, 0.8
#: Up to this many item shingles (a hash or some words, and an item, each) are broadcast; more are shuffled.
BROADCAST_ROWS = 500_000


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _hashes(words: str, width: int) -> str:
    """SQL for the hashes of ``width`` words from each place of an array."""
    each = ", ".join(f"{words}[i + {k}]" for k in range(width))
    return _at_places(words, width, f"xxhash64({each})")


def _texts(words: str, width: int) -> str:
    """SQL for the same shingles as text."""
    return _at_places(words, width, f"array_join(slice({words}, i + 1, {width}), ' ')")


def _at_places(words: str, width: int, value: str) -> str:
    return f"CASE WHEN size({words}) >= {width} THEN transform(sequence(0, size({words}) - {width}), i -> {value}) ELSE array() END"


def item_shingles(benchmark: DataFrame, item: str, text: str, width: int, containment: float) -> DataFrame:
    """(item_id, width, shingle, hash, n_shingles, in_sketch): the distinct
    shingles of every item with words, of ``width`` words, or of all its words if
    it has fewer. Of n shingles a match may lack n - ceil(containment * n), so the
    sketch holds one more. It prefers shingles of few items, so that a phrase that
    opens many items doesn't pair each of them with every document that has it."""
    words = (benchmark.select(F.col(item).alias("item_id"), _words(text).alias("w")).filter("size(w) > 0")
             .withColumn("width", F.least(F.size("w"), F.lit(width))))
    both = " ".join(f"WHEN {n} THEN arrays_zip({_hashes('w', n)}, {_texts('w', n)})" for n in range(1, width + 1))
    rows = (words.select("item_id", "width", F.explode(F.expr(f"CASE width {both} END")).alias("s"))
            .select("item_id", "width", F.col("s.0").alias("hash"), F.col("s.1").alias("shingle")).distinct())
    rows = rows.join(rows.groupBy("shingle").agg(F.count("*").alias("n_items")), "shingle")
    own = Window.partitionBy("item_id")
    return (rows.withColumn("n_shingles", F.count("*").over(own))
            .withColumn("in_sketch", F.row_number().over(own.orderBy("n_items", "hash", "shingle"))
                        <= F.col("n_shingles") - F.ceil(F.lit(containment) * F.col("n_shingles") - 1e-9) + 1))


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                 item_text: str = "text", width: int = WIDTH, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and benchmark item of which the document holds at
    least ``containment`` of the distinct shingles: key, ``item_id``, ``n_shared``,
    ``n_shingles`` and ``containment``.

    Items of fewer than ``width`` words must occur whole. Texts that are null or
    have no words never match. Rows of equal key count as one document, rows of
    equal item as one item; a null is a key like any other. Other columns are
    ignored. An empty table on either side gives an empty result."""
    items = stored(item_shingles(benchmark, item, item_text, width, containment))
    widths = sorted(r.width for r in items.select("width").distinct().collect()) or [width]
    small = items.count() <= BROADCAST_ROWS

    def side(rows: DataFrame) -> DataFrame:
        return F.broadcast(rows) if small else rows

    sketch = side(items.filter("in_sketch").select("hash", F.col("item_id").alias("item")).distinct())
    words = docs.select(F.col(key).alias("key"), _words(text).alias("w"))
    near = stored(words.select("key", F.explode(F.expr(f"concat({', '.join(_hashes('w', n) for n in widths)})")).alias("hash"))
                  .join(sketch, "hash").select(F.col("key").alias("near"), "item").distinct())
    held = (words.join(near, F.col("key").eqNullSafe(F.col("near")), "left_semi")
            .select("key", F.explode(F.expr(f"array_distinct(concat({', '.join(_texts('w', n) for n in widths)}))")).alias("shingle")))
    held = held.join(side(items.select("shingle").distinct()), "shingle", "left_semi")
    wanted = (near.join(side(items.select("item_id", F.col("shingle").alias("wanted"), "n_shingles")),
                        F.col("item").eqNullSafe(F.col("item_id"))))
    return (held.join(wanted, F.col("key").eqNullSafe(F.col("near")) & (F.col("shingle") == F.col("wanted")))
            .groupBy("key", "item_id").agg(F.countDistinct("shingle").alias("n_shared"), F.max("n_shingles").alias("n_shingles"))
            .filter(F.col("n_shared") >= F.lit(containment) * F.col("n_shingles") - 1e-9)
            .select(F.col("key").alias(key), "item_id", "n_shared", "n_shingles", (F.col("n_shared") / F.col("n_shingles")).alias("containment")))
