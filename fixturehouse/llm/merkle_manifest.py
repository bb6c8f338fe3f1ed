"""A dataset manifest as a tree of digests, with a proof for every row.

Each row is a leaf. Within its group (such as a source), in key order, every three
consecutive nodes become one, level by level, until a single digest stands for the
group; the groups' digests are joined in the same way into one root. A row's proof
holds the digests beside its path, so anyone with the root can check one row alone.

Rows are sorted by range, so a large group is spread over many tasks. One window then
covers BLOCK consecutive rows and works on LEVELS levels at once: a node is kept in
the row of its first leaf, where its siblings are a fixed number of rows away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturehouse.llm.batches import stored

#: Children of a node.
WIDTH = 3
#: Levels that one window works on, and the leaves below a node that many levels up.
LEVELS = 6
BLOCK = WIDTH ** LEVELS


def row_digest(*columns: str | Column) -> Column:
    """Lowercase hex SHA-256 of values that can't run into each other: each is its
    UTF-8 length, a colon and its text; null is a hyphen."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(F.col(c) if isinstance(c, str) else c) for c in columns]), 256)


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their 0-based ``place`` in their group ``g`` and its size ``n``.
    Places are counted within sorted partitions; only one row per group and partition
    goes into the running sums."""
    ordered = stored(rows.repartitionByRange("g", *order).sortWithinPartitions("g", *order)
                     .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))
    runs = ordered.groupBy("g", "part").agg(F.min("at").alias("start"), F.count("*").alias("here"))
    group = Window.partitionBy("g")
    runs = stored(runs.select("g", "part", "start", F.sum("here").over(group).alias("n"),
                              (F.sum("here").over(group.orderBy("part")) - F.col("here")).alias("before")))
    return ordered.join(runs, ["g", "part"]).withColumn("place", F.col("at") - F.col("start") + F.col("before")).drop("at", "part", "start", "before")


def tree(nodes: DataFrame, largest: int) -> DataFrame:
    """``nodes`` (g, place, n, digest) with ``top``, the digest of their group, and
    ``proof``: per level, the siblings' digests before and after the node's own."""
    block = F.floor(F.col("place") / BLOCK).alias("block")
    group = Window.partitionBy("g", "block")
    line = group.orderBy("place")
    rows, sides = nodes.withColumn("block", block).withColumn("d0", F.col("digest")), []
    for level in range(LEVELS):
        step = WIDTH ** level
        node, slot = F.col(f"d{level}"), F.floor(F.col("place") / step) % WIDTH
        here = (F.col("place") % step == 0) & (F.col("n") > step)  # a single node has no parent
        before = [F.when(slot >= k, F.lag(node, k * step).over(line)) for k in range(WIDTH - 1, 0, -1)]
        after = [F.when(slot < WIDTH - k, F.lead(node, k * step).over(line)) for k in range(1, WIDTH)]
        rows = rows.withColumn(f"s{level}", F.when(here, F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))))
        parent = F.when(F.col("n") > step, F.sha2(F.concat(node, F.col(f"s{level}.after")), 256)).otherwise(node)
        rows = rows.withColumn(f"d{level + 1}", F.when(F.col("place") % (step * WIDTH) == 0, parent))
        # the first leaf's row speaks for all rows below the node
        sides.append(F.last(f"s{level}", True).over(line.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.select("*", F.array_compact(F.array(*sides)).alias("proof")).withColumn("top", F.col(f"d{LEVELS}"))
    rows = rows.drop(*[f"d{k}" for k in range(LEVELS + 1)], *[f"s{k}" for k in range(LEVELS)])
    if largest <= BLOCK:
        return rows.withColumn("top", F.max("top").over(group)).drop("block")
    rows = stored(rows)
    upper = tree(rows.filter(F.col("place") % BLOCK == 0).select("g", F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("digest")),
                 -(-largest // BLOCK))
    upper = stored(upper.select("g", F.col("place").alias("block"), "top", F.col("proof").alias("rest")))
    return rows.drop("top").join(upper, ["g", "block"]).withColumn("proof", F.concat("proof", "rest")).drop("block", "rest")


def folded(leaf: str, proof: str) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, F.col(leaf), lambda digest, side: F.sha2(F.concat(side["before"], digest, side["after"]), 256))


def proof_digest(proof: str) -> Column:
    """One digest of all siblings of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda side: F.concat(side["before"], side["after"])), ""), 256)


def manifest(docs: DataFrame, columns: list[str], received: dict[str, str] | None = None, group: str = "source", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: key, ``leaf`` (digest of ``columns``), ``subroot`` of its
    group, ``root`` of all, and ``proof``.

    ``received`` names, for some of the columns, others that hold what has arrived of
    them, for instance after a transfer. The digest of those rows is ``received_leaf``;
    ``folded`` tells where it leads.

    Null groups are a group, before all others; groups are in the order of their UTF-8
    bytes. Null keys come first; rows that repeat a key are in the order of their
    digests. Without rows there is no manifest. Other columns are not read."""
    label = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = docs.select(F.col(key).alias("key"), label.alias("g"), row_digest(*columns).alias("digest"),
                         row_digest(*[(received or {}).get(c, c) for c in columns]).alias("received_leaf"))
    leaves = placed(stored(leaves), ["key", "digest"])
    largest = leaves.agg(F.max("n")).first()[0] or 0
    rows = stored(tree(leaves, largest))
    tops = rows.filter("place = 0").select(F.lit("").alias("g"), F.col("g").alias("label"), F.col("top").alias("digest"))
    tops = placed(tops, ["label"])
    roots = stored(tree(tops, tops.count()).select(F.col("label").alias("g"), F.col("top").alias("root"), F.col("proof").alias("rest")))
    return rows.join(roots, "g").select(F.col("key").alias(key), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
                                        F.concat("proof", "rest").alias("proof"), "received_leaf")
