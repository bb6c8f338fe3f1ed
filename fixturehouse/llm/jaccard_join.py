"""Similarity join of documents on their word n-grams, by prefix filtering.

The n-grams of a document are put in one global order, rare ones first. Two sets
that are similar enough share an n-gram within their first few, so only these
prefixes are joined. Length, positional and suffix filters thin out the pairs; what
is left is verified on the whole texts, once per pair.

What is wanted are connected components, so a large group of copies never gives
all its pairs: equal sets are one node; nodes are first compared with a few pivots
of their group; after that, only pairs from different components are."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fixturehouse.llm.batches import chosen_rows, map_texts, slices, stored, summed
from fixturehouse.llm.components import components
from fixturehouse.llm.word_hashes import mix, sequences, word_hashes

#: Counters that estimate how common n-grams are. They only order n-grams, so
#: collisions cost time and never a result.
COUNTERS = 1 << 17
#: Bits of the sketch that the suffix filter compares. Every n-gram of a set flips one, so
#: two sketches never differ in more bits than their sets do in n-grams.
SKETCH = 4096
#: Pivots that a node is compared with in each round, before all remaining pairs of
#: different components are compared. The first round joins most copies; the second
#: gives those around the threshold more chances to meet a similar one.
PIVOTS = (1, 16)
#: Keys of texts to fetch are broadcast up to this number (16 bytes each), else shuffled.
BROADCAST_ROWS = 1_000_000


def gram_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """The sorted set of n-gram hashes of each text; with fewer words, the whole
    sequence is one n-gram. Only A-Z are made small."""
    hashes, sizes = word_hashes([(t or "").encode().lower() for t in texts])
    grams, out, at = sequences(hashes, n), [], 0
    for size in sizes.tolist():
        if 0 < size < n:
            out.append(mix(sequences(hashes[at:at + size], size) + np.uint64(size)))
        else:
            out.append(np.unique(grams[at:at + max(size - n + 1, 0)]))
        at += size
    return out


def node_of(grams: np.ndarray) -> int:
    """One number for a set: documents with equal sets are one node."""
    return xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def sketch_of(grams: np.ndarray) -> np.ndarray:
    """SKETCH bits as 64-bit numbers: which ones an odd number of n-grams fall on."""
    odd = np.bincount((grams % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def prefix_size(size: int, percent: int) -> int:
    """How many of a set's first n-grams must be looked at to share one with every similar set."""
    return size - -(-percent * size // 100) + 1 if size else 0


def most_apart(sizes: Column, percent: int) -> Column:
    """How many n-grams two similar sets can hold that the other lacks."""
    return sizes - 2 * F.ceil(percent * sizes / F.lit(100 + percent) - 1e-9)


def describe(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(key, node, size, sketch, prefix) of every document."""
    def count(batch):
        total = np.zeros(COUNTERS)
        for part in slices([batch], 0):
            # n-grams across the ends of texts count too, which matters as little as collisions
            grams = sequences(word_hashes([(t or "").encode().lower() for t in part.column(0).to_pylist()])[0], n)
            total += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        return total

    common = summed(docs.select("text"), count, COUNTERS)

    def run(keys, texts):
        sets = gram_sets(texts, n)
        prefixes = []
        for s in sets:
            rare = np.lexsort((s, common[(s % np.uint64(COUNTERS)).astype(np.int64)]))[:prefix_size(len(s), percent)]
            prefixes.append(s[rare].view(np.int64))
        return [keys, list(map(node_of, sets)), list(map(len, sets)), list(map(sketch_of, sets)), prefixes]

    kind = docs.schema["key"].dataType.simpleString()
    return stored(map_texts(docs, ["key", "text"], run, f"key {kind}, node long, size long, sketch array<long>, prefix array<long>"))


def shared_grams(sets: DataFrame) -> DataFrame:
    """(gram, node, size, at) of the prefix n-grams that several nodes have. A
    document brings many prefix n-grams, so no single one holds many of the rows."""
    group = Window.partitionBy("gram")
    rows = sets.select("node", "size", F.posexplode("prefix").alias("at", "gram"))
    return stored(rows.withColumn("copy", F.lag("node").over(group.orderBy("node")) == F.col("node"))
                  .withColumn("several", F.min("node").over(group) < F.max("node").over(group))
                  .filter("several AND copy IS NOT TRUE").select("gram", "node", "size", "at"))


def pivot_pairs(grams: DataFrame, pivots: int, percent: int) -> DataFrame:
    """(a, b): every node with up to ``pivots`` others of different components. Each
    n-gram has one pivot for each of as many hashes; per hash, a node takes the pivot
    that it shares most n-grams with."""
    group = Window.partitionBy("gram")
    first = [F.min(F.struct(F.xxhash64("node", F.lit(i)), F.lit(i).alias("turn"), "node", "size", "component")).over(group) for i in range(pivots)]
    return (grams.withColumn("several", F.min("component").over(group) < F.max("component").over(group)).filter("several")
            .withColumn("pivots", F.array(*first)).select("node", "size", "component", F.explode("pivots").alias("p"))
            .filter("component <> p.component")
            .filter(percent * F.greatest("size", "p.size") <= 100 * F.least("size", "p.size"))
            .groupBy(F.col("node").alias("a"), F.col("p.turn").alias("turn"), F.col("p.node").alias("b")).agg(F.count("*").alias("n"))
            .groupBy("a", "turn").agg(F.max_by("b", F.struct("n", "b")).alias("b")).select("a", "b").distinct())


def bits_apart(x: str, y: str) -> Column:
    """The least number of n-grams that one of two sets has and the other lacks."""
    return F.expr(f"aggregate(zip_with({x}, {y}, (p, q) -> bit_count(p ^ q)), 0, (s, d) -> s + d)")


def folded(sketch: str) -> Column:
    """A quarter of the bits, each the parity of four. A node's sketch goes along with each of
    its n-grams, so it has to be short; the whole ones are compared once per pair."""
    part = SKETCH // 64 // 4
    return F.expr(f"transform(slice({sketch}, 1, {part}), (v, i) -> v ^ " + " ^ ".join(f"{sketch}[i + {k * part}]" for k in (1, 2, 3)) + ")")


def remaining_pairs(grams: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b): all pairs of nodes of different components that share a prefix n-gram
    and pass the length, positional and suffix filters."""
    group = Window.partitionBy("gram")
    open_ = (grams.withColumn("several", F.min("component").over(group) < F.max("component").over(group)).filter("several")
             .join(nodes.select("node", folded("sketch").alias("sketch")), "node"))
    x, y = open_.alias("x"), open_.alias("y")
    sizes = F.col("x.size") + F.col("y.size")
    rest = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    return (x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.node") < F.col("y.node"))
                   & (F.col("x.component") != F.col("y.component"))
                   & (percent * F.greatest("x.size", "y.size") <= 100 * F.least("x.size", "y.size"))
                   & (sizes - 2 * rest <= most_apart(sizes, percent))
                   & (bits_apart("x.sketch", "y.sketch") <= most_apart(sizes, percent)))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough. The suffix filter goes first: sets
    whose sketches differ too much can't be similar."""
    one = nodes.select(F.col("node").alias("a"), F.col("key").alias("key_a"), F.col("size").alias("size_a"), F.col("sketch").alias("sketch_a"))
    two = nodes.select(F.col("node").alias("b"), F.col("key").alias("key_b"), F.col("size").alias("size_b"), F.col("sketch").alias("sketch_b"))
    near = stored(pairs.join(one, "a").join(two, "b").filter(bits_apart("sketch_a", "sketch_b") <= most_apart(F.col("size_a") + F.col("size_b"), percent))
                  .select("a", "b", "key_a", "key_b"))
    ends = near.select(F.col("a").alias("node"), F.col("key_a").alias("key")).union(near.select("b", "key_b")).distinct()
    texts = stored(chosen_rows(docs, "key", ends, BROADCAST_ROWS).select("node", "text"))

    def compare(batches):
        for part in slices(batches, 2):
            a, b, left, right = (part.column(i) for i in range(4))
            pairs = list(zip(a.to_pylist(), b.to_pylist(), left.to_pylist(), right.to_pylist()))
            once = list({t for pair in pairs for t in pair[2:]})  # a pivot's text comes with many others
            sets = {t: (node_of(s), s) for t, s in zip(once, gram_sets(once, n))}
            kept = []
            for i, (x, y, one, two) in enumerate(pairs):
                (node, s), (other, t) = sets[one], sets[two]
                # rows of one key can have different texts: only those of the nodes count
                if node == x and other == y:
                    both = len(np.intersect1d(s, t, assume_unique=True))
                    if 100 * both >= percent * (len(s) + len(t) - both):
                        kept.append(i)
            yield pa.RecordBatch.from_arrays([a.take(pa.array(kept, pa.int64())), b.take(pa.array(kept, pa.int64()))], names=["a", "b"])

    return stored(near.select("a", "b").join(texts.select(F.col("node").alias("a"), F.col("text").alias("s")), "a")
                  .join(texts.select(F.col("node").alias("b"), F.col("text").alias("t")), "b").select("a", "b", "s", "t")
                  .mapInArrow(compare, "a long, b long"))


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, ``n_shingles`` (distinct word n-grams) and
    ``component_id``, the smallest key that links reach, its own included.

    Documents link when their sets of n-grams have a Jaccard similarity of at least
    ``percent`` / 100. A text of fewer than n words has its whole sequence as only
    n-gram; a text without words, or null, links with nothing. Rows that repeat a
    key are documents of their own; null keys are never the smallest."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    sets = describe(docs, n, percent)
    nodes = stored(sets.filter("size > 0").groupBy("node").agg(F.min("key").alias("key"), F.first("size").alias("size"), F.first("sketch").alias("sketch")))
    grams = shared_grams(sets)
    labels = nodes.select("node", F.col("node").alias("component")).limit(0)
    links = None
    for pivots in (*PIVOTS, 0):
        named = grams.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        pairs = pivot_pairs(named, pivots, percent) if pivots else remaining_pairs(named, nodes, percent)
        found = verified(pairs, nodes, docs, n, percent)
        links = found if links is None else links.union(found)
        labels = components(links)
    placed = nodes.join(labels, "node", "left").select("node", "key", F.coalesce("component", "node").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("key").alias("component_id"))
    ids = placed.join(smallest, "component").select("node", "component_id")
    return sets.join(ids, "node", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))
