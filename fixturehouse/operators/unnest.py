"""Unnesting returned documents: events, their embedded series and markets.

Order is data here. Every document carries its arrival order
``(called_at, call_id, body position)`` so "first" and "last" mean the same
thing however the captures are split into files or partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturehouse.functions.json import field, id_text, json_text


def _array(v, key: str | None = None):
    """Elements of an array value (the whole value, or a key of it); NULL otherwise."""
    target = v if key is None else field(v, key)
    return F.try_variant_get(target, "$", "array<variant>")


def documents(outcomes: DataFrame, entity_type: str) -> DataFrame:
    """Elements of final 'ok' bodies that are JSON arrays, one row each.

    Input is :func:`fixturehouse.operators.calls.classify` output. Adds
    ``pos`` (position in the body), ``doc`` (VARIANT) and ``doc_id`` (text).
    """
    ok = outcomes.where((F.col("entity_type") == entity_type) & (F.col("outcome") == "ok"))
    exploded = ok.select(
        "run_id", "batch_id", "sub_no", "call_id", "called_at", "requested",
        F.posexplode(_array(F.col("parsed"))).alias("pos", "doc"),
    )
    return exploded.withColumn("doc_id", id_text(F.col("doc")))


def _arrival(*extra: str):
    return F.struct("called_at", "call_id", "pos", *extra)


def land_events(event_docs: DataFrame, in_place: bool = False) -> DataFrame:
    """First-arriving copy of each event per run, as bronze rows.

    A partial aggregate (``min_by``) keeps one candidate per key and map
    task, so a hot key never piles up in one reducer. The document stays a
    VARIANT (``payload_v``) through the aggregate; ``raw_payload`` is its
    JSON text, produced once per landed row.

    With ``in_place``, copies are chosen by their place in the bodies and no document
    is shuffled. That reads ``event_docs`` twice, so their bodies should be kept parsed,
    and needs a run and batch for each.
    """
    docs = event_docs.where(F.col("doc_id").isNotNull())
    by_event = docs.groupBy("run_id", F.col("doc_id").alias("event_id"))
    if in_place:
        first = by_event.agg(F.min_by(F.struct("batch_id", "pos"), _arrival()).alias("at")).select("run_id", "event_id", "at.*")
        first = docs.select("run_id", "batch_id", "pos", F.col("doc").alias("payload_v")).join(first, ["run_id", "batch_id", "pos"])
    else:
        first = by_event.agg(F.min_by(F.col("doc"), _arrival()).alias("payload_v"))
    return first.select(
        "run_id", "event_id", "payload_v",
        json_text(F.col("payload_v")).alias("raw_payload"),
        F.concat(F.lit('{"id":'), json_text(field(F.col("payload_v"), "id")), F.lit("}")).alias("request_params"),
    )


def series_copies(event_docs: DataFrame) -> DataFrame:
    """Every series element embedded in an event document, in arrival order.

    Adds ``series_pos`` (array position), ``series`` (VARIANT) and
    ``series_id``. An absent, null, empty or non-array ``series`` yields none.
    """
    ex = event_docs.select(
        "run_id", "batch_id", "call_id", "called_at", "pos", "doc_id",
        F.posexplode(_array(F.col("doc"), "series")).alias("series_pos", "series"),
    )
    return ex.withColumn("series_id", id_text(F.col("series")))


def land_series(copies: DataFrame) -> DataFrame:
    """First copy of each series per run, as bronze rows."""
    first = copies.where(F.col("series_id").isNotNull()).groupBy("run_id", "series_id").agg(
        F.min_by(F.col("series"), _arrival("series_pos")).alias("payload_v")
    )
    return first.select("run_id", "series_id", "payload_v", json_text(F.col("payload_v")).alias("raw_payload"))


def distinct_series(copies: DataFrame) -> DataFrame:
    """First copy of each series per run with its title, slug and copy count."""
    s = F.col("series")
    g = copies.where(F.col("series_id").isNotNull()).groupBy("run_id", "series_id").agg(
        F.min_by(
            F.struct(
                F.trim(F.coalesce(F.try_variant_get(s, "$.title", "string"), F.lit(""))).alias("title"),
                F.try_variant_get(s, "$.slug", "string").alias("slug"),
            ),
            _arrival("series_pos"),
        ).alias("f"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.select("run_id", "series_id", "f.title", "f.slug", "copies")


def link_rows(raw_events: DataFrame) -> DataFrame:
    """Event-to-series links of each landed event, computed row by row.

    Input: bronze events (``run_id``, ``event_id``, ``raw_payload``). One row
    per distinct series of the event's ``series`` array with ``is_primary``
    (it is the first element), ``copies`` (how often the event lists it) and
    ``listed_twice`` (the event repeats some series). Each event row holds its
    whole array, so no shuffle is needed.
    """
    p = F.col("payload_v") if "payload_v" in raw_events.columns else F.try_parse_json(F.col("raw_payload"))
    ids = F.transform(F.coalesce(_array(p, "series"), F.array().cast("array<variant>")), lambda x: id_text(x))
    known = F.filter(ids, lambda x: x.isNotNull())
    rows = raw_events.select(
        "run_id", "event_id",
        F.try_element_at(ids, F.lit(1)).alias("_first"),
        known.alias("_ids"),
        (F.size(F.array_distinct(known)) < F.size(known)).alias("listed_twice"),
    )
    ex = rows.select("run_id", "event_id", "_first", "_ids", "listed_twice",
                     F.explode(F.array_distinct("_ids")).alias("series_id"))
    return ex.select(
        "run_id", "event_id", "series_id",
        F.coalesce(F.col("series_id") == F.col("_first"), F.lit(False)).alias("is_primary"),
        F.size(F.filter("_ids", lambda x: x == F.col("series_id"))).alias("copies"),
        "listed_twice",
    )


def nested_markets(event_docs: DataFrame, payloads: bool = True) -> DataFrame:
    """Markets nested in each final event batch, tagged with their parent.

    Within a batch, a repeated market ID keeps the last element in
    (document position, array position) order; ``ordinal`` is the 0-based
    rank of the market's first appearance. The groups here are bounded by
    the batch size, so the ordinal window is cheap. Without ``payloads``, only
    keys, parents and order are returned.
    """
    ex = event_docs.select(
        "run_id", "batch_id", "call_id", "called_at", "pos",
        F.col("doc_id").alias("event_id"),
        F.posexplode(_array(F.col("doc"), "markets")).alias("mpos", "m"),
    ).withColumn("market_id", id_text(F.col("m")))
    # Rows arrive hash-partitioned on (run, batch) from the final-attempt
    # step, which serves both the per-market dedup and the ordinal window.
    ex = ex.where(F.col("market_id").isNotNull())
    order = F.struct("pos", "mpos")
    kept = ["event_id", *([F.col("m").alias("payload_v")] if payloads else [])]
    g = ex.groupBy("run_id", "batch_id", "market_id").agg(
        F.max_by(F.struct(*kept), order).alias("last"),
        F.min(order).alias("first"),
        F.first("call_id").alias("call_id"),
        F.first("called_at").alias("called_at"),
    )
    w = F.dense_rank().over(Window.partitionBy("run_id", "batch_id").orderBy("first"))
    texts = ["last.payload_v", json_text(F.col("last.payload_v")).alias("payload")] if payloads else []
    return g.select(
        "run_id", "batch_id", "market_id", "last.event_id", *texts,
        (w - 1).cast("int").alias("ordinal"), "call_id", "called_at",
    )
