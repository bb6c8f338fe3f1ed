"""Second-pass overlay: enrich nested markets with detail lookups.

The first pass returns markets nested in events; a second pass looks the
same markets up again for their 24-hour volume. Per base market of a batch:

* matched (the detail pass returned it): ``volume24hr`` is the detail value
  if truthy, else 0; ``volumeNum`` and ``liquidityNum`` are the detail value
  if truthy, else the base value when the base has the key (a JSON null
  stays null), else 0;
* unmatched (not returned, or its call failed): ``volume24hr`` keeps the
  base value when the key exists, else 0; the other two stay as in base.

Truthy follows the source's rules: null, 0, false and "" are false, the
string "0" is true. The payload is patched as a ``map<string, variant>``
so absent, JSON null, zero and "0" never collapse into one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturehouse.functions.json import field, json_kind, json_text, parse, truthy

OVERLAY_KEYS = ("volume24hr", "volumeNum", "liquidityNum")


def detail_documents(market_docs: DataFrame) -> DataFrame:
    """Latest detail per (run, batch, market) from final 'ok' market calls.

    Detail IDs the call never asked for are dropped; a repeated ID keeps its
    later position (sub-batch, then body position).
    """
    d = market_docs.where(F.col("doc_id").isNotNull() & F.array_contains("requested", F.col("doc_id")))
    doc = F.col("doc")
    return d.groupBy("run_id", "batch_id", F.col("doc_id").alias("market_id")).agg(
        F.max_by(
            F.struct(*[json_text(field(doc, k)).alias(f"d_{k}") for k in OVERLAY_KEYS]),
            F.struct("sub_no", "pos"),
        ).alias("d")
    ).select("run_id", "batch_id", "market_id", "d.*", F.lit(True).alias("matched"))


def _decimal(v):
    k = json_kind(v)
    return F.when(k.isin("number", "string"), F.try_variant_get(v, "$", "decimal(20,6)"))


def overlay(base: DataFrame, detail: DataFrame) -> DataFrame:
    """Apply the detail pass to the nested markets of each batch.

    ``base`` is :func:`fixturehouse.operators.unnest.nested_markets` output.
    Every base row survives (left join). Adds ``matched`` and the three
    chosen values as VARIANT (``v_*``).
    """
    j = base.join(detail, ["run_id", "batch_id", "market_id"], "left")
    matched = F.coalesce(F.col("matched"), F.lit(False))
    zero = F.parse_json(F.lit("0"))
    b = F.col("payload_v")
    bv = {k: field(b, k) for k in OVERLAY_KEYS}
    dv = {k: parse(F.col(f"d_{k}")) for k in OVERLAY_KEYS}
    v24 = F.when(matched, F.when(truthy(dv["volume24hr"]), dv["volume24hr"]).otherwise(zero)).otherwise(
        F.coalesce(bv["volume24hr"], zero)
    )

    def fallback(k):
        return F.when(matched, F.when(truthy(dv[k]), dv[k]).otherwise(F.coalesce(bv[k], zero))).otherwise(bv[k])

    out = j.select(
        "run_id", "batch_id", "market_id", "event_id", "ordinal", "call_id", "called_at", "payload_v",
        matched.alias("matched"),
        v24.alias("v_volume24hr"),
        fallback("volumeNum").alias("v_volumeNum"),
        fallback("liquidityNum").alias("v_liquidityNum"),
    )
    return out


def overlay_details(overlaid: DataFrame) -> DataFrame:
    """The overlay's chosen values as decimals, one row per base market."""
    return overlaid.select(
        "run_id", "batch_id", "market_id", "event_id", "matched",
        _decimal(F.col("v_volume24hr")).alias("volume24hr"),
        _decimal(F.col("v_volumeNum")).alias("volume_num"),
        _decimal(F.col("v_liquidityNum")).alias("liquidity_num"),
    )


def patched_payload(overlaid: DataFrame) -> DataFrame:
    """Base payload with ``_event_id`` added and the overlay keys set.

    Unmatched rows only gain ``volume24hr`` when the base lacks it. The
    patched payload stays a ``map<string, variant>`` (``payload_m``).
    """
    m = F.try_variant_get(F.col("payload_v"), "$", "map<string,variant>")
    matched = F.col("matched")
    event_v = F.col("event_id").cast("variant")
    replaced = F.when(matched, F.array(*[F.lit(k) for k in ("_event_id", *OVERLAY_KEYS)])).otherwise(
        F.array(F.lit("_event_id"), F.lit("volume24hr"))
    )
    kept = F.map_filter(m, lambda k, v: ~F.array_contains(replaced, k))
    added = F.when(
        matched,
        F.create_map(
            F.lit("_event_id"), event_v,
            F.lit("volume24hr"), F.col("v_volume24hr"),
            F.lit("volumeNum"), F.col("v_volumeNum"),
            F.lit("liquidityNum"), F.col("v_liquidityNum"),
        ),
    ).otherwise(F.create_map(F.lit("_event_id"), event_v, F.lit("volume24hr"), F.col("v_volume24hr")))
    return overlaid.withColumn("payload_m", F.map_concat(kept, added)).withColumn(
        "id_v", field(F.col("payload_v"), "id"))


def land_markets(patched: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """Bronze market rows: latest payload per run and market, first parent kept.

    Copies are compared as JSON text, which takes less room in the shuffle than
    a map of variants. With ``places``, the same markets without payloads, copies are
    chosen among those and no payload is shuffled; each then needs a run and batch.
    """
    arrival = F.struct("called_at", "call_id", "ordinal")
    texts = F.struct(F.to_json("payload_m").alias("payload"), F.to_json("id_v").alias("id"))
    first_parent = F.min_by("event_id", arrival).alias("event_id")
    if places is None:
        g = patched.groupBy("run_id", "market_id").agg(F.max_by(texts, arrival).alias("last"), first_parent)
    else:
        last = places.groupBy("run_id", "market_id").agg(F.max_by(F.struct("batch_id"), arrival).alias("at"), first_parent)
        last = last.select("run_id", "market_id", "at.batch_id", "event_id")
        g = patched.drop("event_id").join(last, ["run_id", "batch_id", "market_id"]).select(
            "run_id", "market_id", "event_id", texts.alias("last"))
    return g.select(
        "run_id", "market_id", "event_id",
        F.col("last.payload").alias("raw_payload"),
        F.concat(F.lit('{"id":'), F.col("last.id"), F.lit("}")).alias("request_params"),
        F.parse_json("last.payload").alias("payload_v"),
    )
