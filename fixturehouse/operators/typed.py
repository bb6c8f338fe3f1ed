"""Typing landed payloads into the fixed silver schemas.

Every field rule reports whether its value could be converted (see
:mod:`fixturehouse.functions.coerce`). A row with any bad field is withheld
from silver and listed, field by field, in the quarantine output instead of
failing the job; the good rows carry on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixturehouse.functions import coerce as c
from fixturehouse.functions.json import parse

SERIES_KEYS = ["id", "slug", "title", "seriesType", "recurrence", "active", "closed", "volume24hr", "volume",
               "liquidity", "createdAt", "updatedAt"]
EVENT_KEYS = ["id", "ticker", "slug", "title", "description", "startTime", "gameStartTime", "endDate",
              "createdAt", "updatedAt", "active", "closed", "negRisk", "volume", "seriesSlug"]
MARKET_KEYS = ["id", "_event_id", "conditionId", "question", "slug", "endDate", "gameStartTime", "volumeNum",
               "volume", "volume24hr", "liquidityNum", "liquidity", "active", "closed", "acceptingOrders",
               "negRisk", "outcomes", "outcomePrices", "clobTokenIds", "lastTradePrice", "bestBid", "bestAsk",
               "createdAt", "updatedAt"]

Spec = Callable[[c.Fields], list[c.TypedField]]
#: Keeps a frame that is read several times and returns what to read instead.
Keep = Callable[[DataFrame], DataFrame]


def series_fields(f: c.Fields) -> list[c.TypedField]:
    return [
        c.text("slug", f, "slug"),
        c.title("title", f, "title"),
        c.text("series_type", f, "seriesType"),
        c.text("recurrence", f, "recurrence"),
        c.flag("active", f, "active"),
        c.flag("closed", f, "closed"),
        c.amount("volume24hr", f, "volume24hr"),
        c.amount("volume", f, "volume"),
        c.amount("liquidity", f, "liquidity"),
        c.instant("created_at", f, "createdAt"),
        c.instant("updated_at", f, "updatedAt"),
    ]


def event_fields(f: c.Fields) -> list[c.TypedField]:
    return [
        c.text("ticker", f, "ticker"),
        c.text("slug", f, "slug"),
        c.title("title", f, "title"),
        c.text("description", f, "description"),
        c.instant("game_start_time", f, ["startTime", "gameStartTime"]),
        c.instant("end_date", f, "endDate"),
        c.instant("created_at", f, "createdAt"),
        c.instant("updated_at", f, "updatedAt"),
        c.flag("active", f, "active"),
        c.flag("closed", f, "closed"),
        c.flag("neg_risk", f, "negRisk"),
        c.amount("volume", f, "volume"),
        c.text("series_slug", f, "seriesSlug"),
    ]


def condition_key(f: c.Fields) -> F.Column:
    """A market's condition ID, or a key made of its own ID where that is missing."""
    cond = f.s("conditionId")
    return F.when(cond.isNull() | (cond == ""), F.concat(F.lit("market_"), f.s("id"))).otherwise(cond)


def market_fields(f: c.Fields) -> list[c.TypedField]:
    return [
        c.TypedField("condition_id", condition_key(f), F.lit(False), F.lit("conditionId"), F.lit(None)),
        c.text("market_id", f, "id"),
        c.text("event_id", f, "_event_id"),
        c.text("question", f, "question"),
        c.text("slug", f, "slug"),
        c.instant("end_date", f, "endDate"),
        c.instant("game_start_time", f, "gameStartTime"),
        c.amount("volume", f, ["volumeNum", "volume"]),
        c.amount("volume24hr", f, "volume24hr"),
        c.amount("liquidity", f, ["liquidityNum", "liquidity"]),
        c.flag("active", f, "active"),
        c.flag("closed", f, "closed"),
        c.flag("accepting_orders", f, "acceptingOrders"),
        c.flag("neg_risk", f, "negRisk"),
        c.json_list("outcomes", f, "outcomes"),
        c.json_list("outcome_prices", f, "outcomePrices"),
        c.json_list("clob_token_ids", f, "clobTokenIds"),
        c.amount("last_trade_price", f, "lastTradePrice", 10, 6),
        c.amount("best_bid", f, "bestBid", 10, 6),
        c.amount("best_ask", f, "bestAsk", 10, 6),
        c.instant("created_at", f, "createdAt"),
        c.instant("updated_at", f, "updatedAt"),
    ]


def type_rows(
    raw: DataFrame, keys: list[str], payload_keys: list[str], spec: Spec, entity_type: str,
    keep: Keep | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into (typed good rows, quarantine rows).

    ``raw`` has ``keys`` and ``raw_payload`` (or the already parsed
    ``payload_v``). Good rows hold ``keys`` and the
    spec's columns; quarantine rows hold run_id, entity_type, entity_id (the
    last key), field and raw_value for every bad field.
    """
    reader = c.Fields(payload_keys)
    payload = F.col("payload_v") if "payload_v" in raw.columns else parse(F.col("raw_payload"))
    parsed = reader.stage(raw.select(*keys, payload.alias("_p")), "_p")
    fields = spec(reader)
    names = [f.name for f in fields if f.name not in keys]
    problems = F.filter(
        F.array(*[F.when(f.bad, F.struct(f.key.alias("field"), f.raw.alias("raw_value"))) for f in fields]),
        lambda x: x.isNotNull(),
    )
    # The typed row is produced by a generator so the split below filters
    # its output: a filter over plain projections would be pushed beneath
    # them, copying every field expression into the condition.
    row = F.struct(*[f.value.alias(f.name) for f in fields if f.name not in keys], problems.alias("_bad"))
    typed = parsed.select(*keys, F.inline(F.array(row)))
    if keep is not None:  # good and bad rows then come from one typing pass
        typed = keep(typed)
    good = typed.where(F.size("_bad") == 0).select(*keys, *names)
    bad = typed.where(F.size("_bad") > 0).select(
        "run_id",
        F.lit(entity_type).alias("entity_type"),
        F.col(keys[-1]).alias("entity_id"),
        F.explode("_bad").alias("b"),
    ).select("run_id", "entity_type", "entity_id", "b.field", "b.raw_value")
    return good, bad


def typed_series(raw_series: DataFrame, keep: Keep | None = None) -> tuple[DataFrame, DataFrame]:
    return type_rows(raw_series, ["run_id", "series_id"], SERIES_KEYS, series_fields, "series", keep)


def typed_events(raw_events: DataFrame, keep: Keep | None = None) -> tuple[DataFrame, DataFrame]:
    return type_rows(raw_events, ["run_id", "event_id"], EVENT_KEYS, event_fields, "event", keep)


def typed_markets(raw_markets: DataFrame, keep: Keep | None = None) -> tuple[DataFrame, DataFrame]:
    good, bad = type_rows(raw_markets.drop("event_id"), ["run_id", "market_id"], MARKET_KEYS, market_fields,
                          "market", keep)
    cols = ["run_id", "condition_id", "market_id"] + [
        n for n in good.columns if n not in ("run_id", "condition_id", "market_id")
    ]
    return good.select(*cols), bad


def links(link_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split link rows into good links and quarantine rows.

    A series listed twice by one event is a defect; every link of that event
    is withheld for the run, and each repeated series is reported.
    """
    good = link_rows.where(~F.col("listed_twice")).select("run_id", "event_id", "series_id", "is_primary")
    bad = link_rows.where(F.col("copies") > 1).select(
        "run_id",
        F.lit("link").alias("entity_type"),
        F.concat_ws("|", "event_id", "series_id").alias("entity_id"),
        F.lit("series").alias("field"),
        F.to_json(F.col("series_id").cast("variant")).alias("raw_value"),
    )
    return good, bad
