"""Gold marts and the top-k reports served from them.

``market_enriched``: every current market joined to its event and the
event's primary series. ``event_summary``: one row per event with market
counts, volume totals, mean liquidity and maxima; events without markets
get zeros. Markets are aggregated per event *before* the join, so the join
sees one row per event instead of one per market.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def primary_series(links: DataFrame, series: DataFrame) -> DataFrame:
    """(event_id, series_title) of each event's primary link(s)."""
    primary = links.where(F.col("is_primary")).select("event_id", "series_id")
    return primary.join(series.select("series_id", F.col("title").alias("series_title")), "series_id", "left").select(
        "event_id", "series_title"
    )


def market_enriched(markets: DataFrame, events: DataFrame, links: DataFrame, series: DataFrame) -> DataFrame:
    """Market mart: markets with a matching event, plus event and series context."""
    e = events.select(
        "event_id",
        F.col("title").alias("event_title"),
        F.col("game_start_time").alias("e_start"),
        F.col("end_date").alias("e_end"),
        F.col("neg_risk").alias("e_neg_risk"),
        F.col("series_slug").alias("e_series_slug"),
    )
    j = markets.join(e, "event_id").join(primary_series(links, series), "event_id", "left")
    return j.select(
        "condition_id",
        "market_id",
        "event_id",
        F.col("question").alias("market_question"),
        "event_title",
        "series_title",
        F.coalesce("game_start_time", "e_start", "e_end").alias("event_time"),
        "active",
        "closed",
        "accepting_orders",
        "volume24hr",
        F.col("volume").alias("total_volume"),
        "liquidity",
        "last_trade_price",
        "best_bid",
        "best_ask",
        "outcomes",
        "outcome_prices",
        F.col("e_neg_risk").alias("neg_risk"),
        F.col("e_series_slug").alias("series_slug"),
    )


def event_summary(markets: DataFrame, events: DataFrame, links: DataFrame, series: DataFrame) -> DataFrame:
    """Event mart: one row per event, including events with no markets."""
    per_event = markets.groupBy("event_id").agg(
        F.count("condition_id").alias("market_count"),
        F.count_if(F.col("active") & ~F.col("closed")).alias("active_market_count"),
        F.count_if(F.col("accepting_orders")).alias("accepting_orders_count"),
        F.sum("volume24hr").alias("total_volume24hr"),
        F.sum("volume").alias("total_volume"),
        F.avg("liquidity").alias("avg_liquidity"),
        F.max("volume24hr").alias("max_volume24hr"),
        F.max("liquidity").alias("max_liquidity"),
    )
    j = events.join(per_event, "event_id", "left").join(primary_series(links, series), "event_id", "left")

    def zero(name: str, dtype: str):
        return F.coalesce(F.col(name), F.lit(0).cast(dtype)).cast(dtype).alias(name)

    return j.select(
        "event_id",
        F.col("title").alias("event_title"),
        "series_title",
        F.coalesce("game_start_time", "end_date").alias("event_time"),
        zero("market_count", "bigint"),
        zero("active_market_count", "bigint"),
        zero("accepting_orders_count", "bigint"),
        zero("total_volume24hr", "decimal(30,6)"),
        zero("total_volume", "decimal(30,6)"),
        zero("avg_liquidity", "decimal(24,10)"),
        zero("max_volume24hr", "decimal(20,6)"),
        zero("max_liquidity", "decimal(20,6)"),
    )


def top_k(df: DataFrame, order: list, k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and one small
    merge; the rank window then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def top_markets_by_volume24hr(enriched: DataFrame, k: int = 25) -> DataFrame:
    return top_k(
        enriched,
        [F.col("volume24hr").desc_nulls_last(), F.col("condition_id").asc()],
        k,
        ["condition_id", "market_question", "event_title", "series_title", "event_time", "volume24hr",
         "total_volume", "liquidity", "last_trade_price", "best_bid", "best_ask", "active", "closed",
         "accepting_orders"],
    )


def top_events_by_volume24hr(summary: DataFrame, k: int = 20) -> DataFrame:
    return top_k(
        summary,
        [F.col("total_volume24hr").desc_nulls_last(), F.col("event_id").asc()],
        k,
        ["event_id", "event_title", "series_title", "event_time", "total_volume24hr", "total_volume",
         "avg_liquidity", "market_count", "active_market_count", "accepting_orders_count"],
    )


def top_events_by_market_count(summary: DataFrame, k: int = 20) -> DataFrame:
    return top_k(
        summary,
        [F.col("market_count").desc(), F.col("event_id").asc()],
        k,
        ["event_id", "event_title", "series_title", "event_time", "market_count", "active_market_count",
         "accepting_orders_count", "total_volume24hr", "total_volume"],
    )


def concentration_pct(largest: str, total: str):
    """``largest / total * 100`` rounded half away from zero to 2 places, exactly.

    Integral division of exact decimals (``div``) gives the rounded number of
    hundredths with no intermediate rounding: a fixed-scale quotient followed
    by ``round`` could round twice. ``total`` must be positive.
    """
    hundredths = F.expr(f"(abs({largest}) * 20000 + {total}) div (2 * {total})")
    signed = F.when(F.col(largest) < 0, -hundredths).otherwise(hundredths)
    return (signed.cast("decimal(36,0)") * F.lit(Decimal("0.01"))).cast("decimal(38,2)")


def event_concentration(summary: DataFrame) -> DataFrame:
    """Largest market's share of 24-hour volume for every event with volume."""
    s = summary.where(F.col("total_volume24hr") > 0)
    return s.select(
        "event_id", "market_count", "total_volume24hr", "max_volume24hr",
        concentration_pct("max_volume24hr", "total_volume24hr").alias("concentration_pct"),
    )


def most_concentrated_events(summary: DataFrame, k: int = 20) -> DataFrame:
    s = summary.where(F.col("total_volume24hr") > 0).withColumn(
        "concentration_pct", concentration_pct("max_volume24hr", "total_volume24hr")
    )
    return top_k(
        s,
        [F.col("concentration_pct").desc(), F.col("event_id").asc()],
        k,
        ["event_id", "event_title", "series_title", "event_time", "market_count", "total_volume24hr",
         "max_volume24hr", "concentration_pct"],
    )
