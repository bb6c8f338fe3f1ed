"""Data-quality checks over silver and the marts.

Parquet tables carry no key constraints, so the declared ones become checks
that return the offending rows (or counts of them). The gate runs every
check and passes only when none finds a violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_text(keys: list[str]):
    """A composite key as one text value, parts joined with ``|``."""
    return F.col(keys[0]) if len(keys) == 1 else F.concat_ws(KEY_SEPARATOR, *keys)


def duplicate_key_report(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """(table_name, key_value, rows) for non-NULL keys held by several rows."""
    parts = []
    for name, (df, keys) in tables.items():
        non_null = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        g = non_null.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        parts.append(g.select(F.lit(name).alias("table_name"), key_text(keys).alias("key_value"), "rows"))
    return _union(parts)


def null_key_report(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """(table_name, column_name, null_rows) for each required column."""
    parts = []
    for name, (df, cols) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols]))
        parts.append(counts.select(F.lit(name).alias("table_name"), stack.alias("s")).select(
            "table_name", "s.column_name", F.col("s.null_rows").cast("long").alias("null_rows")))
    return _union(parts)


def orphan_report(markets: DataFrame, events: DataFrame, links: DataFrame, series: DataFrame) -> DataFrame:
    """Silver rows whose referenced parent row is missing."""
    ev = events.select("event_id").distinct()
    se = series.select("series_id").distinct()
    m = markets.join(ev, "event_id", "left_anti").select(
        F.lit("markets").alias("table_name"), F.col("condition_id").alias("key_value"),
        F.lit("event").alias("missing_parent"))
    le = links.join(ev, "event_id", "left_anti").select(
        F.lit("event_series").alias("table_name"), key_text(["event_id", "series_id"]).alias("key_value"),
        F.lit("event").alias("missing_parent"))
    ls = links.join(se, "series_id", "left_anti").select(
        F.lit("event_series").alias("table_name"), key_text(["event_id", "series_id"]).alias("key_value"),
        F.lit("series").alias("missing_parent"))
    return _union([m, le, ls])


def multi_primary_events(links: DataFrame) -> DataFrame:
    """Events with more than one primary link, and those series sorted."""
    g = links.where(F.col("is_primary")).groupBy("event_id").agg(
        F.sort_array(F.collect_list("series_id")).alias("primary_series"))
    return g.where(F.size("primary_series") > 1)


def quality_gate(markets: DataFrame, events: DataFrame, links: DataFrame, series: DataFrame) -> DataFrame:
    """One row per check with its violation count and whether it passed."""

    def empty(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("check_name"), F.when(F.col("n") == 0, 1).otherwise(0).cast("long").alias("violations"))

    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")

    dups = duplicate_key_report({
        "series": (series, ["series_id"]),
        "events": (events, ["event_id"]),
        "event_series": (links, ["event_id", "series_id"]),
        "markets": (markets, ["condition_id"]),
    })
    orphans = orphan_report(markets, events, links, series)
    checks = [
        empty("events_not_empty", events),
        empty("markets_not_empty", markets),
        empty("series_not_empty", series),
        count_of("null_event_id", events.where(F.col("event_id").isNull())),
        count_of("null_condition_id", markets.where(F.col("condition_id").isNull())),
        count_of("duplicate_keys", dups),
        count_of("orphan_markets", orphans.where(F.col("table_name") == "markets")),
        count_of("orphan_links", orphans.where(F.col("table_name") == "event_series")
                 .select("key_value").distinct()),
        count_of("multi_primary_events", multi_primary_events(links)),
    ]
    out = _union(checks)
    return out.select("check_name", F.col("violations").cast("long"), (F.col("violations") == 0).alias("passed"))


def offending_keys(markets: DataFrame, events: DataFrame, links: DataFrame, series: DataFrame) -> DataFrame:
    """(check_name, key_value) of every row that a check of :func:`quality_gate` counts;
    a missing key is NULL. Empty tables have no keys to name."""
    dups = duplicate_key_report({
        "series": (series, ["series_id"]),
        "events": (events, ["event_id"]),
        "event_series": (links, ["event_id", "series_id"]),
        "markets": (markets, ["condition_id"]),
    })
    orphans = orphan_report(markets, events, links, series)
    market = F.col("table_name") == "markets"
    none = F.lit(None).cast("string").alias("key_value")
    return _union([df.select(F.lit(name).alias("check_name"), key) for name, df, key in (
        ("null_event_id", events.where(F.col("event_id").isNull()), none),
        ("null_condition_id", markets.where(F.col("condition_id").isNull()), none),
        ("duplicate_keys", dups, F.concat_ws("|", "table_name", "key_value").alias("key_value")),
        ("orphan_markets", orphans.where(market), "key_value"),
        ("orphan_links", orphans.where(~market).select("key_value").distinct(), "key_value"),
        ("multi_primary_events", multi_primary_events(links), F.col("event_id").alias("key_value")),
    )])


def mart_keys_unique(df: DataFrame, key: str) -> bool:
    """True when ``key`` is non-NULL and unique in ``df``."""
    bad = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) | F.col(key).isNull())
    return bad.isEmpty()
