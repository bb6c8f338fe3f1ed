"""Questions asked when published figures look wrong: which losses are still open,
which mart rows are stale, what late calls or a withdrawn run change, and when a
check of the quality gate began and ceased to fail.

Groups here are one entity's runs, never a table's rows, so none grows with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturehouse.functions import coerce
from fixturehouse.functions.json import parse
from fixturehouse.operators import typed
from fixturehouse.operators.history import versions

#: Seconds before a call whose other calls make up the load it met.
LOAD_WINDOW = 10


def dead_letter_recovery(errors: DataFrame, raw_events: DataFrame, details: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each fetch error with the last good lookup of its entity before it and the first
    one from its own run on; ``open_s`` is how long the loss stayed open, NULL if it still is."""
    entity = ["entity_type", "entity_id"]
    good = raw_events.select("run_id", F.lit("event").alias("entity_type"), F.col("event_id").alias("entity_id")).union(
        details.where("matched").select("run_id", F.lit("market"), "market_id"))
    rows = good.withColumn("error_type", F.lit(None).cast("string")).unionByName(errors.select("run_id", *entity, "error_type"))
    runs = rows.groupBy(*entity, "run_id").agg(F.max("error_type").alias("error_type"), F.bool_or(F.col("error_type").isNull()).alias("good"))
    line = Window.partitionBy(*entity).orderBy("run_id")
    found = F.when(F.col("good"), F.col("run_id"))
    runs = runs.select(
        "run_id", *entity, "error_type",
        F.last(found, True).over(line.rowsBetween(Window.unboundedPreceding, -1)).alias("previous_good_run_id"),
        F.first(found, True).over(line.rowsBetween(0, Window.unboundedFollowing)).alias("next_good_run_id"),
    ).where(F.col("error_type").isNotNull())
    started = ledger.select("run_id", F.col("started_at").alias("_from"))
    mended = ledger.select(F.col("run_id").alias("next_good_run_id"), F.col("started_at").alias("_to"))
    seconds = F.floor((F.unix_micros("_to") - F.unix_micros("_from")) / F.lit(1_000_000)).cast("long")
    return runs.join(started, "run_id", "left").join(mended, "next_good_run_id", "left").select(
        "run_id", *entity, "error_type", "previous_good_run_id", "next_good_run_id", seconds.alias("open_s"))


def throttling_by_load(calls: DataFrame, window: int = LOAD_WINDOW) -> DataFrame:
    """How many calls were throttled, by the number of other calls in the seconds before.

    Time is cut into stretches of ``window`` seconds. A stretch needs only itself and the
    one before, and holds one row per instant, so no window spans the whole table.
    """
    width = window * 1_000_000
    once = calls.groupBy("entity_type", "call_id").agg(F.min("called_at").alias("at"), F.min("status").alias("status"))
    instants = once.groupBy(F.unix_micros("at").alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == 429).alias("hit"))
    own = F.floor(F.col("at") / F.lit(width)).cast("long")
    placed = instants.select("*", own.alias("own"), F.explode(F.array(own, own + 1)).alias("stretch"))
    before = Window.partitionBy("stretch").orderBy("at").rangeBetween(-width, 0)
    loads = placed.withColumn("load", F.sum("n").over(before) - 1).where(F.col("own") == F.col("stretch"))
    g = loads.groupBy("load").agg(F.sum("n").alias("calls"), F.sum("hit").alias("throttled"))
    return g.select("load", "calls", "throttled", (F.col("throttled") / F.col("calls")).alias("throttled_share"))


def daily_traded_volume(history: DataFrame, enriched: DataFrame, ledger: DataFrame) -> DataFrame:
    """Volume traded per UTC day and series: the growth between two landings of a market,
    spread evenly over the time between them.

    A market's spans, one per run, stay in one row until they are cut into days. Days are
    then added up as they come, so no task keeps a row per market and day.
    """
    line = Window.partitionBy("condition_id").orderBy("run_id")
    at = history.join(ledger.select("run_id", "started_at"), "run_id").withColumn("_from", F.lag("started_at").over(line))
    spans = at.where(F.col("_from").isNotNull()).select(
        "condition_id", F.coalesce(F.col("volume_change").cast("double"), F.lit(0.0)).alias("change"),
        F.unix_micros("_from").alias("a"), F.unix_micros("started_at").alias("b"))
    last = F.to_date(F.timestamp_micros(F.when(F.col("b") > F.col("a"), F.col("b") - 1).otherwise(F.col("b"))))
    first = F.when(F.col("b") > F.col("a"), F.to_date(F.timestamp_micros("a"))).otherwise(last)
    span = F.struct(F.sequence(first, last).alias("days"), "a", "b", "change", F.lit(0).alias("markets"))
    per_market = spans.groupBy("condition_id").agg(F.collect_list(span).alias("spans"))
    titles = enriched.groupBy("condition_id", "series_title").agg(F.count(F.lit(1)).alias("copies"))
    # One more entry counts the market once on every day that its spans touch.
    zero = F.lit(0).cast("long")
    touched = F.struct(F.array_distinct(F.flatten("spans.days")).alias("days"), zero.alias("a"), zero.alias("b"),
                       F.lit(0.0).alias("change"), F.lit(1).alias("markets"))
    entries = per_market.join(titles, "condition_id", "left").select(
        "series_title", F.coalesce("copies", F.lit(1)).alias("copies"), F.inline(F.concat("spans", F.array(touched))))
    days = entries.select("series_title", "copies", "a", "b", "change", "markets", F.explode("days").alias("day"))
    start, end = (F.unix_micros(d.cast("timestamp")) for d in (F.col("day"), F.date_add("day", 1)))
    part = (F.least("b", end) - F.greatest("a", start)) / (F.col("b") - F.col("a"))
    part = F.when(F.col("b") > F.col("a"), F.col("change") * part).otherwise(F.col("change"))
    return days.groupBy("day", "series_title").agg(
        F.sum("markets").alias("markets"), F.sum(part * F.col("copies")).alias("traded"))


def stale_mart_rows(enriched: DataFrame, raw_events: DataFrame, raw_markets: DataFrame, merged: DataFrame) -> DataFrame:
    """Market mart rows that the latest landing of their event didn't bring again, and why.

    ``merged`` has the (run_id, condition_id) of every market row that went into silver.
    """
    latest = raw_events.groupBy("event_id").agg(F.max("run_id").alias("event_run_id"))
    values = merged.groupBy("condition_id").agg(F.max("run_id").alias("value_run_id"))
    reader = coerce.Fields(["id", "conditionId"])
    payload = F.col("payload_v") if "payload_v" in raw_markets.columns else parse(F.col("raw_payload"))
    landed = reader.stage(raw_markets.select(F.col("run_id").alias("event_run_id"), "market_id", payload.alias("_p")), "_p")
    landed = landed.select("event_run_id", "market_id", typed.condition_key(reader).alias("condition_id"))
    stale = enriched.select("condition_id", "market_id", "event_id", "volume24hr").join(latest, "event_id").join(
        merged.select(F.col("run_id").alias("event_run_id"), "condition_id"), ["event_run_id", "condition_id"], "left_anti")
    withheld = landed.select("event_run_id", "condition_id", F.lit(True).alias("_withheld")).distinct()
    rekeyed = landed.select("event_run_id", "market_id", F.lit(True).alias("_rekeyed")).distinct()
    reason = F.when(F.col("_withheld"), "withheld").when(F.col("_rekeyed"), "rekeyed").otherwise("unlisted")
    return (stale.join(withheld, ["event_run_id", "condition_id"], "left").join(rekeyed, ["event_run_id", "market_id"], "left")
            .join(values, "condition_id", "left")
            .select("condition_id", "event_id", reason.alias("reason"), "event_run_id", "value_run_id", "volume24hr"))


def gate_history(ledger: DataFrame, series: DataFrame, events: DataFrame, links: DataFrame, markets: DataFrame) -> DataFrame:
    """Every key that a check of the quality gate found after some run, with the run that
    broke it and the run that mended it (NULL if it still fails).

    Inputs are the rows of each run that merge into silver. Nothing leaves silver, so a
    missing parent is mended by its own first run, and an empty table by its first rows.
    Merging keeps keys unique, so duplicates never occur.
    """
    def firsts(rows: DataFrame, keys: list[str], name: str, *more: F.Column) -> DataFrame:
        return rows.groupBy(*keys).agg(F.min("run_id").alias(name), *more)

    def spells(rows: DataFrame, check: str, key: F.Column, start: str, end: F.Column) -> DataFrame:
        return rows.select(F.lit(check).alias("check_name"), key.cast("string").alias("key_value"), F.col(start).alias("broken_from"),
                           end.cast("string").alias("mended_by")).where("mended_by IS NULL OR mended_by > broken_from")

    never, known = F.lit(None), firsts(events, ["event_id"], "_event")
    placed = firsts(markets, ["condition_id"], "_from", F.min_by("event_id", "run_id").alias("event_id"))
    linked = firsts(links, ["event_id", "series_id"], "_from").join(known, "event_id", "left").join(
        firsts(series, ["series_id"], "_series"), "series_id", "left")
    both = F.when(F.col("_event").isNotNull() & F.col("_series").isNotNull(), F.greatest("_event", "_series"))

    # Primary links of an event: one more where a primary version starts, one less where it ends.
    primary = versions(links, ["event_id", "series_id"], [], ["is_primary"]).where("is_primary")
    steps = primary.select("event_id", F.inline(F.array(
        F.struct(F.col("since").alias("run_id"), F.lit(1).alias("step")), F.struct(F.col("until").alias("run_id"), F.lit(-1).alias("step")))))
    steps = steps.where(F.col("run_id").isNotNull()).groupBy("event_id", "run_id").agg(F.sum("step").alias("step"))
    line = Window.partitionBy("event_id").orderBy("run_id")
    several = steps.withColumn("several", F.sum("step").over(line) > 1)
    turns = several.withColumn("_was", F.coalesce(F.lag("several").over(line), F.lit(False))).where("several <> _was")
    turns = turns.withColumn("_end", F.lead("run_id").over(line)).where("several")

    tables = {"events": events, "markets": markets, "series": series}
    present = [ledger.select("run_id", F.lit(None).cast("string").alias("landed"), F.lit(name).alias("name")) for name in tables]
    present += [rows.select("run_id", F.col("run_id").alias("landed"), F.lit(name).alias("name")) for name, rows in tables.items()]
    present = reduce(DataFrame.union, present).groupBy("name").agg(F.min("run_id").alias("_from"), F.min("landed").alias("_landed"))
    return reduce(DataFrame.union, [
        *[spells(present.where(F.col("name") == name), f"{name}_not_empty", F.col("name"), "_from", F.col("_landed")) for name in tables],
        spells(known.where("event_id IS NULL"), "null_event_id", never, "_event", never),
        spells(placed.where("condition_id IS NULL"), "null_condition_id", never, "_from", never),
        spells(placed.join(known, "event_id", "left"), "orphan_markets", F.col("condition_id"), "_from", F.col("_event")),
        spells(linked, "orphan_links", F.concat_ws("|", "event_id", "series_id"), "_from", both),
        spells(turns, "multi_primary_events", F.col("event_id"), "run_id", F.col("_end")),
    ])


def differences(before: DataFrame, after: DataFrame, keys: list[str], ignore: tuple[str, ...] = ("ingested_at",)) -> DataFrame:
    """Keys that only one side has or whose values differ: ``change`` (added, removed or
    changed), ``changed_columns``, and the rows themselves as ``before`` and ``after``."""
    values = [c for c in before.columns if c not in keys and c not in ignore]
    sides = [df.select(*keys, F.struct(F.lit(True).alias("_here"), *values).alias(name)) for df, name in ((before, "before"), (after, "after"))]
    columns = F.filter(F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in sorted(values)]),
                       lambda c: c.isNotNull())
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(F.size("_columns") > 0, "changed")
    rows = sides[0].join(sides[1], keys, "full_outer").withColumn("_columns", columns).withColumn("change", change)
    return rows.where(F.col("change").isNotNull()).select(
        *keys, "change", F.when(F.col("change") == "changed", F.col("_columns")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        "before", "after")


def before_completion(calls: DataFrame, ledger: DataFrame) -> DataFrame:
    """The calls captured by the time their run was completed; all calls of open runs."""
    done = ledger.select("run_id", "completed_at")
    return calls.join(done, "run_id", "left").where("completed_at IS NULL OR called_at <= completed_at").select(*calls.columns)
