"""Analytical reports over bronze, silver and gold.

Per-key histories use windows partitioned by the entity key; each such
group holds at most one row per run, so its size is bounded by the number
of runs rather than by the data. Per-run top-k uses ``row_number() <= k``,
which Spark plans with a map-side group limit before the shuffle, so a run
holding most of the rows still ships only k rows per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturehouse.functions.json import json_kind, parse
from fixturehouse.operators.ranking import cut_batches, positions
from fixturehouse.sources.id_lists import BATCH_SIZE


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- markets over time -------------------------------------------------------

def market_volume_history(typed_markets: DataFrame) -> DataFrame:
    """Typed volumes and prices of every market in every run that landed it."""
    per_run = typed_markets.groupBy("condition_id", "run_id").agg(
        F.min_by(F.struct("volume", "volume24hr", "liquidity", "last_trade_price"), F.col("market_id")).alias("r")
    ).select("condition_id", "run_id", "r.*")
    prev = F.lag("volume").over(Window.partitionBy("condition_id").orderBy("run_id"))
    return per_run.withColumn("volume_change", (F.col("volume") - prev).cast("decimal(21,6)"))


def top_volume24hr_movers(history: DataFrame, k: int = 10) -> DataFrame:
    """Per run, the k markets whose 24-hour volume rose most since their last landing."""
    prev = F.lag("volume24hr").over(Window.partitionBy("condition_id").orderBy("run_id"))
    moves = history.withColumn("delta", (F.col("volume24hr") - prev).cast("decimal(21,6)")).where(
        F.col("delta").isNotNull())
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(F.col("delta").desc(), F.col("condition_id")))
    return moves.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "run_id", F.col("rank").cast("int"), "condition_id", "delta")


def _as_text(c):
    return F.when(F.col(c).isNull(), F.lit(None).cast("string")).otherwise(F.col(c).cast("string"))


def frozen_field_drift(state: DataFrame, latest: DataFrame, key: str, columns: list[str], entity_type: str) -> DataFrame:
    """Frozen silver columns that disagree with the latest typed row of each key."""
    s = state.select(key, *[F.col(c).alias(f"s_{c}") for c in columns])
    lt = latest.select(key, *[F.col(c).alias(f"l_{c}") for c in columns])
    j = s.join(lt, key)
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            _as_text(f"s_{c}").alias("silver_value"),
            _as_text(f"l_{c}").alias("latest_value"),
            (~F.col(f"s_{c}").eqNullSafe(F.col(f"l_{c}"))).alias("differs"),
        ) for c in columns
    ])
    ex = j.select(F.lit(entity_type).alias("entity_type"), F.col(key).alias("entity_id"), F.explode(cells).alias("c"))
    return ex.where("c.differs").select("entity_type", "entity_id", "c.column_name", "c.silver_value", "c.latest_value")


def latest_per_key(typed: DataFrame, key: str, tie: str | None = None) -> DataFrame:
    """The typed row of the latest run per key (ties to the smallest ``tie``)."""
    rest = [c for c in typed.columns if c != key]
    if tie:
        ranked = typed.groupBy(key, "run_id").agg(F.min_by(F.struct(*rest), F.col(tie)).alias("r"))
        return ranked.groupBy(key).agg(F.max_by(F.col("r"), F.col("run_id")).alias("r")).select(key, "r.*")
    return typed.groupBy(key).agg(F.max_by(F.struct(*rest), F.col("run_id")).alias("r")).select(key, "r.*")


# --- gold rollups --------------------------------------------------------------

def series_volume_rollup(summary: DataFrame) -> DataFrame:
    return summary.groupBy("series_title").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("market_count").cast("long").alias("markets"),
        F.sum("total_volume24hr").cast("decimal(38,6)").alias("total_volume24hr"),
        F.sum("total_volume").cast("decimal(38,6)").alias("total_volume"),
        F.max("total_volume24hr").alias("max_event_volume24hr"),
    )


def kickoff_day_volume(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("markets"),
        F.count_if(F.col("active") & ~F.col("closed")).alias("open_markets"),
        F.coalesce(F.sum("volume24hr"), F.lit(0)).cast("decimal(38,6)").alias("volume24hr"),
        F.coalesce(F.sum("total_volume"), F.lit(0)).cast("decimal(38,6)").alias("total_volume"),
    )


def spread_report(enriched: DataFrame) -> DataFrame:
    open_books = enriched.where(F.col("accepting_orders") & ~F.col("closed"))
    spread = (F.col("best_ask") - F.col("best_bid")).cast("decimal(11,6)")
    return open_books.select("condition_id", "best_bid", "best_ask", spread.alias("spread")).withColumn(
        "crossed", F.col("spread") < 0)


def outcome_price_check(markets: DataFrame) -> DataFrame:
    """Markets whose outcome prices do not parse, do not sum to one, or do not
    match the number of outcomes."""
    m = markets.where(F.col("outcome_prices").isNotNull())
    # summed with all their decimals and rounded once
    total = F.aggregate(
        "outcome_prices", F.lit(0).cast("decimal(38,18)"),
        lambda acc, x: (acc + x.try_cast("decimal(37,18)")).cast("decimal(38,18)")).cast("decimal(20,6)")
    n_out = F.when(F.col("outcomes").isNull(), F.lit(None)).otherwise(F.size("outcomes")).cast("int")
    r = m.select("condition_id", n_out.alias("n_outcomes"), F.size("outcome_prices").cast("int").alias("n_prices"),
                 total.alias("price_sum"))
    off = F.col("price_sum").isNull() | (F.abs(F.col("price_sum") - F.lit(1)) > F.lit(0.01).cast("decimal(3,2)"))
    return r.where(off | ~F.col("n_outcomes").eqNullSafe(F.col("n_prices")))


def duplicate_condition_keys(typed_markets: DataFrame) -> DataFrame:
    g = typed_markets.groupBy("condition_id").agg(
        F.sort_array(F.collect_set("market_id")).alias("market_ids"),
        F.count_distinct("run_id").alias("runs"),
    )
    return g.where(F.size("market_ids") > 1)


def approx_distinct_markets_by_series(typed_markets: DataFrame, links: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct condition keys per primary series."""
    primary = links.where(F.col("is_primary")).select("event_id", "series_id")
    j = typed_markets.select("event_id", "condition_id").join(primary, "event_id", "left")
    return j.groupBy("series_id").agg(F.approx_count_distinct("condition_id", rsd).alias("approx_markets"))


def volume24hr_quantiles_by_series(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of 24-hour volume per series title."""
    q = F.percentile_approx(F.col("volume24hr").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return enriched.groupBy("series_title").agg(q.alias("q")).select(
        "series_title", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


# --- payloads ----------------------------------------------------------------

def payload_key_survey(payloads: dict[str, DataFrame]) -> DataFrame:
    """Every top-level key of landed payloads with its JSON kinds and frequency."""
    parts = []
    for entity, df in payloads.items():
        m = F.try_variant_get(parse(F.col("raw_payload")), "$", "map<string,variant>")
        ex = df.select(F.explode(m).alias("key", "v"))
        parts.append(ex.select(F.lit(entity).alias("entity_type"), "key", json_kind(F.col("v")).alias("json_kind")))
    return _union(parts).groupBy("entity_type", "key", "json_kind").agg(F.count(F.lit(1)).alias("rows"))


def event_market_count_changes(raw_events: DataFrame) -> DataFrame:
    """Events whose number of distinct nested markets changed between landings."""
    p = parse(F.col("raw_payload"))
    arr = F.coalesce(F.try_variant_get(p, "$.markets", "array<variant>"), F.array().cast("array<variant>"))
    ids = F.filter(F.transform(arr, lambda m: F.try_variant_get(m, "$.id", "string")), lambda x: x.isNotNull())
    n = raw_events.select("event_id", "run_id", F.size(F.array_distinct(ids)).cast("int").alias("n"))
    prev = F.lag("n").over(Window.partitionBy("event_id").orderBy("run_id"))
    return n.withColumn("prev_n", prev).where(F.col("prev_n").isNotNull() & (F.col("prev_n") != F.col("n"))).select(
        "event_id", "run_id", "prev_n", "n")


def changed_since_previous(typed_events: DataFrame, key: str = "event_id") -> DataFrame:
    """Rows new or changed since the entity's previous typed row."""
    cols = [c for c in typed_events.columns if c not in ("run_id", key)]
    w = Window.partitionBy(key).orderBy("run_id")
    withprev = typed_events.select("run_id", key, *cols, *[F.lag(c).over(w).alias(f"p_{c}") for c in cols],
                                   F.lag("run_id").over(w).alias("_prev_run"))
    diffs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"p_{c}")), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    changed = F.when(F.col("_prev_run").isNull(), F.array(F.lit("*new*"))).otherwise(F.array_sort(diffs))
    out = withprev.select("run_id", key, changed.alias("changed_columns"))
    return out.where(F.size("changed_columns") > 0)


# --- runs ------------------------------------------------------------------------

def id_list_hygiene(event_ids: DataFrame, returned: DataFrame) -> DataFrame:
    distinct_ids = event_ids.select("run_id", "event_id").distinct()
    never = distinct_ids.join(returned, ["run_id", "event_id"], "left_anti").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("never_returned"))
    per_run = event_ids.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("event_id") == "").alias("blanks"),
        F.count_if((F.col("event_id") != "") & ~F.col("event_id").rlike("^[0-9]+$")).alias("non_numeric"),
        F.count_distinct("event_id").alias("_distinct"),
    )
    return per_run.join(never, "run_id", "left").select(
        "run_id", "ids", "blanks", "non_numeric", (F.col("ids") - F.col("_distinct")).alias("repeated"),
        F.coalesce("never_returned", F.lit(0)).cast("long").alias("never_returned"))


def failing_runs(event_ids: DataFrame, fetch_errors: DataFrame, threshold: float = 0.1) -> DataFrame:
    requested = event_ids.groupBy("run_id").agg(F.count_distinct("event_id").alias("requested"))
    failed = fetch_errors.where(F.col("entity_type") == "event").groupBy("run_id").agg(
        F.count_distinct("entity_id").alias("failed"))
    j = requested.join(failed, "run_id", "left").select(
        "run_id", "requested", F.coalesce("failed", F.lit(0)).cast("long").alias("failed"))
    j = j.withColumn("failure_rate", F.col("failed").cast("double") / F.col("requested").cast("double"))
    return j.where((F.col("requested") > 0) & (F.col("failure_rate") > threshold))


def run_duration_drift(ledger: DataFrame, raw_events: DataFrame) -> DataFrame:
    done = ledger.where(F.col("status") == "completed")
    events = raw_events.groupBy("run_id").agg(F.count(F.lit(1)).alias("events"))
    j = done.join(events, "run_id", "left").select(
        "run_id", "started_at",
        F.floor((F.unix_micros("completed_at") - F.unix_micros("started_at")) / F.lit(1_000_000)).cast("long")
        .alias("duration_s"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"))
    # The ledger has one row per run; this window orders runs, not data rows.
    prev = F.lag("events").over(Window.partitionBy(F.lit(0)).orderBy("started_at", "run_id"))
    return j.withColumn("prev_events", prev).select(
        "run_id", "duration_s", "events", "prev_events", (F.col("events") - F.col("prev_events")).alias("events_delta"))


def fetch_results(event_ids: DataFrame, raw_events: DataFrame, fetch_errors: DataFrame, overlay_details: DataFrame) -> DataFrame:
    """How every requested event and every market found in the answers came out of a fetch.

    An event that any request returned has landed; otherwise its error tells why not.
    A market that the detail pass lacks is kept as a fallback. ``volume24hr`` is that
    of the last batch with the market.
    """
    keys = ["run_id", "entity_id"]
    asked = event_ids.select("run_id", F.col("event_id").alias("entity_id")).distinct()
    landed = raw_events.select("run_id", F.col("event_id").alias("entity_id"), F.lit("landed").alias("_landed"))
    errors = fetch_errors.where(F.col("entity_type") == "event").select(*keys, "error_type")
    events = asked.join(landed, keys, "left").join(errors, keys, "left").select(
        "run_id", F.lit("event").alias("entity_type"), "entity_id", F.coalesce("_landed", "error_type").alias("result"),
        F.lit(None).cast("decimal(20,6)").alias("volume24hr"))
    markets = overlay_details.groupBy("run_id", F.col("market_id").alias("entity_id")).agg(
        F.max_by(F.struct("matched", "volume24hr"), "batch_id").alias("last"))
    return events.unionByName(markets.select(
        "run_id", F.lit("market").alias("entity_type"), "entity_id",
        F.when(F.col("last.matched"), "landed").otherwise("fallback").alias("result"), "last.volume24hr"))


def fallback_markets(ledger: DataFrame, overlay_details: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Market rows without detail and failed detail calls of every run of the ledger."""
    rows = overlay_details.groupBy("run_id").agg(
        F.count_if(~F.col("matched")).alias("fallbacks"), F.count(F.lit(1)).alias("market_rows"))
    failed = outcomes.where((F.col("entity_type") == "market") & (F.col("outcome") != "ok")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("failed_detail_calls"))
    return ledger.select("run_id").join(rows, "run_id", "left").join(failed, "run_id", "left").select(
        "run_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("fallbacks", "market_rows",
                                                                           "failed_detail_calls")])


def run_error_breakdown(fetch_errors: DataFrame) -> DataFrame:
    return fetch_errors.groupBy("run_id", "entity_type", "error_type").agg(
        F.count(F.lit(1)).alias("ids"),
        F.max("retry_count").cast("int").alias("max_retry_count"),
        F.sum("retry_count").cast("long").alias("total_retry_count"),
    )


def retry_plan(fetch_errors: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Dead-lettered event IDs of each run, sorted as text, in batches of ``size``."""
    ids = fetch_errors.where(F.col("entity_type") == "event").select("run_id", "entity_id").distinct()
    ranked = positions(ids, ["run_id"], ["entity_id"], F.substring("entity_id", 1, 4))
    return cut_batches(ranked, ["run_id"], "position", "entity_id", size)


def resumed_run_diff(first: DataFrame, last: DataFrame, entity_type: str, key: str) -> DataFrame:
    """Payloads a run's later pass changed, per entity fetched more than once.

    ``first`` / ``last`` hold (run_id, key, payload, copies) for the first and
    last arriving copy. Changed keys are the top-level keys whose JSON
    differs, compared after parsing.
    """
    j = first.join(last, ["run_id", key]).where(F.col("copies") > 1)
    a = F.try_variant_get(parse(F.col("first_payload")), "$", "map<string,variant>")
    b = F.try_variant_get(parse(F.col("last_payload")), "$", "map<string,variant>")
    am = F.transform_values(a, lambda k, v: F.to_json(v))
    bm = F.transform_values(b, lambda k, v: F.to_json(v))
    keys = F.array_distinct(F.concat(F.map_keys(am), F.map_keys(bm)))
    changed = F.array_sort(F.filter(keys, lambda k: ~F.element_at(am, k).eqNullSafe(F.element_at(bm, k))))
    out = j.select("run_id", F.lit(entity_type).alias("entity_type"), F.col(key).alias("entity_id"), "copies",
                   changed.alias("changed_keys"), "first_payload", "last_payload")
    return out.where(F.size("changed_keys") > 0)


def run_throughput(calls: DataFrame, landed: DataFrame, pause_s: int = 300) -> DataFrame:
    """Documents per minute of capture time and run. Gaps between calls of over
    ``pause_s`` seconds don't count. Gaps are added up hour by hour, then between
    hours, so that a long run is spread over many tasks."""
    times = calls.select("run_id", F.unix_micros("called_at").alias("t")).distinct().withColumn(
        "hour", F.floor(F.col("t") / 3_600_000_000))

    def counted(gap: Column) -> Column:
        return F.coalesce(F.when(gap <= pause_s * 1_000_000, gap), F.lit(0))

    in_hour = Window.partitionBy("run_id", "hour").orderBy("t")
    hours = times.withColumn("gap", counted(F.col("t") - F.lag("t").over(in_hour))).groupBy("run_id", "hour").agg(
        F.sum("gap").alias("gaps"), F.min("t").alias("first"), F.max("t").alias("last"))
    between = F.col("first") - F.lag("last").over(Window.partitionBy("run_id").orderBy("hour"))
    spans = hours.withColumn("gaps", F.col("gaps") + counted(between)).groupBy("run_id").agg(
        (F.sum("gaps") / 1_000_000).alias("capture_s"))
    documents = F.coalesce(F.col("raw_events") + F.col("raw_series") + F.col("raw_markets"), F.lit(0))
    return spans.join(landed, "run_id", "left").select(
        "run_id", documents.cast("long").alias("documents"), "capture_s",
        F.when(F.col("capture_s") > 0, documents * 60 / F.col("capture_s")).alias("documents_per_minute"))
