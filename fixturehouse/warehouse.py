"""Every report and job of the warehouse as a function of (spark, data_dir).

``data_dir`` holds the raw inputs as ``<name>.parquet``: ``run_ledger``,
``id_lists``, ``event_calls`` and ``market_calls``. Each function derives
what it needs (bronze, silver, gold) from those inputs lazily and returns a
DataFrame. Nothing is collected to the driver. The jobs that persist
tables are in :mod:`fixturehouse.plans.jobs`.
"""

from __future__ import annotations

import warnings
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturehouse import session, storage
from fixturehouse.operators import calls as calls_op
from fixturehouse.operators import audits, history, marts, quality, reports
from fixturehouse.plans import runs as runs_plan
from fixturehouse.plans.bronze import Bronze
from fixturehouse.plans.gold import Gold
from fixturehouse.plans.jobs import GateFailed, Warehouse, scratch_warehouse
from fixturehouse.plans.silver import Silver
from fixturehouse.sources import captures
from fixturehouse.sources.replay import Replay

# Events of silver that ended before this instant are retired by the cascade.
RETIRE_BEFORE = "2026-09-01T00:00:00Z"
# Bronze snapshots of runs started before this instant are dropped by retention.
RETAIN_FROM = "2026-10-01T00:00:00Z"
# The run that the withdrawal takes out unless told otherwise.
WITHDRAWN_RUN = "2026-09-04T06:00:00Z"

MARKET_FROZEN = ["market_id", "event_id", "question", "slug", "end_date", "game_start_time", "neg_risk",
                 "outcomes", "outcome_prices", "clob_token_ids", "created_at"]
EVENT_FROZEN = ["ticker", "slug", "description", "game_start_time", "end_date", "created_at", "neg_risk",
                "series_slug"]


class Layers:
    """Bronze, silver and gold of one input folder, built lazily and shared.

    With ``purpose``, rows are typed at once into a new folder of that name below the
    shared one. Reports that combine tables need it: lazy frames would parse and type
    the captures again for each use.
    """

    def __init__(self, spark: SparkSession, data_dir: str, purpose: str | None = None):
        session.prepare(spark)
        self.spark = spark
        self.bronze = Bronze.from_dir(spark, data_dir)
        self.silver = Silver.stored(self.bronze, session.scratch_dir(spark, purpose)) if purpose else Silver(self.bronze)
        self.gold = Gold(self.silver)


# --- requests and ID lists -----------------------------------------------------

def read_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's requested event IDs, cleaned, in list order."""
    return Layers(spark, data_dir).bronze.event_ids


def batch_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's requested IDs cut into request batches of at most 50."""
    return Layers(spark, data_dir).bronze.event_batches


def call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured lookup request classified by its final attempt."""
    return Layers(spark, data_dir).bronze.call_outcomes


def endpoint_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and endpoint: attempts by status class, and distinct requests."""
    return calls_op.endpoint_error_rates(Layers(spark, data_dir).bronze.calls)


def late_capture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls made more than an hour after their run started."""
    b = Layers(spark, data_dir).bronze
    return calls_op.late_captures(b.calls, b.ledger)


def id_list_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: blanks, non-numeric IDs, repeats and never-returned IDs."""
    b = Layers(spark, data_dir).bronze
    return reports.id_list_hygiene(b.event_ids, b.returned_event_ids)


# --- bronze ---------------------------------------------------------------------

def land_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze events: first-arriving copy per run and event ID."""
    return Layers(spark, data_dir).bronze.raw_events


def land_raw_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze series: first embedded copy per run and series ID."""
    return Layers(spark, data_dir).bronze.raw_series


def distinct_embedded_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedded series once per run, its first copy, with the copy count."""
    from fixturehouse.operators import unnest

    return unnest.distinct_series(Layers(spark, data_dir).bronze.series_copies)


def series_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose title or volumes differ between the copies embedded in one run."""
    return history.series_drift(Layers(spark, data_dir).bronze.series_copies)


def explode_nested_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets nested in each final event batch, tagged with their parent."""
    n = Layers(spark, data_dir).bronze.nested_markets
    return n.select("run_id", "batch_id", "market_id", "event_id", "payload", "ordinal")


def overlay_market_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested markets enriched with the detail pass, with its fallback rules."""
    return Layers(spark, data_dir).bronze.overlay_details


def land_raw_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze markets: latest overlaid payload per run, first parent kept."""
    return Layers(spark, data_dir).bronze.raw_markets


def land_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters: one per failed entity with its real cause, plus
    requested events that never came back."""
    return Layers(spark, data_dir).bronze.fetch_errors


def events_not_returned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested event IDs no successful response contained."""
    return Layers(spark, data_dir).bronze.events_not_returned()


def run_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each run would land in the four bronze tables (nothing written)."""
    b = Layers(spark, data_dir).bronze
    return b.counts_per_run(b.ledger)


def _landed(spark: SparkSession, data_dir: str, purpose: str) -> tuple[Warehouse, Layers]:
    lay = Layers(spark, data_dir)
    wh = scratch_warehouse(spark, purpose)
    b = lay.bronze
    run_ids = sorted(r[0] for r in b.ledger.select("run_id").collect())
    wh.land(b.ledger, b.id_lines, b.calls, run_ids)
    return wh, lay


def run_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest job: land every run of the ledger in a new warehouse below the
    shared checkpoint folder and report the rows each bronze table holds."""
    wh, _ = _landed(spark, data_dir, "run-ingest")
    return wh.bronze_counts()


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform job: land bronze, then type and merge every run into silver.
    Per run and table: rows in, quarantined, inserted and updated."""
    wh, _ = _landed(spark, data_dir, "silver-refresh")
    return wh.refresh_silver()


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish job: bronze, silver, gate, then both marts as new versions."""
    wh, _ = _landed(spark, data_dir, "gold-refresh")
    wh.refresh_silver()
    return wh.publish_gold()


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job for every run of the ledger; returns the final ledger."""
    lay = Layers(spark, data_dir)
    b = lay.bronze
    wh = scratch_warehouse(spark, "end-to-end")
    final = wh.run_all(b.ledger, b.id_lines, b.calls)
    return final.select("run_id", "started_at", "status", *runs_plan.COUNTERS)


def two_pass_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch job for every run of the ledger, rehearsed against what was captured:
    events, then their markets, landed in a new warehouse. Per requested event and
    found market: what came of it."""
    b = Layers(spark, data_dir).bronze
    wh = scratch_warehouse(spark, "two-pass-fetch")
    run_ids = sorted(r[0] for r in b.ledger.select("run_id").collect())
    wh.fetch(b.ledger, b.id_lines, Replay(b), run_ids)
    return wh.fetched(b.id_lines)


def bronze_retention(spark: SparkSession, data_dir: str, cut: str = RETAIN_FROM) -> DataFrame:
    """Retention job: land bronze, then hide whole runs started before ``cut``.
    Per bronze table: rows removed and rows left."""
    wh, _ = _landed(spark, data_dir, "bronze-retention")
    return wh.retire(cut)


def fallback_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: market rows written without detail, and failed detail calls."""
    b = Layers(spark, data_dir).bronze
    return reports.fallback_markets(b.ledger, b.overlay_details, b.outcomes)


def run_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, entity type and error type: IDs dead-lettered and retries."""
    return reports.run_error_breakdown(Layers(spark, data_dir).bronze.fetch_errors)


def retry_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """A re-fetch plan for the event IDs each run dead-lettered."""
    return reports.retry_plan(Layers(spark, data_dir).bronze.fetch_errors)


def failing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs where more than a tenth of requested events failed."""
    b = Layers(spark, data_dir).bronze
    return reports.failing_runs(b.event_ids, b.fetch_errors)


def payload_key_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level key of landed payloads with its JSON kinds and counts."""
    b = Layers(spark, data_dir).bronze
    return reports.payload_key_survey({"event": b.raw_events, "series": b.raw_series, "market": b.raw_markets})


def event_market_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose number of nested markets changed between landings."""
    return reports.event_market_count_changes(Layers(spark, data_dir).bronze.raw_events)


def resumed_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For runs that fetched an entity more than once (a resumed run), the
    payloads the later pass changed, with the top-level keys that differ."""
    b = Layers(spark, data_dir).bronze
    docs = b.event_docs.where(F.col("doc_id").isNotNull()).select(
        "run_id", F.col("doc_id").alias("event_id"), F.to_json("doc").alias("payload"),
        F.struct("called_at", "call_id", "pos").alias("arrival"))
    ev_first = docs.groupBy("run_id", "event_id").agg(
        F.min_by("payload", "arrival").alias("first_payload"), F.count(F.lit(1)).alias("copies"))
    ev_last = docs.groupBy("run_id", "event_id").agg(F.max_by("payload", "arrival").alias("last_payload"))
    from fixturehouse.operators import overlay as overlay_op

    mk = overlay_op.patched_payload(b.overlaid).select(
        "run_id", "market_id", F.to_json("payload_m").alias("payload"),
        F.struct("called_at", "call_id", "ordinal").alias("arrival"))
    mk_first = mk.groupBy("run_id", "market_id").agg(
        F.min_by("payload", "arrival").alias("first_payload"), F.count(F.lit(1)).alias("copies"))
    mk_last = mk.groupBy("run_id", "market_id").agg(F.max_by("payload", "arrival").alias("last_payload"))
    return reports.resumed_run_diff(ev_first, ev_last, "event", "event_id").unionByName(
        reports.resumed_run_diff(mk_first, mk_last, "market", "market_id"))


def bronze_retention_counts(spark: SparkSession, data_dir: str, cut: str = RETAIN_FROM) -> DataFrame:
    """Rows each bronze table would drop and keep when runs started before
    ``cut`` are removed (whole run partitions only)."""
    b = Layers(spark, data_dir).bronze
    old = b.ledger.select("run_id", (F.col("started_at") < F.lit(cut).cast("timestamp")).alias("old"))
    parts = []
    for name, df in (("raw_events", b.raw_events), ("raw_series", b.raw_series),
                     ("raw_markets", b.raw_markets), ("fetch_errors", b.fetch_errors)):
        j = df.select("run_id").join(old, "run_id", "left")
        parts.append(j.agg(
            F.count_if(F.coalesce("old", F.lit(False))).alias("rows_removed"),
            F.count_if(~F.coalesce("old", F.lit(False))).alias("rows_left"),
        ).select(F.lit(name).alias("table_name"), "rows_removed", "rows_left"))
    return quality._union(parts)


# --- silver -----------------------------------------------------------------------

def typed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed series typed into the fixed series schema."""
    return Layers(spark, data_dir).silver.typed_series


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events typed into the fixed event schema, bad rows withheld."""
    return Layers(spark, data_dir).silver.typed_events


def typed_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed markets typed into the fixed market schema, bad rows withheld."""
    return Layers(spark, data_dir).silver.typed_markets


def event_series_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's event-to-series links, the first element primary."""
    return Layers(spark, data_dir).silver.event_series_links


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed row withheld from silver and the field that made it bad."""
    return Layers(spark, data_dir, "quarantine-report").silver.quarantine


def silver_series_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current series after merging every run in order."""
    return Layers(spark, data_dir).silver.series_state


def silver_events_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current events after merging every run in order."""
    return Layers(spark, data_dir).silver.events_state


def silver_links_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current event-series links; links are never removed."""
    return Layers(spark, data_dir).silver.links_state


def silver_markets_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current markets after merging every run in order."""
    return Layers(spark, data_dir).silver.markets_state


def silver_refresh_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and silver table: rows in, quarantined, inserted and updated
    (computed without writing)."""
    return Layers(spark, data_dir, "silver-refresh-stats").silver.refresh_stats()


def market_volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, its volumes and prices in every run that landed it."""
    return reports.market_volume_history(Layers(spark, data_dir).silver.typed_markets)


def top_volume24hr_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the 10 markets whose 24-hour volume rose most."""
    return reports.top_volume24hr_movers(market_volume_history(spark, data_dir))


def duplicate_condition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition keys shared by more than one market ID anywhere in bronze."""
    return reports.duplicate_condition_keys(Layers(spark, data_dir).silver.typed_markets)


def changed_since_last_completed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events new or changed since the previous run that fetched them."""
    return reports.changed_since_previous(Layers(spark, data_dir).silver.typed_events)


def frozen_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frozen silver columns that disagree with the latest landed payload."""
    s = Layers(spark, data_dir, "frozen-field-drift").silver
    m = reports.frozen_field_drift(
        s.markets_state, reports.latest_per_key(s.typed_markets, "condition_id", tie="market_id"),
        "condition_id", MARKET_FROZEN, "market")
    e = reports.frozen_field_drift(
        s.events_state, reports.latest_per_key(s.typed_events, "event_id"), "event_id", EVENT_FROZEN, "event")
    return m.unionByName(e)


def approx_distinct_markets_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct markets per primary series across all landings."""
    s = Layers(spark, data_dir, "approx-distinct-markets-by-series").silver
    return reports.approx_distinct_markets_by_series(s.typed_markets, s.links_state)


def _silver_tables(s: Silver) -> dict:
    return {
        "series": (s.series_state, ["series_id"]),
        "events": (s.events_state, ["event_id"]),
        "markets": (s.markets_state, ["condition_id"]),
        "event_series": (s.links_state, ["event_id", "series_id"]),
    }


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by more than one row in the silver tables and marts."""
    lay = Layers(spark, data_dir, "duplicate-key-report")
    t = _silver_tables(lay.silver)
    t["market_enriched"] = (lay.gold.market_enriched, ["condition_id"])
    t["event_summary"] = (lay.gold.event_summary, ["event_id"])
    return quality.duplicate_key_report(t)


def null_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts in the required columns of the silver tables."""
    s = Layers(spark, data_dir, "null-key-report").silver
    return quality.null_key_report({
        "series": (s.series_state, ["series_id"]),
        "events": (s.events_state, ["event_id"]),
        "markets": (s.markets_state, ["condition_id", "event_id"]),
        "event_series": (s.links_state, ["event_id", "series_id"]),
    })


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose referenced parent row is missing."""
    s = Layers(spark, data_dir, "orphan-report").silver
    return quality.orphan_report(s.markets_state, s.events_state, s.links_state, s.series_state)


def multi_primary_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that end up with more than one primary series link."""
    return quality.multi_primary_events(Layers(spark, data_dir).silver.links_state)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate over silver: emptiness, keys, references and primary links."""
    s = Layers(spark, data_dir, "quality-gate").silver
    return quality.quality_gate(s.markets_state, s.events_state, s.links_state, s.series_state)


def cascade_delete_events(spark: SparkSession, data_dir: str, before: str = RETIRE_BEFORE) -> DataFrame:
    """Remove retired events with their markets and links from stored silver
    tables; returns the rows removed and left per table."""
    s = Layers(spark, data_dir, "cascade-delete-events").silver
    wh = scratch_warehouse(spark, "cascade")
    for table, df in (("series", s.series_state), ("events", s.events_state), ("event_series", s.links_state),
                      ("markets", s.markets_state)):
        storage.write(df, wh.root, f"silver/{table}")
    return wh.cascade_delete(before)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled row counts of the main bronze and silver tables."""
    lay = Layers(spark, data_dir, "layer-counts")
    b, s = lay.bronze, lay.silver
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in (("raw_events", b.raw_events), ("raw_markets", b.raw_markets), ("raw_series", b.raw_series),
                           ("events", s.events_state), ("markets", s.markets_state), ("series", s.series_state))]
    return quality._union(parts)


# --- gold ---------------------------------------------------------------------------

def market_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market mart: current markets with event and primary-series context."""
    return Layers(spark, data_dir, "market-enriched").gold.market_enriched


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event mart: one row per current event with counts, totals and maxima."""
    return Layers(spark, data_dir, "event-summary").gold.event_summary


def top_markets_by_volume24hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 markets with the highest 24-hour volume."""
    return marts.top_markets_by_volume24hr(market_enriched(spark, data_dir))


def top_events_by_volume24hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 events with the highest summed 24-hour volume."""
    return marts.top_events_by_volume24hr(event_summary(spark, data_dir))


def top_events_by_market_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 events with the most markets."""
    return marts.top_events_by_market_count(event_summary(spark, data_dir))


def most_concentrated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 events whose largest market holds the biggest volume share."""
    return marts.most_concentrated_events(event_summary(spark, data_dir))


def event_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume concentration in the largest market, for every event with volume."""
    return marts.event_concentration(event_summary(spark, data_dir))


def event_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of an event's summary with the runs it held from and to, as a stored table."""
    s = Layers(spark, data_dir, "event-summary-history").silver
    rows = history.event_summary_history(s.in_runs(s.mergeable_markets), s.in_runs(s.typed_events),
                                         s.in_runs(s.event_series_links), s.in_runs(s.typed_series))
    wh = scratch_warehouse(spark, "event-summary-history")
    storage.write(rows, wh.root, "gold/event_summary_history")
    return wh.gold("event_summary_history")


def closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's opening and closing price before kickoff, and the move between them."""
    lay = Layers(spark, data_dir, "closing-prices")
    return history.closing_prices(reports.market_volume_history(lay.silver.typed_markets), lay.gold.market_enriched, lay.bronze.ledger)


def series_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, markets and volumes per primary series title."""
    return reports.series_volume_rollup(event_summary(spark, data_dir))


def kickoff_day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market count and 24-hour volume per UTC kickoff day."""
    return reports.kickoff_day_volume(market_enriched(spark, data_dir))


def spread_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid-ask spread of every open market accepting orders."""
    return reports.spread_report(market_enriched(spark, data_dir))


def outcome_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets whose outcome prices do not parse or do not sum to one."""
    return reports.outcome_price_check(Layers(spark, data_dir).silver.markets_state)


def volume24hr_quantiles_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of 24-hour volume per series title."""
    return reports.volume24hr_quantiles_by_series(market_enriched(spark, data_dir))


# --- audits -----------------------------------------------------------------------------

def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetch error with the good lookups of its entity before and after it."""
    b = Layers(spark, data_dir).bronze
    return audits.dead_letter_recovery(b.fetch_errors, b.raw_events, b.overlay_details, b.ledger)


def throttling_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of throttled calls by the number of other calls in the ten seconds before."""
    return audits.throttling_by_load(Layers(spark, data_dir).bronze.calls)


def daily_traded_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume traded per UTC day and series title, from the growth between landings."""
    lay = Layers(spark, data_dir, "daily-traded-volume")
    return audits.daily_traded_volume(reports.market_volume_history(lay.silver.typed_markets), lay.gold.market_enriched, lay.bronze.ledger)


def stale_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market mart rows that the latest landing of their event no longer backs, and why."""
    lay = Layers(spark, data_dir, "stale-mart-rows")
    s = lay.silver
    return audits.stale_mart_rows(lay.gold.market_enriched, lay.bronze.raw_events, lay.bronze.raw_markets_v,
                                  s.in_runs(s.mergeable_markets).select("run_id", "condition_id"))


def quality_gate_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that failed the quality gate after some run, with the runs that broke and mended them."""
    lay = Layers(spark, data_dir, "quality-gate-offenders")
    s = lay.silver
    wh = scratch_warehouse(spark, "gate-history")
    # Each check needs keys alone, so the typed rows are derived once and only their keys kept.
    for table, rows, columns in (("series", s.typed_series, ["series_id"]), ("events", s.typed_events, ["event_id"]),
                                 ("links", s.event_series_links, ["event_id", "series_id", "is_primary"]),
                                 ("markets", s.mergeable_markets, ["condition_id", "event_id"])):
        storage.write(s.in_runs(rows).select("run_id", *columns), wh.root, f"keys/{table}")
    return audits.gate_history(lay.bronze.ledger, *[storage.read(spark, wh.root, f"keys/{t}") for t in ("series", "events", "links", "markets")])


def late_call_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose summary changes through calls captured after their run was completed."""
    lay = Layers(spark, data_dir, "late-call-restatement")
    b = lay.bronze
    in_time = Bronze(b.ledger, b.id_lines, audits.before_completion(b.calls, b.ledger))
    published = Gold(Silver.stored(in_time, session.scratch_dir(spark, "published"))).event_summary
    sides = {"published": "before", "restated": "after"}
    return audits.differences(published, lay.gold.event_summary, ["event_id"]).select(
        "event_id", "change", "changed_columns", *[F.col(f"{s}.market_count").alias(f"{n}_market_count") for n, s in sides.items()],
        *[F.col(f"{s}.total_volume24hr").alias(f"{n}_volume24hr") for n, s in sides.items()])


def withdraw_run(spark: SparkSession, data_dir: str, run_id: str = WITHDRAWN_RUN) -> DataFrame:
    """Take one run out of a stored warehouse; returns what that changed in every table."""
    wh, _ = _landed(spark, data_dir, "withdraw-run")
    with wh.typed_once():
        wh.refresh_silver()
        counts = wh.withdraw([run_id])
    try:
        wh.publish_gold()
    except GateFailed as failed:  # the marts stay, and the offending keys are listed beside them
        warnings.warn(str(failed), stacklevel=2)
    return counts


# --- run control ----------------------------------------------------------------------

def latest_open_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest run still marked running, if any."""
    return runs_plan.latest_open_run(captures.run_ledger(spark, data_dir))


def resume_open_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run to continue, or a new one from the current time, which the stored
    ledger then lists as running."""
    wh = scratch_warehouse(spark, "resume")
    ledger, chosen = runs_plan.open_run(spark, captures.run_ledger(spark, data_dir), datetime.now(timezone.utc))
    wh.write_ledger(ledger)
    return chosen


def complete_open_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger after closing every open run with its counters."""
    b = Layers(spark, data_dir).bronze
    wh = scratch_warehouse(spark, "complete")
    wh.write_ledger(b.ledger)
    wh.write_ledger(runs_plan.complete_runs(wh.ledger(), runs_plan.run_counters(b), "running"))
    return wh.ledger().select("run_id", "started_at", "status", *runs_plan.COUNTERS)


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents landed per minute of capture time, for every run with calls."""
    b = Layers(spark, data_dir).bronze
    return reports.run_throughput(b.calls, b.counts_per_run(b.ledger))


def run_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: duration, fetch counts, failure rate, and the silver and gold rows it left."""
    lay = Layers(spark, data_dir, "run-health-history")
    b, s = lay.bronze, lay.silver
    return history.run_health(b.ledger, runs_plan.run_counters(b), b.event_ids, s.in_runs(s.typed_series), s.in_runs(s.typed_events),
                              s.in_runs(s.event_series_links), s.in_runs(s.mergeable_markets))


def run_duration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run duration and change in landed events against the previous run."""
    b = Layers(spark, data_dir).bronze
    return reports.run_duration_drift(b.ledger, b.raw_events)


# --- streaming ------------------------------------------------------------------------

def _stream_paths(data_dir: str) -> tuple[str, str]:
    # A file stream source needs a folder or a glob; a one-name glob picks the
    # single table file itself.
    d = data_dir.rstrip("/")
    return f"{d}/{{event_calls.parquet}}", f"{d}/{{market_calls.parquet}}"


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest of the call tables into a new warehouse; after the
    stream drains, the rows each run holds in the four bronze tables."""
    from fixturehouse.plans.jobs import StoredBronze
    from fixturehouse.streaming.ingest import StreamIngest

    b = Layers(spark, data_dir).bronze
    root = session.scratch_dir(spark, "stream-ingest")
    job = StreamIngest(spark, root, b.ledger, b.id_lines)
    job.run(*_stream_paths(data_dir), checkpoint=f"{root}/_checkpoint")
    return Bronze.counts_per_run(StoredBronze(job.wh), b.ledger)


def stream_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request outcomes maintained from the call streams."""
    from fixturehouse.streaming.outcomes import StreamOutcomes

    root = session.scratch_dir(spark, "stream-outcomes")
    job = StreamOutcomes(spark, root)
    job.run(*_stream_paths(data_dir), checkpoint=f"{root}/_checkpoint")
    return job.result()


def stream_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen copy of each embedded series per run, kept as streaming state."""
    from fixturehouse.streaming.outcomes import StreamDistinctSeries

    root = session.scratch_dir(spark, "stream-series")
    job = StreamDistinctSeries(spark, root)
    job.run(*_stream_paths(data_dir), checkpoint=f"{root}/_checkpoint")
    return job.result()


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest that refreshes silver and the event mart after each
    micro-batch; returns the published event mart once the stream drains."""
    from fixturehouse.streaming.ingest import StreamIngest

    b = Layers(spark, data_dir).bronze
    root = session.scratch_dir(spark, "stream-gold")
    job = StreamIngest(spark, root, b.ledger, b.id_lines)

    failed: list[GateFailed] = []

    def refresh(_touched: list[str]) -> None:
        job.wh.refresh_silver()
        failed.clear()
        try:
            job.wh.publish_gold()
        except GateFailed as exc:  # the previous marts stay until a later batch mends it
            failed.append(exc)

    job.after_batch = refresh
    job.run(*_stream_paths(data_dir), checkpoint=f"{root}/_checkpoint")
    if failed:
        raise failed[0]
    return job.wh.gold("event_summary")
