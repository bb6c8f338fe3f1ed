"""Histories, rollups and quality reports by value; all rows are made up for the tests."""

from datetime import timedelta
from decimal import Decimal as D

from pyspark.sql import functions as F

from fixturehouse.operators import marts, quality, reports
from tests import builders


def _set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len({repr(r) for r in rows})
    return {repr(r) for r in rows}


def _same(df, rows):
    assert _set(df) == {repr(r) for r in rows}


def test_volume_history_and_movers(spark):
    typed = spark.createDataFrame(
        [("a", "r1", "1", D(10), D(1)), ("a", "r2", "1", D(25), D(4)), ("a", "r2", "2", D(99), D(99)), ("a", "r4", "1", None, None),
         ("b", "r1", "3", D(5), D(7)), ("b", "r2", "3", D(5), D(10)), ("c", "r2", "4", D(1), D(50))],
        "condition_id string, run_id string, market_id string, volume decimal(20,6), volume24hr decimal(20,6)").withColumn(
        "liquidity", F.lit(None).cast("decimal(20,6)")).withColumn("last_trade_price", F.lit(None).cast("decimal(10,6)"))
    history = reports.market_volume_history(typed)
    got = {(r.condition_id, r.run_id): r.volume_change for r in history.collect()}
    assert got == {("a", "r1"): None, ("a", "r2"): 15, ("a", "r4"): None, ("b", "r1"): None, ("b", "r2"): 0, ("c", "r2"): None}
    movers = [(r.run_id, r["rank"], r.condition_id, int(r.delta)) for r in reports.top_volume24hr_movers(history, 2).orderBy("rank").collect()]
    assert movers == [("r2", 1, "a", 3), ("r2", 2, "b", 3)]  # a tie goes to the smaller key
    assert reports.top_volume24hr_movers(history, 1).count() == 1


def test_frozen_drift_tells_null_from_a_value(spark):
    schema = "id string, title string, flag boolean"
    state = spark.createDataFrame([("1", "old", None), ("2", None, True), ("3", "gone", True)], schema)
    latest = spark.createDataFrame([("1", "new", None), ("2", None, None)], schema)
    _same(reports.frozen_field_drift(state, latest, "id", ["title", "flag"], "event"),
          [("event", "1", "title", "old", "new"), ("event", "2", "flag", "true", None)])


def test_series_and_day_rollups(spark):
    summary = spark.createDataFrame([("L", 2, D(10), D(100)), ("L", 3, D(30), D(1)), (None, 1, D(5), D(5))],
                                    "series_title string, market_count long, total_volume24hr decimal(20,6), total_volume decimal(20,6)")
    got = {r.series_title: tuple(map(int, r[1:])) for r in reports.series_volume_rollup(summary).collect()}
    assert got == {"L": (2, 5, 40, 101, 30), None: (1, 1, 5, 5, 5)}
    enriched = spark.createDataFrame(
        [("2026-05-01 23:59:59", True, False, D(5), D(8)), ("2026-05-01 00:00:00", True, True, None, D(2)), ("2026-05-02 00:00:00", False, False, None, None),
         (None, True, False, D(1), D(1))], "t string, active boolean, closed boolean, volume24hr decimal(20,6), total_volume decimal(20,6)")
    got = {str(r.day): tuple(map(int, r[1:])) for r in reports.kickoff_day_volume(enriched.withColumn("event_time", F.to_timestamp("t"))).collect()}
    assert got == {"2026-05-01": (2, 1, 5, 10), "2026-05-02": (1, 0, 0, 0), "None": (1, 1, 1, 1)}


def test_estimates_by_series(spark):
    links = spark.createDataFrame([("1", "s", True), ("1", "other", False)], "event_id string, series_id string, is_primary boolean")
    typed = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "b"), ("2", "c")], "event_id string, condition_id string")
    _same(reports.approx_distinct_markets_by_series(typed, links), [("s", 2), (None, 1)])
    volumes = spark.createDataFrame([("L", float(i)) for i in range(1, 101)] + [("none", None)], "series_title string, volume24hr double")
    _same(reports.volume24hr_quantiles_by_series(volumes), [("L", 25.0, 50.0, 75.0), ("none", None, None, None)])


def test_payload_keys_and_market_counts(spark):
    rows = [("1", "r1", '{"id": 1, "markets": [{"id": "a"}, {"id": "a"}, {"x": 0}]}'), ("1", "r2", '{"id": "1", "markets": [{"id": "a"}]}'),
            ("1", "r3", '{"id": "1", "markets": [{"id": "a"}, {"id": 7}]}'), ("2", "r1", '{"id": "2"}'), ("2", "r3", '{"id": "2", "markets": null}')]
    raw = spark.createDataFrame(rows, "event_id string, run_id string, raw_payload string")
    _same(reports.event_market_count_changes(raw), [("1", "r3", 1, 2)])
    survey = {(r.entity_type, r.key): 0 for r in reports.payload_key_survey({"event": raw}).collect()}
    assert set(survey) == {("event", "id"), ("event", "markets")}
    assert sorted(r.rows for r in reports.payload_key_survey({"event": raw}).collect()) == [1, 1, 3, 4]


def test_changes_since_the_previous_landing(spark):
    typed = spark.createDataFrame([("r1", "1", "a", 1), ("r3", "1", "a", 1), ("r4", "1", "b", None), ("r4", "2", None, None)],
                                  "run_id string, event_id string, title string, n int")
    _same(reports.changed_since_previous(typed), [("r1", "1", ["*new*"]), ("r4", "1", ["n", "title"]), ("r4", "2", ["*new*"])])


def test_runs_that_fail_and_drift(spark):
    asked = spark.createDataFrame([("r1", str(i)) for i in range(10)] + [("r1", "0"), ("r2", "1"), ("r2", "2")], "run_id string, event_id string")
    errors = spark.createDataFrame([("r1", "event", "1"), ("r2", "event", "1"), ("r2", "market", "2")], "run_id string, entity_type string, entity_id string")
    _same(reports.failing_runs(asked, errors), [("r2", 2, 1, 0.5)])  # exactly a tenth is no failure
    t = builders.T0
    ledger = builders.ledger(spark, [("a", t, t + timedelta(seconds=90.9), "completed"), ("b", t + timedelta(hours=1), None, "running"),
                                     ("c", t + timedelta(hours=2), t + timedelta(hours=3), "completed")])
    landed = spark.createDataFrame([("a",), ("a",), ("b",)], "run_id string")
    _same(reports.run_duration_drift(ledger, landed), [("a", 90, 2, None, None), ("c", 3600, 0, 2, -2)])


def test_fallbacks_of_every_run(spark):
    ledger = builders.ledger(spark, [(r, builders.T0, None, "running") for r in ("r1", "r2")])
    details = spark.createDataFrame([("r1", True), ("r1", False), ("r1", False)], "run_id string, matched boolean")
    outcomes = spark.createDataFrame([("r1", "market", "5xx"), ("r1", "market", "ok"), ("r1", "event", "5xx")], "run_id string, entity_type string, outcome string")
    _same(reports.fallback_markets(ledger, details, outcomes), [("r1", 2, 3, 1), ("r2", 0, 0, 0)])


def test_resumed_runs_compare_parsed_payloads(spark):
    schema = "run_id string, event_id string, {}_payload string"
    first = spark.createDataFrame([("r", "1", '{"a": 1, "b": [1, 2]}'), ("r", "2", '{"a": 1}'), ("r", "3", '{"a": 1}')], schema.format("first"))
    last = spark.createDataFrame([("r", "1", '{"b": [2, 1], "a": 1, "c": null}', 2), ("r", "2", '{ "a":1 }', 3), ("r", "3", '{"a": 2}', 1)],
                                 schema.format("last") + ", copies long")
    assert [(r.entity_id, r.copies, r.changed_keys[0]) for r in reports.resumed_run_diff(first, last, "event", "event_id").collect()] == [("1", 2, "b")]


def test_gate_counts_what_each_report_lists(spark):
    events = spark.createDataFrame([("1",), ("1",), (None,)], "event_id string")
    markets = spark.createDataFrame([("a", "1"), ("b", "9"), (None, "1")], "condition_id string, event_id string")
    links = spark.createDataFrame([("1", "s", True), ("1", "t", True), ("8", "t", False)], "event_id string, series_id string, is_primary boolean")
    series = spark.createDataFrame([("s",)], "series_id string")
    _same(quality.duplicate_key_report({"events": (events, ["event_id"])}), [("events", "1", 2)])
    _same(quality.null_key_report({"markets": (markets, ["condition_id", "event_id"])}), [("markets", "condition_id", 1), ("markets", "event_id", 0)])
    orphans = {(r.table_name, r.missing_parent) for r in quality.orphan_report(markets, events, links, series).collect()}
    assert orphans == {("markets", "event"), ("event_series", "event"), ("event_series", "series")}
    got = {r.check_name: r.violations for r in quality.quality_gate(markets, events, links, series.limit(0)).collect()}
    assert got == {"events_not_empty": 0, "markets_not_empty": 0, "series_not_empty": 1, "null_event_id": 1, "null_condition_id": 1,
                   "duplicate_keys": 1, "orphan_markets": 1, "orphan_links": 3, "multi_primary_events": 1}
    assert not quality.mart_keys_unique(events, "event_id") and quality.mart_keys_unique(series, "series_id")


def test_top_events_order_ties_by_key_and_nulls_last(spark):
    rows = [("2", 5, D(7)), ("1", 5, D(7)), ("3", 9, None)]
    summary = spark.createDataFrame(rows, "event_id string, market_count long, total_volume24hr decimal(20,6)")
    for name in ("event_title", "series_title", "event_time", "total_volume", "avg_liquidity", "active_market_count", "accepting_orders_count"):
        summary = summary.withColumn(name, F.lit(None).cast("string"))
    assert [(r["rank"], r.event_id) for r in marts.top_events_by_volume24hr(summary).collect()] == [(1, "1"), (2, "2"), (3, "3")]
    assert [(r["rank"], r.event_id) for r in marts.top_events_by_market_count(summary, 2).collect()] == [(1, "3"), (2, "1")]
