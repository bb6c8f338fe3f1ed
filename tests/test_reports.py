"""Reports by value, on a few hand-made rows each."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from fixturehouse.operators import calls as calls_op
from fixturehouse.operators import quality, reports
from tests import builders

RUN = "2026-08-01T06:00:00Z"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_outcome_prices_are_summed_before_rounding(spark):
    m = spark.createDataFrame(
        [("exact", ["a", "b", "c"], ["0.3333333", "0.3333333", "0.3233333"]), ("off", ["a", "b"], ["0.5", "0.6"]),
         ("bad", ["a"], ["x"]), ("short", ["a", "b"], ["1"]), ("fine", ["a", "b"], ["0.5", "0.5"])],
        "condition_id string, outcomes array<string>, outcome_prices array<string>")
    got = {r.condition_id: r.price_sum for r in reports.outcome_price_check(m).collect()}
    assert got == {"off": Decimal("1.1"), "bad": None, "short": Decimal("1")}
    one = m.where("condition_id = 'exact'").withColumn("outcomes", F.array(F.lit("a")))
    assert reports.outcome_price_check(one).first().price_sum == Decimal("0.990000")


def test_only_a_fault_that_starts_with_timeout_is_one(spark):
    rows = [builders.event_call(i, RUN, i, ["1"], None, status=None, fault=f)
            for i, f in enumerate(["timeout after 30s", "Timeout", "reset", "unexpected KeyError: 1"])]
    got = calls_op.call_outcomes(builders.calls(spark, rows, []))
    assert {r.batch_id: r.outcome for r in got.collect()} == {0: "timeout", 1: "network", 2: "network", 3: "network"}


def test_throughput_leaves_out_long_pauses(spark):
    at = [0, 60, 360, 661, 7200]  # gaps of 60, 300, 301 and more seconds
    rows = [builders.event_call(i, RUN, i, ["1"], "[]", at=builders.T0 + timedelta(seconds=s)) for i, s in enumerate(at)]
    rows += rows[:2] + [builders.event_call(9, "alone", 0, ["1"], "[]")]
    landed = spark.createDataFrame([(RUN, 10, 1, 1, 5)], "run_id string, raw_events long, raw_series long, raw_markets long, fetch_errors long")
    assert _rows(reports.run_throughput(builders.calls(spark, rows, []), landed)) == [
        (RUN, 12, 360.0, 2.0), ("alone", 0, 0.0, None)]


def test_retry_batches_are_sorted_as_text(spark):
    ids = [str(i) for i in range(120)]
    errors = spark.createDataFrame([("r", "event", i) for i in ids + ids[:5]] + [("r", "market", "7")],
                                   "run_id string, entity_type string, entity_id string")
    got = reports.retry_plan(errors).orderBy("batch_no").collect()
    assert [x for b in got for x in b.ids] == sorted(ids) and [len(b.ids) for b in got] == [50, 50, 20]


def test_error_breakdown_adds_up_retries(spark):
    errors = spark.createDataFrame([("r", "event", "1", "5xx", 3), ("r", "event", "2", "5xx", 1), ("r", "market", "3", "404", 0)],
                                   "run_id string, entity_type string, entity_id string, error_type string, retry_count int")
    assert _rows(reports.run_error_breakdown(errors)) == [("r", "event", "5xx", 2, 3, 4), ("r", "market", "404", 1, 0, 0)]


def test_spread_covers_open_books_only(spark):
    m = spark.createDataFrame(
        [("a", 0.4, 0.5, True, False), ("crossed", 0.6, 0.5, True, False), ("closed", 0.1, 0.2, True, True),
         ("halted", 0.1, 0.2, False, False), ("empty", None, 0.2, True, False)],
        "condition_id string, best_bid double, best_ask double, accepting_orders boolean, closed boolean").select(
        "condition_id", F.col("best_bid").cast("decimal(10,6)"), F.col("best_ask").cast("decimal(10,6)"), "accepting_orders", "closed")
    got = {r.condition_id: (r.spread, r.crossed) for r in reports.spread_report(m).collect()}
    assert got == {"a": (Decimal("0.1"), False), "crossed": (Decimal("-0.1"), True), "empty": (None, None)}


def test_duplicate_condition_keys_list_their_markets(spark):
    typed = spark.createDataFrame([("r1", "c", "2"), ("r2", "c", "1"), ("r2", "d", "3")], "run_id string, condition_id string, market_id string")
    assert _rows(reports.duplicate_condition_keys(typed)) == [("c", ["1", "2"], 2)]


def test_events_with_two_primary_series_are_found(spark):
    links = spark.createDataFrame([("1", "a", True), ("1", "b", True), ("2", "a", True), ("2", "b", False)],
                                  "event_id string, series_id string, is_primary boolean")
    assert [r.event_id for r in quality.multi_primary_events(links).collect()] == ["1"]

