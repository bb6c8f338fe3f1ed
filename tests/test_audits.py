"""Audits against plain Python and hand-made rows; all rows are made up for the tests."""

import random
from datetime import datetime
from decimal import Decimal

from fixturehouse.operators import audits
from fixturehouse.plans.jobs import SILVER_SCHEMAS, Warehouse
from tests import builders
from tests.test_history import RUNS, bronze

DAYS = [datetime(2026, 8, d, 6) for d in (1, 2, 3, 4, 5)]


def _ledger(spark):
    return builders.ledger(spark, [(r, d, None, "running") for r, d in zip(RUNS, DAYS)])


def test_gate_history_equals_checks_after_each_run(spark):
    rng = random.Random(1)
    pick = lambda make, n: {(r, *make()) for r in RUNS[1:] for _ in range(rng.randint(0, n))}
    events = pick(lambda: (rng.choice("abcdef"),), 3)
    series = pick(lambda: (rng.choice("xyz"),), 1)
    links = {k: rng.random() < 0.6 for k in pick(lambda: (rng.choice("abcdefg"), rng.choice("xyz")), 6)}
    markets = {(r, m): rng.choice("abcdefgh") for r, m in pick(lambda: (rng.choice("123456789"),), 4)}
    spells, last = [], {}
    seen_e, seen_s, seen_l, seen_m = set(), set(), {}, {}
    for run in RUNS:
        seen_e |= {e for r, e in events if r == run}
        seen_s |= {s for r, s in series if r == run}
        seen_l |= {(e, s): p for (r, e, s), p in links.items() if r == run}
        seen_m = {m: e for (r, m), e in markets.items() if r == run} | seen_m  # the first parent stays
        bad = {(f"{n}_not_empty", n) for n, t in (("events", seen_e), ("series", seen_s), ("markets", seen_m)) if not t}
        bad |= {("orphan_markets", m) for m, e in seen_m.items() if e not in seen_e}
        bad |= {("orphan_links", f"{e}|{s}") for e, s in seen_l if e not in seen_e or s not in seen_s}
        bad |= {("multi_primary_events", e) for e, _ in seen_l if sum(p for (x, _), p in seen_l.items() if x == e) > 1}
        for key in bad - last.keys():
            last[key] = run
        spells += [(*key, last.pop(key), run) for key in last.keys() - bad]
    spells += [(*key, run, None) for key, run in last.items()]
    frame = lambda rows, columns: spark.createDataFrame(sorted(rows), columns)
    got = audits.gate_history(
        _ledger(spark), frame(series, "run_id string, series_id string"), frame(events, "run_id string, event_id string"),
        frame([(*k, p) for k, p in links.items()], "run_id string, event_id string, series_id string, is_primary boolean"),
        frame([(*k, e) for k, e in markets.items()], "run_id string, condition_id string, event_id string"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(spells, key=repr)
    assert len({s[0] for s in spells}) == 6


def test_dead_letter_recovery(spark):
    errors = [(RUNS[1], "event", "1", "timeout"), (RUNS[2], "event", "1", "not_returned"), (RUNS[3], "market", "1", "network"), (RUNS[0], "event", "", "unknown")]
    errors = spark.createDataFrame(errors, "run_id string, entity_type string, entity_id string, error_type string")
    events = spark.createDataFrame([(RUNS[0], "1"), (RUNS[2], "1"), (RUNS[4], "1")], "run_id string, event_id string")
    details = spark.createDataFrame([(RUNS[1], "1", True), (RUNS[1], "1", True), (RUNS[4], "1", False)], "run_id string, market_id string, matched boolean")
    got = {tuple(r) for r in audits.dead_letter_recovery(errors, events, details, _ledger(spark)).collect()}
    assert got == {(RUNS[1], "event", "1", "timeout", RUNS[0], RUNS[2], 86400), (RUNS[2], "event", "1", "not_returned", RUNS[0], RUNS[2], 0),
                   (RUNS[3], "market", "1", "network", RUNS[1], None, None), (RUNS[0], "event", "", "unknown", None, None, None)}


def test_daily_traded_volume(spark):
    rows = [("a", RUNS[0], None), ("a", RUNS[1], 24), ("a", RUNS[3], -48), ("b", RUNS[0], None), ("b", RUNS[1], 0), ("c", RUNS[2], None)]
    rows = spark.createDataFrame(rows, "condition_id string, run_id string, volume_change int")
    titles = spark.createDataFrame([("a", "League")], "condition_id string, series_title string")
    got = {(r.day.day, r.series_title): (r.markets, round(r.traded, 9)) for r in audits.daily_traded_volume(rows, titles, _ledger(spark)).collect()}
    assert got == {(1, "League"): (1, 18), (2, "League"): (1, 6 - 18), (3, "League"): (1, -24), (4, "League"): (1, -6), (1, None): (1, 0), (2, None): (1, 0)}
    midnight = builders.ledger(spark, [(RUNS[0], datetime(2026, 8, 1), None, "running"), (RUNS[1], datetime(2026, 8, 2), None, "running"),
                                       (RUNS[3], datetime(2026, 8, 2), None, "running")])
    got = {r.day.day: r.traded for r in audits.daily_traded_volume(rows.where("condition_id = 'a'"), titles, midnight).collect()}
    assert got == {1: 24, 2: -48}


def test_stale_mart_rows(spark):
    mart = [(c, m, e, Decimal(1)) for c, m, e in (("0xa", "1", "e"), ("0xb", "2", "e"), ("0xc", "3", "e"), ("market_4", "4", "e"), ("0xf", "5", "f"))]
    mart = spark.createDataFrame(mart, "condition_id string, market_id string, event_id string, volume24hr decimal(20,6)")
    events = spark.createDataFrame([(RUNS[0], "e"), (RUNS[1], "e"), (RUNS[0], "f")], "run_id string, event_id string")
    raw = [(RUNS[1], "1", '{"id": "1", "conditionId": "0xa"}'), (RUNS[1], "2", '{"id": 2, "conditionId": "0xb", "active": ""}'),
           (RUNS[1], "4", '{"id": "4", "conditionId": "0x4"}')]
    raw = spark.createDataFrame(raw, "run_id string, market_id string, raw_payload string")
    merged = [(RUNS[0], c) for c in ("0xa", "0xb", "0xc", "market_4", "0xf")] + [(RUNS[1], "0xa"), (RUNS[1], "0x4")]
    merged = spark.createDataFrame(merged, "run_id string, condition_id string")
    got = {r.condition_id: tuple(r)[2:5] for r in audits.stale_mart_rows(mart, events, raw, merged).collect()}
    assert got == {c: (why, RUNS[1], RUNS[0]) for c, why in (("0xb", "withheld"), ("0xc", "unlisted"), ("market_4", "rekeyed"))}


def test_differences(spark):
    old, new = (spark.createDataFrame(rows, "k string, b int, a string, ingested_at int") for rows in (
        [("same", None, "x", 1), ("gone", 1, "x", 1), ("other", None, "x", 1)], [("same", None, "x", 2), ("new", 1, None, 1), ("other", 2, None, 1)]))
    got = {(r.k, r.change, tuple(r.changed_columns)) for r in audits.differences(old, new, ["k"]).collect()}
    assert got == {("gone", "removed", ()), ("new", "added", ()), ("other", "changed", ("a", "b"))}


def test_calls_before_completion(spark):
    ledger = builders.ledger(spark, [(RUNS[0], DAYS[0], DAYS[1], "completed"), (RUNS[1], DAYS[1], None, "running")])
    calls = builders.calls(spark, [builders.event_call(i, r, 0, ["1"], [], at=at) for i, (r, at) in enumerate(
        [(RUNS[0], DAYS[1]), (RUNS[0], DAYS[2]), (RUNS[1], DAYS[4])])], [builders.market_call(9, RUNS[0], 0, 0, ["1"], [], at=DAYS[0])])
    assert {r.call_id for r in audits.before_completion(calls, ledger).collect()} == {0, 2, 9}


def test_withdrawn_run_leaves_no_trace(spark, bronze, tmp_path):
    with_, without = (Warehouse(spark, str(tmp_path / name)) for name in ("with", "without"))
    for wh, runs in ((with_, RUNS), (without, [r for r in RUNS if r != RUNS[0]])):
        wh.land(bronze.ledger, bronze.id_lines, bronze.calls, runs)
        wh.refresh_silver()
    counts = {r.table_name: tuple(r)[1:] for r in with_.withdraw([RUNS[0]]).collect()}
    for table in SILVER_SCHEMAS:
        rows = [sorted(map(repr, wh.silver(table).drop("ingested_at").collect())) for wh in (with_, without)]
        assert rows[0] == rows[1]
        assert counts[table][1] == len(rows[0]) == counts[table][0] - counts[table][2]
    assert counts["raw_events"] == (7, 4, 3, 0) and counts["events"][2] == 1 and counts["event_summary"][3] > 0
    assert all(r.rows_before == r.rows_after and not r.rows_removed + r.rows_changed for r in with_.withdraw([RUNS[0]]).collect())
