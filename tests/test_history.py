"""State after each run from change points, against merging the runs one by one."""

import copy
from datetime import datetime, timedelta

import pytest

from fixturehouse.operators import marts, reports
from fixturehouse.plans import runs
from fixturehouse.plans.bronze import Bronze
from fixturehouse.plans.jobs import Warehouse
from fixturehouse.sources.replay import Replay
from tests import builders

# Made-up runs: events change, lose markets and switch series; the third lands nothing.
RUNS = [f"2026-08-0{d}T06:00:00Z" for d in (1, 2, 3, 4, 5)]


def _bodies():
    first = copy.deepcopy(builders.EVENT_BODY)
    second = copy.deepcopy(first[:2])
    second[0]["series"][0]["title"] = "Premier League"
    second[0]["markets"] = second[0]["markets"][:1]
    second[0]["markets"][0] |= {"lastTradePrice": "0.25", "active": False}
    fourth = [{"id": "1", "title": "  Reds v Blues ", "series": [{"id": 10, "title": "Premier League"}, {"id": "11", "title": "Cup "}],
               "markets": [{"id": "900", "conditionId": "0xnew", "volumeNum": 3, "liquidityNum": 1000}]}]
    fifth = [{"id": "7", "title": "new", "endDate": "2026-08-05T06:00:00Z", "series": [{"id": "12"}],
              "markets": [{"id": "701", "conditionId": "0x7", "lastTradePrice": 0.5}]}]
    return [first, second, None, fourth, fifth]


@pytest.fixture(scope="module")
def bronze(spark):
    t0 = datetime(2026, 8, 1, 6)
    ledger = builders.ledger(spark, [(r, t0 + timedelta(days=i), t0 + timedelta(days=i, seconds=90.5) if i != 3 else None, "completed")
                                     for i, r in enumerate(RUNS)])
    lines = builders.id_lines(spark, RUNS[0], ["1", "2", "3", "4"]).union(builders.id_lines(spark, RUNS[1], ["1", "", "2"]))
    ev = [builders.event_call(10 + i, r, 0, ["1", "2"], body) for i, (r, body) in enumerate(zip(RUNS, _bodies())) if body]
    mk = [builders.market_call(2, RUNS[0], 0, 0, ["101", "102", "103", "201"], builders.DETAIL_BODY)]
    b = Bronze(ledger, lines, builders.calls(spark, ev, mk))
    for name in ("raw_events", "raw_series", "raw_markets"):  # parsed once for all tests
        setattr(b, f"{name}_v", getattr(b, f"{name}_v").cache())
    return b


def test_every_run_is_reported(bronze):
    rows = {r.run_id: tuple(r)[1:] for r in reports.fallback_markets(bronze.ledger, bronze.overlay_details, bronze.outcomes).collect()}
    assert rows == {RUNS[0]: (2, 4, 0), RUNS[1]: (2, 2, 0), RUNS[2]: (0, 0, 0), RUNS[3]: (1, 1, 0), RUNS[4]: (1, 1, 0)}


def test_fetch_from_a_replay(bronze, tmp_path, spark):
    wh = Warehouse(spark, str(tmp_path))
    wh.fetch(bronze.ledger, bronze.id_lines, Replay(bronze), RUNS[:2])
    got = {(r.run_id, r.entity_type, r.entity_id): (r.result, r.volume24hr) for r in wh.fetched(bronze.id_lines).collect()}
    assert got == {(RUNS[0], "event", i): ("landed", None) for i in "123"} | {(RUNS[0], "event", "4"): ("not_returned", None)} | {
        (RUNS[0], "market", i): r for i, r in {"101": ("landed", 75), "102": ("landed", 25), "103": ("fallback", 0), "201": ("fallback", 5)}.items()} | {
        (RUNS[1], "event", i): ("unknown", None) for i in ("1", "", "2")}
