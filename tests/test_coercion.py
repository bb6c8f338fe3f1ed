"""Typing rules on hand-written payloads, including bad values."""

import json
from decimal import Decimal

from fixturehouse.operators import typed


def _type_markets(spark, payloads):
    rows = [("r1", str(p["id"]), None, "/markets", None, json.dumps(p), None) for p in payloads]
    raw = spark.createDataFrame(rows, "run_id string, market_id string, event_id string, source_endpoint string, "
                                      "ingested_at timestamp, raw_payload string, request_params string")
    good, bad = typed.typed_markets(raw)
    return {r.market_id: r for r in good.collect()}, sorted((r.entity_id, r.field) for r in bad.collect())


def test_amounts_flags_instants_and_lists(spark):
    good, bad = _type_markets(spark, [
        {"id": 0, "conditionId": "0x1", "volumeNum": 1.0000005, "volume24hr": "2.5e1", "active": " Yes ",
         "closed": "off", "acceptingOrders": "T", "negRisk": "0", "bestBid": "0.25",
         "createdAt": "2026-08-01T08:38:10+0530", "updatedAt": "2026-08-03 08:02:26+00",
         "endDate": "2026-05-03", "gameStartTime": "2026-08-03T08:02:26.123456Z",
         "outcomes": "[\"Yes\", \"No\"]", "outcomePrices": [0.5, "0.5"], "clobTokenIds": ""},
        {"id": 1, "volumeNum": None, "volume": "", "liquidityNum": 0, "liquidity": "7", "active": None},
    ])
    assert bad == []
    a = good["0"]
    assert a.volume == Decimal("1.000001")  # half-up at six places
    assert a.volume24hr == Decimal("25.000000")
    assert (a.active, a.closed, a.accepting_orders, a.neg_risk) == (True, False, True, False)
    assert a.best_bid == Decimal("0.250000") and a.best_ask == Decimal("0.000000")
    assert str(a.created_at) == "2026-08-01 03:08:10"
    assert str(a.updated_at) == "2026-08-03 08:02:26"
    assert str(a.end_date) == "2026-05-03 00:00:00"
    assert a.outcomes == ["Yes", "No"] and a.outcome_prices == ["0.5", "0.5"] and a.clob_token_ids is None
    b = good["1"]
    # null and '' are skipped, so the key falls back; an explicit 0 is kept
    assert b.volume == Decimal("0.000000") and b.liquidity == Decimal("0.000000")
    assert b.condition_id == "market_1" and b.active is False


def test_bad_values_are_quarantined_with_their_field(spark):
    good, bad = _type_markets(spark, [
        {"id": 5, "active": ""},
        {"id": 6, "volume24hr": "abc"},
        {"id": 7, "outcomes": "oops"},
        {"id": 8, "bestBid": 10000},
        {"id": 9, "createdAt": "April 25, 2026"},
        {"id": 10, "createdAt": "2026"},
        {"id": 11, "volumeNum": True},
        {"id": 12, "volumeNum": 1e15},
        {"id": 13, "closed": 1},
    ])
    assert good == {}
    assert bad == [("10", "createdAt"), ("11", "volumeNum"), ("12", "volumeNum"), ("13", "closed"), ("5", "active"),
                   ("6", "volume24hr"), ("7", "outcomes"), ("8", "bestBid"), ("9", "createdAt")]


def test_event_title_and_kickoff_fallback(spark):
    rows = [("r1", "1", "/events", None, json.dumps({"id": 1, "title": " \tPadded\t  ", "startTime": "",
                                                      "gameStartTime": "2026-05-02T12:00:00-03:00"}), None),
            ("r1", "2", "/events", None, json.dumps({"id": 2}), None)]
    raw = spark.createDataFrame(rows, "run_id string, event_id string, source_endpoint string, "
                                      "ingested_at timestamp, raw_payload string, request_params string")
    good, bad = typed.typed_events(raw)
    got = {r.event_id: r for r in good.collect()}
    assert bad.count() == 0
    assert got["1"].title == "\tPadded\t"  # spaces trimmed, tabs kept
    assert str(got["1"].game_start_time) == "2026-05-02 15:00:00"
    assert got["2"].title == "" and got["2"].volume == Decimal("0.000000")
