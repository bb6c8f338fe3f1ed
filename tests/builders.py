"""Hand-built captures for tests: a tiny run ledger, ID list and calls.

All names, IDs and values here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

LEDGER = "run_id string, started_at timestamp, completed_at timestamp, status string"
ID_LINES = "run_id string, line_no bigint, line string"
EVENT_CALLS = ("call_id bigint, run_id string, batch_id bigint, attempt int, requested array<string>, "
               "called_at timestamp, status int, fault string, retry_after string, body string")
MARKET_CALLS = ("call_id bigint, run_id string, batch_id bigint, sub_no int, attempt int, "
                "requested array<string>, called_at timestamp, status int, fault string, retry_after string, "
                "body string")

T0 = datetime(2026, 8, 1, 6, 0, tzinfo=timezone.utc)

# The worked example: four requested events, three returned, one detail pass.
EVENT_BODY = [
    {"id": "1", "title": "  Reds v Blues ", "startTime": "2026-05-01T18:00:00Z", "negRisk": True,
     "series": [{"id": 10, "title": "League"}, {"id": "11", "title": "Cup"}],
     "markets": [
         {"id": "101", "conditionId": "0xa", "question": "Reds win?", "volumeNum": 500, "liquidityNum": 30,
          "active": True, "acceptingOrders": True, "outcomes": "[\"Yes\", \"No\"]",
          "gameStartTime": "2026-05-01 19:00:00+00"},
         {"id": "102", "conditionId": "", "question": "Draw?", "volume": "77.5", "liquidity": "9",
          "active": True, "closed": True, "outcomes": ["Yes", "No"]},
         {"id": "103", "conditionId": "0xc", "question": "Blues win?", "volume": "40.25", "liquidity": "15",
          "active": True}]},
    {"id": 2, "title": "Greens v Golds", "startTime": "", "gameStartTime": "2026-05-02T12:00:00-03:00",
     "series": [{"id": "10", "title": "League, later copy"}],
     "markets": [{"id": 201, "conditionId": "0xd", "question": "Greens win?", "volume24hr": 5}]},
    {"id": "3", "endDate": "2026-05-03"},
]
DETAIL_BODY = [
    {"id": 101, "volume24hr": 75, "volumeNum": 0, "liquidityNum": 60},
    {"id": "102", "volume24hr": 25},
    {"id": "999", "volume24hr": 1000},
]


def ledger(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [("2026-08-01T06:00:00Z", T0, T0 + timedelta(minutes=10), "completed")]
    return spark.createDataFrame(rows, LEDGER)


def id_lines(spark: SparkSession, run_id: str, ids: list[str], header: str = "﻿event_id") -> DataFrame:
    rows = [(run_id, 0, header)] + [(run_id, i + 1, v) for i, v in enumerate(ids)]
    return spark.createDataFrame(rows, ID_LINES)


def event_call(call_id, run_id, batch_id, requested, body, attempt=0, status=200, at=None, fault=None):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (call_id, run_id, batch_id, attempt, requested, at or T0 + timedelta(seconds=call_id), status,
            fault, None, text)


def market_call(call_id, run_id, batch_id, sub_no, requested, body, attempt=0, status=200, at=None, fault=None):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (call_id, run_id, batch_id, sub_no, attempt, requested, at or T0 + timedelta(seconds=call_id),
            status, fault, None, text)


def calls(spark: SparkSession, event_rows, market_rows) -> DataFrame:
    from fixturehouse.sources.captures import unify_calls

    return unify_calls(spark.createDataFrame(event_rows, EVENT_CALLS), spark.createDataFrame(market_rows, MARKET_CALLS))


def worked_example(spark: SparkSession, event_body=None, detail_body=None, detail_status=200):
    run = "2026-08-01T06:00:00Z"
    ev = [event_call(1, run, 0, ["1", "2", "3", "4"], event_body or EVENT_BODY)]
    mk = [market_call(2, run, 0, 0, ["101", "102", "103", "201"], detail_body or DETAIL_BODY,
                      status=detail_status)]
    return ledger(spark), id_lines(spark, run, ["1", "2", "3", "4"]), calls(spark, ev, mk)
