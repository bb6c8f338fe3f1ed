"""Live lookups through an injected transport (all responses are made up)."""

import json

from pyspark.sql import functions as F

from fixturehouse.operators import calls as calls_op
from fixturehouse.plans.jobs import Warehouse
from fixturehouse.sources import lookup
from tests import builders


def test_retries_follow_the_rules(spark):
    script = {
        "a": [(429, '{"error": "slow down"}', "0"), (200, json.dumps([{"id": "a"}]), None)],
        "b": [(503, "busy", None)] * 4,
        "c": [(404, '{"error": "not found"}', None)],
        "d": ["timeout", (200, "[", None)],
    }
    seen = {}

    def transport(endpoint, ids, timeout_s):
        key = ids[0]
        n = seen.get(key, 0)
        seen[key] = n + 1
        step = script[key][min(n, len(script[key]) - 1)]
        if step == "timeout":
            raise TimeoutError()
        return step

    batches = spark.createDataFrame(
        [("r1", i, None, [k]) for i, k in enumerate("abcd")], "run_id string, batch_id bigint, sub_no int, ids array<string>")
    got = lookup.lookup(batches, transport, "/events", partitions=1, sleep=lambda s: None).withColumn(
        "entity_type", F.lit("event"))
    out = {r.batch_id: (r.outcome, r.retry_count, r.documents) for r in calls_op.call_outcomes(got).collect()}
    assert out == {0: ("ok", 1, 1), 1: ("5xx", 3, 0), 2: ("404", 0, 0), 3: ("unknown", 1, 0)}


def test_two_pass_fetch_lands_events_markets_and_failures(spark, tmp_path):
    run = "2026-08-01T06:00:00Z"

    def transport(endpoint, ids, timeout_s):
        if "" in ids:
            raise ValueError("blank id")  # not a network error
        if endpoint == "/events":
            body = [e for e in builders.EVENT_BODY if str(e["id"]) in ids]
        else:
            body = [m for m in builders.DETAIL_BODY if str(m["id"]) in ids]
        return 200, json.dumps(body), None

    ids = ["1", "2", "4"] + [f"gone{i}" for i in range(47)] + ["", "3"]  # the second batch holds the blank
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.fetch(builders.ledger(spark), builders.id_lines(spark, run, ids), transport, [run],
             partitions=2, sleep=lambda s: None)
    assert {r.event_id for r in wh.bronze("raw_events").collect()} == {"1", "2"}
    volumes = {r.market_id: json.loads(r.raw_payload).get("volume24hr") for r in wh.bronze("raw_markets").collect()}
    assert set(volumes) == {"101", "102", "103", "201"} and volumes["101"] == 75
    errors = {r.entity_id: r.error_type for r in wh.bronze("fetch_errors").collect()}
    assert errors["3"] == errors[""] == "unknown" and errors["4"] == "not_returned" and len(errors) == 50
