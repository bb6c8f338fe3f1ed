"""Persisted jobs: repeatable landing, gated publishing, streaming equals batch."""

import copy
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fixturehouse.plans.bronze import Bronze
from fixturehouse.plans.jobs import GateFailed, TypedRows, Warehouse
from fixturehouse.streaming.outcomes import StreamDistinctSeries, StreamOutcomes
from tests import builders

RUN = "2026-08-01T06:00:00Z"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_relanding_a_run_adds_nothing(spark, tmp_path):
    ledger, ids, calls = builders.worked_example(spark)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = _rows(wh.land(ledger, ids, calls, [RUN]))
    events = _rows(wh.bronze("raw_events").select("run_id", "event_id", "raw_payload"))
    second = _rows(wh.land(ledger, ids, calls, [RUN]))
    assert first == second == [(RUN, 3, 2, 4, 1)]
    assert _rows(wh.bronze("raw_events").select("run_id", "event_id", "raw_payload")) == events


def test_gate_failure_keeps_gold(spark, tmp_path):
    ledger, ids, calls = builders.worked_example(spark)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.land(ledger, ids, calls, [RUN])
    wh.refresh_silver()
    wh.publish_gold()
    before = _rows(wh.gold("event_summary"))
    # a later run lists only series 11 for event 2, so event 2 ends with two primaries
    body = copy.deepcopy(builders.EVENT_BODY)
    body[1]["series"] = [{"id": "11", "title": "Cup"}]
    run2 = "2026-08-03T06:00:00Z"
    ledger2 = builders.ledger(spark, [(run2, builders.T0, None, "running")])
    calls2 = builders.calls(spark, [builders.event_call(11, run2, 0, ["1", "2", "3"], body)], [])
    wh.land(ledger.unionByName(ledger2), ids.unionByName(builders.id_lines(spark, run2, ["1", "2", "3"])),
            calls2, [run2])
    wh.refresh_silver()
    with pytest.raises(GateFailed, match="offending keys"):
        wh.publish_gold()
    assert _rows(wh.gold("gate_offenders")) == [("multi_primary_events", "2")]
    assert _rows(wh.gold("event_summary")) == before


def _split_calls(spark, tmp_path, parts=3):
    """The worked example's calls plus a stored copy and a late retry, written
    as several files per table so a stream sees them in pieces."""
    ev = [builders.event_call(1, RUN, 0, ["1", "2", "3", "4"], builders.EVENT_BODY),
          builders.event_call(1, RUN, 0, ["1", "2", "3", "4"], builders.EVENT_BODY),
          builders.event_call(5, RUN, 1, ["9"], None, status=None, fault="timeout after 30s"),
          builders.event_call(6, RUN, 1, ["9"], '{"error": "not found"}', attempt=1, status=404)]
    mk = [builders.market_call(2, RUN, 0, 0, ["101", "102", "103", "201"], builders.DETAIL_BODY)]
    ev_dir, mk_dir = tmp_path / "event_calls", tmp_path / "market_calls"
    for i, row in enumerate(ev):
        spark.createDataFrame([row], builders.EVENT_CALLS).write.parquet(str(ev_dir / f"p{i}"))
    for i, row in enumerate(mk):
        spark.createDataFrame([row], builders.MARKET_CALLS).write.parquet(str(mk_dir / f"p{i}"))
    return f"{ev_dir}/*/*.parquet", f"{mk_dir}/*/*.parquet", ev, mk


def test_stream_outcomes_and_series(spark, tmp_path):
    ev_glob, mk_glob, ev, mk = _split_calls(spark, tmp_path)
    batch = Bronze(builders.ledger(spark), builders.id_lines(spark, RUN, ["1"]), builders.calls(spark, ev, mk))
    o = StreamOutcomes(spark, str(tmp_path / "o"))
    o.run(ev_glob, mk_glob, checkpoint=str(tmp_path / "o" / "_cp"), max_files=1)
    assert _rows(o.result()) == _rows(batch.call_outcomes)
    s = StreamDistinctSeries(spark, str(tmp_path / "s"))
    s.run(ev_glob, mk_glob, checkpoint=str(tmp_path / "s" / "_cp"), max_files=1)
    from fixturehouse.operators import unnest

    expected = unnest.distinct_series(batch.series_copies).select("run_id", "series_id", "title", "slug")
    assert _rows(s.result()) == _rows(expected)


def test_runs_keep_their_counters_and_only_processed_ones_close(spark, tmp_path):
    ledger, ids, calls = builders.worked_example(spark)
    ledger = ledger.withColumn("status", F.lit("running")).withColumn("completed_at", F.lit(None).cast("timestamp"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    waiting = spark.createDataFrame([("2026-08-03T06:00:00Z", builders.T0)], "run_id string, started_at timestamp")
    wh.open_runs(waiting)
    wh.run_all(ledger, ids, calls)
    run2 = "2026-08-02T06:00:00Z"
    second = builders.ledger(spark, [(run2, builders.T0, None, "running")])
    more = builders.calls(spark, [builders.event_call(21, run2, 0, ["3"], [{"id": "3"}])], [])
    wh.run_all(second, builders.id_lines(spark, run2, ["3"]), more)
    rows = {r.run_id: (r.status, r.events_fetched, r.events_failed) for r in wh.ledger().collect()}
    assert rows == {RUN: ("completed", 3, 1), run2: ("completed", 1, 0), "2026-08-03T06:00:00Z": ("running", None, None)}


def test_resume_opens_a_run_only_when_none_is_open(spark):
    from datetime import datetime, timezone

    from fixturehouse.plans import runs

    now = datetime(2026, 9, 1, 8, 0, 5, tzinfo=timezone.utc)
    ledger, chosen = runs.open_run(spark, builders.ledger(spark), now)
    assert _rows(chosen) == [("2026-09-01T08:00:05Z", False)]
    assert {r.run_id: r.status for r in ledger.collect()} == {RUN: "completed", "2026-09-01T08:00:05Z": "running"}
    counted = builders.ledger(spark).withColumn("events_fetched", F.lit(3))
    assert {r.run_id: r.events_fetched for r in runs.open_run(spark, counted, now)[0].collect()} == {RUN: 3, "2026-09-01T08:00:05Z": None}
    again, chosen = runs.open_run(spark, ledger, now)
    assert _rows(chosen) == [("2026-09-01T08:00:05Z", True)] and again.count() == 2


def test_a_captured_fault_is_never_taken_for_a_broken_lookup(spark):
    from fixturehouse.operators.calls import BROKEN_OFF, call_outcomes

    rows = [builders.event_call(1, RUN, 0, ["1"], None, status=None, fault="unexpected end of stream"),
            builders.event_call(2, RUN, 1, ["1"], None, status=BROKEN_OFF, fault="unexpected KeyError")]
    assert {r.batch_id: r.outcome for r in call_outcomes(builders.calls(spark, rows, [])).collect()} == {0: "network", 1: "unknown"}


def test_counters_are_stored_while_runs_land(spark, tmp_path):
    from fixturehouse import storage

    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.land(*builders.worked_example(spark), [RUN], count=True)
    assert _rows(storage.read(spark, wh.root, "_staging/counters")) == [(RUN, 3, 4, 2, 1, 0)]


def test_landing_writes_each_document_once(spark, tmp_path):
    ledger, ids, calls = builders.worked_example(spark)
    Warehouse(spark, str(tmp_path)).land(ledger, ids, calls, [RUN])
    for table in ("raw_events", "raw_series", "raw_markets"):
        written = [str(p.relative_to(tmp_path)) for p in tmp_path.rglob("*.parquet") if table in p.parts and "manifest" not in p.parts]
        assert written and all(p.startswith(f"bronze/{table}/data/") for p in written)


def test_typed_rows_serve_refreshes_until_a_run_lands_again(spark):
    then = {"raw_series": set(), "raw_events": {("r1", "a"), ("r2", "b")}, "raw_markets": set()}
    rows = spark.createDataFrame([("r1", 1), ("r2", 2), (None, 3)], "run_id string, n int")
    typed = TypedRows(then)
    assert typed.of(then)("events", rows) is rows
    withdrawn = then | {"raw_events": {("r1", "a")}}
    assert typed.covers(withdrawn)
    assert _rows(typed.of(withdrawn)("events", rows.limit(0)).select("n")) == [(1,), (3,)]
    assert not typed.covers(then | {"raw_events": {("r1", "c")}})
    typed.release()


def _two_runs(spark):
    """The worked example in two runs, the first of which looked event 1 up twice."""
    run2 = "2026-08-03T06:00:00Z"
    again = [{"id": "1", "title": "second lookup", "markets": [{"id": "101", "conditionId": "0xa", "question": "asked again"}]}]
    ledger = builders.ledger(spark).unionByName(builders.ledger(spark, [(run2, builders.T0, None, "running")]))
    ids = builders.id_lines(spark, RUN, ["1", "2", "3", "4"]).unionByName(builders.id_lines(spark, run2, ["1", "7"]))
    late = [{"id": "7", "title": "only here", "markets": [{"id": "701", "conditionId": "0x7"}]}, {"id": "1", "title": "renamed"}]
    calls = builders.calls(spark, [builders.event_call(1, RUN, 0, ["1", "2", "3", "4"], builders.EVENT_BODY),
                                   builders.event_call(3, RUN, 1, ["1"], again), builders.event_call(4, run2, 0, ["1", "7"], late)],
                           [builders.market_call(2, RUN, 0, 0, ["101", "102", "103", "201"], builders.DETAIL_BODY)])
    return ledger, ids, calls, run2


@pytest.mark.parametrize("lost_batch", [False, True])
def test_kept_documents_land_as_before(spark, lost_batch):
    ledger, ids, calls, _ = _two_runs(spark)
    if lost_batch:  # a call without its batch still lands what it returned
        calls = calls.withColumn("batch_id", F.when(F.col("call_id") != 3, F.col("batch_id")))
    plain, kept = Bronze(ledger, ids, calls), Bronze(ledger, ids, calls)
    held = kept.hold()
    assert kept.in_place is not lost_batch
    for table in ("raw_events", "raw_series", "raw_markets"):
        assert _rows(getattr(kept, table).drop("ingested_at")) == _rows(getattr(plain, table).drop("ingested_at")), table
    held.unpersist()
