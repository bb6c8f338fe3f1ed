"""Applying a new run incrementally equals refolding every run."""

import copy

from fixturehouse import storage
from fixturehouse.plans.jobs import BRONZE_SCHEMAS, Warehouse
from tests import builders

RUN1, RUN2 = "2026-08-01T06:00:00Z", "2026-08-03T06:00:00Z"


def _second_run(spark):
    body = copy.deepcopy(builders.EVENT_BODY)
    body[0]["title"] = "Reds v Blues (moved)"
    body[0]["startTime"] = "2026-05-09T18:00:00Z"  # frozen: must not change
    body[0]["markets"][0]["bestBid"] = 0.4
    body[0]["markets"][0]["outcomePrices"] = ["0.4", "0.6"]  # frozen
    body[1]["volume"] = "much"  # withheld
    body += [{"id": "5", "series": [{"id": "12", "title": "Friendly"}]}]
    ev = [builders.event_call(21, RUN2, 0, ["1", "2", "3", "5"], body)]
    mk = [builders.market_call(22, RUN2, 0, 0, ["101", "102", "103", "201"], builders.DETAIL_BODY)]
    return builders.calls(spark, ev, mk)


def _state(wh):
    return {t: sorted(tuple(r) for r in wh.silver(t).drop("ingested_at").collect())
            for t in ("series", "events", "event_series", "markets")}


def test_incremental_equals_full(spark, tmp_path):
    ledger1, ids1, calls1 = builders.worked_example(spark)
    ledger = ledger1.unionByName(builders.ledger(spark, [(RUN2, builders.T0, None, "running")]))
    ids = ids1.unionByName(builders.id_lines(spark, RUN2, ["1", "2", "3"]))
    calls2 = _second_run(spark)

    inc = Warehouse(spark, str(tmp_path / "inc"))
    inc.land(ledger, ids, calls1, [RUN1])
    inc.apply_new_runs([RUN1])
    inc.land(ledger, ids, calls2, [RUN2])
    for table in BRONZE_SCHEMAS:  # only the new run's bronze is needed
        storage.retire_runs(spark, inc.root, f"bronze/{table}", [RUN1])
    stats = inc.apply_new_runs([RUN2])

    full = Warehouse(spark, str(tmp_path / "full"))
    full.land(ledger, ids, calls1, [RUN1])
    full.land(ledger, ids, calls2, [RUN2])
    full.refresh_silver()
    assert _state(inc) == _state(full)
    for table in ("quarantine", "refresh_stats"):
        assert sorted(map(tuple, inc.silver(table).collect())) == sorted(map(tuple, full.silver(table).collect())), table
    assert {r.entity_id for r in inc.silver("quarantine").collect()} == {"2"}
    assert {r.table_name: (r.rows_in, r.rows_quarantined, r.rows_inserted, r.rows_updated) for r in stats.collect()} == {
        "series": (3, 0, 1, 2), "events": (4, 1, 1, 2), "event_series": (4, 0, 1, 3), "markets": (4, 0, 0, 4)}

    events = {r.event_id: r for r in inc.silver("events").collect()}
    assert events["1"].title == "Reds v Blues (moved)"
    assert str(events["1"].game_start_time) == "2026-05-01 18:00:00"
    markets = {r.condition_id: r for r in inc.silver("markets").collect()}
    assert str(markets["0xa"].best_bid) == "0.400000" and markets["0xa"].outcome_prices is None


def test_cascade_delete_writes_reduced_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ledger, ids, calls = builders.worked_example(spark)
    wh.land(ledger, ids, calls, [RUN1])
    wh.refresh_silver()
    # event 3 ends 2026-05-03 and has no markets; events 1 and 2 have no end date
    got = {r.table_name: (r.rows_removed, r.rows_left) for r in wh.cascade_delete("2026-06-01T00:00:00Z").collect()}
    assert got == {"events": (1, 2), "markets": (0, 4), "event_series": (0, 3), "series": (0, 2)}
    assert sorted(r.event_id for r in wh.silver("events").collect()) == ["1", "2"]


def test_many_landings_are_one_scan_and_compact_into_one(spark, tmp_path):
    root, schema = str(tmp_path), spark.createDataFrame([], "run_id string, x long").schema
    for i in range(6):
        rows = spark.createDataFrame([(f"2026-08-0{i % 4 + 1}T06:00:00Z", 10 * i + k) for k in range(4)], schema)
        storage.write_runs(rows.repartition(2), root, "t", [f"2026-08-0{i % 4 + 1}T06:00:00Z"])
    def read(runs=None):
        return storage.read_runs(spark, root, "t", schema, runs)
    want = sorted((f"2026-08-0{i % 4 + 1}T06:00:00Z", 10 * i + k) for i in (2, 3, 4, 5) for k in range(4))
    assert sorted(map(tuple, read().collect())) == want
    assert read()._jdf.queryExecution().executedPlan().toString().count("Scan parquet") == 1
    assert {r.x for r in read(["2026-08-02T06:00:00Z"]).collect()} == {50, 51, 52, 53}
    assert len(storage.compact_runs(spark, root, "t", schema)) == 4
    assert sorted(map(tuple, read().collect())) == want and len(read().inputFiles()) == 4
    assert storage.compact_runs(spark, root, "t", schema) == []
