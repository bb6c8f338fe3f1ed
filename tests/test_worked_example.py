"""One run, end to end, with every value stated by hand."""

from decimal import Decimal

import pytest

from fixturehouse.operators import marts
from fixturehouse.plans.bronze import Bronze
from fixturehouse.plans.gold import Gold
from fixturehouse.plans.silver import Silver
from tests import builders


@pytest.fixture(scope="module")
def layers(spark):
    b = Bronze(*builders.worked_example(spark))
    s = Silver(b)
    return b, s, Gold(s)


def D(x):
    return Decimal(str(x)).quantize(Decimal("0.000001"))


def test_markets_follow_overlay_rules(layers):
    _, s, _ = layers
    rows = {r.condition_id: r for r in s.markets_state.collect()}
    assert set(rows) == {"0xa", "market_102", "0xc", "0xd"}
    assert (rows["0xa"].volume24hr, rows["0xa"].volume, rows["0xa"].liquidity) == (D(75), D(500), D(60))
    # the detail pass returned no volumeNum, so an injected 0 hides the string volume
    assert (rows["market_102"].volume24hr, rows["market_102"].volume, rows["market_102"].liquidity) == (D(25), D(0), D(0))
    assert (rows["0xc"].volume24hr, rows["0xc"].volume, rows["0xc"].liquidity) == (D(0), D("40.25"), D(15))
    # not returned by the detail pass: keeps its own volume24hr
    assert rows["0xd"].volume24hr == D(5)
    assert rows["0xa"].outcomes == ["Yes", "No"] and rows["market_102"].outcomes == ["Yes", "No"]


def test_event_times_and_series(layers):
    _, s, g = layers
    enriched = {r.condition_id: r for r in g.market_enriched.collect()}
    assert str(enriched["0xa"].event_time) == "2026-05-01 19:00:00"
    assert str(enriched["market_102"].event_time) == "2026-05-01 18:00:00"
    assert str(enriched["0xd"].event_time) == "2026-05-02 15:00:00"
    series = {r.series_id: r.title for r in s.series_state.collect()}
    assert series == {"10": "League", "11": "Cup"}
    links = sorted((r.event_id, r.series_id, r.is_primary) for r in s.links_state.collect())
    assert links == [("1", "10", True), ("1", "11", False), ("2", "10", True)]


def test_event_summary(layers):
    _, _, g = layers
    rows = {r.event_id: r for r in g.event_summary.collect()}
    e1, e2, e3 = rows["1"], rows["2"], rows["3"]
    assert (e1.event_title, e1.series_title, e1.market_count, e1.active_market_count, e1.accepting_orders_count) == \
        ("Reds v Blues", "League", 3, 2, 1)
    assert (e1.total_volume24hr, e1.total_volume, e1.avg_liquidity, e1.max_volume24hr, e1.max_liquidity) == \
        (D(100), D("540.25"), Decimal("25.0000000000"), D(75), D(60))
    assert (e2.series_title, e2.market_count, e2.total_volume24hr, str(e2.event_time)) == \
        ("League", 1, D(5), "2026-05-02 15:00:00")
    assert (e3.event_title, e3.series_title, e3.market_count, str(e3.event_time)) == \
        ("", None, 0, "2026-05-03 00:00:00")
    assert e3.total_volume24hr == D(0) and e3.avg_liquidity == 0


def test_dead_letters_and_top_k(layers):
    b, _, g = layers
    errors = [(r.entity_id, r.error_type, r.retry_count) for r in b.fetch_errors.collect()]
    assert errors == [("4", "not_returned", 0)]
    q1 = [r.condition_id for r in marts.top_markets_by_volume24hr(g.market_enriched).collect()]
    assert q1 == ["0xa", "market_102", "0xd", "0xc"]
    q3 = [(r.event_id, str(r.concentration_pct)) for r in marts.most_concentrated_events(g.event_summary).collect()]
    assert q3 == [("2", "100.00"), ("1", "75.00")]
    fallbacks = b.overlay_details.where("not matched").count()
    assert fallbacks == 2


def test_failed_detail_batch_falls_back(spark):
    b = Bronze(*builders.worked_example(spark, detail_body='{"error": "busy"}', detail_status=503))
    errs = {(r.entity_type, r.entity_id, r.error_type) for r in b.fetch_errors.collect()}
    assert {("market", m, "5xx") for m in ("101", "102", "103", "201")} <= errs
    assert b.overlay_details.where("matched").count() == 0
    assert b.raw_markets.count() == 4
