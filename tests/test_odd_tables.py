"""Keys stay unique and invariants hold on the small tables with nulls,
repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from fixturehouse import warehouse

KEYS = {
    "call_outcomes": ["entity_type", "run_id", "batch_id", "sub_no"],
    "land_raw_events": ["run_id", "event_id"],
    "land_raw_series": ["run_id", "series_id"],
    "land_raw_markets": ["run_id", "market_id"],
    "land_fetch_errors": ["run_id", "entity_type", "entity_id"],
    "explode_nested_markets": ["run_id", "batch_id", "market_id"],
    "typed_markets": ["run_id", "market_id"],
    "silver_markets_state": ["condition_id"],
    "silver_events_state": ["event_id"],
    "event_summary": ["event_id"],
    "read_event_ids": ["run_id", "line_no"],
}


@pytest.fixture(scope="module")
def odd(test_data_dir):
    path = os.path.join(test_data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_unique(spark, odd, name):
    df = getattr(warehouse, name)(spark, odd)
    keys = KEYS[name]
    dup = df.groupBy(*[F.coalesce(F.col(k).cast("string"), F.lit("<null>")) for k in keys]).count().where("count > 1")
    assert dup.count() == 0


def test_market_counts_add_up(spark, odd):
    summary = warehouse.event_summary(spark, odd)
    enriched = warehouse.market_enriched(spark, odd)
    assert summary.agg(F.sum("market_count")).first()[0] == enriched.count()
