"""Reports that combine silver tables parse and type the captures once, then read typed rows."""

import pytest

from fixturehouse import warehouse
from tests import builders

COMBINED = [
    "quality_gate",
    "daily_traded_volume",
    "late_call_restatement",
    "frozen_field_drift",
    "volume24hr_quantiles_by_series",
    "run_health_history",
    "layer_counts",
    "stale_mart_rows",
    "closing_prices",
    "duplicate_key_report",
    "null_key_report",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("captures")
    ledger, ids, _ = builders.worked_example(spark)
    run = "2026-08-01T06:00:00Z"
    events = [builders.event_call(1, run, 0, ["1", "2", "3", "4"], builders.EVENT_BODY)]
    markets = [builders.market_call(2, run, 0, 0, ["101", "102", "103", "201"], builders.DETAIL_BODY)]
    for name, df in (("run_ledger", ledger), ("id_lists", ids), ("event_calls", spark.createDataFrame(events, builders.EVENT_CALLS)),
                     ("market_calls", spark.createDataFrame(markets, builders.MARKET_CALLS))):
        df.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def _typing_steps(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Generate inline(array(")


def test_lazy_rows_show_their_typing_step(spark, folder):
    assert _typing_steps(warehouse.typed_events(spark, folder)) == 1


@pytest.mark.parametrize("name", COMBINED)
def test_captures_are_not_typed_again(spark, folder, name):
    assert _typing_steps(getattr(warehouse, name)(spark, folder)) == 0
