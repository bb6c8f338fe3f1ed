"""Gold: the two marts, built from silver."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from fixturehouse.operators import marts
from fixturehouse.plans.silver import Silver


class Gold:
    def __init__(self, silver: Silver):
        self.silver = silver

    @cached_property
    def market_enriched(self) -> DataFrame:
        s = self.silver
        return marts.market_enriched(s.markets_state, s.events_state, s.links_state, s.series_state)

    @cached_property
    def event_summary(self) -> DataFrame:
        s = self.silver
        return marts.event_summary(s.markets_state, s.events_state, s.links_state, s.series_state)
