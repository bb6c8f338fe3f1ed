"""Silver: typed, merged current state of series, events, links and markets.

Runs are applied in ``run_id`` order (text order is time order). On a key
match only the mutable columns change; the rest stay as first inserted, so
kickoffs and outcome prices freeze. Rows that fail typing, markets whose
condition key is carried by two market IDs in one run, and events that list
a series twice are withheld and reported in the quarantine.

The end state over all runs is computed in one pass per table with
:func:`fixturehouse.operators.merge.fold_history`; the incremental path
for a single new run is :func:`fixturehouse.operators.merge.upsert`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturehouse import storage
from fixturehouse.operators import merge, typed, unnest
from fixturehouse.plans.bronze import Bronze

# Columns each silver table updates on a key match; all others freeze.
SERIES_UPDATES = ["title", "active", "closed", "volume24hr", "volume", "liquidity", "updated_at"]
EVENT_UPDATES = ["title", "active", "closed", "volume", "updated_at"]
LINK_UPDATES = ["is_primary"]
MARKET_UPDATES = ["volume", "volume24hr", "liquidity", "active", "closed", "accepting_orders",
                  "last_trade_price", "best_bid", "best_ask", "updated_at"]

SERIES_COLUMNS = ["series_id", "slug", "title", "series_type", "recurrence", "active", "closed",
                  "volume24hr", "volume", "liquidity", "created_at", "updated_at"]
EVENT_COLUMNS = ["event_id", "ticker", "slug", "title", "description", "game_start_time", "end_date",
                 "created_at", "updated_at", "active", "closed", "neg_risk", "volume", "series_slug"]
LINK_COLUMNS = ["event_id", "series_id", "is_primary"]
MARKET_COLUMNS = ["condition_id", "market_id", "event_id", "question", "slug", "end_date", "game_start_time",
                  "volume", "volume24hr", "liquidity", "active", "closed", "accepting_orders", "neg_risk",
                  "outcomes", "outcome_prices", "clob_token_ids", "last_trade_price", "best_bid", "best_ask",
                  "created_at", "updated_at"]

KEYS = {"series": ["series_id"], "events": ["event_id"], "event_series": ["event_id", "series_id"],
        "markets": ["condition_id"]}
# The column by which kept typed rows are placed, so that folds and joins by key leave them where they are.
PLACES = {"series": "series_id", "events": "event_id", "links": "event_id", "markets": "condition_id"}


class Silver:
    """Silver frames derived from bronze, for the runs of the ledger.

    ``keep(name, rows)`` may keep the typed rows of a table, which most frames here
    read more than once, and returns what to read instead. ``placed`` tells that it
    keeps them where they are; they are then placed by key first.
    """

    def __init__(self, bronze: Bronze, runs: DataFrame | None = None,
                 keep: Callable[[str, DataFrame], DataFrame] | None = None, placed: bool = False):
        self.bronze = bronze
        self.runs = (runs if runs is not None else bronze.ledger).select("run_id")
        self.keep = keep
        self.placed = placed

    @classmethod
    def stored(cls, bronze: Bronze, root: str) -> "Silver":
        """Silver over typed rows that are written once below ``root``.

        The parsed captures are held only while the four tables are written, so
        however many frames a report combines, each document is parsed and typed once.
        """
        def keep(name: str, rows: DataFrame) -> DataFrame:
            storage.write(rows, root, f"typed/{name}")
            return storage.read(rows.sparkSession, root, f"typed/{name}", rows.schema)

        held = bronze.outcomes.persist(StorageLevel.MEMORY_AND_DISK)
        silver = cls(bronze, keep=keep)
        for frame in ("_series", "_events", "link_rows", "_markets"):
            getattr(silver, frame)
        held.unpersist()
        return silver

    def _kept(self, name: str, rows: DataFrame) -> DataFrame:
        return self.keep(name, rows.repartition(PLACES[name]) if self.placed else rows)

    def _keeper(self, name: str) -> typed.Keep | None:
        return self.keep and partial(self._kept, name)

    def _raw(self, table: str) -> DataFrame:
        """A bronze table, with its parsed payload when bronze still has it."""
        parsed = getattr(self.bronze, f"{table}_v", None)
        return parsed if parsed is not None else getattr(self.bronze, table)

    def in_runs(self, df: DataFrame) -> DataFrame:
        """The rows of runs that merge into silver."""
        return df.join(self.runs, "run_id", "left_semi")

    # typing -----------------------------------------------------------------
    @cached_property
    def _series(self):
        return typed.typed_series(self._raw("raw_series"), self._keeper("series"))

    @cached_property
    def _events(self):
        return typed.typed_events(self._raw("raw_events"), self._keeper("events"))

    @cached_property
    def _markets(self):
        return typed.typed_markets(self._raw("raw_markets"), self._keeper("markets"))

    @cached_property
    def link_rows(self) -> DataFrame:
        rows = unnest.link_rows(self._raw("raw_events"))
        return self._kept("links", rows) if self.keep else rows

    @cached_property
    def _links(self):
        return typed.links(self.link_rows)

    @property
    def typed_series(self) -> DataFrame:
        return self._series[0]

    @property
    def typed_events(self) -> DataFrame:
        return self._events[0]

    @property
    def typed_markets(self) -> DataFrame:
        return self._markets[0]

    @property
    def event_series_links(self) -> DataFrame:
        return self._links[0]

    @cached_property
    def shared_conditions(self) -> DataFrame:
        """(run_id, condition_id) pairs carried by more than one market ID."""
        return self.typed_markets.groupBy("run_id", "condition_id").agg(
            F.min("market_id").alias("lo"), F.max("market_id").alias("hi")
        ).where(F.col("lo") != F.col("hi")).select("run_id", "condition_id")

    @cached_property
    def mergeable_markets(self) -> DataFrame:
        # Placed by condition, as the fold needs them, so that the rows are shuffled once.
        rows = self.typed_markets if self.placed else self.typed_markets.repartition("condition_id")
        return rows.join(self.shared_conditions, ["run_id", "condition_id"], "left_anti")

    @cached_property
    def quarantine(self) -> DataFrame:
        """Every withheld row and the field that made it bad."""
        shared = self.typed_markets.join(self.shared_conditions, ["run_id", "condition_id"], "left_semi").select(
            "run_id", F.lit("market").alias("entity_type"), F.col("market_id").alias("entity_id"),
            F.lit("conditionId").alias("field"), F.to_json(F.col("condition_id").cast("variant")).alias("raw_value"),
        )
        parts = [self._series[1], self._events[1], self._markets[1], shared, self._links[1]]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return self.in_runs(out)

    # state ------------------------------------------------------------------
    def _fold(self, rows: DataFrame, keys: list[str], columns: list[str], updates: list[str]) -> DataFrame:
        return merge.fold_history(self.in_runs(rows).select("run_id", *columns), keys, "run_id", updates,
                                  first="_first_run")

    @cached_property
    def _series_fold(self) -> DataFrame:
        return self._fold(self.typed_series, ["series_id"], SERIES_COLUMNS, SERIES_UPDATES)

    @cached_property
    def _events_fold(self) -> DataFrame:
        return self._fold(self.typed_events, ["event_id"], EVENT_COLUMNS, EVENT_UPDATES)

    @cached_property
    def _links_fold(self) -> DataFrame:
        return self._fold(self.event_series_links, ["event_id", "series_id"], LINK_COLUMNS, LINK_UPDATES)

    @cached_property
    def _markets_fold(self) -> DataFrame:
        return self._fold(self.mergeable_markets, ["condition_id"], MARKET_COLUMNS, MARKET_UPDATES)

    @cached_property
    def series_state(self) -> DataFrame:
        return self._series_fold.select(*SERIES_COLUMNS, F.current_timestamp().alias("ingested_at"))

    @cached_property
    def events_state(self) -> DataFrame:
        return self._events_fold.select(*EVENT_COLUMNS, F.current_timestamp().alias("ingested_at"))

    @cached_property
    def links_state(self) -> DataFrame:
        return self._links_fold.select(*LINK_COLUMNS)

    @cached_property
    def markets_state(self) -> DataFrame:
        return self._markets_fold.select(*MARKET_COLUMNS, F.current_timestamp().alias("ingested_at"))

    # run statistics -----------------------------------------------------------
    def refresh_stats(self, known: dict[str, DataFrame] | None = None) -> DataFrame:
        """Per run and table: rows in, quarantined, inserted and updated.

        Inserted keys per run come from the fold's first-run column; every
        other good row of a run updates an existing key. Keys that ``known``
        tables (by name) hold were inserted before these runs. Runs that landed
        nothing have zeros.
        """

        def tally(name: str, candidates: DataFrame, good: DataFrame, folded: DataFrame) -> list[DataFrame]:
            if known:
                folded = folded.join(known[name], KEYS[name], "left_anti")
            return [
                self.in_runs(candidates).select("run_id", F.lit(name).alias("table_name"), F.lit(0).alias("k")),
                self.in_runs(good).select("run_id", F.lit(name).alias("table_name"), F.lit(1).alias("k")),
                folded.select(F.col("_first_run").alias("run_id"), F.lit(name).alias("table_name"),
                              F.lit(2).alias("k")),
            ]

        b = self.bronze
        parts = [
            *tally("series", b.raw_series, self.typed_series, self._series_fold),
            *tally("events", b.raw_events, self.typed_events, self._events_fold),
            *tally("event_series", self.link_rows, self.event_series_links, self._links_fold),
            *tally("markets", b.raw_markets, self.mergeable_markets, self._markets_fold),
        ]
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        # One aggregate over narrow tally rows (partial counts per map task).
        g = rows.groupBy("run_id", "table_name").agg(
            F.count_if(F.col("k") == 0).alias("rows_in"),
            F.count_if(F.col("k") == 1).alias("rows_good"),
            F.count_if(F.col("k") == 2).alias("rows_inserted"),
        )
        every = self.runs.select("run_id", F.explode(F.array(*[F.lit(name) for name in KEYS])).alias("table_name"))
        g = every.join(g, ["run_id", "table_name"], "left").fillna(0)
        return g.select(
            "run_id", "table_name", F.col("rows_in").cast("long"),
            (F.col("rows_in") - F.col("rows_good")).cast("long").alias("rows_quarantined"),
            F.col("rows_inserted").cast("long"),
            (F.col("rows_good") - F.col("rows_inserted")).cast("long").alias("rows_updated"),
        )
