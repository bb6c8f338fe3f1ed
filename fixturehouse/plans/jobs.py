"""Persisted jobs: ingest to bronze, refresh silver, gate and publish gold.

A warehouse is a folder holding:

* ``ledger``: the runs, a small versioned table;
* ``bronze/<table>``: run-partitioned tables (landing a run replaces only
  that run, see :mod:`fixturehouse.storage`);
* ``silver/quarantine`` and ``silver/refresh_stats``: run-partitioned as well, so a
  new run only adds its own rows;
* ``silver/<table>`` and ``gold/<mart>``: versioned tables, each write a complete
  new version.

Every job is safe to repeat: bronze keys absorb re-landed rows, silver is
recomputed from bronze in run order, and gold switches only after the gate
passes and the new marts' keys are checked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturehouse import session, storage
from fixturehouse.operators import audits, marts, merge, quality, reports
from fixturehouse.plans import runs as runs_plan
from fixturehouse.plans import silver as silver_plan
from fixturehouse.plans.bronze import Bronze
from fixturehouse.plans.silver import Silver
from fixturehouse.sources import captures, lookup
from fixturehouse.sources.id_lists import batch_event_ids, read_event_ids

BRONZE_SCHEMAS = {
    "raw_events": "run_id string, event_id string, source_endpoint string, ingested_at timestamp, "
                  "raw_payload string, request_params string",
    "raw_series": "run_id string, series_id string, source_endpoint string, ingested_at timestamp, raw_payload string",
    "raw_markets": "run_id string, market_id string, event_id string, source_endpoint string, "
                   "ingested_at timestamp, raw_payload string, request_params string",
    "fetch_errors": "run_id string, entity_type string, entity_id string, endpoint string, error_type string, "
                    "error_message string, retry_count int, attempted_at timestamp",
}
LEDGER_SCHEMA = ("run_id string, started_at timestamp, completed_at timestamp, status string, "
                 "events_fetched int, markets_fetched int, series_fetched int, events_failed int, markets_failed int")

SILVER_SCHEMAS = {
    "series": "series_id string, slug string, title string, series_type string, recurrence string, "
              "active boolean, closed boolean, volume24hr decimal(20,6), volume decimal(20,6), "
              "liquidity decimal(20,6), created_at timestamp, updated_at timestamp, ingested_at timestamp",
    "events": "event_id string, ticker string, slug string, title string, description string, "
              "game_start_time timestamp, end_date timestamp, created_at timestamp, updated_at timestamp, "
              "active boolean, closed boolean, neg_risk boolean, volume decimal(20,6), series_slug string, "
              "ingested_at timestamp",
    "event_series": "event_id string, series_id string, is_primary boolean",
    "markets": "condition_id string, market_id string, event_id string, question string, slug string, "
               "end_date timestamp, game_start_time timestamp, volume decimal(20,6), volume24hr decimal(20,6), "
               "liquidity decimal(20,6), active boolean, closed boolean, accepting_orders boolean, "
               "neg_risk boolean, outcomes array<string>, outcome_prices array<string>, "
               "clob_token_ids array<string>, last_trade_price decimal(10,6), best_bid decimal(10,6), "
               "best_ask decimal(10,6), created_at timestamp, updated_at timestamp, ingested_at timestamp",
}
# What each run left out of silver and did to it, per run like bronze.
SILVER_RUN_SCHEMAS = {
    "quarantine": "run_id string, entity_type string, entity_id string, field string, raw_value string",
    "refresh_stats": "run_id string, table_name string, rows_in bigint, rows_quarantined bigint, "
                     "rows_inserted bigint, rows_updated bigint",
}

# Gate checks that do not block publishing: orphan markets are simply not joined.
NON_BLOCKING = {"orphan_markets"}


class GateFailed(RuntimeError):
    """The quality gate found violations; gold was left unchanged."""


class StoredBronze:
    """Bronze tables of a warehouse, or of some of its runs, in the shape :class:`Silver` reads."""

    def __init__(self, wh: "Warehouse", run_ids: list[str] | None = None):
        self.ledger = wh.ledger()
        for name in BRONZE_SCHEMAS:
            setattr(self, name, wh.bronze(name, run_ids))


class TypedRows:
    """Typed rows of bronze, kept in the executors' memory and on their disks until released.

    ``landed`` names the folder of each run and bronze table that they were typed from.
    """

    SOURCES = {"series": "raw_series", "events": "raw_events", "links": "raw_events", "markets": "raw_markets"}

    def __init__(self, landed: dict[str, set[tuple[str, str]]]):
        self.landed = landed
        self.rows: dict[str, DataFrame] = {}

    def covers(self, landed: dict[str, set[tuple[str, str]]]) -> bool:
        """Whether every run that is ``landed`` now was typed as it is."""
        return all(runs <= self.landed[table] for table, runs in landed.items())

    def of(self, landed: dict[str, set[tuple[str, str]]]) -> Callable[[str, DataFrame], DataFrame]:
        """Keeps typed rows on first use and gives those of the runs that are still ``landed``."""
        def keep(name: str, rows: DataFrame) -> DataFrame:
            if name not in self.rows:
                self.rows[name] = rows.persist(StorageLevel.MEMORY_AND_DISK)
            table = self.SOURCES[name]
            gone = sorted(run for run, _ in self.landed[table] - landed[table])
            kept = self.rows[name]
            return kept.where(~F.coalesce(F.col("run_id").isin(gone), F.lit(False))) if gone else kept

        return keep

    def release(self) -> None:
        for rows in self.rows.values():
            rows.unpersist()
        self.rows = {}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = session.prepare(spark)
        self.root = root.rstrip("/")
        self._typed: TypedRows | None = None
        self._keeps_typed = False

    def _schema(self, ddl: str):
        return self.spark.createDataFrame([], ddl).schema

    def ensure_tables(self) -> None:
        """Create the ledger and silver tables that do not exist yet, empty.

        Existing tables are left alone; nothing is ever dropped. Bronze
        tables need no setup: a missing one reads as empty.
        """
        wanted = {"ledger": LEDGER_SCHEMA, **{f"silver/{t}": ddl for t, ddl in SILVER_SCHEMAS.items()}}
        for table, ddl in wanted.items():
            if storage.latest_path(self.spark, self.root, table) is None:
                storage.write(self.spark.createDataFrame([], ddl).coalesce(1), self.root, table)

    # ledger ---------------------------------------------------------------------
    def ledger(self) -> DataFrame:
        return storage.read(self.spark, self.root, "ledger", self._schema(LEDGER_SCHEMA))

    def write_ledger(self, df: DataFrame) -> None:
        full = df
        for c in runs_plan.COUNTERS:
            if c not in full.columns:
                full = full.withColumn(c, F.lit(None).cast("int"))
        storage.write(full.select(*[c.split()[0] for c in LEDGER_SCHEMA.split(", ")]).coalesce(1), self.root, "ledger")

    def open_runs(self, runs: DataFrame) -> None:
        """Record ``runs`` (run_id, started_at) as running unless already known."""
        known = self.ledger()
        new = runs.join(known.select("run_id"), "run_id", "left_anti").select(
            "run_id", "started_at", F.lit(None).cast("timestamp").alias("completed_at"),
            F.lit("running").alias("status"))
        self.write_ledger(known.unionByName(new, allowMissingColumns=True))

    # bronze ----------------------------------------------------------------------
    def bronze(self, table: str, run_ids: list[str] | None = None) -> DataFrame:
        """A bronze table, or only the runs ``run_ids`` of it."""
        return storage.read_runs(self.spark, self.root, f"bronze/{table}", self._schema(BRONZE_SCHEMAS[table]), run_ids)

    def compact(self) -> dict[str, list[str]]:
        """Merge the small files that many landings leave; returns the runs rewritten per table."""
        return {t: storage.compact_runs(self.spark, self.root, f"bronze/{t}", self._schema(ddl))
                for t, ddl in BRONZE_SCHEMAS.items()}

    def land(self, ledger: DataFrame, id_lines: DataFrame, calls: DataFrame, run_ids: list[str],
             replace: bool = False, count: bool = False) -> DataFrame:
        """Land runs ``run_ids`` from their ID lists and captured calls.

        With ``replace``, ``calls`` hold all that was captured of these runs, and
        what they landed before makes way for what is derived now. With ``count``,
        the runs' fetch counters are stored too, while their captures are parsed.

        Rows already in bronze keep their key rules: events and series keep
        the first landing, markets take the new payload but keep their first
        parent event, errors take the latest cause.
        """
        pick = F.col("run_id").isin(run_ids)
        derived = Bronze(ledger.where(pick), id_lines.where(pick), calls.where(pick))
        self.open_runs(ledger.where(pick).select("run_id", "started_at"))
        # Every bronze table reads the parsed final attempts; keep them for
        # the duration of this landing (lost blocks are recomputed).
        held = derived.hold()
        keyed = {
            "raw_events": (["run_id", "event_id"], None),
            "raw_series": (["run_id", "series_id"], None),
            "raw_markets": (["run_id", "market_id"], ["source_endpoint", "ingested_at", "raw_payload",
                                                      "request_params"]),
            "fetch_errors": (["run_id", "entity_type", "entity_id"], ["error_type", "error_message",
                                                                      "retry_count", "attempted_at"]),
        }
        for table, (keys, update) in keyed.items():
            landed = storage.manifest(self.spark, self.root, f"bronze/{table}").where(pick)
            merged = getattr(derived, table)
            if not replace and not landed.isEmpty():  # the first landing of a run has nothing to merge with
                current = self.bronze(table, run_ids)
                if update is None:
                    merged = current.unionByName(merge.insert_absent(current, merged, keys))
                else:
                    merged = merge.upsert(current, merged, keys, update, check_unique=False)
            storage.write_runs(merged, self.root, f"bronze/{table}", run_ids)
        if count:
            storage.write(runs_plan.run_counters(derived).coalesce(1), self.root, "_staging/counters")
        held.unpersist()
        return self.bronze_counts(run_ids)

    def bronze_counts(self, run_ids: list[str] | None = None) -> DataFrame:
        b = StoredBronze(self, run_ids)
        return Bronze.counts_per_run(b, b.ledger if run_ids is None else b.ledger.where(F.col("run_id").isin(run_ids)))

    def read_run(self, table: str, run_id: str) -> DataFrame:
        """One run of a bronze table, so silver can be re-derived without refetching."""
        return self.bronze(table, [run_id])

    def retire(self, before: str) -> DataFrame:
        """Hide bronze runs started before ``before``; returns rows removed and left."""
        led = self.ledger()
        old = [r[0] for r in led.where(F.col("started_at") < F.lit(before).cast("timestamp"))
               .select("run_id").collect()]
        parts = []
        for table in BRONZE_SCHEMAS:
            before_rows = self.bronze(table).select("run_id")
            storage.retire_runs(self.spark, self.root, f"bronze/{table}", old)
            parts.append(before_rows.agg(
                F.count_if(F.col("run_id").isin(old)).alias("rows_removed"),
                F.count_if(~F.col("run_id").isin(old)).alias("rows_left"),
            ).select(F.lit(table).alias("table_name"), "rows_removed", "rows_left"))
        return quality._union(parts)

    def withdraw(self, run_ids: list[str]) -> DataFrame:
        """Take runs out of bronze and leave silver as if they had landed nothing.

        Returns per table, marts included, the rows before and after, the keys that
        are gone and the rows that changed. The marts are counted as the new silver
        gives them; :meth:`publish_gold` then replaces them if the gate passes.
        Withdrawing a run again changes nothing.
        """
        def layers() -> dict[str, tuple[DataFrame, list[str]]]:
            m, e, ln, se = silver = [self.silver(t) for t in ("markets", "events", "event_series", "series")]
            return {"series": (se, ["series_id"]), "events": (e, ["event_id"]), "event_series": (ln, ["event_id", "series_id"]),
                    "markets": (m, ["condition_id"]), "market_enriched": (marts.market_enriched(*silver), ["condition_id"]),
                    "event_summary": (marts.event_summary(*silver), ["event_id"])}

        def counted(name: str, rows: DataFrame, *sums: F.Column) -> DataFrame:
            return rows.agg(*[F.coalesce(s, F.lit(0)).cast("long").alias(c) for s, c in
                              zip(sums, ("rows_before", "rows_after", "rows_removed", "rows_changed"))]).select(
                F.lit(name).alias("table_name"), "*")

        gone, every = F.count_if(F.col("run_id").isin(run_ids)), F.count(F.lit(1))
        parts = [counted(t, self.bronze(t), every, every - gone, gone, F.lit(0)) for t in BRONZE_SCHEMAS]
        before = layers()  # versions stay readable after new ones are written
        for table in BRONZE_SCHEMAS:
            storage.retire_runs(self.spark, self.root, f"bronze/{table}", run_ids)
        self.refresh_silver()
        for name, (new, keys) in layers().items():
            old = before[name][0]
            changes = audits.differences(old, new, keys).groupBy("change").count()
            rows = reduce(DataFrame.union, [df.agg(every).select(F.lit(side), "*") for df, side in ((old, "before"), (new, "after"))]
                          + [changes]).toDF("what", "n")
            parts.append(counted(name, rows, *[F.sum(F.when(F.col("what") == what, F.col("n")))
                                               for what in ("before", "after", "removed", "changed")]))
        return quality._union(parts)

    # silver -----------------------------------------------------------------------
    def silver(self, table: str) -> DataFrame:
        if table in SILVER_RUN_SCHEMAS:
            return storage.read_runs(self.spark, self.root, f"silver/{table}", self._schema(SILVER_RUN_SCHEMAS[table]))
        schema = self._schema(SILVER_SCHEMAS[table]) if table in SILVER_SCHEMAS else None
        return storage.read(self.spark, self.root, f"silver/{table}", schema)

    def _landed(self) -> dict[str, set[tuple[str, str]]]:
        return {t: {(r.run_id, r.folder) for r in storage.manifest(self.spark, self.root, f"bronze/{t}").collect()}
                for t in BRONZE_SCHEMAS}

    @contextmanager
    def typed_once(self) -> Iterator[None]:
        """Within this block, typed rows stay for the next refresh of silver.

        It types bronze again only if runs have landed since; runs taken out are left out.
        """
        self._keeps_typed = True
        try:
            yield
        finally:
            self._keeps_typed = False
            self._release_typed()

    def _release_typed(self) -> None:
        if self._typed is not None:
            self._typed.release()
            self._typed = None

    def refresh_silver(self) -> DataFrame:
        """Recompute the four silver tables from bronze, in run order."""
        landed = self._landed()
        if self._typed is not None and not self._typed.covers(landed):
            self._release_typed()
        if self._typed is None:
            self._typed = TypedRows(landed)
        s = Silver(StoredBronze(self), keep=self._typed.of(landed), placed=True)
        for table, df in (("series", s.series_state), ("events", s.events_state),
                          ("event_series", s.links_state), ("markets", s.markets_state)):
            storage.write(df, self.root, f"silver/{table}")
        self._write_run_tables(s, s.refresh_stats(), None)
        runs = [storage.manifest(self.spark, self.root, f"bronze/{t}").select("run_id") for t in BRONZE_SCHEMAS]
        storage.write(reduce(DataFrame.union, runs).distinct().coalesce(1), self.root, "silver/applied_runs")
        if not self._keeps_typed:
            self._release_typed()
        return self.silver("refresh_stats")

    def apply_new_runs(self, run_ids: list[str]) -> DataFrame:
        """Merge only ``run_ids`` into the current silver tables; returns their statistics.

        This is the incremental path for runs that are newer than every run
        already applied. It reads no bronze but theirs: each table is upserted
        with the runs' typed rows (:func:`merge.upsert`), and their quarantine and
        statistics are added beside those of earlier runs. A run that is not newer
        falls back to :meth:`refresh_silver`, which refolds bronze in run order.
        """
        applied = self.silver("applied_runs")
        last = applied.agg(F.max("run_id")).first()[0] if applied is not None else None
        if last is None or min(run_ids) <= last:
            return self.refresh_silver().where(F.col("run_id").isin(run_ids))
        landed = self._landed()
        typed = TypedRows(landed)
        b = StoredBronze(self, run_ids)
        s = Silver(b, b.ledger.where(F.col("run_id").isin(run_ids)), typed.of(landed), placed=True)
        known = {table: self.silver(table) for table in SILVER_SCHEMAS}
        for table, batch, keys, updates in (
            ("series", s.series_state, ["series_id"], [*silver_plan.SERIES_UPDATES, "ingested_at"]),
            ("events", s.events_state, ["event_id"], [*silver_plan.EVENT_UPDATES, "ingested_at"]),
            ("event_series", s.links_state, ["event_id", "series_id"], silver_plan.LINK_UPDATES),
            ("markets", s.markets_state, ["condition_id"], [*silver_plan.MARKET_UPDATES, "ingested_at"]),
        ):
            # The state of the new runs alone holds each key once.
            merged = merge.upsert(known[table], batch, keys, updates, check_unique=False)
            storage.write(merged, self.root, f"silver/{table}")
        self._write_run_tables(s, s.refresh_stats(known), run_ids)
        runs = self.spark.createDataFrame([(r,) for r in run_ids], "run_id string")
        storage.write(applied.union(runs).coalesce(1), self.root, "silver/applied_runs")
        typed.release()
        return self.silver("refresh_stats").where(F.col("run_id").isin(run_ids))

    def _write_run_tables(self, s: Silver, stats: DataFrame, run_ids: list[str] | None) -> None:
        for table, df in (("quarantine", s.quarantine), ("refresh_stats", stats)):
            storage.write_runs(df.repartition("run_id"), self.root, f"silver/{table}", run_ids)

    def cascade_delete(self, before: str) -> DataFrame:
        """Remove events that ended before ``before`` with their markets and
        links, writing new silver versions; series are kept."""
        events = self.silver("events")
        retired = events.where(F.col("end_date") < F.lit(before).cast("timestamp")).select("event_id")
        counts = []
        for table in ("events", "markets", "event_series"):
            df = self.silver(table)
            kept = df.join(retired, "event_id", "left_anti")
            counts.append((table, df, kept))
        out = []
        for table, df, kept in counts:
            before_n, kept_n = df.count(), kept.count()
            out.append((table, before_n - kept_n, kept_n))
        for table, _, kept in counts:
            storage.write(kept, self.root, f"silver/{table}")
        series = self.silver("series")
        out.append(("series", 0, series.count()))
        return self.spark.createDataFrame(out, "table_name string, rows_removed bigint, rows_left bigint")

    # gold -----------------------------------------------------------------------
    def gate(self) -> DataFrame:
        return quality.quality_gate(self.silver("markets"), self.silver("events"),
                                    self.silver("event_series"), self.silver("series"))

    def publish_gold(self) -> DataFrame:
        """Rebuild both marts if the gate passes; otherwise raise GateFailed."""
        checks = self.gate().collect()
        blocking = [r for r in checks if not r["passed"] and r["check_name"] not in NON_BLOCKING]
        m, e, ln, se = (self.silver(t) for t in ("markets", "events", "event_series", "series"))
        if blocking:
            keys = storage.write(quality.offending_keys(m, e, ln, se), self.root, "gold/gate_offenders")
            raise GateFailed("quality gate failed: " + ", ".join(
                f"{r['check_name']}={r['violations']}" for r in blocking) + f"; offending keys in {keys}")
        counts = []
        for name, df, key in (("market_enriched", marts.market_enriched(m, e, ln, se), "condition_id"),
                              ("event_summary", marts.event_summary(m, e, ln, se), "event_id")):
            def unique(staged: DataFrame, key: str = key, name: str = name) -> None:
                if not quality.mart_keys_unique(staged, key):
                    raise GateFailed(f"{name}: {key} is not unique")

            path = storage.write(df, self.root, f"gold/{name}", validate=unique)
            counts.append((name, path))
        parts = [self.spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("mart_name"), "row_count") for n, p in counts]
        return quality._union(parts)

    def gold(self, mart: str) -> DataFrame | None:
        return storage.read(self.spark, self.root, f"gold/{mart}")

    def fetch(self, ledger: DataFrame, id_lines: DataFrame, transport: lookup.Transport, run_ids: list[str],
              **options) -> DataFrame:
        """Look up the events of each run's ID list, then their markets, and land both.

        ``transport`` does the requests and ``options`` are those of
        :func:`lookup.lookup`; a :class:`~fixturehouse.sources.replay.Replay` answers
        from earlier captures instead. Every attempt is captured before anything is derived
        from it. Failed requests become fetch errors; none stops the job.
        """
        def ask(requests: DataFrame, endpoint: str) -> DataFrame:
            if hasattr(transport, "lookup"):
                return transport.lookup(requests, endpoint)
            return lookup.lookup(requests, transport, endpoint, **options)

        lines = id_lines.where(F.col("run_id").isin(run_ids))
        requests = lookup.event_requests(batch_event_ids(read_event_ids(lines)))
        events = lookup.capture(ask(requests, captures.EVENT_ENDPOINT), self.root, "captures/event_calls")
        answered = Bronze(ledger, lines, captures.unify_calls(events, events.limit(0)))
        requests = lookup.market_requests(answered.nested_markets)
        markets = lookup.capture(ask(requests, captures.MARKET_ENDPOINT), self.root, "captures/market_calls")
        return self.land(ledger, lines, captures.unify_calls(events, markets), run_ids)

    def fetched(self, id_lines: DataFrame) -> DataFrame:
        """What the last :meth:`fetch` brought for every requested event and found market."""
        calls = captures.unify_calls(*[storage.read(self.spark, self.root, f"captures/{t}") for t in ("event_calls", "market_calls")])
        return reports.fetch_results(read_event_ids(id_lines), self.bronze("raw_events"), self.bronze("fetch_errors"),
                                     Bronze(self.ledger(), id_lines, calls).overlay_details)

    # whole job -------------------------------------------------------------------
    def run_all(self, ledger: DataFrame, id_lines: DataFrame, calls: DataFrame,
                now: datetime | None = None) -> DataFrame:
        """Bronze, silver, gate and gold for every run of ``ledger``, then
        complete the runs. Returns the final ledger.

        Runs are landed together (each into its own partition) and silver is
        folded over them in run order, which leaves the same tables as
        processing them one by one. If the gate fails the runs stay open and
        :class:`GateFailed` propagates.
        """
        now = now or datetime.now(timezone.utc)
        run_ids = sorted(r[0] for r in ledger.select("run_id").collect())
        self.land(ledger, id_lines, calls, run_ids, count=True)
        counters = storage.read(self.spark, self.root, "_staging/counters")
        self.refresh_silver()
        self.publish_gold()
        final = runs_plan.complete_runs(self.ledger(), counters, which="counted", now=now)
        self.write_ledger(final)
        return self.ledger()


def scratch_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A new warehouse below the session's shared checkpoint folder."""
    return Warehouse(spark, session.scratch_dir(spark, purpose))
