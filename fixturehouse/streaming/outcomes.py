"""Streaming request outcomes and first-seen series.

``StreamOutcomes`` keeps a run-partitioned table of request outcomes: each
micro-batch lands its raw rows, then re-classifies every request of the
runs it touched from all their captured attempts, so a late attempt
updates its request and repeated captures change nothing.

``first_seen_series`` is a stateful streaming aggregation: per (run,
series) the state holds the earliest copy by arrival order, and each
trigger emits the keys whose earliest copy changed (update mode). A copy
that arrives in a later micro-batch but is earlier by arrival order still
wins. State is one small row per (run, series), bounded by the series a
run embeds. Only 200 bodies are read: a 200 response ends a request's
retries, so it is always the final attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturehouse import session, storage
from fixturehouse.functions.json import id_text, parse
from fixturehouse.operators import calls as calls_op
from fixturehouse.operators import merge
from fixturehouse.streaming.ingest import CaptureStore, call_stream, process_available

OUTCOMES_SCHEMA = ("entity_type string, run_id string, batch_id bigint, sub_no int, final_call_id bigint, "
                   "attempts int, outcome string, retry_count int, documents int")
SERIES_SCHEMA = "run_id string, series_id string, title string, slug string"


class StreamOutcomes:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = session.prepare(spark)
        self.root = root
        self.store = CaptureStore(spark, root)

    def handle(self, batch: DataFrame, epoch_id: int) -> None:
        touched = sorted(r[0] for r in batch.select("run_id").distinct().collect())
        if not touched:
            return
        self.store.append(batch)
        out = calls_op.call_outcomes(self.store.calls(touched))
        storage.write_runs(out, self.root, "call_outcomes", touched)

    def run(self, event_path: str, market_path: str, checkpoint: str, max_files: int | None = None) -> None:
        process_available(call_stream(self.spark, event_path, market_path, max_files), self.handle, checkpoint)

    def result(self) -> DataFrame:
        return storage.read_runs(self.spark, self.root, "call_outcomes",
                                 self.spark.createDataFrame([], OUTCOMES_SCHEMA).schema)


def series_copies_stream(calls: DataFrame) -> DataFrame:
    """Embedded series copies of 200 event bodies with their arrival order."""
    ok = calls.where((F.col("entity_type") == "event") & (F.col("status") == 200))
    docs = ok.select("run_id", "call_id", "called_at",
                     F.posexplode(F.try_variant_get(parse(F.col("body")), "$", "array<variant>")).alias("pos", "doc"))
    series = docs.select("run_id", "call_id", "called_at", "pos",
                         F.posexplode(F.try_variant_get(F.col("doc"), "$.series", "array<variant>"))
                         .alias("spos", "s"))
    return series.select(
        "run_id", id_text(F.col("s")).alias("series_id"),
        F.struct("called_at", "call_id", "pos", "spos").alias("arrival"),
        F.trim(F.coalesce(F.try_variant_get(F.col("s"), "$.title", "string"), F.lit(""))).alias("title"),
        F.try_variant_get(F.col("s"), "$.slug", "string").alias("slug"),
    ).where(F.col("series_id").isNotNull())


def first_seen_series(copies: DataFrame) -> DataFrame:
    """Earliest copy per (run, series): a streaming aggregation in update mode."""
    return copies.groupBy("run_id", "series_id").agg(
        F.min_by(F.struct("title", "slug"), F.col("arrival")).alias("first"))


class StreamDistinctSeries:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = session.prepare(spark)
        self.root = root

    def _current(self, run_ids: list[str] | None = None) -> DataFrame:
        return storage.read_runs(self.spark, self.root, "first_seen_series",
                                 self.spark.createDataFrame([], SERIES_SCHEMA).schema, run_ids)

    def handle(self, updates: DataFrame, epoch_id: int) -> None:
        """Merge the changed series into their runs; other runs are neither read nor written."""
        rows = updates.select("run_id", "series_id", "first.title", "first.slug").persist()
        touched = sorted(r[0] for r in rows.select("run_id").distinct().collect())
        if touched:
            merged = merge.upsert(self._current(touched), rows, ["run_id", "series_id"], ["title", "slug"], check_unique=False)
            storage.write_runs(merged, self.root, "first_seen_series", touched)
        rows.unpersist()

    def run(self, event_path: str, market_path: str, checkpoint: str, max_files: int | None = None) -> None:
        agg = first_seen_series(series_copies_stream(call_stream(self.spark, event_path, market_path, max_files)))
        q = (agg.writeStream.outputMode("update").foreachBatch(self.handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()

    def result(self) -> DataFrame:
        return self._current()
