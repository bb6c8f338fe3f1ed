"""Bronze: land each run's returned documents and failures.

From the captured calls of a run:

* ``raw_events``: first-arriving copy of each event per run;
* ``raw_series``: first copy of each embedded series per run;
* ``raw_markets``: nested markets after the detail overlay, latest payload
  per run and market, parent event kept from the first landing;
* ``fetch_errors``: one dead letter per failed entity with its real cause,
  plus ``not_returned`` for requested events no successful body contained.

Frames are built lazily and shared, so a plan that uses two of them reads
and parses the captures once (Spark reuses the common exchange).
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturehouse.operators import calls as calls_op
from fixturehouse.operators import overlay as overlay_op
from fixturehouse.operators import unnest
from fixturehouse.sources import captures
from fixturehouse.sources.id_lists import batch_event_ids, read_event_ids

NOT_RETURNED = "not_returned"


class Bronze:
    """Lazily derived bronze frames of a set of captured runs."""

    def __init__(self, ledger: DataFrame, id_lines: DataFrame, calls: DataFrame):
        self.ledger = ledger
        self.id_lines = id_lines
        self.calls = calls
        self.in_place = False

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "Bronze":
        return cls(
            captures.run_ledger(spark, data_dir),
            captures.id_lists(spark, data_dir),
            captures.calls(spark, data_dir),
        )

    # requests -------------------------------------------------------------
    @cached_property
    def outcomes(self) -> DataFrame:
        # The text of a body is not needed beside its parsed form.
        return calls_op.classify(calls_op.final_attempts(self.calls)).drop("body")

    def hold(self) -> DataFrame:
        """Keep the parsed final attempts, which every bronze table reads, until the result is unpersisted.

        Bronze tables then choose copies by key first and leave the documents in place,
        unless some call lacks its run or batch, since joins never match NULL.
        """
        self.in_place = self.calls.where(F.col("run_id").isNull() | F.col("batch_id").isNull()).isEmpty()
        return self.outcomes.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def call_outcomes(self) -> DataFrame:
        return calls_op.call_outcomes(self.calls)

    @cached_property
    def event_ids(self) -> DataFrame:
        return read_event_ids(self.id_lines)

    @cached_property
    def event_batches(self) -> DataFrame:
        return batch_event_ids(self.event_ids)

    # documents ------------------------------------------------------------
    @cached_property
    def event_docs(self) -> DataFrame:
        return unnest.documents(self.outcomes, "event")

    @cached_property
    def market_docs(self) -> DataFrame:
        return unnest.documents(self.outcomes, "market")

    @cached_property
    def series_copies(self) -> DataFrame:
        return unnest.series_copies(self.event_docs)

    @cached_property
    def nested_markets(self) -> DataFrame:
        return unnest.nested_markets(self.event_docs)

    @cached_property
    def overlaid(self) -> DataFrame:
        return overlay_op.overlay(self.nested_markets, overlay_op.detail_documents(self.market_docs))

    @cached_property
    def overlay_details(self) -> DataFrame:
        return overlay_op.overlay_details(self.overlaid)

    # bronze tables ----------------------------------------------------------
    @cached_property
    def raw_events_v(self) -> DataFrame:
        """Bronze events with the parsed document kept as ``payload_v``."""
        r = unnest.land_events(self.event_docs, in_place=self.in_place)
        return r.select(
            "run_id", "event_id", F.lit(captures.EVENT_ENDPOINT).alias("source_endpoint"),
            F.current_timestamp().alias("ingested_at"), "raw_payload", "request_params", "payload_v",
        )

    @cached_property
    def raw_events(self) -> DataFrame:
        return self.raw_events_v.drop("payload_v")

    @cached_property
    def raw_series_v(self) -> DataFrame:
        r = unnest.land_series(self.series_copies)
        return r.select(
            "run_id", "series_id", F.lit(captures.EVENT_ENDPOINT).alias("source_endpoint"),
            F.current_timestamp().alias("ingested_at"), "raw_payload", "payload_v",
        )

    @cached_property
    def raw_series(self) -> DataFrame:
        return self.raw_series_v.drop("payload_v")

    @cached_property
    def raw_markets_v(self) -> DataFrame:
        places = unnest.nested_markets(self.event_docs, payloads=False) if self.in_place else None
        r = overlay_op.land_markets(overlay_op.patched_payload(self.overlaid), places)
        return r.select(
            "run_id", "market_id", "event_id", F.lit(captures.MARKET_ENDPOINT).alias("source_endpoint"),
            F.current_timestamp().alias("ingested_at"), "raw_payload", "request_params", "payload_v",
        )

    @cached_property
    def raw_markets(self) -> DataFrame:
        return self.raw_markets_v.drop("payload_v")

    @cached_property
    def returned_event_ids(self) -> DataFrame:
        return self.event_docs.where(F.col("doc_id").isNotNull()).select(
            "run_id", F.col("doc_id").alias("event_id")
        ).distinct()

    @cached_property
    def failed_requests(self) -> DataFrame:
        return self.outcomes.where(F.col("outcome") != "ok")

    @cached_property
    def cause_errors(self) -> DataFrame:
        """One error per ID of every failed request; the later request wins."""
        f = self.failed_requests
        message = F.coalesce(
            F.col("fault"),
            F.when(F.col("outcome") == "unknown", F.lit("unparseable response body")),
            F.when(F.col("status").isNotNull(), F.concat(F.lit("HTTP "), F.col("status").cast("string"))),
            F.lit(""),
        )
        fan = f.select(
            "run_id", "entity_type", F.explode(F.array_distinct("requested")).alias("entity_id"),
            F.col("outcome").alias("error_type"), message.alias("error_message"),
            F.col("attempt").cast("int").alias("retry_count"), F.col("called_at").alias("attempted_at"),
            "call_id",
        )
        keys = ["run_id", "entity_type", "entity_id"]
        g = fan.groupBy(*keys).agg(
            F.max_by(
                F.struct("error_type", "error_message", "retry_count", "attempted_at"),
                F.struct("attempted_at", "call_id"),
            ).alias("e")
        )
        return g.select(*keys, "e.*")

    @cached_property
    def not_returned(self) -> DataFrame:
        """Requested event IDs that no successful body of the run contained."""
        requested = self.event_ids.select("run_id", "event_id").distinct()
        return requested.join(self.returned_event_ids, ["run_id", "event_id"], "left_anti")

    @cached_property
    def fetch_errors(self) -> DataFrame:
        keys = ["run_id", "entity_type", "entity_id"]
        causes = self.cause_errors
        missing = (
            self.not_returned.select("run_id", F.lit("event").alias("entity_type"), F.col("event_id").alias("entity_id"))
            .join(causes.select(*keys), keys, "left_anti")
            .select(
                *keys, F.lit(NOT_RETURNED).alias("error_type"),
                F.lit("requested but absent from every successful response").alias("error_message"),
                F.lit(0).alias("retry_count"), F.lit(None).cast("timestamp").alias("attempted_at"),
            )
        )
        allrows = causes.unionByName(missing)
        endpoint = F.when(F.col("entity_type") == "event", F.lit(captures.EVENT_ENDPOINT)).otherwise(
            F.lit(captures.MARKET_ENDPOINT)
        )
        return allrows.select(
            *keys, endpoint.alias("endpoint"), "error_type", "error_message", "retry_count", "attempted_at"
        )

    def events_not_returned(self) -> DataFrame:
        failed_ids = self.failed_requests.where(F.col("entity_type") == "event").select(
            "run_id", F.explode("requested").alias("event_id")
        ).distinct().withColumn("failed_batch", F.lit(True))
        return self.not_returned.join(failed_ids, ["run_id", "event_id"], "left").select(
            "run_id", "event_id", F.coalesce("failed_batch", F.lit(False)).alias("failed_batch")
        )

    def counts_per_run(self, runs: DataFrame) -> DataFrame:
        """Rows landed per run in each bronze table (0 when none)."""
        def per_run(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))

        out = runs.select("run_id")
        for df, name in (
            (self.raw_events, "raw_events"),
            (self.raw_series, "raw_series"),
            (self.raw_markets, "raw_markets"),
            (self.fetch_errors, "fetch_errors"),
        ):
            out = out.join(per_run(df, name), "run_id", "left")
        return out.select("run_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                      ("raw_events", "raw_series", "raw_markets", "fetch_errors")])
