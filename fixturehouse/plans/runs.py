"""Run control: the ledger of runs, resuming, completing and counting.

A run ID is its UTC start time to the second, ``YYYY-MM-DDTHH:MM:SSZ``, so
text order is time order. A crashed run stays ``running`` and is resumed
under its own ID by the next invocation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturehouse.plans.bronze import Bronze

RUN_ID_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
COUNTERS = ["events_fetched", "markets_fetched", "series_fetched", "events_failed", "markets_failed"]


def run_id_of(ts) -> F.Column:
    """The run ID for a start instant."""
    return F.date_format(ts, RUN_ID_FORMAT)


def latest_open_run(ledger: DataFrame) -> DataFrame:
    """The newest run still marked running (ties to the larger run ID)."""
    return ledger.where(F.col("status") == "running").orderBy(
        F.col("started_at").desc(), F.col("run_id").desc()).limit(1).select("run_id", "started_at")


def resume_open_run(spark: SparkSession, ledger: DataFrame, now: datetime | None = None) -> DataFrame:
    """The run to continue, or a new run ID from ``now`` when none is open."""
    now = now or datetime.now(timezone.utc)
    fresh = spark.range(1).select(run_id_of(F.lit(now).cast("timestamp")).alias("run_id"),
                                  F.lit(False).alias("resumed"))
    found = latest_open_run(ledger).select("run_id", F.lit(True).alias("resumed"))
    return found.unionByName(fresh).orderBy(F.col("resumed").desc()).limit(1)


def open_run(spark: SparkSession, ledger: DataFrame, now: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """(ledger with the chosen run open, the chosen run) for a new invocation."""
    now = now or datetime.now(timezone.utc)
    chosen = resume_open_run(spark, ledger, now)
    added = chosen.where(~F.col("resumed")).select(
        "run_id", F.lit(now).cast("timestamp").alias("started_at"),
        F.lit(None).cast("timestamp").alias("completed_at"), F.lit("running").alias("status"))
    return ledger.unionByName(added, allowMissingColumns=True), chosen


def run_counters(bronze: Bronze) -> DataFrame:
    """Per-run fetch counters: documents returned, series and markets seen,
    and distinct failed IDs per entity type."""
    docs = bronze.event_docs.groupBy("run_id").agg(F.count(F.lit(1)).alias("events_fetched"))
    series = bronze.series_copies.where(F.col("series_id").isNotNull()).groupBy("run_id").agg(
        F.count_distinct("series_id").alias("series_fetched"))
    markets = bronze.overlay_details.groupBy("run_id").agg(F.count(F.lit(1)).alias("markets_fetched"))
    errors = bronze.fetch_errors.groupBy("run_id").agg(
        F.count_distinct(F.when(F.col("entity_type") == "event", F.col("entity_id"))).alias("events_failed"),
        F.count_distinct(F.when(F.col("entity_type") == "market", F.col("entity_id"))).alias("markets_failed"),
    )
    runs = bronze.ledger.select("run_id")
    out = runs
    for df in (docs, markets, series, errors):
        out = out.join(df, "run_id", "left")
    return out.select("run_id", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in COUNTERS])


def complete_runs(ledger: DataFrame, counters: DataFrame, which: str = "running",
                  now: datetime | None = None) -> DataFrame:
    """Mark runs completed with their counters.

    ``which='running'`` closes every open run; ``which='counted'`` stamps the
    runs of ``counters``, as after processing them. All other rows stay as they
    are, with the counters they have.
    """
    now = now or datetime.now(timezone.utc)
    old = [F.col(c) if c in ledger.columns else F.lit(None).cast("int").alias(c) for c in COUNTERS]
    new = counters.select("run_id", F.struct(*COUNTERS).alias("_new"))
    j = ledger.select("run_id", "started_at", "completed_at", "status", *old).join(new, "run_id", "left")
    target = F.col("status") == "running" if which == "running" else F.col("_new").isNotNull()
    done_at = F.greatest(F.lit(now).cast("timestamp"), F.col("started_at"))
    return j.select(
        "run_id", "started_at",
        F.when(target & (F.col("status") == "running"), done_at).otherwise(F.col("completed_at")).alias("completed_at"),
        F.when(target, F.lit("completed")).otherwise(F.col("status")).alias("status"),
        *[F.when(target, F.col(f"_new.{c}")).otherwise(F.col(c)).cast("int").alias(c) for c in COUNTERS],
    )
