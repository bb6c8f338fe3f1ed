"""The raw inputs of a run, as captured.

* ``run_ledger``: one row per run with its start, completion and status.
* ``id_lists``: the lines of each run's CSV of requested event IDs.
* ``event_calls`` / ``market_calls``: every lookup attempt with its raw
  response. A row may be stored twice (identical copies share ``call_id``)
  and rows may arrive late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("run_ledger", "id_lists", "event_calls", "market_calls")

EVENT_ENDPOINT = "/events"
MARKET_ENDPOINT = "/markets"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "run_ledger").select(
        "run_id",
        F.col("started_at").cast("timestamp").alias("started_at"),
        F.col("completed_at").cast("timestamp").alias("completed_at"),
        "status",
    )


def id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "id_lists").select("run_id", "line_no", "line")


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both call tables as one frame of lookup attempts.

    ``entity_type`` is ``event`` or ``market``; event calls carry a NULL
    ``sub_no``. Copies are not removed here: every consumer either groups by
    request (where copies collapse for free in the partial aggregate) or
    deduplicates only the narrow columns it needs.
    """
    ev = read(spark, data_dir, "event_calls")
    mk = read(spark, data_dir, "market_calls")
    return unify_calls(ev, mk)


def unify_calls(event_calls: DataFrame, market_calls: DataFrame) -> DataFrame:
    cols = ["call_id", "run_id", "batch_id", "sub_no", "attempt", "requested",
            "called_at", "status", "fault", "retry_after", "body"]
    ev = event_calls.withColumn("sub_no", F.lit(None).cast("int")).withColumn(
        "entity_type", F.lit("event"))
    mk = market_calls.withColumn("entity_type", F.lit("market"))
    out = ev.select("entity_type", *cols).unionByName(mk.select("entity_type", *cols))
    return out.withColumn("called_at", F.col("called_at").cast("timestamp"))
