"""Lookup requests and how each one ended.

A request is an event batch ``(run_id, batch_id)`` or a market sub-batch
``(run_id, batch_id, sub_no)``. It may take several attempts (retries after
429, 5xx, timeouts and connection errors). Only the final attempt, the one
with the highest attempt number, decides the outcome:

==========  ===============================================
``ok``      status 200 and the body parses as JSON
``unknown`` status 200 and the body does not parse, or the
            lookup itself broke off (``BROKEN_OFF``)
``429``     throttled
``404``     not found
``5xx``     any status from 500 to 599
other       any other status, as its decimal text
``timeout`` no response and the fault starts with "timeout"
``network`` no response for another reason
==========  ===============================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturehouse.functions.json import parse

REQUEST_KEY = ["entity_type", "run_id", "batch_id", "sub_no"]

# Status of a lookup that broke off for another reason than the network; no server sends it.
BROKEN_OFF = -1


def final_attempts(calls: DataFrame) -> DataFrame:
    """One row per request with its final attempt and its parsed body.

    Grouping by request collapses stored copies of a call as well. Calls
    are hash-partitioned once on (run, batch): every later step of the
    market path (dedup of nested markets, their ordinal, the detail pass
    and the overlay join) groups or joins on keys that start with (run,
    batch), so they all reuse this one shuffle. A batch holds at most 50
    IDs and a few attempts, so no partition key is hot. Ties in attempt
    number fall to the later call.
    """
    final = calls.repartition("run_id", "batch_id").groupBy(*REQUEST_KEY).agg(
        F.max_by(
            F.struct("call_id", "attempt", "called_at", "status", "fault", "requested", "body"),
            F.struct("attempt", "called_at", "call_id"),
        ).alias("f"),
        F.size(F.collect_set("attempt")).cast("int").alias("attempts"),
    )
    out = final.select(*REQUEST_KEY, "attempts", "f.*")
    return out.withColumn("parsed", F.when(F.col("status") == 200, parse(F.col("body"))))


def classify(final: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``documents`` to :func:`final_attempts` rows."""
    status = F.col("status")
    outcome = (
        F.when((status == 200) & F.col("parsed").isNotNull(), F.lit("ok"))
        .when(status.isin(200, BROKEN_OFF), F.lit("unknown"))
        .when(status == 429, F.lit("429"))
        .when(status == 404, F.lit("404"))
        .when(status.between(500, 599), F.lit("5xx"))
        .when(status.isNotNull(), status.cast("string"))
        .when(F.col("fault").startswith("timeout"), F.lit("timeout"))
        .otherwise(F.lit("network"))
    )
    docs = F.try_variant_get(F.col("parsed"), "$", "array<variant>")
    return final.withColumn("outcome", outcome).withColumn(
        "documents",
        F.when((F.col("outcome") == "ok") & docs.isNotNull(), F.size(docs)).otherwise(F.lit(0)).cast("int"),
    )


def call_outcomes(calls: DataFrame) -> DataFrame:
    """Every request with its final outcome, retry count and document count."""
    c = classify(final_attempts(calls))
    return c.select(
        "entity_type",
        "run_id",
        "batch_id",
        "sub_no",
        F.col("call_id").alias("final_call_id"),
        "attempts",
        "outcome",
        F.col("attempt").cast("int").alias("retry_count"),
        "documents",
    )


def attempt_rows(calls: DataFrame) -> DataFrame:
    """Narrow attempt rows with stored copies removed (bodies left behind)."""
    return calls.select(
        "entity_type", "call_id", "run_id", "batch_id", "sub_no", "attempt", "called_at", "status", "fault"
    ).dropDuplicates(["entity_type", "call_id"])


def endpoint_error_rates(calls: DataFrame) -> DataFrame:
    """Per run and endpoint: attempts by status class and distinct requests."""
    a = attempt_rows(calls)
    status = F.col("status")
    return a.groupBy("run_id", F.concat(F.col("entity_type"), F.lit("s")).alias("endpoint")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == 200).alias("ok_200"),
        F.count_if(status == 429).alias("throttled_429"),
        F.count_if(status.between(500, 599)).alias("server_5xx"),
        F.count_if(status.isNull()).alias("no_response"),
        F.count_if(status.isNotNull() & (status != 200) & (status != 429) & ~status.between(500, 599)).alias("other"),
        F.count_distinct(F.col("batch_id"), F.coalesce(F.col("sub_no"), F.lit(-1))).alias("requests"),
    )


def late_captures(calls: DataFrame, ledger: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Calls made more than ``threshold_s`` seconds after their run started."""
    a = attempt_rows(calls).join(ledger.select("run_id", "started_at"), "run_id")
    lag_us = F.unix_micros("called_at") - F.unix_micros("started_at")
    return a.where(lag_us > F.lit(threshold_s * 1_000_000)).select(
        F.concat(F.col("entity_type"), F.lit("s")).alias("endpoint"),
        "call_id",
        "run_id",
        F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_s"),
    )
