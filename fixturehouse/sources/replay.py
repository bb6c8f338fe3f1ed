"""A source that answers lookups from what earlier runs captured.

It stands in for the live API when a fetch job is rehearsed or repeated: requests
are joined with the documents held, so nothing is called and no document passes
through Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturehouse.functions.json import json_text
from fixturehouse.operators.calls import BROKEN_OFF
from fixturehouse.plans.bronze import Bronze
from fixturehouse.sources import captures

# Answers of a run follow each other by this many seconds from here on.
FIRST_ANSWER = "2000-01-01 00:00:00"


class Replay:
    """Holds one document per run and ID for both endpoints.

    A request gets the documents held for its IDs, once each, in request order.
    An event request with a blank ID breaks off with an unexpected error.
    """

    def __init__(self, bronze: Bronze):
        events = bronze.raw_events.select("run_id", F.col("event_id").alias("id"), F.col("raw_payload").alias("doc"))
        markets = bronze.market_docs.where(F.col("doc_id").isNotNull()).groupBy("run_id", F.col("doc_id").alias("id")).agg(
            F.max_by("doc", F.struct("called_at", "call_id", "pos")).alias("doc"))
        self.held = {captures.EVENT_ENDPOINT: events,
                     captures.MARKET_ENDPOINT: markets.select("run_id", "id", json_text(F.col("doc")).alias("doc"))}

    def lookup(self, requests: DataFrame, endpoint: str) -> DataFrame:
        """One captured attempt per request (run_id, batch_id, sub_no, ids)."""
        key = ["run_id", "batch_id", "sub_no"]
        asked = requests.select(*key, "ids", F.posexplode(F.array_distinct("ids")).alias("at", "id"))
        found = asked.join(self.held[endpoint], ["run_id", "id"], "left").groupBy(*key).agg(
            F.first("ids").alias("requested"),
            F.sort_array(F.collect_list(F.when(F.col("doc").isNotNull(), F.struct("at", "doc")))).alias("docs"))
        broken = F.array_contains("requested", "") if endpoint == captures.EVENT_ENDPOINT else F.lit(False)
        body = F.concat(F.lit("["), F.array_join(F.transform("docs", lambda d: d["doc"]), ","), F.lit("]"))
        number = F.col("batch_id") * 1000 + F.coalesce("sub_no", F.lit(-1)) + 1
        return found.select(
            F.xxhash64(F.lit(endpoint), *key).alias("call_id"), *key, F.lit(0).alias("attempt"), "requested",
            F.timestamp_micros(F.unix_micros(F.lit(FIRST_ANSWER).cast("timestamp")) + number * 1_000_000).alias("called_at"),
            F.when(broken, BROKEN_OFF).otherwise(200).alias("status"),
            F.when(broken, F.lit("unexpected error: blank ID")).alias("fault"),
            F.lit(None).cast("string").alias("retry_after"), F.when(~broken, body).alias("body"))
