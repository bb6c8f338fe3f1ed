"""Live lookups: fetch request batches through a pluggable transport.

A transport is a plain function ``transport(endpoint, ids, timeout_s)``
returning ``(status, body, retry_after)``; it raises ``TimeoutError`` when
no response arrives in time and ``ConnectionError`` (or ``OSError``) when
the connection fails. Each request runs inside a ``mapInPandas`` task; the
number of partitions bounds how many requests are in flight.

Retry rules, per request, up to ``max_retries`` retries after the first
attempt:

* 200, 404 and any other status below 500 except 429: no retry;
* 429: retry after the ``Retry-After`` header, at least ``min(30, 2**n)`` s;
* 5xx, timeouts and connection errors: retry after ``2**n`` s.

The output has the shape of the captured call tables, one row per attempt,
so it feeds the rest of the warehouse unchanged. Lookups have side effects
and Spark may evaluate a plan more than once, so write the result before
using it twice (see :func:`capture`).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturehouse import storage
from fixturehouse.operators.calls import BROKEN_OFF
from fixturehouse.operators.ranking import cut_batches
from fixturehouse.sources.id_lists import BATCH_SIZE

Transport = Callable[[str, list, float], tuple]

CALL_SCHEMA = ("call_id bigint, run_id string, batch_id bigint, sub_no int, attempt int, "
               "requested array<string>, called_at timestamp, status int, fault string, "
               "retry_after string, body string")


def _wait(status, retry_after, n: int) -> float:
    backoff = float(2 ** n)
    if status == 429:
        try:
            floor = float(retry_after) if retry_after is not None else 0.0
        except ValueError:
            floor = 0.0
        return max(floor, min(30.0, backoff))
    return backoff


def _retryable(status) -> bool:
    return status is None or status == 429 or status >= 500


def _call_id(*parts) -> int:
    return xxhash.xxh64("|".join(map(str, parts))).intdigest() & 0x7FFF_FFFF_FFFF_FFFF


def lookup(batches: DataFrame, transport: Transport, endpoint: str, partitions: int = 30,
           max_retries: int = 3, timeout_s: float = 30.0, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every batch (run_id, batch_id, sub_no, ids) and capture each attempt."""

    def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                ids = list(row.ids)
                for n in range(max_retries + 1):
                    at = datetime.now(timezone.utc)
                    status = body = retry_after = fault = None
                    try:
                        status, body, retry_after = transport(endpoint, ids, timeout_s)
                    except TimeoutError:
                        fault = f"timeout after {timeout_s:g}s"
                    except (ConnectionError, OSError) as exc:
                        fault = f"{type(exc).__name__}: {exc}"
                    except Exception as exc:  # recorded as an unknown failure; the job goes on
                        status, fault = BROKEN_OFF, f"unexpected {type(exc).__name__}: {exc}"
                    out.append({
                        "call_id": _call_id(endpoint, row.run_id, row.batch_id, row.sub_no, n, at.isoformat()),
                        "run_id": row.run_id, "batch_id": row.batch_id, "sub_no": row.sub_no, "attempt": n,
                        "requested": ids, "called_at": at, "status": status, "fault": fault,
                        "retry_after": retry_after, "body": body,
                    })
                    if not _retryable(status) or n == max_retries:
                        break
                    sleep(_wait(status, retry_after, n))
            frame_out = pd.DataFrame(out, columns=[c.split()[0] for c in CALL_SCHEMA.split(", ")])
            frame_out["status"] = frame_out["status"].astype("Int32")
            frame_out["sub_no"] = frame_out["sub_no"].astype("Int32")
            yield frame_out

    src = batches.select("run_id", "batch_id", F.col("sub_no").cast("int"), "ids").repartition(partitions)
    return src.mapInPandas(fetch, CALL_SCHEMA)


def event_requests(event_batches: DataFrame) -> DataFrame:
    """First-pass requests from :func:`fixturehouse.sources.id_lists.batch_event_ids`."""
    return event_batches.select("run_id", F.col("batch_no").alias("batch_id"),
                                F.lit(None).cast("int").alias("sub_no"), "ids")


def market_requests(nested_markets: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Second-pass requests: each event batch's market IDs in first-seen
    order, cut into sub-batches of at most ``size``."""
    b = cut_batches(nested_markets, ["run_id", "batch_id"], "ordinal", "market_id", size)
    return b.select("run_id", "batch_id", F.col("batch_no").cast("int").alias("sub_no"), "ids")


def capture(calls: DataFrame, root: str, table: str) -> DataFrame:
    """Write fetched calls once and return them read back from storage."""
    path = storage.write(calls, root, table)
    return calls.sparkSession.read.parquet(path)
