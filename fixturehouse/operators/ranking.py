"""Positions within groups that stay balanced when one group is huge.

``row_number()`` over a window partitioned by the group key sends a whole
group to one task, so a backfill run holding a third of all rows would be
ranked by a single core. Here every group is cut into buckets by a function
of the data that never falls in the wanted order. Rows are numbered within
their bucket, and the sizes of the earlier buckets turn that into a position
in the group. Nothing depends on how Spark happens to partition the rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, group: list[str], order: list[str], bucket: Column, out: str = "position") -> DataFrame:
    """Add ``out``: the 0-based rank of each row within ``group`` by ``order``.

    ``bucket`` must not fall when rows are in that order; it decides how many
    rows one task numbers. ``group`` + ``order`` should be unique; ties are
    numbered arbitrarily.
    """
    rows = df.withColumn("_bucket", bucket)
    keys = [*group, "_bucket"]
    earlier = Window.partitionBy(*group or [F.lit(0)]).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(k).alias(f"_of{k}") for k in keys], F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of{k}")) for k in keys])
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return rows.withColumn("_row", local).join(sizes, same).withColumn(out, F.col("_offset") + F.col("_row")).drop(
        "_row", "_offset", "_bucket", *[f"_of{k}" for k in keys])


def cut_batches(df: DataFrame, group: list[str], position: str, value: str, size: int) -> DataFrame:
    """Consecutive batches of at most ``size`` values per group, in position order.

    Returns ``group`` + ``batch_no``, ``ids`` (values in order) and ``n_ids``.
    Each group of the aggregate holds at most ``size`` rows.
    """
    batched = df.withColumn("batch_no", F.floor(F.col(position) / F.lit(size)).cast("long"))
    agg = batched.groupBy(*group, "batch_no").agg(
        F.sort_array(F.collect_list(F.struct(F.col(position).alias("p"), F.col(value).alias("v")))).alias("_items")
    )
    return agg.select(
        *group,
        "batch_no",
        F.transform("_items", lambda x: x["v"]).alias("ids"),
        F.size("_items").cast("int").alias("n_ids"),
    )
