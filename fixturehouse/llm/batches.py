"""Shared helpers: texts mapped in small Arrow batches, stored intermediates."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A slice handed to Python code ends once its texts reach this many bytes.
SLICE_BYTES = 1 << 20
#: Rows that pass between Spark and Python code at once: both sides hold all their texts.
BATCH_ROWS = 1000
#: Partial sums are added up in this many tasks before the driver adds the rest.
SUMS = 8


def slices(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in slices of about SLICE_BYTES of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(docs: DataFrame, columns: list[str], function: Callable, schema: str) -> DataFrame:
    """Rows made by ``function(key values, texts)`` from every row's key and
    whole text. ``columns`` names key and text; other columns are not read.
    ``function`` gets an Arrow array and a list, and returns one sequence per
    column of ``schema``."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for part in slices(batches):
            made = function(part.column(0), part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [x.cast(f.type) if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(made, fields)],
                schema=fields)

    key, text = columns
    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string")).mapInArrow(run, schema)


def shared_folder(spark: SparkSession) -> str:
    """A new folder that driver and executors share: below the session's
    checkpoint folder or, where none is set, below its warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = root or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def stored(frame: DataFrame) -> DataFrame:
    """The frame written once to the shared folder and read back, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    spark, setting = frame.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    path, rows = shared_folder(spark), spark.conf.get(setting)
    spark.conf.set(setting, min(int(rows), BATCH_ROWS) if int(rows) > 0 else BATCH_ROWS)
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(setting, rows)
    return spark.read.schema(frame.schema).parquet(path)


def fold(key: str):
    """crc32 of the key as text, modulo 3: documents with 1 are held out."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(3))


def summed(frame: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of the vectors of ``size`` numbers that ``part`` makes
    of batches: one vector per partition, added up by SUMS tasks and the driver."""
    def total(values) -> Iterator[pa.RecordBatch]:
        result = np.zeros(size)
        for value in values:
            result += value
        yield pa.RecordBatch.from_pydict({"v": [result.tobytes()]})

    def add(batches):
        return total(np.frombuffer(v) for b in batches for v in b.column(0).to_pylist())

    rows = frame.mapInArrow(lambda batches: total(map(part, batches)), "v binary").repartition(SUMS).mapInArrow(add, "v binary")
    return sum((np.frombuffer(r.v) for r in rows.collect()), np.zeros(size))


def chosen_rows(docs: DataFrame, key: str, keys: DataFrame, limit: int) -> DataFrame:
    """``docs`` joined with ``keys`` on ``key``, nulls included. Up to ``limit`` keys
    are broadcast, so that texts stay where they are; more are shuffled."""
    keys = keys.withColumnRenamed(key, "chosen")
    return docs.join(F.broadcast(keys) if keys.count() <= limit else keys, F.col(key).eqNullSafe(F.col("chosen"))).drop("chosen")
