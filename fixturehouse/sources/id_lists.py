"""Requested event IDs: the one-column CSV each run starts from.

Each line is one raw CSV cell. The first line is the ``event_id`` header,
possibly behind a byte-order mark. A cell wrapped in double quotes loses
them (``""`` inside stands for one quote), then outer white space is
stripped, Unicode white space included. Everything else is kept exactly:
case, full-width digits, junk and blanks, and repeated IDs stay as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturehouse.functions.coerce import strip_ws
from fixturehouse.operators.ranking import cut_batches, positions

# Requests ask for at most this many IDs each.
BATCH_SIZE = 50
# Lines of one list that a single task numbers.
BUCKET_LINES = 50_000

HEADER = "event_id"


def clean_cell(line) -> F.Column:
    """CSV cell text to the ID it stands for."""
    quoted = line.rlike(r'(?s)^".*"$') & (F.length(line) >= 2)
    inner = F.regexp_replace(F.regexp_extract(line, r'(?s)^"(.*)"$', 1), '""', '"')
    return strip_ws(F.when(quoted, inner).otherwise(line))


def read_event_ids(id_lines: DataFrame) -> DataFrame:
    """One row per non-header line: run_id, line_no, event_id, position.

    ``position`` is the 0-based rank of the line within its run.
    """
    cells = id_lines.where(F.col("line_no") != 0).select(
        "run_id", "line_no", clean_cell(F.col("line")).alias("event_id")
    )
    return positions(cells, ["run_id"], ["line_no"], F.floor(F.col("line_no") / BUCKET_LINES)).select(
        "run_id", "line_no", "event_id", F.col("position").cast("long")
    )


def batch_event_ids(event_ids: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Requested IDs cut into request batches of at most ``size``, in list order."""
    return cut_batches(event_ids, ["run_id"], "position", "event_id", size)


def read_id_csv(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """Lines of an ID-list CSV file in the shape of ``id_lists``.

    The file is read as text so no cell is reinterpreted; a leading
    byte-order mark and the header are recognised by :func:`read_event_ids`.
    Line numbers come from the file order within each part file.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    numbered = positions(
        lines.withColumn("_seq", F.monotonically_increasing_id()), [], ["_seq"], F.shiftright("_seq", 33), "line_no"
    )
    return numbered.select(F.lit(run_id).alias("run_id"), "line_no", "line")
