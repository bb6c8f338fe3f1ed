"""Versioned Parquet tables: write a new version, then switch readers to it.

A table is a folder of numbered versions ``v000001``, ``v000002`` ... Each
version is written completely by one Spark job, and Spark marks a finished
write with a ``_SUCCESS`` file. Readers take the highest version that has
the marker, so they keep seeing the previous version until the new one is
complete, and a crashed write is simply ignored. Nothing is updated in
place and nothing is deleted, so a job that fails half-way can be rerun.

Paths go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS or object stores.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_VERSION = re.compile(r"^v(\d{6})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, table_path: str) -> list[tuple[int, bool]]:
    fs, p = _fs(spark, table_path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if m and st.isDirectory():
            done = fs.exists(st.getPath().suffix("/_SUCCESS"))
            out.append((int(m.group(1)), done))
    return sorted(out)


def latest_path(spark: SparkSession, root: str, table: str) -> str | None:
    """Path of the newest complete version of ``table``, if any."""
    done = [v for v, ok in _versions(spark, f"{root}/{table}") if ok]
    return f"{root}/{table}/v{done[-1]:06d}" if done else None


def read(spark: SparkSession, root: str, table: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest complete version, or an empty frame of ``schema`` if none."""
    path = latest_path(spark, root, table)
    if path is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None,
          validate=None) -> str:
    """Write ``df`` as the next version of ``table`` and return its path.

    Version numbers never repeat, even after a failed write, so a job never
    writes into the folder it is reading. With ``validate``, the rows are
    first written to a staging folder and checked there (``validate`` gets
    the staged DataFrame and raises to refuse it); only then is the folder
    renamed into place, which is the moment readers switch.
    """
    spark = df.sparkSession
    taken = [v for v, _ in _versions(spark, f"{root}/{table}")]
    path = f"{root}/{table}/v{(max(taken) + 1 if taken else 1):06d}"
    target = path if validate is None else f"{root}/{table}/_staging-{uuid.uuid4().hex}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    if validate is not None:
        validate(spark.read.parquet(target))
        fs, src = _fs(spark, target)
        _, dst = _fs(spark, path)
        if not fs.rename(src, dst):
            raise OSError(f"could not switch {target} to {path}")
    return path


# --- run-partitioned tables -------------------------------------------------------
#
# Bronze grows by run, and landing or re-landing a run must touch only that
# run. A run-partitioned table keeps its rows in folders
# ``<table>/data/landing=N/run_id=R`` plus a manifest: a small versioned table
# with one row per live run naming the folder that holds it. Landing writes
# a new landing with only the landed runs, then a new manifest; readers switch
# when the manifest is complete. Retention writes a manifest without the
# retired runs. No file is updated or removed, and work is proportional to
# the runs landed, not to the table. Readers open the folders of the runs they
# want in a single scan, however many landings there were.

MANIFEST_SCHEMA = StructType([StructField("run_id", StringType()), StructField("folder", StringType())])
#: Payloads are long JSON texts, which this codec packs much closer than the default.
CODEC = "zstd"
#: Compaction aims at files of this size.
FILE_BYTES = 128 << 20


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def manifest(spark: SparkSession, root: str, table: str) -> DataFrame:
    """(run_id, folder) of every live run of a run-partitioned table."""
    return read(spark, f"{root}/{table}", "manifest", MANIFEST_SCHEMA)


def write_runs(df: DataFrame, root: str, table: str, run_ids: list[str] | None = None) -> None:
    """Replace runs ``run_ids`` (all if None) of a run-partitioned table with ``df``'s rows.

    A listed run without rows in ``df`` ends up empty.
    """
    spark = df.sparkSession
    data = f"{root}/{table}/data"
    taken = [int(name.split("=")[1]) for name in _children(spark, data) if name.startswith("landing=")]
    landing = f"landing={max(taken, default=0) + 1:06d}"
    df.write.mode("errorifexists").partitionBy("run_id").parquet(f"{data}/{landing}", compression=CODEC)
    landed = [(unquote(name.split("=", 1)[1]), f"{landing}/{name}")
              for name in _children(spark, f"{data}/{landing}") if name.startswith("run_id=")]
    live = spark.createDataFrame(landed, MANIFEST_SCHEMA)
    if run_ids is not None:
        live = manifest(spark, root, table).where(~F.col("run_id").isin(run_ids)).unionByName(live)
    write(live.coalesce(1), f"{root}/{table}", "manifest")


def retire_runs(spark: SparkSession, root: str, table: str, run_ids: list[str]) -> None:
    """Hide runs from a run-partitioned table by writing a manifest without them."""
    kept = manifest(spark, root, table).where(~F.col("run_id").isin(run_ids))
    write(kept.coalesce(1), f"{root}/{table}", "manifest")


def read_runs(spark: SparkSession, root: str, table: str, schema: StructType,
              run_ids: list[str] | None = None) -> DataFrame:
    """Rows of the live runs of a run-partitioned table, or of those in ``run_ids``.

    The manifest has one row per run, so the list of folders is bounded by the
    number of runs; other runs' folders are not even listed.
    """
    live = manifest(spark, root, table)
    if run_ids is not None:
        live = live.where(F.col("run_id").isin(run_ids))
    folders = sorted(r.folder for r in live.collect())
    if not folders:
        return spark.createDataFrame([], schema)
    base = f"{root}/{table}/data"
    rows = spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{f}" for f in folders])
    return rows.select(*schema.fieldNames())


def compact_runs(spark: SparkSession, root: str, table: str, schema: StructType, file_bytes: int = FILE_BYTES) -> list[str]:
    """Rewrite the runs that lie in more files than their size needs, all as one
    landing; returns their IDs. Large runs keep several files."""
    wanted = []
    for run_id, folder in manifest(spark, root, table).collect():
        fs, path = _fs(spark, f"{root}/{table}/data/{folder}")
        size = fs.getContentSummary(path)
        files = -(-size.getLength() // file_bytes)
        if size.getFileCount() > files:
            wanted.append((run_id, files))
    if wanted:
        run_ids = [run_id for run_id, _ in wanted]
        files = spark.createDataFrame(wanted, "run_id string, _files long")
        rows = read_runs(spark, root, table, schema, run_ids)
        part = F.pmod(F.xxhash64(*[c for c in rows.columns if c != "run_id"]), F.col("_files"))
        rows = rows.join(F.broadcast(files), "run_id").repartition("run_id", part).drop("_files")
        write_runs(rows, root, table, run_ids)
    return [run_id for run_id, _ in wanted]
