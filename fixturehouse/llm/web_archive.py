"""Web pages to WARC archives and back, and one global index of their captures.

Archives hold a response record for the first page of each payload and revisit
records for the others. They are read as streams, record by record, into sorted
runs of captures. The runs are cut into ranges of the global order, each small
enough for one task, and a loser tree merges the runs of a range."""

from __future__ import annotations

import io
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturehouse.llm.batches import shared_folder, slices, stored

#: Records in one archive file at most. One task reads a file, since gzip can't be split.
FILE_RECORDS = 4000
#: Captures in one sorted run at most, and in one range of the merge on average.
RUN_ROWS, RANGE_ROWS = 50_000, 200_000
#: Captures of a run that a merge unpacks at a time.
UNPACKED = 1000
#: First line of every record.
VERSION = "WARC/1.1\r\n"
HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
INDEX = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
         "url string, url_key string, captured_at string")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in base32: 40 bits at a time."""
    digits = F.sha1(payload)
    parts = (F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31))
    return F.translate(F.concat(*parts), HEX32, BASE32)


def _uri(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))


def records(rows: DataFrame, kind: str) -> DataFrame:
    """The WARC record of each row without the closing empty lines. Responses need a
    column ``payload``, revisits the page they refer to as ``first``."""
    revisit = kind == "revisit"
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"),
                     F.lit("\r\n\r\n"), F.lit("") if revisit else F.col("payload"))
    refers = F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                      _uri("first")) if revisit else F.lit("")
    return rows.withColumn("block", block).select(F.concat(
        F.lit(f"{VERSION}WARC-Type: {kind}\r\nWARC-Record-ID: "), _uri("id"),
        F.lit("\r\nWARC-Date: "), F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.col("url")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), refers,
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit("\r\n\r\n"), F.col("block")).alias("value"))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   captured_at: Column | None = None) -> None:
    """Writes a gzipped WARC record per row into files below ``folder``.

    Of the pages with equal payload, that with the smallest id is a response and
    the others are revisits of it. Rows that repeat a response's id are responses
    too; pages without an id are revisits if any page of their payload has one. A
    null payload counts as empty, a null URL is left out. ``captured_at`` is the
    time of capture; without it, ids stand for seconds, which keeps their order.

    Revisits are found by digests alone, so that a payload many pages share isn't moved."""
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.col(page_id).cast("long").alias("id"), F.regexp_replace(F.col(url), r"[\x00-\x20\x7F]", "%20").alias("url"),
        payload.alias("payload"), F.octet_length(payload).alias("size"), base32_sha1(payload.cast("binary")).alias("digest"),
        (captured_at if captured_at is not None else F.timestamp_seconds(F.coalesce(F.col(page_id).cast("long"), F.lit(0)))).alias("at"))
    known = stored(rows.drop("payload"))
    shared = known.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("times")).filter("times > 1 AND first IS NOT NULL")
    revisits = stored(known.join(shared.drop("times"), "digest").filter("id IS NULL OR id <> first"))
    gone = revisits.select(F.col("id").alias("gone"), F.col("digest").alias("shared"))
    responses = rows.join(gone, F.col("id").eqNullSafe(F.col("gone")) & (F.col("digest") == F.col("shared")), "left_anti")
    (records(responses, "response").union(records(revisits, "revisit")).write.option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(folder))


def url_key(url: str | None) -> str:
    """Host labels from the top, then path and query: com,example)/a?b."""
    parts = urlsplit(url or "") if url and "[" not in url else urlsplit("")
    host = ",".join(reversed((parts.netloc.rpartition("@")[2].partition(":")[0]).lower().split(".")))
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


class Joined(io.RawIOBase):
    """A binary file made of parts that are fetched as they are read."""

    def __init__(self, parts: Iterator[bytes]):
        self.parts, self.rest = parts, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.rest:
            part = next(self.parts, None)
            if part is None:
                return 0
            self.rest = memoryview(part)
        n = min(len(buffer), len(self.rest))
        buffer[:n], self.rest = self.rest[:n], self.rest[n:]
        return n


def read_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, content block) of every record of one or more archives."""
    fields: dict[str, str] = {}
    while line := file.readline():
        name, colon, value = line.decode().rstrip("\r\n").partition(": ")
        if colon:
            fields[name] = value
        elif fields and not name:
            yield fields, file.read(int(fields["Content-Length"]))
            fields = {}


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def capture(fields: dict[str, str], block: bytes) -> tuple:
    """The INDEX row of one record; digests of responses are checked."""
    head, _, payload = block.partition(b"\r\n\r\n")
    size = int(head.rpartition(b"Content-Length: ")[2])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload), b32encode(sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    url = fields.get("WARC-Target-URI")
    return (_page(fields["WARC-Record-ID"]), size, digest, kind, _page(fields.get("WARC-Refers-To")), url, url_key(url), fields["WARC-Date"])


def order(row: tuple) -> tuple:
    """Sort key of an index row: URL key, capture time, page."""
    return row[6], row[7], row[0] is not None, row[0] or 0


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Sorted runs merged by a tree of losers: each inner node keeps the run that
    lost there, so that one path of comparisons follows every row taken."""
    k = len(runs)
    sources = [iter(run) for run in runs]
    heads = [next(s, None) for s in sources]
    keys = [(h is None, order(h) if h else ()) for h in heads]
    losers = [-1] * max(k, 1)

    def play(run: int) -> int:
        node = (run + k) // 2
        while node:
            if losers[node] < 0:  # the first to arrive waits for its opponent
                losers[node] = run
                return -1
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, play(run)) if k > 1 else 0
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        keys[winner] = (heads[winner] is None, order(heads[winner]) if heads[winner] else ())
        winner = play(winner) if k > 1 else 0


def _batch(rows: list[tuple], names: list[str], types: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def unpacked(batches: list[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a run, of which few at a time become Python values."""
    for batch in batches:
        for at in range(0, batch.num_rows, UNPACKED):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, UNPACKED).columns))


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of all archives below ``folder`` (columns of INDEX), globally
    ordered by URL key, capture time and page: partitions are ranges of that
    order, and every partition is sorted."""
    names = [part.split()[0] for part in INDEX.split(", ")]
    types = [pa.int64() if part.endswith("long") else pa.string() for part in INDEX.split(", ")]

    def index(batches):
        # Spark cut the archives at the version lines, wherever these stood; they are put back
        parts = (value + VERSION.encode() for part in slices(batches, 0) for value in part.column(0).to_pylist())
        captures = (capture(*r) for r in read_records(io.BufferedReader(Joined(parts))))
        while rows := sorted(islice(captures, RUN_ROWS), key=order):
            run = uuid.uuid4().hex
            yield _batch([(*row, run) for row in rows], [*names, "run"], [*types, pa.string()])

    def merge(batches):
        runs: dict[str, list[pa.RecordBatch]] = {}
        for batch in batches:
            ends = pc.run_end_encode(batch.column("run"))
            start = 0
            for run, end in zip(ends.values.to_pylist(), ends.run_ends.to_pylist()):
                runs.setdefault(run, []).append(batch.slice(start, end - start).select(names))
                start = end
        merged = merge_runs([unpacked(run) for run in runs.values()])
        while rows := list(islice(merged, 10_000)):
            yield _batch(rows, names, types)

    texts = spark.read.option("pathGlobFilter", "*.gz").option("lineSep", VERSION).text(folder)
    runs = stored(texts.select(F.col("value").cast("binary")).mapInArrow(index, f"{INDEX}, run string"))
    place = ["url_key", "captured_at", "page_id"]
    ranges = max(spark.sparkContext.defaultParallelism, -(-runs.count() // RANGE_ROWS))
    return runs.repartitionByRange(ranges, *place).sortWithinPartitions("run", *place).mapInArrow(merge, INDEX)


def archive_round_trip(pages: DataFrame, **columns) -> DataFrame:
    """Writes the pages to archives in the shared folder and reads them back."""
    folder = shared_folder(pages.sparkSession)
    write_archives(pages, folder, **columns)
    return read_captures(pages.sparkSession, folder)
