"""Write page payloads as WARC archives from many tasks, and read such archives back.

Records are sorted by page and cut into shards of about equal size.  The cuts follow from the exact
sizes of all payloads, so the same pages give the same shards on any cluster.  Each task writes one
shard and starts a new file when the compressed size of the last reaches a limit.  The bytes follow
from the rows alone: headers and digests are made anew and nothing in them depends on when or where a
task runs.  A file is written under a temporary name and renamed when whole; the manifest, written
last, lists the files that count, so what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.stored import stored

RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
#: Written as the capture time where the pages have none.
DATE = "1970-01-01T00:00:00Z"
#: Payload bytes of a shard: a thousandth of all, but within these bounds.
LEAST_SHARD, MOST_SHARD = 32 << 20, 1 << 30
MANIFEST = "file string, records long, bytes long, sha256 string"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"
_END = b"\r\n\r\n"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(first: str, fields: dict[str, object]) -> bytes:
    """A header block; line breaks in a value, which would end it early, become spaces."""
    lines = [first, *[f"{name}: {' '.join(str(value).splitlines())}" for name, value in fields.items() if value is not None]]
    return "\r\n".join(lines).encode("utf-8", "replace") + _END


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record, compressed as a gzip member of its own.

    A revisit has the HTTP header of its page, with the length of the payload, but not the payload.
    """
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    head = _header("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "WARC-Profile": _PROFILE if revisit else None,
        "WARC-Refers-To": f"<{_ID}{'' if refers_to is None else refers_to}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    })
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # a gzip header without name or time
    return packer.compress(head + block + _END) + packer.flush()


class _Shard:
    """Files of one task: a temporary name while one grows, its final name once it is whole."""

    def __init__(self, folder: str, number: int, most_bytes: int):
        self.files, self.path = fs.FileSystem.from_uri(folder)
        self.number, self.most_bytes = number, most_bytes
        self.rolled, self.stream, self.done = 0, None, []

    def add(self, member: bytes) -> None:
        if self.stream is None:
            self.temporary = f"{self.path}/.{uuid.uuid4().hex}.tmp"
            self.stream, self.size, self.records, self.sum = self.files.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()
        self.stream.write(member)
        self.sum.update(member)
        self.size, self.records = self.size + len(member), self.records + 1
        if self.size >= self.most_bytes:
            self.close()

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            name = f"part-{self.number:06d}-{self.rolled:05d}.warc.gz"
            # Another attempt at this task writes the same bytes, so either file may stay.
            self.files.move(self.temporary, f"{self.path}/{name}")
            self.done.append((name, self.records, self.size, self.sum.hexdigest()))
            self.rolled, self.stream = self.rolled + 1, None


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder as a URI, so that Python opens it in the same file system as Spark does."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub("^file:/+", "file:///", found)


def _shard_starts(records: DataFrame) -> list[str]:
    """The place at which each shard but the first starts, by the exact sum of the bytes in front of it."""
    runs = stored(records.select("place", "bytes").repartitionByRange("place").withColumn("run", F.spark_partition_id()), "places")
    sums = [tuple(row) for row in runs.groupBy("run").agg(F.sum("bytes")).orderBy("run").collect()]
    if not sums:
        return []
    before = dict(zip([run for run, _ in sums], accumulate([size for _, size in sums], initial=0)))
    size = min(max(sum(size for _, size in sums) // 1000, LEAST_SHARD), MOST_SHARD)
    within = F.sum("bytes").over(Window.partitionBy("run").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)) - F.col("bytes")
    offsets = records.sparkSession.createDataFrame(list(before.items()), "run int, before long")
    shards = runs.join(offsets, "run").withColumn("shard", F.floor((within + F.col("before")) / size))
    return sorted({row.start for row in shards.groupBy("shard").agg(F.min("place").alias("start")).collect()})[1:]


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 1 << 30, least_bytes: int = 0) -> DataFrame:
    """Write a record per page below ``folder``, a new one, and return its manifest.

    The manifest has file, records, bytes and sha256, and lies in ``folder/manifest``.  Payloads are the
    html in UTF-8, a null one empty.  Of pages with equal payloads of at least ``least_bytes`` bytes the
    one with the largest page_id is a response and the others revisit it; a repeated row revisits the
    first copy of its page.  Null urls are left out of the header, and an empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    folder = _qualified(spark, folder)
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(f"{path}/archives")
    # Places sort like page_id, and rows without one by digest alone.  The digest parts the rows of a page_id that many rows share.
    page = F.lpad(F.hex(F.col("page_id").cast("long").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    payloads = (pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("sum", F.sha1("payload"))
                .withColumn("place", F.concat_ws(":", page, "sum")))
    records = stored(payloads.select("place", "page_id", "sum", F.length("payload").cast("long").alias("bytes")), "records")
    repeated = (records.where(F.col("bytes") >= least_bytes).groupBy("sum").agg(F.max("page_id").alias("first"), F.count("*").alias("times"))
                .where("times > 1 AND first IS NOT NULL").select("sum", "first"))
    starts = _shard_starts(records)

    @F.pandas_udf("int")
    def shard_of(places: pd.Series) -> pd.Series:
        return places.map(lambda place: bisect_right(starts, place)).astype("int32")

    # Which payload a record repeats travels as a row of its own in front of it, so each payload moves once.
    number = lambda column: column.cast("decimal(20,0)")  # a null in a long column would make it a float
    nothing = lambda kind: F.lit(None).cast(kind)
    told = records.join(repeated, "sum").select("place", number(F.col("page_id")).alias("page_id"), number(F.col("first")).alias("first"),
                                                nothing("string").alias("url"), nothing("binary").alias("payload")).distinct()
    rows = told.unionByName(payloads.select("place", number(F.col("page_id")).alias("page_id"), nothing("decimal(20,0)").alias("first"), "url", "payload"))
    shards = (rows.withColumn("shard", shard_of("place")).repartitionById(len(starts) + 1, "shard")
              .sortWithinPartitions("place", F.col("payload").isNotNull(), "url"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, before, known = None, None, (None, None)
        for batch in batches:
            for place, page_id, first, url, payload, part in batch.itertuples(index=False):
                page_id, first = (None if pd.isna(x) else int(x) for x in (page_id, first))
                if payload is None:
                    known = place, first
                    continue
                shard = shard or _Shard(f"{folder}/archives", part, file_bytes)
                first = known[1] if known[0] == place else page_id
                again = page_id is not None and before == place and len(payload) >= least_bytes
                before = place
                shard.add(record(page_id, url, payload, first, first != page_id or again))
        if shard:
            shard.close()
            yield pd.DataFrame(shard.done, columns=["file", "records", "bytes", "sha256"])

    shards.mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _fields(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode("utf-8").split("\r\n")[1:] if ": " in line)


def _members(stream) -> Iterator[bytes]:
    """The gzip members of a stream, one after another, however large the file."""
    packer, parts, data = zlib.decompressobj(31), [], stream.read(1 << 20)
    while data:
        parts.append(packer.decompress(data))
        data = packer.unused_data if packer.eof else b""
        if packer.eof:
            yield b"".join(parts)
            packer, parts = zlib.decompressobj(31), []
        data = data or stream.read(1 << 20)
    if parts:
        raise ValueError("the archive ends within a record")


def parse(data: bytes) -> tuple:
    """A record as ``RECORD`` has it; raises if its block or payload doesn't have the digest it states."""
    head, rest = data.split(_END, 1)
    fields = _fields(head)
    block = rest[:int(fields["Content-Length"])]
    http, payload = block.split(_END, 1)
    number = lambda name: int(found) if (found := fields.get(name, "").strip("<>").removeprefix(_ID)) else None
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if f"sha1:{_digest(block)}" != fields["WARC-Block-Digest"] or not revisit and _digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), None if revisit else payload, int(_fields(http)["Content-Length"]),
            digest, fields["WARC-Type"], number("WARC-Refers-To"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that the manifest below ``folder`` lists, with the columns of ``RECORD``.

    Revisits have a null payload, but the length and digest of the one they stand for.
    """
    folder = _qualified(spark, folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = fs.FileSystem.from_uri(f"{folder}/archives")
        frame = lambda rows: pd.DataFrame(rows, columns=[x.split()[0] for x in RECORD.split(", ")]).astype({"page_id": "Int64", "refers_to": "Int64"})
        for batch in batches:
            for name in batch["file"]:
                rows, size = [], 0
                with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for data in _members(stream):
                        rows.append(parse(data))
                        size += len(data)
                        if size > 16 << 20:
                            yield frame(rows)
                            rows, size = [], 0
                if rows:
                    yield frame(rows)

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return manifest.repartition(max(1, manifest.count())).mapInPandas(read, RECORD)
