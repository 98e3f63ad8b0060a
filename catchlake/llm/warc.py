"""Converts legacy ARC archives to WARC, and reads WARC archives.

An ARC file opens with a record that names its version, which says what the header line of
every record holds; the line's last field is the record's length.  Each record becomes a WARC
record with an identifier, time, type and digests made from what the ARC record has.

Archives are written by Spark's text writer as gzip files.  The record delimiter of the format,
an empty line, is written as the line separator, so any store that Spark writes to will do.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchlake.llm.common import staged
from catchlake.session import new_run_dir

#: Fields after the URL in a record's header line, by the version of the file.
ARC_FIELDS = {
    b"1": ("ip", "date", "mime", "length"),
    b"2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Payloads shorter than this are always stored, even when an equal one is.
SMALLEST_REVISIT = 100
END = b"\r\n\r\n"
REVISIT_PROFILE = b"http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """A response's header, with the empty line that ends it, and its payload."""
    head, end, payload = block.partition(END)
    return (head + end, payload) if end and block.startswith(b"HTTP/") else (b"", block)


def read_arc(content: bytes) -> Iterator[dict]:
    """The records of an ARC file; a file may be gzipped whole or record by record.

    URLs may hold spaces, so the header line is cut from its end.  A truncated last record
    raises ``ValueError``.
    """
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    fields = None
    while line := stream.readline():
        line = line.rstrip(b"\r\n")
        if not line:
            continue
        names = fields or ARC_FIELDS[b"1"]
        if fields is None:  # the version block's own line has the length last in either version
            length = int(line.rsplit(b" ", 1)[1])
            fields = ARC_FIELDS[stream.read(length).split(b" ", 1)[0].strip()]
            continue
        url, *values = line.rsplit(b" ", len(names))
        record = dict(zip(names, values)) | {"url": url}
        block = stream.read(int(record["length"]))
        if len(block) != int(record["length"]):
            raise ValueError(f"record of {url!r} ends early")
        yield record | {"block": block}


def _converted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["url", "date", "ip", "head", "payload", "payload_bytes", "payload_digest", "record_id"]
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            held, size = [], 0
            for number, record in enumerate(read_arc(content.as_py())):
                head, payload = _split_http(record["block"])
                date = record["date"].decode("latin-1").ljust(14, "0")
                date = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
                name = f"{path} {number}"
                held.append((record["url"].decode("utf-8", "replace"), date, record["ip"].decode("latin-1"), head, payload, len(payload),
                             hashlib.sha256(payload).hexdigest(), f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}"))
                size += len(payload)
                if size > 1 << 23:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*held)], names)


def convert_arc(files: DataFrame) -> DataFrame:
    """One row per record of ARC files ``(path, content)``, with its WARC identifier, time and digest.

    The identifier is made from the file's path and the record's place, so it is the same in every run.
    """
    return files.select("path", "content").mapInArrow(
        _converted, "url string, date string, ip string, head binary, payload binary, payload_bytes bigint, payload_digest string, record_id string")


def with_types(records: DataFrame, order: Column) -> DataFrame:
    """Adds ``refers_to``: for a payload stored already, the record that has it.

    Of records with equal payloads the one with the smallest ``order`` is stored.  Copies are
    found from digests, counted before they are shuffled.  What was found is written first, so
    that the join sees its size: if that is small, no payload is shuffled.
    """
    keyed = records.withColumn("order", order)
    firsts = staged(keyed.where(F.col("payload_bytes") >= SMALLEST_REVISIT).groupBy(F.col("payload_digest").alias("digest")).agg(
        F.min("order").alias("first"), F.min_by("record_id", "order").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1"), "copies")
    return keyed.join(firsts, F.col("payload_digest") == F.col("digest"), "left").withColumn(
        "refers_to", F.when(F.col("order") != F.col("first"), F.col("first_id"))).drop("digest", "first", "first_id", "n", "order")


def write_warc(records: DataFrame, path: str) -> None:
    """Writes typed records as gzipped WARC 1.0 files below ``path``.

    Every file is a run of records: header, block, empty line.  A revisit has the HTTP header only.
    """
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(name + ": "), value, F.lit("\r\n"))

    header = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<"), F.col("refers_to"), F.lit(">"))),
                                 line("WARC-Profile", F.lit(REVISIT_PROFILE.decode())))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    records.select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write.option(
        "lineSep", END.decode()).option("compression", "gzip").text(path)


def read_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of a WARC file, gzipped or not."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _catalogued(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "record_type", "url", "date", "payload_digest", "payload_bytes", "refers_to", "head"]
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for fields, block in read_warc(content.as_py()):
                head, payload = _split_http(block)
                stored = fields["warc-type"] == "response"
                digest = fields["warc-payload-digest"].removeprefix("sha256:")
                if stored and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"payload of {fields['warc-record-id']} does not have its digest")
                rows.append((fields["warc-record-id"].strip("<>"), fields["warc-type"], fields["warc-target-uri"],
                             fields["warc-date"], digest, len(payload) if stored else None,
                             fields.get("warc-refers-to", "").strip("<>") or None, head))
            if rows:
                kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def catalogue(spark, path: str) -> DataFrame:
    """One row per record of the WARC files below ``path``, with its HTTP header but not its payload.

    Stored payloads are checked against their digests.  ``payload_bytes`` of a revisit is null.
    """
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(
        _catalogued, "record_id string, record_type string, url string, date string, payload_digest string, "
                     "payload_bytes bigint, refers_to string, head binary")


def convert(files: DataFrame, order: Column) -> DataFrame:
    """Converts ARC files to WARC files in the session's shared folder and returns their catalogue."""
    path = new_run_dir(files.sparkSession, "warc")
    write_warc(with_types(staged(convert_arc(files), "arc"), order), path)
    return catalogue(files.sparkSession, path)
