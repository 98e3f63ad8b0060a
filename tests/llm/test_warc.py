"""The archives here are made up for the tests."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from catchlake.llm import warc


def arc(version, records, rest=b"text/html"):
    about = b"%d 0 test\nfields\n\n" % version
    out = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain %s%d\n%s" % (b"200 - - 0 t.arc " * (version == 2), len(about), about)
    for url, block in records:
        out += b"%s 192.0.2.7 20010203040506 %s %d\n%s\n" % (url, rest + b" 200 - - 9 t.arc" * (version == 2), len(block), block)
    return out


LONG = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n" + b"WARC/1.0\r\n\r\n\xff\x00 payload " * 9


def test_converts_and_reads_back(spark):
    first = arc(1, [(b"http://a.b/with space", LONG), (b"http://a.b/2", b"no header"), (b"http://a.b/3", b"")])
    second = arc(2, [(b"http://c.d/", LONG), (b"http://c.d/2", b"no header"), (b"http://c.d/4", LONG)])
    files = spark.createDataFrame([("x/2.arc", bytearray(gzip.compress(second))), ("x/1.arc", bytearray(first))], "path string, content binary")
    found = {r.url: r for r in warc.convert(files, F.col("url")).collect()}
    assert len(found) == 6
    stored = found["http://a.b/with space"]
    payload = LONG.partition(b"\r\n\r\n")[2]
    assert (stored.record_type, stored.payload_bytes, stored.date) == ("response", len(payload), "2001-02-03T04:05:06Z")
    assert stored.payload_digest == hashlib.sha256(payload).hexdigest()
    for url in ("http://c.d/", "http://c.d/4"):
        assert (found[url].record_type, found[url].refers_to, found[url].payload_bytes) == ("revisit", stored.record_id, None)
        assert bytes(found[url].head) == LONG.partition(b"\r\n\r\n")[0] + b"\r\n\r\n"
    assert found["http://a.b/2"].record_type == found["http://c.d/2"].record_type == "response"
    assert found["http://a.b/3"].payload_bytes == 0


def test_truncated_archive_is_an_error():
    with pytest.raises(ValueError, match="ends early"):
        list(warc.read_arc(arc(1, [(b"http://a.b/", LONG)])[:-9]))
