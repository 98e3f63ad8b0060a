"""Judges URLs by allow and block rules on hosts and path prefixes.

A host is keyed by its labels in reverse, so a rule's host and all its subdomains are one
interval of keys.  URLs and rules are dealt out by ranges of keys and sorted; one sweep keeps
the stack of rules whose interval is open and looks the URL's path up in it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: URLs whose keys set the bounds of the ranges; a fixed number at any input size.
BOUND_SAMPLE = 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``: a parent host's key begins its subdomains' keys."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def split_url(url: str) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL column; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _sweep(default: str):
    def best(stack: list, path: str):
        """The fitting rule with the longest text; of equals the one with the longer host."""
        found = None
        for key, paths, sizes in stack:
            for size in reversed(sizes):
                if path[:size] in paths:
                    length = len(key) + size
                    if found is None or length >= found[0]:
                        found = length, *paths[path[:size]]
                    break
        return found

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, dict, list]] = []  # key, rules by path, rising lengths of the paths
        part = None
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("part", "key", "is_url", "page_id", "host", "path", "verdict"))):
                at, key, is_url, page, host, path, verdict = row
                if at != part:
                    stack, part = [], at
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if is_url:
                    rule = best(stack, path)
                    out.append((page, host, path, rule and rule[1], rule[2] if rule else default))
                else:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}, []))
                    _, paths, sizes = stack[-1]
                    paths.setdefault(path, (host + path, verdict))
                    if len(path) not in sizes:
                        insort(sizes, len(path))
            columns = list(zip(*out)) if out else [[]] * 5
            kinds = [batch.schema.field("page_id").type, *[pa.string()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["page_id", "host", "path", "rule", "verdict"])

    return run


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: host, path, the rule that decides (or null) and the verdict.

    ``rules`` has ``(host, path, verdict)``.  A rule fits its host and every subdomain if the
    URL's path starts with the rule's; the longest rule wins, and of rules that repeat a host
    and path the one whose verdict sorts first.  URLs that no rule fits, null ones included,
    get ``default``.  Repeated rows are judged each.
    """
    host, path = split_url(url_col)
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")).withColumn("key", _key(F.col("host")))
    # Every partition sends its own candidates, so they are thinned first to about twice the sample.
    draw, step = F.xxhash64("page_id", "key"), max(1, pages.count() // (2 * BOUND_SAMPLE))
    sample = sorted(r["key"] for r in urls.where(F.pmod(draw, F.lit(step)) == 0).orderBy(draw).limit(BOUND_SAMPLE)
                    .select("key").collect())
    parts = max(1, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bounds = [sample[i * len(sample) // parts] for i in range(1, parts)] if sample else []
    id_type = urls.schema["page_id"].dataType.simpleString()

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """URLs of one key that spans several ranges are spread over them; rules go to all they reach."""
        for batch in batches:
            keys, url = batch.column("key").to_pylist(), batch.column("is_url").to_pylist()
            rows, at = [], []
            for i, (key, is_url) in enumerate(zip(keys, url)):
                low, high = bisect_left(bounds, key), bisect_right(bounds, key if is_url else key + "\U0010ffff")
                if is_url:
                    rows.append(i)
                    at.append(low + crc32(str(batch.column("page_id")[i]).encode()) % (high - low + 1))
                else:
                    rows.extend([i] * (high - low + 1))
                    at.extend(range(low, high + 1))
            chosen = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), *chosen.columns], ["part", *batch.schema.names])

    known = rules.select(F.lit(None).cast(id_type).alias("page_id"), F.translate("host", UPPER, LOWER).alias("host"),
                         F.col("path"), F.col("verdict")).dropna(subset=["host", "path", "verdict"]).withColumn("key", _key(F.col("host")))
    events = urls.withColumn("verdict", F.lit(None).cast("string")).withColumn("is_url", F.lit(True)).unionByName(
        known.withColumn("is_url", F.lit(False)))
    columns = f"page_id {id_type}, host string, path string, key string, verdict string, is_url boolean"
    return (events.mapInArrow(dealt, f"part int, {columns}")
            .repartitionById(parts, "part").sortWithinPartitions("part", "key", "is_url", "path", "verdict")
            .mapInArrow(_sweep(default), f"page_id {id_type}, host string, path string, rule string, verdict string"))
