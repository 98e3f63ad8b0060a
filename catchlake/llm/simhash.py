"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Finding the links: with distance d, a 64-bit fingerprint is cut into the fewest segments
of which one must differ by at most one bit (three for d = 4).  Each segment is indexed once
per bit with that bit as a wildcard, so fingerprints that differ there by one bit or none meet
under an equal key.  Fingerprints under one key are compared, and links that hold are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchlake.llm.common import runs, staged, whole_groups
from catchlake.llm.components import connected_components

BITS = 64
#: Fingerprints under one key that a task compares directly; a larger group is dealt out again by more bits.
LARGEST_GROUP = 4096
#: From this size on, a group yields a spanning forest of its links instead of the links.
PAIRED_GROUP = 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the text's word shingles, A-Z lower-cased; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate(map(len, words), lambda at, n: at + n + 1, initial=0))
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(joined, 42)]
    else:
        hashes = [digest(joined[a:z - 1], 42) for a, z in zip(starts, starts[shingle:])]
    hashes = np.array(hashes, np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp)`` per document, ``fp`` the fingerprint's 64 bits as a signed long."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fp bigint")


def _segments(distance: int) -> list[np.ndarray]:
    """Bit places of the fewest segments of which one differs by at most one bit."""
    return np.array_split(np.arange(BITS), distance // 2 + 1)


def _mask(places: np.ndarray) -> np.uint64:
    return np.bitwise_or.reduce(np.left_shift(np.uint64(1), places.astype(np.uint64)))


def _variants(distance: int):
    """Indexes each fingerprint under its one-wildcard segment variants."""
    plan = [(np.uint64(bit), _mask(places) & ~(np.uint64(1) << np.uint64(bit)))
            for places in _segments(distance) for bit in places]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy().view(np.uint64)
            node = batch.column("node").to_numpy()
            for at in range(0, len(fp), 4096):
                part = fp[at:at + 4096]
                keys = np.concatenate([_key(part, keep, bit) for bit, keep in plan])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(np.tile(part, len(plan)).view(np.int64)),
                     pa.array(np.tile(node[at:at + 4096], len(plan)))], ["key", "fp", "node"])

    return run


def _forest(fp: np.ndarray, node: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of a group's links, found breadth first with one pass per fingerprint."""
    left, ends, starts = np.arange(len(fp)), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(fp[left] ^ fp[at]) <= distance
            found = left[near]
            if len(found):
                left = left[~near]
                queue.extend(found)
                starts.append(np.full(len(found), node[at]))
                ends.append(node[found])
    return (np.concatenate(starts), np.concatenate(ends)) if starts else (node[:0], node[:0])


def _key(fp: np.ndarray, kept: np.uint64 | np.ndarray, tag: np.uint64 | np.ndarray) -> np.ndarray:
    """One number for the kept bits' values and the tag that tells which bits they are."""
    return (fp & kept) * np.uint64(0x9E3779B97F4A7C15) + tag


def _link(distance: int, largest: int, first_round: bool):
    """Compares the fingerprints under each key; deals groups over ``largest`` out again by finer keys."""
    segments = _segments(distance)
    masks = np.array([_mask(places) for places in segments])
    lasts = np.array([places[-1] for places in segments])

    def reported_here(key: np.ndarray, fp: np.ndarray, differ: np.ndarray) -> np.ndarray:
        """Whether this is the one key, of the many a pair can share, under which it is reported."""
        bit = np.zeros(len(differ), np.int64)
        for places, whole in reversed(list(zip(segments, masks))):
            inside = differ & whole
            ones = np.bitwise_count(inside)
            bit[ones == 0] = places[0]
            bit[ones == 1] = np.log2(inside[ones == 1].astype(np.float64)).astype(np.int64)
        tag = bit.astype(np.uint64)
        return _key(fp, masks[np.searchsorted(lasts, bit)] & ~(np.uint64(1) << tag), tag) == key

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            key, fp = (table[c].to_numpy().view(np.uint64) for c in ("key", "fp"))
            node = table["node"].to_numpy()
            bounds = runs(key)
            sizes = np.diff(bounds)
            size_at = np.repeat(sizes, sizes)
            starts, ends = [node[:0]], [node[:0]]
            for step in range(1, min(PAIRED_GROUP, int(sizes.max(initial=0)))):
                at = np.flatnonzero((key[step:] == key[:-step]) & (size_at[:-step] < PAIRED_GROUP))
                differ = fp[at] ^ fp[at + step]
                near = np.bitwise_count(differ) <= distance
                at, differ = at[near], differ[near]
                if first_round:
                    at = at[reported_here(key[at], fp[at], differ)]
                starts.append(node[at])
                ends.append(node[at + step])
            for i in np.flatnonzero(sizes >= PAIRED_GROUP):
                span = slice(bounds[i], bounds[i + 1])
                if sizes[i] <= largest:
                    a, b = _forest(fp[span], node[span], distance)
                    starts.append(a)
                    ends.append(b)
                else:
                    yield from _finer(fp[span], node[span], distance)
            a, b = np.concatenate(starts), np.concatenate(ends)
            none = pa.nulls(len(a), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), none, none], ["a", "b", "key", "fp"])

    return run


def _finer(fp: np.ndarray, node: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    """Deals a large group out again by the bits in which its members differ.

    Of ``distance`` + 1 parts of those bits, linked fingerprints agree in one.  Every round
    fixes more bits and fingerprints are distinct, so groups must end below the limit.
    """
    open_bits = np.bitwise_or.reduce(fp) ^ np.bitwise_and.reduce(fp)
    places = np.array([bit for bit in range(BITS) if int(open_bits) >> bit & 1])
    for part in np.array_split(places, distance + 1):
        kept = ~(open_bits & ~_mask(part))
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(fp), pa.int64()), pa.array(node), pa.array(_key(fp, kept, kept).view(np.int64)),
             pa.array(fp.view(np.int64))], ["a", "b", "key", "fp"])


def links(nodes: DataFrame, distance: int = 4, largest: int = LARGEST_GROUP) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits.

    ``nodes`` has one row ``(node, fp)`` per distinct fingerprint.  Small groups give each link;
    a group of many close fingerprints gives a spanning forest, which connects the same nodes.
    """
    rows = nodes.mapInArrow(_variants(distance), "key bigint, fp bigint, node bigint")
    found = None
    while True:
        out = staged(rows.repartition("key").sortWithinPartitions("key").mapInArrow(
            _link(distance, largest, first_round=found is None), "a bigint, b bigint, key bigint, fp bigint"), "simhash")
        part = out.where("key is null").select("a", "b")
        found = part if found is None else found.union(part)
        rows = out.where("key is not null").select("key", "fp", F.col("b").alias("node")).distinct()
        if rows.isEmpty():
            return found


def near_duplicates(docs: DataFrame, distance: int = 4, shingle: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents whose fingerprints are linked, directly or through others, share a component,
    named by its smallest id.  Null and empty texts have fingerprint zero and are linked like
    any other; a repeated id gives a row each time.  Ids are whole numbers.
    """
    prints = staged(fingerprints(docs, shingle, id_col, text_col).where("id is not null"), "fingerprints")
    nodes = staged(prints.groupBy("fp").agg(F.min("id").cast("bigint").alias("node")), "nodes")
    found = connected_components(links(nodes, distance))
    named = nodes.join(found.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left").select(
        F.col("fp").alias("node_fp"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, F.col("fp") == F.col("node_fp")).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
