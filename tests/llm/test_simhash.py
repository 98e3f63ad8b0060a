import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from catchlake.llm import simhash
from catchlake.llm.components import connected_components


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    """Smallest id reachable over pairs within four bits, by comparing all pairs."""
    label = {i: i for i in prints}
    while True:
        new = {i: min(label[j] for j, g in prints.items() if (f ^ g).bit_count() <= 4) for i, f in prints.items()}
        if new == label:
            return label
        label = new


def test_documents_with_odd_rows(make_docs, odd_texts):
    found = simhash.near_duplicates(make_docs(odd_texts)).collect()
    assert len(found) == len(odd_texts)
    prints = {doc: slow_fingerprint(text) for doc, text in odd_texts}
    groups = slow_components(prints)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (doc, f"{prints[doc]:016x}", groups[doc]) for doc in prints}


@pytest.mark.parametrize("largest", [4096, 20])
def test_links_connect_what_all_pairs_connect(spark, largest):
    """Chains of close fingerprints, a tight cluster and scattered ones; a low limit forces finer keys."""
    draw = random.Random(3)
    prints, last = {draw.getrandbits(64) for _ in range(150)}, draw.getrandbits(64)
    for _ in range(60):
        for bit in draw.sample(range(64), 4):
            last ^= 1 << bit
        prints.add(last)
    centre = draw.getrandbits(64)
    prints |= {centre ^ sum(1 << b for b in draw.sample(range(10, 22), draw.randint(0, 6))) for _ in range(200)}
    rows = {node: fp for node, fp in enumerate(prints)}
    nodes = spark.createDataFrame([(n, int(np.uint64(f).astype(np.int64))) for n, f in rows.items()], "node bigint, fp bigint")
    found = {r.node: r.component for r in connected_components(simhash.links(nodes, 4, largest)).collect()}
    assert {n: found.get(n, n) for n in rows} == slow_components(rows)


def test_components_of_a_long_chain_and_a_star(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.range(101, 180).select(F.lit(100), F.col("id")))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {n: 0 for n in range(61)} | {n: 100 for n in range(100, 180)}


def test_no_documents(make_docs):
    assert simhash.near_duplicates(make_docs([])).count() == 0
