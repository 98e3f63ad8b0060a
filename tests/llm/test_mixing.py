import pytest

from catchlake.llm import mixing

from texts import prose


def slow_targets(sizes):
    """Shares by weight; what a source cannot take is shared out anew until none is over its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= 2 * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def test_targets_are_met_and_no_document_is_overused(make_docs):
    rows = [(i, prose(20 + i * 7 % 300, i), ("b", "a", "é", "c", None, "a")[i % 6]) for i in range(400)]
    rows += [(900, None, "a"), (901, "", "only empty"), (902, prose(5000, 5), "é"), (903, None, None), (7, prose(12, 9), "c")]
    docs = make_docs(rows)
    found = mixing.mix(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = slow_targets(sizes)
    by_size = {sizes[s]: targets[s] for s in sizes}
    taken = {}
    for r in found:
        assert r.target == pytest.approx(by_size[r.source_size])
        taken[r.source_size] = taken.get(r.source_size, 0) + r.taken
    assert all(abs(taken[size] - by_size[size]) <= mixing.BLOCK for size in taken)
    assert sorted(found) == sorted(mixing.mix(docs.repartition(2)).collect())


def test_mixed_documents_hold_the_words_taken(make_docs):
    rows = [(i, "  " + prose(150 + i, i).replace(" ka ", "\n\n") + " ", "ab"[i % 2]) for i in range(60)] + [(99, None, "a")]
    docs = make_docs(rows)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = {}
    for r in mixed.collect():
        assert r.n_chars == len(r.text)
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
        source = dict((row[0], row[1]) for row in rows)[r.doc_id].split()
        assert set(r.text.split()) <= set(source)
    assert words == {r.doc_id: r.taken for r in mixing.mix(docs).collect() if r.taken}


def test_permutation_reaches_every_block_once(spark):
    from pyspark.sql import functions as F
    for size in (1, 2, 37, 1000):
        found = spark.range(size).select(mixing._permuted(F.col("id"), F.lit(size).cast("bigint"), F.lit(3)).alias("p")).collect()
        assert sorted(r.p for r in found) == list(range(size))


def test_no_documents_and_no_words(make_docs):
    assert mixing.mix(make_docs([])).count() == 0
    assert [r.taken for r in mixing.mix(make_docs([(1, None)])).collect()] == [0]
