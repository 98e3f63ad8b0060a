"""How far the sources of a language drift apart in their use of words.

The terms that a language keeps are sorted and built into minimal acyclic transducers: each maps
a term to its place in the order of all kept terms, its ordinal.  A transducer holds a bounded
stretch of the order, so a vocabulary of any size is spread over as many as it needs.  The texts
are then streamed through them and counted again by source, in ordinals instead of words.
"""

from __future__ import annotations

import pickle
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchlake.llm.common import staged

#: ASCII letters and everything beyond ASCII; a term is a run of them with A-Z lower-cased.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
#: Documents of a language that must have a term for it to be kept.
LEAST_DOCUMENTS = 3
#: Probabilities are whole numbers out of SCALE.
SCALE = 1_000_000_000
#: Most over-used terms that are reported for each source.
TOP_TERMS = 200
#: A transducer closes with the term that reaches so many bytes.
SHARD_BYTES = 1 << 22
#: Distinct terms that a task gathers before it passes them on.
HELD_TERMS = 1 << 20
#: Occurrences, in documents, that one task streams through a transducer.
SLICE_OCCURRENCES = 1 << 28
#: Terms whose counts are compared between sources at once.
BLOCK = 1024


def transducer(terms: list[bytes]) -> dict[str, np.ndarray]:
    """Minimal acyclic automaton of sorted distinct terms that adds up a term's ordinal on its way.

    ``keys`` has state and byte of every arc in order, ``targets`` and ``skips`` where it leads and
    what it adds; ``ends`` tells the states where a term ends.  The last state is the start.
    """
    states: dict[tuple, int] = {}
    path: list[tuple[bool, list]] = [(False, [])]  # the states the last term went through
    last = b""

    def close(depth: int) -> None:
        # Nothing can be added below here any more: equal states become one.
        while len(path) > depth + 1:
            ends, arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], states.setdefault((ends, tuple(arcs)), len(states))))

    for term in terms:
        shared = len(commonprefix([last, term]))
        close(shared)
        path += [(False, []) for _ in term[shared:]]
        path[-1] = (True, path[-1][1])
        last = term
    close(0)
    states[path[0][0], tuple(path[0][1])] = len(states)
    keys, targets, skips, below = [], [], [], []
    for state, (ends, arcs) in enumerate(states):  # targets come before the states that lead to them
        passed = int(ends)
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            skips.append(passed)
            passed += below[target]
        below.append(passed)
    return {"ends": np.array([ends for ends, _ in states]), "keys": np.array(keys, np.int64),
            "targets": np.array(targets, np.int64), "skips": np.array(skips, np.int64)}


def ordinals(automaton: dict[str, np.ndarray], terms: list[bytes]) -> np.ndarray:
    """The ordinal of each term, -1 for those not kept; all terms advance together, byte by byte."""
    keys, ends = automaton["keys"], automaton["ends"]
    text = np.frombuffer(b"".join(terms), np.uint8)
    lengths = np.array([len(t) for t in terms], np.int64)
    starts = np.cumsum(lengths) - lengths
    state, ordinal = np.full(len(terms), len(ends) - 1), np.zeros(len(terms), np.int64)
    going, depth = np.flatnonzero(lengths > 0), 0
    while len(going) and len(keys):
        wanted = state[going] << 8 | text[starts[going] + depth]
        arc = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        known = keys[arc] == wanted
        state[going[~known]] = -1
        going, arc = going[known], arc[known]
        state[going] = automaton["targets"][arc]
        ordinal[going] += automaton["skips"][arc]
        depth += 1
        going = going[lengths[going] > depth]
    state[going] = -1
    return np.where((state >= 0) & ends[state], ordinal, -1)


def _documents_with(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of each language and how many of the documents at hand have them."""
    found: dict[str, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, terms in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(terms), pa.string()), pa.array(terms.keys(), pa.binary()),
                                              pa.array(terms.values(), pa.int64())], ["lang", "term", "documents"])
        found.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(2)):
            found[lang].update(set(TERM.findall(text.as_py().lower())))
        if sum(map(len, found.values())) > HELD_TERMS:
            yield from rows()
    yield from rows()


def _transducers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted terms built into transducers, each of one language."""
    held: list[bytes] = []
    lang, size, occurrences = None, 0, 0

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in ((lang, pa.string()), (held[0], pa.binary()), (len(held), pa.int64()),
                                           (occurrences, pa.int64()), (pickle.dumps((held, transducer(held))), pa.binary()))],
            ["lang", "first", "terms", "occurrences", "data"])

    for batch in batches:
        for own, term, documents in zip(*(c.to_pylist() for c in batch.columns)):
            if held and (own != lang or size >= SHARD_BYTES):
                yield row()
                held, size, occurrences = [], 0, 0
            lang = own
            held.append(term)
            size += len(term)
            occurrences += documents
    if held:
        yield row()


def _dealer(shards: list) -> callable:
    """Deals the terms of the texts to the transducers in whose stretch of the order they fall."""
    firsts: dict[str, list[bytes]] = defaultdict(list)
    numbers: dict[str, int] = {}
    for number, shard in enumerate(shards):
        firsts[shard.lang].append(bytes(shard.first))
        numbers.setdefault(shard.lang, number)
    slices = [1 + shard.occurrences // SLICE_OCCURRENCES for shard in shards]

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], Counter] = defaultdict(Counter)
        turn = TaskContext.get().partitionId()

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal turn
            for (lang, source), counts in found.items():
                terms, low = sorted(counts), 0
                while low < len(terms):
                    at = max(bisect_right(firsts[lang], terms[low]) - 1, 0)
                    high = bisect_left(terms, firsts[lang][at + 1]) if at + 1 < len(firsts[lang]) else len(terms)
                    own, shard = terms[low:high], numbers[lang] + at
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], t) for v, t in (
                            (shard, pa.int32()), (turn % slices[shard], pa.int32()), (source, pa.string()), (b" ".join(own), pa.binary()),
                            (np.array([counts[t] for t in own], np.int64).tobytes(), pa.binary()))],
                        ["shard", "slice", "source", "data", "counts"])
                    low = high
            found.clear()
            turn += 1

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                if lang in firsts:
                    found[lang, source].update(TERM.findall(text.lower()))
            if sum(map(len, found.values())) > HELD_TERMS:
                yield from rows()
        yield from rows()

    return deal


def _recounter(shards: list) -> callable:
    """Streams the dealt terms through each transducer, which comes first, and counts ordinals by source."""
    langs = [s.lang for s in shards]
    bases, kept = [], Counter()
    for shard in shards:
        bases.append(kept[shard.lang])
        kept[shard.lang] += shard.terms

    def recount(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "source", "ordinal", "term", "n"]
        shard, terms, automaton = -1, [], {}
        counts: dict[str, np.ndarray] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for source, n in counts.items():
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[shard]] * len(at), pa.string()), pa.array([source] * len(at), pa.string()), pa.array(at + bases[shard]),
                     pa.array([terms[i] for i in at], pa.binary()).cast(pa.string()), pa.array(n[at])], names)
            counts.clear()

        for batch in batches:
            for number, _, source, data, own in zip(*(c.to_pylist() for c in batch.columns)):
                if source is None:
                    yield from rows()
                    shard, (terms, automaton) = number, pickle.loads(data)
                    continue
                if source not in counts:
                    if len(counts) * len(terms) > HELD_TERMS * 16:
                        yield from rows()
                    counts[source] = np.zeros(len(terms), np.int64)
                at = ordinals(automaton, data.split(b" "))
                counts[source][at[at >= 0]] += np.frombuffer(own, np.int64)[at >= 0]
        yield from rows()

    return recount


def _differences(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
    """Sums of ``floor((p - q)^2 / q)`` over a block of terms, for all ordered pairs of sources.

    Rows without an ordinal give each source's ``p`` for terms it lacks, and the number of terms.
    """
    every = part[part.ordinal.isna()].reset_index(drop=True)
    place = pd.Series(every.index, every.source)
    used = part[part.ordinal.notna()]
    p = np.repeat(every.p.to_numpy(np.int64)[:, None], int(every.terms.iloc[0]), axis=1)
    p[place[used.source].to_numpy(), used.ordinal.to_numpy(np.int64) % BLOCK] = used.p.to_numpy(np.int64)
    sums = np.stack([((p - q) ** 2 // q).sum(axis=1) for q in p], axis=1)
    one, other = np.nonzero(~np.eye(len(every), dtype=bool))
    return pd.DataFrame({"lang": key[0], "source": every.source.to_numpy()[one], "item": every.source.to_numpy()[other], "value": sums[one, other]})


def term_counts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Occurrences of the kept terms by language and source, and the number of kept terms by language.

    The driver gets one small row for each transducer, to know where terms belong.
    """
    documents = docs.mapInArrow(_documents_with, "lang string, term binary, documents bigint")
    kept = staged(documents.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(
        F.col("documents") >= LEAST_DOCUMENTS), "terms")
    built = staged(kept.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(
        _transducers, "lang string, first binary, terms bigint, occurrences bigint, data binary"), "transducers")
    shards = sorted(built.drop("data").collect(), key=lambda s: (s.lang.encode(), bytes(s.first)))
    places = docs.sparkSession.createDataFrame(
        [(i, s.lang, s.first, 1 + s.occurrences // SLICE_OCCURRENCES) for i, s in enumerate(shards)],
        "shard int, lang string, first binary, slices bigint")
    automata = built.join(places, ["lang", "first"]).select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("slices").cast("int") - 1)).alias("slice"), F.lit(None).cast("string").alias("source"),
        "data", F.lit(None).cast("binary").alias("counts"))
    dealt = docs.mapInArrow(_dealer(shards), "shard int, slice int, source string, data binary, counts binary")
    counted = automata.unionByName(dealt).repartition("shard", "slice").sortWithinPartitions("shard", "slice", "source").mapInArrow(
        _recounter(shards), "lang string, source string, ordinal bigint, term string, n bigint")
    counts = counted.groupBy("lang", "source", "ordinal", "term").agg(F.sum("n").alias("n"))
    return staged(counts, "term-counts"), kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))


def _probability(n: str):
    """Smoothed share of a term among a group's kept terms, rounded up to whole parts of SCALE."""
    return F.expr(f"1 + ({SCALE} * (CAST({n} AS DECIMAL(28, 0)) + 1)) div (CAST(total AS DECIMAL(28, 0)) + terms)")


def compare_sources(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Distance of every source to the others of its language, and the terms it over-uses.

    A term's probability in a group is ``p = 1 + floor(SCALE * (count + 1) / (N + V))`` for ``N``
    occurrences of the ``V`` kept terms.  Rows of part ``pair`` have the sum of ``floor((p - q)^2 / q)``
    over all kept terms, ``q`` of the other source; rows of part ``term`` the ``TOP_TERMS`` highest
    values against the whole language, for terms used more than there.  Ties go to the smaller item.

    Null texts, languages and sources count as empty ones.  Each row is a document, repeated
    ones too.  A language without kept terms gives pairs of value 0.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"))),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counts, kept = term_counts(texts)
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = staged(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")), "sources")
    used = counts.join(groups, ["lang", "source"]).withColumn("p", _probability("n"))

    blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"greatest(terms - 1, 0) div {BLOCK}")))
    lacking = groups.where("terms > 0").select("*", blocks.alias("block")).select(
        "lang", "block", "source", F.lit(None).cast("bigint").alias("ordinal"), _probability("0").alias("p"),
        F.least(F.lit(BLOCK), F.col("terms") - F.col("block") * BLOCK).alias("terms"))
    sums = lacking.unionByName(used.select("lang", F.expr(f"ordinal div {BLOCK}").alias("block"), "source", "ordinal", "p", "terms")).groupBy(
        "lang", "block").applyInPandas(_differences, "lang string, source string, item string, value bigint")
    bare = groups.where("terms = 0").select("lang", "source")
    bare = bare.join(bare.select("lang", F.col("source").alias("item")), "lang").where("source != item").withColumn("value", F.lit(0).cast("bigint"))
    pairs = sums.unionByName(bare).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))

    whole = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n")).join(
        groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("terms").alias("terms")), "lang")
    terms = used.select("lang", "source", "ordinal", "term", "p").join(
        whole.select("lang", "ordinal", _probability("n").alias("q")), ["lang", "ordinal"]).where("p > q")
    terms = terms.withColumn("value", F.expr("(p - q) * (p - q) div q")).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal"))).where(F.col("rank") <= TOP_TERMS)

    def part(name: str, rows: DataFrame, item: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(name).alias("part"), F.col(item).alias("item"), "value", "rank")

    return part("pair", pairs, "item").unionByName(part("term", terms, "term"))
