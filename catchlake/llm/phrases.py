"""Finds the phrases of each language whose words occur together far more often than apart.

A phrase is two or three words between punctuation marks.  Every run of up to three words is known
by a 64-bit fingerprint, which prefix polynomials give for all places of a text at once.  Only
fingerprints travel, summed up beforehand and with a pointer to an occurrence.  Equal ones are
checked against the words themselves within a task, and between tasks by a code from a second,
independent hash of the words, so phrases whose fingerprints collide come apart.  Where enough
occurrences add up, a pointer is followed back to the text to read the phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchlake.llm.common import runs, staged, text_bytes, whole_groups

PHRASE_WORDS = 3
LEAST_COUNT = 10
#: A phrase goes if a longer one that holds it has this share of its occurrences, in percent.
COVERED_PERCENT = 50
TOP_PHRASES = 2000
UNKNOWN_LANG = "und"
#: Scores are whole numbers out of SCALE.
SCALE = 1_000_000
#: Bytes of text that are fingerprinted together, and whose fingerprints one task adds up at a time.
CHUNK, PART_BYTES = 1 << 22, 1 << 23
#: Words that are hashed at once.
HASHED_WORDS = 1 << 15

#: What each byte is: part of a word, white space, or an end of a piece.
WORD, BLANK, STOP = range(3)
KINDS = np.full(256, WORD, np.uint8)
KINDS[[*b" \t"]] = BLANK
KINDS[[*b".,;:!?\n\v\f\r"]] = STOP
#: Two independent random numbers for each byte.
BYTES = np.random.default_rng(11).integers(1, 2**63, (2, 256), np.uint64)
MIX, INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
HALF = np.uint64(32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> HALF)) * MIX
    return x ^ (x >> np.uint64(29))


def _words(raw: bytes) -> tuple[np.ndarray, ...]:
    """Start of each word, the piece it is in, and two hashes of it."""
    codes = np.frombuffer(raw, np.uint8)
    kinds = KINDS[codes]
    edges = np.flatnonzero(np.diff(kinds == WORD, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.zeros((len(BYTES), len(starts)), np.uint64)
    for a in range(0, len(starts), HASHED_WORDS):
        own, lengths = starts[a:a + HASHED_WORDS], (ends - starts)[a:a + HASHED_WORDS]
        first = np.cumsum(lengths) - lengths  # where each word starts with nothing left between them
        place = np.arange(lengths.sum()) - np.repeat(first, lengths)
        letters = codes[np.repeat(own, lengths) + place]
        powers = np.cumprod(np.full(lengths.max(), MIX))[place]
        for i, table in enumerate(BYTES):
            hashes[i, a:a + HASHED_WORDS] = _mixed(np.add.reduceat(table[letters] * powers, first))
    return starts, np.cumsum(kinds == STOP, dtype=np.int32)[starts], hashes


def fingerprints(raw: bytes, seeds: np.ndarray, ends_of_texts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct runs of up to ``PHRASE_WORDS`` words in some texts joined by line ends, sorted by fingerprint.

    Gives fingerprint, number of occurrences, check code, number of words, and the text and byte where
    one occurrence starts.  A text's seed keeps languages apart.  The empty run stands for every word
    of a language.
    """
    starts, pieces, (first, second) = _words(raw.lower())
    text = np.searchsorted(ends_of_texts, starts, side="right")
    # prefix[i + n] - prefix[i] is the polynomial of n words from i on, times MIX ** i.
    prefix = np.concatenate([[np.uint64(0)], np.cumsum(first * np.cumprod(np.full(len(first), MIX)))])
    back = np.cumprod(np.full(len(first), INVERSE))
    columns = []
    for n in range(PHRASE_WORDS + 1):
        at = np.arange(max(len(starts) - max(n - 1, 0), 0))
        if n > 1:
            at = at[pieces[at] == pieces[at + n - 1]]
        sums = _mixed((prefix[at + n] - prefix[at]) * back[at] + seeds[text[at]] + np.uint64(n))
        order = np.argsort(sums)
        at, sums = at[order], sums[order]
        # Equal fingerprints of unequal words are kept apart.
        bounds = runs(sums, *(second[at + i] for i in range(n)))
        one = at[bounds[:-1]]
        check = np.zeros(len(one), np.uint64)
        for i in range(n):
            check = _mixed(check + second[one + i])
        columns.append((sums[bounds[:-1]], np.diff(bounds), (check >> np.uint64(48)).astype(np.uint16), np.full(len(one), n, np.uint8), text[one], starts[one]))
    found = [np.concatenate(c) for c in zip(*columns)]
    del columns, prefix, back, first, second  # a task's memory is bounded by what lives at the same time
    order = np.argsort(found[0], kind="stable")  # merges the sorted runs
    return tuple(c[order] for c in found)


def _transposed(values: np.ndarray) -> bytes:
    """Bytes of equal weight together, which compress better."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _restored(raw: bytes, dtype: type, n: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(-1, n).T).view(dtype).ravel()


def _packer(parts: int) -> callable:
    """Packs the fingerprints of each chunk of texts by part, in a few bytes each."""

    def rows(keys: list[int], langs: list[int], texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
        sums, counts, checks, words, text, starts = fingerprints(b"\n".join(texts), np.array(langs, np.int64).view(np.uint64), ends_of_texts)
        if not len(sums):
            return
        offsets = np.concatenate([[0], ends_of_texts[:-1]])[text]
        part = ((sums >> HALF) * np.uint64(parts) >> HALF).astype(np.int64)
        bounds, out = runs(part), []
        keys = np.array(keys, np.int64)
        for a, z in zip(bounds[:-1], bounds[1:]):
            mentioned = np.zeros(len(keys), bool)
            mentioned[text[a:z]] = True
            used, place = np.flatnonzero(mentioned), (np.cumsum(mentioned) - 1)[text[a:z]]
            own = [np.diff(sums[a:z], prepend=np.uint64(0)), counts[a:z].astype(np.uint32), place.astype(np.uint32),
                   (starts - offsets)[a:z].astype(np.uint32), checks[a:z], words[a:z]]
            data = keys[used].tobytes() + b"".join(map(_transposed, own))
            out.append((part[a], z - a, len(used), pa.Codec("zstd", 1).compress(data, asbytes=True)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int32(), pa.int32(), pa.binary()))],
                                         ["part", "n", "texts", "data"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, langs, texts, size = [], [], [], 0
        for batch in batches:
            for key, lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                keys.append(key)
                langs.append(lang)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= CHUNK:
                    yield from rows(keys, langs, texts)
                    keys, langs, texts, size = [], [], [], 0
        if texts:
            yield from rows(keys, langs, texts)

    return pack


def _frequent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A pointer for each phrase that adds up to ``LEAST_COUNT`` occurrences, with their number."""
    for table in whole_groups(batches, "part"):
        bounds = runs(table.column("part").to_numpy())
        for a, z in zip(bounds[:-1], bounds[1:]):
            columns = []
            for _, n, texts, data in zip(*(c.to_pylist() for c in table.slice(a, z - a).columns)):
                raw = pa.decompress(data, 8 * texts + 23 * n, "zstd", asbytes=True)
                keys, raw = np.frombuffer(raw, np.int64, texts), raw[8 * texts:]
                sums = np.cumsum(_restored(raw[:8 * n], np.uint64, n))
                counts, place, starts = (_restored(raw[i * n:(i + 4) * n], np.uint32, n) for i in (8, 12, 16))
                columns.append((sums, counts.astype(np.int64), keys[place], starts.astype(np.int32), _restored(raw[20 * n:22 * n], np.uint16, n),
                                np.frombuffer(raw, np.uint8, n, 22 * n).astype(np.int32)))
            sums, counts, keys, starts, checks, words = (np.concatenate(c) for c in zip(*columns))
            del columns
            order = np.argsort(sums)
            if ((sums[order][1:] == sums[order][:-1]) & (checks[order][1:] != checks[order][:-1])).any():
                order = np.lexsort((checks, sums))  # colliding phrases one after the other
            same = runs(sums[order], checks[order])
            totals = np.add.reduceat(counts[order], same[:-1])
            chosen = order[same[:-1][totals >= LEAST_COUNT]]
            if len(chosen):
                yield pa.RecordBatch.from_arrays([*(pa.array(c[chosen]) for c in (keys, starts, words)), pa.array(totals[totals >= LEAST_COUNT])],
                                                 ["key", "start", "words", "n"])
            del sums, counts, keys, starts, checks, words, order  # before the next part is unpacked


def _followed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases that pointers lead to; each text comes before its own pointers."""
    key, lang, text = None, None, b""
    patterns = [re.compile(rb"[ \t]+".join([rb"[^ \t.,;:!?\n\v\f\r]+"] * n)) for n in range(PHRASE_WORDS + 1)]
    for batch in batches:
        texts, found = batch.column("text"), []
        for i, (own, start, words, n) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("key", "start", "words", "n")))):
            if start is None:
                if own != key:  # repeated rows have the same key
                    key, lang, text = own, batch.column("lang")[i].as_py(), texts[i].as_py()
                continue
            found.append((lang, b" ".join(patterns[words].match(text, start)[0].lower().split()), n))
        if found:
            langs, phrases, counts = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                                              pa.array(counts, pa.int64())], ["lang", "phrase", "n"])


def phrase_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each run of up to ``PHRASE_WORDS`` words with ``LEAST_COUNT`` or more, by ``lang``.

    Words are joined by a blank.  The empty phrase has the number of all words.
    """
    parts = 1 + text_bytes(docs, "text") // PART_BYTES
    keyed = docs.select(F.xxhash64("lang", "text", "id").alias("key"), "lang", "text")
    packed = keyed.select("key", F.xxhash64("lang").alias("seed"), "text").mapInArrow(_packer(parts), "part int, n int, texts int, data binary")
    pointers = staged(packed.repartition("part").sortWithinPartitions("part").mapInArrow(
        _frequent, "key bigint, start int, words int, n bigint"), "phrase-pointers")
    both = keyed.unionByName(pointers, allowMissingColumns=True).repartition("key").sortWithinPartitions("key", "start")
    return both.mapInArrow(_followed, "lang string, phrase string, n bigint")


def collocations(docs: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``TOP_PHRASES`` best phrases of each language, by how much more often they occur than their parts would together.

    ``a`` is the phrase's number of occurrences, ``l`` and ``r`` those of the two parts it is cut
    into, ``n`` that of all words of the language; the score is ``SCALE * a * a / (l * r)``, rounded
    down, of the cut where it is lowest.  A phrase of which a longer one has ``COVERED_PERCENT`` of
    the occurrences goes.  Ties go to the more frequent phrase, then to the first in byte order.

    A-Z are lower-cased.  Null texts have no words, null languages are ``UNKNOWN_LANG``, and
    repeated rows count each time.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANG)).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counts = staged(phrase_counts(texts), "phrases").withColumn("words", F.split("phrase", " "))
    candidates = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).withColumns({
        "left": F.concat_ws(" ", F.slice("words", F.lit(1), F.col("cut"))),
        "right": F.concat_ws(" ", F.slice("words", F.col("cut") + 1, F.size("words")))})
    known = counts.select("lang", "phrase", "n")
    scored = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr(f"({SCALE} * CAST(a AS DECIMAL(16,0)) * CAST(a AS DECIMAL(16,0))) div (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    inner = candidates.where(F.size("words") > 2).select("lang", "a", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.concat_ws(" ", F.slice("words", at, size)))))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(
        f"longer is null or 100 * CAST(longer AS DECIMAL(19,0)) < {COVERED_PERCENT} * CAST(a AS DECIMAL(19,0))")
    ranked = kept.select("lang", "phrase", "a", "best.*").withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= TOP_PHRASES)
    words = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
