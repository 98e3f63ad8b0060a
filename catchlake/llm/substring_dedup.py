"""Finds passages that documents share, small changes included, by chaining shared word seeds.

Every run of five words is a seed.  It is matched with the first document that has it, with the
first that has the same fifty words from there on and, for one seed in a few, with the first that
has a certain later seed behind it.  So the number of matches follows the input however many
documents share a passage, and texts with parts of a passage do not hide one with all of it, even
if some words changed.  Matches in rising order in both documents are chained, with gaps costing by their
length; a Fenwick tree finds the best predecessor.  The words around each chain are then aligned,
which gives the passages' bounds and similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress, count
from operator import eq, ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchlake.llm.common import runs, staged, text_bytes, whole_groups

SEED_WORDS = 5
PASSAGE_WORDS, SIMILARITY = 50, 0.8
#: Bytes of text for each part that seeds are dealt to by hash; a part is matched in memory.
PART_BYTES = 1 << 23
#: One seed in so many is an anchor, paired with the next one that lies one of these numbers of words behind it or more.
ANCHORS, SPANS = 5, (10, 30)
#: Bytes of text whose seeds are packed together.
CHUNK = 6 << 20
#: What a seed adds to its chain and what a word of gap takes; a gap of 50 words in both texts ends a chain.
SEED_SCORE, GAP_COST = 30.0, 0.3
#: Of seeds that follow each other in both texts, chains need the ends and one in so many.
STRIDE = 16
#: Words taken on either side of a chain, for passages that go on beyond its seeds.
MARGIN = PASSAGE_WORDS + SEED_WORDS
#: The byte offset of one word in so many is kept, to cut stretches of words out of a text.
MARK_WORDS = 16
#: After a difference, words go on being compared if three in a row agree within so many words.
REACH = 40
#: Words that are compared at once.
COMPARED = 64
#: Bits of a sketch of the words around a chain; each word of a text has the number of one, in two bytes.
SKETCH_BITS = 512
#: Whether Spark removes a query's shuffle files as soon as the query ends.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MIX = np.uint64(0x9E3779B97F4A7C15)
#: A random number for each byte, zero for white space.
BYTES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
BYTES[[9, 10, 11, 12, 13, 32]] = 0


def _word_starts(raw: bytes) -> np.ndarray:
    """Byte offset of each word."""
    inside = BYTES[np.frombuffer(raw, np.uint8)] != 0
    return np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))


def _word_hashes(raw: bytes, starts: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    codes = np.frombuffer(raw, np.uint8)[starts[0]:]
    starts = starts - starts[0]
    lengths = np.diff(starts, append=len(codes))
    powers = np.cumprod(np.full(lengths.max(), MIX))
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(BYTES[codes] * powers[place], starts)
    sums = (sums ^ (sums >> np.uint64(32))) * MIX
    return sums ^ (sums >> np.uint64(29))


def _joined(hashes: np.ndarray, count: int, step: int) -> np.ndarray:
    """A hash for each place, of ``count`` hashes ``step`` apart from there on."""
    n = max(len(hashes) - (count - 1) * step, 0)
    out = np.zeros(n, np.uint64)
    for i in range(count):
        out = (out ^ (out >> np.uint64(32))) * MIX + hashes[i * step:i * step + n]
    return (out ^ (out >> np.uint64(32))) * MIX


def text_seeds(docs: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Every seed of some texts: its hash, document, place in words, a hash of the ``PASSAGE_WORDS`` from there on,
    and one of the pair it makes with a later seed.

    The last two are 0 where fewer words follow, or the seed is no anchor.
    """
    raw = b" ".join(texts).lower()
    starts = _word_starts(raw)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(text_ends, starts, side="right")
    seeds = _joined(_word_hashes(raw, starts), SEED_WORDS, 1)
    windows = np.zeros(len(seeds), np.uint32)
    full = _joined(seeds, PASSAGE_WORDS // SEED_WORDS, SEED_WORDS)
    inside = text[:len(full)] == text[PASSAGE_WORDS - 1:][:len(full)]
    windows[:len(full)] = np.where(inside, (full >> np.uint64(32)).astype(np.uint32) | np.uint32(1), 0)
    at = np.arange(len(starts)) - np.searchsorted(text, text)
    own = np.flatnonzero(text[:len(seeds)] == text[SEED_WORDS - 1:][:len(seeds)])
    pairs = np.zeros(len(seeds), np.uint32)
    anchors = own[(seeds[own] >> np.uint64(40)) % np.uint64(ANCHORS) == 0]
    if len(anchors):
        span = np.array(SPANS)[(seeds[anchors] >> np.uint64(50)).astype(np.int64) % len(SPANS)]
        mate = np.searchsorted(anchors, anchors + span)
        paired = mate < len(anchors)
        first, mate = anchors[paired], anchors[mate[paired]]
        near = (text[first] == text[mate]) & (mate - first < PASSAGE_WORDS)
        both = seeds[first[near]] * MIX ^ seeds[mate[near]]
        pairs[first[near]] = (both * MIX >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    return seeds[own], docs[text[own]], at[own].astype(np.int32), windows[own], pairs[own]


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    docs, texts, size, low = batch.column(0).to_numpy(), [], 0, 0
    for i, text in enumerate(batch.column(1)):
        texts.append((text.as_py() or "").encode())
        size += len(texts[-1])
        if size > CHUNK or i == len(docs) - 1:
            yield docs[low:i + 1], texts
            texts, size, low = [], 0, i + 1


def _packer(parts: int) -> callable:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The seeds of each part packed into one value, which takes half the room of rows."""
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            for docs, texts in _chunks(batch):
                seeds, doc, at, windows, pairs = text_seeds(docs, texts)
                part = (seeds % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                code = (seeds >> np.uint64(32)).astype(np.uint32)[order]
                part, doc, at, windows, pairs = part[order], doc[order], at[order], windows[order], pairs[order]
                bounds, packed = runs(part), []
                for a, z in zip(bounds[:-1], bounds[1:]):
                    steps = np.diff(doc[a:z], prepend=0), np.diff(at[a:z], prepend=np.int32(0))
                    data = b"".join(c.tobytes() for c in (*steps, code[a:z], windows[a:z], pairs[a:z]))
                    packed.append(codec.compress(data, asbytes=True))
                yield pa.RecordBatch.from_arrays([pa.array(part[bounds[:-1]]), pa.array(np.diff(bounds).astype(np.int32)),
                                                  pa.array(packed, pa.binary())], ["part", "n", "data"])

    return pack


def _unpacked(data: bytes, n: int) -> tuple[np.ndarray, ...]:
    raw = pa.decompress(data, 24 * n, "zstd", asbytes=True)
    return (np.cumsum(np.frombuffer(raw, np.int64, n)), np.cumsum(np.frombuffer(raw, np.int32, n, 8 * n), dtype=np.int32),
            *(np.frombuffer(raw, np.uint32, n, i * n) for i in (12, 16, 20)))


def first_places(key: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first document with the same key and a place of the key there, for each place of a key.

    A document's second place of a key is matched with the second in the first document, and so
    on; if that has fewer, the further ones are matched with its last.
    """
    order = np.lexsort((at, doc, key))
    key, doc, at = key[order], doc[order], at[order]
    groups, own = runs(key), runs(key, doc)
    rank = np.arange(len(key)) - np.repeat(own[:-1], np.diff(own))
    places = np.diff(own)[np.searchsorted(own, groups[:-1])]
    take = np.repeat(groups[:-1], np.diff(groups)) + np.minimum(rank, np.repeat(places, np.diff(groups)) - 1)
    other, other_at = np.empty_like(doc), np.empty_like(at)
    other[order], other_at[order] = doc[take], at[take]
    return other, other_at


def _matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "part"):
        bounds = runs(table.column("part").to_numpy())
        for a, z in zip(bounds[:-1], bounds[1:]):
            rows = table.slice(a, z - a)
            doc, at, code, windows, pairs = (np.concatenate(c) for c in zip(*map(
                _unpacked, rows.column("data").to_pylist(), rows.column("n").to_pylist())))
            order = np.argsort(code)
            ends = runs(code[order])
            again = order[np.repeat(np.diff(ends) > 1, np.diff(ends))]
            doc, at, code, windows, pairs = (c[again] for c in (doc, at, code, windows, pairs))
            other, other_at = first_places(code, doc, at)
            found = [(doc, other, at, other_at - at)]
            for more in (windows, pairs):
                full = np.flatnonzero(more)
                same, same_at = first_places(code[full].astype(np.uint64) << np.uint64(32) | more[full], doc[full], at[full])
                new = (same != other[full]) | (same_at != other_at[full])
                found.append((doc[full][new], same[new], at[full][new], (same_at - at[full])[new]))
            columns = [np.concatenate(c) for c in zip(*found)]
            shared = columns[0] != columns[1]
            if shared.any():
                yield pa.RecordBatch.from_arrays([pa.array(c[shared]) for c in columns], ["doc", "other", "at", "shift"])


def chain(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Best chains of matches, sorted by ``x``: indexes with both places rising, dearest gaps left out.

    A link costs by the words it skips in either text.  That splits into a part for each end, so
    the best predecessor is a prefix maximum over ``y``, kept in a Fenwick tree.
    """
    if len(x) == 1:
        return [np.arange(1)]
    step_x, step_y = np.diff(x), np.diff(y)
    if (step_x > 0).all() and (step_y > 0).all() and (GAP_COST * (step_x + step_y) < SEED_SCORE).all():
        return [np.arange(len(x))]  # every link pays, so the best chain has all of them
    ranks = np.unique(y, return_inverse=True)[1] + 1
    size = int(ranks.max())
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    score, back = np.zeros(len(x)), np.full(len(x), -1)
    waiting: list[int] = []
    for i in range(len(x)):
        if waiting and x[waiting[0]] < x[i]:
            for j in waiting:
                value, at = (score[j] + GAP_COST * (x[j] + y[j]), j), int(ranks[j])
                while at <= size:
                    tree[at] = max(tree[at], value)
                    at += at & -at
            waiting = []
        best, at = (-np.inf, -1), int(ranks[i]) - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        joined = best[0] - GAP_COST * (x[i] + y[i])
        score[i] = SEED_SCORE + max(0.0, joined)
        back[i] = best[1] if joined > 0 else -1
        waiting.append(i)
    chains, used = [], np.zeros(len(x), bool)
    for i in np.argsort(-score, kind="stable"):
        links = []
        while i >= 0 and not used[i]:
            used[i] = True
            links.append(i)
            i = back[i]
        if links:
            chains.append(np.array(links[::-1]))
    return chains


def _chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last place of each chain in either document; a single seed is a chain too."""
    for table in whole_groups(batches, "doc"):
        doc, other, x, shift = (table[c].to_numpy() for c in ("doc", "other", "at", "shift"))
        inner = np.zeros(len(x), bool)
        follows = (doc[1:] == doc[:-1]) & (other[1:] == other[:-1]) & (shift[1:] == shift[:-1]) & (x[1:] - x[:-1] <= 1)
        inner[1:-1] = follows[1:] & follows[:-1]
        kept = np.flatnonzero(~inner | (x % STRIDE == 0))
        kept = kept[np.lexsort((shift[kept], x[kept], other[kept], doc[kept]))]
        doc, other, x, y = doc[kept], other[kept], x[kept].astype(np.int64), (x + shift)[kept].astype(np.int64)
        bounds, firsts, lasts = runs(doc, other), [], []
        for a, z in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            for links in chain(x[a:z], y[a:z]) if z - a > 1 else [(0,)]:
                firsts.append(a + links[0])
                lasts.append(a + links[-1])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[firsts], other[firsts], x[firsts], x[lasts], y[firsts], y[lasts])],
                                         ["doc", "other", "doc_first", "doc_last", "other_first", "other_last"])


def _equal_words(a: list[bytes], b: list[bytes], i: int, j: int) -> int:
    """How many words agree from place ``i`` of ``a`` and ``j`` of ``b`` on."""
    done = 0
    while True:
        differ = [*map(ne, a[i + done:i + done + COMPARED], b[j + done:j + done + COMPARED])]
        if True in differ:
            return done + differ.index(True)
        done += len(differ)
        if len(differ) < COMPARED:
            return done


def _blocks(a: list[bytes], b: list[bytes]) -> list[tuple[int, int, int]]:
    """Runs of equal words that follow each other from the start of ``a`` and ``b``: place in either, length."""
    i = j = 0
    out = []
    while True:
        n = _equal_words(a, b, i, j)
        if n:
            out.append((i, j, n))
            i, j = i + n, j + n
        near = a[i:i + REACH + 2], b[j:j + REACH + 2]
        threes = [[*zip(words, words[1:], words[2:])] for words in near]
        met = next(filter({*threes[1]}.__contains__, threes[0]), None)
        s, t = (side.index(met) for side in threes) if met else (REACH, REACH)
        # Words between two changes that lie close together, and behind the last one.
        out += [(i + k, j + k, 1) for k in compress(count(), map(eq, near[0][:min(s, t)], near[1]))]
        if not met:
            return out
        i, j = i + s, j + t


def _passages(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> list[tuple[int, int]]:
    """First and last block of each passage in a row of blocks.

    Of all stretches that are long and similar enough, the one with the most equal words less
    the others is taken, then the same is done on either side of it.
    """
    if len(n) == 1:
        return [(0, 0)] if n[0] >= PASSAGE_WORDS else []
    found, open_ = [], [(0, len(n))]
    same = np.concatenate([[0], np.cumsum(n)])
    while open_:
        low, high = open_.pop()
        best = (-1, 0, 0)
        for first in range(low, high):
            if same[high] - same[first] < max(SIMILARITY * PASSAGE_WORDS, best[0]):
                break
            in_x, in_y = ((at + n)[first:high] - at[first] for at in (x, y))
            equal, words = same[first + 1:high + 1] - same[first], np.maximum(in_x, in_y)
            fits = (np.minimum(in_x, in_y) >= PASSAGE_WORDS) & (equal >= SIMILARITY * words)
            if fits.any():
                score = np.where(fits, 2 * equal - words, -words.max() - 1)
                last = int(score.argmax())
                best = max(best, (int(score[last]), first, first + last))
        if best[0] >= 0:
            _, first, last = best
            found.append((first, last))
            open_ += [(low, first), (last + 1, high)]
    return sorted(found)


def _offsets(text: bytes, places: list[int]) -> list[int]:
    """The byte that each of some words, given by rising places, starts at."""
    if len(places) > 2:
        return _word_starts(text)[places].tolist()
    out, rest, done = [], text, 0
    for place in places:
        rest, done = rest.split(None, place - done)[-1], place
        out.append(len(text) - len(rest))
    return out


def align(a: bytes, b: bytes, a_seed: int, b_seed: int) -> list[tuple[int, int, int, int, int, float]]:
    """Passages around a shared seed, given by its word in either text: bounds in bytes, words and similarity.

    Each has ``PASSAGE_WORDS`` words or more, of which ``SIMILARITY`` or more agree.
    """
    words = [t.lower().split() for t in (a, b)]
    left = _blocks(words[0][:a_seed][::-1], words[1][:b_seed][::-1])
    right = _blocks(words[0][a_seed:], words[1][b_seed:])
    if left and right and left[0][:2] == right[0][:2] == (0, 0):  # one run goes through the seed
        n = left.pop(0)[2]
        right[0] = -n, -n, n + right[0][2]
    blocks = [(a_seed - i - n, b_seed - j - n, n) for i, j, n in left[::-1]] + [(a_seed + i, b_seed + j, n) for i, j, n in right]
    if sum(n for *_, n in blocks) < SIMILARITY * PASSAGE_WORDS:
        return []
    x, y, n = np.array(blocks).T
    passages = _passages(x, y, n)
    sides = []
    for text, own, place in zip((a, b), words, (x, y)):
        ends = [(int(place[first]), int(place[last] + n[last]) - 1) for first, last in passages]
        starts = _offsets(text, [at for both in ends for at in both])
        sides.append([(low, high + len(own[end]), end - start + 1) for (start, end), low, high in zip(ends, starts[::2], starts[1::2])])
    return [(*own[:2], *other[:2], own[2], float(n[first:last + 1].sum() / max(own[2], other[2])))
            for own, other, (first, last) in zip(*sides, passages)]


def _marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as bytes, with the offset of one word in ``MARK_WORDS``."""
    for batch in batches:
        raw = batch.column(1).cast(pa.binary())
        marks = [_word_starts(t.as_py() or b"")[::MARK_WORDS].astype(np.int32) for t in raw]
        yield pa.RecordBatch.from_arrays([batch.column(0), raw, pa.array(marks, pa.list_(pa.int32()))], ["id", "raw", "marks"])


def _coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as the sketch bits of their words; different words may share one."""
    for batch in batches:
        out = []
        for text in batch.column(1):
            raw = (text.as_py() or "").encode().lower()
            out.append((_word_hashes(raw, _word_starts(raw)) % np.uint64(SKETCH_BITS)).astype(np.uint16).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["id", "codes"])


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all stretches in a row, and which stretch each belongs to."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint16).astype(np.int64), np.repeat(np.arange(len(values)), [len(v) // 2 for v in values])


def sketches(column: pa.Array) -> np.ndarray:
    """A row of bits for each stretch of words, set for those its words have."""
    codes, row = _flat(column)
    bits = np.zeros((len(column), SKETCH_BITS), np.uint8)
    bits[row, codes] = 1
    return np.packbits(bits, axis=1)


def may_share(words: np.ndarray, column: pa.Array) -> np.ndarray:
    """False for stretches that surely have no passage in common with the one that their sketch was made of.

    A passage of under twice ``PASSAGE_WORDS`` words has fewer than ``2 * PASSAGE_WORDS * (1 - SIMILARITY)``
    changed ones, and of a longer one some stretch of ``PASSAGE_WORDS`` has no more.
    """
    codes, row = _flat(column)
    known = np.concatenate([[0], np.cumsum(np.unpackbits(words, axis=1)[row, codes], dtype=np.int64)])
    least = PASSAGE_WORDS - round(2 * PASSAGE_WORDS * (1 - SIMILARITY))
    inside = np.flatnonzero(row[PASSAGE_WORDS - 1:] == row[:len(row) - PASSAGE_WORDS + 1]) if len(row) >= PASSAGE_WORDS else np.zeros(0, int)
    likely = np.zeros(len(column), bool)
    likely[row[inside[known[inside + PASSAGE_WORDS] - known[inside] >= least]]] = True
    return likely


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.array([w.tobytes() for w in sketches(batch.column(0))], pa.binary())
        yield pa.RecordBatch.from_arrays([words, *batch.columns[1:]], ["words", *batch.schema.names[1:]])


def _likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, SKETCH_BITS // 8)
        yield pa.RecordBatch.from_arrays(batch.columns[2:], batch.schema.names[2:]).filter(pa.array(may_share(words, batch.column(1))))


def _aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "end", "other_doc_id", "other_start", "other_end", "n_words", "similarity"]
    for batch in batches:
        out = []
        for doc, other, a, a_from, a_seed, b, b_from, b_seed in zip(*(c.to_pylist() for c in batch.columns)):
            for found in align(a, b, a_seed, b_seed):
                out.append((doc, a_from + found[0], a_from + found[1], other, b_from + found[2], b_from + found[3], *found[4:]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage of a document that an earlier one (by id) has too.

    Passages have ``PASSAGE_WORDS`` words or more that agree to ``SIMILARITY``, A-Z lower-cased.
    Bounds are byte offsets in the UTF-8 texts.  A passage in many documents is reported once
    for each, against one that has it earlier, and each of its copies in a document has a row.
    Null and short texts have none.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    parts = 1 + text_bytes(texts, "text") // PART_BYTES
    seeds = texts.mapInArrow(_packer(parts), "part int, n int, data binary").repartition("part").sortWithinPartitions("part")
    matches = seeds.mapInArrow(_matches, "doc bigint, other bigint, at int, shift int")
    places = "doc bigint, other bigint, doc_first bigint, doc_last bigint, other_first bigint, other_last bigint"
    chained = matches.repartition("doc").sortWithinPartitions("doc", "other", "shift", "at").mapInArrow(_chains, places)
    conf = docs.sparkSession.conf
    cleanup = conf.get(CLEANUP_CONF)
    conf.set(CLEANUP_CONF, "true")  # the packed seeds are larger than the texts
    try:
        chains = staged(chained, "chains")
    finally:
        conf.set(CLEANUP_CONF, cleanup)
    raw = texts.mapInArrow(_marked, "id bigint, raw binary, marks array<int>")

    def cut(side: str, name: str):
        """The words around a chain, the byte they start at, and which of them is the chain's first."""
        mark = F.floor(F.greatest(F.col(f"{side}_first") - MARGIN, F.lit(0)) / MARK_WORDS).cast("int")
        after = F.floor((F.col(f"{side}_last") + SEED_WORDS + MARGIN) / MARK_WORDS).cast("int") + 1
        start, end = F.get("marks", mark), F.coalesce(F.get("marks", after), F.length("raw"))
        return [F.substring("raw", start + 1, end - start).alias(name), start.alias(f"{name}_from"),
                (F.col(f"{side}_first") - mark * MARK_WORDS).alias(f"{name}_seed")]

    codes = texts.mapInArrow(_coded, "id bigint, codes binary")

    def around(side: str):
        """The codes of the words around a chain."""
        low = F.greatest(F.col(f"{side}_first") - MARGIN, F.lit(0))
        return F.substring("codes", (2 * low + 1).cast("int"), (2 * (F.col(f"{side}_last") + SEED_WORDS + MARGIN - low)).cast("int")).alias("around")

    # Most chains are a phrase that two texts happen to share: sketches sort them out before texts are brought together.
    own = chains.join(codes, chains.doc == codes.id).select(around("doc"), *chains.columns).mapInArrow(_sketched, f"words binary, {places}")
    likely = own.join(codes, own.other == codes.id).select("words", around("other"), *chains.columns).mapInArrow(_likely, places)
    both = likely.join(raw, likely.other == raw.id).select(*cut("other", "b"), "doc", "other", "doc_first", "doc_last").where("b is not null")
    found = both.join(raw, both.doc == raw.id).select("doc", "other", *cut("doc", "a"), "b", "b_from", "b_seed").where("a is not null").mapInArrow(
        _aligned, "doc_id bigint, start bigint, end bigint, other_doc_id bigint, other_start bigint, other_end bigint, "
                  "n_words bigint, similarity double")
    # Several chains can lead to one passage: rows inside another of the same two documents go.
    before = Window.partitionBy("doc_id", "other_doc_id").orderBy("start", F.desc("end"), "other_start").rowsBetween(
        Window.unboundedPreceding, -1)
    return found.withColumn("reached", F.max("end").over(before)).where("reached is null or end > reached").drop("reached")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each shared passage left only in the first document that has it.

    ``n_chars`` follows the text, other columns stay.  A document of which no word is left goes.
    """
    spans = staged(shared_passages(docs), "passages").groupBy(F.col("doc_id").alias("__id")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__spans"))
    joined = docs.join(spans, docs.doc_id == F.col("__id"), "left")
    raw = F.col("text").cast("binary")
    # Each kept stretch runs from the furthest end so far to the next span's start.
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").cast("binary").alias("kept"))
    walked = F.aggregate("__spans", start, lambda done, span: F.struct(
        F.greatest(done["at"], span["end"]).alias("at"),
        F.concat(done["kept"], F.substring(raw, (done["at"] + 1).cast("int"),
                                           F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))).alias("kept")),
        lambda done: F.concat(done["kept"], F.substring(raw, (done["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    cut = joined.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(walked.cast("string")))
    cut = cut.where(F.col("__spans").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("__spans").isNull(), F.col("n_chars")).otherwise(
            F.length("text").cast(docs.schema["n_chars"].dataType)))
    return cut.select(docs.columns)
