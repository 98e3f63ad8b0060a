"""Packs tokenised documents into training sequences of even cost.

Attention makes a long piece dearer than its length, so a piece costs its length plus a
share of its square.  Pieces go in falling order to the cheapest sequence that has room; one
that fits nowhere is cut.  Each task packs its documents in groups of bounded size, so nothing
is shuffled and at most one sequence's worth of padding is left per group.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CAPACITY = 2048
END = 1
#: Cost of a piece: tokens + QUADRATIC * tokens ** 2.
QUADRATIC = 1 / 2048
#: Tokens that are packed together; a group closes with the document that reaches it.
GROUP_TOKENS = 1 << 22

#: How the byte-level vocabulary cuts a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts that are one token wherever they stand, and their ids.
SPECIAL = {"<|endoftext|>": 50256}
#: Characters of white space in a row that only the slower encoder takes.
LONG_BLANKS = 50_000


def load_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """Encoder of a rank file: lines of a base64 token and its id.

    Very long runs of white space break this encoder, so texts with one go through the slower
    one of the ``.json`` file beside it, which gives the same ids.
    """
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(os.path.basename(vocabulary), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
    slow: list[Tokenizer] = []

    def encode(text: str) -> list[int]:
        if len(text) < LONG_BLANKS or not re.search(rf"\s{{{LONG_BLANKS}}}", text):
            return fast.encode(text, allowed_special="all")
        if not slow:
            slow.append(Tokenizer.from_file(os.path.splitext(vocabulary)[0] + ".json"))
        return slow[0].encode(text, add_special_tokens=False).ids

    return encode


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every token once.

    Whole sequences are cut off long documents first; the rest goes by cost.
    """
    pieces, waiting, full = [], [], 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((doc, start, capacity, full, 0))
            full += 1
        if length % capacity:
            waiting.append((-(length % capacity), doc, length - length % capacity))
    heapq.heapify(waiting)
    free = np.full(-(sum(w[0] for w in waiting)) // capacity + 1 if waiting else 0, capacity)
    cost = np.zeros(len(free))
    while waiting:
        length, doc, start = heapq.heappop(waiting)
        length = -length
        at = int(np.argmin(np.where(free >= length, cost, np.inf)))
        if free[at] < length:
            at = int(np.argmax(free))
            heapq.heappush(waiting, (-(length - int(free[at])), doc, start + int(free[at])))
            length = int(free[at])
        pieces.append((doc, start, length, full + at, capacity - int(free[at])))
        free[at] -= length
        cost[at] += length + QUADRATIC * length ** 2
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ids' CRC-32.

    A document is its text's ids and an end id; null and empty texts are the end id alone.
    ``vocabulary`` is a rank file every executor can open.  Repeated rows are packed each.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = load_encoder(vocabulary), TaskContext.get().partitionId()
        ids: list = []
        tokens: list[np.ndarray] = []
        sequences, held = part << 32, 0

        def packed() -> pa.RecordBatch:
            nonlocal sequences, held
            rows = pack([len(t) for t in tokens])
            columns = [[], [], [], [], [], [], []]
            for doc, start, length, sequence, offset in sorted(rows):
                values = (ids[doc], start, length, zlib.crc32(tokens[doc][start:start + length]), len(tokens[doc]),
                          sequences + sequence, offset)
                for column, value in zip(columns, values):
                    column.append(value)
            sequences, held = max(columns[5]) + 1, 0
            ids.clear()
            tokens.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_arrow), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                              names)

        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = encode(text.as_py() or "")
                own.append(END)
                tokens.append(np.array(own, "<u4"))
                ids.append(doc)
                held += len(tokens[-1])
                if held >= GROUP_TOKENS:
                    yield packed()
        if tokens:
            yield packed()

    return source.mapInArrow(run, f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, "
                                  "doc_tokens bigint, sequence_id bigint, offset bigint")
