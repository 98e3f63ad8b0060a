import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from catchlake.llm import packing
from catchlake.llm.jobs import vocabulary


def test_every_token_lies_in_one_piece(make_docs, odd_texts):
    rows = [r for r in odd_texts if r[0] != 9] + [(10, "it's <|endoftext|> 12 \n\n  x"), (11, " <|endoftext|>"), (12, "a" + " " * 1_000_000 + "b\n")]
    found = packing.pack_documents(make_docs(rows), vocabulary()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(by_doc[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length])
            at += r.length
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.CAPACITY


def test_sequences_are_full_and_cost_alike():
    draw = np.random.default_rng(1)
    lengths = [int(n) for n in draw.lognormal(5.5, 1.2, 3000)]
    pieces = packing.pack(lengths)
    fill, cost = defaultdict(int), defaultdict(float)
    for _, _, length, sequence, _ in pieces:
        fill[sequence] += length
        cost[sequence] += length + packing.QUADRATIC * length ** 2
    assert sum(fill.values()) == sum(lengths)
    assert packing.CAPACITY * len(fill) - sum(lengths) < 2 * packing.CAPACITY
    assert np.std(list(cost.values())) < 0.25 * np.mean(list(cost.values()))


def test_no_documents(make_docs):
    assert packing.pack_documents(make_docs([]), vocabulary()).count() == 0
