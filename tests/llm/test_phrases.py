import random
import re
from collections import Counter, defaultdict

import numpy as np

from catchlake.llm import phrases

from texts import prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows):
    """The same phrases by dictionaries; rows are ``(doc_id, lang, text)``."""
    counts = defaultdict(Counter)
    for _, lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 4):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 2 * b >= a for q, b in found.items()):
                continue
            score, cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:2000], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, lang string, text string, key string, n int").repartition(3)
    found = phrases.collocations(docs).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain(rows)
    return found


def made_up(seed):
    draw, words = random.Random(seed), prose(40, 5).split()
    return [(i, draw.choice(["en", "fr", None, "und"]), "".join(
        draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for _ in range(draw.randint(0, 300)))) for i in range(80)]


def test_phrases_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 3000)
    monkeypatch.setattr(phrases, "PART_BYTES", 5000)
    rows = made_up(1)
    rows += [rows[0]] * 3 + [(None, "en", "New York City\x00 é. É x")] * 12 + [(7, "de", "Das  ist\tgut!")] * 11 + [(8, "de", None), (9, "it", "")]
    found = check(spark, rows)
    assert ("de", 1, "das ist gut", 11, 11, 11, 33, 1000000) in set(map(tuple, found))


def test_colliding_fingerprints_come_apart(spark, monkeypatch):
    """With one number for all letters, words of equal length share their fingerprint."""
    monkeypatch.setattr(phrases, "BYTES", np.stack([np.ones(256, np.uint64), phrases.BYTES[1]]))
    monkeypatch.setattr(phrases, "CHUNK", 3000)
    check(spark, made_up(2))


def test_no_documents(spark):
    check(spark, [])
    check(spark, [(1, "en", "a b")])
