import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from catchlake.llm import divergence

from texts import prose


@settings(max_examples=60, deadline=None)
@given(st.sets(st.binary(max_size=6)), st.lists(st.binary(max_size=6)))
def test_transducer_gives_places_in_the_order(terms, others):
    kept = sorted(terms)
    found = divergence.ordinals(divergence.transducer(kept), kept + others)
    assert found.tolist() == [kept.index(t) if t in terms else -1 for t in kept + others]


def test_transducer_is_minimal():
    """Both words end alike, so they share every state after their first letter."""
    built = divergence.transducer([b"best", b"rest", b"test"])
    assert len(built["ends"]) == 5 and len(built["keys"]) == 6


def plain(rows):
    """The same figures by dictionaries; rows are ``(lang, source, text)``."""
    rows = [tuple(v or "" for v in r) for r in rows]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = [(lang, source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(lower))) for lang, source, text in rows]
    documents = Counter((lang, t) for lang, _, terms in found for t in set(terms))
    out = set()
    for lang in {r[0] for r in rows}:
        kept = sorted((t for (own, t), n in documents.items() if own == lang and n >= 3), key=str.encode)
        counts = defaultdict(Counter)
        for own, source, terms in found:
            if own == lang:
                for group in (("source", source), "all"):
                    counts[group].update(t for t in terms if t in set(kept))
        p = {g: [1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept] for g, c in counts.items()}

        def ranked(part, source, rows, most=None):
            for rank, (value, item) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1].encode()))[:most], 1):
                out.add((lang, source, part, item, value, rank))

        sources = [g for g in p if g != "all"]
        for g in sources:
            ranked("pair", g[1], [(sum((a - b)**2 // b for a, b in zip(p[g], p[h])), h[1]) for h in sources if h != g])
            ranked("term", g[1], [((a - b)**2 // b, t) for t, a, b in zip(kept, p[g], p["all"]) if counts[g][t] and a > b], 200)
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, source string, text string, term string").repartition(3)
    found = divergence.compare_sources(docs).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain(rows)


def test_figures_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_BYTES", 200)
    monkeypatch.setattr(divergence, "SLICE_OCCURRENCES", 50)
    monkeypatch.setattr(divergence, "BLOCK", 64)
    words = prose(400, 1).split()
    rows = [("en" if i % 3 else "fr", f"s{i % 5}", " ".join(words[i * 3:i * 3 + 60 + i]).title()) for i in range(60)]
    rows += [("de", "a", "Straße ÉTÉ été-x"), ("de", "b", "straße ÉTÉ 12 3"), ("de", "c", "STRAßE Été"), ("de", "d", None), ("de", "e", "...")]
    rows += [("it", "a", "uno"), ("it", "b", "due"), ("it", None, ""), (None, "a", "x y x"), (None, "b", "x"), ("", None, "x x"), ("en", "s1", words[0])]
    check(spark, rows + rows[:2])


def test_very_long_terms_and_no_documents(spark):
    check(spark, [("en", s, "ab" * 20_000 + " c") for s in "xyz"])
    check(spark, [])
