import numpy as np

from catchlake.llm import substring_dedup

from texts import prose


def test_finds_planted_passages_and_leaves_others(make_docs):
    passage, fuzzy = prose(60, 100), prose(120, 101).split()
    changed = [w if i % 11 else "changed" for i, w in enumerate(fuzzy)]
    rows = [(i, prose(200, i)) for i in range(20)]
    rows += [(30 + i, f"{prose(80, 30 + i)} {passage}\n{prose(90, 60 + i)}") for i in range(12)]
    rows += [(50, prose(40, 50) + " " + " ".join(fuzzy)), (51, " ".join(changed) + " " + prose(40, 51))]
    rows += [(70, prose(30, 70)), (71, prose(30, 70)), (80, None), (81, ""), (82, prose(9000, 300)), (83, prose(9000, 300)), (83, prose(9000, 300))]
    docs = make_docs(rows)
    found = substring_dedup.shared_passages(docs).collect()
    texts = dict(rows)
    assert {r.doc_id for r in found} == {*range(31, 42), 51, 83}
    for r in found:
        own, other = (texts[d].encode()[a:z].decode() for d, a, z in (
            (r.doc_id, r.start, r.end), (r.other_doc_id, r.other_start, r.other_end)))
        assert r.other_doc_id < r.doc_id and r.n_words == len(own.split())
        if r.doc_id < 50:
            assert own == other == passage
    kept = substring_dedup.without_repeats(docs)
    assert kept.columns == docs.columns
    kept = {r.doc_id: r for r in kept.collect()}
    assert sum(passage in (r.text or "") for r in kept.values()) == 1 and passage in kept[30].text
    assert kept[35].text.split() == texts[35].replace(passage, "").split()
    assert {*texts} - {*kept} == {83}
    assert all(kept[i].text == texts[i] for i in (*range(20), 70, 71, 80, 81, 82))


def test_chain_is_the_best_by_its_score():
    """Against the plain quadratic recurrence, with crossing and repeated matches."""
    draw = np.random.default_rng(5)
    for _ in range(50):
        x, y = (draw.integers(0, 900, 25) for _ in range(2))
        order = np.lexsort((y, x))
        x, y = x[order], y[order]
        best = []
        for i in range(len(x)):
            links = [best[j] - substring_dedup.GAP_COST * (x[i] - x[j] + y[i] - y[j]) for j in range(i) if x[j] < x[i] and y[j] < y[i]]
            best.append(substring_dedup.SEED_SCORE + max([0.0, *links]))
        links = substring_dedup.chain(x, y)[0]
        cost = substring_dedup.GAP_COST * (x[links[-1]] - x[links[0]] + y[links[-1]] - y[links[0]])
        assert np.isclose(len(links) * substring_dedup.SEED_SCORE - cost, max(best))
        assert (np.diff(x[links]) > 0).all() and (np.diff(y[links]) > 0).all()


def test_passage_ends_where_the_texts_part():
    """A footer that both texts have after differing words neither hides the passage nor joins it."""
    footer = " all rights reserved"
    for words in (60, 300):
        passage = prose(words, 7)
        a, b = (f"{passage} {prose(25, seed)}{footer}".encode() for seed in (8, 9))
        assert substring_dedup.align(a, b, 0, 0) == [(0, len(passage), 0, len(passage), words, 1.0)]


def test_passages_on_both_sides_of_a_difference_are_found():
    parts = prose(60, 11), prose(60, 12)
    a, b = (f"{parts[0]} {prose(38, seed)} {parts[1]}".encode() for seed in (13, 14))
    found = substring_dedup.align(a, b, 0, 0)
    assert [a[f[0]:f[1]].decode() for f in found] == [b[f[2]:f[3]].decode() for f in found] == [*parts]


def passages(docs, rows):
    texts = dict(rows)
    return {(r.doc_id, texts[r.doc_id].encode()[r.start:r.end].decode()) for r in substring_dedup.shared_passages(docs).collect()}


def test_earlier_parts_of_a_passage_do_not_hide_it(make_docs):
    words = prose(60, 20).split()
    whole = " ".join(words)
    rows = [(1, f"{' '.join(words[:45])} {prose(50, 21)}"), (2, f"{prose(50, 22)} {' '.join(words[15:])}"),
            (3, f"{prose(50, 23)} {whole}"), (4, f"{whole} {prose(50, 24)}")]
    assert (4, whole) in passages(make_docs(rows), rows)


def test_every_copy_in_a_document_is_found(make_docs):
    passage = prose(60, 30)
    rows = [(1, f"{passage} {prose(20, 31)}"), (2, f"{passage} {prose(70, 32)} {passage} {prose(70, 33)} {passage}")]
    docs = make_docs(rows)
    assert substring_dedup.shared_passages(docs).count() == 3
    assert passage not in {r.doc_id: r.text for r in substring_dedup.without_repeats(docs).collect()}[2]


def test_long_words(make_docs):
    """Addresses made up for the test, about 90 bytes each."""
    passage = " ".join(f"https://example.com/{w * 12}" for w in prose(55, 40).split())
    rows = [(1, f"{prose(60, 41)} {passage}"), (2, f"{passage} {prose(60, 42)}")]
    assert passages(make_docs(rows), rows) == {(2, passage)}


def test_changed_passages_are_found(make_docs):
    """Passages of 50 to 100 words of which one in ten, at random places, is another word."""
    draw, rows = np.random.default_rng(3), []
    for i in range(200):
        words = prose(50 + i % 51, 1000 + i).split()
        changed = list(words)
        for at in draw.choice(np.arange(1, len(words) - 1), len(words) // 10, replace=False):
            changed[at] = f"changed{i}x{at}"
        rows += [(i, f"{prose(60, 2000 + i)} {' '.join(words)}"), (1000 + i, f"{' '.join(changed)} {prose(60, 3000 + i)}")]
    assert len({doc for doc, _ in passages(make_docs(rows), rows)}) == 200


def test_halves_in_an_earlier_document_do_not_hide_a_changed_passage(make_docs):
    words = prose(70, 50).split()
    changed = [*words[:20], "changed", *words[21:]]
    rows = [(1, f"{' '.join(words[:35])} {prose(300, 51)} {' '.join(words[35:])}"), (2, f"{prose(40, 52)} {' '.join(words)}"),
            (3, f"{' '.join(changed)} {prose(40, 53)}")]
    assert (3, 2) in {(r.doc_id, r.other_doc_id) for r in substring_dedup.shared_passages(make_docs(rows)).collect()}


def test_changed_passages_are_found_although_earlier_documents_have_half_of_their_runs(make_docs):
    """Passages of 50 to 100 words, 80 to 95 % alike; two stretches with half of their words stand in documents before."""
    draw, rows = np.random.default_rng(8), []
    for i in range(200):
        words = prose(50 + i % 51, 5000 + i).split()
        n, changed = len(words), list(words)
        for at in draw.choice(np.arange(1, n - 1), int(n * draw.uniform(0.05, 0.2)), replace=False):
            changed[at] = f"changed{i}x{at}"
        at = int(draw.integers(0, n // 4))
        rows += [(i, f"{prose(60, 6000 + i)} {' '.join(words[at:at + n // 4])} {prose(60, 7000 + i)}"),
                 (1000 + i, f"{' '.join(words[at + n // 2:at + 3 * n // 4])} {prose(60, 8000 + i)}"),
                 (2000 + i, f"{prose(60, 9000 + i)} {' '.join(words)}"), (3000 + i, f"{' '.join(changed)} {prose(60, 10000 + i)}")]
    found = {(r.doc_id, r.other_doc_id) for r in substring_dedup.shared_passages(make_docs(rows)).collect()}
    recall = sum((3000 + i, 2000 + i) in found for i in range(200)) / 200
    assert recall >= 0.9, recall


def test_no_documents(make_docs):
    assert substring_dedup.shared_passages(make_docs([])).count() == 0
    assert substring_dedup.without_repeats(make_docs([])).count() == 0


def test_bounds_of_one_and_of_several_passages_count_every_blank():
    """White space of any width lies before, between and behind the words."""
    parts = [prose(60, seed).replace(" ", " \t ") for seed in (70, 71)]
    for shared in (parts[:1], parts):
        a, b = ("\n " + f"  {prose(38, seed)}\n".join(shared) + " \n" for seed in (72, 73))
        a, b = a.encode(), b.encode()
        found = substring_dedup.align(a, b, 10, 10)
        assert [a[f[0]:f[1]].decode() for f in found] == [b[f[2]:f[3]].decode() for f in found] == shared
        assert [f[4:] for f in found] == [(60, 1.0)] * len(shared)
