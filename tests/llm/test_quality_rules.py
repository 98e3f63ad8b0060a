from collections import Counter

from catchlake.llm import quality_rules


def slow_measures(text):
    """The measures by their definitions, one character and one window at a time."""
    text = text or ""
    words, word = [], ""
    for char in text + " ":
        if char in " \t\n\x0b\x0c\r":
            words += [word] if word else []
            word = ""
        else:
            word += char
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = text.split("\n")
    dup = sum(1 for i, line in enumerate(lines) if line.strip(" \t\x0b\x0c\r") and line in lines[:i])
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(repeated)


def test_measures_match_their_definitions(make_docs, odd_texts):
    rows = [r for r in odd_texts if len(r[1] or "") < 10_000] + [(20, "a b c d e f a b c d e g | # é"), (21, "x|y\n" * 9)]
    found = quality_rules.ledger(make_docs(rows)).collect()
    got = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == sorted((doc, *slow_measures(text)) for doc, text in rows)


def test_policies_and_ablation_follow_the_bits(make_docs):
    clean = "a calm sea lay before the boats and all the nets were full of fish by noon"
    rows = [(1, clean), (2, "too short"), (3, "A LOUD TEXT THAT SHOUTS AT ALL WHO READ IT FOR NO GOOD REASON"), (4, "b | " * 20)]
    judged = quality_rules.judge(make_docs(rows))
    assert {r.doc_id: (r.base_failed, r.kept) for r in judged.collect()} == {
        1: (False, True), 2: (True, False), 3: (False, False), 4: (True, False)}
    assert {r.doc_id: r.only_rule for r in judged.collect()} == {1: None, 2: "few_words", 3: "upper_case", 4: None}
    removed = {(r.policy, r.rule): (r.failed, r.only_this) for r in quality_rules.ablation(judged).collect()}
    assert removed["base", "few_words"] == (1, 1)
    assert removed["v1", "repeated_windows"] == (1, 0)
    assert removed["v2", "upper_case"] == (1, 1)


def test_empty_table(make_docs):
    judged = quality_rules.judge(make_docs([]))
    assert judged.count() == 0
    assert {r.failed for r in quality_rules.ablation(judged).collect()} == {0}
