"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was measured and
one bit per failed rule.  A policy is a named set of rules; applying one, or asking what
each rule of it removes, is bit arithmetic on the ledger and never reads a text again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words")
WHITE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5

#: Rule name -> failing condition.  A rule's bit is its place here; new rules go to the end.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 30 * n_lines",
    "upper_case": "100 * n_upper_words > 30 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

#: Policy version -> the rules it applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols"),
    "v2": tuple(RULES),
}


def _repeated_words(words: list[bytes]) -> int:
    """Words inside a window of five words that occurs twice or more, its first place included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.fromiter((counts[w] > 1 for w in windows), bool, len(windows)))
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def _measure_text(text: str | None) -> tuple[int, ...]:
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text or "") - (len(raw) - len(raw.translate(None, WHITE))),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            _repeated_words(words), len(lines), sum(map(bytes.isupper, words)))


def _measure_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_measure_text(text.as_py()) for text in batch.column(1)]
        columns = zip(*rows) if rows else [[]] * len(MEASURES)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["id", *MEASURES])


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, what was measured, and ``failures``, a bit per failed rule.

    Null and empty texts measure zero everywhere and so fail ``few_words``.  Repeated rows
    are measured each on their own; other columns of ``docs`` are left out.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    measured = source.mapInArrow(_measure_batches, f"id {id_type}, " + ", ".join(f"{m} bigint" for m in MEASURES))
    bits = [F.when(F.expr(rule) if isinstance(rule, str) else rule, 1 << i).otherwise(0)
            for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumnRenamed("id", id_col).withColumn("failures", failures.cast("bigint"))


def mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def fails(policy: str) -> Column:
    """True for a ledger row that the policy rejects."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) != 0


def ablation(book: DataFrame) -> DataFrame:
    """What each rule does in each policy: documents it fails, and those only it rejects.

    ``only_this`` is the number of documents that would come back without the rule.  The
    ledger is first counted per distinct bit pattern, so the work after that pass is tiny.
    """
    patterns = book.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    parts = []
    for policy in POLICIES:
        active = F.col("failures").bitwiseAND(F.lit(mask(policy)))
        counts = []
        for rule in POLICIES[policy]:
            bit = 1 << list(RULES).index(rule)
            counts.append(F.struct(
                F.lit(rule).alias("rule"),
                F.coalesce(F.sum(F.when(active.bitwiseAND(F.lit(bit)) != 0, F.col("n"))), F.lit(0)).alias("failed"),
                F.coalesce(F.sum(F.when(active == bit, F.col("n"))), F.lit(0)).alias("only_this")))
        parts.append(patterns.agg(F.array(*counts).alias("rules")).select(
            F.lit(policy).alias("policy"), F.inline("rules")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def only_rule(*policies: str) -> Column:
    """The rule that alone rejects a ledger row under the policies together; null if none or several do."""
    bits = 0
    for policy in policies:
        bits |= mask(policy)
    active = F.col("failures").bitwiseAND(F.lit(bits))
    return F.coalesce(*(F.when(active == 1 << i, F.lit(rule)) for i, rule in enumerate(RULES)))


def judge(docs: DataFrame, policy: str = "v2") -> DataFrame:
    """Every document's measurements, failure bits, base verdict and verdict of one policy.

    ``only_rule`` names the rule without which a rejected document would be kept, if there is one.
    """
    return (ledger(docs)
            .withColumn("base_failed", fails("base"))
            .withColumn("kept", ~F.col("base_failed") & ~fails(policy))
            .withColumn("only_rule", only_rule("base", policy)))
