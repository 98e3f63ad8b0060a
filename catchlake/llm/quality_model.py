"""A trained quality score for documents.

Statistics of a text go through random Fourier features, whose inner products approximate a
Gaussian kernel.  Ridge regression on them needs only sums over the labelled rows, which each
partition adds up on its own.  Isotonic regression then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchlake.llm.common import staged

FEATURES = 192
WIDTH = 3.0
RIDGE = 1e-3
SEED = 7
#: Labelled rows are summed in so many tasks, each of which sends one matrix to the driver.
SUMMING_TASKS = 24
#: Raw scores are rounded to this step before calibration, which bounds what reaches the driver.
SCORE_STEP = 1e-3

#: Classes of bytes: 1 lower case, 2 upper case, 3 digits, 4 white space, 5 sentence marks, 6 other ASCII, 7 the rest.
_CLASS = np.full(256, 7, np.uint8)
_CLASS[:128] = 6
for _chars, _kind in ((b"abcdefghijklmnopqrstuvwxyz", 1), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), (b"0123456789", 3),
                      (b" \t\n\x0b\x0c\r", 4), (b".,;:?'\"-()", 5)):
    _CLASS[list(_chars)] = _kind

STATISTICS = 13


def text_statistics(text: str | None) -> list[float]:
    """Thirteen figures that describe the whole text; all zero for a text without words."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * STATISTICS
    kinds = np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=8) / len(raw)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n = len(words)
    return [np.log1p(n), *np.sqrt(kinds[1:]), np.log1p(len(raw) / n), len(set(words)) / n ** 0.9,
            sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines),
            sum(map(bytes.isupper, words)) / n]


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["id", "x"])


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, x)`` per document, ``x`` its text's statistics."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(_statistics, f"id {source.schema['id'].dataType.simpleString()}, x array<double>")


@dataclass
class QualityModel:
    """Everything that scoring needs: scaling, random directions, weights and calibration knots."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    def features(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos((x - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(x), 1))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.features(x) @ self.weights, *self.knots)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(model: QualityModel):
    """Adds up a partition's normal equations, apart for either half of the rows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = FEATURES + 1
        sums = np.zeros((2, size, size + 1))
        for batch in batches:
            z = model.features(_matrix(batch))
            y = batch.column("y").to_numpy()
            half = batch.column("half").to_numpy()
            for i in (0, 1):
                part = z[half == i]
                sums[i] += part.T @ np.column_stack([part, y[half == i]])
        yield pa.RecordBatch.from_arrays([pa.array([s.tobytes() for s in sums]), pa.array([0, 1], pa.int32())],
                                         ["sums", "half"])
    return run


def _isotonic(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares rising fit of labels over sorted scores, as knots for interpolation."""
    blocks: list[list[float]] = []
    for s, y, w in zip(score, label, weight):
        blocks.append([s * w, y * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    at, value, weight = np.array([[s / w, y / w, w] for s, y, w in blocks]).T
    # Two made-up votes, one for each label, keep small blocks off certainty; then ends that never go flat.
    value = np.maximum.accumulate((value * weight + 1) / (weight + 2))
    return (np.concatenate([[at[0] - 4], at, [at[-1] + 4]]),
            np.concatenate([[value[0] * 0.5], value, [1 - (1 - value[-1]) * 0.5]]))


def fit(labelled: DataFrame) -> QualityModel | None:
    """Trains on rows ``(id, x, y)``: statistics and a label from 0 to 1.  None without any row.

    All rows count.  The driver gets sums of fixed size from ``SUMMING_TASKS`` tasks and a
    histogram of scores.  Each half of the rows is scored by the other half's weights for calibration.
    """
    rows = staged(labelled.select("x", F.col("y").cast("double").alias("y"),
                                  F.pmod(F.xxhash64("id"), F.lit(2)).cast("int").alias("half"))
                  .repartition(SUMMING_TASKS), "labelled")
    spread = rows.agg(F.count(F.lit(1)), *(f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS))).first()
    if not spread[0]:
        return None
    draw = np.random.default_rng(SEED)
    model = QualityModel(np.array(spread[1:STATISTICS + 1]), np.maximum(np.array(spread[STATISTICS + 1:]), 1e-3),
                         draw.normal(size=(STATISTICS, FEATURES)) / WIDTH, draw.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), (np.array([0.0, 1.0]), np.array([0.0, 1.0])))
    sums = np.zeros((2, FEATURES + 1, FEATURES + 2))
    for part in rows.mapInArrow(_summed(model), "sums binary, half int").toLocalIterator():
        sums[part["half"]] += np.frombuffer(part["sums"]).reshape(sums.shape[1:])

    def solve(total: np.ndarray) -> np.ndarray:
        gram = total[:, :-1]
        return np.linalg.solve(gram + RIDGE * (gram[-1, -1] + 1) * np.eye(len(gram)), total[:, -1])

    crossed = np.stack([solve(sums[1]), solve(sums[0])])

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (model.features(_matrix(batch)) * crossed[batch.column("half").to_numpy()]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(raw / SCORE_STEP) * SCORE_STEP), batch.column("y")],
                                             ["raw", "y"])

    counts = (rows.mapInArrow(scored, "raw double, y double").groupBy(F.greatest(F.lit(-2.0), F.least(F.lit(3.0), "raw")).alias("raw"))
              .agg(F.avg("y").alias("y"), F.count(F.lit(1)).alias("n")).toPandas().sort_values("raw"))
    model.knots = _isotonic(*(counts[c].to_numpy(np.float64) for c in ("raw", "y", "n")))
    model.weights = solve(sums.sum(axis=0))
    return model


def score_documents(docs: DataFrame, labels: DataFrame, trains: Column) -> DataFrame:
    """``(doc_id, score)`` for every document, from a model of ``labels`` ``(doc_id, label)``.

    ``trains`` is a condition on ``doc_id`` that says which labels may be learnt from; null
    labels are skipped, and several labels of one document are averaged.  Only texts are inputs.
    Null and empty texts get the score of all-zero statistics.  Without labels every score is 0.5.
    """
    figures = staged(statistics(docs), "statistics").withColumnRenamed("id", "doc_id")
    known = labels.where(F.col("label").isNotNull() & trains).groupBy(F.col("doc_id").alias("label_id")).agg(F.avg("label").alias("y"))
    model = fit(figures.join(known, F.col("doc_id") == F.col("label_id")).select(F.col("doc_id").alias("id"), "x", "y"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(_matrix(batch)) if model and batch.num_rows else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return figures.mapInArrow(run, f"doc_id {figures.schema['doc_id'].dataType.simpleString()}, score double")
