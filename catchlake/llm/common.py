"""Helpers the corpus operators share: staged results, whole key groups, doc_id joins."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlake.session import new_run_dir

#: A word is a run of anything but ASCII white space; ``bytes.split()`` cuts the same words.
WORD = r"[^\x20\x09-\x0D]+"


def tidy_session(spark: SparkSession) -> SparkSession:
    """A session of its own that removes a query's shuffle files as soon as the query ends.

    For jobs of several steps that each shuffle about as much as they read.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return own


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, text_col: str) -> int:
    """Bytes of all texts, for dealing work to parts of a bounded size."""
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that never cut a run of equal ``key`` values, from batches sorted by a non-null ``key``.

    Holds one batch and the run that is still open.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1])
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(cuts):
            yield pa.Table.from_batches([*held, batch.slice(0, cuts[-1] + 1)])
            held = [batch.slice(cuts[-1] + 1)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def runs(*columns: np.ndarray) -> np.ndarray:
    """Bounds of the runs of equal rows in sorted arrays: run i is ``[bounds[i], bounds[i + 1])``."""
    n = len(columns[0])
    if not n:
        return np.zeros(1, np.int64)
    new = np.zeros(n, bool)
    new[0] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.append(np.flatnonzero(new), n)


def keep_ids(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose id is in ``kept``'s only column."""
    chosen = kept.toDF("__kept_id").distinct()
    return docs.join(chosen, F.col(id_col) == F.col("__kept_id"), "left_semi")
