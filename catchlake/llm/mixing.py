"""Mixes documents from several sources to target weights, in blocks of fixed length.

Each source is one long stream of words, packed into blocks.  The mix has as many slots as
the targets need blocks.  Output shards draw how many slots each source gets from a
multinomial; slots run through a pseudorandom permutation of the source's blocks, once per
epoch.  Slots meet words by joining on (source, block).  All of it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchlake.llm.common import WORD, staged

WEIGHTS = (5.0, 2.0, 1.0)
#: Words in the mix, as a share of all words; and the most that a source may be repeated.
SHARE, MOST = 1.5, 2.0
BLOCK = 128
SHARD_SLOTS = 4096
#: Shards whose slots one task permutes, as long as the session's shuffle partitions allow that many tasks.
TASK_SHARDS = 16
#: Documents that one task numbers together.
RUN = 10_000
ROUNDS = 12
SEED = 11


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its number, size in words and target in words.

    Sources by code point, null last, take the weights in turn.  Together they get ``SHARE``
    of all words; none gets over ``MOST`` times its own, and what it cannot take is shared
    among the others by weight.  That fills sources in order of size per weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = totals.withColumn("source_no", (F.row_number().over(order) - 1).cast("int")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("source_no") % len(WEIGHTS) + 1)).withColumn(
        "most", MOST * F.col("source_size"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    levelled = numbered.withColumn("place", F.row_number().over(filling)).withColumn(
        "level", (SHARE * F.sum("source_size").over(everything)
                  - F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        / F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    full = F.col("level") * F.col("weight") >= F.col("most")
    level = F.min(F.when(~full, F.struct("place", "level"))).over(everything)["level"]
    return levelled.select("source", "source_no", "source_size", "n_docs",
                           F.when(full, F.col("most")).otherwise(level * F.col("weight")).alias("target"))


def _permuted(index: Column, size: Column, source: Column) -> Column:
    """Place of ``index`` in a pseudorandom permutation of 0 .. size - 1, one per source.

    Each round pairs every place with another and swaps the pair or not by a hash of it.
    """
    def swap(x: Column, n: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(F.lit(SEED), n, source), size) - x, size)
        return F.when(F.xxhash64(source, n, F.greatest(x, other)).bitwiseAND(F.lit(1)) == 1, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


def _numbers(values) -> Column:
    return F.array(*(F.lit(int(v)).cast("bigint") for v in values))


def _upto(bounds: Column, x: Column) -> Column:
    """How many of the rising ``bounds`` are at most ``x``."""
    return F.size(F.filter(bounds, lambda bound: bound <= x))


def _running(values: list[int]) -> list[int]:
    total, out = 0, []
    for value in values:
        total += value
        out.append(total)
    return out


def block_counts(spark, sources: list) -> DataFrame:
    """``(source_no, block, times)``: how often the mix takes each block.  ``sources`` by number.

    Draws rarely add up to the targets, so slots drawn beyond a source's share go to the
    sources that were drawn too seldom; shares are then exact.
    """
    blocks = [-(-s.source_size // BLOCK) for s in sources]
    slots = [round(n * s.target / s.source_size) if s.source_size else 0 for n, s in zip(blocks, sources)]
    total = sum(slots)
    draw = F.pmod(F.xxhash64(F.lit(SEED), "id"), F.lit(max(total, 1)))
    drawn = staged(spark.range(total)
                   .select((F.col("id") / SHARD_SLOTS).cast("bigint").alias("shard"),
                           _upto(_numbers(_running(slots)), draw).alias("source_no"))
                   .groupBy("shard", "source_no").agg(F.count(F.lit(1)).alias("n")), "draws")
    got = {r["source_no"]: r["n"] for r in drawn.groupBy("source_no").agg(F.sum("n").alias("n")).collect()}
    got = [got.get(i, 0) for i in range(len(sources))]
    over = _running([max(0, g - s) for g, s in zip(got, slots)])
    under = _running([max(0, s - g) for g, s in zip(got, slots)])
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n").over(before), F.lit(0))
    # A source's shards are numbered together, but each makes thousands of slots: deal them out again first.
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), total // (SHARD_SLOTS * TASK_SHARDS) + 1)
    numbered = drawn.withColumn("first", first).repartition(tasks, "source_no", "shard").select(
        "source_no", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("slot"))

    def of(values, source: str = "source_no") -> Column:
        return F.get(_numbers(values), F.col(source))

    spare = of([0, *over]) + F.col("slot") - of(slots)
    settled = numbered.withColumn("spare", F.when(F.col("slot") >= of(slots), spare)).withColumn(
        "to", F.when(F.col("spare").isNull(), F.col("source_no")).otherwise(_upto(_numbers(under), F.col("spare"))))
    settled = settled.select(F.col("to").alias("source_no"), F.when(F.col("spare").isNull(), F.col("slot")).otherwise(
        of(got, "to") + F.col("spare") - of([0, *under], "to")).alias("slot"))
    size = of(blocks)
    return settled.select("source_no", _permuted(F.pmod("slot", size), size, F.col("source_no")).alias("block")).groupBy(
        "source_no", "block").agg(F.count(F.lit(1)).alias("times"))


def pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document and block that it lies in, with how often the mix takes that block.

    ``from`` and ``to`` count the document's words; a document without words has one row with
    nothing in it.  Repeated rows are documents of their own, told apart by ``run`` and ``place``.
    """
    sizes = staged(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sizes")
    targets = staged(source_targets(sizes), "targets")
    sources = targets.orderBy("source_no").collect()
    runs = max(1, -(-sum(s.n_docs for s in sources) // RUN))
    placed = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).select(
        "doc_id", "size", "source_no", "source_size", "target", F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"))
    inside = Window.partitionBy("source_no", "run").orderBy("doc_id", "size")
    placed = placed.withColumn("place", F.row_number().over(inside)).withColumn(
        "start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    bases = placed.groupBy("source_no", "run").agg(F.sum("size").alias("run_size")).withColumn(
        "base", F.sum("run_size").over(Window.partitionBy("source_no").orderBy("run")) - F.col("run_size")).drop("run_size")
    placed = placed.join(bases, ["source_no", "run"]).withColumn("start", F.col("start") + F.col("base")).drop("base")
    block = F.explode(F.sequence((F.col("start") / BLOCK).cast("bigint"),
                                 ((F.col("start") + F.greatest("size", F.lit(1)) - 1) / BLOCK).cast("bigint")))
    cut = placed.withColumn("block", block).withColumn(
        "from", F.greatest(F.col("block") * BLOCK - F.col("start"), F.lit(0))).withColumn(
        "to", F.least((F.col("block") + 1) * BLOCK - F.col("start"), F.col("size")))
    # The counts grow with the input, which the planner cannot tell from the few rows they are made from.
    counts = block_counts(docs.sparkSession, sources).hint("merge")
    return cut.join(counts, ["source_no", "block"], "left").fillna(0, ["times"])


def mix(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and ``taken``: words that the mix takes.

    Null texts have no words, a null source is a source, and an empty table gives no rows.
    """
    return pieces(docs).groupBy("doc_id", "source_no", "run", "place", "size", "source_size", "target").agg(
        F.sum((F.col("to") - F.col("from")) * F.col("times")).alias("taken")).select(
        "doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: each row of ``docs`` once per epoch that takes words of it.

    The text has the words taken in that epoch, with the white space after them; ``n_chars``
    follows it, other columns stay.  Rows that repeat an id all get the share of the first.
    """
    taken = pieces(docs).where("times > 0 and to > from").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("times"))))
    shares = taken.groupBy("doc_id", "epoch", "run", "place", "size").agg(
        F.sort_array(F.collect_list(F.struct("from", "to"))).alias("parts"), F.sum(F.col("to") - F.col("from")).alias("n"))
    shares = shares.groupBy(F.col("doc_id").alias("__id"), "epoch").agg(
        F.min_by(F.struct("parts", "n", "size"), "place").alias("__share")).drop("epoch")
    words = F.regexp_extract_all("text", F.lit(rf"({WORD}[\x20\x09-\x0D]*)"), 1)
    some = F.array_join(F.flatten(F.transform("__share.parts", lambda p: F.slice(
        words, (p["from"] + 1).cast("int"), (p["to"] - p["from"]).cast("int")))), "")
    mixed = docs.join(shares, docs.doc_id == shares["__id"]).withColumn(
        "text", F.when(F.col("__share.n") == F.col("__share.size"), F.col("text")).otherwise(some))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)
