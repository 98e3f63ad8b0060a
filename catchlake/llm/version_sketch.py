"""Fingerprints of documents that tell which paragraphs two versions do not share.

A fingerprint is an invertible Bloom lookup table: every paragraph's digest is added, by exclusive
or, to one cell in each of three rows.  Subtracting two fingerprints leaves only the paragraphs
that differ.  A cell with a single one shows its digest, which is then taken out of its other
cells, and so on until all are empty.  Where more paragraphs differ than a fingerprint can tell,
larger ones are made of the same digests, until every difference is recovered.

All steps are Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchlake.llm.common import staged

#: A paragraph ends with its line or, to follow changes in long lines, with a sentence.
PARAGRAPH_END = r"[\n\r]+|(?<=[.!?])\s+"
#: Rows of cells, each with ``1 << CELL_BITS``.
ROWS, CELL_BITS = 3, 3
CELLS = 1 << CELL_BITS
#: The low bits of a digest are a check of the others; they tell a single digest from a sum.
CHECK = (1 << 20) - 1
#: Digests of both versions for each table of cells in a larger fingerprint, and how many times more tables a retry has.
LOAD, LARGER = 8, 8
#: Rounds of taking out digests.
ROUNDS = 8


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _checked(value: Column) -> Column:
    base = value.bitwiseAND(~CHECK)
    return base.bitwiseOR(F.xxhash64(base).bitwiseAND(CHECK))


def paragraphs(text: Column) -> Column:
    """Digests of the distinct paragraphs of a text that are not blank; null texts have none."""
    found = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: F.trim(p) != "")
    return F.array_distinct(F.transform(found, lambda p: _checked(F.xxhash64(p))))


def _places(digest: Column, attempt: int) -> Column:
    """A bit for each cell that a digest goes to, one in every row."""
    hashed = F.xxhash64(digest, F.lit(attempt))
    bits = [F.call_function("shiftleft", F.lit(1), F.shiftrightunsigned(hashed, CELL_BITS * row).bitwiseAND(CELLS - 1).cast("int") + CELLS * row)
            for row in range(ROWS)]
    return reduce(Column.bitwiseOR, bits)


def _added(total: Column, cell: Column, spots: Column) -> Column:
    """A cell's sum with the digests that go there added or, as that is the same, taken out."""
    return F.aggregate(spots, total, lambda sum_, s: F.when(
        F.call_function("shiftright", s["places"], cell).bitwiseAND(1) == 1, sum_.bitwiseXOR(s["digest"])).otherwise(sum_))


def _spots(digests: Column, attempt: int) -> Column:
    return F.transform(digests, lambda d: F.struct(d.alias("digest"), _places(d, attempt).alias("places")))


def _sums(digests: DataFrame, attempt: int, *keys: str) -> DataFrame:
    """The cells of each key's digests; a null digest adds nothing."""
    spots = digests.withColumn("digest", F.coalesce("digest", _zero())).withColumn("places", _places(F.col("digest"), attempt))
    sums = [F.bit_xor(F.when(F.col("places").bitwiseAND(1 << i) != 0, F.col("digest")).otherwise(_zero())) for i in range(ROWS * CELLS)]
    return spots.groupBy(*keys).agg(F.array(*sums).alias("cells"))


def fingerprint(cells: Column) -> Column:
    """Cells as text, 16 hex digits each."""
    return F.array_join(F.transform(cells, lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")), "")


def peel(cells: Column, attempt: int) -> Column:
    """The digests in the difference of two fingerprints, null if it holds too many to tell them apart."""

    def single(c: Column) -> Column:
        return (c != 0) & (_checked(c) == c)

    def taken_out(state: Column, singles: Column) -> Column:
        rest = F.transform(state["cells"], lambda c, i: _added(c, i, singles))
        return F.struct(rest.alias("cells"), F.concat(state["found"], singles["digest"]).alias("found"))

    def turn(state: Column, _: Column) -> Column:
        singles = _spots(F.array_distinct(F.filter(state["cells"], single)), attempt)
        # The array of one keeps what it holds from being worked out again for every cell.
        return F.transform(F.array(singles), lambda s: F.when(F.size(s) == 0, state).otherwise(taken_out(state, s)))[0]

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn,
                       lambda s: F.when(F.forall(s["cells"], lambda c: c == 0), s["found"]))


def _by_table(units: DataFrame, attempt: int) -> DataFrame:
    """The digests of each unit, dealt by hash to as many tables of cells as they need."""
    tables = F.expr(f"{LARGER if attempt > 1 else 1} * (1 + size(digests) div {LOAD})")
    return units.select("unit", "pair", tables.alias("tables"), F.explode("digests").alias("digest")).select(
        "unit", "pair", "digest", F.pmod(F.xxhash64("digest", F.lit(-attempt)), "tables").alias("table"))


def _larger(units: DataFrame, attempt: int) -> DataFrame:
    """What the tables of larger fingerprints tell; ``found`` is null for those that hold too many differences.

    Exclusive or takes the digests that both versions have out of the sums.
    """
    return _sums(_by_table(units.repartition("unit"), attempt), attempt, "unit", "pair", "table").select(
        "unit", "pair", "table", peel(F.col("cells"), attempt).alias("found"))


def compare(versions: DataFrame, own: str, others: list[str], digests: bool = True) -> DataFrame:
    """Fingerprints of each row's versions, and the digests of the paragraphs that only one of two has.

    The columns ``own`` and ``others`` hold distinct digests (see :func:`paragraphs`); each of ``others``
    is compared with ``own``.  They give way to ``<column>_size`` and ``<column>_fingerprint`` and, for
    the others, ``<column>_differing``: the digests, or only their number without ``digests``.
    All other columns and all rows stay, repeated ones and nulls too.
    """
    columns, k = [own, *others], len(others)
    pairs = staged(versions.select(F.monotonically_increasing_id().alias("pair"), "*", *(F.size(c).alias(f"{c}_size") for c in columns)), "versions")
    sides = F.explode(F.array(*(F.struct(F.lit(c).alias("side"), F.col(c).alias("digests")) for c in columns)))
    each = pairs.select("pair", *columns).repartition("pair").select("pair", sides.alias("version")).select(
        "pair", "version.side", F.explode_outer("version.digests").alias("digest"))
    tables = _sums(each, 0, "pair", "side").groupBy("pair").agg(*(
        F.any_value(F.when(F.col("side") == c, F.col("cells")), ignoreNulls=F.lit(True)).alias(c) for c in columns))

    def result(found: Column) -> Column:
        return found if digests else F.size(found)

    told = staged(tables.select("pair", *(F.col(c).alias(f"{c}_cells") for c in columns), *(
        result(peel(F.zip_with(own, c, lambda a, b: a.bitwiseXOR(b)), 0)).alias(f"{c}_told") for c in others)), "fingerprints")

    # Comparisons that need more than the fingerprints, by a number of their own.
    missing = told.select("pair", *(F.isnull(f"{c}_told").alias(f"{c}_missing") for c in others))
    units = pairs.select("pair", *columns).join(missing, "pair").select("pair", F.inline(F.array(*(F.struct(
        F.lit(i).alias("other"), F.when(F.col(f"{c}_missing"), F.concat(own, c)).alias("digests")) for i, c in enumerate(others))))).where(
        "digests is not null").select((F.col("pair") * k + F.col("other")).alias("pair"), "digests").withColumn("unit", F.col("pair"))
    found, attempt = [], 1
    while True:
        larger = _larger(units, attempt)
        larger = staged(larger.withColumn("found", result(F.col("found"))), "differences")
        found.append(larger.where("found is not null"))
        failed = larger.where("found is null").select("unit", "table")
        if failed.isEmpty():
            break
        again = _by_table(units.join(failed.select("unit").distinct(), "unit", "left_semi"), attempt).join(failed, ["unit", "table"], "left_semi")
        units = staged(again.groupBy("unit", "pair", "table").agg(F.collect_list("digest").alias("digests")).select(
            F.monotonically_increasing_id().alias("unit"), "pair", "digests"), "retries")
        attempt += 1
    whole = F.flatten(F.collect_list("found")) if digests else F.sum("found").cast("int")
    recovered = reduce(DataFrame.unionByName, found).groupBy("pair").agg(whole.alias("found")).groupBy(F.expr(f"pair div {k}").alias("pair")).agg(*(
        F.any_value(F.when(F.col("pair") % k == i, F.col("found")), ignoreNulls=F.lit(True)).alias(f"{c}_recovered") for i, c in enumerate(others)))
    kept = [c for c in pairs.columns if c not in ("pair", *columns)]
    return pairs.select("pair", *kept).join(told, "pair").join(recovered, "pair", "left").select(
        *kept, *(fingerprint(F.col(f"{c}_cells")).alias(f"{c}_fingerprint") for c in columns),
        *(F.coalesce(f"{c}_told", f"{c}_recovered").alias(f"{c}_differing") for c in others))


def likeness(own_size: Column, other_size: Column, differing: Column) -> Column:
    """Share of the paragraphs of two versions that both have, from their numbers; 1 for two without any."""
    both = own_size + other_size
    return F.when(both == 0, F.lit(1.0)).otherwise(1 - differing / both)
