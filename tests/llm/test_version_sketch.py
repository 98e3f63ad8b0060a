import random
import re

from pyspark.sql import functions as F

from catchlake.llm import version_sketch

from texts import prose


def compared(spark, rows):
    texts = spark.createDataFrame(rows, "id bigint, a string, b string").repartition(3)
    return version_sketch.compare(texts.select("id", version_sketch.paragraphs(F.col("a")).alias("own"), version_sketch.paragraphs(
        F.col("b")).alias("other")), "own", ["other"]), texts


def pieces(text):
    return {p for p in re.split(r"[\n\r]+|(?<=[.!?])[ \t\n\x0b\f\r]+", text or "") if p.strip(" ")}


def test_every_differing_paragraph_is_recovered(spark):
    draw = random.Random(4)
    lines = [prose(9, i) for i in range(6000)]
    rows = [(i, "\n".join(draw.choices(lines, k=n)), None) for i, n in enumerate([0, 1, 1, 2, 5, 8, 13, 20, 40, 80, 160, 700, 5000])]
    for i, a, _ in list(rows):
        kept = a.split("\n")
        rows.append((100 + i, a, a))
        rows.append((200 + i, a, "\n".join(draw.choice(lines) if draw.random() < 0.3 else p for p in kept)))
        rows.append((300 + i, a, "\n".join(draw.choices(lines, k=len(kept)))))
    rows += [(None, "One. Two!  Three", "Two!\r\nthree"), (7, "x", "y"), (7, "x", "y"), (8, None, None), (9, " \n ", "")]
    result, texts = compared(spark, rows)
    digests = texts.select(F.explode(F.array("a", "b")).alias("text")).select(F.explode(F.split(F.coalesce("text", F.lit("")), version_sketch.PARAGRAPH_END)).alias(
        "p")).distinct().select("p", F.get(version_sketch.paragraphs(F.col("p")), F.lit(0)).alias("d")).where("d is not null")
    known = {r.p: r.d for r in digests.collect()}
    found = [(r.id, tuple(sorted(r.other_differing))) for r in result.collect()]
    expected = [(i, tuple(sorted(known[p] for p in pieces(a) ^ pieces(b)))) for i, a, b in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_fingerprints_follow_the_paragraphs(spark):
    result, _ = compared(spark, [(1, "a\nb", "b\na"), (2, "a\nb", "a\nc"), (3, "", None)])
    rows = {r.id: r for r in result.collect()}
    assert rows[1].own_fingerprint == rows[1].other_fingerprint == rows[2].own_fingerprint != rows[2].other_fingerprint
    assert set(rows[3].own_fingerprint) == {"0"}
    size = 16 * version_sketch.ROWS * version_sketch.CELLS
    assert all(len(r[c]) == size for r in rows.values() for c in ("own_fingerprint", "other_fingerprint"))


def test_no_versions(spark):
    assert compared(spark, [])[0].count() == 0
