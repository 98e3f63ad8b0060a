"""Zone clusters depend on what zones catch, and their agreement follows the contingency table."""

from itertools import combinations

import pytest

from catchlake.operators.cluster_stability import adjusted_rand, zone_clusters_stability

COLUMNS = "area_name string, year string, scientific_name string, tonnes string"


def clusters(spark, rows):
    found = zone_clusters_stability(spark.createDataFrame(rows, COLUMNS)).collect()
    return {r.zone: (r.cluster_1950s, r.cluster_2000s) for r in found}, {r.agreement for r in found}


def test_two_groups_without_common_taxa(spark):
    """Tonnage differs by zone; zones 0 to 2 catch other taxa than 3 to 5, in both decades."""
    rows = [(f"z{i}", year, f"t{i // 3}{j}", str((i + 1) * 0.1 * (j + 1))) for i in range(6) for j in range(3) for year in ("1955", " 2009")]
    rows += [("once", "1950", "t00", "1"), (None, "1950", "t00", "1"), ("z0", "1960", "x", "9"), ("z0", "1950", None, "9"),
             ("z0", "1950", "x", "-9"), ("z0", "195O", "x", "9")]
    found, agreement = clusters(spark, rows)
    assert set(found) == {f"z{i}" for i in range(6)} and agreement == {1.0}
    for decade in (0, 1):
        groups = [{found[f"z{i}"][decade] for i in part} for part in (range(3), range(3, 6))]
        assert [len(g) for g in groups] == [1, 1] and groups[0] != groups[1]


def test_names_order_and_tonnage_do_not_matter(spark):
    rows = [(f"z{i}", year, f"t{(i * j + (year == '2000')) % 11}", str(1 + (i * 7 + j * 3) % 13)) for i in range(20) for j in range(4)
            for year in ("1950", "2000")]
    found, agreement = clusters(spark, rows)
    changed = [(f"a{99 - int(zone[1:])}", year, taxon, str(int(t) * 3.7)) for zone, year, taxon, t in reversed(rows)]
    again, same = clusters(spark, changed)
    assert agreement == same and len({c[0] for c in found.values()}) > 2
    for decade in (0, 1):
        for a, b in combinations(range(20), 2):
            assert (found[f"z{a}"][decade] == found[f"z{b}"][decade]) == (again[f"a{99 - a}"][decade] == again[f"a{99 - b}"][decade])


def test_no_agreement_without_a_choice(spark):
    found, agreement = clusters(spark, [(z, year, "t", "2") for z in "abc" for year in ("1950", "2000")])
    assert len(set(found.values())) == 1 and agreement == {None}
    assert clusters(spark, []) == ({}, set())


def test_adjusted_rand_by_pairs(spark):
    labels = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 1), (1, 2), (2, 2), (2, 0)]
    pairs = list(combinations(labels, 2))
    both, a, b = (sum(f(x, y) for x, y in pairs) for f in (lambda x, y: x == y, lambda x, y: x[0] == y[0], lambda x, y: x[1] == y[1]))
    chance = a * b / len(pairs)
    found = adjusted_rand(spark.createDataFrame(labels, "x int, y int"), "x", "y").first().agreement
    assert found == pytest.approx((both - chance) / ((a + b) / 2 - chance))
