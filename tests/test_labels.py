"""Labels and names that differ in white space or case only.  All of them are made up for the test."""

from catchlake.operators import profile


def test_labels_with_any_white_space(spark):
    rows = [("\tIndustrial ",), ("\n artisanal",), ("In dustrial",), (None,)]
    found = profile.label_standardize({"global": spark.createDataFrame(rows, "fishing_sector string")}).collect()
    assert {r.raw_value: r.canonical for r in found} == {rows[0][0]: "Industrial", rows[1][0]: "Artisanal", rows[2][0]: None}


def test_names_fold_case_and_white_space(spark):
    names = ["Straße Island", "STRASSE  ISLAND", "strasse island", "strasse island", "Strässe Island"]
    found = profile.entity_name_resolution([spark.createDataFrame([(n,) for n in names], "fishing_entity string")]).collect()
    assert {r.raw_name: (r.canonical, r.n_variants) for r in found} == {
        **dict.fromkeys(names[:4], ("strasse island", 3)), names[4]: (names[4], 1)}
