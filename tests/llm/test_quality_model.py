from pyspark.sql import functions as F

from catchlake.datasets import read_table
from catchlake.llm import jobs, quality_model


def test_held_out_accuracy(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    found = jobs.score_quality(spark, sf001).join(labels, "doc_id").where("held_out").select("predicted", "quality").collect()
    assert len(found) > 80
    assert sum(r.predicted == r.quality for r in found) >= 0.95 * len(found)


def test_odd_rows_and_missing_labels(spark, make_docs, odd_texts):
    docs = make_docs(odd_texts)
    labels = spark.createDataFrame([(4, 1), (4, 0), (6, 1), (2, 0), (8, None), (77, 1)], "doc_id bigint, label int")
    found = quality_model.score_documents(docs, labels, F.lit(True)).collect()
    assert len(found) == len(odd_texts)
    assert all(0 <= r.score <= 1 for r in found)
    unlabelled = quality_model.score_documents(docs, labels.limit(0), F.lit(True))
    assert {r.score for r in unlabelled.collect()} == {0.5}
    assert quality_model.score_documents(make_docs([]), labels, F.lit(True)).count() == 0
