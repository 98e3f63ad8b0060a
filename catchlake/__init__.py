"""catchlake: a Spark-native batch analytics library for a fisheries catch data lake.

Raw CSV catch datasets are landed in a raw zone, converted to year-partitioned
Parquet in a processed zone, checked by a distributed data-quality suite and
queried through reusable DataFrame functions and SQL views.  Every job is a
declarative DataFrame plan, so Catalyst prunes columns and partitions and
aggregates partially before each shuffle.
"""

__version__ = "0.1.0"
