"""Parallelism for CPU-heavy row work.

Decoding JSON, parsing CSV and fitting trees cost far more per row than a
scan.  When such work reads an input with fewer partitions than the cluster
can run at once (a topic with three partitions, one large file with one row
group), ``spread`` deals the rows round-robin over more tasks first.  On
inputs that already have enough partitions it does nothing, so at scale it
adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions.

    The default is the smaller of the cluster's parallelism and the session's
    shuffle width (``spark.sql.shuffle.partitions``), so a small micro-batch
    on a very large cluster is not cut into thousands of tiny tasks.
    """
    if min_partitions is None:
        spark = df.sparkSession
        width = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        min_partitions = max(1, min(spark.sparkContext.defaultParallelism, width))
    if df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions)
