"""Size of the batches in which texts go to Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS = 500
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_DEFAULT = "10000"


def small_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch to what suits whole documents.

    Spark's default suits narrow rows; as many documents would hold hundreds of megabytes in
    each worker.  A value that the session was given otherwise is left alone.
    """
    if spark.conf.get(_SETTING) == _DEFAULT:
        spark.conf.set(_SETTING, ROWS)
