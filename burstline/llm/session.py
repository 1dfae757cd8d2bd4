"""What every operator here needs from its session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from burstline.config import checkpoint_dir
from burstline.functions.shipping import ship_package

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare(spark: SparkSession) -> None:
    """Ship the package to workers, name the checkpoint folder, and send whole texts in small Arrow batches.

    Spark's default of 10,000 rows a batch suits narrow rows; with whole documents it fills the workers'
    memory. A session that sets another number keeps it.
    """
    ship_package(spark)
    checkpoint_dir(spark)
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, "1000")
