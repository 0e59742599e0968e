"""Exactly-once micro-batch outputs for ``foreachBatch``.

``BatchLog`` writes each micro-batch's rows to its own folder, numbered by batch id and
committed with a marker (see ``weblogkit.sinks.versioned``). A batch that Spark replays
after a failure finds its number already committed and is skipped, or, if the first
attempt never committed, writes a fresh attempt folder that readers will use instead.

``read_latest`` turns a log of updated aggregate rows (update output mode) into the
current table: for every key, the row from the highest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sinks import versioned

BATCH = "_batch"


class BatchLog:
    """A ``foreachBatch`` function that appends each micro-batch once, under ``root``."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if versioned.is_committed(spark, self.root, batch_id):
            return
        folder = versioned.new_version(spark, self.root, batch_id)
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.parquet(folder)
        versioned.commit(spark, folder)


def read_all(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every committed batch's rows, with ``_batch``."""
    folders = [path for _, path in versioned.committed_versions(spark, root)]
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*folders)


def read_latest(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """For each key, its row from the latest committed batch (the current aggregate)."""
    rows = read_all(spark, root, schema)
    latest = F.max(BATCH).over(Window.partitionBy(*keys))
    return rows.withColumn("_latest", latest).where(F.col(BATCH) == F.col("_latest")).drop("_latest", BATCH)
