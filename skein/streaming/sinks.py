"""Idempotent micro-batch tables.

A micro-batch may run twice: a failure after a write but before the checkpoint
commit replays the same batch id with the same offsets. Each batch is therefore
written into its own ``batch_id`` partition with dynamic partition overwrite,
so a replay replaces what the first attempt wrote instead of appending it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skein.session import path_exists

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace partition ``batch_id`` of the table at ``path`` with ``df``."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batches written to ``path`` (with their ``batch_id``); empty if none yet."""
    full = StructType(list(schema.fields)).add(BATCH, "long")
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def batch_writer(tables: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]):
    """A ``foreachBatch`` function writing several reports of one decoded batch.

    ``tables`` maps a name to (path, report). The batch is persisted once and
    shared by all reports, then released.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, report in tables.values():
                write_batch(report(batch), path, batch_id)
        finally:
            batch.unpersist()

    return run
