"""Versioned state tables for ``foreachBatch`` streams.

A micro-batch writes the new state as version ``batch_id`` under a state
folder.  Spark may run a batch again after a failure; rewriting the same
version is idempotent, and a batch always starts from the newest version
below its own id, so a restart neither loses nor double-counts a batch.
Finished versions are listed beside the state, so that one without rows counts too.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "batch_id"


def empty(spark: SparkSession, schema) -> DataFrame:
    """An empty DataFrame with ``schema`` (DDL string or ``StructType``), built without driver-side rows."""
    ddl = schema if isinstance(schema, str) else schema.simpleString()
    return spark.range(0).select(F.from_json(F.lit("{}"), ddl).alias("_s")).select("_s.*")


def nothing_written(error: AnalysisException) -> bool:
    """Whether reading failed because no file is there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _finished(root: str) -> str:
    return f"{root.rstrip('/')}-finished"


def previous(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """The newest state version written by a batch before ``batch_id`` (empty if none)."""
    try:
        finished = spark.read.schema("version long").parquet(f"{_finished(root)}/*")
        latest = finished.where(F.col("version") < batch_id).agg(F.max("version")).first()[0]
        return empty(spark, schema) if latest is None else spark.read.parquet(f"{root}/{VERSION}={latest}")
    except AnalysisException as error:
        if nothing_written(error):
            return empty(spark, schema)
        raise


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as state version ``batch_id``, replacing a partial earlier attempt of that batch."""
    df.write.mode("overwrite").parquet(f"{root}/{VERSION}={batch_id}")
    done = df.sparkSession.range(batch_id, batch_id + 1, 1, 1).select(F.col("id").alias("version"))
    done.write.mode("overwrite").parquet(f"{_finished(root)}/{batch_id}")


def current(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest state version."""
    return previous(spark, root, 1 << 62, schema)
