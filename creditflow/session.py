"""Where jobs keep the data they write.

Jobs that publish or stream need a folder every executor can reach.  On a
cluster that is the folder named by ``spark.checkpoint.dir``; it is read from
the session and never overridden.  Only when a session has none (a local test
run) is one set, under the session's warehouse directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_FALLBACK_SUBDIR = "_creditflow_checkpoints"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only if unset."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    spark.sparkContext.setCheckpointDir(f"{warehouse}/{_FALLBACK_SUBDIR}")
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/creditflow/{job}-{uuid.uuid4().hex[:12]}"
