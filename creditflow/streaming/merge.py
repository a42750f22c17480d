"""Tables that follow their input by merging, without rewriting what stays the same.

Every run or micro-batch writes one version: the new rows of each key it touched, and
the list of those keys.  Of a key's rows only those of its newest version count, so a key
can also lose all its rows.  Files of earlier versions are never changed, and a
version written again after a failure replaces itself.

A version counts once it is recorded as finished, so readers never see half of one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditflow.operators.dedup import latest_by_key
from creditflow.operators.skew import hot_keys, salted_join
from creditflow.streaming.state import empty, nothing_written

VERSION = "version"


def finish(spark: SparkSession, root: str, version: int, until: str = "") -> None:
    """Record that everything below ``root`` belonging to ``version`` is written; ``until`` says how far its input went."""
    done = spark.range(version, version + 1, 1, 1).select(F.col("id").alias("number"), F.lit(until).alias("until"))
    done.write.mode("overwrite").parquet(f"{root}/finished/{VERSION}={version}")


def finished(spark: SparkSession, root: str, before: int | None = None) -> list[tuple[int, str]]:
    """(version, until) of the finished versions in order, one small row for each."""
    try:
        rows = spark.read.schema("number long, until string").parquet(f"{root}/finished").select("number", "until").collect()
    except AnalysisException as error:
        if nothing_written(error):
            return []
        raise
    return sorted(tuple(r) for r in rows if before is None or r.number < before)


@dataclass(frozen=True)
class MergeTable:
    """A table of ``schema`` at ``path``; with a ``key``, its rows are replaced key by key, else only added.

    Tables that are always written for the same keys can share one list of them: the rows
    of the table at ``keys_of``, which has the same versions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str | None = None
    keys_of: str | None = None

    def write(self, version: int, rows: DataFrame, touched: DataFrame | None = None) -> None:
        """Add a version: the rows that the keys in ``touched`` have from now on."""
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/rows/{VERSION}={version}")
        if self.key and not self.keys_of:
            touched.select(self.key).distinct().write.mode("overwrite").parquet(f"{self.path}/keys/{VERSION}={version}")

    def _written(self, folder: str, schema: StructType, versions: list[int]) -> DataFrame:
        read = self.spark.read.schema(schema).option("basePath", folder)
        return read.parquet(*[f"{folder}/{VERSION}={v}" for v in versions])

    def read(self, versions: list[int]) -> DataFrame:
        """The rows after the given finished versions."""
        if not versions:
            return empty(self.spark, self.schema)
        with_version = StructType([*self.schema.fields]).add(VERSION, "long")
        rows = self._written(f"{self.path}/rows", with_version, versions)
        if self.key and len(versions) > 1:
            listed = f"{self.keys_of}/rows" if self.keys_of else f"{self.path}/keys"
            keys = self._written(listed, StructType([self.schema[self.key]]).add(VERSION, "long"), versions)
            newest = keys.groupBy(self.key).agg(F.max(VERSION).alias("newest"))
            rows = salted_join(rows, newest, self.key, hot_keys(rows, self.key)).where(f"{VERSION} = newest")
        return rows.select(*self.schema.names)


def merge_latest(table: MergeTable, root: str, delivery: DataFrame, order: list) -> None:
    """Merge a delivery into a table with one current row for each key: the one with the greatest ``order``.

    Only keys in the delivery are written.  Deliveries can come in any order, and one
    that comes again changes nothing.
    """
    done = [v for v, _ in finished(table.spark, root)]
    touched = delivery.select(table.key).distinct()
    current = table.read(done).join(touched, table.key, "left_semi")
    version = max(done, default=0) + 1
    table.write(version, latest_by_key(current.unionByName(delivery), table.key, order), touched)
    finish(table.spark, root, version)


def merge_history(rows: MergeTable, history: MergeTable, root: str, delivery: DataFrame, history_of: Callable[[DataFrame], DataFrame]) -> None:
    """Merge a delivery into a versioned history: close the versions it ends, add new ones, split those it falls into.

    ``rows`` keeps every distinct delivered row and ``history`` what ``history_of`` makes
    of them; of both, only keys in the delivery are written.
    """
    done = [v for v, _ in finished(rows.spark, root)]
    version = max(done, default=0) + 1
    touched = delivery.select(rows.key).distinct()
    known = rows.read(done).join(touched, rows.key, "left_semi").select(*delivery.columns)
    rows.write(version, known.unionByName(delivery).distinct(), touched)
    history.write(version, history_of(rows.read([version])), touched)
    finish(rows.spark, root, version)
