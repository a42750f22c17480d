"""Catalog tables over published datasets.

Tables are data-source tables (``USING parquet``), which need no Hive support.
Registering drops any earlier table of the name and re-creates it over the
written files, taking the schema from the data.  Dropping an external table
keeps its files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(namespace: str, table: str) -> str:
    return f"{_quote(namespace)}.{_quote(table)}"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if absent, in a new folder below ``location``.

    A catalog that forgot the namespace may have left tables' files behind.
    """
    where = f" LOCATION '{location}/{uuid.uuid4().hex[:12]}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}{where}")


def register_parquet_table(spark: SparkSession, namespace: str, table: str, path: str) -> None:
    """Drop ``namespace.table`` if it exists and register it over the Parquet files at ``path``."""
    name = qualified(namespace, table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def save_managed_table(df: DataFrame, namespace: str, table: str) -> None:
    """Fill the managed table ``namespace.table`` with ``df``, replacing earlier rows and columns.

    The rows are written to a new folder first and the table is pointed to it then, so
    readers see the old rows or the new ones, and a write that was killed can be
    repeated.  Columns go by name: ``df`` may have them in another order, or have
    others.  Only if some are gone or have another type is the table created again.
    """
    name = qualified(namespace, table)
    spark = df.sparkSession
    home = f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/{table}"
    folder = f"{home}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    kinds = {f.name.lower(): f.dataType for f in df.schema}
    old = spark.table(name).schema if spark.catalog.tableExists(name) else None
    if old is None or any(kinds.get(f.name.lower()) != f.dataType for f in old):
        if old is not None:
            # Dropping a managed table deletes its folder; the one it was created with never held rows.
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{home}'")
            spark.sql(f"DROP TABLE {name}")
        df.limit(0).write.format("parquet").saveAsTable(name)
    elif added := [f for f in df.schema if f.name.lower() not in {o.name.lower() for o in old}]:
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns})")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)


def table_rows(spark: SparkSession, namespace: str, table: str) -> int:
    return spark.table(qualified(namespace, table)).count()


def register_view(df: DataFrame, name: str) -> None:
    """Name an intermediate result so SQL users can query it (session-scoped temporary view)."""
    df.createOrReplaceTempView(name)


def query(spark: SparkSession, text: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames passed by name (``{name}`` in the text) with bound parameters.

    Frames are referenced in place, without registering global names, and
    values go through named parameters (``:name``) rather than string pasting.
    """
    return spark.sql(text, args=args, **frames)
