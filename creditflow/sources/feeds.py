"""Typed scans of the raw feeds.

A raw feed is read with its fixed schema (all text but ``received_at``); a scan
then types money and counter columns with the parsers in
``creditflow.functions.parsing``.  The scan is a single projection, so Catalyst
prunes unread columns down to the Parquet reader and keeps the work in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.parsing import parse_counter, parse_money
from creditflow.sources.schemas import COUNTER, FEEDS, MONEY, raw_schema

# Options shared by every CSV this library writes or reads: standard double-quote
# escaping, quoted fields may span lines, surrounding spaces are kept, and
# timestamps keep their microseconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "PERMISSIVE",
}


def feed_path(tables_dir: str, feed: str) -> str:
    return f"{tables_dir.rstrip('/')}/{feed}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """A raw feed exactly as delivered, from ``<tables_dir>/<feed>.parquet``."""
    return spark.read.schema(raw_schema(feed)).parquet(feed_path(tables_dir, feed))


def typed_column(name: str, kind: str):
    if kind == MONEY:
        return parse_money(name).alias(name)
    if kind == COUNTER:
        return parse_counter(name).alias(name)
    return F.col(name)


def scan(raw: DataFrame, feed: str) -> DataFrame:
    """Type a raw feed: money to cents, counters to double, the rest unchanged; rows are never dropped."""
    return raw.select(*[typed_column(name, kind) for name, kind in FEEDS[feed]])


def scan_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return scan(read_raw(spark, tables_dir, feed), feed)


def read_csv_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a delivered CSV file (with header) binding columns by position to the feed schema.

    Malformed values become NULL under the permissive mode, a missing trailing
    field reads as NULL, and no row is dropped.  The result is typed like ``scan``.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "true").schema(raw_schema(feed)).csv(path)
    return scan(raw, feed)


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV report with header, column names from the header and every value as text."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
