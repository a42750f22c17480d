"""Streaming reads of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.sources.schemas import raw_schema


def exact_file(path: str) -> str:
    """A glob that matches exactly the file or folder at ``path`` (file streams need a glob or a folder)."""
    head, _, last = path.rstrip("/").rpartition("/")
    return f"{head}/{{{last}}}"


def feed_stream(spark: SparkSession, source: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of ``feed`` as they land in ``source`` (a folder of Parquet files or a glob)."""
    reader = spark.readStream.schema(raw_schema(feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """Several feed streams as one stream: a ``feed`` tag plus one struct column per feed.

    Each row fills only its own feed's struct, so every feed keeps its typed
    schema and no row is serialised to text on the way.
    """
    out = None
    for feed, df in streams.items():
        cols = [F.lit(feed).alias("feed")]
        for other in streams:
            if other == feed:
                cols.append(F.struct(*df.columns).alias(other))
            else:
                cols.append(F.lit(None).cast(raw_schema(other)).alias(other))
        tagged = df.select(*cols)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def untag(batch: DataFrame, feed: str) -> DataFrame:
    """The rows of one feed from a tagged micro-batch, with the feed's raw schema."""
    return batch.where(F.col("feed") == feed).select(f"{feed}.*")
