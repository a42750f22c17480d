"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.textblocks import stored

EDGES = "a long, b long"
SALTS = 16


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the edges (a, b), and for each the smallest node it is connected to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return nodes, nodes[label]


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer edges that connect the same nodes: at most one for each node of a batch."""
    for batch in batches:
        nodes, roots = smallest_reachable(batch.column("a").to_numpy(), batch.column("b").to_numpy())
        apart = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(roots[apart])], ["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: for each node of the edges (a, b), the smallest node connected to it.

    Edges are contracted within each task.  Then, as long as some node has a smaller
    neighbour and another one besides, large-star and small-star steps hang nodes on
    smaller ones.  Only such open nodes are looked up, and the edges of one node
    are spread over several tasks, so the centre of a large group is no hot key.
    Null nodes are ignored; without edges the result is empty.
    """
    edges = edges.where("a is not null and b is not null and a <> b").select("a", "b")
    edges = stored(edges.mapInArrow(_contracted, EDGES), "components")
    while True:
        both = edges.union(edges.select("b", "a"))
        ends = both.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
        open_ = stored(ends.where("low < a and low < high"), "components")
        if open_.isEmpty():
            break
        middle = open_.where("high > a").select(F.col("a").alias("b"), "low", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
        salted = edges.withColumn("salt", F.pmod(F.xxhash64("a"), F.lit(SALTS)).cast("int"))
        large = salted.join(middle, ["b", "salt"], "left").select("a", F.coalesce("low", "b").alias("b"))
        several = large.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high")).where("low < high")
        other = F.col("b") > F.col("low")
        small = large.join(several, "a", "left").select(F.when(other, F.col("b")).otherwise(F.col("a")).alias("a"), F.when(other, F.col("low")).otherwise(F.col("b")).alias("b"))
        edges = stored(small.distinct().mapInArrow(_contracted, EDGES), "components")
    edges = edges.distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
