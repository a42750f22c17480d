"""Near-duplicate documents from an LSH forest over MinHash signatures.

A document is its set of distinct five-word shingles (A-Z lower-cased); two
documents are linked when the sets share at least 75 % of their union.

1. Documents with the same set become one node, so exact copies cost nothing later.
2. Each node has one MinHash signature, read in several orders.  Nodes are sorted
   by each order; neighbours share the longest prefixes, so the compared depth
   adapts to how crowded a region is.  Neighbours whose signatures agree on half
   of their values, far below what linked sets show, join one region.
3. Links are confirmed on the full sets, within blocks of bounded size.  A small
   region is one block.  A large one is cut along several of the sorted orders,
   and every block also gets the region's hubs: the nodes with most close
   neighbours, such as the original of thousands of edited copies.
4. Texts of a large region that are still in different groups are compared by an
   exact rule.  Two linked sets share a shingle among the rarest quarter (plus one)
   of the longer and the rarest seventh (plus one) of the shorter, whatever the
   order of rarity, as long as both use the same.  So pages meet over a common
   template only if it nearly links them by itself.
5. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.components import EDGES, components, smallest_reachable
from creditflow.llm.textblocks import BYTE_CODES, Hashes, apart, binaries, blocks, grams, lower_ascii, mixed, row_of, stored, words

SHINGLE = 5
PERCENT = 75
ORDERS, DEPTH = 12, 6
BLOCK = 192
HUBS = 16
CUTS = 4
RARITY_SAMPLE = 256
ROWS_PER_SORTED_PART = 100_000
_NEIGHBOURS = 4
_CODES = lower_ascii(BYTE_CODES)
_STEPS = mixed(np.arange(1001, 1001 + ORDERS * DEPTH, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of one to four words has one shingle, one without words none."""
    starts, ends, first = words(data, offsets)
    codes = Hashes(data, _CODES).of(starts, ends)
    runs = grams(codes, SHINGLE)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE:
            found = np.sort(runs[a : b - SHINGLE + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            sets.append(grams(codes[a:b], b - a) if b > a else codes[:0])
    return sets


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, 16 bits each."""
    joined = np.concatenate(sets)
    at = np.cumsum([0, *map(len, sets[:-1])])
    low = np.stack([np.minimum.reduceat(joined * step, at) for step in _STEPS], axis=1)
    return (mixed(low) >> np.uint64(48)).astype(">u2")


def with_sets(docs: DataFrame, text: str, signatures: bool = False, sets: bool = False) -> DataFrame:
    """``docs`` plus ``set_key`` (null without words), ``n_shingles`` and, if asked for, ``signature`` and ``shingles``."""
    extra = ", set_key long, n_shingles long" + ", signature binary" * signatures + ", shingles binary" * sets

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, text):
                found = shingle_sets(data, offsets)
                sizes = np.array([len(x) for x in found])
                full = np.flatnonzero(sizes)
                keys = np.array([mixed(x.sum(keepdims=True) + np.bitwise_xor.reduce(x * x))[0] if len(x) else 0 for x in found], np.uint64)
                new = [pa.array(keys.view(np.int64), mask=sizes == 0), pa.array(sizes)]
                if signatures:
                    values: list = [None] * len(found)
                    for i, value in zip(full.tolist(), _signatures([found[i] for i in full]) if len(full) else []):
                        values[i] = value.tobytes()
                    new.append(pa.array(values, pa.binary()))
                if sets:
                    new.append(binaries(found))
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=[str(i) for i in range(part.num_columns + len(new))])

    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(rows, schema + extra)


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each node and order: the leading values as sort key, and one byte of every value to compare neighbours by."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u2").reshape(-1, ORDERS, DEPTH)
        short = binaries(list(values.reshape(len(values), -1).astype(np.uint8)))
        for order in range(ORDERS):
            keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * DEPTH), len(values), [None, pa.py_buffer(values[:, order].tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), order, np.int32)), keys.cast(pa.binary()), batch.column("set_key"), short], ["forest_order", "prefix", "node", "signature"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in sorted order to a row for each node with a similar neighbour: what it is connected to here, and how many are close."""
    tail, block = None, TaskContext.get().partitionId() << 40
    for batch in batches:
        order, nodes = batch.column("forest_order").to_numpy(), batch.column("node").to_numpy()
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, ORDERS * DEPTH)
        if tail:
            order, nodes, values = (np.concatenate(x) for x in zip(tail, (order, nodes, values)))
        tail = order[-_NEIGHBOURS:], nodes[-_NEIGHBOURS:], values[-_NEIGHBOURS:]
        a, b, close = [], [], []
        for step in range(1, min(_NEIGHBOURS, len(nodes) - 1) + 1):
            alike = (values[:-step] == values[step:]).mean(axis=1)
            at = np.flatnonzero((alike >= 0.5) & (order[:-step] == order[step:]))
            a, b, close = [*a, at], [*b, at + step], [*close, alike[at] >= PERCENT / 100 - 0.05]
        if not a or not sum(map(len, a)):
            continue
        a, b, close = map(np.concatenate, (a, b, close))
        ids, roots = smallest_reachable(nodes[a], nodes[b])
        votes = np.bincount(np.searchsorted(ids, np.concatenate([nodes[a], nodes[b]])), np.concatenate([close, close]), len(ids))
        place = np.zeros(len(ids), np.int64)
        both = np.concatenate([a, b])
        place[np.searchsorted(ids, nodes[both])] = block + both // BLOCK
        orders = np.zeros(len(ids), np.int32)
        orders[np.searchsorted(ids, nodes[both])] = order[both]
        block += len(nodes) // BLOCK + 1
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(roots), pa.array(votes.astype(np.int64)), pa.array(orders), pa.array(place)], ["a", "b", "votes", "forest_order", "place"])


def _linked(table: pa.Table) -> pa.Table:
    """Confirmed links of one block, as edges from each node to the smallest one it reaches."""
    nodes = table.column("node").to_numpy()
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    by = np.argsort(column, kind="stable")
    owner, column = owner[by], np.cumsum(np.diff(column[by], prepend=-1) != 0) - 1
    common = np.zeros((len(sets), len(sets)), np.float32)
    wide = 16_384
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        a, b = np.searchsorted(column, [low, low + wide])
        has = np.zeros((len(sets), wide), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    a, b = np.nonzero(np.triu(100 * common >= PERCENT * union, 1))
    ids, roots = smallest_reachable(nodes[a], nodes[b])
    return pa.table({"a": ids, "b": roots})


def _placed(members: DataFrame) -> DataFrame:
    """``(block, node)``: the blocks of bounded size in which the texts of each region are compared.

    A text without a similar neighbour in an order has no place there; such texts
    are spread evenly over blocks of their own, where they still meet the hubs.
    """
    spread = F.xxhash64("component", F.pmod(F.xxhash64("node"), F.expr(f"texts div {BLOCK} + 1")))
    cuts = F.array_distinct(F.array(*[F.when(F.col(f"place{k}").isNull(), spread).otherwise(F.xxhash64("component", f"place{k}", F.lit(k))) for k in range(CUTS)]))
    placed = members.select("component", "node", "large", F.explode(F.when(F.col("large"), cuts).otherwise(F.array("component"))).alias("block"))
    best = Window.partitionBy("component").orderBy(F.desc("votes"), "node")
    hubs = members.where("large").select("component", "node", F.row_number().over(best).alias("rank")).where(F.col("rank") <= HUBS)
    cut = placed.where("large").select("component", "block").distinct()
    return placed.select("block", "node").union(cut.join(hubs, "component").select("block", "node")).distinct()


def _common_shingles(table: pa.Table) -> pa.Table:
    """The shingles that several sampled texts of a region hold, the least common first."""
    values, count = np.unique(np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]), return_counts=True)
    values, count = values[count > 1], count[count > 1]
    return pa.table({"region": table.column("region")[:1], "common": binaries([values[np.argsort(count, kind="stable")]])})


def _rare_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the keys of its rarest shingles: ``rarest`` to be found by longer texts, and ``rare`` to find shorter ones."""
    for batch in batches:
        rarest, rare, regions = [], [], batch.column("region").to_numpy().view(np.uint64)
        for region, x, common in zip(regions, batch.column("shingles"), batch.column("common")):
            own, common = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(common.as_py() or b"", np.uint64)
            rank = np.zeros(len(own), np.int64)
            _, at, place = np.intersect1d(own, common, assume_unique=True, return_indices=True)
            rank[at] = place + 1
            keys = mixed(own[np.argsort(rank, kind="stable")] ^ mixed(np.array([region]))).view(np.int64)
            found = len(own) * (100 - PERCENT) // (100 + PERCENT) + 1
            rarest.append(keys[:found])
            rare.append(keys[found : len(own) * (100 - PERCENT) // 100 + 1])
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("size"), pa.array(rarest, pa.list_(pa.int64())), pa.array(rare, pa.list_(pa.int64()))], ["node", "size", "rarest", "rare"])


def _linked_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are alike enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("shingles"), batch.column("others")):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * common >= PERCENT * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the ``group`` that the links give each, in regions that have more than one."""
    groups = components(links).select("node", F.col("component").alias("group"))
    nodes = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    several = nodes.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return stored(nodes.join(several.select("region"), "region", "left_semi"), "near-duplicates")


def _missing_links(members: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """``links`` and all others between texts of one large region that are not yet in one group.

    First each text meets one hub that shares rare shingles with it, which joins the
    copies of one original.  Then all pairs that the exact rule leaves and that are still
    in different groups are compared.  Shingles that very many texts hold among
    their rarest would give the same pairs again and again, so their texts are compared
    once, in blocks of bounded size: those outside the region's main group with all.
    """
    nodes = members.where("large").select("node", F.col("component").alias("region"), "votes")
    open_ = _grouped(nodes, links)
    if open_.isEmpty():
        return links
    sets = stored(sets.join(open_.select("node", "region").hint("merge"), "node"), "near-duplicates")
    sampled = Window.partitionBy("region").orderBy(F.xxhash64("node"), "node")
    sample = open_.select("region", "node", F.row_number().over(sampled).alias("rank")).where(F.col("rank") <= RARITY_SAMPLE).select("node")
    common = sets.join(sample, "node", "left_semi").groupBy("region").applyInArrow(_common_shingles, "region long, common binary")
    sized = sets.withColumn("size", F.expr("octet_length(shingles) div 8")).join(stored(common, "near-duplicates"), "region", "left")
    keys = stored(sized.mapInArrow(_rare_shingles, "node long, size long, rarest array<long>, rare array<long>"), "near-duplicates")
    sets = sets.select("node", "shingles")

    def compared(pairs: DataFrame) -> DataFrame:
        first = sets.withColumnRenamed("node", "a").join(pairs, "a")
        second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("others")).join(pairs, "b")
        return stored(first.join(second, ["a", "b"]).select("a", "b", "shingles", "others").mapInArrow(_linked_pairs, EDGES), "near-duplicates")

    def shared(nodes: DataFrame) -> DataFrame:
        """The holders of each key that one text can find another one by, in a different group."""
        all_ = keys.join(nodes, "node")
        held = ["node", "region", "group", "votes", "size"]
        holders = all_.select(*held, F.lit(True).alias("short"), F.explode("rarest").alias("key")).union(all_.select(*held, F.lit(False), F.explode("rare")))
        found = holders.groupBy("key").agg(
            F.min("group").alias("low"), F.max("group").alias("high"), F.count_if("short").alias("shorts"), F.max(F.struct("votes", "node", "group")).alias("hub"))
        return stored(holders.join(found.where("low < high and shorts > 0").select("key", "shorts", "hub"), "key"), "near-duplicates")

    hubs = shared(open_).where("group <> hub.group").groupBy("node", "hub.node").count().toDF("a", "b", "count")
    hubs = stored(hubs.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")), "near-duplicates")
    if hubs.isEmpty():
        return links
    links = links.union(compared(hubs))

    holders = shared(_grouped(nodes, links))
    few = holders.where(F.col("shorts") <= BLOCK)
    longer = few.select("key", F.col("node").alias("a"), F.col("group").alias("group_a"), F.col("size").alias("size_a"))
    shorter = few.where("short").select("key", F.col("node").alias("b"), F.col("group").alias("group_b"), F.col("size").alias("size_b"))
    alike = f"group_a <> group_b and (size_a > size_b or size_a = size_b and a > b) and 100 * size_b >= {PERCENT} * size_a"
    pairs = stored(longer.join(shorter, "key").where(alike).select("a", "b").distinct(), "near-duplicates")
    links = links.union(compared(pairs))

    many = holders.where(F.col("shorts") > BLOCK).select("node", "region", "group").distinct()
    sizes = many.groupBy("region", "group").count().groupBy("region").agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.sum("count").alias("all"), F.max("count").alias("most"))
    many = stored(many.join(sizes, "region").where("all > most"), "near-duplicates")
    if many.isEmpty():
        return links
    many = many.withColumn("rows", F.expr(f"(all - most) div {BLOCK} + 1")).withColumn("columns", F.expr(f"all div {BLOCK} + 1"))
    spread = F.xxhash64("node")
    outside = many.where("group <> main").select("region", "node", F.pmod(spread, "rows").alias("i"), F.explode(F.expr("sequence(0, columns - 1)")).alias("j"))
    everyone = many.select("region", "node", F.explode(F.expr("sequence(0, rows - 1)")).alias("i"), F.pmod(spread, "columns").alias("j"))
    blocks_ = outside.union(everyone).distinct().join(sets, "node").groupBy("region", "i", "j")
    return links.union(blocks_.applyInArrow(_linked, EDGES))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, set_key, n_shingles, component_id, kept)`` for each row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable over links
    and ``kept`` marks the document that carries it.  A null text or one without
    words has no shingles and is linked with nothing.  Rows that repeat an id
    take part with their own texts and share the verdict of their group; a null
    id is never the smallest unless the whole group has none, and is kept then.
    """
    ids = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = stored(with_sets(ids, "text", signatures=True).drop("text"), "near-duplicates")
    nodes = rows.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    nodes = stored(nodes, "near-duplicates")
    parts = 1 + nodes.count() * ORDERS // ROWS_PER_SORTED_PART
    ordered = nodes.mapInArrow(_orders, "forest_order int, prefix binary, node long, signature binary")
    ordered = ordered.repartitionByRange(parts, "forest_order", "prefix", "node").sortWithinPartitions("forest_order", "prefix", "node")
    near = stored(ordered.mapInArrow(_neighbours, "a long, b long, votes long, forest_order int, place long"), "near-duplicates")

    regions = components(near)
    places = [F.min(F.when(F.col("forest_order") == k, F.col("place"))).alias(f"place{k}") for k in range(CUTS)]
    members = near.groupBy(F.col("a").alias("node")).agg(F.sum("votes").alias("votes"), *places).join(regions, "node")
    members = stored(members, "near-duplicates")
    large = members.groupBy("component").count().where(F.col("count") > BLOCK).select("component", F.lit(True).alias("large"), F.col("count").alias("texts"))
    members = members.join(large, "component", "left")
    placed = _placed(members)

    wanted = stored(nodes.join(members.select(F.col("node").alias("set_key")), "set_key", "left_semi").select("doc_id", F.col("set_key").alias("node")), "near-duplicates")

    # The lists of nodes grow with the documents, so they are merged with texts and sets at every size.
    texts = ids.join(wanted.hint("merge"), ids["doc_id"].eqNullSafe(wanted["doc_id"])).select("text", "node")
    sets = with_sets(texts, "text", sets=True).where("set_key = node").select("node", "shingles").dropDuplicates(["node"])
    sets = stored(sets, "near-duplicates")

    links = stored(placed.join(sets.hint("merge"), "node").groupBy("block").applyInArrow(_linked, EDGES), "near-duplicates")
    links = _missing_links(members, links, sets)

    groups = components(links).select(F.col("node").alias("set_key"), "component")
    grouped = nodes.select("set_key", "doc_id").join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    verdicts = grouped.join(smallest, "component").select("set_key", "component_id")
    component_id = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        rows.select("doc_id", "set_key", "n_shingles").join(verdicts, "set_key", "left")
        .select("doc_id", "set_key", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, in the same columns; texts without words all stay."""
    kept = near_duplicates(docs, doc_id, text).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("set_key").alias("kept_set")).distinct()
    keyed = with_sets(apart(docs, text).select(row_of(docs, text).getField(doc_id).alias("doc_id"), "text", "rest"), "text")
    once = keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & F.col("set_key").eqNullSafe(F.col("kept_set")), "left_semi")
    filled = once.where("set_key is not null").dropDuplicates(["doc_id", "set_key"])
    return filled.union(once.where("set_key is null")).select(row_of(docs, text)).select("row.*")
