"""The prefix trie of conversations: which openings they share, and what sharing saves.

Every distinct sequence of first turns is a node. Most conversations soon go
their own way, and from there on their nodes need no grouping. A count-min
sketch of all prefixes tells where that is for sure: an estimate of one proves
that nobody else begins so. Those tails become nodes where they stand, and only
prefixes that may be shared are shuffled and grouped exactly, so that a false
alarm costs time but never changes a result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import new_work_dir

# Counters of the sketch: four for each prefix, so that five of six tails are
# proven. Beyond the limit (32 MB for each worker) fewer are, and more are grouped.
_ROWS, _MOST_COUNTERS, _PARTS = 4, 2 ** 25, 64
_COMMON = 1000
_BLOCK_BITS = 12  # ids of a block differ in these bits only

_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
         "ends_sha256"]


def prefix_trie(turns: DataFrame, convs: DataFrame | None = None, id_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """All nodes of the trie, one row each.

    ``turns`` has a row for each turn; ``convs`` may add ids of conversations,
    which need not have turns. Returns ``conv_id``, the smallest member of the
    node, and ``depth``, which together name it; ``parent_conv_id``; ``n_convs``,
    its members; ``n_children``; ``n_leaves``, the childless nodes of its
    subtree; ``saved_tokens``, the bytes of last texts that need not be stored
    or computed again in its subtree; ``ends_sha256`` of the members that end
    here (ascending, with commas between).

    The root, at depth 0, has all conversations as members, those without turns
    too; without any conversation there are no nodes. Turns follow ``turn``,
    null first; equal numbers follow a checksum of role and text, so repeated
    rows count as repeated turns. Null roles and texts count as empty ones, and
    turns without a conversation id are left out. Other columns are ignored.
    """
    spark = turns.sparkSession
    work = new_work_dir(spark, "trie")
    _prefixes(turns, id_col, turn_col, role_col, text_col).write.parquet(f"{work}/prefixes")
    prefixes = spark.read.parquet(f"{work}/prefixes")
    _screened(prefixes).write.partitionBy("place").parquet(f"{work}/screened")
    if not prefixes.isEmpty():
        screened = spark.read.parquet(f"{work}/screened")
    else:
        screened = prefixes.withColumn("place", F.lit("tail"))
    tails = screened.where("place = 'tail'")
    own_end = F.sha2(F.when(F.col("more"), "").otherwise(F.col("conv").cast("string")), 256)
    single = dict(n_convs=F.lit(1), n_children=F.col("more").cast("long"), n_leaves=F.lit(1),
                  saved_tokens=F.lit(0), ends_sha256=own_end)
    deep = _nodes(tails, F.col("conv"), F.col("conv"), **single)

    _placed(screened, f"{work}/owners").write.parquet(f"{work}/placed")
    placed = spark.read.parquet(f"{work}/placed")
    first = _nodes(placed.where("place = 'first'"), F.col("conv"), F.col("parent"), **single)
    shared = placed.where("place = 'shared'").groupBy(F.col("owner").alias("conv"), "depth").agg(
        F.min("parent").alias("parent"), F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))
    shared = _nodes(shared.join(_ends(placed), ["conv", "depth"], "left"), F.col("conv"),
                    F.col("parent"), ends_sha256=F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    deep.unionByName(first).unionByName(shared).write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")

    everyone = turns.select(turns[id_col].alias("conv"))
    if convs is not None:
        everyone = everyone.unionByName(convs.select(convs[id_col].alias("conv")))
    everyone = everyone.where("conv is not null").distinct()
    silent = everyone.join(prefixes.where("depth = 1").select("conv"), "conv", "left_anti").selectExpr(
        "conv", "0L owner", "0L depth", "false more", "'shared' place")
    root = everyone.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    top = nodes.where("depth = 1").agg(
        F.count("*").alias("n_children"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    ends = _ends(silent).agg(F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    root = root.join(top).join(ends).selectExpr("*", "0L depth", "cast(null as long) parent_conv_id")
    start = F.broadcast(root.select(F.col("conv_id").alias("start")))  # one row
    below = nodes.join(start).withColumn(
        "parent_conv_id", F.when(F.col("depth") == 1, F.col("start")).otherwise(F.col("parent_conv_id")))
    return root.select(_NODE).unionByName(below.select(_NODE))


def _nodes(rows: DataFrame, conv: Column, parent: Column, **values: Column) -> DataFrame:
    return rows.withColumns(
        {"conv_id": conv, "parent_conv_id": parent, **{k: v.cast("long") if k != "ends_sha256" else v
                                                      for k, v in values.items()}}).select(_NODE)


def _prefixes(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row for each conversation and depth, with a 128-bit checksum of the turns so far.

    The checksums combine by exclusive or, so one conversation of any length
    runs through a task without being held in it.
    """
    text = F.coalesce(turns[text_col].cast("string"), F.lit(""))
    role = F.coalesce(turns[role_col].cast("string"), F.lit(""))
    rows = turns.where(turns[id_col].isNotNull()).select(
        turns[id_col].alias("conv"), turns[turn_col].alias("turn"), F.xxhash64(role, text).alias("x"),
        F.xxhash64(text, role).alias("y"), F.octet_length(text).cast("long").alias("bytes"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    so_far = lambda a, b: F.bit_xor(F.xxhash64("depth", a, b)).over(order.rowsBetween(
        Window.unboundedPreceding, 0))
    rows = rows.select("conv", "depth", "bytes", so_far("x", "y").alias("x"), so_far("y", "x").alias("y"),
                       F.lead("depth").over(order).isNotNull().alias("more"))
    return rows.withColumn("before", F.lag("x").over(Window.partitionBy("conv").orderBy("depth")))


def _screened(prefixes: DataFrame) -> DataFrame:
    """Add ``place``: ``shared`` for prefixes that others may have, ``first`` for the first that
    is proven to be single, and ``tail`` for those behind it."""
    rows = prefixes.count()
    counters = min(_MOST_COUNTERS, max(_PARTS * _ROWS, 1 << (_ROWS * rows).bit_length()))
    sketch = prefixes.sparkSession.sparkContext.broadcast(_sketch(prefixes, counters))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.frombuffer(zlib.decompress(sketch.value), np.uint8)
        for batch in batches:
            single = _estimate(counts, batch["x"]) == 1
            before = batch["before"]
            behind = before.is_valid().to_numpy(False) & (_estimate(counts, before.fill_null(0)) == 1)
            place = np.where(behind, "tail", np.where(single, "first", "shared"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place, pa.string())],
                                             [*batch.schema.names, "place"])

    return prefixes.mapInArrow(run, prefixes.withColumn("place", F.lit("")).schema)


def _cells(digests: pa.Array, counters: int) -> np.ndarray:
    """The counter of each prefix in each row of the sketch."""
    x = digests.to_numpy(zero_copy_only=False).view(np.uint64)
    width = counters // _ROWS
    odd = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5],
                   np.uint64)[:, None]
    places = (x * odd) >> np.uint64(64 - width.bit_length() + 1)
    return places.astype(np.int64) + width * np.arange(_ROWS)[:, None]


def _estimate(counts: np.ndarray, digests: pa.Array) -> np.ndarray:
    return counts[_cells(digests, len(counts))].min(axis=0)


def _sketch(prefixes: DataFrame, counters: int) -> bytes:
    """Counts of 0, 1 or more prefixes at each counter, compressed.

    Tasks count for themselves; each part of the sketch is then added up by one task.
    """
    size = counters // _PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.uint8)
        for batch in batches:
            cells, n = np.unique(_cells(batch["x"], counters), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + np.minimum(n, 2), 2)
        yield from packed({part: counts[part * size:][:size] for part in range(_PARTS)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch["part"].to_pylist(), batch["counts"]):
                counts = np.frombuffer(zlib.decompress(data.as_py()), np.uint8)
                total[part] = np.minimum(total.get(part, 0) + counts, 2)
        yield from packed(total)

    def packed(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        parts = {part: counts for part, counts in parts.items() if counts.any()}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(parts), pa.int32()),
             pa.array([zlib.compress(c.tobytes(), 1) for c in parts.values()], pa.binary())],
            ["part", "counts"])

    schema = "part int, counts binary"
    parts = prefixes.select("x").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    counts = np.zeros(counters, np.uint8)
    for part, data in parts.collect():  # at most _MOST_COUNTERS bytes before compression
        counts[part * size:][:size] = np.frombuffer(zlib.decompress(bytes(data)), np.uint8)
    return zlib.compress(counts.tobytes(), 1)


def _placed(screened: DataFrame, target: str) -> DataFrame:
    """Each prefix that is not in a tail with its node and what its conversation adds there.

    The owner of a node is its smallest member. Along a conversation, nodes of
    others come first and its own follow. So a subtree's sums can be taken over
    members instead of nodes: each adds its own leaf and child, and saves the
    texts from the node on that belong to nodes of others. A table of the owners
    is written to ``target``.
    """
    node = ["x", "y", "depth"]
    maybe = screened.where("place = 'shared'").drop("before")
    maybe.groupBy(node).agg(F.min("conv").alias("owner"), F.max("more").alias("inner"),
                            F.count("*").alias("n")).write.parquet(target)
    # At most _COMMON nodes have such a share of all rows; they go to every task.
    is_common = F.col("n") * _COMMON > maybe.count()
    owners = maybe.sparkSession.read.parquet(target)
    common = F.broadcast(owners.where(is_common).drop("n"))
    rows = maybe.join(common, node).unionByName(
        maybe.join(common, node, "left_anti").join(owners.where(~is_common).drop("n"), node)).unionByName(
        screened.where("place = 'first'").drop("before").withColumns(
            {"owner": F.col("conv"), "inner": F.col("more")}))
    down = Window.partitionBy("conv").orderBy("depth")
    up = Window.partitionBy("conv").orderBy(F.desc("depth"))
    is_own = F.col("owner") == F.col("conv")
    # Behind the last of these rows comes a tail or nothing.
    ends_in_leaf = F.col("more") | (is_own & ~F.col("inner"))
    return rows.select(
        "conv", "depth", "place", "more", "owner", F.lag("owner").over(down).alias("parent"),
        (F.col("more") & F.coalesce(F.lag(is_own).over(up), F.lit(True))).cast("long").alias("child"),
        F.first(ends_in_leaf).over(up.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("leaf"),
        F.sum(F.when(~is_own, F.col("bytes")).otherwise(0)).over(
            up.rowsBetween(Window.unboundedPreceding, 0)).alias("saved"))


def _ends(placed: DataFrame) -> DataFrame:
    """Checksum of the conversations that end at each shared node.

    Ids are first joined in blocks; a node's blocks then pass through one task
    in order, which holds one at a time however many conversations end there.
    """
    blocks = placed.where("place = 'shared' and not more").groupBy(
        F.col("owner").alias("conv"), "depth", F.shiftright("conv", _BLOCK_BITS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch[k].to_pylist() for k in ("conv", "depth", "ids"))):
                if (conv, depth) != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (conv, depth), hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, digest.hexdigest())])

    def rows(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [dict(zip(("conv", "depth", "ends_sha256"), row)) for row in done],
            pa.schema([("conv", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())]))

    return blocks.repartition("conv", "depth").sortWithinPartitions("conv", "depth", "block").mapInArrow(
        run, "conv long, depth long, ends_sha256 string")
