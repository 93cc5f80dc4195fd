"""Near-duplicate vectors: links at a cosine of 0.98 or more within a label.

The vectors of a label are dealt into shards, each with a navigable
small-world graph. Every shard is searched with the vectors of every shard of
its label. A beam is widened until an audit against a full scan finds the
recall that is asked for; vectors with more links than a beam holds are compared
with the whole shard. Found pairs are confirmed in double precision, counted
and joined into components. Equal vectors are one entry with a weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import new_work_dir, ship_package
from ..sources.tables import read_table
from .components import connected_components
from .hnsw import Graph

_QUERIES = 256
_AUDITED = 64


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of the ``embeddings`` table."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))


def link_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.99,
                 shard_size: int = 4096, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows with a null label, or a vector that is null, zero or holds a null or a
    value that is not finite, link with nothing, and vectors of different
    lengths never link. Repeated rows link with each other like other copies.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work = new_work_dir(spark, "vector_links")
    rows = vectors.select(
        vectors[id_col].alias("vec_id"), vectors[label_col].cast("string").alias("label"),
        vectors[vector_col].cast("array<double>").alias("vector")).selectExpr(
        "*", "vec_id is not null and label is not null and vector is not null and "
        "coalesce(forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')), "
        "false) and coalesce(exists(vector, x -> x != 0), false) as usable")
    rows = rows.selectExpr("vec_id", "label", "vector", "if(usable, xxhash64(label, vector), null) "
                           "key_a", "if(usable, xxhash64(vector, 1, label), null) key_b")
    entries = rows.where("key_a is not null").groupBy("key_a", "key_b").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("label").alias("label"),
        F.first("vector").alias("vector")).withColumn("size", F.size("vector"))
    entries.write.parquet(f"{work}/entries")
    entries = spark.read.parquet(f"{work}/entries")
    kind = entries.schema["id"].dataType.simpleString()

    shards = entries.groupBy("label", "size").agg(
        F.ceil(F.count("*") / shard_size).alias("shards"))
    (entries.join(shards, ["label", "size"])
     .withColumn("shard", F.pmod("key_a", "shards"))
     .groupBy("label", "size", "shard")
     .applyInArrow(_index, "label string, size int, shard long, ids array<" + kind + ">, "
                   "weights array<long>, vectors binary, levels array<binary>")
     .write.parquet(f"{work}/index"))
    index = spark.read.parquet(f"{work}/index")

    side = ["ids", "weights", "vectors"]
    asking = index.select("label", "size", F.col("shard").alias("asking"),
                          *[F.col(c).alias(f"asking_{c}") for c in side])
    pairs = asking.join(index, ["label", "size"]).where("asking <= shard")
    (pairs.groupBy("label", "size", "asking", "shard")
     .applyInArrow(_searcher(cosine, recall), f"a {kind}, b {kind}, n long")
     .write.parquet(f"{work}/links"))
    links = spark.read.parquet(f"{work}/links")

    groups = connected_components(links.where("b is not null").select("a", "b"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    named = (entries.select("key_a", "key_b", "id", "weight").join(counts, "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .selectExpr("key_a", "key_b", "weight - 1 + coalesce(n, 0L) as n_links",
                         "coalesce(component, id) as component"))
    return rows.select("vec_id", "key_a", "key_b").join(named, ["key_a", "key_b"], "left").selectExpr(
        "vec_id", "coalesce(n_links, 0L) as n_links", "coalesce(component, vec_id) as component_id",
        "coalesce(vec_id = coalesce(component, vec_id), true) as kept")


def _index(table: pa.Table) -> pa.Table:
    """One row that holds a shard's vectors and their graph."""
    table = table.sort_by("key_a").combine_chunks()
    vectors = np.array(table["vector"].to_pylist(), np.float64)
    # Scaled first, so that the squares of large or small values stay in range.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    graph = Graph.build(vectors.astype(np.float32))
    levels = [part.astype(np.int32).tobytes() for nodes, lists in graph.levels
              for part in (nodes, lists)]
    one = {"label": table["label"][:1], "size": table["size"][:1], "shard": table["shard"][:1],
           "ids": [table["id"].to_pylist()], "weights": [table["weight"].to_pylist()],
           "vectors": [vectors.tobytes()], "levels": [levels]}
    return pa.table({k: v if isinstance(v, pa.ChunkedArray) else pa.array(v, pa.list_(
        table["id"].type)) if k == "ids" else pa.array(v) for k, v in one.items()})


def _searcher(cosine: float, recall: float):
    def run(table: pa.Table) -> pa.Table:
        kind = table["ids"].type.value_type
        row = {c: table[c][0].as_py() for c in table.column_names}
        same = row["asking"] == row["shard"]
        here, there = (np.frombuffer(row[c]).reshape(-1, row["size"])
                       for c in ("asking_vectors", "vectors"))
        parts = [np.frombuffer(x, np.int32) for x in row["levels"]]
        graph = Graph(there.astype(np.float32), [
            (nodes, lists.reshape(len(there), -1)) for nodes, lists in zip(parts[::2], parts[1::2])])
        i, j = linked_pairs(graph, here, there, cosine, recall)
        if same:
            i, j = i[i != j], j[i != j]
        ids = np.array(row["asking_ids"], object), np.array(row["ids"], object)
        weights = np.array(row["asking_weights"]), np.array(row["weights"])
        counts = [np.bincount(i, weights[1][j], len(here))]
        if not same:
            counts.append(np.bincount(j, weights[0][i], len(there)))
        # Connected vectors hang on one of them; all their links would add nothing.
        offset = 0 if same else len(here)
        nodes = ids[0] if same else np.concatenate(ids)
        root = _roots(i, j + offset, len(nodes))
        hung = np.flatnonzero(root != np.arange(len(nodes)))
        a, b, n = list(nodes[hung]), list(nodes[root[hung]]), [0] * len(hung)
        for own, count in zip(ids, counts):
            some = np.flatnonzero(count)
            a += list(own[some])
            b += [None] * len(some)
            n += count[some].astype(int).tolist()
        return pa.table({"a": pa.array(a, kind), "b": pa.array(b, kind), "n": pa.array(n, pa.int64())})

    return run


def linked_pairs(graph: Graph, here: np.ndarray, there: np.ndarray, cosine: float,
                 recall: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``here``, row of ``there``) with at least the given cosine."""
    rough = cosine - 1e-5  # single precision must not lose a pair
    sample = here[:: max(1, len(here) // _AUDITED)].astype(np.float32)
    wanted = sample @ graph.vectors.T >= rough
    beam = 32
    while beam < len(there) // 8:
        ids, scores = graph.search(sample, beam)
        found = ((scores >= rough).sum(axis=1) < beam) * (scores >= rough).sum(axis=1)
        full = (scores >= rough).all(axis=1)  # goes to the scan below
        if found[~full].sum() >= recall * wanted[~full].sum():
            break
        beam *= 2
    pairs = []
    for start in range(0, len(here), _QUERIES):
        asked = here[start:start + _QUERIES].astype(np.float32)
        scan = np.arange(len(asked))
        if beam < len(there) // 8:
            ids, scores = graph.search(asked, beam)
            near = scores >= rough
            scan = np.flatnonzero(near.all(axis=1))
            near[scan] = False
            at, column = np.nonzero(near)
            pairs.append((start + at, ids[at, column]))
        at, other = np.nonzero(asked[scan] @ graph.vectors.T >= rough)
        pairs.append((start + scan[at], other))
    i, j = (np.concatenate(side) for side in zip(*pairs))
    sure = np.concatenate([np.einsum("nd,nd->n", here[i[k:k + 100_000]], there[j[k:k + 100_000]])
                           for k in range(0, len(i) + 1, 100_000)]) >= cosine
    return i[sure], j[sure]


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links (a, b) join it with."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new
