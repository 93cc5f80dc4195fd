"""Vector retrieval: index validation, a cell index, and exact and approximate top-k.

Index entries are the distinct vector-table rows with a non-NULL embedding of
the declared dimension and a non-zero norm. Scores are raw cosine similarity
computed in double from the float elements; hits are ordered by descending
score, ties by ``document_id`` then ``chunk``. Entries are numbered in that
tie order, so an entry's number settles ties everywhere.

The index partitions entries into similarity cells (Spark ML k-means with
cosine distance). The number of cells follows from the number of entries, so a
small index is one cell and a large one has many. Each cell stores its unit
centroid, size and angular radius (the largest angle between the centroid and
a member).

Search never forms all question-entry pairs:

* Approximate search probes each question's nearest cells, by centroid
  similarity, until they hold ``num_candidates`` entries.
* Exact search probes the nearest cells until they hold ``k`` entries, which
  gives a score threshold, then probes every other cell whose angular bound
  ``cos(max(0, angle(q, centroid) - radius))`` could still reach that
  threshold. The bound follows from the triangle inequality on the sphere,
  so the result is exact.

An index for exact search alone is one cell by default: its questions are
compared with every entry, and no cells have to be found first.

Scoring runs per group, a block of one cell's entries and a block of the
questions that probe it, so a hot cell is split over many tasks. A task holds
a group's questions and reads the entries past them, a slice at a time, so its
memory is that of one question block as floats. A vector is sent once for each
block of the other side. Only the numbers and scores of each group's top ``k``
leave it; document ids and chunks are joined to the final hits.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..schemas import HIT
from ..session import new_work_dir, ship_package, spread

log = logging.getLogger(__name__)

DEFAULT_DIM = 1024
LISTED_CELLS = 64      # cells of a settled index that is listed as a table
PROBED_CELL = 100      # entries a cell for approximate search: 500 candidates span several cells
ENTRY_BLOCK = 65536    # entries that a task reads past its questions
QUESTION_BLOCK = 65536  # questions that a task holds: 256 MB of 1,024 floats each
BOUND_MARGIN = 1e-6


# ----------------------------------------------------------------- validity

def vector_problem(embedding: Column, dim: int = DEFAULT_DIM) -> Column:
    """'null', 'wrong_dimension', 'zero_norm' or NULL, checked in that order."""
    return (F.when(embedding.isNull(), F.lit("null"))
            .when(F.size(embedding) != dim, F.lit("wrong_dimension"))
            .when(F.forall(embedding, lambda x: x == 0), F.lit("zero_norm")))


def validate_vectors(vectors: DataFrame, dim: int = DEFAULT_DIM,
                     embedding: str = "embedding") -> DataFrame:
    """One row per vector row: ``document_id``, ``dims`` and ``problem``."""
    e = F.col(embedding)
    return vectors.select("document_id", F.when(e.isNotNull(), F.size(e)).alias("dims"),
                          vector_problem(e, dim).alias("problem"))


def problem_counts(validated: DataFrame) -> DataFrame:
    return validated.groupBy("problem").agg(F.count(F.lit(1)).alias("rows"))


def valid_entries(vectors: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Distinct rows whose embedding can be searched."""
    return (vectors.select("document_id", "chunk", "embedding")
            .where(vector_problem(F.col("embedding"), dim).isNull())
            .distinct())


# ----------------------------------------------------------------- the index

@dataclass
class CellIndex:
    """Entries with their cell, and one row per cell."""

    entries: DataFrame   # entry_id, document_id, chunk, embedding, cell
    cells: DataFrame     # cell, centroid array<float>, size, radius
    dim: int
    centroids: np.ndarray  # K x dim, unit rows
    sizes: np.ndarray
    radii: np.ndarray


_CELL_SCHEMA = ("entry_id long, document_id string, chunk string, embedding array<float>, "
                "cell int, own_cos double")
_SUM_SCHEMA = "cell int, total array<double>, size long"
_SLICE = 1024


def _map_slices(df: DataFrame, run, schema: str) -> DataFrame:
    """``mapInPandas`` with at most ``_SLICE`` rows in a frame.

    A whole Arrow batch of vectors takes several times its size once it is
    frames and matrices of doubles, and a Python worker keeps what it took.
    """
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def frames(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                yield batch.slice(at, _SLICE).to_pandas()

    def mapped(batches):
        for pdf in run(frames(batches)):
            if len(pdf):
                yield pa.RecordBatch.from_pandas(pdf, arrow, preserve_index=False)

    return df.mapInArrow(mapped, schema)


def _stack(series: pd.Series, dim: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, dim))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series])


def _units(series: pd.Series, dim: int) -> np.ndarray:
    x = _stack(series, dim)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _unit_frames(dim: int):
    def run(batches):
        for pdf in batches:
            yield pd.DataFrame({"unit": list(_units(pdf["embedding"], dim))})
    return run


def _rows_at_once(cells: int) -> int:
    """Rows whose cosines to all centroids fit in a slice's square."""
    return max(1, min(_SLICE, _SLICE * _SLICE // max(cells, 1)))


def _nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid and the cosine to it, some rows at a time."""
    cells, own = [np.zeros(0, np.int32)], [np.zeros(0)]
    step = _rows_at_once(len(centroids))
    for at in range(0, len(x), step):
        sims = x[at:at + step] @ centroids.T
        cells.append(sims.argmax(axis=1).astype(np.int32))
        own.append(sims.max(axis=1))
    return np.concatenate(cells), np.concatenate(own)


def _assigner(centroids: np.ndarray, dim: int):
    def assign(batches):
        for pdf in batches:
            cell, own = _nearest(_units(pdf["embedding"], dim), centroids)
            yield pdf.assign(cell=cell, own_cos=own)
    return assign


def _distances(centroids: np.ndarray, dim: int):
    def run(batches):
        for pdf in batches:
            x = _units(pdf["embedding"], dim)
            yield pd.DataFrame({"unit": list(x), "own_cos": _nearest(x, centroids)[1]})
    return run


def _summer(centroids: np.ndarray, dim: int):
    """One sum of member vectors per cell and task, so vectors never leave their task."""
    def run(batches):
        totals = np.zeros((len(centroids), dim))
        sizes = np.zeros(len(centroids), dtype=np.int64)
        for pdf in batches:
            x = _units(pdf["embedding"], dim)
            cell, _ = _nearest(x, centroids)
            np.add.at(totals, cell, x)
            sizes += np.bincount(cell, minlength=len(centroids))
        used = np.nonzero(sizes)[0]
        yield pd.DataFrame({"cell": used.astype(np.int32), "total": list(totals[used]),
                            "size": sizes[used]})
    return run


def _seed_centroids(staged: DataFrame, k: int, dim: int, seed: int, settled: bool) -> np.ndarray:
    """Unit centroids from Spark ML's k-means over all entries (at most ``k`` of them).

    Spark ML scales vectors itself. A settled index, whose cells are listed, is
    still seeded with unit vectors, as its cell numbers follow from the exact rows.
    """
    if k == 1:
        return _units([staged.select("embedding").head()["embedding"]], dim)
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vectors = staged.select("embedding")
    if settled:
        units = _map_slices(vectors, _unit_frames(dim), "unit array<double>")
        features = spread(units.select(array_to_vector("unit").alias("features")))
    else:
        features = spread(vectors).select(array_to_vector("embedding").alias("features"))
    model = KMeans(k=k, distanceMeasure="cosine", seed=seed, maxIter=20 if settled else 5).fit(features)
    centroids = np.array([np.asarray(c) for c in model.clusterCenters()])
    norms = np.linalg.norm(centroids, axis=1)
    return centroids[norms > 0] / norms[norms > 0, None]


def _settle(staged: DataFrame, centroids: np.ndarray, k: int, dim: int,
            max_passes: int) -> np.ndarray:
    """Refine until each centroid is the mean of its members and no cell is empty.

    Missing or empty cells restart at the distinct vectors farthest from their
    centroids. Fewer than ``k`` centroids come back only when the entries have
    fewer distinct vectors.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    for step in range(max_passes):
        rows = (_map_slices(staged.select("embedding"), _summer(centroids, dim), _SUM_SCHEMA)
                .groupBy("cell").agg(Summarizer.sum(array_to_vector("total")).alias("total"))
                .orderBy("cell").collect())
        means = centroids[[r["cell"] for r in rows]]
        for i, row in enumerate(rows):
            total = row["total"].toArray()
            norm = np.linalg.norm(total)
            means[i] = total / norm if norm > 0 else means[i]
        fresh = []
        if len(means) < k:
            far = _map_slices(staged.select("embedding"), _distances(means, dim),
                              "unit array<double>, own_cos double")
            fresh = [r["unit"] for r in far.where(F.col("own_cos") < 1 - 1e-9).groupBy("unit")
                     .agg(F.min("own_cos").alias("own_cos"))
                     .orderBy("own_cos", "unit").limit(k - len(means)).collect()]
        if not fresh and len(means) == len(centroids) and np.abs(means - centroids).max() < 1e-7:
            log.info("cell index: settled after %d passes", step + 1)
            return centroids
        centroids = np.concatenate([means, np.array(fresh).reshape(-1, dim)])
    raise RuntimeError(f"the cell index did not settle within {max_passes} passes")


def build_cell_index(vectors: DataFrame, dim: int = DEFAULT_DIM, cells: int | None = None,
                     cell_size: int | None = PROBED_CELL, settled: bool = False, seed: int = 7,
                     max_passes: int = 1000, work: str | None = None) -> CellIndex:
    """Build the cell index of a vector table; its entries are written to ``work``.

    There are ``cells`` cells, or one per ``cell_size`` entries (one in all if
    that is None), and never more than entries. Search is right with any centroids. A ``settled`` index also
    has no empty cell and its centroids are the means of their members; the
    build fails if that is not reached in ``max_passes`` passes. The centroids
    are held in memory by every task: 10,000 cells of 1,024 elements take 80 MB.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work = work or new_work_dir(spark, "cell_index")
    counted = Observation("entries")
    (valid_entries(vectors, dim)
     .orderBy("document_id", "chunk", F.xxhash64("embedding"))
     .withColumn("entry_id", F.monotonically_increasing_id())
     .select("entry_id", "document_id", "chunk", "embedding")
     .observe(counted, F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").parquet(work + "/numbered"))
    n = counted.get["n"]
    staged = spark.read.parquet(work + "/numbered")
    k = min(cells or (math.ceil(n / cell_size) if cell_size else 1), n)
    centroids = _seed_centroids(staged, k, dim, seed, settled) if n else np.zeros((0, dim))
    if settled and n:
        centroids = _settle(staged, centroids, k, dim, max_passes)
    log.info("cell index: %d entries, %d cells", n, len(centroids))
    if k > 1 or settled and n:
        _map_slices(staged, _assigner(centroids, dim), _CELL_SCHEMA).write.mode(
            "overwrite").parquet(work + "/entries")
        entries = spark.read.parquet(work + "/entries")
    else:  # a single cell is always probed, so its radius may be the largest there is
        entries = staged.withColumns({"cell": F.lit(0), "own_cos": F.lit(-1.0)})
    if settled and len(centroids) < k:
        entries, centroids = _split_copies(entries, centroids, k)
    sizes = np.zeros(len(centroids), dtype=np.int64)
    radii = np.zeros(len(centroids))
    for row in entries.groupBy("cell").agg(F.count(F.lit(1)).alias("size"),
                                           F.min("own_cos").alias("own_cos")).collect():
        sizes[row["cell"]] = row["size"]
        radii[row["cell"]] = math.acos(max(-1.0, min(1.0, row["own_cos"])))
    cell_rows = [(c, centroids[c].tolist(), int(sizes[c]), float(radii[c]))
                 for c in range(len(centroids))]
    cells_df = spark.createDataFrame(
        cell_rows, "cell int, centroid array<float>, size long, radius double")
    return CellIndex(entries.drop("own_cos"), cells_df, dim, centroids, sizes, radii)


def _split_copies(entries: DataFrame, centroids: np.ndarray,
                  k: int) -> tuple[DataFrame, np.ndarray]:
    """Reach ``k`` cells when vectors repeat: some copies get cells of their own."""
    first = entries.groupBy("cell").agg(F.min("entry_id").alias("first"))
    moved = (entries.join(F.broadcast(first), "cell").where(F.col("entry_id") != F.col("first"))
             .select("entry_id", "cell").orderBy("entry_id").limit(k - len(centroids)).collect())
    own = entries.sparkSession.createDataFrame(
        [(r["entry_id"], len(centroids) + i) for i, r in enumerate(moved)],
        "entry_id long, own_cell int")
    split = (entries.join(F.broadcast(own), "entry_id", "left")
             .withColumn("cell", F.coalesce("own_cell", "cell")).drop("own_cell"))
    return split, np.concatenate([centroids, centroids[[r["cell"] for r in moved]]])


# ----------------------------------------------------------------- search

_PROBE_SCHEMA = "qkey long, cell int"


def _prober(index: CellIndex, budget: int, beyond: bool = False):
    """Each question's nearest cells until they hold ``budget`` entries.

    With ``beyond``, the other cells instead: those that may hold an entry
    scoring at least the question's ``threshold``.
    """
    centroids, sizes, radii, dim = index.centroids, index.sizes, index.radii, index.dim

    step = _rows_at_once(len(centroids))

    def probe(batches):
        for pdf in batches:
            for at in range(0, len(pdf), step):
                part = pdf.iloc[at:at + step]
                q = _units(part["embedding"], dim)
                cos = np.clip(q @ centroids.T, -1.0, 1.0)
                order = np.argsort(-cos, axis=1, kind="stable")
                held = np.cumsum(sizes[order], axis=1)
                wanted = np.zeros(cos.shape, dtype=bool)
                np.put_along_axis(wanted, order, held - sizes[order] < budget, axis=1)
                if beyond:
                    bound = np.cos(np.maximum(0.0, np.arccos(cos) - radii[None, :]))
                    wanted = ~wanted & (bound + BOUND_MARGIN
                                        >= part["threshold"].to_numpy()[:, None])
                rows, cells = np.nonzero(wanted & (sizes > 0))
                yield pd.DataFrame({"qkey": part["qkey"].to_numpy()[rows],
                                    "cell": cells.astype(np.int32)})

    return probe


_CANDIDATE_SCHEMA = "qkey long, entry_id long, score double"


def _doubles(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim).astype(np.float64)


def _best(qkeys: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Where each question's ``k`` best candidates are: score descending, ties in entry order."""
    order = np.lexsort((ids, -scores, qkeys))
    qkeys = qkeys[order]
    return order[np.arange(len(order)) - np.searchsorted(qkeys, qkeys) < k]


def _scorer(k: int, dim: int):
    """Each question's ``k`` best entries; the entries come in order, in one table or in batches."""
    def score(questions: pa.Table, entries: pa.Table | Iterable[pa.RecordBatch]) -> pa.Table:
        asked = questions.to_batches(max_chunksize=_SLICE)
        scores = [np.full((len(part), k), -np.inf) for part in asked]
        ids = [np.full((len(part), k), -1) for part in asked]
        batches = entries.to_batches() if isinstance(entries, pa.Table) else entries
        for part in (batch.slice(at, _SLICE) for batch in batches
                     for at in range(0, batch.num_rows, _SLICE)):
            e, e_ids = _doubles(part["embedding"], dim), part["entry_id"].to_numpy()
            en = np.linalg.norm(e, axis=1)
            for i, block in enumerate(asked):
                q = _doubles(block["embedding"], dim)
                sims = q @ e.T
                sims /= np.linalg.norm(q, axis=1)[:, None] * en[None, :]
                kth = scores[i][:, -1:]
                if np.isneginf(kth).any():
                    take = min(k, len(e))
                    rows, cols = np.nonzero(sims >= -np.partition(-sims, take - 1, axis=1)[:, take - 1:take])
                else:  # at equal scores the earlier entry stays
                    rows, cols = np.nonzero(sims > kth)
                if len(rows):
                    of = np.concatenate([np.repeat(np.arange(len(q)), k), rows])
                    all_ids = np.concatenate([ids[i].ravel(), e_ids[cols]])
                    all_scores = np.concatenate([scores[i].ravel(), sims[rows, cols]])
                    best = _best(of, all_ids, all_scores, k)
                    ids[i], scores[i] = all_ids[best].reshape(-1, k), all_scores[best].reshape(-1, k)
        qkeys = np.repeat(questions["qkey"].to_numpy(), k)
        found_ids, found = (np.concatenate([np.zeros((0, k), x), *parts]).ravel()
                            for x, parts in ((np.int64, ids), (float, scores)))
        real = found_ids >= 0
        return pa.table({"qkey": qkeys[real], "entry_id": found_ids[real], "score": found[real]})
    return score


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Stretches of rows of one group and side, with the two."""
    for batch in batches:
        group = batch["group"].to_numpy()
        is_entry = batch["is_entry"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero((np.diff(group) != 0) | (np.diff(is_entry.astype(np.int8)) != 0)) + 1
        for start, end in zip([0, *starts], [*starts, len(group)]):
            if end > start:
                yield (int(group[start]), bool(is_entry[start])), batch.slice(start, end - start)


def _group_scorer(k: int, dim: int):
    """Scores rows sorted by group, each with its questions first and then its entries."""
    score = _scorer(k, dim)

    def named(part: pa.RecordBatch, key: str) -> pa.RecordBatch:
        return pa.record_batch({key: part["id"], "embedding": part["embedding"]})

    def run(batches):
        asking, questions = None, None
        for (group, is_entry), parts in groupby(_runs(batches), key=lambda found: found[0]):
            if not is_entry:
                asking, questions = group, pa.Table.from_batches(named(p, "qkey") for _, p in parts)
            elif group == asking:
                yield from score(questions, (named(p, "entry_id") for _, p in parts)).to_batches()
    return run


def _blocks(sizes: list[int], asked: list[int], tasks: int, entry_block: int,
            question_block: int) -> list[tuple[int, int, int, int]]:
    """Each probed cell's number, first group, entry blocks and question blocks.

    A cell is cut into as many groups as keep the tasks busy, and further only
    where a block would pass its limit, so the vectors sent grow with the rows.
    For a given number of groups, the fewest are sent if the blocks of both
    sides are equally large.
    """
    rows, groups = [], 0
    per_cell = math.ceil(tasks / max(1, sum(n > 0 for n in asked)))
    for cell, (size, n) in enumerate(zip(sizes, asked)):
        if size and n:
            q_blocks = max(math.ceil(n / question_block),
                           min(per_cell, round(n / _SLICE), round(math.sqrt(per_cell * n / size))))
            e_blocks = max(math.ceil(size / entry_block),
                           min(math.ceil(per_cell / q_blocks), size * q_blocks // n, size // _SLICE))
            rows.append((cell, groups, e_blocks, q_blocks))
            groups += e_blocks * q_blocks
    return rows


def _score_pairs(pairs: DataFrame, questions: DataFrame, index: CellIndex, k: int,
                 entry_block: int, question_block: int) -> DataFrame:
    """Top-k candidates per (question, probed cell) as (qkey, entry_id, score)."""
    spark = pairs.sparkSession
    per_cell = {r["cell"]: r["n"] for r in
                pairs.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = index.sizes.tolist()
    asked = [per_cell.get(c, 0) for c in range(len(sizes))]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # More groups than tasks that run at once would only send the vectors more often.
    at_once = min(tasks, spark.sparkContext.defaultParallelism)
    rows = _blocks(sizes, asked, at_once, entry_block, question_block)
    sent = sum(sizes[c] * q_blocks + asked[c] * e_blocks for c, _, e_blocks, q_blocks in rows)
    names = ["cell", "first", "e_blocks", "q_blocks"]
    columns = np.array(rows, np.int32).reshape(-1, len(names)).T
    # A table made from Arrow starts no Python workers, which would stay beside the scoring ones.
    blocks = F.broadcast(spark.createDataFrame(pa.table(list(columns), names)))
    e_block, q_block = F.col("e_block"), F.col("q_block")
    group = (F.col("first") + e_block * F.col("q_blocks") + q_block).alias("group")
    q_side = (pairs.join(blocks, "cell")
              .join(questions.select("qkey", "embedding"), "qkey")
              .withColumn("q_block", F.pmod(F.xxhash64("qkey"), F.col("q_blocks")).cast("int"))
              .withColumn("e_block", F.explode(F.sequence(F.lit(0), F.col("e_blocks") - 1)))
              .select(group, F.lit(False).alias("is_entry"), F.col("qkey").alias("id"), "embedding"))
    e_side = (index.entries.select("cell", "entry_id", "embedding").join(blocks, "cell")
              .withColumn("e_block", F.pmod(F.col("entry_id"), F.col("e_blocks")).cast("int"))
              .withColumn("q_block", F.explode(F.sequence(F.lit(0), F.col("q_blocks") - 1)))
              .select(group, F.lit(True).alias("is_entry"), F.col("entry_id").alias("id"), "embedding"))
    return (q_side.unionByName(e_side)
            .repartitionById(max(tasks, math.ceil(sent / entry_block)), F.col("group"))
            .sortWithinPartitions("group", "is_entry", "id")
            .mapInArrow(_group_scorer(k, index.dim), _CANDIDATE_SCHEMA))


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Best ``k`` per question: score descending, ties in entry order."""
    w = Window.partitionBy("qkey").orderBy(F.desc("score"), "entry_id")
    return candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _hits(top: DataFrame) -> DataFrame:
    return top.groupBy("qkey").agg(F.sort_array(F.collect_list(F.struct(
        "rank", "document_id", "chunk", "score"))).alias("_hits")).select(
        "qkey", F.transform("_hits", lambda h: F.struct(
            h["document_id"].alias("document_id"), h["chunk"].alias("chunk"),
            h["score"].alias("score"))).alias("search_results"))


def search(questions: DataFrame, index: CellIndex, key: str = "question_id",
           embedding: str = "embedding", k: int = 3, method: str = "exact",
           num_candidates: int = 500, entry_block: int = ENTRY_BLOCK,
           question_block: int = QUESTION_BLOCK, work: str | None = None) -> DataFrame:
    """``(key, search_results)`` for each distinct key of ``questions``.

    ``key`` must identify a question (a long). Questions whose vector is NULL,
    of another dimension or zero get an empty array.
    """
    spark = questions.sparkSession
    ship_package(spark)
    work = work or new_work_dir(spark, "search")
    asked = questions.select(F.col(key).cast("long").alias("qkey"),
                             F.col(embedding).alias("embedding")).dropDuplicates(["qkey"])
    asked.write.mode("overwrite").parquet(work + "/questions")
    asked = spark.read.parquet(work + "/questions")
    valid = asked.where(vector_problem(F.col("embedding"), index.dim).isNull())
    if method not in ("exact", "approximate"):
        raise ValueError(method)

    def scored(asking: DataFrame, budget: int, beyond: bool = False) -> DataFrame:
        if len(index.sizes) == 1:
            return _score_pairs(asking.select("qkey", F.lit(0).alias("cell")), valid, index, k,
                                entry_block, question_block)
        name = f"{work}/{'more' if beyond else 'first'}"
        _map_slices(asking, _prober(index, budget, beyond), _PROBE_SCHEMA).write.mode(
            "overwrite").parquet(name + "_cells")
        return _score_pairs(spark.read.parquet(name + "_cells"), valid, index, k,
                            entry_block, question_block)

    if method == "approximate":
        top = _top_k(scored(valid, num_candidates), k)
    else:
        top = _top_k(scored(valid, k), k)
        if len(index.sizes) > 1:  # with one cell, nothing is left to probe
            top.drop("rank").write.mode("overwrite").parquet(work + "/first")
            top = spark.read.parquet(work + "/first")
            threshold = top.groupBy("qkey").agg(
                F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(F.lit(-2.0))
                .alias("threshold"))
            more = scored(valid.join(threshold, "qkey"), k, beyond=True)
            top = _top_k(top.unionByName(more), k)
    hits = _hits(top.join(index.entries.select("entry_id", "document_id", "chunk"), "entry_id"))
    empty = F.array().cast(T.ArrayType(HIT))
    return (asked.select("qkey").join(hits, "qkey", "left")
            .select(F.col("qkey").alias(key),
                    F.coalesce(F.col("search_results"), empty).alias("search_results")))


class ExactSearcher:
    """Exact top-k over one vector table, for many question sets: the index is built once."""

    def __init__(self, vectors: DataFrame, dim: int = DEFAULT_DIM, cell_size: int | None = None,
                 work: str | None = None):
        self.dim = dim
        self.index = build_cell_index(vectors, dim=dim, cell_size=cell_size,
                                      work=None if work is None else work + "/index")

    def __call__(self, questions: DataFrame, key: str = "question_id",
                 embedding: str = "embedding", k: int = 3, work: str | None = None) -> DataFrame:
        return search(questions, self.index, key, embedding, k, method="exact", work=work)


def exact_search(questions: DataFrame, vectors: DataFrame, key: str = "question_id",
                 embedding: str = "embedding", k: int = 3, dim: int = DEFAULT_DIM,
                 cell_size: int | None = None, work: str | None = None) -> DataFrame:
    """Exact top-k of each question over a vector table."""
    return ExactSearcher(vectors, dim, cell_size, work)(questions, key, embedding, k, work)
