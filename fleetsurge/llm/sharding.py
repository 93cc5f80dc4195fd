"""Assigning documents to shards on a consistent-hash ring with bounded loads.

Every shard owns many points of a ring. A document belongs to the shard of the
next point clockwise from its own hash; when that shard is full, it continues
to the next one that is not. Without slack all shards take the same number of
rows, one more or less; with slack fewer rows leave their first shard, and
fewer move when a shard is added.

Only counts per ring cell decide how much of each arc goes where, so the
walk around the ring runs over a table of fixed size, and each document finds
its place by its rank within its cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table

_CELLS = 2 ** 14
_POINTS = 64  # per shard


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table in 24 shards with equal numbers of rows."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def assign_shards(docs: DataFrame, shards: int, slack: float = 0.0, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Place every row of ``docs`` in a shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``
    (null for a null text), ``shard`` and ``slot``, the row's place in its
    shard, gapless from 0. No shard takes more than (1 + ``slack``) times the
    mean number of rows, rounded up. Rows without an id are placed by their
    text; each of several equal rows gets a slot of its own.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")).selectExpr(
        "doc_id", "coalesce(octet_length(text), 0) + 8L size", "crc32(text) text_crc32",
        "if(doc_id is null, xxhash64(text), xxhash64(doc_id)) place") \
        .withColumn("cell", F.expr(f"cast(pmod(place, {_CELLS}) as int)"))
    ranked = rows.selectExpr(
        "*", "row_number() over (partition by cell order by place, doc_id, text_crc32, size) - 1L "
        "as rank")
    shares = _cell_shares(rows.groupBy("cell").agg(F.count("*").alias("n")), shards, slack)
    return (ranked.join(F.broadcast(shares), "cell")  # at most _CELLS rows and one per share
            .where("rank >= first and rank < last")
            .selectExpr("doc_id", "size", "text_crc32", "shard", "base + rank as slot"))


def _cell_shares(counts: DataFrame, shards: int, slack: float) -> DataFrame:
    """Which ranks of each cell go to which shard, and the slot of rank 0 there."""
    spark = counts.sparkSession
    points = spark.range(shards * _POINTS).selectExpr(
        f"cast(pmod(xxhash64(id, 7), {_CELLS}) as int) as cell", f"cast(id div {_POINTS} as int) owner") \
        .groupBy("cell").agg(F.min_by("owner", F.xxhash64("owner", "cell")).alias("owner"))
    cells = (spark.range(_CELLS).selectExpr("cast(id as int) cell").join(points, "cell", "left")
             .join(counts, "cell", "left").selectExpr("cell", "owner", "coalesce(n, 0L) n"))
    # One row per cell, whatever the data. Each cell belongs to the next point at
    # or behind it; cells behind the last point belong to the first.
    point = "if(owner is null, null, struct(cell, owner))"
    arcs = cells.selectExpr("cell", "n", f"""coalesce(
        min({point}) over (order by cell desc rows between unbounded preceding and current row),
        min({point}) over (order by cell rows between unbounded preceding and unbounded following)
        ) at""").selectExpr("cell", "n", "at.cell arc", "at.owner owner")
    before = arcs.selectExpr(
        "cell", "n", "arc", "sum(n) over (partition by arc order by cell) - n as before")
    walk = arcs.groupBy("arc", "owner").agg(F.sum("n").alias("load")).agg(
        F.expr("array_sort(collect_list(struct(arc, load, owner)))").alias("arcs"),
        F.sum("load").alias("total")).selectExpr(
        "arcs", "total", "transform(arcs, a -> a.owner) owners")
    most = (f"cast(total div {shards} as bigint) + if(k < total % {shards}, 1L, 0L)" if not slack
            else f"cast(ceil(total * {1 + slack} / {shards}) as bigint)")
    state = "struct(a.load as left, ring.free as free, cast(array() as array<struct<arc:int,shard:int,n:bigint>>) as shares)"
    take = """struct(
        s.left - least(s.left, s.free[k]) as left,
        transform(s.free, (f, i) -> if(i = k, f - least(s.left, f), f)) as free,
        array_append(s.shares, struct(a.arc as arc, k as shard, least(s.left, s.free[k]) as n))
          as shares)"""
    further = f"aggregate(a.way, {state}, (s, k) -> if(s.left = 0 or s.free[k] = 0, s, {take}))"
    first = f"aggregate(slice(a.way, 1, 1), {state}, (s, k) -> {take})"
    taken = walk.selectExpr(f"""
        aggregate(transform(arcs, (a, i) -> struct(a.arc as arc, a.load as load, array_distinct(
                  concat(slice(owners, i + 1, size(owners)), slice(owners, 1, i))) as way)),
          struct(transform(sequence(0, {shards - 1}), k -> {most}) as free,
                 cast(array() as array<struct<arc:int,shard:int,n:bigint>>) as shares),
          (ring, a) -> transform(array(if(ring.free[a.way[0]] >= a.load, {first}, {further})),
            s -> struct(s.free as free, concat(ring.shares, s.shares) as shares))[0],
          ring -> ring.shares) as shares""")
    shares = taken.selectExpr("posexplode(shares) as (pos, share)").selectExpr(
        "share.arc", "share.shard", "share.n as taken",
        "sum(share.n) over (partition by share.arc order by pos) - share.n as arc_first",
        "sum(share.n) over (partition by share.shard order by pos) - share.n as slot_first")
    return (before.join(shares, "arc").where("arc_first < before + n and before < arc_first + taken")
            .selectExpr("cell", "shard", "greatest(arc_first - before, 0L) first",
                        "arc_first + taken - before last", "slot_first - arc_first + before base"))
