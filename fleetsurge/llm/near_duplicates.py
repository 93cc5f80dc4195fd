"""Near-duplicate documents by an LSH forest over MinHash signatures.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; documents joined by a chain of links form a group.

The forest sorts one signature in several orders. Neighbours in an order are
the documents that share its first places, and how many places must agree
adapts to the region: three where few documents meet, more where many do.
Every set of neighbours is then compared on the full shingle sets.

Where many documents meet, asking for more places can part a linked pair. The
documents of such regions are therefore also joined on their rarest shingles,
of which a linked pair shares one for certain. First one document of each group
is held against those of other groups, round by round, which joins nearly all
that belongs together with few comparisons. Then only pairs that are still in
different groups are compared, and of these only such as a short bitmap of both
sets does not rule out.

Equal shingle sets count once, so exact copies, however many, cost nothing
after the first aggregation. Sets travel only for documents that have
neighbours, and no task gets more than ``region`` of them for one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .arrow import count_keys, keyed_texts, map_texts
from .components import connected_components
from .words import keys, mix, shingle_set, word_hashes

_PLACES = 48          # length of a signature
_ORDERS = 16          # sorted orders of it; 3 places each let 0.9998 of links at 0.75 meet
_DEPTHS = [range(3, 4), range(4, 8), range(8, 13)]  # places that must agree; each step takes several
_RARITY_SLOTS = 2 ** 20  # counters that shingles are ordered by
_WORDS = 8            # of 64 bits, in the bitmap of a set
_MEMBER_BITS = 2 ** 26  # size of the broadcast table of documents with neighbours: 8 MiB


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75, region: int = 1000) -> DataFrame:
    """Group documents that are linked by chains of near-duplicate pairs.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id in its group) and ``kept`` (whether it
    is that document). Documents without words have the size 0 and stand alone.
    Rows that share an id count as one document with several texts. A row
    without an id joins its group but never names it.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near_duplicates")
    texts = keyed_texts(docs, id_col, text_col)
    map_texts(texts, lambda: _signatures, "n_shingles long, set_a long, set_b long, "
              "signature array<int>").write.parquet(f"{work}/signatures")
    signatures = spark.read.parquet(f"{work}/signatures")

    sets = signatures.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"))
    sets.write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")

    # Sets that differ and still share 3 of 4 shingles have at least three.
    candidates = sets.where("n_shingles >= 3 and id is not null")
    neighbours, crowded = _neighbourhoods(candidates, region)
    neighbours.write.parquet(f"{work}/neighbours")
    neighbours = spark.read.parquet(f"{work}/neighbours")
    links = _links(_shingles_of(texts, neighbours), neighbours, percent)
    if crowded is not None:
        crowded.write.parquet(f"{work}/crowded")
        crowded = spark.read.parquet(f"{work}/crowded")
        _shingles_of(texts, crowded).join(crowded, "id", "left_semi").write.parquet(f"{work}/shingles")
        groups = _crowd_groups(spark.read.parquet(f"{work}/shingles"), links, percent, region, work)
    else:
        groups = connected_components(links)

    named = (sets.select("set_a", "set_b", F.col("id").alias("node"))
             .join(groups, "node", "left")
             .select("set_a", "set_b", F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "id")
    return signatures.join(named, ["set_a", "set_b"], "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _shingles_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle sets of the wanted ids, and of a few others by chance."""
    members = texts.sparkSession.sparkContext.broadcast(_member_bits(wanted))
    return map_texts(texts.withColumn("slot", _slot("id")), lambda: _shingles, "shingles binary",
                     wanted=_has_neighbours(members)).drop("slot")


def _links(shingles: DataFrame, neighbours: DataFrame, percent: int) -> DataFrame:
    """Links among the documents of each region, found on their full shingle sets."""
    return (neighbours.join(shingles, "id")
            .repartition("region").sortWithinPartitions("region", "id")
            .select("region", "id", "shingles")
            .mapInArrow(_linker(percent), _schema(shingles, "a {0}, b {0}")))


def _crowd_groups(shingles: DataFrame, links: DataFrame, percent: int, region: int,
                  work: str) -> DataFrame:
    """Groups by ``links`` and by what else joins documents of crowded regions."""
    read = shingles.sparkSession.read.parquet
    _prefixes(shingles, percent).write.parquet(f"{work}/prefixes")
    prefixes, groups, number = read(f"{work}/prefixes"), connected_components(links), 0

    def joined(regions: DataFrame) -> DataFrame | None:
        """The groups after comparing the regions, or None if that joins none of them."""
        _links(shingles, regions, percent).write.parquet(f"{work}/links/{number}")
        found = read(f"{work}/links/{number}")
        return None if found.isEmpty() else connected_components(groups.toDF("a", "b").unionByName(found))

    while (larger := joined(_spokesmen(prefixes, groups, region))) is not None:
        groups, number = larger, number + 1
    number += 1
    _parted_pairs(prefixes, groups, percent).write.parquet(f"{work}/pairs")
    larger = joined(read(f"{work}/pairs"))
    return groups if larger is None else larger


def _prefixes(shingles: DataFrame, percent: int) -> DataFrame:
    """Each document's rarest shingles, as many as a linked pair can't avoid.

    Sets of the sizes m <= n that are linked share at least 2p / (1 + p) * m and
    p * n shingles. So the first one they share, in any one order of all
    shingles, is among the first ``own`` of the smaller set and in the
    ``prefix`` of the larger. Rare ones come first, as few documents meet there.
    ``bits`` tells of each of 512 places whether an odd number of shingles falls
    on it: where two sets differ in more places than linked ones may differ in
    shingles, they are not linked.
    """
    sets = shingles.withColumnRenamed("shingles", "text")
    counts = count_keys(sets, lambda: _slot_counts).toArrow()
    table = np.zeros(_RARITY_SLOTS, np.int64)
    table[counts["key"].to_numpy()] = counts["n"].to_numpy()
    rarity = shingles.sparkSession.sparkContext.broadcast(table)

    def rarest(found: list) -> dict:
        out = {"size": [], "own": [], "prefix": [], "bits": []}
        for data in found:
            shingles = np.frombuffer(data, np.uint64)
            n = len(shingles)
            order = np.argsort(rarity.value[_rarity_slot(shingles)], kind="stable")
            places = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % (64 * _WORDS),
                                 minlength=64 * _WORDS)
            out["size"].append(n)
            out["own"].append(n + 1 + -2 * percent * n // (100 + percent))
            out["prefix"].append(shingles[order][:n + 1 + -percent * n // 100].view(np.int64))
            out["bits"].append(np.packbits(places & 1).view(np.int64))
        return out

    return map_texts(sets, lambda: rarest,
                     "size long, own long, prefix array<long>, bits array<long>")


def _spokesmen(prefixes: DataFrame, groups: DataFrame, region: int) -> DataFrame:
    """Rows (``region``, ``id``): one document of each group beside those of other groups.

    A group speaks up where most groups meet: at the shingle that most of them have.
    """
    entries = _grouped(prefixes, groups).selectExpr("id", "component", "explode(prefix) shingle").groupBy(
        "shingle", "component").agg(F.min("id").alias("id"))
    met = entries.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    chosen = entries.join(met, "shingle").groupBy("component").agg(
        F.max(F.struct("n", "shingle", "id")).alias("at"))
    return chosen.selectExpr(
        f"xxhash64(at.shingle, pmod(xxhash64(component), ceil(at.n / {region}))) region", "at.id")


def _grouped(prefixes: DataFrame, groups: DataFrame) -> DataFrame:
    return prefixes.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))


def _rarity_slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(_RARITY_SLOTS)).astype(np.int64)


def _slot_counts(texts: list) -> tuple:
    return np.unique(_rarity_slot(np.frombuffer(b"".join(texts), np.uint64)),
                     return_counts=True)


def _parted_pairs(prefixes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Rows (``region``, ``id``): pairs of different groups that may be linked.

    Most documents that share a shingle are often in one group already. Each
    pair to compare has a document outside that group, so only those look for
    partners.
    """
    entries = (_grouped(prefixes, groups)
               .selectExpr("id", "size", "own", "bits", "component", "posexplode(prefix) as (at, shingle)")
               .selectExpr("shingle", "id", "size", "bits", "component", "at < own as first"))
    differ = " + ".join(f"bit_count(x.bits[{k}] ^ y.bits[{k}])" for k in range(_WORDS))
    largest = (entries.groupBy("shingle", "component").count().groupBy("shingle")
               .agg(F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("groups"))
               .where("groups > 1").selectExpr("shingle", "most.component as main"))
    outside = entries.join(largest, "shingle").where("component != main")
    pairs = outside.alias("x").join(entries.alias("y"), "shingle").where(
        "x.component != y.component and (y.component = x.main or x.id < y.id) and "
        "if(x.size < y.size or x.size = y.size and x.id < y.id, x.first, y.first) and "
        f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size) and "
        f"{100 + percent} * ({differ}) <= {100 - percent} * (x.size + y.size)").selectExpr(
            "least(x.id, y.id) a", "greatest(x.id, y.id) b").distinct()
    return pairs.selectExpr("xxhash64(a, b) region", "explode(array(a, b)) id")


def _schema(texts: DataFrame, fields: str) -> str:
    return fields.format(texts.schema["id"].dataType.simpleString())


def _signatures(texts: list) -> dict:
    """Size, two fingerprints and MinHash signature of each text's shingle set."""
    factors = keys(_PLACES, 5)
    sizes, prints, rows = [], ([], []), []
    for text in texts:
        found = shingle_set(word_hashes(text))
        sizes.append(len(found))
        if not len(found):
            prints[0].append(None)
            prints[1].append(None)
            rows.append(None)
            continue
        prints[0].append(int(found.sum(dtype=np.uint64).view(np.int64)))
        prints[1].append(int(mix(found ^ factors[0]).sum(dtype=np.uint64).view(np.int64)))
        least = np.full(_PLACES, np.iinfo(np.uint64).max)
        for start in range(0, len(found), 4096):
            part = found[start:start + 4096, None] * factors
            np.minimum(least, part.min(axis=0), out=least)
        rows.append((least >> np.uint64(32)).astype(np.uint32).view(np.int32))
    return {"n_shingles": sizes, "set_a": prints[0], "set_b": prints[1], "signature": rows}


def _places(order: int, depth: int) -> str:
    """The first ``depth`` places of a signature in one of its orders, as an SQL array.

    An order takes the places in threes; steps of an odd length through the 16
    threes lead every order through all of them, each on another way.
    """
    places = [(order + j // 3 * (2 * order + 1)) % _ORDERS * 3 + j % 3 for j in range(depth)]
    return f"array({', '.join(f'signature[{p}]' for p in places)})"


def _key(depth: int) -> str:
    """One SQL value for an order and its first ``depth`` places."""
    return f"xxhash64(order, slice(places, 1, {depth}))"


def _neighbourhoods(sets: DataFrame, region: int) -> tuple[DataFrame, DataFrame | None]:
    """Rows (``region``, ``id``): the documents to compare with each other.

    Also returns the ``id`` of all documents in regions that had to be cut, if any.

    Regions with more than ``region`` documents are cut by one more place of
    the order, again and again. Sets that agree in all the places looked at are
    nearly equal; such regions are dealt into blocks that share one document.
    """
    found, parents, cut = [], None, None
    for depths in _DEPTHS:
        orders = ", ".join(f"struct({o} order, {_places(o, depths[-1])} places)" for o in range(_ORDERS))
        at = ", ".join(f"struct({_key(d - 1)} parent, {_key(d)} region, {d} depth)" for d in depths)
        entries = (sets.selectExpr("id", f"inline(array({orders}))")
                   .selectExpr("id", f"{_key(depths[0] - 1)} root", f"inline(array({at}))"))
        if parents is not None:
            entries = entries.join(parents.select(F.col("region").alias("root")), "root", "left_semi")
        counts = entries.groupBy("region").agg(
            F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"),
            F.min("parent").alias("parent"), F.min("depth").alias("depth")).where("n > 1")
        counts = counts.checkpoint()
        large = counts.where(F.col("n") > region)
        fitting = counts.where(F.col("n") <= region)
        if len(depths) > 1:
            fitting = fitting.where(F.col("depth") == depths[0]).unionByName(fitting.where(
                F.col("depth") > depths[0]).join(large.select(F.col("region").alias("parent")),
                                                 "parent", "left_semi"))
        # The same documents often meet in several orders; once is enough.
        fitting = fitting.groupBy("n", "members").agg(F.min("region").alias("region"))
        found.append(entries.join(fitting, "region").select("region", "id"))
        parents = large.where(F.col("depth") == depths[-1]).select("region", "n")
        if parents.isEmpty():
            break
        if cut is None:
            cut = entries.join(parents, "region", "left_semi").select("id").distinct()
    else:
        blocks = F.ceil(F.col("n") / region)
        crowded = entries.join(parents, "region")
        dealt = crowded.select(F.xxhash64("region", F.pmod(F.xxhash64("id"), blocks))
                               .alias("block"), "region", "id", blocks.alias("blocks"))
        shared = dealt.groupBy("region", "blocks").agg(F.min("id").alias("id")).select(
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("k"), "region", "id")
        found.append(dealt.select(F.col("block").alias("region"), "id").unionByName(
            shared.select(F.xxhash64("region", "k").alias("region"), "id")).distinct())
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out, cut


def _slot(id_col) -> F.Column:
    return F.pmod(F.xxhash64(id_col), F.lit(_MEMBER_BITS))


def _member_bits(neighbours: DataFrame) -> np.ndarray:
    """A bit for each document with neighbours, at most ``_MEMBER_BITS`` of them.

    Ids that fall on a set bit by chance only cost the work on their text.
    """
    slot = neighbours.select(_slot("id").alias("slot"))
    words = slot.groupBy(F.expr("slot div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow()
    table = np.zeros(_MEMBER_BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def _has_neighbours(members):
    """Tells the rows of a batch whose document's bit is set."""
    def run(batch: pa.RecordBatch) -> pa.Array:
        slot = batch["slot"].to_numpy(zero_copy_only=False)
        return pa.array((members.value[slot // 64] >> (slot % 64)) & 1 == 1)

    return run


def _shingles(texts: list) -> dict:
    return {"shingles": [shingle_set(word_hashes(text)).tobytes() for text in texts]}


def _linker(percent: int):
    """Compare the documents of each region; rows arrive sorted by region and id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, ids, sets, last = None, [], [], None
        for batch in batches:
            names, pairs = batch.column(1).type, []
            for at, name, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if at != region:
                    pairs += [(ids[i], ids[j]) for i, j in spanning_links(sets, percent)]
                    region, ids, sets, last = at, [], [], None
                if (name, shingles) != last:  # a repeated row adds nothing
                    last = name, shingles
                    ids.append(name)
                    sets.append(np.frombuffer(shingles, np.uint64))
            yield _pairs(pairs, names)
        if ids:
            yield _pairs([(ids[i], ids[j]) for i, j in spanning_links(sets, percent)], names)

    return run


def _pairs(pairs: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], kind) for k in (0, 1)],
                                      ["a", "b"])


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join just what all links among the sets join.

    Sets are sorted arrays of distinct values. One set at a time is held
    against all others through the list of holders of each value, until all
    are joined or each had its turn; no link is missed.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    if len(sets) < 2:
        return []
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * common >= percent * (sizes.sum() - common) else []
    _, value, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holder = np.repeat(np.arange(len(sets)), sizes)[np.argsort(value, kind="stable")]
    first = np.cumsum(holders) - holders
    ends = np.cumsum(sizes)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets)):
        if (group == group[0]).all():
            break
        own = value[ends[i] - sizes[i]:ends[i]]
        n = holders[own]
        at = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(holder[at], minlength=len(sets))
        linked = 100 * common >= percent * (sizes[i] + sizes - common)
        for other in np.unique(group[linked]):
            if other != group[i]:
                links.append((i, int(np.flatnonzero(linked & (group == other))[0])))
                group[group == other] = group[i]
    return links
