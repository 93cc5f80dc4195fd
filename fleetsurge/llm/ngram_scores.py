"""Scoring texts with a language model kept in a log-frequency Bloom filter.

The filter stores each n-gram once for every quantised level up to that of its
count; asking level after level until one is missing gives the count back. It
holds all words and pairs of words. Its size follows their number, so it comes
in parts small enough to be broadcast, one after the other. A text's score is a
sum of terms, and all that a term needs is in one part.

Besides the model's score the job gives an exact unigram score. Counts of the
most frequent words travel in a table of bounded size, those of all other words
through a join, which no frequent word can make uneven.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .arrow import count_keys, keyed_texts, map_texts
from .words import keys, mix, words_of

_END, _PAIR = keys(2, 11)
_GROWTH = 1.5              # counts of one level differ by less than this factor
_PROBES = keys(2, 12)
_FREQUENT = 2 ** 18        # words whose exact counts are broadcast, at most
_REGIONS, _REGION_BITS = 256, 2 ** 21  # of a part of the filter: 64 MiB
_ROOM = int(_REGIONS * _REGION_BITS * 0.25 / len(_PROBES))  # levels that a part is meant for
_HOME = np.uint64(48)      # the bits from here on tell an n-gram's part
_TRUST = 200.0             # pseudo-count of the unigram estimate behind a pair


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ``documents`` table; a seventh, by the id's checksum, is not learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def score(docs: DataFrame, training: DataFrame, id_col: str = "doc_id",
          text_col: str = "text", frequent_words: int = _FREQUENT, room: int = _ROOM) -> DataFrame:
    """Score every row of ``docs`` by counts from all texts of ``training``.

    Tokens are the words and one end. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens that occur in the training texts), ``train_tokens``,
    ``base_score`` (log10 of the add-one unigram estimate) and ``score`` (log10
    of the model's). A null text counts as empty: its only token is the end.
    ``room`` is the number of levels in a part of the filter; each part takes
    one pass over the texts.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "ngram_scores")
    learned = keyed_texts(training, id_col, text_col)
    count_keys(learned, lambda: _words).write.parquet(f"{work}/words")
    words = spark.read.parquet(f"{work}/words")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    least = _least_level(words, frequent_words)
    frequent = words.where(_level("n") >= least).toArrow()
    order = np.argsort(frequent["key"].to_numpy().view(np.uint64))
    table = spark.sparkContext.broadcast((frequent["key"].to_numpy().view(np.uint64)[order],
                                          frequent["n"].to_numpy()[order]))
    count_keys(learned, lambda: lambda texts: _pairs(texts, table.value[0])) \
        .write.parquet(f"{work}/pairs")
    counts = words.where(_level("n") < least).unionByName(spark.read.parquet(f"{work}/pairs"))
    levels = counts.agg(F.coalesce(F.sum(_level("n")), F.lit(0))).first()[0]
    parts = min(max(1, -(-levels // room)), 2 ** 16)
    _filter(counts, parts).write.parquet(f"{work}/filter")

    rows = keyed_texts(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    if parts > 1:  # every pass must see the same row numbers
        rows.write.parquet(f"{work}/rows")
        rows = spark.read.parquet(f"{work}/rows")
    for part in range(parts):
        bits = _read_part(spark.read.parquet(f"{work}/filter"), part)
        model = spark.sparkContext.broadcast(Model(bits, part, parts, total[0] + total[1] + 1))
        map_texts(rows if part == 0 else rows.select("row", "text"),
                  lambda: lambda texts: model.value.score(texts, *table.value),
                  "score double" + (", n_tokens long, n_known long, logs double, rare array<long>, "
                                    "times array<long>" if part == 0 else "")
                  ).write.parquet(f"{work}/scored/{part}")
        model.destroy()
    scored = spark.read.parquet(f"{work}/scored/0")
    if parts > 1:
        others = spark.read.parquet(*[f"{work}/scored/{part}" for part in range(1, parts)])
        scored = scored.withColumnRenamed("score", "own").join(
            others.groupBy("row").agg(F.sum("score").alias("others")), "row").withColumn(
                "score", F.col("own") + F.col("others"))
    rare = (scored.selectExpr("row", "inline(arrays_zip(rare, times))")
            .withColumnRenamed("rare", "key").join(words, "key").groupBy("row").agg(
                F.sum("times").alias("known"),
                F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more")))
    size = float(np.log10(total[0] + total[1] + 1))
    return scored.drop("rare", "times").join(rare, "row", "left").selectExpr(
        "id doc_id", "n_tokens", "n_known + coalesce(known, 0L) n_known",
        f"{total[0]}L train_tokens",
        f"logs + coalesce(more, 0D) - n_tokens * {size!r}D base_score", "score")


def _tokens(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """All tokens in a row, and the number of each text's."""
    words, counts = words_of(texts)
    return np.insert(words, np.cumsum(counts), _END), counts + 1


def _words(texts: list) -> tuple:
    return np.unique(_tokens(texts)[0], return_counts=True)


def _found(sorted_keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted array, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(asked), int), np.zeros(len(asked), bool)
    at = np.minimum(np.searchsorted(sorted_keys, asked), len(sorted_keys) - 1)
    return at, sorted_keys[at] == asked


def _part(key: np.ndarray, parts: int) -> np.ndarray:
    return (key >> _HOME) % np.uint64(parts)


def _both(first: np.ndarray, second: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Keys of pairs of words.

    A pair lies in the part of its second word, whose count its term needs too.
    Counts of frequent words are at hand everywhere, so their many pairs spread
    over all parts.
    """
    key = mix(first * _PAIR + second)
    low = (np.uint64(1) << _HOME) - np.uint64(1)
    return np.where(frequent, key, (second & ~low) | (key & low))


def _pairs(texts: list, frequent: np.ndarray) -> tuple:
    """Counts of all pairs of tokens in a row."""
    tokens, sizes = _tokens(texts)
    follows = np.ones(len(tokens), bool)
    follows[np.cumsum(sizes)[:-1]] = False
    at = np.flatnonzero(follows[1:])
    second = tokens[at + 1]
    return np.unique(_both(tokens[at], second, _found(frequent, second)[1]), return_counts=True)


def _level(count: str) -> F.Column:
    return F.expr(f"1 + cast(floor(ln({count}) / ln({_GROWTH}) + 1e-9) as int)")


def _least_level(counts: DataFrame, most: int) -> int:
    """The lowest level from which on there are no more than ``most`` entries."""
    levels = counts.groupBy(_level("n").alias("level")).count().orderBy(F.desc("level")).collect()
    least, room = 1 + max((r.level for r in levels), default=0), most
    for row in levels:  # one row per level: under 120
        if (room := room - row["count"]) < 0:
            break
        least = row.level
    return least


def _bits(key: np.ndarray, level) -> list[np.ndarray]:
    """The places in a region that stand for an n-gram at a level."""
    return [(mix(key * probe + np.uint64(7) * np.asarray(level, np.uint64)) % np.uint64(_REGION_BITS))
            .astype(np.int64) for probe in _PROBES]


def _region(key: np.ndarray) -> np.ndarray:
    return (key >> np.uint64(40)) % np.uint64(_REGIONS)


def _filter(counts: DataFrame, parts: int) -> DataFrame:
    """The filter's bytes by part and region; each region is filled by one task."""
    levels = counts.select("key", _level("n").alias("level"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regions: dict[int, np.ndarray] = {}  # by part and region in one number
        for batch in batches:
            key = batch.column(0).to_numpy().view(np.uint64)
            level = batch.column(1).to_numpy()
            region = _part(key, parts) * np.uint64(_REGIONS) + _region(key)
            for r in np.unique(region):
                bits = regions.setdefault(int(r), np.zeros(_REGION_BITS, bool))
                own, top = key[region == r], level[region == r]
                for k in range(1, int(top.max()) + 1):
                    for place in _bits(own[top >= k], k):
                        bits[place] = True
        for r, bits in regions.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([r // _REGIONS]), pa.array([r % _REGIONS]),
                 pa.array([np.packbits(bits).tobytes()])], ["part", "region", "bits"])

    home = F.shiftrightunsigned("key", 48) % parts
    region = F.shiftrightunsigned("key", 40) % _REGIONS
    return levels.repartition(64 * parts, home, region).mapInArrow(
        run, "part long, region long, bits binary")


def _read_part(regions: DataFrame, part: int) -> np.ndarray:
    found = regions.where(F.col("part") == part).toArrow()
    table = np.zeros((_REGIONS, _REGION_BITS // 8), np.uint8)
    for region, bits in zip(found["region"].to_pylist(), found["bits"]):
        table[region] = np.frombuffer(bits.as_buffer(), np.uint8)
    return table


class Model:
    """Answers counts from one part of the filter and sums the terms that lie in it."""

    def __init__(self, table: np.ndarray, part: int, parts: int, size: int):
        self.table, self.part, self.parts, self.size = table, part, parts, size

    def here(self, key: np.ndarray) -> np.ndarray:
        return _part(key, self.parts) == self.part

    def count(self, asked: np.ndarray) -> np.ndarray:
        """Quantised counts: the middle of the highest level whose every lower level is there."""
        table, level, open_ = self.table.ravel(), np.zeros(len(asked)), np.arange(len(asked))
        while len(open_):
            key = asked[open_]
            region = _region(key).astype(int) * self.table.shape[1]
            there = np.ones(len(key), bool)
            for place in _bits(key, level[open_] + 1):
                there &= (table[region + (place >> 3)] >> (7 - (place & 7))) & 1 == 1
            open_ = open_[there]
            level[open_] += 1
        low = np.ceil(_GROWTH ** (level - 1))
        return np.where(level > 0, (low + np.maximum(low, np.ceil(_GROWTH ** level) - 1)) / 2, 0)

    def score(self, texts: list, frequent_words: np.ndarray, counts: np.ndarray) -> dict:
        tokens, sizes = _tokens(texts)
        owner = np.repeat(np.arange(len(texts)), sizes)
        word, at = np.unique(tokens, return_inverse=True)
        place, frequent = _found(frequent_words, word)
        exact = np.where(frequent, counts[place] if len(counts) else 0, 0)
        here = self.here(word)
        known, asked = exact.astype(float), here & ~frequent
        known[asked] = self.count(word[asked])
        chance = (known + 1) / self.size

        # A first token has its own chance, any other (pair + trust * own) / (word before + trust).
        first = np.append(True, owner[1:] != owner[:-1])
        second = np.flatnonzero(~first)
        before, after = at[second - 1], at[second]
        terms = np.where(first, np.where(here, np.log10(chance), 0)[at], 0)
        terms[second] -= np.where(here, np.log10(known + _TRUST), 0)[before]
        pair = _both(word[before], word[after], frequent[after])
        inside = self.here(pair)
        pair, back = np.unique(pair[inside], return_inverse=True)
        second, after = second[inside], after[inside]
        together = np.minimum(self.count(pair)[back], known[after])
        terms[second] += np.log10(together + _TRUST * chance[after])
        total = lambda values: np.bincount(owner, values, len(texts))
        if self.part:  # what else is asked of a text came with the first part
            return {"score": total(terms)}

        exact = exact[at]
        rare = np.flatnonzero(~frequent[at])
        rows = np.lexsort((tokens[rare], owner[rare]))
        who, what = owner[rare][rows], tokens[rare][rows]
        new = np.flatnonzero(np.append(True, (who[1:] != who[:-1]) | (what[1:] != what[:-1]))[:len(who)])
        times = np.diff(np.append(new, len(who)))
        ends = pa.array(np.searchsorted(who[new], np.arange(len(texts) + 1)), pa.int32())
        return {"n_tokens": sizes, "n_known": total(exact > 0).astype(int),
                "logs": total(np.log10(exact + 1)), "score": total(terms),
                "rare": pa.ListArray.from_arrays(ends, pa.array(what[new].view(np.int64))),
                "times": pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))}
