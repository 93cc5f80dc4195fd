"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; all others stay whole. Pieces are
packed online by best fit with a bounded number of open sequences: the open
ones are found through a bitset of their free space, and when too many are
open, the fullest is closed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from ..session import new_work_dir, ship_package
from ..sources.tables import read_table
from .arrow import keep, keyed_texts, map_texts

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0

# White space of Unicode. Python's own split() also takes \x1c to \x1f for it.
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_NOT_SPACE = re.compile("[\x1c-\x1f]")
# Only letters that stay one letter when normalised and lower-cased: İ does not.
_WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,;:!?*$%&#|()\"-]+)")
# Beyond these letters, lower case and composed characters can depend on each other.
_OTHER_LETTERS = re.compile("[^\0-\u024f]")
_LOWER_CASE = re.compile("[a-zß-öø-ÿ]+")
_WORD_END = "</w>"
_REMEMBERED = 700_000
_TOGETHER = 500  # words that are encoded in one call


def pack_documents(spark: SparkSession, data_dir: str,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the ``documents`` table into sequences of 2,048 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None,
                  length: int = 2048) -> DataFrame:
    """One row per piece with its place in a sequence and a checksum of its ids.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.
    """
    pieces = cut_documents(docs, read_tokenizer(tokenizer_dir), length)
    return pack(pieces.select("doc_id", "piece", "start", "length",
                              F.crc32("ids").alias("ids_crc32")), length)


def read_tokenizer(tokenizer_dir: str | None = None) -> bytes:
    """The tokenizer file's content; the folder defaults to the variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), "rb") as file:
        return file.read()


def cut_documents(docs: DataFrame, tokenizer: bytes, length: int = 2048,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with the id 0 and cut those longer than ``length``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit values). A null or
    empty text is one piece with the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        # Workers keep what the encoder learned from task to task.
        encoder = keep(shared.value, lambda: WordEncoder(shared.value))
        return lambda texts: {"ids": [encoder.encode(text or "") for text in texts]}

    coded = map_texts(keyed_texts(docs, id_col, text_col), make, "ids binary")
    return (coded.selectExpr("id doc_id", "ids all_ids", "octet_length(ids) div 4 n")
            .selectExpr("doc_id", "all_ids", "n",
                        f"explode(sequence(0, cast((n - 1) div {length} as int))) piece")
            .selectExpr("doc_id", "piece", f"cast(piece as long) * {length} start",
                        f"least({length}, n - cast(piece as long) * {length}) length",
                        f"substring(all_ids, piece * {4 * length} + 1, {4 * length}) ids"))


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    The tokenizer never joins what white space separates, so a text's ids are
    its words' ids in a row. A word of letters with marks behind it is split
    there, as the tokenizer does. New lower-case words are encoded many at a
    time, as they need no normalising, and told apart by the tokens that end a
    word.
    """

    def __init__(self, tokenizer: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        self.tokenizer = Tokenizer.from_str(tokenizer.decode("utf-8"))
        self.tokenizer.encode_special_tokens = True
        self.joined = Tokenizer.from_str(tokenizer.decode("utf-8"))
        self.joined.normalizer = normalizers.Sequence([])
        self.joined.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True

    def encode(self, text: str) -> bytes:
        if text.isascii() or not _OTHER_LETTERS.search(text):
            text = text.lower()  # as the tokenizer does; fewer words to remember
        words = _SPACE.split(text) if _NOT_SPACE.search(text) else text.split()
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        found = list(map(self.known.get, words))
        if None in found:
            self._learn({w for w, ids in zip(words, found) if ids is None})
            found = map(self.known.__getitem__, words)
        return b"".join(chain(found, [END_ID.to_bytes(4, "little")]))

    def _learn(self, words: set[str]) -> None:
        split = {w: m.groups() for w in words if (m := _WORD_AND_MARKS.fullmatch(w))}
        parts = {p for pair in split.values() for p in pair} | {w for w in words if w not in split}
        new = [p for p in parts if p not in self.known]
        letters = [p for p in new if _LOWER_CASE.fullmatch(p)]
        others = [p for p in new if not _LOWER_CASE.fullmatch(p)]
        blocks = [letters[i:i + _TOGETHER] for i in range(0, len(letters), _TOGETHER)]
        coded = self.joined.encode_batch_fast(list(map(" ".join, blocks)), add_special_tokens=False)
        for block, found in zip(blocks, coded):
            ids = np.array(found.ids, "<u4")
            ends, data = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist(), ids.tobytes()
            self.known.update((w, data[i:j]) for w, i, j in zip(block, [0, *ends], ends))
        coded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((w, np.array(c.ids, "<u4").tobytes()) for w, c in zip(others, coded))
        self.known.update((w, self.known[a] + self.known[b]) for w, (a, b) in split.items())


def pack(pieces: DataFrame, length: int = 2048, open_limit: int = 1024,
         pieces_per_task: int = 100_000) -> DataFrame:
    """Put pieces into sequences of at most ``length``, each at its ``offset``.

    Adds ``sequence_id`` and ``offset`` to the columns of ``pieces``, which must
    hold ``length``, from 1 to the limit. Tasks pack on their own; only their
    last ``open_limit`` sequences can stay less full than the rest.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    table = new_work_dir(spark, "pieces")
    pieces.write.parquet(table)
    pieces = spark.read.parquet(table)
    tasks = -(-pieces.count() // pieces_per_task)
    at = pieces.columns.index("length")
    schema = T.StructType(pieces.schema.fields + T.StructType.fromDDL(
        "sequence_id long, offset long").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFit(length, open_limit)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [packer.place(n) for n in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in places], pa.int64()),
                 pa.array([o for _, o in places], pa.int64())], schema.names)

    # A fixed order that has nothing to do with the lengths: a lost task is
    # repeated alike, and large and small pieces come mixed.
    mixed = F.xxhash64(*[c for c in pieces.columns])
    return (pieces.repartition(max(1, tasks)).sortWithinPartitions(mixed)
            .mapInArrow(run, schema))


class BestFit:
    """Online best fit with at most ``open_limit`` open bins."""

    def __init__(self, size: int, open_limit: int):
        self.size, self.limit = size, open_limit
        self.free = 0             # bit f is set if an open bin has f free
        self.bins: dict[int, list[int]] = {}  # the open bins by free space
        self.n_open = self.n_bins = 0

    def place(self, need: int) -> tuple[int, int]:
        """The number of the bin for a piece and the piece's offset there."""
        fitting = self.free >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            number = self._take(room)
        else:
            room, number = self.size, self.n_bins
            self.n_bins += 1
            if self.n_open == self.limit and need < self.size:
                self._take((self.free & -self.free).bit_length() - 1)
        if room > need:
            self.bins.setdefault(room - need, []).append(number)
            self.free |= 1 << (room - need)
            self.n_open += 1
        return number, self.size - room

    def _take(self, room: int) -> int:
        bins = self.bins[room]
        number = bins.pop()
        if not bins:
            self.free &= ~(1 << room)
        self.n_open -= 1
        return number
