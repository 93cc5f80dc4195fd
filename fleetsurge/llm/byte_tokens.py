"""Byte-level BPE token ids of whole texts, and the texts back from the ids.

Encoding is done by the tiktoken library from a local rank file. Its pattern
engine fails on very long runs of white space, so long texts are first cut at
places where a match of the pattern is sure to end; the ids stay the same.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .arrow import keyed_texts, map_texts

RANK_FILE = "byte_bpe_50k.tiktoken"
# The pattern that the vocabulary's texts are split by.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

_LONG_TEXT = 50_000
_BREAK = regex.compile(r"(?<=\P{White_Space}) ")
_LONG_SPACE = regex.compile(r"\p{White_Space}{5000,}")


def token_digests(spark: SparkSession, data_dir: str,
                  tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and checksums of ids and decoded bytes for the ``documents`` table.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by one space) and ``decoded_sha256`` (of the bytes that the ids decode to).
    """
    ranks = read_ranks(tokenizer_dir)
    coded = decode(encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file's content; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Return ``doc_id`` and ``ids``, the token ids of each whole text.

    Strings of special tokens count as ordinary text. Null and empty texts have
    no ids. Every row is encoded by itself, repeated ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        encoder = Encoder(shared.value)

        def ids_of(texts: list) -> dict:
            ids, ends = array("i"), array("i", [0])
            for text in texts:
                for part in encoder.encode(text or ""):
                    ids.extend(part)
                ends.append(len(ids))
            return {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                    pa.array(memoryview(ids), pa.int32()))}
        return ids_of

    return map_texts(keyed_texts(docs, id_col, text_col), make, "ids array<int>") \
        .withColumnRenamed("id", "doc_id")


def decode(coded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``: the raw bytes of ``ids``, valid UTF-8 or not."""
    shared = coded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = Encoder(shared.value).plain
        for batch in batches:
            yield batch.map(lambda ids: encoding.decode_bytes(ids.tolist()))

    return coded.withColumn("decoded", decoded("ids"))


class Encoder:
    """The library's encoding of a rank file, safe for texts of any length."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, ranks.splitlines())}
        self.plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=table,
                                       special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=table,
                                       special_tokens={})

    def encode(self, text: str) -> Iterator[list[int]]:
        """The ids of a text, in one or more lists."""
        if len(text) <= _LONG_TEXT:
            yield self.plain.encode_ordinary(text)
            return
        start = 0
        for space in _LONG_SPACE.finditer(text):
            # The pattern takes a run of white space as one match, but leaves
            # the last character to the word behind it.
            end = space.end() - (space.end() < len(text))
            yield from self._cut(text[start:space.start()])
            yield self.whole.encode_ordinary(text[space.start():end])
            start = end
        yield from self._cut(text[start:])

    def _cut(self, text: str) -> Iterator[list[int]]:
        start = 0
        while found := _BREAK.search(text, start + _LONG_TEXT):
            yield self.plain.encode_ordinary(text[start:found.start()])
            start = found.start()
        yield self.plain.encode_ordinary(text[start:])
