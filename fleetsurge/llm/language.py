"""Language identification with unigram piece models summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, found by the
forward algorithm for many words and all languages at once.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .arrow import keyed_texts, map_texts

PIECE_FILE = "piece_bpe_32k.model"
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_STRANGE = 1e-7        # probability of a character that no piece covers
_SMOOTH = 2_000        # pieces' weight of the shared distribution in a language's own
_BASE = np.uint64(0x9E3779B97F4A7C15)


def identify_documents(spark: SparkSession, data_dir: str,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """Predict the language of the ``documents`` table.

    A quarter of the documents, by the id's checksum, is held out of the training.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs, train(docs.where(~held_out), read_pieces(tokenizer_dir)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def read_pieces(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary file's content; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        return file.read()


def train(docs: DataFrame, pieces: bytes, sample: int = 4_000, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> PieceModels:
    """Fit one piece distribution per language on at most ``sample`` documents.

    Languages get about equal parts of the sample, chosen by a hash of the id.
    Rows with a null text, language or id are left out.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"),
                       docs[lang_col].cast("string").alias("lang")) \
        .where("id is not null and text is not null and lang is not null")
    sizes = rows.groupBy("lang").count()
    chosen = (rows.select("id", "lang").join(sizes, "lang")
              .orderBy(F.expr("(xxhash64(id) / 18446744073709551616D + 0.5D) * count"), "id")
              .limit(sample).select("id").distinct())
    table = rows.join(F.broadcast(chosen), "id").orderBy("id", "lang", "text").limit(sample).toArrow()
    return PieceModels.fit(table["text"].to_pylist(), table["lang"].to_pylist(), pieces)


def identify(docs: DataFrame, models: PieceModels, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score``, the language's posterior probability.

    A text that is null or has no letter gets ``und`` and the score 0, and so do
    all texts if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return map_texts(keyed_texts(docs, id_col, text_col), lambda: shared.value.identify,
                     "lang_pred string, score double").withColumnRenamed("id", "doc_id")


class PieceModels:
    """Piece probabilities of several languages, found by a hash of the piece."""

    def __init__(self, langs: list[str], pieces: list[str], probabilities: np.ndarray):
        self.langs = langs
        self.longest = max(map(len, pieces))
        hashes = np.array([_hash(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        # The last row is for strings that are no piece.
        self.probabilities = np.vstack([probabilities[order], np.zeros(len(langs))])

    @classmethod
    def fit(cls, texts: list[str], langs: list[str], vocabulary: bytes) -> PieceModels:
        cutter = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        names = sorted(set(langs))
        counts = np.zeros((cutter.get_piece_size(), len(names)))
        for text, lang in zip(texts, langs):
            ids = cutter.encode(text.lower())
            counts[:, names.index(lang)] += np.bincount(ids, minlength=len(counts))
        usable = [i for i in range(len(counts)) if not (
            cutter.is_control(i) or cutter.is_unknown(i) or cutter.is_byte(i))]
        counts = counts[usable]
        shared = (counts.sum(axis=1, keepdims=True) + 0.1) / (counts.sum() + 0.1 * len(counts))
        return cls(names, [cutter.id_to_piece(i) for i in usable],
                   (counts + _SMOOTH * shared) / (counts.sum(axis=0) + _SMOOTH))

    def identify(self, texts: list) -> dict:
        words, owner = [], []
        for i, text in enumerate(texts):
            own = (text or "").lower().split()
            words += own
            owner.append(len(own))
        found = np.zeros((len(texts), len(self.langs)))
        if words and self.langs:
            number, distinct = pd.factorize(np.array(words, object))
            chances = self.log_chances(distinct)
            at = np.repeat(np.arange(len(texts)), owner)
            for k in range(len(self.langs)):
                found[:, k] = np.bincount(at, chances[number, k], len(texts))
        known = [bool(self.langs and text and _LETTER.search(text)) for text in texts]
        best = found.argmax(axis=1) if self.langs else [0] * len(texts)
        share = 1 / np.exp(found - found.max(axis=1, keepdims=True, initial=-np.inf)).sum(axis=1) \
            if self.langs else np.zeros(len(texts))
        return {"lang_pred": [self.langs[b] if k else UNKNOWN for b, k in zip(best, known)],
                "score": [float(s) if k else 0.0 for s, k in zip(share, known)]}

    def log_chances(self, words) -> np.ndarray:
        """Log probability of each word in each language, over all segmentations."""
        lengths = np.array([len(w) + 1 for w in words])
        out, order, start = np.zeros((len(words), len(self.langs))), np.argsort(lengths), 0
        while start < len(order):
            # Words of like length go together, in blocks of bounded size.
            end = start + max(1, 400_000 // int(lengths[order[start]]))
            end = min(end, start + int(np.searchsorted(
                lengths[order[start:]], lengths[order[start]], "right")))
            block = order[start:end]
            letters = np.frombuffer("".join("▁" + words[i] for i in block).encode("utf-32-le"),
                                    np.uint32).reshape(len(block), -1).astype(np.uint64)
            out[block] = self._forward(letters)
            start = end
        return out

    def _forward(self, letters: np.ndarray) -> np.ndarray:
        n, size = letters.shape
        chance = np.zeros((size + 1, n, len(self.langs)))
        chance[0], log = 1, np.zeros((n, len(self.langs)))
        for start in range(size):
            if start % 8 == 7:  # keeps products of small numbers in range
                ahead = chance[start:start + self.longest + 1]
                top = ahead.max(axis=0)
                ahead /= top
                log += np.log(top)
            value = np.zeros(n, np.uint64)
            for end in range(start, min(size, start + self.longest)):
                value = value * _BASE + letters[:, end] + np.uint64(1)
                at = np.searchsorted(self.hashes, value)
                at[self.hashes[np.minimum(at, len(self.hashes) - 1)] != value] = len(self.hashes)
                chance[end + 1] += chance[start] * self.probabilities[at]
                if end == start:
                    chance[end + 1] += chance[start] * _STRANGE
        return log + np.log(chance[size])


def _hash(piece: str) -> int:
    value = 0
    for letter in piece:
        value = (value * int(_BASE) + ord(letter) + 1) % 2 ** 64
    return value
