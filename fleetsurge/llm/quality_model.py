"""A learned quality score: histogram gradient-boosted trees over document statistics.

The trees are fitted with numpy on a bounded sample of labelled documents and
flattened into arrays, so that scoring a block of documents is a few array
operations per level.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .arrow import keyed_texts, map_texts

FEATURES = ("log_words", "word_length", "distinct_words", "same_as_before", "repeated_lines",
            "line_words", "upper", "digits", "stops", "marks", "symbols", "not_ascii")
_CLASS = np.full(256, 5)
_CLASS[128:] = 6
_CLASS[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_CLASS[[ord(c) for c in "0123456789"]] = 2
_CLASS[[ord(c) for c in ".,;:"]] = 3
_CLASS[[ord(c) for c in "!?\"'()-"]] = 4
_CLASS[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz \t\n\v\f\r"]] = 0


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ``documents`` table; a fifth of the labels is held out by the id's checksum."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score(docs, train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> Trees:
    """Fit trees on at most ``sample`` labelled documents, chosen by a hash of the id.

    Rows without an id or a label are left out. With no labelled document, or
    with one class only, every document gets the share of label 1 (or 0.5).
    """
    chosen = (labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("y"))
              .where("id is not null and y is not null")
              .orderBy(F.xxhash64("id"), "y").limit(sample))
    rows = keyed_texts(docs, id_col, text_col).join(F.broadcast(chosen), "id")
    table = map_texts(rows, lambda: _measure, "features array<double>").orderBy(
        F.xxhash64("id"), "y").limit(sample).toArrow()
    values = np.array(table["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    return Trees.fit(values, table["y"].to_numpy().astype(float))


def score(docs: DataFrame, trees: Trees, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1) for every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def make():
        return lambda texts: {"score": shared.value.predict(
            np.array(_measure(texts)["features"], float)).tolist()}

    return map_texts(keyed_texts(docs, id_col, text_col), make, "score double") \
        .withColumnRenamed("id", "doc_id")


def _measure(texts: list) -> dict:
    return {"features": [features(text or "") for text in texts]}


def features(text: str) -> list[float]:
    """The statistics of one text, in the order of ``FEATURES``."""
    data = text.encode("utf-8")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n, chars = max(1, len(words)), max(1, len(data))
    kinds = np.bincount(_CLASS, np.bincount(np.frombuffer(data, np.uint8), minlength=256), 7)
    same = sum(map(bytes.__eq__, words, words[1:]))
    return [float(np.log1p(len(words))), sum(map(len, words)) / n, len(set(words)) / n, same / n,
            1 - len(set(lines)) / max(1, len(lines)), n / max(1, len(lines)),
            *(kinds[1:] / chars).tolist()]


class Trees:
    """Boosted trees of one depth; node i of a tree has the children 2i+1 and 2i+2."""

    def __init__(self, base: float, depth: int):
        self.base, self.depth = base, depth
        self.feature = np.zeros((0, 2 ** depth - 1), int)
        self.above = np.zeros((0, 2 ** depth - 1))
        self.leaf = np.zeros((0, 2 ** depth))

    def margin(self, values: np.ndarray) -> np.ndarray:
        """Log odds of label 1, by walking all trees at once."""
        total = np.full(len(values), self.base)
        trees = np.arange(len(self.leaf))
        for start in range(0, len(values) if len(trees) else 0, 2048):
            part = values[start:start + 2048]
            rows = np.arange(len(part))[:, None]
            node = np.zeros((len(part), len(trees)), int)
            for _ in range(self.depth):
                right = part[rows, self.feature[trees, node]] > self.above[trees, node]
                node = 2 * node + 1 + right
            total[start:start + 2048] += self.leaf[trees, node - (2 ** self.depth - 1)].sum(axis=1)
        return total

    def predict(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(values)))

    @classmethod
    def fit(cls, values: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 3,
            bins: int = 32, rate: float = 0.15, leaf_weight: float = 3.0) -> Trees:
        """Boost on the logistic loss; splits are sought among quantiles of each feature."""
        share = (y.sum() + 0.5) / (len(y) + 1)
        trees = cls(float(np.log(share / (1 - share))), depth)
        if len(np.unique(y)) < 2:
            return trees
        edges = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) for v in values.T]
        binned = np.stack([np.searchsorted(e, v, "left") for e, v in zip(edges, values.T)])
        margin = np.full(len(y), trees.base)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-margin))
            slope, weight = y - p, p * (1 - p)
            node = np.zeros(len(y), int)
            feature, above = np.zeros(2 ** depth - 1, int), np.full(2 ** depth - 1, np.inf)
            for level in range(depth):
                first, n = 2 ** level - 1, 2 ** level
                gain = np.zeros((n, len(edges), bins))
                for f, b in enumerate(binned):
                    at = (node - first) * bins + b
                    g, h = (np.bincount(at, x, n * bins).reshape(n, bins).cumsum(axis=1)
                            for x in (slope, weight))
                    left, right = (g * g / (h + 1), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1))
                    enough = np.minimum(h, h[:, -1:] - h) >= leaf_weight
                    gain[:, f] = np.where(enough, left + right - g[:, -1:] ** 2 / (h[:, -1:] + 1), 0)
                for k, best in enumerate(gain.reshape(n, -1).argmax(axis=1)):
                    f, b = divmod(int(best), bins)
                    if gain[k, f, b] > 1e-9:
                        feature[first + k], above[first + k] = f, edges[f][b]
                node = 2 * node + 1 + (values[np.arange(len(y)), feature[node]] > above[node])
            at = node - (2 ** depth - 1)
            leaf = rate * np.bincount(at, slope, 2 ** depth) / (np.bincount(at, weight, 2 ** depth) + 1)
            margin += leaf[at]
            trees.feature = np.vstack([trees.feature, feature])
            trees.above, trees.leaf = np.vstack([trees.above, above]), np.vstack([trees.leaf, leaf])
        return trees
