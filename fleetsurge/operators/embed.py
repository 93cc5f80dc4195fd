"""Embedding a text column with a supplied model or the default hashing embedder.

The embedder runs as an iterator ``pandas_udf``: rows travel in Arrow
batches, the model is built once per task (one client per partition), and a
failure is recorded per row as ``error`` instead of failing the job.

The default model is feature hashing (Weinberger et al., 2009): lower-cased
runs of letters and digits are hashed with xxHash64 into ``dim`` buckets,
and the count vector is scaled to unit length. It is deterministic,
so identical texts get identical vectors on any partitioning. A text without
a letter or digit has no tokens and fails.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package, spread

DEFAULT_DIM = 1024
MODEL_ROWS = 512  # texts a model gets at once; their vectors are held together
WRONG_DIMENSION = "wrong dimension:"

EMBEDDED = T.StructType([
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("error", T.StringType()),
])

_TOKEN = re.compile(r"[^\W_]+")


class HashingEmbedder:
    """Feature hashing of letter-and-digit tokens into ``dim`` buckets."""

    def __init__(self, dim: int = DEFAULT_DIM):
        self.dim = dim

    def embed_one(self, text: str) -> np.ndarray:
        tokens = _TOKEN.findall(text.lower())
        if not tokens:
            raise ValueError("no letter or digit to embed")
        hashes = np.fromiter((xxhash.xxh64_intdigest(t.encode("utf-8")) for t in tokens),
                             dtype=np.uint64, count=len(tokens))
        buckets = (hashes % np.uint64(self.dim)).astype(np.int64)
        vec = np.bincount(buckets, minlength=self.dim).astype(np.float64)
        return (vec / np.linalg.norm(vec)).astype(np.float32)

    def embed(self, texts: list[str]) -> list[np.ndarray]:
        return [self.embed_one(t) for t in texts]


def _run_model(model, texts: pd.Series, dim: int | None) -> pd.DataFrame:
    vectors: list = [None] * len(texts)
    errors: list = [None] * len(texts)
    present = [i for i, t in enumerate(texts) if t is not None]
    for i, t in enumerate(texts):
        if t is None:
            errors[i] = "text is NULL"
    try:
        out = model.embed([texts.iloc[i] for i in present])
        results = list(zip(present, out))
    except Exception:
        results = []
        for i in present:
            try:
                results.append((i, model.embed([texts.iloc[i]])[0]))
            except Exception as exc:
                errors[i] = f"{type(exc).__name__}: {exc}"
    for i, vec in results:
        arr = np.asarray(vec, dtype=np.float32)
        if dim is not None and arr.shape != (dim,):
            errors[i] = f"{WRONG_DIMENSION} {arr.size} elements, expected {dim}"
        else:
            vectors[i] = arr
    return pd.DataFrame({"embedding": vectors, "error": errors})


def embedding_udf(model_factory: Callable[[], object] | None = None,
                  dim: int | None = DEFAULT_DIM):
    """An Arrow-batched UDF: text -> struct(embedding array<float>, error string).

    ``model_factory`` builds a model with ``embed(list[str]) -> list[vector]``;
    it is called once per task. ``dim`` is checked on every vector.
    """
    factory = model_factory or (lambda: HashingEmbedder(dim or DEFAULT_DIM))

    @F.pandas_udf(EMBEDDED)
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = factory()
        for texts in batches:
            for at in range(0, len(texts), MODEL_ROWS):
                yield _run_model(model, texts.iloc[at:at + MODEL_ROWS], dim)

    return _embed.asNondeterministic()


def embed(df: DataFrame, text: str, model_factory: Callable[[], object] | None = None,
          dim: int | None = DEFAULT_DIM, out: str = "embedding",
          error: str = "error") -> DataFrame:
    """Add ``out`` (vector or NULL) and ``error`` (NULL or the failure) for ``text``.

    The UDF is marked non-deterministic so the planner evaluates it exactly
    once per row even when later filters read its output.
    """
    ship_package(df.sparkSession)
    result = embedding_udf(model_factory, dim)(F.col(text))
    staged = spread(df).withColumn("_embedded", result)
    return (staged.withColumn(out, F.col("_embedded.embedding"))
            .withColumn(error, F.col("_embedded.error")).drop("_embedded"))


def has_letter_or_digit(text: Column) -> Column:
    """Whether the default embedder can embed the text."""
    return F.coalesce(text.rlike(r"[\p{L}\p{N}]"), F.lit(False))
