"""Running Python over whole texts inside Spark tasks.

Texts reach the workers as Arrow batches. All columns but the text pass through
untouched, so ids of any type keep their exact values, nulls included.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import ship_package

# Characters of text that one call of a text function gets at most, unless a
# single text is longer.
BLOCK_CHARS = 4_000_000


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns that text operators read, as ``id`` and ``text``.

    Taking only these keeps every other column of ``docs``, whatever its name,
    out of the way, and lets the scan skip it.
    """
    return docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))


_KEPT: dict = {}
_ASKED: set = set()


def keep(key, build: Callable[[], object]):
    """An object that a Python worker keeps from task to task.

    It goes as soon as the worker gets other work on texts, as workers live on
    and their memory would be missing there.
    """
    _ASKED.add(key)
    if key not in _KEPT:
        _KEPT[key] = build()
    return _KEPT[key]


def _prepare(make: Callable[[], Callable]) -> Callable:
    before = set(_KEPT)
    _ASKED.clear()
    function = make()
    for key in before - _ASKED:
        del _KEPT[key]
    if before != _ASKED:  # other work than before
        # Freed memory stays with the process unless Arrow and the C library are told, where they can be.
        pa.default_memory_pool().release_unused()
        getattr(ctypes.CDLL(None), "malloc_trim", lambda _: None)(0)
    return function


def map_texts(df: DataFrame, make: Callable[[], Callable[[list], dict]], fields: str,
              wanted: Callable[[pa.RecordBatch], pa.Array] | None = None) -> DataFrame:
    """Replace the column ``text`` by columns that a Python function computes from it.

    ``make`` runs once per task and returns the function; that gets a list of
    texts (``None`` for null) and returns one list or Arrow array for each
    column of ``fields``, a DDL string. Rows that are not ``wanted`` are left out
    by the same worker; a step of its own would keep a second one in memory.
    """
    ship_package(df.sparkSession)
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([f for f in df.schema.fields if f.name != "text"] + added.fields)
    types = {f.name: f.type for f in to_arrow_schema(added)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = _prepare(make)
        for batch in batches:
            if wanted:
                batch = batch.filter(wanted(batch))
            at = batch.schema.get_field_index("text")
            rest = [i for i in range(batch.num_columns) if i != at]
            for start, texts in _blocks(batch.column(at)):
                found = compute(texts)
                columns = [batch.column(i).slice(start, len(texts)) for i in rest]
                columns += [v if isinstance(v, pa.Array) else pa.array(v, types[k])
                            for k, v in ((k, found[k]) for k in types)]
                yield pa.RecordBatch.from_arrays(
                    columns, [batch.schema.names[i] for i in rest] + list(types))

    return df.mapInArrow(run, schema)


def count_keys(texts: DataFrame, make: Callable[[], Callable[[list], tuple]]) -> DataFrame:
    """Total ``n`` of every 64-bit ``key`` that a function counts in lists of texts.

    Each task sums its own counts first, so a key that every text holds is
    shuffled once per block of texts.
    """
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _prepare(make)
        for batch in batches:
            for _, block in _blocks(batch.column(0)):
                keys, n = count(block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view("int64")), pa.array(n, pa.int64())], ["key", "n"])

    found = texts.select("text").mapInArrow(run, "key long, n long")
    return found.groupBy("key").agg(F.sum("n").alias("n"))


def _blocks(column: pa.Array) -> Iterator[tuple[int, list]]:
    start, texts, chars = 0, [], 0
    for i, value in enumerate(column):
        text = value.as_py()
        if texts and chars + len(text or "") > BLOCK_CHARS:
            yield start, texts
            start, texts, chars = i, [], 0
        texts.append(text)
        chars += len(text or "")
    if texts:
        yield start, texts


def has_letter(text) -> F.Column:
    """Whether a text holds a letter of any script."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
