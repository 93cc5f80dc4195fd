"""Knowledge-base Markdown files: scanning and front-matter preparation.

A file that starts with ``---`` and splits at its first two ``---`` into
three parts has front matter (the second part) and a body (the third part,
stripped). Otherwise the whole text is the body, unchanged. Flat
``key: value`` front-matter lines give ``document_id`` and ``title``; the id
defaults to the file stem. The chunk to embed is ``# {title}`` + blank line +
body when there is a title. One document is one chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space as Python's str.strip() treats it (ASCII white space, the
# information separators, NEL, NBSP and the Unicode space characters).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


def strip(col: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(col, rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", "")


def read_markdown(spark: SparkSession, path: str, glob: str = "*.md") -> DataFrame:
    """One row per Markdown file under ``path``: ``file_name``, ``content``, ``modified_at``."""
    files = spark.read.text(path, wholetext=True, pathGlobFilter=glob, recursiveFileLookup=True)
    return files.select(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
                        .alias("file_name"),
                        F.col("value").alias("content"),
                        F.col("_metadata.file_modification_time").alias("modified_at"))


def file_stem(file_name: Column) -> Column:
    """The file name without folders and a trailing ``.md``."""
    base = F.element_at(F.split(file_name, "/"), -1)
    return F.regexp_replace(base, r"\.md$", "")


def _front_matter_value(lines: Column, key: str) -> Column:
    """The stripped value of the last ``key: value`` line, NULL when absent or empty."""
    pairs = F.transform(
        F.filter(lines, lambda s: F.instr(s, ":") > 0),
        lambda s: F.struct(strip(F.substring_index(s, ":", 1)).alias("k"),
                           strip(F.substring(s, F.instr(s, ":") + 1, F.length(s))).alias("v")))
    last = F.try_element_at(F.filter(pairs, lambda p: p["k"] == key), F.lit(-1))
    return F.when(last["v"] != "", last["v"])


def prepare_documents(files: DataFrame, content: str = "content",
                      file_name: str = "file_name", keep: Sequence[str] = ()) -> DataFrame:
    """Split front matter from the body; derive ``document_id``, ``title`` and ``chunk``.

    Columns named in ``keep`` are passed through.
    """
    text = F.col(content)
    parts = F.split(text, "---", 3)
    framed = text.startswith("---") & (F.size(parts) == 3)
    front = F.when(framed, parts[1])
    body = F.when(framed, strip(parts[2])).otherwise(text)
    lines = F.transform(F.split(front, "\n"), lambda s: F.regexp_replace(s, "\r", ""))
    doc_id = F.coalesce(_front_matter_value(lines, "document_id"), file_stem(F.col(file_name)))
    title = _front_matter_value(lines, "title")
    staged = files.select(F.col(file_name).alias("file_name"), doc_id.alias("document_id"),
                          title.alias("title"), body.alias("_body"), *keep)
    chunk = F.when(F.col("title").isNotNull(),
                   F.concat(F.lit("# "), F.col("title"), F.lit("\n\n"), F.col("_body"))
                   ).otherwise(F.col("_body"))
    return staged.select("file_name", "document_id", "title", chunk.alias("chunk"), *keep)
