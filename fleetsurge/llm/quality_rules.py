"""Rejecting documents whose statistics are far from those of their kind.

For every language and source the minimum-covariance-determinant estimate
finds the centre and spread of the most compact half of the documents; a
document is rejected when its transformed statistics lie too far out by the
Mahalanobis distance. Junk cannot hide by being common, as the estimate never
rests on the outer half: only where most documents of a group are junk do they
count as usual. Everything is built from DataFrame functions; texts are read
once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import new_work_dir
from ..sources.tables import read_table

# The statistics that are compared, as transforms of the counts, and the least
# standard deviation each is granted: most documents have no symbol and no
# repeat at all, and a few must not make an outlier.
_MEASURES = {
    "ln((word_chars + 1) / (n_words + 1))": 0.15,
    "ln(1 + 20 * n_symbols / (n_words + 1))": 0.25,
    "ln(1 + 20 * n_dup_lines / (n_words + 1))": 0.15,
    "sqrt(n_repeat_words / (n_words + 1))": 0.12,
}
_P = len(_MEASURES)
_CORE = 0.5      # part of a group that the estimate rests on
# The inner half of a normal distribution spreads less than its inner three
# quarters, which distances are measured by: the ratio of the two variances,
# P(X6 <= q) / P(X4 <= q) for chi-squared X and the quantile q of X4 at each part.
_WIDEN = 1.4185
_STEPS = 4       # concentration steps
_SHARED = 50     # documents' weight of the language's estimate in that of a group
_SPACE = r"[\\x20\\x09-\\x0D]+"


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document of the ``documents`` table."""
    return judge(read_table(spark, data_dir, "documents"))


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules use; a null text counts as empty.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in runs of three that occur twice or more.
    """
    own = [f"`{c}`" for c in docs.columns if c != text_col]
    split = docs.select(*own, F.coalesce(docs[text_col], F.lit("")).alias("_text")).selectExpr(
        *own, f"array_remove(split(_text, '{_SPACE}'), '') _words",
        "cast(regexp_count(_text, '[#*$%&|<>]') as bigint) n_symbols",
        r"filter(split(_text, '\\n'), x -> x rlike '[^\\x20\\x09-\\x0D]') _lines")
    runs = split.selectExpr(
        *own, "cast(size(_words) as bigint) n_words", "n_symbols",
        "cast(length(array_join(_words, '')) as bigint) word_chars",
        "cast(size(_lines) - size(array_distinct(_lines)) as bigint) n_dup_lines",
        "array_sort(slice(transform(_words, (w, i) -> struct(xxhash64(w, get(_words, i + 1), "
        "get(_words, i + 2)) as run, i)), 1, greatest(size(_words) - 2, 0))) _runs")
    places = runs.selectExpr(
        *own, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "array_sort(transform(filter(_runs, (r, i) -> r.run <=> get(_runs, i - 1).run or "
        "r.run <=> get(_runs, i + 1).run), r -> r.i)) _at")
    return places.selectExpr(
        *own, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "aggregate(_at, struct(-3 as last, 0L as n), (s, at) -> struct(at as last, "
        "s.n + least(3, at - s.last) as n), s -> s.n) n_repeat_words")


def judge(docs: DataFrame, cut: float = 40.0, id_col: str = "doc_id", text_col: str = "text",
          group_cols: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Count, measure and judge every row of ``docs``.

    Returns ``doc_id``, the counts, ``base_failed`` (under 50 words, or more
    than half of them repeated), ``distance`` (squared, within language and
    source; null if ``base_failed``) and ``kept``: neither failed nor beyond
    ``cut``. Null languages and sources are groups of their own.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "quality_rules")
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"),
                       F.coalesce(docs[group_cols[0]].cast("string"), F.lit("")).alias("kind"),
                       F.coalesce(docs[group_cols[1]].cast("string"), F.lit("")).alias("origin"))
    text_counts(rows).selectExpr(
        "*", "n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed",
        *[f"{m} as x{i}" for i, m in enumerate(_MEASURES)]).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    fits = robust_fits(counts.where("not base_failed"))
    return distances(counts, fits).selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "if(base_failed, null, distance) as distance",
        f"not base_failed and coalesce(distance <= {cut}, true) as kept")


def robust_fits(rows: DataFrame) -> DataFrame:
    """Centre ``m0``.. and Cholesky factor ``l00``.. per ``kind`` and ``origin``.

    The start is the median with a common spread; each concentration step then
    refits on the half of a group nearest to the last fit.
    """
    fits = rows.groupBy("kind", "origin").agg(
        *[F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in range(_P)]) \
        .select("*", *[F.lit(1.0 * least if i == j else 0.0).alias(f"l{i}{j}")
                       for i, least in enumerate(_MEASURES.values()) for j in range(i + 1)])
    for _ in range(_STEPS):
        near = distances(rows, fits.checkpoint()).select(
            "kind", "origin", "distance", *[f"x{i}" for i in range(_P)])
        edge = near.groupBy("kind", "origin").agg(
            F.percentile_approx("distance", _CORE).alias("edge"))
        fits = _fit(near.join(edge, ["kind", "origin"]).where("distance <= edge"))
    return fits.checkpoint()


def _fit(core: DataFrame) -> DataFrame:
    sums = {f"s{i}": f"x{i}" for i in range(_P)} | {
        f"s{i}{j}": f"x{i} * x{j}" for i in range(_P) for j in range(i + 1)}
    groups = core.groupBy("kind", "origin").agg(
        F.count("*").alias("n"), *[F.expr(f"sum({x})").alias(s) for s, x in sums.items()])
    # A small group leans on all documents of its language.
    whole = "over (partition by kind)"
    means = groups.selectExpr("kind", "origin", *[
        f"({s} + {_SHARED} * sum({s}) {whole} / sum(n) {whole}) / (n + {_SHARED}) as {s}"
        for s in sums])
    fits = means.selectExpr("*", *[f"s{i} as m{i}" for i in range(_P)])
    for i, least in enumerate(_MEASURES.values()):
        for j in range(i + 1):
            rest = f"{_WIDEN} * (s{i}{j} - s{i} * s{j})" + "".join(f" - l{i}{k} * l{j}{k}" for k in range(j))
            value = f"sqrt(greatest({rest}, 0) + {least * least})" if i == j else f"({rest}) / l{j}{j}"
            fits = fits.selectExpr("*", f"{value} as l{i}{j}")
    return fits.drop(*sums)


def distances(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance to the own group's fit."""
    out = rows.join(fits, ["kind", "origin"], "left")
    for i in range(_P):
        rest = f"x{i} - m{i}" + "".join(f" - l{i}{k} * y{k}" for k in range(i))
        out = out.selectExpr("*", f"({rest}) / l{i}{i} as y{i}")
    return out.selectExpr(*[f"`{c}`" for c in rows.columns],
                          " + ".join(f"y{i} * y{i}" for i in range(_P)) + " as distance")
