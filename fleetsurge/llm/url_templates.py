"""Judging URLs by rules for known sites and by learned path templates for the rest.

The paths of a host form a tree. Segments that vary from page to page become
wildcards, and branches that look alike are merged, so that few templates with
many URLs remain. URLs that a rule decides label the templates; a template with
mostly blocked ones is rejected as a whole. Where a host has few labelled URLs,
its paths are judged by what the rules say about the same paths on other hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import new_work_dir
from ..sources.tables import read_table

# Host, path prefix and verdict.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))
_LEVELS = 4      # depth of the tree; what lies deeper belongs to its branch
_VARIED = 20     # children under a node from which on its rare ones are a wildcard
_RARE = 3
_PRIOR = (0.1, 2)  # expected share of blocked URLs, and its weight in URLs
_COMMON = 1000   # paths on more than one of so many of all hosts' paths go to every task


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every URL of the ``pages`` table."""
    return judge(read_table(spark, data_dir, "pages")).select(
        "page_id", "host", "path", "rule", "verdict")


def judge(pages: DataFrame, rules=RULES, reject: float = 0.5, id_col: str = "page_id",
          url_col: str = "url") -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``template``, ``blocked_share``, ``verdict``.

    A rule holds for its host and all subdomains if the path starts with the
    rule's; the longest one wins. Other URLs are blocked if the smoothed share
    of blocked ones among the labelled URLs of their template exceeds
    ``reject``; a share equal to it is allowed. The share leans on that of the
    same paths over all hosts, and this in turn on a fixed expectation. A null
    URL, or one without ``://``, has an empty host and path and forms a template
    with its like. Repeated rows are judged, and counted, one by one. Other
    columns of ``pages``, whatever their names, play no part.
    """
    rows = pages.select(pages[id_col].alias("page_id"), F.coalesce(pages[url_col], F.lit("")).alias("url"))
    parts = rows.selectExpr("page_id", r"regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 1) host",
                            r"regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', 2) path") \
        .withColumn("host", F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    segments = "filter(split(path, '/'), s -> s != '')"
    number = "regexp_replace({}, '^[0-9]+([.][a-z0-9]+)?$', '#')"
    judged = parts.select("*", _rule(rules, 0).alias("rule"), _rule(rules, 1).alias("ruled")).selectExpr(
        "*", *[f"coalesce({number.format(f'get({segments}, {d})')}, '') s{d}" for d in range(_LEVELS)])
    at = ["host", *[f"s{d}" for d in range(_LEVELS)]]
    table = new_work_dir(pages.sparkSession, "url_templates")
    judged.groupBy(*at).agg(F.count("*").alias("n"), F.count("ruled").alias("labelled"),
                            F.count_if(F.col("ruled") == "block").alias("blocked")).write.parquet(table)
    tree = _over_hosts(pages.sparkSession.read.parquet(table)).withColumn("template", F.lit(""))
    for depth in range(_LEVELS):
        # The tree is read several times in each step.
        tree = _wildcards(tree, depth).checkpoint()
        tree = _merge_alike(tree, depth).checkpoint()
    templates = tree.groupBy("host", "template").agg(_blocked_share().alias("blocked_share"))
    named = tree.select(*at, "template").join(templates, ["host", "template"])
    return judged.join(named, at).selectExpr(
        "page_id", "host", "path", "rule", "template", "blocked_share",
        f"coalesce(ruled, if(blocked_share > {reject}, 'block', 'allow')) verdict")


def _rule(rules, part: int) -> Column:
    """The longest fitting rule's name (part 0) or verdict (part 1), else null."""
    found = F.when(F.lit(False), F.lit(None).cast("string"))
    for host, path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = found.when(fits, (host + path, verdict)[part])
    return found


def _over_hosts(tree: DataFrame) -> DataFrame:
    """Add ``expected``: the smoothed share of blocked URLs among the labelled ones with this path.

    Very common paths are few and go to every task, so that no join gathers them.
    """
    path = [f"s{d}" for d in range(_LEVELS)]
    share, weight = _PRIOR
    smoothed = (F.sum("blocked") + share * weight) / (F.sum("labelled") + weight)
    # Steps of 1/1024 add up exactly in any order.
    paths = tree.groupBy(*path).agg(F.count("*").alias("hosts"),
                                    (F.round(1024 * smoothed) / 1024).alias("expected")).checkpoint()
    common = F.col("hosts") * _COMMON > tree.count()
    near = tree.join(F.broadcast(paths.where(common).drop("hosts")), path, "left")
    rest = near.where("expected is null").drop("expected").join(paths.where(~common).drop("hosts"), path)
    return near.where("expected is not null").unionByName(rest)


def _blocked_share() -> Column:
    """The share of blocked URLs among the labelled ones of a group, smoothed by the expected one."""
    weight = _PRIOR[1]
    expected = F.sum(F.col("expected") * F.col("n")) / F.sum("n")
    return (F.sum("blocked") + expected * weight) / (F.sum("labelled") + weight)


def _wildcards(tree: DataFrame, depth: int) -> DataFrame:
    """Turn the rare segments below a node with very many different ones into ``*``."""
    node, name = ["host", "template"], f"s{depth}"
    children = tree.groupBy(*node, name).agg(F.sum("n").alias("child"))
    varied = children.groupBy(*node).agg(F.count("*").alias("children"))
    wild = (children.join(varied, node).where(f"children > {_VARIED} and child < {_RARE}")
            .select(*node, name, F.lit("*").alias("wild")))
    return tree.join(wild, [*node, name], "left").withColumn(
        "step", F.coalesce("wild", name)).drop("wild")


def _merge_alike(tree: DataFrame, depth: int) -> DataFrame:
    """Merge branches of a node with a like mix of next segments and a like blocked share.

    Each branch is described by the shares of its URLs that end and that go on
    with a number, and by its blocked share; branches with the same description,
    in steps of a quarter, become one. It is named after the first of them.
    """
    branch = ["host", "template", "step"]
    following = F.col(f"s{depth + 1}") if depth + 1 < _LEVELS else F.lit("")
    share = lambda part: F.round(4 * F.sum(part) / F.sum("n"))
    looks = tree.groupBy(*branch).agg(F.array(
        share(F.when(following == "", F.col("n")).otherwise(0)),
        share(F.when(following == "#", F.col("n")).otherwise(0)),
        F.round(4 * _blocked_share())).alias("look"))
    named = looks.groupBy("host", "template", F.expr("if(step in ('', '#', '*'), step, '')").alias("sort"),
                          "look").agg(F.min("step").alias("name"))
    merged = (looks.withColumn("sort", F.expr("if(step in ('', '#', '*'), step, '')"))
              .join(named, ["host", "template", "sort", "look"]).select(*branch, "name"))
    return tree.join(merged, branch).withColumn(
        "template", F.when(F.col("name") == "", F.col("template"))
        .otherwise(F.concat_ws("/", "template", "name"))).drop("step", "name")
