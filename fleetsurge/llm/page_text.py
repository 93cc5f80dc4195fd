"""The main text of web pages, found by where text is dense.

Markup is stripped to lines, one for each block of text. Lines of menus, forms,
notices and the like keep their place but weigh nothing, and so do lines outside
the article where a page marks one. Text lengths are summed over a sliding
window of lines: the main text begins where the sum surges and ends where it
dives to nothing. Everything between the two points is kept, short lines too.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .arrow import keyed_texts, map_texts

WINDOW = 3
# Characters in a window from which text counts as a surge; half of the page's
# densest window is enough where that is less.
SURGE = 90

# Elements that never stand inside a line of text.
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol "
    "option p pre search section select summary table tbody td textarea tfoot th thead title tr ul"
    .split())
# Elements that are not part of an article, wherever they stand.
_OTHER = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form head iframe label map math menu "
    "nav noscript object search select svg template textarea title video".split())
# Elements that hold others and are always closed, so that their ends tell where we are.
_HOLDERS = _OTHER | frozenset(
    "article blockquote center details div dl figure header main ol section span table ul".split())
# What classes, ids and roles call the parts around an article.
_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies disclaimer footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice notices pagination popup promo promoted recommended related "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe subscription "
    "toolbar widget".split())
_TALK = frozenset("comment comments disqus replies".split())
_DENIED = frozenset("has no with without".split())

_TAG = re.compile(r"""<(?:!--(?:.*?-->|.*)
    |(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*"|'[^']*')*+)>
    |(?P<open>/?[a-zA-Z])[^>]*+>?
    |[!?/][^>]*+>?)""", re.S | re.X)
# For pages with a quote that is never closed: quotes mean nothing from there on.
_PLAIN_TAG = re.compile(r"""<(?:!--(?:.*?-->|.*)
    |(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>[^>]*+)>?
    |[!?/][^>]*+>?)""", re.S | re.X)
_CODE_END = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style")}
_ATTR = re.compile(r"""(?:^|(?<=[\s"'/]))(aria-hidden|class|hidden|id|itemprop|role|style)"""
                   r"""(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s"'/]|$)""", re.I)
_UNSEEN = re.compile(r"display\s*:\s*none", re.I)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its ``n_chars`` for the ``pages`` table."""
    pages = read_table(spark, data_dir, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    return main_texts(pages, "page").select("page_id.*", "text", F.length("text").cast("long").alias("n_chars"))


def main_texts(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Return ``page_id`` and ``text``, the main text of every whole page.

    Blocks of text stand in page order with a line feed between them. Character
    references are decoded and white space inside a block becomes one space.
    Null and empty pages, and pages without text, get an empty text. Each row is
    treated by itself, repeated ones too; other columns are ignored.
    """
    found = map_texts(keyed_texts(pages, id_col, html_col),
                      lambda: lambda texts: {"text": [main_text(text or "") for text in texts]},
                      "text string")
    return found.withColumnRenamed("id", "page_id")


def main_text(html: str) -> str:
    """The main text of one page."""
    page = _Lines(html)
    if page.marked:
        lines = [(text if inside else "", len(text)) for text, _, inside in page.lines]
        kept = _between([len(text) for text, _ in lines], 1)
    else:
        lines = page.lines
        # A line that is mostly links belongs to a list of links.
        kept = _between([len(text) if 2 * linked < len(text) else 0 for text, linked, _ in lines], SURGE)
    return "\n".join(lines[i][0] for i in kept if lines[i][0])


def _between(weights: list[int], least: int) -> list[int]:
    """The lines from each surge of the window sums to the next dive."""
    total = [0, *accumulate(weights)]
    sums = [total[min(i + WINDOW, len(weights))] - total[i] for i in range(len(weights))]
    surge = min(least, (max(sums, default=0) + 1) // 2)
    kept, inside = [], False
    for i, now in enumerate(sums):
        inside = now > 0 and (inside or (weights[i] > 0 and now >= surge))
        if inside:
            kept.append(i)
    return kept


@lru_cache(10_000)
def _kind(tag: str, attrs: str) -> str:
    """What an element holds by its name and attributes."""
    values = {name.lower(): a or b or c for name, a, b, c in _ATTR.findall(attrs)}
    names = " ".join(values.get(k, "") for k in ("class", "id", "role")).lower().split()
    parts = [part for part in (re.split("[-_]+", name) for name in names) if part[0] not in _DENIED]
    words = {word for part in parts for word in part}
    if tag in ("html", "body"):
        return "text"
    if words & _TALK:
        return "comments"
    if tag in ("article", "main") or values.get("itemprop") == "articleBody":
        return "article"
    if (tag in _OTHER or words & _NAMES or "hidden" in values or values.get("aria-hidden") == "true"
            or _UNSEEN.search(values.get("style", ""))):
        return "other"
    return "header" if tag == "header" or "header" in words else "text"


class _Lines:
    """The ``lines`` of a page: text, characters of it in links, and whether it is in an article.

    Parts that are not of an article leave an empty line.
    """

    def __init__(self, html: str):
        self.lines: list[tuple[str, int, bool]] = []
        self.marked = False
        self._text: list[str] = []
        self._linked = 0
        self._mute = False  # whether the line itself is named as another part
        self._open: list[tuple[str, str, int]] = []  # holders: name, kind and the parts around it
        self._count: dict[str, int] = {}
        self._other = self._articles = self._talk = 0
        self._read(html)

    def _read(self, html: str) -> None:
        at, pattern, link = 0, _TAG, False
        while found := pattern.search(html, at):
            self._add(html[at:found.start()], link)
            at = found.end()
            if pattern is _TAG and found["open"]:
                at, pattern = found.start(), _PLAIN_TAG
                continue
            tag = (found["tag"] or "").lower()
            if tag in _BLOCKS:
                self._end_line()
            if tag == "a":
                link = not found["end"]
            elif tag == "br":
                self._add(" ", False)
            elif found["end"]:
                self._leave(tag)
            elif tag in _CODE_END:
                code = _CODE_END[tag].search(html, at)
                at = code.start() if code else len(html)
            elif tag in _HOLDERS:
                self._enter(tag, _kind(tag, found["attrs"].strip()))
            elif tag in _BLOCKS:
                self._mute = _kind(tag, found["attrs"].strip()) in ("comments", "other")
        self._add(html[at:], link)
        self._end_line()

    def _add(self, text: str, link: bool) -> None:
        if text and not self._other:
            self._text.append(unescape(text) if "&" in text else text)
            self._linked += link * len(text)

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text or self._other:
            self.lines.append(("" if self._mute else text, self._linked, self._articles > 0))
        self._text, self._linked, self._mute = [], 0, False

    def _enter(self, tag: str, kind: str) -> None:
        if (kind == "article" and self._talk) or (kind == "header" and self._articles):
            kind = "text"
        self._open.append((tag, kind, self._other))
        self._count[tag] = self._count.get(tag, 0) + 1
        if kind == "article":
            # An article never lies in a menu or notice: that was left open, or is a mere frame.
            self._other = 0
            self._articles += 1
            self.marked = True
        elif kind != "text":
            self._other += 1
            self._talk += kind == "comments"

    def _leave(self, tag: str) -> None:
        """Close the last open holder of this name, and those inside it that were left open."""
        name = None
        while self._count.get(tag) and name != tag:
            name, kind, self._other = self._open.pop()
            self._count[name] -= 1
            self._articles -= kind == "article"
            self._talk -= kind == "comments"
