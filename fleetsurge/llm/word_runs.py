"""Stretches of words that repeat themselves periodically, and texts without the repeats.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
the same) that is at least ``3 q`` and at least 24 words long and that no
neighbouring word continues. Runs are found on a grammar of each text: pairs of
symbols that occur twice get a rule, most frequent first, until no pair repeats.
A run that lies across the middle of a rule's words is computed once, however
often the rule is used, and then copied to all its places. What remains of the
text is halved again and again, so that every run lies across some middle.

All texts of a block go through these steps together, as numpy arrays.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .arrow import keyed_texts, map_texts

SHORTEST = 24
TIMES = 3
# A run reaches 12 words and one and a half periods to one side of any word in
# it, so the four words next to it are the same one period further.
_SIDE, _SEEN = SHORTEST // 2, 4
_AT_ONCE = 1_000_000
_PRIME = np.int64(2 ** 31 - 1)
_SCATTER = 0x9E3779B1  # odd
_BASES = (np.int64(1_103_515_245), np.int64(69_069_069))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every whole text and collapse them.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start`` as a word number from
    0, ``length`` and ``period``, by start, then period) and ``collapsed``: the
    words outside runs and of each run's first period, joined by one space. A
    word that lies in several runs is dropped if any of them drops it.

    Words are separated by ASCII white space and compared exactly. Null and
    empty texts have no words, no runs and an empty ``collapsed``. Each row is
    treated by itself, repeated ones too; other columns are ignored.
    """
    found = map_texts(
        keyed_texts(docs, id_col, text_col), lambda: _collapse,
        "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", "doc_id")


def _collapse(texts: list) -> dict:
    split = [(text or "").encode("utf-8").split() for text in texts]
    ends = np.cumsum([0] + [len(words) for words in split])
    ids, known = [], 0
    for words in split:
        numbers = dict.fromkeys(words)
        numbers = dict(zip(numbers, range(known, known + len(numbers))))
        ids.extend(map(numbers.__getitem__, words))
        known += len(numbers)
    start, end, period = find_runs(np.array(ids, np.int64), ends)
    text = np.searchsorted(ends, start, "right") - 1

    change = np.zeros(ends[-1] + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change) == 0
    collapsed = [b" ".join(compress(words, kept[first:first + len(words)]) if repeats else words)
                 for words, first, repeats in zip(split, ends, np.bincount(text, minlength=len(texts)))]
    runs = pa.StructArray.from_arrays(
        [pa.array(start - ends[text]), pa.array(end - start), pa.array(period)],
        ["start", "length", "period"])
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return {"n_words": pa.array(np.diff(ends)), "collapsed": pa.array(collapsed, pa.binary()).cast("string"),
            "runs": pa.ListArray.from_arrays(pa.array(offsets), runs)}


def find_runs(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs of a row of texts, by start, then period.

    ``words`` numbers the words, with numbers of its own for every text;
    ``ends`` holds 0 and where each text ends.
    """
    (first, middle, last), rule, (used, at) = _grammar(words, ends)
    long = last - first >= SHORTEST
    first, middle, last, rule = first[long], middle[long], last[long], rule[long]
    node, start, end, period = _across(words, first, middle, last)

    # To every place where the node's words are derived: a rule's uses, or the node's own.
    order = np.argsort(used, kind="stable")
    used, at = used[order], at[order]
    lo = np.searchsorted(used, rule[node])
    times = np.searchsorted(used, rule[node], "right") - lo
    which, place = _spread(times)
    shift = at[lo[which] + place] - first[node[which]]
    return _maximal(start[which] + shift, end[which] + shift, period[which])


def _grammar(words: np.ndarray, ends: np.ndarray):
    """Pair rules and the halves of what they leave, as places in ``words``.

    Returns first word, middle and end of each node, the node's number, and all
    uses: numbers and first words.
    """
    symbols, first = words, np.arange(len(words))
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    last = first + 1
    may_repeat = text[1:] == text[:-1]
    number = int(words.max(initial=0)) + 1
    nodes, uses = [], []
    while may_repeat.any():
        at = np.flatnonzero(may_repeat)
        pairs, pair, count = np.unique((symbols[at] << 32) | symbols[at + 1],
                                       return_inverse=True, return_counts=True)
        # Equally frequent pairs are ranked in a scattered order, so that many win at once.
        bits = len(pairs).bit_length()
        scattered = np.arange(len(pairs)) * _SCATTER & ((1 << bits) - 1)
        rank = np.zeros(len(symbols) + 1, np.int64)  # of the pair that ends at a symbol
        rank[at + 1] = np.where(count > 1, (count << bits) + scattered, 0)[pair]
        # A pair gives way to a more frequent one that shares a symbol with it.
        wins = (rank[1:-1] > 0) & (rank[1:-1] >= rank[:-2]) & (rank[1:-1] >= rank[2:])
        left = np.flatnonzero(wins)
        if not len(left):
            break
        # Of equal pairs in a row, every other one.
        new = np.diff(left, prepend=-2) != 1
        row = np.arange(len(left)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        left = left[row % 2 == 0]
        _, shown, rule = np.unique(rank[left + 1], return_index=True, return_inverse=True)
        nodes.append((first[left[shown]], first[left[shown] + 1], last[left[shown] + 1],
                      number + np.arange(len(shown))))
        uses.append((number + rule, first[left]))
        symbols, last = symbols.copy(), last.copy()
        symbols[left], last[left] = number + rule, last[left + 1]
        number += len(shown)
        # Only pairs that repeated, or with a new symbol, can repeat from now on.
        stays = np.ones(len(symbols), bool)
        stays[left + 1] = False
        fresh = np.zeros(len(symbols), bool)
        fresh[left] = True
        repeats = np.append(rank[1:-1] > 0, False)[stays]
        symbols, first, last, text, fresh = (x[stays] for x in (symbols, first, last, text, fresh))
        may_repeat = (text[1:] == text[:-1]) & (repeats[:-1] | fresh[1:] | fresh[:-1])

    # The symbol numbered r in its text is the middle of the halves that its lowest bit spans.
    begins = np.searchsorted(text, text)
    r = np.arange(len(text)) - begins
    middle = np.flatnonzero(r)
    half = r[middle] & -r[middle]
    behind = np.minimum(middle + half, np.searchsorted(text, text[middle], "right"))
    rest = (first[middle - half], first[middle], last[behind - 1], number + np.arange(len(middle)))
    nodes.append(rest)
    uses.append((rest[3], rest[0]))
    *places, rule = (np.concatenate(x) for x in zip(*nodes))
    return places, rule, tuple(np.concatenate(x) for x in zip(*uses))


def _across(words: np.ndarray, first: np.ndarray, middle: np.ndarray, last: np.ndarray):
    """The runs that lie across the middle of each node, as far as its words reach."""
    near = np.zeros(len(words) + _SEEN, np.int64)
    near[:len(words)] = words
    near = sum(near[i:len(words) + i] * (_BASES[0] * (2 * i + 1)) for i in range(_SEEN))
    same = _Sameness(words)
    found = []
    for behind in (False, True):
        room = last - middle if behind else middle - first
        room = np.where(room >= _SIDE, room * 2 // TIMES, 0)
        block = np.cumsum(room) // _AT_ONCE
        for part in np.split(np.arange(len(room)), np.flatnonzero(np.diff(block)) + 1):
            node, period = _spread(room[part])
            node, period = part[node], period + 1
            seen = middle[node] if behind else middle[node] - _SEEN
            other = seen + period if behind else seen - period
            inside = other + _SEEN <= last[node] if behind else other >= first[node]
            hit = np.flatnonzero(inside)
            hit = hit[near[seen[hit]] == near[other[hit]]]
            node, period = node[hit], period[hit]
            at = middle[node] + period if behind else middle[node]
            start = at - period - same.before(at, period, at - period - first[node])
            end = at + same.behind(at, period, last[node] - at)
            run = end - start >= np.maximum(SHORTEST, TIMES * period)
            found.append((node[run], start[run], end[run], period[run]))
    node, start, end, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((period, end, start, node))
    node, start, end, period = (x[order] for x in (node, start, end, period))
    new = _differ(node, start, end)  # of one stretch, the smallest period
    return node[new], start[new], end[new], period[new]


def _maximal(start: np.ndarray, end: np.ndarray, period: np.ndarray):
    """Without parts of longer runs of the same period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    if len(end):
        reach = np.maximum.accumulate(end + period * (end.max() + 1))
        whole = np.append(True, reach[1:] > reach[:-1])
        start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = _differ(start, end)
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _differ(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every index as often as its count says, with 0, 1, 2 and so on beside it."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)


class _Sameness:
    """How far words stay the same as those one period earlier, by prefix checksums."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for base in _BASES:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.append(powers, powers * (powers[-1] * base % _PRIME) % _PRIME)
            terms = (words + 1) * powers[:len(words)] % _PRIME
            self.sums.append(np.append(0, np.cumsum(terms)))
            self.powers.append(powers)

    def _equal(self, lo: np.ndarray, hi: np.ndarray, period: np.ndarray) -> np.ndarray:
        equal = np.ones(len(lo), bool)
        for sums, powers in zip(self.sums, self.powers):
            here = (sums[hi] - sums[lo]) % _PRIME
            earlier = (sums[hi - period] - sums[lo - period]) % _PRIME
            equal &= here == earlier * powers[period] % _PRIME
        return equal

    def behind(self, at: np.ndarray, period: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words from ``at`` on, ``most`` at most."""
        return self._longest(most, lambda n: self._equal(at, at + n, period))

    def before(self, at: np.ndarray, period: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words before ``at``, ``most`` at most."""
        return self._longest(most, lambda n: self._equal(at - n, at, period))

    @staticmethod
    def _longest(most: np.ndarray, holds) -> np.ndarray:
        least, most = np.zeros_like(most), most.copy()
        while (least < most).any():
            n = (least + most + 1) // 2
            good = holds(n)
            least, most = np.where(good, n, least), np.where(good, most, n - 1)
        return least
