"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Equal words have equal hashes on
every machine and in every run.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def keys(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=_U) * _U(0x9E3779B97F4A7C15) + _U(seed)) | _U(1)


_BYTE = keys(256, 1)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_PLACE = keys(4096, 2)
_TOGETHER = 2 ** 15   # bytes of short texts that are hashed at once
SHINGLE = 5
_ORDER = keys(SHINGLE, 3)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the text, in order."""
    return _hashes((text or "").encode("utf-8"))[1]


def words_of(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts, in order, and each text's number of words.

    Short texts are hashed together, as far as the work on them stays in a processor's cache.
    """
    found, counts, together, size = [], [], [], 0
    for i, text in enumerate(texts):
        together.append((text or "").encode("utf-8"))
        size += len(together[-1])
        if size >= _TOGETHER or i == len(texts) - 1:
            starts, hashes = _hashes(b" ".join(together))
            ends = np.cumsum([len(data) + 1 for data in together])
            counts.append(np.diff(np.searchsorted(starts, ends), prepend=0))
            found.append(hashes)
            together, size = [], 0
    return np.concatenate([np.zeros(0, _U), *found]), np.concatenate([np.zeros(0, int), *counts])


def _hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash."""
    data = np.frombuffer(text.lower(), np.uint8)
    inside = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.zeros(0, _U)
    letters = _BYTE[data[inside]]
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    longest = int(lengths.max())
    letters *= (_PLACE if longest <= len(_PLACE) else keys(longest, 2))[place]
    return starts, mix(np.add.reduceat(letters, firsts))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The sorted distinct hashes of all runs of five words.

    A shorter text has one shingle, its whole sequence; no words, no shingle.
    """
    n = len(words)
    if n == 0:
        return words
    width = min(n, SHINGLE)
    total = np.full(n - width + 1, width, _U)
    for j in range(width):
        total += words[j:n - width + 1 + j] * _ORDER[j]
    return np.unique(mix(total))
