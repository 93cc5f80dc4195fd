from __future__ import annotations

import random
from bisect import insort

import pytest

from fleetsurge.streaming.detector import History


class Cell:
    """One stored value, as a stateful operator sees it."""

    def __init__(self):
        self.value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class Cells:
    """A stored map that counts the values written to it."""

    def __init__(self):
        self.values, self.written = {}, 0

    def containsKey(self, key):
        return key in self.values

    def getValue(self, key):
        return self.values[key]

    def updateValue(self, key, value):
        self.values[key] = tuple(map(tuple, value))
        self.written += len(value[0])

    def removeKey(self, key):
        del self.values[key]


@pytest.mark.parametrize("limit", [1, 100, 300, 1000])
@pytest.mark.parametrize("late", [0, 0.05])
def test_history_equals_a_sorted_list(limit, late):
    rng = random.Random(limit)
    totals, blocks, plain, now = Cell(), Cells(), [], 0
    for _ in range(60):
        history = History(totals, blocks, limit)
        for _ in range(rng.randint(1, 40)):
            now += 10
            time = now - 5 - 10 * rng.randint(0, 50) if rng.random() < late else now
            value = rng.randint(0, 9)
            earlier = [v for t, v in plain if t < time]
            assert history.before(time) == (len(earlier), sum(earlier), sum(v * v for v in earlier))
            history.add(time, value)
            if all(t != time for t, _ in plain):
                insort(plain, (time, value))
            else:  # of two values for one time the later comes first
                plain.insert(next(i for i, (t, _) in enumerate(plain) if t == time), (time, value))
            del plain[:-limit]
        history.save()
    assert len(blocks.values) <= limit // History.BLOCK + 2


def test_a_batch_writes_its_own_windows_only():
    totals, blocks = Cell(), Cells()
    for start in range(0, 9000, 10):
        before = blocks.written
        history = History(totals, blocks, 7000)
        for time in range(start, start + 10):
            history.add(time, 1)
        history.save()
        assert blocks.written - before <= 2 * History.BLOCK
    assert History(totals, blocks, 7000).before(9000) == (7000, 7000, 7000)
