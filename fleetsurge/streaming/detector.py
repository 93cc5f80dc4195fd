"""The anomaly detector as a stateful streaming operator.

Spark does not run window functions over a stream, so the per-key history
lives in keyed state (``transformWithStateInPandas``): the last
``max_training`` values of each key, in time order, and their running sums.
Each micro-batch brings a key's newly closed windows; they are scored in time
order against the sums with the same rule as the batch detector and appended,
and the oldest values leave. The values are kept in blocks, of which a batch
reads and writes only those at the two ends, so its cost follows the new
windows and not the history. Only a window older than the latest one makes its
key's history be read and written whole. Later rows never change an earlier
verdict, and the state is checkpointed, so a restart continues where it stopped.

The module imports nothing from this package, so the processor can be
serialised by value into the Python processes Spark starts for it.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

SURGE_SCHEMA = ("zone string, window_time timestamp, dropoff_count long, "
                "avg_battery_level int, unique_vehicles long, expected_dropoffs long, "
                "upper_bound double, lower_bound double, is_surge boolean")


def _round_half_up(x: float) -> int:
    return int(Decimal(repr(x)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


class History:
    """A key's last ``limit`` values in time order, stored in blocks with running sums."""

    BLOCK = 128

    def __init__(self, totals, blocks, limit: int):
        self._totals, self._blocks, self._limit = totals, blocks, limit
        # Values have running numbers; those from first to end are kept.
        self.first, self.end, self.s1, self.s2, self.latest = (
            totals.get() if totals.exists() else (0, 0, 0, 0, 0))
        self._read, self._changed = {}, set()

    def _block(self, number: int) -> tuple[list, list]:
        if number not in self._read:
            stored = self._blocks.getValue((number,)) if self._blocks.containsKey((number,)) else ([], [])
            self._read[number] = (list(stored[0]), list(stored[1]))
        return self._read[number]

    def _whole(self) -> tuple[list, list]:
        times, values = [], []
        for number in range(self.first // self.BLOCK, -(-self.end // self.BLOCK)):
            skip = max(self.first - number * self.BLOCK, 0)
            times += self._block(number)[0][skip:]
            values += self._block(number)[1][skip:]
        return times, values

    def before(self, time: int) -> tuple[int, int, int]:
        """Count, sum and sum of squares of the values before ``time``."""
        if self.first == self.end or time > self.latest:
            return self.end - self.first, self.s1, self.s2
        times, values = self._whole()
        values = values[:bisect_left(times, time)]
        return len(values), sum(values), sum(v * v for v in values)

    def add(self, time: int, value: int) -> None:
        later = []
        if self.first < self.end and time <= self.latest:
            # Take out what comes after the value and put it back behind it.
            times, values = self._whole()
            at = bisect_left(times, time)
            later = list(zip(times[at:], values[at:]))
            self.end = self.first + at
        for t, v in [(time, value), *later]:
            number, place = divmod(self.end, self.BLOCK)
            for column, x in zip(self._block(number), (t, v)):
                column[place:] = [x]
            self._changed.add(number)
            self.end += 1
            self.latest = t
        self.s1 += value
        self.s2 += value * value
        if self.end - self.first > self._limit:
            number, place = divmod(self.first, self.BLOCK)
            old = self._block(number)[1][place]
            self.s1 -= old
            self.s2 -= old * old
            self.first += 1

    def save(self) -> None:
        for number in self._read:
            if (number + 1) * self.BLOCK <= self.first:
                if self._blocks.containsKey((number,)):
                    self._blocks.removeKey((number,))
            elif number in self._changed:
                self._blocks.updateValue((number,), self._read[number])
        self._totals.update((self.first, self.end, self.s1, self.s2, self.latest))


class SurgeDetector(StatefulProcessor):
    """Scores each zone's closed windows against its stored history; emits surges."""

    def __init__(self, z: float, min_training: int = 286, max_training: int = 7000):
        self.z = z
        self.min_training = min_training
        self.max_training = max_training

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState(
            "totals", "first long, end long, s1 long, s2 long, latest long")
        self.blocks = handle.getMapState("blocks", "number long", "times array<long>, values array<long>")

    def handleInputRows(self, key, rows, timerValues):
        batch = pd.concat(list(rows), ignore_index=True).sort_values("window_time")
        history = History(self.totals, self.blocks, self.max_training)
        out = []
        for row in batch.itertuples(index=False):
            x, time = int(row.dropoff_count), row.window_time.value // 1000
            # A late window is held only against the windows before it.
            n, t1, t2 = history.before(time)
            if n >= self.min_training:
                # The same steps as the batch detector: exact integer sums,
                # converted to double before dividing.
                mean = float(t1) / float(n)
                var = max(float(n * t2 - t1 * t1) / (float(n) * float(n - 1)), 0.0)
                sd = math.sqrt(var)
                upper, lower = mean + self.z * sd, mean - self.z * sd
                if x > upper:
                    out.append((row.zone, row.window_time, x, row.avg_battery_level,
                                row.unique_vehicles, _round_half_up(mean), upper, lower, True))
            history.add(time, x)
        history.save()
        columns = ["zone", "window_time", "dropoff_count", "avg_battery_level",
                   "unique_vehicles", "expected_dropoffs", "upper_bound", "lower_bound",
                   "is_surge"]
        frame = pd.DataFrame(out, columns=columns)
        if len(frame):
            frame["avg_battery_level"] = frame["avg_battery_level"].astype("int32")
        yield frame

    def close(self) -> None:
        pass
