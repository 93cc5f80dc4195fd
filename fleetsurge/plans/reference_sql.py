"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes the same result as the job of the same name over
tables registered as views under their names. The tests run both and compare
them. Times are handled as epoch microseconds so the SQL does not depend on
the DuckDB session time zone.
"""

from __future__ import annotations

from ..operators.anomaly import z_value
from ..schemas import EVENT_FIELDS

Z_999 = repr(z_value(99.9))
Z_99999 = repr(z_value(99.999))

_ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in EVENT_FIELDS)

# Microseconds since the epoch back to an instant.
_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"


def _ts(us: str) -> str:
    return f"({_EPOCH} + to_microseconds({us}))"


VALID_EVENTS = f"valid AS (SELECT * FROM ride_events WHERE {_ALL_PRESENT})"


def _windowed(size_us: int, source: str = "valid", name: str = "wd") -> str:
    return f"""{name} AS (
  SELECT {_ts('ws')} AS window_start, {_ts(f'ws + {size_us}')} AS window_end,
         {_ts(f'ws + {size_us} - 1')} AS window_time, zone,
         count(*) AS dropoff_count,
         CAST(trunc(sum(battery_level) / count(battery_level)) AS INTEGER) AS avg_battery_level,
         count(DISTINCT vehicle_id) AS unique_vehicles
  FROM (SELECT zone, battery_level, vehicle_id,
               (epoch_us(event_ts) // {size_us}) * {size_us} AS ws
        FROM {source} WHERE event_type = 'dropoff')
  GROUP BY zone, ws)"""


def _surges(source: str, min_training: int, max_training: int, z: str,
            keys: str = "zone") -> str:
    return f"""scored AS (
  SELECT *, count(dropoff_count) OVER w AS n, avg(dropoff_count) OVER w AS mu,
         stddev_samp(dropoff_count) OVER w AS sd
  FROM {source}
  WINDOW w AS (PARTITION BY {keys} ORDER BY window_time
               ROWS BETWEEN {max_training} PRECEDING AND 1 PRECEDING))
SELECT zone, window_time, dropoff_count, avg_battery_level, unique_vehicles,
       CAST(round(mu) AS BIGINT) AS expected_dropoffs,
       mu + {z} * sd AS upper_bound, mu - {z} * sd AS lower_bound, true AS is_surge
FROM scored
WHERE n >= {min_training} AND dropoff_count > mu + {z} * sd"""


def _scores(source: str, min_training: int, max_training: int, z: str,
            keys: str = "zone") -> str:
    return f"""scored AS (
  SELECT *, count(dropoff_count) OVER w AS n, avg(dropoff_count) OVER w AS mu,
         stddev_samp(dropoff_count) OVER w AS sd
  FROM {source}
  WINDOW w AS (PARTITION BY {keys} ORDER BY window_time
               ROWS BETWEEN {max_training} PRECEDING AND 1 PRECEDING))
SELECT zone, window_time, dropoff_count,
       CASE WHEN n >= {min_training} THEN mu END AS forecast_value,
       CASE WHEN n >= {min_training} THEN mu + {z} * sd END AS upper_bound,
       CASE WHEN n >= {min_training} THEN mu - {z} * sd END AS lower_bound,
       CASE WHEN n >= {min_training} THEN dropoff_count > mu + {z} * sd
                                      OR dropoff_count < mu - {z} * sd END AS is_anomaly
FROM scored"""


WINDOWED_DROPOFFS_SQL = f"""WITH {VALID_EVENTS}, {_windowed(300_000_000)}
SELECT * FROM wd"""

ZONE_WINDOW_ACTIVITY_SQL = f"""WITH {VALID_EVENTS}
SELECT zone, {_ts('ws')} AS window_start, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'pickup') AS pickups,
       count(*) FILTER (WHERE event_type = 'dropoff') AS dropoffs,
       count(*) FILTER (WHERE event_type NOT IN ('pickup', 'dropoff')) AS other
FROM (SELECT zone, event_type, (epoch_us(event_ts) // 300000000) * 300000000 AS ws FROM valid)
GROUP BY zone, ws"""

CLOSED_WINDOWED_DROPOFFS_SQL = f"""WITH {VALID_EVENTS}, {_windowed(300_000_000)}
SELECT * FROM wd
WHERE epoch_us(window_end) <= (SELECT epoch_us(max(event_ts)) FROM valid) - 5000000"""

ZONE_ANOMALY_SCORES_SQL = f"""WITH {VALID_EVENTS}, {_windowed(300_000_000)},
{_scores('wd', 286, 7000, Z_99999)}"""

ZONE_SURGE_DETECTION_SQL = f"""WITH {VALID_EVENTS}, {_windowed(300_000_000)},
{_surges('wd', 286, 7000, Z_999)}"""

CAPPED_HISTORY_SURGES_SQL = f"""WITH {VALID_EVENTS}, {_windowed(300_000_000)},
{_surges('wd', 100, 288, Z_999)}"""

SEASONAL_ANOMALY_SCORES_SQL = f"""WITH {VALID_EVENTS}, {_windowed(300_000_000, name='wd0')},
wd AS (SELECT *, (epoch_us(window_start) // 300000000) % 288 AS phase FROM wd0),
{_scores('wd', 7, 7000, Z_999, keys='zone, phase')}"""

_GAP_FILLED = f"""bounds AS (
  SELECT zone, min(epoch_us(window_start)) AS lo, max(epoch_us(window_start)) AS hi
  FROM wd GROUP BY zone),
grid AS (
  SELECT zone, unnest(range(lo, hi + 1, 300000000)) AS ws FROM bounds),
filled AS (
  SELECT {_ts('g.ws')} AS window_start, {_ts('g.ws + 300000000')} AS window_end,
         {_ts('g.ws + 300000000 - 1')} AS window_time, g.zone,
         coalesce(wd.dropoff_count, 0) AS dropoff_count, wd.avg_battery_level,
         coalesce(wd.unique_vehicles, 0) AS unique_vehicles
  FROM grid g LEFT JOIN wd ON wd.zone = g.zone AND epoch_us(wd.window_start) = g.ws)"""

GAP_FILLED_DROPOFFS_SQL = f"""WITH {VALID_EVENTS}, {_windowed(300_000_000)}, {_GAP_FILLED}
SELECT * FROM filled"""

GAP_FILLED_SURGE_DETECTION_SQL = f"""WITH {VALID_EVENTS}, {_windowed(300_000_000)}, {_GAP_FILLED},
{_surges('filled', 286, 7000, Z_999)}"""

HOURLY_ZONE_SURGES_SQL = f"""WITH {VALID_EVENTS}, {_windowed(3_600_000_000)},
{_surges('wd', 20, 7000, Z_999)}"""

EVENT_TYPE_SURGES_SQL = f"""WITH counts AS (
  SELECT event_type, {_ts('ws + 3600000000 - 1')} AS window_time, count(*) AS event_count
  FROM (SELECT event_type, (epoch_us(ts) // 3600000000) * 3600000000 AS ws
        FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL)
  GROUP BY event_type, ws),
scored AS (
  SELECT *, count(event_count) OVER w AS n, avg(event_count) OVER w AS mu,
         stddev_samp(event_count) OVER w AS sd
  FROM counts
  WINDOW w AS (PARTITION BY event_type ORDER BY window_time
               ROWS BETWEEN 7000 PRECEDING AND 1 PRECEDING))
SELECT event_type, window_time, event_count, CAST(round(mu) AS BIGINT) AS expected_count,
       mu + {Z_999} * sd AS upper_bound, mu - {Z_999} * sd AS lower_bound
FROM scored WHERE n >= 20 AND event_count > mu + {Z_999} * sd"""

RIDE_VIEW_SURGES_SQL = f"""WITH rides AS (
  SELECT 'z' || CAST(user_id % 8 AS VARCHAR) AS zone,
         CASE WHEN event_type IN ('click', 'view') THEN 'dropoff' ELSE 'pickup' END AS event_type,
         CAST(user_id AS VARCHAR) AS vehicle_id,
         TRY_CAST(json_extract_string(props, '$.k') AS INTEGER) AS battery_level,
         ts AS event_ts
  FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL),
{_windowed(300_000_000, source='rides')},
{_surges('wd', 286, 7000, Z_999)}"""


def _floor_div(x: str, n: int) -> str:
    return f"((({x}) - ((({x}) % {n}) + {n}) % {n}) // {n})"


_FIRST_MISSING = "CASE " + " ".join(
    f"WHEN {c} IS NULL THEN 'missing:{c}'" for c in EVENT_FIELDS) + " END"

VALIDATE_RIDE_EVENTS_SQL = f"""SELECT event_id, published_at, {_FIRST_MISSING} AS error
FROM ride_events"""

_ORIGIN_US = "epoch_us(TIMESTAMPTZ '2026-09-07 00:00:00+00')"

WINDOW_INDEX_SQL = f"""WITH {VALID_EVENTS}
SELECT event_id, event_ts,
       {_ts(f"{_ORIGIN_US} + 300000000 * {_floor_div(f'epoch_us(event_ts) - {_ORIGIN_US}', 300000000)}")} AS window_start,
       {_floor_div(f'epoch_us(event_ts) - {_ORIGIN_US}', 300000000)} AS window_index
FROM valid"""

_DAY_PART = """CASE WHEN h IN (17, 18, 19) THEN 'evening'
            WHEN h IN (20, 21, 22) THEN 'nightlife'
            WHEN h IN (23, 0, 1) THEN 'late_night'
            WHEN h IN (7, 8, 9) THEN 'morning_commute'
            WHEN h IN (11, 12, 13) THEN 'midday'
            ELSE 'off_peak' END"""

DAY_PART_LABELS_SQL = f"""WITH {VALID_EVENTS},
t AS (SELECT DISTINCT event_ts FROM valid),
h AS (SELECT event_ts, CAST(hour(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS h FROM t)
SELECT event_ts, h AS hour, {_DAY_PART} AS day_part FROM h"""

INCIDENT_SUMMARY_SQL = f"""WITH {VALID_EVENTS},
f AS (SELECT *, zone = 'Arena Quarter'
                AND event_ts >= TIMESTAMPTZ '2026-09-10 17:00:00+00'
                AND event_ts < TIMESTAMPTZ '2026-09-10 20:00:00+00' AS in_zone FROM valid)
SELECT count(*) AS total_events,
       count(*) FILTER (WHERE in_zone) AS zone_events,
       count(*) FILTER (WHERE in_zone AND event_type = 'dropoff') AS zone_dropoffs,
       coalesce(avg(battery_level) FILTER (WHERE in_zone AND event_type = 'dropoff'), 0.0)
         AS avg_dropoff_battery
FROM f"""

UNKNOWN_ZONE_EVENTS_SQL = f"""WITH {VALID_EVENTS},
named AS (
  SELECT event_id, 'zone' AS field, zone AS value FROM valid
  UNION ALL SELECT event_id, 'origin_zone', origin_zone FROM valid
  UNION ALL SELECT event_id, 'destination_zone', destination_zone FROM valid)
SELECT event_id, field, value FROM named
WHERE value NOT IN (SELECT zone FROM zones WHERE active)"""

_SURGES_ONLY = f"""WITH {VALID_EVENTS}, {_windowed(300_000_000)},
{_surges('wd', 286, 7000, Z_999)}"""

_PERCENT = """CASE WHEN expected_dropoffs <> 0
            THEN round((dropoff_count - expected_dropoffs)::DOUBLE / expected_dropoffs * 100, 1) END"""
_PERCENT_INT = """CASE WHEN expected_dropoffs <> 0
            THEN ((dropoff_count - expected_dropoffs) // expected_dropoffs) * 100 END"""

SURGE_PERCENT_SQL = f"""WITH surges AS ({_SURGES_ONLY})
SELECT zone, window_time, dropoff_count, expected_dropoffs,
       {_PERCENT} AS surge_percent, {_PERCENT_INT} AS surge_percent_int
FROM surges"""

SURGE_QUESTION_TEXT_SQL = f"""WITH surges AS ({_SURGES_ONLY}),
p AS (SELECT *, {_PERCENT} AS pct, window_time AT TIME ZONE 'UTC' AS wt,
             CAST(hour(window_time AT TIME ZONE 'UTC') AS INTEGER) AS h FROM surges)
SELECT zone, window_time,
       'Dropoff surge in ' || zone || ' at ' || strftime(wt, '%-I:%M %p')
       || ' (' || strftime(wt, '%H:%M') || ' UTC) during '
       || replace({_DAY_PART}, '_', ' ')
       || ' hours. Expected ' || expected_dropoffs || ' dropoffs, saw ' || dropoff_count
       || ' (' || coalesce(CASE WHEN pct < 0 THEN '-' ELSE '+' END || printf('%.1f', abs(pct)) || '%', 'n/a')
       || '). Mean battery of parked scooters: ' || avg_battery_level
       || '%. Which events or gatherings in ' || zone || ' could draw a crowd now?' AS question
FROM p"""

RETRIEVAL_TEXT_SQL = f"""WITH surges AS ({_SURGES_ONLY})
SELECT zone, window_time,
       'Dropoff surge in ' || zone || ' at ' || strftime(window_time AT TIME ZONE 'UTC', '%-I:%M %p')
       || '. Which events in ' || zone || ' could draw a crowd?' AS search_text
FROM surges"""

COLLAPSED_RIDE_EVENTS_SQL = f"""WITH {VALID_EVENTS}
SELECT {", ".join(EVENT_FIELDS)}, min(published_at) AS published_at, count(*) AS deliveries
FROM valid GROUP BY {", ".join(EVENT_FIELDS)}"""

ZONE_SURGE_DAILY_SUMMARY_SQL = f"""WITH surges AS ({_SURGES_ONLY})
SELECT zone, CAST(window_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS surges,
       CAST(sum(dropoff_count - expected_dropoffs) AS BIGINT) AS excess_dropoffs,
       min(avg_battery_level) AS lowest_battery
FROM surges GROUP BY zone, CAST(window_time AT TIME ZONE 'UTC' AS DATE)"""

# A vehicle's state at a time is its latest event before it; a dropoff beats a pickup.
ZONE_PARKING_LOAD_SQL = f"""WITH {VALID_EVENTS},
states AS (
  SELECT vehicle_id, event_ts, event_type, zone, battery_level,
         lead(event_ts) OVER (PARTITION BY vehicle_id ORDER BY event_ts) AS next_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id, event_ts
                                     ORDER BY event_type, zone DESC, battery_level) AS place
        FROM valid WHERE event_type IN ('dropoff', 'pickup'))
  WHERE place = 1),
ends AS (
  SELECT DISTINCT zone, dock_count, {_ts('(epoch_us(event_ts) // 300000000 + 1) * 300000000')} AS window_end
  FROM valid JOIN zones USING (zone) WHERE active)
SELECT e.zone, window_end, count(vehicle_id) AS parked_vehicles,
       count(vehicle_id) FILTER (battery_level < 30) AS low_battery, dock_count,
       greatest(count(vehicle_id) - dock_count, 0) AS over_docks
FROM ends e LEFT JOIN states s
  ON s.zone = e.zone AND event_type = 'dropoff' AND event_ts < window_end
 AND (next_ts IS NULL OR next_ts >= window_end)
GROUP BY e.zone, window_end, dock_count"""

SWAP_OUTCOME_REPORT_SQL = f"""WITH surges AS ({_SURGES_ONLY}), {VALID_EVENTS},
seen AS (
  SELECT *, {_ts('(epoch_us(event_ts) // 300000000 + 1) * 300000000 - 1')} AS window_time,
         max(event_ts) OVER (PARTITION BY vehicle_id, epoch_us(event_ts) // 300000000) AS latest
  FROM valid),
worklist AS (
  SELECT zone, window_time, vehicle_id, latest AS parked_at
  FROM surges JOIN seen USING (zone, window_time)
  WHERE event_type = 'dropoff' AND event_ts = latest
  GROUP BY zone, window_time, vehicle_id, latest HAVING min(seen.battery_level) < 30),
rides AS (
  SELECT w.zone, w.window_time, w.vehicle_id, w.parked_at,
         min({{'at': p.event_ts, 'battery': p.battery_level}}) FILTER (p.event_ts IS NOT NULL) AS ride
  FROM worklist w LEFT JOIN valid p
    ON p.vehicle_id = w.vehicle_id AND p.event_type = 'pickup' AND p.event_ts > w.parked_at
  GROUP BY ALL)
SELECT s.zone, s.window_time, count(vehicle_id) AS listed,
       count(*) FILTER (ride.battery >= 30) AS charged, count(*) FILTER (ride.battery < 30) AS still_low,
       count(vehicle_id) FILTER (ride IS NULL) AS not_ridden,
       avg(epoch_us(ride.at) - epoch_us(parked_at)) / 60e6 AS mean_wait_minutes
FROM surges s LEFT JOIN rides r ON r.zone = s.zone AND r.window_time = s.window_time
GROUP BY s.zone, s.window_time"""

SURGE_ALERT_TIMING_SQL = f"""WITH surges AS ({_SURGES_ONLY}), {VALID_EVENTS},
closing AS (
  SELECT s.zone, s.window_time, s.dropoff_count, s.upper_bound, min(published_at) AS closed_at
  FROM surges s LEFT JOIN valid v ON epoch_us(v.event_ts) >= epoch_us(s.window_time) + 1 + 5000000
  GROUP BY ALL),
counted AS (
  SELECT c.*, count(*) FILTER (published_at <= closed_at) AS n
  FROM closing c JOIN valid v
    ON v.zone = c.zone AND event_type = 'dropoff'
   AND epoch_us(event_ts) // 300000000 = epoch_us(window_time) // 300000000
  GROUP BY ALL)
SELECT zone, window_time, closed_at, (epoch_us(closed_at) - epoch_us(window_time) - 1) / 1e6 AS delay_seconds,
       seen AS counted_dropoffs, dropoff_count - seen AS missed_dropoffs, seen > upper_bound AS seen_in_time
FROM (SELECT *, CASE WHEN closed_at IS NOT NULL THEN n END AS seen FROM counted)"""
