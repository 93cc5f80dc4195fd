"""Schemas of the ride-event data model and of the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven ride-event fields, in declared order. All are declared NOT NULL;
# validation reports the first missing one in this order.
EVENT_FIELDS = [
    "event_id",
    "rider_email",
    "event_type",
    "zone",
    "origin_zone",
    "destination_zone",
    "vehicle_id",
    "battery_level",
    "ride_duration_minutes",
    "ride_cost",
    "event_ts",
]

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("rider_email", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("origin_zone", T.StringType()),
    T.StructField("destination_zone", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("battery_level", T.IntegerType()),
    T.StructField("ride_duration_minutes", T.DoubleType()),
    T.StructField("ride_cost", T.DoubleType()),
    T.StructField("event_ts", T.TimestampType()),
])

STRING_FIELDS = [f.name for f in EVENT_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

ANOMALY_RESULT = T.StructType([
    T.StructField("forecast_value", T.DoubleType()),
    T.StructField("upper_bound", T.DoubleType()),
    T.StructField("lower_bound", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()),
])

HIT = T.StructType([
    T.StructField("document_id", T.StringType()),
    T.StructField("chunk", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

SEARCH_RESULTS = T.ArrayType(HIT)

SURGE_COLUMNS = [
    "zone", "window_time", "dropoff_count", "avg_battery_level", "unique_vehicles",
    "expected_dropoffs", "upper_bound", "lower_bound", "is_surge",
]

WINDOWED_COLUMNS = [
    "window_start", "window_end", "window_time", "zone",
    "dropoff_count", "avg_battery_level", "unique_vehicles",
]
