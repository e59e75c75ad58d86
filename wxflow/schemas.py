"""Declared schemas for every table the library reads or writes.

Tables are always read with these schemas, so an empty or all-NULL batch keeps
its types and no job depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six measurements, as stored columns, in table order.
MEASURES = [
    "temperature",
    "dewpoint",
    "wind_speed",
    "barometric_pressure",
    "relative_humidity",
    "precipitation_last_hour",
]

# The same measurements as the keys of an observation report's properties,
# paired with the stored column each one fills.
MEASURE_KEYS = [
    ("temperature", "temperature"),
    ("dewpoint", "dewpoint"),
    ("windSpeed", "wind_speed"),
    ("barometricPressure", "barometric_pressure"),
    ("relativeHumidity", "relative_humidity"),
    ("precipitationLastHour", "precipitation_last_hour"),
]

# Station attributes that an upsert replaces, in table order.
STATION_ATTRIBUTES = ["station_name", "station_timezone", "latitude", "longitude"]

OBSERVATION_KEY = ["station_id", "observation_timestamp"]

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("station_timezone", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

WEATHER_OBSERVATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("observation_timestamp", T.TimestampType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

OBSERVATION_UPDATES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("observation_timestamp", T.TimestampType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

LOAD_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("station_ids", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

TABLES = {
    "stations": STATIONS,
    "weather_observations": WEATHER_OBSERVATIONS,
    "observation_updates": OBSERVATION_UPDATES,
    "observation_payloads": PAYLOADS,
    "station_payloads": PAYLOADS,
    "load_requests": LOAD_REQUESTS,
    "events": EVENTS,
}

# The per-fetch load report.
RUN_REPORT = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_id", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_upserted", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

# Observation fetches set aside by a load.
QUARANTINE = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("requested_id", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("bad_pos", T.IntegerType()),
        T.StructField("n_features", T.LongType()),
    ]
)

STORE_TABLES = {
    "stations": STATIONS,
    "station_marks": T.StructType([T.StructField("station_id", T.StringType()), T.StructField("mark", T.TimestampType())]),
    "station_sources": T.StructType(
        [
            T.StructField("station_id", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("fetch_id", T.LongType()),
        ]
    ),
    "current_conditions": T.StructType(
        [
            T.StructField("station_id", T.StringType()),
            T.StructField("measure", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("observation_timestamp", T.TimestampType()),
        ]
    ),
    "run_reports": T.StructType([*RUN_REPORT.fields, T.StructField("reported_at", T.TimestampType())]),
    "quarantine": T.StructType(
        [*QUARANTINE.fields, T.StructField("body", T.StringType()), T.StructField("quarantined_at", T.TimestampType())]
    ),
    "rejected_batches": T.StructType(
        [
            T.StructField("batch_id", T.LongType()),
            T.StructField("reason", T.StringType()),
            T.StructField("bad_pos", T.IntegerType()),
            T.StructField("n_bad", T.LongType()),
            T.StructField("rejected_at", T.TimestampType()),
        ]
    ),
    "rejected_rows": T.StructType([*OBSERVATION_UPDATES.fields, T.StructField("reason", T.StringType())]),
}
