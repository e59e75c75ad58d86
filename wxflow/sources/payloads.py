"""Landed weather-service responses: usable fetches, features and flat rows.

An observation fetch is *usable* when it returned HTTP 200 with a body that
parses as a JSON object. Its ``features`` array is split into one row per
element, keeping the 0-based position: later elements were applied later when
the same report appears twice in one response.

Each feature is read through a VARIANT so that JSON types survive: the flat
row gets the station id from the URL tail, the instant from strict ISO 8601
text, and each measurement rounded to 2 places when it is a JSON number. The
same pass records why a feature would make the loader fail its batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxflow.functions.ids import canonical_station_id, station_id_from_url
from wxflow.functions.jsonvalues import (
    at,
    is_json_null,
    is_number,
    number_value,
    parse_json_object,
    string_value,
    text_value,
)
from wxflow.functions.rounding import round_half_even_2dp
from wxflow.functions.timestamps import parse_iso_instant
from wxflow.schemas import MEASURE_KEYS

FETCH_COLUMNS = ["fetch_id", "request_id", "requested_id", "fetched_at"]


def spread(payloads: DataFrame) -> DataFrame:
    """Payloads in at least as many partitions as the cluster has cores.

    Parsing response bodies is the CPU-heavy step of a load. A landing folder
    of many files already gives many partitions and is left as it is; a few
    large files (a Parquet row group cannot be split) are spread round-robin
    first so that every core parses. A stream is left as its files divide it.
    """
    if payloads.isStreaming:
        return payloads
    cores = payloads.sparkSession.sparkContext.defaultParallelism
    if payloads.rdd.getNumPartitions() < cores:
        return payloads.repartition(cores)
    return payloads


def with_document(payloads: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body of a 200 response, else NULL) and ``usable``."""
    payloads = spread(payloads)
    doc = F.when(F.col("http_status") == 200, parse_json_object(F.col("body")))
    return payloads.withColumn("doc", doc).withColumn("usable", F.col("doc").isNotNull())


def fetch_error_class(http_status: Column, usable: Column) -> Column:
    """Failure label of a fetch; NULL for a usable one.

    'not_reachable' when no response came back, 'not_found' for 404,
    'unavailable' for 503, 'api_error' for any other non-200 status, and
    'bad_body' for a 200 whose body is not a JSON object.
    """
    return (
        F.when(http_status.isNull(), "not_reachable")
        .when(http_status == 404, "not_found")
        .when(http_status == 503, "unavailable")
        .when(http_status != 200, "api_error")
        .when(~usable, "bad_body")
    )


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Add ``outcome`` to landed responses that carry their ``source``.

    It is the failure label of an unusable fetch, 'empty' for 'observations'
    without any report, else 'ok'.
    """
    docs = with_document(fetches)
    features = F.try_variant_get(F.col("doc"), "$.features", "array<variant>")
    empty = (F.col("source") == "observations") & (F.coalesce(F.size(features), F.lit(0)) <= 0)
    failure = fetch_error_class(F.col("http_status"), F.col("usable"))
    return docs.withColumn("outcome", F.coalesce(failure, F.when(empty, F.lit("empty")).otherwise(F.lit("ok"))))


def parse_fetches(payloads: DataFrame) -> DataFrame:
    """One row per fetch: the fetch columns, ``http_status``, ``error``,
    ``usable`` and ``features`` (the array of report VARIANTs of a usable
    response; NULL when missing, null or not an array).

    This is the only step that parses response bodies; materialising its
    result lets every later step reuse the parse.
    """
    docs = with_document(payloads)
    features = F.try_variant_get(F.col("doc"), "$.features", "array<variant>")
    return docs.select(
        *FETCH_COLUMNS, "http_status", "error", "usable", features.alias("features")
    )


def explode_parsed(parsed: DataFrame) -> DataFrame:
    """One row per element of ``features`` (see ``parse_fetches``), in order:
    the fetch columns, ``pos`` (0-based) and ``fv`` (the feature VARIANT).

    Unusable fetches have NULL ``features`` and so give no rows; no filter is
    needed, which matters because a filter on the parsed document would be
    pushed below the parse and parse every body a second time.
    """
    return parsed.select(*FETCH_COLUMNS, F.posexplode("features").alias("pos", "fv")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def usable_only(parsed: DataFrame) -> DataFrame:
    """The rows of usable fetches, kept by a generator instead of a filter.

    A filter on ``usable`` would be pushed below the projection that parses
    the body and repeat the parse; exploding a one-element (or empty) array
    keeps the parse in one place.
    """
    cols = [c for c in parsed.columns if c != "usable"]
    keep = F.filter(F.array(F.col("usable")), lambda u: u)
    return parsed.select(*cols, F.explode(keep).alias("usable"))


def keep_parsed(rows: DataFrame, condition: Column) -> DataFrame:
    """The parsed rows that meet a condition, kept by a generator instead of a filter.

    A filter on columns such as ``reject_reason`` would be pushed below the
    projections that work them out, and repeat them for each measurement.
    """
    kept = F.explode(F.filter(F.array(condition), lambda met: met))
    return rows.select("*", kept.alias("_kept")).drop("_kept")


def explode_features(payloads: DataFrame) -> DataFrame:
    """One row per element of each usable fetch's ``features`` array.

    Columns: the fetch columns, ``pos`` (0-based) and ``fv`` (the feature as
    VARIANT). A missing, null or non-array ``features`` gives no rows.
    """
    return explode_parsed(parse_fetches(payloads))


def flatten_features(features: DataFrame) -> DataFrame:
    """Flat typed rows from exploded features, one row out per row in.

    Adds ``station_url``, ``station_id``, ``timestamp_text``,
    ``observation_timestamp``, the six rounded measurements and
    ``reject_reason``: 'missing_station' (no station id), 'bad_timestamp'
    (missing or malformed time) or 'bad_value' (a measurement object that is
    JSON null, or a value that is neither a number nor null). A missing
    measurement or a null value is fine and gives NULL.

    The work is staged in narrow projections (navigate, type, convert, round)
    so that each VARIANT path is read once per feature and the generated code
    of every stage stays small.
    """
    base = [c for c in features.columns if c != "fv"]
    # One pass over each feature's properties: every field the loader reads,
    # still as VARIANT (absent gives SQL NULL, JSON null stays a null variant).
    wanted = ["station", "timestamp"] + [key for key, _ in MEASURE_KEYS]
    shape = "struct<" + ", ".join(f"{k}: variant" for k in wanted) + ">"
    step1 = features.select(
        *base, F.try_variant_get(F.col("fv"), "$.properties", shape).alias("props")
    )
    step2 = step1.select(
        *base,
        F.col("props.station").alias("_station"),
        F.col("props.timestamp").alias("_timestamp"),
        *[F.col(f"props.{key}").alias(f"_obj_{column}") for key, column in MEASURE_KEYS],
    )
    step3 = step2.select(
        *base,
        text_value(F.col("_station")).alias("station_url"),
        string_value(F.col("_timestamp")).alias("timestamp_text"),
        *[is_json_null(F.col(f"_obj_{c}")).alias(f"_objnull_{c}") for _, c in MEASURE_KEYS],
        *[at(F.col(f"_obj_{c}"), "$.value").alias(f"_val_{c}") for _, c in MEASURE_KEYS],
    )
    step4 = step3.select(
        *base,
        "station_url",
        "timestamp_text",
        *[f"_objnull_{c}" for _, c in MEASURE_KEYS],
        *[
            F.coalesce(F.schema_of_variant(F.col(f"_val_{c}")), F.lit("ABSENT")).alias(f"_type_{c}")
            for _, c in MEASURE_KEYS
        ],
        *[F.col(f"_val_{c}") for _, c in MEASURE_KEYS],
    )
    number = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
    step5 = step4.select(
        *base,
        "station_url",
        "timestamp_text",
        *[
            F.when(F.col(f"_type_{c}").rlike(number), F.to_json(F.col(f"_val_{c}")).cast("double"))
            .alias(f"_raw_{c}")
            for _, c in MEASURE_KEYS
        ],
        *[
            (
                F.col(f"_objnull_{c}")
                | ~F.col(f"_type_{c}").rlike(number) & ~F.col(f"_type_{c}").isin("ABSENT", "VOID")
            ).alias(f"_bad_{c}")
            for _, c in MEASURE_KEYS
        ],
    )
    any_bad = F.lit(False)
    for _, c in MEASURE_KEYS:
        any_bad = any_bad | F.col(f"_bad_{c}")
    step6 = step5.select(
        *base,
        "station_url",
        station_id_from_url(F.col("station_url")).alias("station_id"),
        "timestamp_text",
        parse_iso_instant(F.col("timestamp_text")).alias("observation_timestamp"),
        *[round_half_even_2dp(F.col(f"_raw_{c}")).alias(c) for _, c in MEASURE_KEYS],
        any_bad.alias("_bad_value"),
    )
    reason = (
        F.when(F.col("station_id").isNull(), "missing_station")
        .when(F.col("observation_timestamp").isNull(), "bad_timestamp")
        .when(F.col("_bad_value"), "bad_value")
    )
    return step6.withColumn("reject_reason", reason).drop("_bad_value")


def observation_rows(payloads: DataFrame) -> DataFrame:
    """Flattened features of all usable observation fetches (see ``flatten_features``)."""
    return flatten_features(explode_features(payloads))


def measurement_values(features: DataFrame) -> DataFrame:
    """One row per feature and measurement whose value is a JSON number.

    Columns: ``fetch_id``, ``pos``, ``measure`` (the stored column name),
    ``raw_value`` and ``rounded`` (to 2 places, exact ties to even).
    """
    props = at(F.col("fv"), "$.properties")
    entries = F.array(
        *[
            F.struct(F.lit(column).alias("measure"), at(props, f"$.{key}.value").alias("val"))
            for key, column in MEASURE_KEYS
        ]
    )
    exploded = features.select("fetch_id", "pos", F.inline(entries))
    raw = number_value(F.col("val"))
    return exploded.where(is_number(F.col("val"))).select(
        "fetch_id",
        "pos",
        "measure",
        raw.alias("raw_value"),
        round_half_even_2dp(raw).alias("rounded"),
    )


def station_rows(payloads: DataFrame) -> DataFrame:
    """One dimension row per usable station-metadata fetch.

    Columns: the fetch columns, ``identifier`` (the response's own id as
    text), ``station_id`` (identifier if non-empty, else the requested id),
    ``station_name``, ``station_timezone``, ``n_coordinates``, ``longitude``,
    ``latitude`` (elements 0 and 1, unrounded) and ``valid``: false when
    ``geometry`` is JSON null or the coordinates hold fewer than two elements
    (the loader cannot read them, and both coordinates are NULL).
    """
    docs = usable_only(with_document(payloads))
    d = F.col("doc")
    props = at(d, "$.properties")
    geometry = at(d, "$.geometry")
    coords = F.try_variant_get(d, "$.geometry.coordinates", "array<variant>")
    staged = docs.select(
        *FETCH_COLUMNS,
        text_value(at(props, "$.stationIdentifier")).alias("identifier"),
        text_value(at(props, "$.name")).alias("station_name"),
        text_value(at(props, "$.timeZone")).alias("station_timezone"),
        is_json_null(geometry).alias("_geometry_null"),
        F.size(coords).alias("_n"),
        coords.alias("_coords"),
    )
    n_coordinates = F.when(F.col("_coords").isNotNull(), F.col("_n")).cast("int")
    readable = n_coordinates.isNull() | (n_coordinates >= 2)
    lon = number_value(F.get(F.col("_coords"), 0))
    lat = number_value(F.get(F.col("_coords"), 1))
    return staged.select(
        *FETCH_COLUMNS,
        "identifier",
        canonical_station_id(F.col("identifier"), F.col("requested_id")).alias("station_id"),
        "station_name",
        "station_timezone",
        n_coordinates.alias("n_coordinates"),
        F.when(readable, lon).alias("longitude"),
        F.when(readable, lat).alias("latitude"),
        (~F.col("_geometry_null") & readable).alias("valid"),
    )


def feature_counts(payloads: DataFrame) -> DataFrame:
    """Per usable observation fetch, the number of elements of ``features``."""
    parsed = usable_only(parse_fetches(payloads))
    return parsed.select(
        *FETCH_COLUMNS, F.coalesce(F.size("features"), F.lit(0)).cast("long").alias("n_features")
    ).withColumn("n_features", F.greatest(F.col("n_features"), F.lit(0)))


__all__ = [
    "FETCH_COLUMNS",
    "explode_features",
    "explode_parsed",
    "feature_counts",
    "fetch_error_class",
    "fetch_outcomes",
    "flatten_features",
    "measurement_values",
    "observation_rows",
    "parse_fetches",
    "usable_only",
    "station_rows",
    "with_document",
]
