"""Ready-made jobs: each reads a folder of tables and returns one result.

Every job has the signature ``job(spark, tables_dir, **parameters)``. The
folder holds ``<table>.parquet`` datasets (see ``wxflow.sources.tables``).
Jobs that load data never touch the folder: they build a store of their own
under the session's checkpoint folder, load into it and return what it holds.

Time-dependent jobs take ``as_of``. When it is not given they use the instant
set in the session conf ``wxflow.asOf`` (ISO 8601), else ``DEFAULT_AS_OF``,
the reporting instant of the bundled sample data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow import schemas, session
from wxflow.functions.timestamps import utc_instant
from wxflow.operators import (
    climate,
    export,
    forecast,
    gaps,
    history,
    merge,
    metrics,
    monitoring,
    neighbours,
    series,
    storms,
    windows,
)
from wxflow.plans import load as load_plan
from wxflow.plans import upserts
from wxflow.schemas import MEASURES, OBSERVATION_KEY
from wxflow.sources import payloads as pl
from wxflow.sources import roster
from wxflow.sources.store import Store, store_over_tables
from wxflow.sources.tables import read_table

# The reporting instant of the sample data: a Wednesday, so the last full
# week is 2024-01-22 to 2024-01-29 and the trailing 7 days start 2024-01-24.
DEFAULT_AS_OF = _dt.datetime(2024, 1, 31, tzinfo=_dt.timezone.utc)
AS_OF_CONF = "wxflow.asOf"


def resolve_as_of(spark: SparkSession, as_of=None) -> _dt.datetime:
    """The explicit ``as_of``, else the session's ``wxflow.asOf``, else the default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    return utc_instant(as_of)


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, tables_dir, "weather_observations")


# --- metrics ---------------------------------------------------------------


def avg_temperature_last_week(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per station, the mean temperature of the last full week before ``as_of``."""
    obs = _observations(spark, tables_dir)
    return metrics.avg_temperature_last_week(obs, resolve_as_of(spark, as_of))


def max_wind_speed_change(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = 7
) -> DataFrame:
    """Per station, the largest consecutive wind-speed change from ``as_of - days`` on."""
    obs = _observations(spark, tables_dir)
    return metrics.max_wind_speed_change(obs, resolve_as_of(spark, as_of), days)


def readings_last_full_week(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The readings the weekly temperature average uses."""
    obs = _observations(spark, tables_dir)
    return metrics.readings_last_full_week(obs, resolve_as_of(spark, as_of))


def readings_trailing_days(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = 7
) -> DataFrame:
    """The readings with a wind speed from ``as_of - days`` on (no upper bound)."""
    obs = _observations(spark, tables_dir)
    return metrics.readings_trailing_days(obs, resolve_as_of(spark, as_of), days)


def consecutive_wind_changes(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = 7
) -> DataFrame:
    """Every consecutive wind-speed change of each station in the trailing window."""
    obs = _observations(spark, tables_dir)
    pairs = metrics.consecutive_changes(obs, resolve_as_of(spark, as_of), days, "wind_speed")
    return pairs.select(
        "station_id",
        "prev_observation_timestamp",
        "observation_timestamp",
        "prev_wind_speed",
        "wind_speed",
        "wind_speed_change",
    )


def top_wind_changes(
    spark: SparkSession, tables_dir: str, as_of=None, k: int = 3, days: int = 7
) -> DataFrame:
    """Per station, the ``k`` largest consecutive wind-speed changes, ranked."""
    obs = _observations(spark, tables_dir)
    return metrics.top_changes(obs, resolve_as_of(spark, as_of), k, days, "wind_speed")


def weekly_average_all_measures(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The weekly average of each of the six measurements, per station."""
    obs = _observations(spark, tables_dir)
    return metrics.weekly_average_all_measures(obs, resolve_as_of(spark, as_of))


def max_change_all_measures(
    spark: SparkSession, tables_dir: str, as_of=None, days: int = 7
) -> DataFrame:
    """The largest consecutive change of each of the six measurements, per station."""
    obs = _observations(spark, tables_dir)
    return metrics.max_change_all_measures(obs, resolve_as_of(spark, as_of), days)


def weekly_temperature_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly temperature average for every station and week of the table."""
    obs = _observations(spark, tables_dir)
    return metrics.weekly_history(obs, "temperature").select(
        "station_id",
        "week_start",
        "avg_temperature",
        "n_readings",
        "first_observation",
        "last_observation",
    )


def daily_max_wind_change_history(spark: SparkSession, tables_dir: str, days: int = 7):
    """The wind-change metric replayed at the end of every UTC day."""
    obs = _observations(spark, tables_dir)
    return metrics.daily_max_change_history(obs, "wind_speed", days)


# --- stored-table views ----------------------------------------------------


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, tables_dir, "stations")


def latest_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the latest stored observation time (the high-water mark)."""
    return monitoring.latest_observation(_observations(spark, tables_dir))


def daily_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day, stored reports and how many carry each measure."""
    return monitoring.daily_reading_counts(_observations(spark, tables_dir))


def daily_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and UTC day, readings, temperature range and mean, rainfall."""
    return monitoring.daily_station_summary(_observations(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7):
    """Per station, the longest silence between reports in the trailing window."""
    obs = _observations(spark, tables_dir)
    return monitoring.reading_gaps(obs, resolve_as_of(spark, as_of), days)


def stale_stations(
    spark: SparkSession, tables_dir: str, as_of=None, max_age_hours: float = 24
) -> DataFrame:
    """Stations with no report within ``max_age_hours`` before ``as_of``."""
    obs = _observations(spark, tables_dir)
    return monitoring.stale_stations(
        _stations(spark, tables_dir), obs, resolve_as_of(spark, as_of), max_age_hours
    )


def stations_without_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered stations that have no stored observations."""
    return monitoring.stations_without_observations(
        _stations(spark, tables_dir), _observations(spark, tables_dir)
    )


def observations_between(
    spark: SparkSession, tables_dir: str, start=None, end=None
) -> DataFrame:
    """Stored observations of all stations with ``start <= time < end``.

    Without bounds, the last full week before the reporting instant.
    """
    obs = _observations(spark, tables_dir)
    if start is None and end is None:
        start, end = metrics.last_full_week(resolve_as_of(spark, None))
    return metrics.between(obs, start, end).select(*OBSERVATION_KEY, *MEASURES)


def future_readings(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stored reports timestamped after ``as_of``."""
    obs = _observations(spark, tables_dir)
    return monitoring.future_readings(obs, resolve_as_of(spark, as_of))


def format_iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored instants rendered as ISO 8601 text with a +00:00 offset."""
    return monitoring.iso_timestamps(_observations(spark, tables_dir))


def temperature_percentiles_last_week(spark: SparkSession, tables_dir: str, as_of=None):
    """Approximate temperature percentiles per station over the last full week."""
    obs = _observations(spark, tables_dir)
    readings = metrics.readings_last_full_week(obs, resolve_as_of(spark, as_of))
    return monitoring.temperature_percentiles(readings)


def distinct_reporting_stations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per UTC day, with exact row counts."""
    return monitoring.distinct_reporting_stations_daily(_observations(spark, tables_dir))


def select_stations(spark: SparkSession, tables_dir: str, request_id=None) -> DataFrame:
    """Stored observations of the stations one load request names (exact ids).

    Without ``request_id``, the most recent request (by ``requested_at``).
    """
    session.prepare(spark)
    requests = read_table(spark, tables_dir, "load_requests")
    if request_id is None:
        chosen = requests.orderBy(F.col("requested_at").desc(), F.col("request_id").desc()).limit(1)
    else:
        chosen = requests.where(F.col("request_id") == F.lit(int(request_id)))
    ids = roster.resolve_roster(chosen).select(F.col("requested_id").alias("station_id")).distinct()
    obs = _observations(spark, tables_dir)
    return obs.join(ids, "station_id", "left_semi").select(*OBSERVATION_KEY, *MEASURES)


def export_metrics(spark: SparkSession, tables_dir: str, as_of=None, output_path=None):
    """Both metrics as JSON records, written as JSON-lines files per metric.

    Returns ``metric, station_id, record`` read back from the written files.
    """
    obs = _observations(spark, tables_dir)
    records = export.metric_records(obs, resolve_as_of(spark, as_of))
    path = output_path or session.scratch_path(spark, "metric-records")
    export.write_records(records, path)
    return export.read_records(spark, path)


# --- landed payloads -------------------------------------------------------


def _payloads(spark: SparkSession, tables_dir: str, name: str = "observation_payloads"):
    session.prepare(spark)
    return read_table(spark, tables_dir, name)


def resolve_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per requested station id of every load request."""
    session.prepare(spark)
    return roster.resolve_roster(read_table(spark, tables_dir, "load_requests"))


def explode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feature of every usable observation response, as JSON text."""
    feats = pl.explode_features(_payloads(spark, tables_dir))
    return feats.select(
        "fetch_id", "requested_id", "fetched_at", "pos", F.to_json("fv").alias("feature")
    )


def flatten_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observation feature as one flat typed row, measurements rounded."""
    rows = pl.observation_rows(_payloads(spark, tables_dir))
    return rows.select("fetch_id", "pos", *OBSERVATION_KEY, *MEASURES)


def validate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observation feature's reject reason, or NULL."""
    rows = pl.observation_rows(_payloads(spark, tables_dir))
    return rows.select("fetch_id", "pos", "reject_reason")


def station_id_from_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's station URL and the station id taken from it."""
    rows = pl.observation_rows(_payloads(spark, tables_dir))
    return rows.select("fetch_id", "pos", "station_url", "station_id")


def parse_iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's timestamp text and the UTC instant it denotes, or NULL."""
    rows = pl.observation_rows(_payloads(spark, tables_dir))
    return rows.select("fetch_id", "pos", "timestamp_text", "observation_timestamp")


def round_measurement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each numeric measurement value of the landed reports, raw and rounded."""
    return pl.measurement_values(pl.explode_features(_payloads(spark, tables_dir)))


def flatten_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable metadata response as a dimension row, with ``valid``."""
    rows = pl.station_rows(_payloads(spark, tables_dir, "station_payloads"))
    return rows.select(
        *pl.FETCH_COLUMNS,
        "station_id",
        "station_name",
        "station_timezone",
        "latitude",
        "longitude",
        "valid",
    )


def split_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable metadata response's coordinate count, longitude and latitude."""
    rows = pl.station_rows(_payloads(spark, tables_dir, "station_payloads"))
    return rows.select("fetch_id", "n_coordinates", "longitude", "latitude")


def canonical_station_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id keying each usable metadata response in the station dimension."""
    rows = pl.station_rows(_payloads(spark, tables_dir, "station_payloads"))
    return rows.select("fetch_id", "requested_id", "identifier", "station_id")


def _both_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = _payloads(spark, tables_dir).withColumn("source", F.lit("observations"))
    meta = _payloads(spark, tables_dir, "station_payloads").withColumn("source", F.lit("metadata"))
    return obs.unionByName(meta)


def classify_fetch_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each failed fetch of either kind with its failure class."""
    both = pl.with_document(_both_kinds(spark, tables_dir))
    return both.where(~F.col("usable")).select(
        "source",
        "fetch_id",
        "requested_id",
        "http_status",
        pl.fetch_error_class(F.col("http_status"), F.col("usable")).alias("error_class"),
    )


def fetch_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch counts per requested station, fetch kind and outcome."""
    outcomes = pl.fetch_outcomes(_both_kinds(spark, tables_dir))
    return outcomes.groupBy("requested_id", "source", "outcome").agg(F.count(F.lit(1)).alias("n"))


def station_id_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the requested id, the metadata identifier and the URL id disagree."""
    rows = pl.observation_rows(_payloads(spark, tables_dir))
    obs_side = rows.where(
        F.col("station_id").isNotNull() & (F.col("station_id") != F.col("requested_id"))
    ).select(
        F.lit("observation").alias("source"),
        "fetch_id",
        "pos",
        "requested_id",
        F.col("station_id").alias("found_id"),
    )
    meta = pl.station_rows(_payloads(spark, tables_dir, "station_payloads"))
    meta_side = meta.where(F.col("station_id") != F.col("requested_id")).select(
        F.lit("metadata").alias("source"),
        "fetch_id",
        F.lit(None).cast("int").alias("pos"),
        "requested_id",
        F.col("station_id").alias("found_id"),
    )
    return obs_side.unionByName(meta_side)


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid reports per requested station and reason, admitted or not."""
    rows = pl.observation_rows(_payloads(spark, tables_dir))
    return (
        rows.where(F.col("reject_reason").isNotNull())
        .groupBy("requested_id", "reject_reason")
        .agg(
            F.count(F.lit(1)).alias("n_features"),
            F.count_distinct("fetch_id").alias("n_fetches"),
        )
    )


# --- windows and admission -------------------------------------------------


def _fetch_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    fetches = _payloads(spark, tables_dir).select(*pl.FETCH_COLUMNS)
    return windows.fetch_windows(fetches, windows.marks(_observations(spark, tables_dir)))


def plan_fetch_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load request and requested station, the window the run asks for."""
    session.prepare(spark)
    requests = read_table(spark, tables_dir, "load_requests")
    ids = roster.first_requests(roster.resolve_roster(requests))
    station_marks = windows.marks(_observations(spark, tables_dir))
    return windows.request_windows(ids, requests, station_marks)


def admit_new_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features inside their fetch's window, or without a readable time."""
    rows = pl.observation_rows(_payloads(spark, tables_dir))
    admitted = windows.admit(rows, _fetch_windows(spark, tables_dir))
    return admitted.select("fetch_id", "pos", *OBSERVATION_KEY)


def late_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports a fetch carried outside its window, and whether they are stored."""
    rows = pl.observation_rows(_payloads(spark, tables_dir))
    late = windows.outside_window(rows, _fetch_windows(spark, tables_dir))
    # Probe the fact table with the short list of late keys, not the reverse.
    stored = (
        _observations(spark, tables_dir)
        .select(*OBSERVATION_KEY)
        .join(late.select(*OBSERVATION_KEY), OBSERVATION_KEY, "left_semi")
        .distinct()
    )
    flagged = late.join(stored.withColumn("stored", F.lit(True)), OBSERVATION_KEY, "left")
    return flagged.select(
        "fetch_id",
        "pos",
        *OBSERVATION_KEY,
        "side",
        F.coalesce(F.col("stored"), F.lit(False)).alias("stored"),
    )


def skip_empty_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable observation fetch: features, admitted features, skipped."""
    payloads = _payloads(spark, tables_dir)
    counts = pl.feature_counts(payloads)
    admitted = windows.admit(pl.observation_rows(payloads), _fetch_windows(spark, tables_dir))
    n_admitted = admitted.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("n_admitted"))
    joined = counts.join(n_admitted, "fetch_id", "left").withColumn(
        "n_admitted", F.coalesce(F.col("n_admitted"), F.lit(0)).cast("long")
    )
    return joined.select(
        "fetch_id",
        "requested_id",
        "n_features",
        "n_admitted",
        (F.col("n_admitted") == 0).alias("skipped"),
    )


# --- loads into a store ----------------------------------------------------


def _scratch_store(spark: SparkSession, tables_dir: str) -> Store:
    """A store of this job's own that starts from the folder's stored tables."""
    session.prepare(spark)
    return store_over_tables(spark, tables_dir, session.scratch_path(spark, "store"))


def _load(spark: SparkSession, tables_dir: str, admission: bool = True):
    store = _scratch_store(spark, tables_dir)
    result = load_plan.load(
        spark,
        store,
        _payloads(spark, tables_dir),
        _payloads(spark, tables_dir, "station_payloads"),
        admission=admission,
    )
    return store, result


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed fetch, admitting only reports newer than each mark;
    returns the resulting observation table."""
    store, _ = _load(spark, tables_dir)
    return store.observations(spark)


def replay_landed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload every landed fetch regardless of marks; returns the observation table."""
    store, _ = _load(spark, tables_dir, admission=False)
    return store.observations(spark)


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-fetch report of a load of every landed fetch."""
    store, _ = _load(spark, tables_dir)
    return store.table(spark, "run_reports").select(*schemas.RUN_REPORT.fieldNames())


def isolate_failed_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetches a load quarantined, with reasons, as written (bodies dropped)."""
    store, _ = _load(spark, tables_dir)
    return store.table(spark, "quarantine").select(*schemas.QUARANTINE.fieldNames())


def check_station_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted, otherwise valid features naming no station known after the
    metadata upsert."""
    stations = read_table(spark, tables_dir, "stations")
    obs_payloads = _payloads(spark, tables_dir)
    plan = load_plan.plan_load(
        obs_payloads,
        _payloads(spark, tables_dir, "station_payloads"),
        stations,
        windows.marks(_observations(spark, tables_dir)),
    )
    orphans = plan.features.where(F.col("reason") == "unknown_station")
    fetches = obs_payloads.select("fetch_id", "requested_id")
    return orphans.join(fetches, "fetch_id").select("fetch_id", "pos", "requested_id", "station_id")


def upsert_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every valid metadata response to the station dimension; returns it."""
    store = _scratch_store(spark, tables_dir)
    candidates = load_plan.valid_station_candidates(_payloads(spark, tables_dir, "station_payloads"))
    change = store.change(spark)
    change.replace("stations", merge.upsert_station_rows(store.stations(spark), candidates))
    change.publish()
    return store.stations(spark)


def station_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations the metadata upsert adds or alters, and which attributes change."""
    stored = _stations(spark, tables_dir)
    candidates = load_plan.valid_station_candidates(_payloads(spark, tables_dir, "station_payloads"))
    return merge.station_differences(stored, merge.upsert_station_rows(stored, candidates))


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each station's name, time zone and position, with its time of validity."""
    candidates = load_plan.valid_station_candidates(_payloads(spark, tables_dir, "station_payloads"))
    return history.station_versions(_stations(spark, tables_dir), candidates)


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, tables_dir, "observation_updates")


def upsert_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the flat observation batches to the fact table; returns the table."""
    store = _scratch_store(spark, tables_dir)
    upserts.apply_batches(spark, store, _updates(spark, tables_dir))
    return store.observations(spark)


def count_upserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation batch: accepted, rows, rows reported upserted, distinct keys."""
    updates = _updates(spark, tables_dir)
    return upserts.batch_counts(updates, _stations(spark, tables_dir))


def match_upsert_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored observation keys the accepted batches replace, with how many rows name each."""
    updates = _updates(spark, tables_dir)
    return upserts.replaced_keys(
        updates, _stations(spark, tables_dir), _observations(spark, tables_dir)
    )


def changed_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored measurements the upsert changes, with old and new values."""
    updates = _updates(spark, tables_dir)
    return upserts.changed_values(
        updates, _stations(spark, tables_dir), _observations(spark, tables_dir)
    )


def dedupe_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per observation key of the incoming batches: the one applied last."""
    return merge.dedupe_last_wins(_updates(spark, tables_dir))


def duplicate_batch_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys the incoming batches carry more than once, with differing versions."""
    return upserts.repeated_keys(_updates(spark, tables_dir))


def orphan_update_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming rows naming no stored station (exact match)."""
    return upserts.orphan_rows(_updates(spark, tables_dir), _stations(spark, tables_dir))


def implausible_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings outside physically plausible ranges, for quality review."""
    return monitoring.implausible_readings(_observations(spark, tables_dir))


def station_coverage_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and week, stored reports against the station's usual cadence."""
    return monitoring.weekly_coverage(_observations(spark, tables_dir))


# --- series, comparisons and forecasts -------------------------------------


def hourly_station_series(
    spark: SparkSession, tables_dir: str, max_gap: _dt.timedelta = _dt.timedelta(hours=3)
) -> DataFrame:
    """Each station's measurements at every full hour, bridging gaps up to ``max_gap``."""
    return series.hourly_series(_observations(spark, tables_dir), max_gap)


def neighbour_temperature_check(
    spark: SparkSession, tables_dir: str, as_of=None, radius_km: float = 500
) -> DataFrame:
    """How far each station's temperatures lie from those within ``radius_km``, over the last full week."""
    obs, stations = _observations(spark, tables_dir), _stations(spark, tables_dir)
    return neighbours.neighbour_deviations(obs, stations, resolve_as_of(spark, as_of), radius_km)


def temperature_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each active station's temperature for the 24 hours from ``as_of`` on.

    Without ``as_of``, three days before the reporting instant, so that the
    forecast can be compared with what was reported since.
    """
    if as_of is None:
        as_of = resolve_as_of(spark) - _dt.timedelta(days=3)
    return forecast.temperature_forecast(_observations(spark, tables_dir), as_of)


def temperature_map(
    spark: SparkSession, tables_dir: str, as_of=None, cell: float = 1, radius_km: float = 500
) -> DataFrame:
    """Hourly temperature maps of the last full week, in cells of ``cell`` degrees."""
    obs, stations = _observations(spark, tables_dir), _stations(spark, tables_dir)
    return neighbours.temperature_maps(obs, stations, resolve_as_of(spark, as_of), cell, radius_km)


def storm_tracks(
    spark: SparkSession, tables_dir: str, min_wind: float = 30, radius_km: float = 500, max_hours: float = 3
) -> DataFrame:
    """Storms: strong-wind readings linked through space and time, one row each."""
    obs, stations = _observations(spark, tables_dir), _stations(spark, tables_dir)
    return storms.storm_tracks(obs, stations, min_wind, radius_km, _dt.timedelta(hours=max_hours))


def monthly_climate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's highs, lows, frost days and rain by local calendar month."""
    return climate.monthly_climate(_observations(spark, tables_dir), _stations(spark, tables_dir))


def fill_missing_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates for the hours that each station's temperature series lacks."""
    return gaps.missing_temperatures(_observations(spark, tables_dir))
