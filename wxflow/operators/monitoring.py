"""Coverage and freshness views over the stored tables.

All are one scan plus one keyed aggregation (with partial aggregation before
the shuffle), except ``reading_gaps`` which reuses the bucketed consecutive
pairs; none sends a station's whole history to one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxflow.functions.rounding import cents, half_away_mean_2dp
from wxflow.functions.timestamps import (
    format_iso_instant,
    hours_between,
    seconds_between,
    utc_instant,
)
from wxflow.operators.metrics import TS, between
from wxflow.operators.pairs import consecutive_pairs, top_per_group


def latest_observation(obs: DataFrame) -> DataFrame:
    """Per station, the greatest stored timestamp: the high-water mark."""
    return obs.groupBy("station_id").agg(F.max(TS).alias("latest_observation"))


def daily_reading_counts(obs: DataFrame) -> DataFrame:
    """Per station and UTC day: rows, rows with a temperature, rows with a wind speed."""
    return obs.groupBy("station_id", F.to_date(TS).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("temperature").alias("n_temperature"),
        F.count("wind_speed").alias("n_wind_speed"),
    )


def daily_station_summary(obs: DataFrame) -> DataFrame:
    """Per station and UTC day: readings, temperature range and mean, rainfall.

    The mean is rounded half away from zero on exact hundredths, and the
    precipitation total is summed in hundredths, so neither depends on the
    order partial sums are combined in.
    """
    agg = obs.groupBy("station_id", F.to_date(TS).alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.sum(cents(F.col("temperature"))).alias("_t_cents"),
        F.count("temperature").alias("_t_n"),
        F.sum(cents(F.col("precipitation_last_hour"))).alias("_p_cents"),
    )
    return agg.select(
        "station_id",
        "day",
        "n_readings",
        "min_temperature",
        "max_temperature",
        half_away_mean_2dp("_t_cents", "_t_n").alias("avg_temperature"),
        (F.col("_p_cents").cast("double") / 100.0).alias("total_precipitation"),
    )


def reading_gaps(obs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per station, the longest silence between consecutive reports from
    ``as_of - days`` on, whatever their measurements; earliest gap among ties."""
    start = utc_instant(as_of) - _dt.timedelta(days=days)
    rows = between(obs, start, None).select("station_id", TS)
    pairs = consecutive_pairs(rows, "station_id", TS, [])
    pairs = pairs.withColumn("gap_seconds", seconds_between(F.col(TS), F.col(f"prev_{TS}")))
    top = top_per_group(pairs, ["station_id"], "gap_seconds", TS, 1)
    return top.select(
        "station_id",
        F.col(f"prev_{TS}").alias("gap_start"),
        F.col(TS).alias("gap_end"),
        "gap_seconds",
    )


def stale_stations(stations: DataFrame, obs: DataFrame, as_of, max_age_hours: float = 24):
    """Stations whose newest report is older than ``max_age_hours`` at ``as_of``,
    or that have none; ``hours_since`` is NULL for the latter."""
    t = utc_instant(as_of)
    limit = t - _dt.timedelta(hours=max_age_hours)
    latest = latest_observation(obs)
    joined = stations.select("station_id").join(latest, "station_id", "left")
    return joined.where(
        F.col("latest_observation").isNull() | (F.col("latest_observation") < F.lit(limit))
    ).select(
        "station_id",
        "latest_observation",
        hours_between(F.lit(t), F.col("latest_observation")).alias("hours_since"),
    )


def stations_without_observations(stations: DataFrame, obs: DataFrame) -> DataFrame:
    """Registered stations with no stored observation at all (exact id match).

    The fact table is first reduced to its distinct station ids (partial
    aggregation leaves one row per station per task), so only that short
    list meets the dimension.
    """
    reporting = obs.select("station_id").distinct()
    return stations.join(reporting, "station_id", "left_anti").select(
        "station_id", "station_name"
    )


def future_readings(obs: DataFrame, as_of) -> DataFrame:
    """Stored reports timestamped after ``as_of``, with how many hours ahead."""
    t = utc_instant(as_of)
    rows = obs.where(F.col(TS) > F.lit(t))
    if "obs_date" in obs.columns:
        rows = rows.where(F.col("obs_date") >= F.lit(t.date()))
    return rows.select("station_id", TS, hours_between(F.col(TS), F.lit(t)).alias("hours_ahead"))


def iso_timestamps(obs: DataFrame) -> DataFrame:
    """Each stored instant as ISO 8601 text with an explicit +00:00 offset."""
    return obs.select("station_id", TS, format_iso_instant(F.col(TS)).alias("iso_text"))


_RANK_NUDGE = 1e-9


def temperature_percentiles(
    readings: DataFrame, accuracy: int = 10000, value: str = "temperature"
) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per station.

    ``percentile_approx`` keeps a mergeable quantile sketch per station, so
    memory per group is bounded however many readings a station has. With the
    default accuracy the returned rank is within n/10000 of the exact one, and
    exact for small groups.
    """
    # The sketch ranks by ceil(q * n) in floating point, where 0.1 * 30 is just
    # above 3; a tiny downward nudge keeps the rank exact for any practical n
    # (q * n is a multiple of 0.1, far from the next integer below).
    pct = F.percentile_approx(value, [q - _RANK_NUDGE for q in (0.1, 0.5, 0.9)], accuracy)
    agg = readings.groupBy("station_id").agg(
        F.count(value).alias("n_readings"), pct.alias("_p")
    )
    return agg.select(
        "station_id",
        "n_readings",
        F.col("_p")[0].alias("p10"),
        F.col("_p")[1].alias("p50"),
        F.col("_p")[2].alias("p90"),
    )


def distinct_reporting_stations_daily(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, approximately how many distinct stations reported, and rows.

    The distinct count is a HyperLogLog++ sketch (relative standard deviation
    ``rsd``), merged across partitions; the row count is exact.
    """
    return obs.groupBy(F.to_date(TS).alias("day")).agg(
        F.approx_count_distinct("station_id", rsd).alias("n_stations"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# Physically plausible bounds of each stored measurement, in source units
# (degC, km/h, Pa, percent, mm), inclusive. Readings outside them are kept in
# the table but flagged for review.
PLAUSIBLE_RANGES = {
    "temperature": (-90.0, 60.0),
    "dewpoint": (-90.0, 60.0),
    "wind_speed": (0.0, 410.0),
    "barometric_pressure": (85000.0, 110000.0),
    "relative_humidity": (0.0, 100.0),
    "precipitation_last_hour": (0.0, 400.0),
}


def implausible_readings(obs: DataFrame, ranges: dict = PLAUSIBLE_RANGES) -> DataFrame:
    """Stored readings outside their measurement's plausible range.

    One row per (report, measurement) out of range: ``station_id,
    observation_timestamp, measure, value, low, high``. A narrow filter over
    one scan; nothing is shuffled.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(m).alias("value"),
                F.lit(lo).alias("low"),
                F.lit(hi).alias("high"),
            )
            for m, (lo, hi) in ranges.items()
        ]
    )
    stacked = obs.select("station_id", TS, F.inline(entries))
    return stacked.where(
        F.col("value").isNotNull() & ((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))
    )


def weekly_coverage(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per station and Monday-to-Monday UTC week, how many reports were stored
    against how many its usual cadence would give.

    The cadence is the station's median gap between consecutive reports over
    the whole table (a mergeable quantile sketch over the bucketed pairs), so
    one busy station costs no more than a quiet one. ``coverage`` is
    ``n_reports / expected_reports``; weeks at the ends of a station's history
    are partial and score low.
    """
    pairs = consecutive_pairs(obs.select("station_id", TS), "station_id", TS, [])
    gaps = pairs.select(
        "station_id", seconds_between(F.col(TS), F.col(f"prev_{TS}")).alias("gap")
    ).where(F.col("gap") > 0)
    cadence = gaps.groupBy("station_id").agg(
        F.percentile_approx("gap", 0.5, accuracy).alias("cadence_seconds")
    )
    week_start = F.to_date(F.date_trunc("week", F.col(TS))).alias("week_start")
    weekly = obs.groupBy("station_id", week_start).agg(F.count(F.lit(1)).alias("n_reports"))
    joined = weekly.join(cadence, "station_id", "left")
    expected = F.lit(7 * 86400.0) / F.col("cadence_seconds")
    return joined.select(
        "station_id",
        "week_start",
        "n_reports",
        "cadence_seconds",
        expected.alias("expected_reports"),
        (F.col("n_reports") / expected).alias("coverage"),
    )
