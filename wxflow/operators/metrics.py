"""Per-station metrics over the observation fact table.

Two metrics are served, each generalised to any measurement column:

- **weekly average**: the plain mean over the last full Monday-to-Monday UTC
  week before ``as_of``, rounded half away from zero to 2 places on the exact
  decimal values, with the first and last reading used;
- **largest consecutive change**: among readings from ``as_of - days`` on
  (with no upper bound, so future-dated rows count), the largest absolute
  difference between a reading and the previous non-NULL one, with the pair's
  timestamps; ties go to the earliest pair.

Every function takes a DataFrame with the fact table's columns. When it also
carries the ``obs_date`` partition column, time bounds are repeated on it, so a
partitioned table is pruned to the dates involved.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxflow.functions.rounding import cents, half_away_mean_2dp, round_half_away_2dp
from wxflow.functions.timestamps import utc_instant
from wxflow.operators.pairs import consecutive_pairs, top_per_group
from wxflow.schemas import MEASURES

TS = "observation_timestamp"


def last_full_week(as_of) -> tuple[_dt.datetime, _dt.datetime]:
    """[Monday before the current week, Monday of the current week) at 00:00 UTC."""
    t = utc_instant(as_of)
    monday = _dt.datetime(t.year, t.month, t.day, tzinfo=_dt.timezone.utc) - _dt.timedelta(
        days=t.weekday()
    )
    return monday - _dt.timedelta(days=7), monday


def between(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with ``start <= ts < end`` (either bound optional), pruning dates."""
    cond = F.lit(True)
    if start is not None:
        s = utc_instant(start)
        cond = cond & (F.col(TS) >= F.lit(s))
        if "obs_date" in df.columns:
            cond = cond & (F.col("obs_date") >= F.lit(s.date()))
    if end is not None:
        e = utc_instant(end)
        cond = cond & (F.col(TS) < F.lit(e))
        if "obs_date" in df.columns:
            cond = cond & (F.col("obs_date") <= F.lit(e.date()))
    return df.where(cond)


def readings_last_full_week(obs: DataFrame, as_of, measure: str = "temperature") -> DataFrame:
    """Readings the weekly average uses: the last full week, ``measure`` not NULL."""
    start, end = last_full_week(as_of)
    return between(obs, start, end).where(F.col(measure).isNotNull()).select(
        "station_id", TS, measure
    )


def readings_trailing_days(
    obs: DataFrame, as_of, days: int = 7, measure: str = "wind_speed"
) -> DataFrame:
    """Readings from ``as_of - days`` on, with ``measure`` not NULL; no upper bound."""
    start = utc_instant(as_of) - _dt.timedelta(days=days)
    return between(obs, start, None).where(F.col(measure).isNotNull()).select(
        "station_id", TS, measure
    )


def _mean_columns(value: str, group: list[str]) -> list[Column]:
    return [
        F.sum(cents(F.col(value))).alias("_sum_cents"),
        F.count(value).alias("n_readings"),
        F.min(TS).alias("first_observation"),
        F.max(TS).alias("last_observation"),
    ]


def rounded_means(rows: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """Mean of 2-place ``value`` per group, rounded half away from zero exactly.

    The hundredths are summed as integers (exact in any order, so partial
    aggregation before the shuffle is safe) and divided with integer
    arithmetic. Also returns ``n_readings`` and the first and last timestamp.
    """
    agg = rows.groupBy(*group).agg(*_mean_columns(value, group))
    return agg.select(
        *group,
        half_away_mean_2dp("_sum_cents", "n_readings").alias(out),
        "n_readings",
        "first_observation",
        "last_observation",
    )


def weekly_average(obs: DataFrame, as_of, measure: str = "temperature") -> DataFrame:
    """The weekly-average metric for one measurement, one row per station."""
    rows = readings_last_full_week(obs, as_of, measure)
    return rounded_means(rows, ["station_id"], measure, f"avg_{measure}")


def avg_temperature_last_week(obs: DataFrame, as_of) -> DataFrame:
    """Metric 1: ``station_id, avg_temperature, first_observation, last_observation``."""
    return weekly_average(obs, as_of, "temperature").select(
        "station_id", "avg_temperature", "first_observation", "last_observation"
    )


def unpivot_measures(df: DataFrame, keep: list[str], measures=MEASURES) -> DataFrame:
    """One row per input row and non-NULL measurement: ``keep``, measure, value."""
    stacked = df.select(
        *keep,
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]
            )
        ),
    )
    return stacked.where(F.col("value").isNotNull())


def weekly_average_all_measures(obs: DataFrame, as_of) -> DataFrame:
    """The weekly average of each of the six measurements, per station."""
    start, end = last_full_week(as_of)
    rows = unpivot_measures(between(obs, start, end), ["station_id", TS])
    means = rounded_means(rows, ["station_id", "measure"], "value", "avg_value")
    return means.select(
        "station_id", "measure", "avg_value", "n_readings", "first_observation", "last_observation"
    )


def weekly_history(obs: DataFrame, measure: str = "temperature") -> DataFrame:
    """The weekly average for every station and every Monday-to-Monday week."""
    rows = obs.where(F.col(measure).isNotNull()).withColumn(
        "week_start", F.to_date(F.date_trunc("week", F.col(TS)))
    )
    return rounded_means(rows, ["station_id", "week_start"], measure, f"avg_{measure}")


def consecutive_changes(
    obs: DataFrame, as_of, days: int = 7, measure: str = "wind_speed", tiebreak: str | None = None
) -> DataFrame:
    """Every pair of consecutive readings in the trailing window, with its change.

    Columns: ``station_id, prev_observation_timestamp, observation_timestamp,
    prev_<measure>, <measure>, <measure>_change`` (absolute, unrounded).
    """
    cols = ["station_id", TS, measure] + ([tiebreak] if tiebreak else [])
    start = utc_instant(as_of) - _dt.timedelta(days=days)
    rows = between(obs, start, None).where(F.col(measure).isNotNull()).select(*cols)
    pairs = consecutive_pairs(rows, "station_id", TS, [measure], tiebreak=tiebreak)
    return pairs.withColumn(
        f"{measure}_change", F.abs(F.col(measure) - F.col(f"prev_{measure}"))
    )


def largest_change(
    obs: DataFrame, as_of, days: int = 7, measure: str = "wind_speed", tiebreak: str | None = None
) -> DataFrame:
    """The largest-change metric for one measurement, one row per station.

    The winner is ranked on the unrounded change, earliest pair first among
    ties, and reported rounded half away from zero to 2 places.
    """
    pairs = consecutive_changes(obs, as_of, days, measure, tiebreak)
    top = top_per_group(pairs, ["station_id"], f"{measure}_change", TS, 1, tiebreak)
    return top.select(
        "station_id",
        round_half_away_2dp(F.col(f"{measure}_change")).alias(f"max_{measure}_change"),
        F.col(f"prev_{TS}").alias("first_observation"),
        F.col(TS).alias("last_observation"),
    )


def max_wind_speed_change(obs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Metric 2: ``station_id, max_wind_speed_change, first_observation, last_observation``."""
    return largest_change(obs, as_of, days, "wind_speed")


def top_changes(obs: DataFrame, as_of, k: int = 3, days: int = 7, measure: str = "wind_speed"):
    """The ``k`` largest consecutive changes per station, ranked from 1."""
    pairs = consecutive_changes(obs, as_of, days, measure)
    top = top_per_group(pairs, ["station_id"], f"{measure}_change", TS, k)
    return top.select(
        "station_id", "rank", f"prev_{TS}", TS, f"{measure}_change"
    )


def max_change_all_measures(obs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The largest-change metric for each of the six measurements, per station."""
    start = utc_instant(as_of) - _dt.timedelta(days=days)
    rows = unpivot_measures(between(obs, start, None), ["station_id", TS])
    pairs = consecutive_pairs(rows, ["station_id", "measure"], TS, ["value"])
    pairs = pairs.withColumn("change", F.abs(F.col("value") - F.col("prev_value")))
    top = top_per_group(pairs, ["station_id", "measure"], "change", TS, 1)
    return top.select(
        "station_id",
        "measure",
        round_half_away_2dp(F.col("change")).alias("max_change"),
        F.col(f"prev_{TS}").alias("first_observation"),
        F.col(TS).alias("last_observation"),
    )


def daily_max_change_history(obs: DataFrame, measure: str = "wind_speed", days: int = 7):
    """For every station and UTC day D, the largest change in the ``days`` days
    ending at D's end, as if the metric had run at the end of every day.

    Consecutive pairs of the whole series are consecutive within any window
    holding both readings, so each pair counts for the days D with
    ``date(later) <= D <= date(earlier) + days - 1``. Of the pairs that count for
    the same days only the largest is spread over them, so no task sorts a
    reading once for each day.
    """
    rows = obs.where(F.col(measure).isNotNull()).select("station_id", TS, measure)
    pairs = consecutive_pairs(rows, "station_id", TS, [measure])
    pairs = pairs.withColumn("change", F.abs(F.col(measure) - F.col(f"prev_{measure}")))
    first_day = F.to_date(F.col(TS))
    last_day = F.date_add(F.to_date(F.col(f"prev_{TS}")), days - 1)
    counted = pairs.withColumns({"first_day": first_day, "last_day": last_day}).where("first_day <= last_day")
    largest = top_per_group(counted, ["station_id", "first_day", "last_day"], "change", TS, 1).drop("rank")
    spread = largest.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    top = top_per_group(spread, ["station_id", "day"], "change", TS, 1)
    return top.select(
        "station_id",
        "day",
        round_half_away_2dp(F.col("change")).alias(f"max_{measure}_change"),
        F.col(f"prev_{TS}").alias("first_observation"),
        F.col(TS).alias("last_observation"),
    )
