"""Temperature forecasts for the day ahead, learned from the stored history."""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxflow.functions.timestamps import utc_instant
from wxflow.operators.metrics import TS, between

#: A station with a temperature in this many days before the forecast gets one.
ACTIVE_DAYS = 7
#: How strongly weights are drawn towards zero, in observations.
RIDGE = 5.0
#: Readings of an hour of the day that count as much as the station's mean over all hours.
PRIOR = 1.0

#: What the forecast's departure from the usual temperature is learned from:
#: the departures in the same hour one and two days earlier, over the last 6 hours and over the last day.
SIGNALS = ["same_hour", "two_days", "last_hours", "last_day"]


def _day_and_lead(start: _dt.datetime) -> tuple[Column, Column]:
    """Days of 24 hours counted from ``start`` (the day before is -1), and the hour within."""
    hours = F.floor((F.unix_seconds(TS) - int(start.timestamp())) / 3600)
    return F.floor(hours / 24).cast("int").alias("day"), F.pmod(hours, F.lit(24)).cast("int").alias("lead")


def _with_signals(hourly: DataFrame) -> DataFrame:
    """Add ``usual`` and the signals to each row, all from days before its own.

    ``usual`` is the station's mean in that hour of the day, drawn towards its
    mean over all hours while there are few readings. A missing departure counts as none.
    """
    before = (Window.unboundedPreceding, -1)
    hour = Window.partitionBy("station_id", "lead").orderBy("day")
    day = Window.partitionBy("station_id").orderBy("day")
    overall = F.avg("value").over(day.rangeBetween(*before))
    count = F.count("value").over(hour.rangeBetween(*before))
    total = F.coalesce(F.sum("value").over(hour.rangeBetween(*before)), F.lit(0.0))
    usual = hourly.withColumn("usual", (total + PRIOR * overall) / (count + PRIOR))
    departure = F.col("value") - F.col("usual")
    late = F.when(F.col("lead") >= 18, departure)
    signals = {
        "same_hour": F.max(departure).over(hour.rangeBetween(-1, -1)),
        "two_days": F.max(departure).over(hour.rangeBetween(-2, -2)),
        "last_hours": F.avg(late).over(day.rangeBetween(-1, -1)),
        "last_day": F.avg(departure).over(day.rangeBetween(-1, -1)),
    }
    return usual.select("*", *[F.coalesce(column, F.lit(0.0)).alias(name) for name, column in signals.items()])


def _weights(history: DataFrame) -> dict[int, list[float]]:
    """For each of the 24 hours ahead, the least-squares weight of every signal.

    Spark sums the products that the fit needs; the driver gets one row per hour ahead.
    """
    target = F.col("value") - F.col("usual")
    columns = [F.col(s) for s in SIGNALS]
    sums = history.groupBy("lead").agg(
        F.array(*(F.sum(a * b) for a in columns for b in columns)).alias("squares"),
        F.array(*(F.sum(a * target) for a in columns)).alias("products"),
    )
    size = len(SIGNALS)
    return {
        row.lead: np.linalg.solve(
            np.array(row.squares).reshape(size, size) + RIDGE * np.eye(size), np.array(row.products)
        ).tolist()
        for row in sums.collect()
    }


def temperature_forecast(obs: DataFrame, as_of) -> DataFrame:
    """The expected mean temperature of each of the 24 hours from ``as_of`` (a full hour) on.

    One row per hour and station with a temperature in the ACTIVE_DAYS before.
    Only readings before ``as_of`` are used. Every earlier day of the history
    serves as a forecast whose outcome is known, and the weights of the signals
    are fitted to those; without such days the usual temperature is forecast.
    """
    start = utc_instant(as_of)
    day, lead = _day_and_lead(start)
    past = between(obs, None, start).where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    hourly = past.groupBy("station_id", day, lead).agg(F.avg("temperature").alias("value"))
    ahead = (
        hourly.where(F.col("day") >= -ACTIVE_DAYS)
        .select("station_id")
        .distinct()
        .select(
            "station_id",
            F.lit(0).alias("day"),
            F.explode(F.sequence(F.lit(0), F.lit(23))).alias("lead"),
            F.lit(None).cast("double").alias("value"),
        )
    )
    rows = _with_signals(hourly.unionByName(ahead))
    weights = _weights(rows.where("day < 0 and usual is not null"))
    none = [0.0] * len(SIGNALS)
    table = F.array(*(F.array(*map(F.lit, weights.get(hour, none))) for hour in range(24)))
    expected = F.col("usual")
    for place, signal in enumerate(SIGNALS):
        expected = expected + F.get(F.get(table, F.col("lead")), F.lit(place)) * F.col(signal)
    return rows.where("day = 0").select(
        "station_id",
        F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("lead") * 3600).alias("hour"),
        expected.alias("predicted_temperature"),
    )
