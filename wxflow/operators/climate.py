"""Monthly climate reports by each station's local days."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxflow.operators.metrics import TS


def known_zone(name: Column) -> Column:
    """The time zone if it is exactly an IANA name, else UTC."""
    return F.when(name.isin(sorted(zoneinfo.available_timezones())), name).otherwise("UTC")


def monthly_climate(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Highs, lows, frost days and rain of every station and local month with a temperature.

    Means are taken over the local days that have a temperature. Precipitation
    covers the hour before a report, so of each UTC hour only the latest value
    counts. NaN counts as NULL.
    """
    measures = ["temperature", "precipitation_last_hour"]
    zones = stations.select("station_id", known_zone(F.col("station_timezone")).alias("zone"))
    local = (
        obs.select("station_id", TS, *[F.when(~F.isnan(m), F.col(m)).alias(m) for m in measures])
        .join(zones, "station_id", "left")
        .withColumn("local_time", F.from_utc_timestamp(TS, F.coalesce("zone", F.lit("UTC"))))
    )
    days = (
        local.where(F.col("temperature").isNotNull())
        .groupBy("station_id", F.to_date("local_time").alias("day"))
        .agg(F.max("temperature").alias("high"), F.min("temperature").alias("low"))
    )
    months = days.groupBy("station_id", F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("n_days"),
        F.avg("high").alias("mean_high"),
        F.avg("low").alias("mean_low"),
        F.count_if(F.col("low") < 0).alias("frost_days"),
    )
    rain = (
        local.where(F.col("precipitation_last_hour").isNotNull())
        .groupBy("station_id", F.date_trunc("hour", TS).alias("hour"))
        .agg(F.max_by(F.struct("precipitation_last_hour", "local_time"), TS).alias("last"))
        .groupBy("station_id", F.to_date(F.date_trunc("month", "last.local_time")).alias("month"))
        .agg(F.sum("last.precipitation_last_hour").alias("total_precipitation"))
    )
    return months.join(rain, ["station_id", "month"], "left")
