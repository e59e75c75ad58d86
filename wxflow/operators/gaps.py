"""Estimates for the hours that a station's temperature series lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxflow.operators.metrics import TS

#: Readings of an hour of the day that count as much as the station's mean over all hours.
PRIOR = 1.0


def missing_temperatures(obs: DataFrame) -> DataFrame:
    """The expected mean temperature of every hour without one, between a station's first and last hour that has one.

    A station's usual day is learned from all its readings. How far it was from
    the usual before and after the gap is carried over the gap on a straight
    line, so an estimate follows both the time of day and the weather. Returns
    ``station_id``, ``hour`` and ``estimated_temperature``.

    After the first aggregation there is one row per station and hour. Only
    gaps are spread out into their hours, by the rows at their ends.
    """
    hours = (
        obs.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
        .groupBy("station_id", F.floor(F.unix_seconds(TS) / 3600).alias("hour"))
        .agg(F.avg("temperature").alias("value"))
    )
    sums = hours.groupBy("station_id", F.pmod("hour", F.lit(24)).alias("of_day")).agg(
        F.sum("value").alias("total"), F.count("*").alias("n")
    )
    # At most 24 rows per station: the usual temperature in each hour of the day it has reported in.
    profile = sums.groupBy("station_id").agg(
        (F.sum("total") / F.sum("n")).alias("overall"),
        F.map_from_entries(F.collect_list(F.struct("of_day", F.struct("total", "n")))).alias("days"),
    )

    def usual(hour):
        known = F.try_element_at("days", F.pmod(hour, F.lit(24)))
        return F.coalesce((known["total"] + PRIOR * F.col("overall")) / (known["n"] + PRIOR), F.col("overall"))

    order = Window.partitionBy("station_id").orderBy("hour")
    ends = (
        hours.join(profile, "station_id")
        .withColumn("departure", F.col("value") - usual(F.col("hour")))
        .withColumn("previous", F.lag("hour").over(order))
        .withColumn("before", F.lag("departure").over(order))
        .where(F.col("hour") - F.col("previous") > 1)
    )
    gaps = ends.withColumn("missing", F.explode(F.sequence(F.col("previous") + 1, F.col("hour") - 1)))
    share = (F.col("missing") - F.col("previous")) / (F.col("hour") - F.col("previous"))
    departure = F.col("before") + (F.col("departure") - F.col("before")) * share
    return gaps.select(
        "station_id",
        F.timestamp_seconds(F.col("missing") * 3600).alias("hour"),
        (usual(F.col("missing")) + departure).alias("estimated_temperature"),
    )
