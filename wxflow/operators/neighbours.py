"""Temperatures of stations next to each other: comparison and hourly maps."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow.operators.metrics import TS, readings_last_full_week
from wxflow.operators.places import CUBE, around_cubes, chord, close_places, cube_side, in_cubes

# Functions of this module run inside Python tasks; shipping them by value
# means executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def hourly_temperatures(obs: DataFrame, as_of) -> DataFrame:
    """``station_id``, ``hour`` and ``value``, the mean temperature of each UTC hour of the last full week."""
    return (
        readings_last_full_week(obs, as_of)
        .where(~F.isnan("temperature"))
        .groupBy("station_id", F.date_trunc("hour", TS).alias("hour"))
        .agg(F.avg("temperature").alias("value"))
    )


def neighbour_deviations(obs: DataFrame, stations: DataFrame, as_of, radius_km: float) -> DataFrame:
    """How far each station's hourly temperatures lie from the median of its neighbours, over the last full week.

    One row per station with at least one hour in which it and a neighbour have
    a value: ``n_neighbours`` (with a value in any such hour), ``n_hours``,
    ``mean_deviation`` (sign kept) and ``max_deviation`` (absolute).

    Medians are taken per cube of the globe and day, from the values of the
    stations in and around the cube, so hours of neighbours never become rows.
    """
    hourly = hourly_temperatures(obs, as_of).withColumn("day", F.to_date("hour"))
    by_hour = F.map_from_entries(F.collect_list(F.struct(F.hour("hour"), "value")))
    days = (
        hourly.groupBy("station_id", "day")
        .agg(by_hour.alias("by_hour"))
        .select(
            "station_id",
            "day",
            F.array(*(F.coalesce(F.try_element_at("by_hour", F.lit(h)), F.lit(math.nan)) for h in range(24))).alias("values"),
        )
        .checkpoint(eager=True)
    )
    places = stations.select("station_id", "latitude", "longitude").join(days, "station_id", "left_semi")
    deviations = (
        days.join(around_cubes(in_cubes(places, cube_side(radius_km))), "station_id")
        .withColumn("inside", F.col("own") == F.struct(*CUBE))
        .drop("own")
        .groupBy(*CUBE, "day")
        .applyInPandas(_day_deviations(chord(radius_km)), "station_id string, hours long, total double, peak double")
        .groupBy("station_id")
        .agg(
            F.sum("hours").alias("n_hours"),
            (F.sum("total") / F.sum("hours")).alias("mean_deviation"),
            F.max("peak").alias("max_deviation"),
        )
    )

    # The hours with a value as bits, a number for each day of the week.
    bits = F.aggregate("values", F.lit(0), lambda seen, value: seen * 2 + F.when(F.isnan(value), 0).otherwise(1))
    week = [F.coalesce(F.max(F.when(F.weekday("day") == n, bits)), F.lit(0)).alias(f"on_{n}") for n in range(7)]
    seen = places.join(days.groupBy("station_id").agg(*week), "station_id")
    others = seen.withColumnsRenamed({"station_id": "neighbour_id"} | {f"on_{n}": f"other_{n}" for n in range(7)})
    together = reduce(Column.bitwiseOR, (F.col(f"on_{n}").bitwiseAND(F.col(f"other_{n}")) for n in range(7)))
    counts = (
        close_places(seen, others, radius_km)
        .where((F.col("station_id") != F.col("neighbour_id")) & (together != 0))
        .groupBy("station_id")
        .agg(F.count("*").alias("n_neighbours"))
    )
    return deviations.join(counts, "station_id").select(
        "station_id", "n_neighbours", "n_hours", "mean_deviation", "max_deviation"
    )


def _day_deviations(limit: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares the stations of a cube (``inside``) with all that lie at most ``limit`` from them in a straight line."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        points = rows[["x", "y", "z"]].to_numpy()
        values = np.stack(rows["values"].to_numpy()).T.copy()
        found = []
        for at in np.flatnonzero(rows["inside"].to_numpy()):
            near = ((points - points[at]) ** 2).sum(axis=1) <= limit**2
            near[at] = False
            own = values[:, at]
            # Missing values are sorted to the end.
            theirs = np.sort(values[:, near], axis=1)
            n = (~np.isnan(theirs)).sum(axis=1)
            hours = np.flatnonzero((n > 0) & ~np.isnan(own))
            if len(hours):
                n = n[hours]
                deviation = own[hours] - (theirs[hours, (n - 1) // 2] + theirs[hours, n // 2]) / 2
                found.append((rows["station_id"].iat[at], len(hours), deviation.sum(), np.abs(deviation).max()))
        return pd.DataFrame(found, columns=["station_id", "hours", "total", "peak"])

    return compare


def map_cells(spark: SparkSession, cell: float) -> DataFrame:
    """The centres of a grid of ``cell`` degrees, counted from the south pole and the date line."""
    columns = F.sequence(F.lit(0), F.lit(round(360 / cell) - 1))
    return (
        spark.range(round(180 / cell))
        .select((F.col("id") * cell - 90 + cell / 2).alias("latitude"), F.explode(columns).alias("column"))
        .select("latitude", (F.col("column") * cell - 180 + cell / 2).alias("longitude"))
        .select("*", F.col("latitude").alias("cell_latitude"), F.col("longitude").alias("cell_longitude"))
    )


def temperature_maps(obs: DataFrame, stations: DataFrame, as_of, cell: float, radius_km: float) -> DataFrame:
    """For every hour of the last full week, the temperature of each map cell with a station nearby.

    The stations within ``radius_km`` of the cell's centre count by the inverse
    square of their distance, which is taken as 1 km at least. The weights are
    worked out once per station and cell, whatever the number of hours.
    """
    places = stations.select("station_id", "latitude", "longitude")
    near = close_places(places, map_cells(obs.sparkSession, cell), radius_km).select(
        "station_id", "cell_latitude", "cell_longitude", (1 / F.pow(F.greatest("distance_km", F.lit(1.0)), 2)).alias("weight")
    )
    return (
        hourly_temperatures(obs, as_of)
        .join(near, "station_id")
        .groupBy("hour", "cell_latitude", "cell_longitude")
        .agg(
            (F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("temperature"),
            F.count("*").alias("n_stations"),
        )
    )
