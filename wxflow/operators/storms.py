"""Storms: strong-wind readings that are linked through space and time."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxflow.operators.components import linked_groups
from wxflow.operators.metrics import TS
from wxflow.operators.places import CUBE, around_cubes, chord, great_circle_km, in_cubes, with_position


def storm_tracks(
    obs: DataFrame, stations: DataFrame, min_wind: float, radius_km: float, max_gap: _dt.timedelta
) -> DataFrame:
    """One row per storm: where and when it began and ended, and how strong it was.

    Readings of at least ``min_wind`` belong together if they are at most
    ``radius_km`` and ``max_gap`` apart, or linked through others that are.

    Readings are summed up by station and stretches of ``max_gap``. The globe is
    cut into cubes so small that all places in one are close: what happens in a
    cube without a longer break is one spell, however many stations report it.
    Only readings of different cubes are compared, and they link spells, whose
    number depends on the area and the time but not on the number of stations.
    """
    gap = round(max_gap.total_seconds() * 1e6)
    places = with_position(stations).select("station_id", "latitude", "longitude")
    # The diagonal of a cube is just below the limit.
    placed = in_cubes(places, 0.999999 * chord(radius_km) / math.sqrt(3)).drop("latitude", "longitude")
    at = F.unix_micros(TS)
    strong = obs.where((F.col("wind_speed") >= min_wind) & ~F.isnan("wind_speed"))
    stretches = (
        strong.groupBy("station_id", F.floor(at / gap).alias("stretch"))
        .agg(
            F.min(at).alias("first_at"),
            F.max(at).alias("last_at"),
            F.count("*").alias("n_readings"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
        .join(placed, "station_id")
        .checkpoint(eager=True)
    )
    order = Window.partitionBy(*CUBE).orderBy("stretch")
    begins = F.when(F.coalesce(F.col("first_at") - F.lag("last_at").over(order) > gap, F.lit(True)), F.col("first_at"))
    spells = (
        stretches.groupBy(*CUBE, "stretch")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("begins", begins)
        # A spell is named by its cube and first reading.
        .select(*CUBE, "stretch", F.struct(*CUBE, F.last("begins", ignorenulls=True).over(order).alias("begins")).alias("node"))
    )
    stretches = stretches.join(spells, [*CUBE, "stretch"]).checkpoint(eager=True)

    # Readings of other cubes in the same stretch, once for each two cubes, or in the next one.
    around = around_cubes(placed.join(stretches.select("station_id"), "station_id", "left_semi"), reach=2)
    around = around.where(F.col("own") != F.struct(*CUBE)).withColumnsRenamed({axis: f"other_{axis}" for axis in "xyz"})
    same_or_next = F.when(F.col("own") > F.struct(*CUBE), F.array(F.col("stretch"), F.col("stretch") - 1)).otherwise(
        F.array(F.col("stretch") - 1)
    )
    other = (
        stretches.select("station_id", "stretch", F.col("first_at").alias("other_first"), F.col("node").alias("b"))
        .join(around, "station_id")
        .withColumn("stretch", F.explode(same_or_next))
        .drop("station_id", "own")
    )
    apart = sum((F.col(axis) - F.col(f"other_{axis}")) * (F.col(axis) - F.col(f"other_{axis}")) for axis in "xyz")
    links = (
        stretches.select(*CUBE, "stretch", "x", "y", "z", "last_at", F.col("node").alias("a"))
        .join(other, [*CUBE, "stretch"])
        .where((apart <= chord(radius_km) ** 2) & (F.col("other_first") - F.col("last_at") <= gap))
        .select("a", "b")
        .distinct()
        .checkpoint(eager=True)
    )
    storms = (
        stretches.join(linked_groups(links, stretches), "node")
        .groupBy("group_id")
        .agg(
            F.min(F.struct("first_at", "station_id")).alias("first"),
            # The latest time, and the smallest station among equal ones.
            F.min(F.struct((-F.col("last_at")).alias("last_at"), "station_id")).alias("last"),
            F.count_distinct("station_id").alias("n_stations"),
            F.sum("n_readings").alias("n_readings"),
            F.max("max_wind_speed").alias("max_wind_speed"),
        )
    )

    def position(side: str) -> DataFrame:
        return places.select(
            F.col("station_id").alias(f"{side}_station_id"),
            F.col("latitude").alias(f"{side}_latitude"),
            F.col("longitude").alias(f"{side}_longitude"),
        )

    return (
        storms.withColumn("first_station_id", F.col("first.station_id"))
        .withColumn("last_station_id", F.col("last.station_id"))
        .join(position("first"), "first_station_id")
        .join(position("last"), "last_station_id")
        .select(
            F.timestamp_micros("first.first_at").alias("started_at"),
            "first_station_id",
            F.timestamp_micros(-F.col("last.last_at")).alias("ended_at"),
            "last_station_id",
            "n_stations",
            "n_readings",
            "max_wind_speed",
            great_circle_km(
                F.col("first_latitude"), F.col("first_longitude"), F.col("last_latitude"), F.col("last_longitude")
            ).alias("distance_km"),
        )
    )
