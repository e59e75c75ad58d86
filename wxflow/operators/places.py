"""Distances on the globe, and places close to each other."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Columns that name a cube of the grid in which the globe lies.
CUBE = ["_x", "_y", "_z"]


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the surface between two points in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def with_position(places: DataFrame) -> DataFrame:
    """Only the places whose ``latitude`` and ``longitude`` are valid coordinates."""
    return places.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def chord(radius_km: float) -> float:
    """The straight line under ``radius_km``, on a globe of radius 1.

    A little longer than that, so that rounding can't part two places at the very limit.
    """
    return 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-12) + 1e-15


def in_cubes(places: DataFrame, side: float) -> DataFrame:
    """Places with a valid position, their point ``x, y, z`` on a globe of radius 1 and its cube in a grid."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = with_position(places).withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    return points.withColumns({cube: F.floor(F.col(axis) / side) for cube, axis in zip(CUBE, "xyz")})


def with_adjoining(placed: DataFrame, reach: int = 1) -> DataFrame:
    """Every row once for its own cube and once for each at most ``reach`` cubes away on every axis."""
    for axis in CUBE:
        placed = placed.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in range(-reach, reach + 1)))))
    return placed


def cube_side(radius_km: float) -> float:
    """Cubes of this side hold places ``radius_km`` apart in the same or in adjoining cubes."""
    return 1.000001 * chord(radius_km) + 1e-9


def around_cubes(placed: DataFrame, reach: int = 1) -> DataFrame:
    """For each cube with places, all places in it and in the cubes at most ``reach`` away.

    Returns ``station_id``, its point ``x, y, z``, the cube, and ``own``, the cube that the place is in.
    """
    return (
        with_adjoining(placed.withColumn("own", F.struct(*CUBE)), reach)
        .join(placed.select(*CUBE).distinct(), CUBE, "left_semi")
        .select("station_id", "x", "y", "z", *CUBE, "own")
    )


def close_places(places: DataFrame, others: DataFrame, radius_km: float) -> DataFrame:
    """Every place with each of ``others`` at most ``radius_km`` away, and their ``distance_km``.

    Both sides have ``latitude`` and ``longitude``; those of ``others`` are
    dropped, and its further columns need names of their own. The sphere is
    placed in a grid of cubes whose side is the straight line under
    ``radius_km``, so close places lie in the same or in adjoining cubes; poles
    and the date line are places like any other.
    """
    around = with_adjoining(in_cubes(places, cube_side(radius_km)).drop("x", "y", "z"))
    other = in_cubes(others, cube_side(radius_km)).drop("x", "y", "z")
    other = other.withColumnsRenamed({"latitude": "_latitude", "longitude": "_longitude"})
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
    return (
        around.join(other, CUBE)
        .withColumn("distance_km", distance)
        .where(F.col("distance_km") <= radius_km)
        .drop(*CUBE, "_latitude", "_longitude")
    )
