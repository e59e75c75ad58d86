"""Storms and monthly reports against plain walks over all readings."""

import datetime as dt
import math
import random
import statistics
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from wxflow import jobs, schemas, session
from wxflow.operators import climate, storms
from wxflow.sources.tables import read_table

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 9, tzinfo=UTC)


def test_storms_equal_a_comparison_of_all_readings(spark):
    session.prepare(spark)
    pick = random.Random(2)
    places = {f"S{i}": (pick.uniform(30, 50), pick.uniform(-120, -80)) for i in range(25)}
    places |= {"W": (0.0, 179.9), "E": (0.0, -179.9), "none": (None, 3.0), "wrong": (95.0, 3.0)}
    readings = {(s, pick.randrange(0, 20_000)): pick.choice([10.0, 29.9, 30.0, 44.5, 61.0]) for s in places for _ in range(40)}
    readings |= {("W", 50_000): 30.0, ("E", 50_180): 31.0, ("E", 50_361): math.nan, ("W", 50_361): 35.0, ("S1", 50_361): None}
    strong = [(m, s, w) for (s, m), w in readings.items() if w is not None and w >= 30 and s not in ("none", "wrong")]

    def km(a, b):
        (lat1, lon1), (lat2, lon2) = (map(math.radians, places[s]) for s in (a, b))
        return 6371 * math.acos(
            max(-1, min(1, math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(lon2 - lon1)))
        )

    group = list(range(len(strong)))
    for i, (m1, s1, _) in enumerate(strong):
        for j, (m2, s2, _) in enumerate(strong[:i]):
            if abs(m1 - m2) <= 180 and km(s1, s2) <= 500 and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    members = defaultdict(list)
    for g, reading in zip(group, strong):
        members[g].append(reading)
    expected = {}
    for rows in members.values():
        first, last = min(rows)[:2], min((-m, s) for m, s, _ in rows)
        expected[first] = (-last[0], last[1], len({s for _, s, _ in rows}), len(rows), max(w for *_, w in rows), km(first[1], last[1]))

    obs = [(s, START + dt.timedelta(minutes=m), None, None, w, None, None, None) for (s, m), w in readings.items()]
    found = storms.storm_tracks(
        spark.createDataFrame(obs, schemas.WEATHER_OBSERVATIONS),
        spark.createDataFrame([(s, None, None, *p) for s, p in places.items()], schemas.STATIONS),
        30, 500, dt.timedelta(hours=3),
    ).collect()
    minutes = lambda t: round((t.astimezone(UTC) - START).total_seconds() / 60)
    got = {(minutes(r.started_at), r.first_station_id): (minutes(r.ended_at), *r[3:]) for r in found}
    assert len(found) == len(expected) and set(got) == set(expected)
    for key, values in expected.items():
        assert got[key][:-1] == values[:-1] and math.isclose(got[key][-1], values[-1], abs_tol=1e-3)


def plain_report(obs, zones):
    highs, lows, rain = defaultdict(dict), defaultdict(dict), {}
    for r in sorted(obs, key=lambda r: r[1]):
        station, at, temperature, precipitation = r[0], r[1].astimezone(UTC), r[2], r[7]
        local = at.astimezone(ZoneInfo(zones.get(station) or "UTC"))
        key, day = (station, local.date().replace(day=1)), local.date()
        if temperature is not None:
            highs[key][day] = max(temperature, highs[key].get(day, -999))
            lows[key][day] = min(temperature, lows[key].get(day, 999))
        if precipitation is not None:
            rain[station, at.replace(minute=0, second=0, microsecond=0)] = key, precipitation
    totals = defaultdict(float)
    for key, value in rain.values():
        totals[key] += value
    return {
        k: (len(v), statistics.fmean(v.values()), statistics.fmean(lows[k].values()), sum(t < 0 for t in lows[k].values()), totals.get(k))
        for k, v in highs.items()
    }


def same_report(found, expected):
    assert {(r.station_id, r.month) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        for got, value in zip(r[2:], expected[r.station_id, r.month]):
            assert (got is None) == (value is None) and (value is None or math.isclose(got, value, abs_tol=1e-6))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_monthly_report(spark, data_root, scale):
    tables = str(data_root / scale)
    found = jobs.monthly_climate_report(spark, tables).collect()
    zones = {r.station_id: r.station_timezone for r in read_table(spark, tables, "stations").collect()}
    same_report(found, plain_report(read_table(spark, tables, "weather_observations").collect(), zones))


def test_monthly_report_over_a_clock_change(spark):
    session.prepare(spark)
    zones = {"A": "America/New_York", "B": "Mars/Base", "C": None, "D": "utc+1", "E": "Asia/Kathmandu"}
    obs = [
        (s, START + dt.timedelta(minutes=25 * i), float(i % 37 - 9), None, None, None, None, i / 4 if i % 3 else None)
        for s in [*zones, "F"] for i in range(1_500)
    ]
    stations = spark.createDataFrame([(s, None, z, None, None) for s, z in zones.items()], schemas.STATIONS)
    found = climate.monthly_climate(spark.createDataFrame(obs, schemas.WEATHER_OBSERVATIONS), stations).collect()
    same_report(found, plain_report(obs, {"A": zones["A"], "E": zones["E"]}))


def test_links_between_storms_do_not_grow_with_the_stations(spark, monkeypatch):
    session.prepare(spark)
    counted = []
    linked = storms.linked_groups
    monkeypatch.setattr(storms, "linked_groups", lambda links, nodes: counted.append(links.count()) or linked(links, nodes))
    for n in (5, 50):
        stations = [(f"S{i}", None, None, 40 + i % 7 / 10, -100 + i / 100) for i in range(n)]
        obs = [(s[0], START + dt.timedelta(hours=7 * h), None, None, 40.0, None, None, None) for s in stations for h in range(9)]
        found = storms.storm_tracks(
            spark.createDataFrame(obs, schemas.WEATHER_OBSERVATIONS), spark.createDataFrame(stations, schemas.STATIONS), 30, 500, dt.timedelta(hours=3)
        ).collect()
        assert [r.n_stations for r in found] == [n] * 9
    assert max(counted) <= 4 * 9
