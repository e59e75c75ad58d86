"""Hourly series, neighbour comparison and forecast on small built tables."""

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest

from wxflow import schemas, session
from wxflow.operators import forecast, neighbours, series
from wxflow.sources.tables import read_table

UTC = dt.timezone.utc
DAY = dt.datetime(2024, 1, 23, tzinfo=UTC)


def observations(spark, rows):
    """Reports from (station, minutes after DAY, temperature[, wind speed])."""
    session.prepare(spark)
    full = [(s, DAY + dt.timedelta(minutes=m), t, None, *(w or [None]), None, None, None) for s, m, t, *w in rows]
    return spark.createDataFrame(full, schemas.WEATHER_OBSERVATIONS)


def test_hourly_series(spark):
    rows = [
        ("A", 30, 1.0, 10.0), ("A", 60, None, 4.0), ("A", 150, 5.0, None), ("A", 210, 3.0, 8.0),
        ("A", 391, 9.0, 0.0), ("A", 480, 2.0, None), ("A", 661, 7.0, None),
        ("B", 59, 1.0, None), ("C", 120, 4.0, None), ("D", 61, None, None),
    ]
    found = {
        (r.station_id, int((r.hour.astimezone(UTC) - DAY).total_seconds() // 60)): (r.temperature, r.wind_speed)
        for r in series.hourly_series(observations(spark, rows), dt.timedelta(hours=3)).collect()
    }
    expected = {
        # A missing temperature does not interrupt the line; a reading at the full hour is the value itself.
        ("A", 60): (2.0, 4.0), ("A", 120): (4.0, 4 + 4 * 60 / 150), ("A", 180): (4.0, 4 + 4 * 120 / 150),
        # 181 minutes stay open in both; 480 is a reading on its own.
        ("A", 420): (9 - 7 * 29 / 89, None), ("A", 480): (2.0, None), ("C", 120): (4.0, None),
    }
    assert set(found) == set(expected)
    for key, values in expected.items():
        for got, value in zip(found[key], values):
            assert (got is None) == (value is None) and (value is None or math.isclose(got, value, abs_tol=1e-9))


@pytest.mark.parametrize("radius", [300, 2_500, 25_000])
def test_neighbours_equal_a_comparison_of_all_stations(spark, radius):
    pick = random.Random(radius)
    places = [(90.0, 0.0), (89.0, 120.0), (89.5, -60.0), (-90.0, 5.0), (-89.0, 179.0), (10.0, 179.9), (10.0, -179.9)]
    places += [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(60)]
    places += [(40 + pick.random() * 8, -100 + pick.random() * 8) for _ in range(30)] + [(None, 1.0), (1.0, None)] + [(5.0, 5.0)] * 2
    stations = [(f"S{i}", None, None, *place) for i, place in enumerate(places)]
    rows = [(f"S{i}", 7 * pick.randrange(100), pick.uniform(-9, 9)) for i in range(len(places)) for _ in range(12)]
    rows = list({r[:2]: r for r in rows}.values())

    hourly = defaultdict(list)
    for s, m, t in rows:
        hourly[s, m // 60].append(t)
    hourly = {k: statistics.fmean(v) for k, v in hourly.items()}

    def unit(place):
        lat, lon = map(math.radians, place)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    def near(a, b):
        return a != b and None not in (*places[a], *places[b]) and (
            6371 * 2 * math.asin(min(1, math.dist(unit(places[a]), unit(places[b])) / 2)) <= radius
        )

    expected = {}
    for a in range(len(places)):
        others = [b for b in range(len(places)) if near(a, b)]
        seen, deviations = set(), []
        for hour in range(12):
            values = {b: hourly[f"S{b}", hour] for b in others if (f"S{b}", hour) in hourly}
            if values and (f"S{a}", hour) in hourly:
                seen |= set(values)
                deviations.append(hourly[f"S{a}", hour] - statistics.median(values.values()))
        if deviations:
            expected[f"S{a}"] = (len(seen), len(deviations), statistics.fmean(deviations), max(map(abs, deviations)))

    found = neighbours.neighbour_deviations(
        observations(spark, rows), spark.createDataFrame(stations, schemas.STATIONS), "2024-01-31T00:00:00Z", radius
    ).collect()
    assert {r[0] for r in found} == set(expected) and len(found) == len(expected)
    for station, n, hours, mean, largest in found:
        assert (n, hours) == expected[station][:2]
        assert math.isclose(mean, expected[station][2], abs_tol=1e-9) and math.isclose(largest, expected[station][3])


def test_forecast_beats_simple_guesses(spark, data_root):
    session.prepare(spark)
    obs = read_table(spark, str(data_root / "sf0.01"), "weather_observations")
    values = defaultdict(list)
    for r in obs.where("temperature is not null").collect():
        values[r.station_id, r.observation_timestamp.astimezone(UTC).replace(minute=0, second=0, microsecond=0)].append(r.temperature)
    hourly = {k: statistics.fmean(v) for k, v in values.items()}
    for start in (dt.datetime(2024, 1, 18, 7, tzinfo=UTC), dt.datetime(2024, 1, 28, tzinfo=UTC)):
        usual = defaultdict(list)
        for (station, hour), value in hourly.items():
            if hour < start:
                usual[station, hour.hour].append(value)
        active = {s for (s, hour) in hourly if start - dt.timedelta(days=7) <= hour < start}
        found = {(r.station_id, r.hour.astimezone(UTC)): r.predicted_temperature for r in forecast.temperature_forecast(obs, start).collect()}
        assert set(found) == {(s, start + dt.timedelta(hours=h)) for s in active for h in range(24)}
        errors = [
            (abs(guess - hourly[s, h]), abs(hourly[s, h - dt.timedelta(days=1)] - hourly[s, h]), abs(statistics.fmean(usual[s, h.hour]) - hourly[s, h]))
            for (s, h), guess in found.items()
            if (s, h) in hourly and (s, h - dt.timedelta(days=1)) in hourly
        ]
        ours, day_before, mean = map(statistics.fmean, zip(*errors))
        assert ours < 0.8 * min(day_before, mean)


def test_forecast_uses_earlier_readings_only(spark):
    early = [("A", 60 * h, 5 + math.sin(h / 4)) for h in range(100)] + [("B", 5999, -3.0), ("C", 10, None)]
    start = DAY + dt.timedelta(hours=100)
    later = [("A", 6000 + h, 99.0) for h in range(50)] + [("D", 6100, 1.0)]
    first, second = (
        sorted(map(tuple, forecast.temperature_forecast(observations(spark, rows), start).collect())) for rows in (early, early + later)
    )
    assert first == second and {r[0] for r in first} == {"A", "B"} and {r[2] for r in first if r[0] == "B"} == {-3.0}
    assert forecast.temperature_forecast(observations(spark, later), start).count() == 0
