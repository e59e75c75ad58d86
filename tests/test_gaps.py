"""Estimates for missing hours: hidden days, and which hours get one."""

import datetime as dt
import random
import statistics
from bisect import bisect
from collections import defaultdict

import pytest

from wxflow import schemas, session
from wxflow.operators import gaps
from wxflow.sources.tables import read_table

UTC = dt.timezone.utc
HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("seed", [1, 2])
def test_hidden_days_are_estimated_better_than_by_simple_guesses(spark, data_root, seed):
    session.prepare(spark)
    obs = read_table(spark, str(data_root / "sf0.01"), "weather_observations")
    readings = defaultdict(list)
    for r in obs.where("temperature is not null").orderBy("observation_timestamp").collect():
        readings[r.station_id].append((r.observation_timestamp.astimezone(UTC), r.temperature))
    pick, hidden = random.Random(seed), []
    for station, rows in sorted(readings.items()):
        days = sorted({t.date() for t, _ in rows})
        if len(days) >= 10:
            hidden.append((station, pick.choice(days[1:-1])))
    gone = spark.createDataFrame(hidden, "station_id string, day date")
    left = obs.withColumn("day", obs.observation_timestamp.cast("date")).join(gone, ["station_id", "day"], "left_anti")
    found = {(r.station_id, r.hour.astimezone(UTC)): r.estimated_temperature for r in gaps.missing_temperatures(left).collect()}
    errors = []
    for station, day in hidden:
        truth, rest, usual = defaultdict(list), [], defaultdict(list)
        for t, value in readings[station]:
            if t.date() == day:
                truth[t.replace(minute=0, second=0, microsecond=0)].append(value)
            else:
                rest.append((t, value))
                usual[t.hour].append(value)
        for hour, values in truth.items():
            (t0, v0), (t1, v1) = rest[(i := bisect(rest, (hour,))) - 1], rest[i]
            line = v0 + (v1 - v0) * ((hour + HOUR / 2 - t0) / (t1 - t0))
            true = statistics.fmean(values)
            errors.append([abs(x - true) for x in (found[station, hour], line, statistics.fmean(usual[hour.hour]))])
    ours, line, mean = map(statistics.fmean, zip(*errors))
    assert ours < 0.8 * min(line, mean), (ours, line, mean)


def test_only_missing_hours_inside_the_series(spark):
    session.prepare(spark)
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [("A", 1, 5.0), ("A", 2, None), ("A", 4, float("nan")), ("A", 5, 7.0), ("A", 6, 7.0), ("A", 9, None), ("B", 3, 1.0)]
    obs = spark.createDataFrame([(s, start + h * HOUR, t, *[None] * 5) for s, h, t in rows], schemas.WEATHER_OBSERVATIONS)
    found = {(r.station_id, r.hour.astimezone(UTC)): r[2] for r in gaps.missing_temperatures(obs).collect()}
    assert set(found) == {("A", start + h * HOUR) for h in (2, 3, 4)} and all(5 <= v <= 7 for v in found.values())
    assert gaps.missing_temperatures(obs.limit(0)).count() == 0
