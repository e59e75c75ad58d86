"""Consecutive pairs computed per station-day equal a plain sort-and-shift."""

import datetime as dt
import random

import pandas as pd

from wxflow.operators import metrics

UTC = dt.timezone.utc


def _readings(n_hot=3000, n_cold=40, seed=5):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    # One busy station holding most rows, spread over days with gaps of many
    # days, and a few quiet ones with a single reading or none in some days.
    seen = set()
    for _ in range(n_hot):
        t = base + dt.timedelta(seconds=rng.randint(0, 30 * 86400), microseconds=rng.randint(0, 999999))
        if ("HOT", t) not in seen:
            seen.add(("HOT", t))
            rows.append(("HOT", t, rng.choice([None, round(rng.uniform(0, 60), 2)])))
    for s in range(n_cold):
        for _ in range(rng.randint(1, 6)):
            t = base + dt.timedelta(days=rng.randint(0, 29), hours=rng.randint(0, 23))
            if (f"C{s}", t) not in seen:
                seen.add((f"C{s}", t))
                rows.append((f"C{s}", t, round(rng.uniform(0, 60), 2)))
    return rows


def _expected_pairs(rows):
    df = pd.DataFrame(rows, columns=["station_id", "ts", "w"]).dropna()
    df = df.sort_values(["station_id", "ts"])
    df["prev_ts"] = df.groupby("station_id")["ts"].shift()
    df["prev_w"] = df.groupby("station_id")["w"].shift()
    return df.dropna(subset=["prev_ts"])


def test_top_change_takes_earliest_among_ties(spark):
    # Winds 0, 10, 0: both changes are 10; the first pair wins.
    t0 = dt.datetime(2024, 1, 25, tzinfo=UTC)
    rows = [("S", t0 + dt.timedelta(hours=i), w) for i, w in enumerate([0.0, 10.0, 0.0])]
    rows += [("B", t0, 5.0), ("B", t0 + dt.timedelta(hours=1), None), ("B", t0 + dt.timedelta(hours=2), 20.0)]
    rows += [("A", t0, 1.0)]  # one reading: absent
    rows += [("E", t0, 2.0), ("E", t0 + dt.timedelta(days=2), 2.0)]  # equal readings: 0.0
    schema = "station_id string, observation_timestamp timestamp, wind_speed double"
    obs = spark.createDataFrame(rows, schema)
    got = {r.station_id: r for r in metrics.max_wind_speed_change(obs, "2024-01-31T00:00:00Z").collect()}
    assert set(got) == {"S", "B", "E"}
    assert got["S"].max_wind_speed_change == 10.0
    assert got["S"].first_observation.replace(tzinfo=UTC) == t0
    assert got["B"].max_wind_speed_change == 15.0  # the NULL reading is bridged
    assert got["E"].max_wind_speed_change == 0.0


def test_weekly_coverage_against_counting(spark):
    from wxflow.operators.monitoring import weekly_coverage

    # A station reporting every 30 minutes for two weeks, silent for a day.
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)  # a Monday
    times = [start + dt.timedelta(minutes=30 * i) for i in range(14 * 48)]
    times = [t for t in times if not (dt.datetime(2024, 1, 10, tzinfo=UTC) <= t
                                      < dt.datetime(2024, 1, 11, tzinfo=UTC))]
    rows = [("S", t) for t in times] + [("Q", start)]
    obs = spark.createDataFrame(rows, "station_id string, observation_timestamp timestamp")
    got = {(r.station_id, str(r.week_start)): r for r in weekly_coverage(obs).collect()}
    first, second = got[("S", "2024-01-01")], got[("S", "2024-01-08")]
    assert first.cadence_seconds == 1800.0 and first.expected_reports == 336.0
    assert (first.n_reports, first.coverage) == (336, 1.0)
    assert second.n_reports == 336 - 48 and abs(second.coverage - (288 / 336)) < 1e-12
    assert got[("Q", "2024-01-01")].cadence_seconds is None  # one report: no cadence
