"""Fetch windows, admission and late reports on a small built tables folder."""

import datetime as dt
import json

from wxflow import jobs, schemas

UTC = dt.timezone.utc
MARK = dt.datetime(2024, 1, 29, 12, 0, 0, tzinfo=UTC)
LANDED = dt.datetime(2024, 1, 29, 14, 0, 0, tzinfo=UTC)


def _feature(ts):
    return {"properties": {"station": "https://x.test/stations/KATL", "timestamp": ts,
                           "temperature": {"value": 1.0}}}


def _tables(spark, folder):
    # Made-up stored rows and landed responses for the test.
    stored = spark.createDataFrame(
        [("KATL", MARK, 1.0, None, None, None, None, None),
         ("KOLD", MARK - dt.timedelta(days=30), 1.0, None, None, None, None, None)],
        schemas.WEATHER_OBSERVATIONS,
    )
    stations = spark.createDataFrame(
        [("KATL", "A", "UTC", 1.0, 2.0), ("KOLD", "B", "UTC", 1.0, 2.0)], schemas.STATIONS
    )
    body = {"features": [_feature("2024-01-29T11:00:00Z"), _feature("2024-01-29T12:00:00.5Z"),
                         _feature("2024-01-29T12:00:01Z"), _feature("2024-01-30T00:00:00Z"),
                         _feature(None)]}
    payloads = spark.createDataFrame(
        [(1, 7, "KATL", LANDED, 200, json.dumps(body), None)], schemas.PAYLOADS
    )
    requests = spark.createDataFrame(
        [(7, LANDED - dt.timedelta(minutes=1), '["KATL", "KNEW", "KOLD", "KATL"]')],
        schemas.LOAD_REQUESTS,
    )
    for name, df in [("weather_observations", stored), ("stations", stations),
                     ("observation_payloads", payloads), ("load_requests", requests)]:
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_windows_admission_and_late_reports(spark, scratch_dir):
    tables = _tables(spark, scratch_dir)
    plan = {r.requested_id: r for r in jobs.plan_fetch_windows(spark, tables).collect()}
    def start(r):
        return r.window_start.replace(tzinfo=UTC)

    run_at = LANDED - dt.timedelta(minutes=1)
    assert (plan["KATL"].mode, start(plan["KATL"])) == ("incremental", MARK + dt.timedelta(seconds=1))
    assert (plan["KNEW"].mode, start(plan["KNEW"])) == ("backfill", run_at - dt.timedelta(days=7))
    assert start(plan["KOLD"]) == MARK - dt.timedelta(days=30) + dt.timedelta(seconds=1)
    assert len(plan) == 3

    admitted = sorted(r.pos for r in jobs.admit_new_observations(spark, tables).collect())
    assert admitted == [2, 4]  # 12:00:01 and the report without a time
    late = {r.pos: (r.side, r.stored) for r in jobs.late_features(spark, tables).collect()}
    assert late == {0: ("before", False), 1: ("before", False), 3: ("after", False)}
    skip = jobs.skip_empty_batches(spark, tables).collect()
    assert [(r.n_features, r.n_admitted, r.skipped) for r in skip] == [(5, 2, False)]
