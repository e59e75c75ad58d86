"""Loads of landed fetches against the plain one-at-a-time rules."""

import pandas as pd
import pytest
from plain_rules import MEASURES, brute_force_load

from wxflow import jobs, session
from wxflow.plans import load as single
from wxflow.sources.store import store_over_tables
from wxflow.sources.tables import read_table
from wxflow.streaming import stream_load

SCALES = ["sf0.001", "odd"]


def _inputs(spark, tables):
    stored = _table(read_table(spark, tables, "weather_observations"))
    stations = {
        r["station_id"]: {k: r[k] for k in ("station_name", "station_timezone", "latitude", "longitude")}
        for r in read_table(spark, tables, "stations").toPandas().to_dict("records")
    }
    obs = [r.asDict() for r in read_table(spark, tables, "observation_payloads").collect()]
    meta = [r.asDict() for r in read_table(spark, tables, "station_payloads").collect()]
    return stored, stations, obs, meta


def _table(df):
    pdf = df.toPandas()
    out = {}
    for r in pdf.to_dict("records"):
        key = (r["station_id"], pd.Timestamp(r["observation_timestamp"]).to_pydatetime())
        out[key] = tuple(None if pd.isna(r[m]) else r[m] for m in MEASURES)
    assert len(out) == len(pdf), "one row per key"
    return out


def _same(got, expected):
    assert set(got) == set(expected)
    diff = [k for k in got if got[k] != tuple(None if v is None else v for v in expected[k])]
    assert diff == []


@pytest.mark.parametrize("scale", SCALES)
def test_single_batch_load(spark, data_root, scale):
    tables = str(data_root / scale)
    stored, stations, obs, meta = _inputs(spark, tables)
    expected, outcomes, _ = brute_force_load(stored, stations, obs, meta)
    _same(_table(jobs.incremental_load(spark, tables)), expected)
    report = {r.fetch_id: r for r in jobs.run_report(spark, tables).collect()}
    assert {k: (r.status, r.n_upserted) for k, r in report.items()} == {
        k: (s, n) for k, (s, n, _) in outcomes.items()
    }


@pytest.mark.parametrize("scale", SCALES)
def test_streaming_load_equals_one_fetch_at_a_time(spark, data_root, scale):
    tables = str(data_root / scale)
    stored, stations, obs, meta = _inputs(spark, tables)
    expected, _, _ = brute_force_load(stored, stations, obs, meta, sequential=True)
    _same(_table(stream_load.streaming_load_job(spark, tables)), expected)


def test_reload_changes_nothing(spark, data_root):
    tables = str(data_root / "sf0.001")
    session.prepare(spark)
    store = store_over_tables(spark, tables, session.scratch_path(spark, "twice"))
    obs = read_table(spark, tables, "observation_payloads")
    meta = read_table(spark, tables, "station_payloads")
    single.load(spark, store, obs, meta)
    first = _table(store.observations(spark))
    second = single.load(spark, store, obs, meta)
    assert _table(store.observations(spark)) == first
    assert second.rows.count() == 0


def test_replay_applies_corrections_at_or_before_marks(spark, data_root):
    tables = str(data_root / "sf0.001")
    stored, stations, obs, meta = _inputs(spark, tables)
    # Without windows every feature of a usable fetch is a candidate: the plain
    # rule with marks so old that every window covers all reports.
    expected, _, _ = brute_force_load(stored, stations, obs, meta, ignore_windows=True)
    _same(_table(jobs.replay_landed_payloads(spark, tables)), expected)
