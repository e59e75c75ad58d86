"""Payload parsing against the plain-Python rules, on landed and built rows."""

import datetime as dt
import json

import pandas as pd
import pytest
from frames import assert_same_rows
from plain_rules import features, flatten, station_row

from wxflow import schemas, session
from wxflow.sources import payloads as pl
from wxflow.sources.tables import read_table

UTC = dt.timezone.utc
AT = dt.datetime(2024, 1, 29, 12, tzinfo=UTC)


def _feature(station="https://x.test/stations/KATL", ts="2024-01-29T10:00:00+00:00", **measures):
    props = {"station": station, "timestamp": ts}
    props.update(measures)
    return {"type": "Feature", "properties": props}


def built_payloads():
    """Observation responses covering the odd shapes (made up for the test)."""
    bodies = [
        {"features": []},
        {"features": [{"properties": {}}]},
        {"features": [_feature(temperature={"value": -4}, windSpeed={"value": 0},
                               barometricPressure={"value": 98710})]},
        {"features": [_feature(temperature={"value": "21.5"})]},
        {"features": [_feature(temperature=None)]},
        {"features": [_feature(temperature={"value": None}, dewpoint={"value": True})]},
        {"features": [_feature(temperature={"value": 2.675}, dewpoint={"value": 0.125},
                               windSpeed={"value": -2.675}, relativeHumidity={"value": 1.005},
                               barometricPressure={"value": 0.375})]},
        {"features": [_feature(station="KATL"), _feature(station="s/"), _feature(station=""),
                      _feature(station=None), _feature(station="https://x.test/stations/KATL/")]},
        {"features": [_feature(ts="2024-01-01T00:00:00-05:00"), _feature(ts="2024"),
                      _feature(ts="2024-02-30T00:00:00Z"), _feature(ts=None),
                      _feature(ts="2024-01-01T00:00:00.5Z")]},
        {"features": [_feature(), _feature()]},
        {"type": "FeatureCollection"},
        {"features": None},
    ]
    rows = [
        (i + 1, 10, "KATL", AT, 200, json.dumps(b), None) for i, b in enumerate(bodies)
    ]
    rows += [
        (100, 10, "KATL", AT, 200, '{"features": [{"properties": {"sta', None),
        (101, 10, "KATL", AT, 200, "<html><body>Bad gateway</body></html>", None),
        (102, 10, "KATL", AT, 200, "[1, 2]", None),
        (103, 10, "KATL", AT, 404, '{"title": "Not Found"}', "404 from the service"),
        (104, 10, "KATL", AT, None, None, "timed out"),
        (105, 10, "KATL", AT, 503, None, "503 from the service"),
    ]
    return rows


def _as_dicts(rows):
    cols = schemas.PAYLOADS.fieldNames()
    return [dict(zip(cols, r)) for r in rows]


def _expected_flat(rows):
    out = []
    for fetch_id, pos, f in features(rows):
        flat = flatten(f)
        flat.update(fetch_id=fetch_id, pos=pos)
        out.append(flat)
    return pd.DataFrame(out)


def _spark_flat(spark, rows_df):
    return pl.observation_rows(rows_df).toPandas()


def _compare_flat(got, expected):
    cols = ["fetch_id", "pos", "station_url", "station_id", "timestamp_text",
            "observation_timestamp", *schemas.MEASURES, "reject_reason"]
    if expected.empty:
        assert got.empty
        return
    expected["observation_timestamp"] = pd.to_datetime(expected["observation_timestamp"])
    assert_same_rows(got[cols], expected[cols], float_tol=0.0)


def test_built_payloads_flatten_like_python(spark):
    rows = built_payloads()
    df = spark.createDataFrame(rows, schemas.PAYLOADS)
    _compare_flat(_spark_flat(spark, df), _expected_flat(_as_dicts(rows)))


def test_built_payload_examples(spark):
    df = spark.createDataFrame(built_payloads(), schemas.PAYLOADS)
    flat = {(r.fetch_id, r.pos): r for r in pl.observation_rows(df).collect()}
    assert 1 not in {k[0] for k in flat}  # empty feature list
    assert flat[(2, 0)].station_id is None and flat[(2, 0)].reject_reason == "missing_station"
    full = flat[(3, 0)]
    assert (full.station_id, full.temperature, full.barometric_pressure) == ("KATL", -4.0, 98710.0)
    assert (full.wind_speed, full.dewpoint, full.reject_reason) == (0.0, None, None)
    assert flat[(4, 0)].reject_reason == "bad_value" and flat[(4, 0)].temperature is None
    assert flat[(5, 0)].reject_reason == "bad_value"
    assert flat[(6, 0)].reject_reason == "bad_value" and flat[(6, 0)].temperature is None
    r = flat[(7, 0)]
    assert (r.temperature, r.dewpoint, r.wind_speed, r.relative_humidity, r.barometric_pressure) == (
        2.67, 0.12, -2.67, 1.0, 0.38)
    assert [flat[(8, i)].station_id for i in range(5)] == ["KATL", "", None, None, ""]
    assert flat[(9, 0)].observation_timestamp.replace(tzinfo=UTC) == dt.datetime(2024, 1, 1, 5, tzinfo=UTC)
    assert [flat[(9, i)].observation_timestamp for i in (1, 2, 3)] == [None, None, None]
    assert (flat[(10, 0)].pos, flat[(10, 1)].pos) == (0, 1)
    docs = pl.with_document(df)
    classes = {
        r.fetch_id: r.c
        for r in docs.select(
            "fetch_id", pl.fetch_error_class(docs["http_status"], docs["usable"]).alias("c")
        ).collect()
    }
    assert classes[100] == classes[101] == classes[102] == "bad_body"
    assert (classes[103], classes[104], classes[105], classes[3]) == (
        "not_found", "not_reachable", "unavailable", None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_payloads_flatten_like_python(spark, data_root, scale):
    df = read_table(spark, str(data_root / scale), "observation_payloads")
    rows = [r.asDict() for r in df.collect()]
    _compare_flat(_spark_flat(spark, df), _expected_flat(rows))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_station_payloads_like_python(spark, data_root, scale):
    df = read_table(spark, str(data_root / scale), "station_payloads")
    expected = pd.DataFrame([s for s in (station_row(r.asDict()) for r in df.collect()) if s])
    got = pl.station_rows(df).toPandas()
    cols = list(expected.columns)
    got["n_coordinates"] = got["n_coordinates"].astype("float")
    expected["n_coordinates"] = expected["n_coordinates"].astype("float")
    assert_same_rows(got[cols], expected[cols], float_tol=0.0)


def test_a_body_is_one_whole_object(spark):
    """Text after the object spoils a body; a repeated key does not, and its last value counts."""
    session.prepare(spark)
    bodies = ['{"features":[]} x', '{"features":[]}] x', '{"features":[]},{}', '{"features":[],"features":[{}]}', ' {}\n']
    rows = [(i, 1, "KATL", AT, 200, body, None) for i, body in enumerate(bodies)]
    parsed = pl.parse_fetches(spark.createDataFrame(rows, schemas.PAYLOADS))
    got = {r.fetch_id: (r.usable, r.n) for r in parsed.selectExpr("fetch_id", "usable", "size(features) n").collect()}
    assert [got[i][0] for i in range(5)] == [False, False, False, True, True]
    assert got[3][1] == 1


def test_station_payload_shapes(spark):
    # Made-up metadata responses for the test.
    bodies = {
        1: {"properties": {"stationIdentifier": "KATL", "name": "Test", "timeZone": "UTC"},
            "geometry": {"coordinates": [-84.4, 33.6]}},
        2: {"properties": {"stationIdentifier": "", "name": None}, "geometry": None},
        3: {"properties": {"stationIdentifier": "katl"}, "geometry": {"coordinates": [-84.4]}},
        4: {"properties": {}, "geometry": {}},
    }
    rows = [(k, 1, "KATL", AT, 200, json.dumps(b), None) for k, b in bodies.items()]
    got = {r.fetch_id: r for r in pl.station_rows(spark.createDataFrame(rows, schemas.PAYLOADS)).collect()}
    assert (got[1].station_id, got[1].longitude, got[1].latitude, got[1].valid) == ("KATL", -84.4, 33.6, True)
    assert (got[2].station_id, got[2].station_name, got[2].valid) == ("KATL", None, False)
    assert (got[3].station_id, got[3].n_coordinates, got[3].longitude, got[3].valid) == ("katl", 1, None, False)
    assert (got[4].station_id, got[4].n_coordinates, got[4].latitude, got[4].valid) == ("KATL", None, None, True)
