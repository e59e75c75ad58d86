"""Station versions against a plain walk through all states."""

import datetime as dt

import pytest
from plain_rules import station_row

from wxflow import jobs, schemas, session
from wxflow.operators import history
from wxflow.schemas import STATION_ATTRIBUTES
from wxflow.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_versions_equal_a_walk_through_all_states(spark, data_root, scale):
    tables = str(data_root / scale)
    session.prepare(spark)
    states = {r[0]: [(None, tuple(r[1:]))] for r in read_table(spark, tables, "stations").collect()}
    for fetch in read_table(spark, tables, "station_payloads").orderBy("fetched_at", "fetch_id").collect():
        row = station_row(fetch.asDict())
        if row is not None and row["valid"]:
            states.setdefault(row["station_id"], []).append((fetch.fetched_at, tuple(row[a] for a in STATION_ATTRIBUTES)))
    expected = []
    for station, known in states.items():
        runs = [s for i, s in enumerate(known) if not i or known[i - 1][1] != s[1]]
        ends = [at for at, _ in runs[1:]] + [None]
        expected += [(station, n, at, end, *state) for n, ((at, state), end) in enumerate(zip(runs, ends), 1)]
    found = [tuple(r) for r in jobs.station_history(spark, tables).collect()]
    assert sorted(found, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])
    latest = {(r[0], *r[4:]) for r in found if r[3] is None}
    assert latest == {tuple(r) for r in jobs.upsert_stations(spark, tables).collect()}


def test_a_state_that_returns_is_a_new_version(spark):
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    names = ["Old", "Old", "old", "Old ", None, None, "Old"]
    candidates = [("A", day + dt.timedelta(minutes=20 * (i // 2)), i, n, None, 1.0, None) for i, n in enumerate(names)]
    found = history.station_versions(
        spark.createDataFrame([("A", "Old", None, 1.0, None), ("B", None, None, None, None)], schemas.STATIONS),
        spark.createDataFrame(
            candidates,
            "station_id string, fetched_at timestamp, fetch_id long, station_name string, station_timezone string, "
            "latitude double, longitude double",
        ),
    ).collect()
    assert sorted((r.station_id, r.version, r.station_name) for r in found if r.station_id == "A") == [
        ("A", 1, "Old"), ("A", 2, "old"), ("A", 3, "Old "), ("A", 4, None), ("A", 5, "Old"),
    ]
    assert [(r.version, r.valid_from, r.valid_to) for r in found if r.station_id == "B"] == [(1, None, None)]
