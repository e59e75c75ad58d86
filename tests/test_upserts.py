"""Upserts of flat batches: whole-row replacement, last row wins, whole-batch rejection."""

import datetime as dt
from pathlib import Path

from wxflow import schemas, session
from wxflow.operators import merge
from wxflow.plans import upserts
from wxflow.sources.store import open_store, register_views

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 20, 10, tzinfo=UTC)
LATER = dt.datetime(2024, 1, 30, tzinfo=UTC)


def _store(spark, root):
    stations = spark.createDataFrame(
        [("KATL", "Test", "UTC", 33.6, -84.4), ("KZQX", None, None, None, None)], schemas.STATIONS
    )
    stored = spark.createDataFrame(
        [
            ("KATL", T0, 10.0, 1.0, 5.0, 101000.0, 50.0, None),
            ("KATL", T0 + dt.timedelta(hours=1), 11.0, 1.0, 6.0, None, 51.0, None),
            ("KZQX", T0, 3.0, None, None, None, None, 0.5),
        ],
        schemas.WEATHER_OBSERVATIONS,
    )
    session.prepare(spark)
    store = open_store(spark, root)
    change = store.change(spark)
    change.replace("stations", stations)
    change.merge_observations(stored)
    change.publish()
    return store


def _updates(spark):
    # Made-up correction batches for the test.
    rows = [
        (1, 0, LATER, "KATL", T0, None, 1.0, 5.0, 101000.0, 50.0, None),  # NULL erases 10.0
        (1, 1, LATER, "KATL", T0 + dt.timedelta(hours=2), 1.0, None, None, None, None, None),
        (1, 2, LATER, "KATL", T0 + dt.timedelta(hours=2), 2.0, None, None, None, None, None),
        (1, 2, LATER, "KATL", T0 + dt.timedelta(hours=2), 2.0, None, None, None, None, None),
        (2, 0, LATER, "KZQX", T0, 4.0, None, None, None, None, None),
        (2, 1, LATER, "XXXX", T0, 4.0, None, None, None, None, None),  # unknown station
        (3, 0, LATER, None, T0, 4.0, None, None, None, None, None),  # missing station
    ]
    return spark.createDataFrame(rows, schemas.OBSERVATION_UPDATES)


def test_apply_batches(spark, scratch_dir):
    store = _store(spark, f"{scratch_dir}/store")
    updates = _updates(spark)
    upserts.apply_batches(spark, store, updates)
    table = {(r.station_id, r.observation_timestamp.replace(tzinfo=UTC)): r
             for r in store.observations(spark).collect()}
    assert len(table) == 4
    assert table[("KATL", T0)].temperature is None  # replaced whole
    assert table[("KATL", T0 + dt.timedelta(hours=2))].temperature == 2.0  # last row wins
    assert table[("KZQX", T0)].temperature == 3.0  # batch 2 rejected whole
    assert table[("KATL", T0 + dt.timedelta(hours=1))].temperature == 11.0  # untouched
    counts = {r.batch_id: r for r in upserts.batch_counts(updates, store.stations(spark)).collect()}
    assert (counts[1].accepted, counts[1].n_rows, counts[1].n_upserted, counts[1].n_keys) == (True, 4, 4, 2)
    assert (counts[2].accepted, counts[2].n_upserted) == (False, 0)
    assert (counts[3].accepted, counts[3].n_rows, counts[3].n_keys) == (False, 1, 0)
    reasons = {r.batch_id: r.reason for r in merge.batch_rejections(updates, store.stations(spark)).collect()}
    assert reasons == {2: "unknown_station", 3: "missing_station"}

    before = sorted(store.observations(spark).collect())
    upserts.apply_batches(spark, store, updates)
    assert sorted(store.observations(spark).collect()) == before  # applying twice = once

    # Rejected batches stay available, rows and reason, once for each time they came.
    kept = store.table(spark, "rejected_rows").collect()
    assert sorted((r.batch_id, r.pos, r.station_id or "", r.reason) for r in kept) == sorted(
        2 * [(2, 0, "KZQX", "unknown_station"), (2, 1, "XXXX", "unknown_station"), (3, 0, "", "missing_station")]
    )
    assert {r.batch_id: r.n_bad for r in store.table(spark, "rejected_batches").collect()} == {2: 1, 3: 1}


def test_input_without_rows_publishes_nothing(spark, scratch_dir):
    store = _store(spark, f"{scratch_dir}/store")
    before = store.versions(spark)
    upserts.apply_batches(spark, store, _updates(spark).limit(0))
    assert store.versions(spark) == before


def test_only_touched_dates_are_written(spark, scratch_dir):
    store = _store(spark, f"{scratch_dir}/store")
    rows = [(9, 0, LATER, "KZQX", T0 + dt.timedelta(days=5), 1.0, None, None, None, None, None)]
    before = store.version(spark)
    upserts.apply_batches(spark, store, spark.createDataFrame(rows, schemas.OBSERVATION_UPDATES))
    after = store.version(spark)
    assert set(after.dates) == {"2024-01-20", "2024-01-25"}
    assert after.dates["2024-01-20"] == before.dates["2024-01-20"]
    written = Path(store.root, "weather_observations", f"write={after.dates['2024-01-25']}")
    assert [p.name for p in written.glob("obs_date=*")] == ["obs_date=2024-01-25"]


def test_open_store_is_safe_to_repeat(spark, scratch_dir):
    session.prepare(spark)
    store = open_store(spark, f"{scratch_dir}/fresh")
    assert store.observations(spark).count() == 0 and store.stations(spark).count() == 0
    _store(spark, f"{scratch_dir}/fresh")
    again = open_store(spark, f"{scratch_dir}/fresh/")
    assert again.observations(spark).count() == 3
    register_views(spark, again)
    got = spark.sql(
        "SELECT count(*) AS n FROM weather_observations WHERE obs_date = DATE '2024-01-20'"
    ).first()
    assert got.n == 3
