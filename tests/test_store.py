"""Versions of the store: loads that stop midway, and stations that only new reports make known."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from wxflow import schemas, session
from wxflow.plans import load as single
from wxflow.sources.store import open_store
from wxflow.streaming import stream_load

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 10, tzinfo=UTC)


def at(hours):
    return START + dt.timedelta(hours=hours)


def observation_fetch(number, station, hour, reports):
    """A made-up response with (station named, hour) reports."""
    features = [
        {"properties": {"station": f"s/{named}", "timestamp": at(when).isoformat(), "temperature": {"value": number}}}
        for named, when in reports
    ]
    return number, number, station, at(hour), 200, json.dumps({"features": features}), None


def metadata_fetch(number, station, hour, name="x"):
    """The made-up station description that follows that fetch."""
    body = {"properties": {"stationIdentifier": station, "name": name}, "geometry": {"coordinates": [1.0, 2.0]}}
    return number + 1000, number, station, at(hour) + dt.timedelta(minutes=1), 200, json.dumps(body), None


def landed(spark, rows):
    return spark.createDataFrame(rows, schemas.PAYLOADS)


class Stopped(Exception):
    """Stands for a job that dies."""


@pytest.fixture()
def stop_after(monkeypatch):
    """Make the session die right after the given number of table writes."""
    write = DataFrameWriter.parquet

    def arm(writes):
        left = [writes]

        def dying(self, *args, **kwargs):
            write(self, *args, **kwargs)
            left[0] -= 1
            if not left[0]:
                raise Stopped

        monkeypatch.setattr(DataFrameWriter, "parquet", dying)

    yield arm


def test_a_load_that_stops_leaves_the_tables_as_they_were(spark, scratch_dir, stop_after, monkeypatch):
    session.prepare(spark)
    store = open_store(spark, f"{scratch_dir}/store")
    first = [observation_fetch(1, "A", 5, [("A", 1), ("A", 2)])], [metadata_fetch(1, "A", 5)]
    second = [observation_fetch(2, "A", 30, [("A", 3), ("A", 27)]), observation_fetch(3, "B", 30, [("X", 9)])]
    second = second, [metadata_fetch(2, "A", 30, "renamed"), metadata_fetch(3, "B", 30)]
    single.load(spark, store, *(landed(spark, part) for part in first))

    def tables():
        version = store.version(spark)
        names = ["stations", "station_marks", "quarantine", "run_reports"]
        return [sorted(map(str, store.observations(spark).collect()))] + [
            sorted(map(str, store.table(spark, name, version).collect())) for name in names
        ]

    before, version = tables(), store.version(spark)
    for writes in range(1, 6):
        stop_after(writes)
        with pytest.raises(Stopped):
            single.load(spark, store, *(landed(spark, part) for part in second))
        assert tables() == before
    monkeypatch.undo()
    single.load(spark, store, *(landed(spark, part) for part in second))
    assert {(r.station_id, r.observation_timestamp.astimezone(UTC)) for r in store.observations(spark).collect()} == {
        ("A", at(h)) for h in (1, 2, 3, 27)
    }
    assert {r.station_id: r.station_name for r in store.stations(spark).collect()} == {"A": "renamed", "B": "x"}
    assert store.table(spark, "run_reports").count() == 3
    # The tables as they stood before are still there.
    assert store.observations(spark, version=version).count() == 2
    assert store.version_known_at(spark, at(29)).number == version.number
    assert store.version_known_at(spark, at(30)).number == version.number + 1


def test_a_station_batch_that_stops_is_applied_again(spark, scratch_dir, stop_after, monkeypatch):
    session.prepare(spark)
    store = open_store(spark, f"{scratch_dir}/store")
    batches = [landed(spark, [metadata_fetch(i, "A", hour, f"name {i}")]) for i, hour in ((1, 5), (2, 9), (3, 7))]
    stream_load.upsert_station_batch(spark, store, batches[0])
    for writes in (1, 2):
        stop_after(writes)
        with pytest.raises(Stopped):
            stream_load.upsert_station_batch(spark, store, batches[1])
        assert store.stations(spark).first().station_name == "name 1"
    monkeypatch.undo()
    for batch in batches[1:]:
        stream_load.upsert_station_batch(spark, store, batch)
    assert [r.station_name for r in store.stations(spark).collect()] == ["name 2"]


def test_two_loads_at_once_do_not_overwrite_each_other(spark, scratch_dir):
    store = open_store(spark, f"{scratch_dir}/store")
    one, other = store.change(spark), store.change(spark)
    one.publish()
    with pytest.raises(RuntimeError, match="published by another load"):
        other.publish()
