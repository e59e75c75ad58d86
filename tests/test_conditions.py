"""Current conditions: landing order, micro-batches, corrections and restarts."""

import datetime as dt
import json
from pathlib import Path

from plain_rules import features, flatten
from pyspark.sql import functions as F
from test_streaming import _move_file

from wxflow import schemas, session
from wxflow.schemas import MEASURES
from wxflow.sources.store import open_store
from wxflow.sources.tables import read_table
from wxflow.streaming import conditions

DAY = dt.datetime(2024, 1, 10, 12)


def plain_conditions(fetches):
    """(station, measure): (value, time), from one report after another."""
    fetched = {f["fetch_id"]: f["fetched_at"] for f in fetches}
    reports = {}
    for fetch, pos, feature in features(fetches):
        row = flatten(feature)
        time = row["observation_timestamp"]
        if row["reject_reason"] or not row["station_id"] or time > fetched[fetch]:
            continue
        key, version = (row["station_id"], time), (fetched[fetch], fetch, pos)
        if key not in reports or reports[key][0] < version:
            reports[key] = version, row
    current = {}
    for (station, time), (_, row) in sorted(reports.items(), key=lambda r: r[0]):
        current |= {(station, m): (row[m], time) for m in MEASURES if row[m] is not None}
    return current


def made_up_fetch(number, hours_later, *reports):
    """A fetch with invented reports: (station, days before, temperature)."""
    found = [
        {
            "properties": {
                "station": f"s/{station}",
                "timestamp": f"{DAY - dt.timedelta(days=days):%Y-%m-%dT%H:%M:%S}+00:00",
                "temperature": {"value": value},
            }
        }
        for station, days, value in reports
    ]
    at = (DAY + dt.timedelta(hours=hours_later)).replace(tzinfo=dt.timezone.utc)
    return number, 1, "any", at, 200, json.dumps({"features": found}), None


def current(spark, store):
    rows = store.table(spark, "current_conditions").collect()
    found = {(r.station_id, r.measure): (r.value, r.observation_timestamp) for r in rows}
    assert len(found) == len(rows)
    return found


def stream(spark, scratch_dir, name, parts):
    """Land the parts one after another, restarting the stream after each."""
    root = f"{scratch_dir}/{name}"
    store = open_store(spark, f"{root}/store")

    def run():
        conditions.start_conditions_stream(
            spark, store, f"{root}/landing", f"{root}/checkpoint", max_files_per_trigger=1
        ).awaitTermination()
        return current(spark, store)

    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{root}/staged/{i}")
        _move_file(f"{root}/staged/{i}", f"{root}/landing")
        found = run()
    return store, run, found


def test_equals_one_report_at_a_time_in_any_order(spark, data_root, scratch_dir):
    session.prepare(spark)
    fetches = read_table(spark, str(data_root / "odd"), "observation_payloads")
    expected = plain_conditions([r.asDict() for r in fetches.collect()])
    assert expected
    parts = fetches.randomSplit([1.0, 2.0, 1.0], seed=3)
    store, run, found = stream(spark, scratch_dir, "mixed", parts)
    assert found == expected

    # Forget that the last micro-batch was finished: it runs again and publishes nothing.
    versions = store.versions(spark)
    last = max(Path(scratch_dir, "mixed/checkpoint/commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    assert run() == expected and store.versions(spark) == versions
    assert conditions.streaming_current_conditions_job(spark, str(data_root / "odd")).count() == len(expected)


def test_a_value_taken_back_gives_way_to_the_one_before(spark, scratch_dir):
    session.prepare(spark)
    fetches = [
        made_up_fetch(1, 1, ("A", 5, 1.0), ("A", 3, 3.0), ("B", 2, 7.0), ("C", 0, 9.0)),
        made_up_fetch(2, 2, ("A", 0, 6.0), ("B", 1, 8.0), ("", 0, 5.0), ("C", -1, 5.0)),
        made_up_fetch(3, 3, ("A", 0, None), ("B", 1, None), ("B", 2, 7.5), ("C", 0, "bad")),
        made_up_fetch(4, 4, ("A", 3, None), ("C", 0, None)),
    ]
    parts = [spark.createDataFrame([f], schemas.PAYLOADS) for f in fetches]
    plain = [r.asDict() for p in parts for r in p.collect()]
    expected = plain_conditions(plain)
    assert {k[0]: v[0] for k, v in expected.items()} == {"A": 1.0, "B": 7.5}
    assert stream(spark, scratch_dir, "forwards", parts)[2] == expected
    assert stream(spark, scratch_dir, "backwards", parts[::-1])[2] == expected
    store = stream(spark, scratch_dir, "nothing", [parts[0].where(F.lit(False))])[0]
    assert store.table(spark, "current_conditions").isEmpty()
