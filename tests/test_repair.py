"""Missing stretches are fetched again, each on its own."""

import datetime as dt
import json
import sys
from dataclasses import dataclass

from pyspark import cloudpickle

from wxflow import schemas, session
from wxflow.plans import repair
from wxflow.plans.repair import repair_gaps
from wxflow.sources.payloads import observation_rows
from wxflow.sources.store import open_store
from wxflow.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])
NOON = dt.datetime(2024, 1, 10, 12)


@dataclass(frozen=True)
class MadeUpService:
    """Answers any window with all invented reports: (station, station named, hours after noon, temperature)."""

    reports: tuple

    def __call__(self, url, params, timeout):
        station = url.split("/stations/")[1].split("/")[0]
        if station == "DOWN":
            return 503, None, "the service answered 503"
        found = [
            {
                "properties": {
                    "station": f"s/{named}",
                    "timestamp": f"{(NOON + dt.timedelta(hours=hours)).isoformat()}+00:00",
                    "temperature": {"value": value},
                }
            }
            for asked, named, hours, value in self.reports
            if asked == station
        ]
        return 200, json.dumps({"features": found}), None


def test_gaps_are_filled_once_and_apart(spark, scratch_dir):
    session.prepare(spark)
    store = open_store(spark, f"{scratch_dir}/store")
    assert repair_gaps(spark, store, transport=MadeUpService(())).isEmpty()

    at = {"A": (0, 2, 14, 20), "B": (0, 3), "DOWN": (0, 30), "ONE": (5,)}
    rows = [(s, (NOON + dt.timedelta(hours=h)).replace(tzinfo=dt.timezone.utc), 1.0, *[None] * 5) for s, hours in at.items() for h in hours]
    change = store.change(spark)
    change.merge_observations(spark.createDataFrame(rows, schemas.WEATHER_OBSERVATIONS))
    change.publish()
    stored = set(store.observations(spark).collect())

    service = MadeUpService((
        ("A", "A", 1, 5.0),  # Not in a gap: these two reports are two hours apart.
        ("A", "A", 2, 5.0), ("A", "A", 14, 5.0),  # Stored already.
        ("A", "A", 2 + 0.5 / 3600, 5.0),  # Less than a second after the gap's start.
        ("A", "A", 5, 5.0), ("A", "A", 5, 6.0), ("A", "A", 13, None),
        ("A", "B", 6, 5.0),  # Another station's.
        ("A", "A", 7, "bad"), ("A", "A", 40, 5.0),
    ))
    report = {(r.station_id, (r.gap_start - NOON).total_seconds() / 3600): tuple(r)[2:] for r in repair_gaps(spark, store, transport=service).collect()}
    end = lambda hours: NOON + dt.timedelta(hours=hours)
    assert report == {
        ("A", 2): (end(14), 2, 8 * 3600.0),
        ("A", 14): (end(20), 0, 6 * 3600.0),
        ("B", 0): (end(3), 0, 3 * 3600.0),
        ("DOWN", 0): (end(30), 0, 30 * 3600.0),
    }
    after = set(store.observations(spark).collect())
    assert stored < after
    assert {(r.station_id, r.observation_timestamp, r.temperature) for r in after - stored} == {
        ("A", end(5), 6.0), ("A", end(13), None),
    }
    versions = store.versions(spark)
    again = repair_gaps(spark, store, transport=service).collect()
    assert sum(r.n_recovered for r in again) == 0 and store.versions(spark) == versions


def test_filter_of_recovered_reports_repeats_less_parsing(spark, data_root):
    session.prepare(spark)
    responses = read_table(spark, str(data_root / "sf0.001"), "observation_payloads")
    gaps = spark.sql("SELECT 'S' station_id, timestamp'2024-01-10' gap_start, timestamp'2024-01-11' gap_end")
    filtered = observation_rows(responses).where("reject_reason IS NULL AND station_id = requested_id")

    def parsing(rows):
        return rows._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "").count("schemaofvariant")

    assert parsing(repair.recovered_reports(responses, gaps)) < parsing(filtered)
