"""One call from station ids to a report, on a store that lives on."""

import datetime as dt
import json
import sys
from dataclasses import dataclass

from pyspark import cloudpickle

from wxflow import session
from wxflow.plans.station_load import load_stations
from wxflow.sources.store import open_store

cloudpickle.register_pickle_by_value(sys.modules[__name__])
UTC = dt.timezone.utc
NOON = dt.datetime(2024, 1, 10, 12, tzinfo=UTC)


@dataclass(frozen=True)
class MadeUpService:
    """Answers from invented reports: (station asked for, station named, hours before noon)."""

    reports: tuple
    log: str
    without_metadata: tuple = ()

    def __call__(self, url, params, timeout):
        station, *rest = url.split("/stations/")[1].split("/")
        with open(self.log, "a") as log:
            log.write(f"{station} {rest} {(params or {}).get('start')}\n")
        if station == "DOWN":
            return 503, "busy", "the service answered 503"
        if not rest:
            if station in self.without_metadata:
                return 404, None, "not found"
            return 200, json.dumps({"properties": {"stationIdentifier": station}, "geometry": {"coordinates": [1, 2]}}), None
        features = [
            {"properties": {"station": f"s/{named}", "timestamp": (NOON - dt.timedelta(hours=hours)).isoformat()}}
            for asked, named, hours in self.reports
            if asked == station
        ]
        return 200, json.dumps({"features": features}), None


def test_load_report_and_next_load(spark, scratch_dir):
    session.prepare(spark)
    store = open_store(spark, f"{scratch_dir}/store")

    def run(ids, now, reports, **kwargs):
        log = f"{scratch_dir}/{now:%H%M}.log"
        rows = spark.createDataFrame([(i,) for i in ids], "requested_id string")
        report = load_stations(spark, store, rows, now, MadeUpService(tuple(reports), log, **kwargs))
        return {r.requested_id: r for r in report.collect()}, open(log).read().split("\n")[:-1]

    reports = [("A", "A", 3), ("A", "A", 2), ("A", "A", 2), ("A", "A", 200), ("B", "B", 1), ("C", "X", 1), ("D", "D", 1)]
    report, requests = run(["A", "A", "B", "C", "D", "E", "DOWN"], NOON, reports, without_metadata=("D",))
    assert {k: (r.status, r.n_upserted, r.metadata_requested) for k, r in report.items()} == {
        "A": ("loaded", 3, True), "B": ("loaded", 1, True), "C": ("error", 0, True), "D": ("error", 0, True),
        "E": ("no_new_data", 0, False), "DOWN": ("error", 0, False),
    }
    assert all((r.error is None) == (r.status != "error") for r in report.values())
    assert {r.mode for r in report.values()} == {"backfill"} and report["A"].window_end.astimezone(UTC) == NOON
    # One request for reports each, and one for the description where there was something new.
    assert sorted(r.split()[0] for r in requests) == ["A", "A", "B", "B", "C", "C", "D", "D", "DOWN", "E"]
    assert {r.station_id for r in store.stations(spark).collect()} == {"A", "B", "C"}

    later = NOON + dt.timedelta(hours=5)
    report, _ = run(["A", "B", "D"], later, [*reports, ("A", "A", -4)])
    assert {k: (r.mode, r.status, r.n_upserted) for k, r in report.items()} == {
        "A": ("incremental", "loaded", 1), "B": ("incremental", "no_new_data", 0), "D": ("backfill", "loaded", 1),
    }
    assert report["A"].window_start.astimezone(UTC) == NOON - dt.timedelta(hours=2, seconds=-1)
    stored = {(r.station_id, r.observation_timestamp.astimezone(UTC)) for r in store.observations(spark).collect()}
    assert stored == {(s, NOON - dt.timedelta(hours=h)) for s, h in [("A", 3), ("A", 2), ("B", 1), ("A", -4), ("D", 1)]}
    assert store.table(spark, "run_reports").count() == 9
