"""Fetching on the executors with a file-backed transport, then loading."""

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from wxflow import session
from wxflow.plans import load as single
from wxflow.sources import fetch
from wxflow.sources.store import open_store

UTC = dt.timezone.utc


def _write(root: Path, rel: str, doc) -> None:
    target = root / f"{rel}.json"
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_text(json.dumps(doc))


def test_fetch_land_and_load(spark, scratch_dir):
    # Made-up service responses for the test.
    root = Path(scratch_dir) / "service"
    # The loader admits reports from the last 7 days before the response lands.
    now = dt.datetime.now(UTC).replace(microsecond=0)
    recent = (now - dt.timedelta(hours=1)).isoformat()
    older = (now - dt.timedelta(hours=2)).isoformat()
    feats = [
        {"properties": {"station": "https://x.test/stations/KATL", "timestamp": recent,
                        "temperature": {"value": 2.675}, "windSpeed": {"value": 5.0}}},
        {"properties": {"station": "https://x.test/stations/KATL", "timestamp": older,
                        "temperature": {"value": 1.0}}},
    ]
    _write(root, "stations/KATL/observations", {"type": "FeatureCollection", "features": feats})
    _write(root, "stations/KATL", {"properties": {"stationIdentifier": "KATL", "name": "Test",
                                                   "timeZone": "UTC"},
                                    "geometry": {"coordinates": [-84.4, 33.6]}})
    transport = fetch.FileTransport(str(root))
    at = now
    planned = spark.createDataFrame(
        [(1, "KATL", at - dt.timedelta(days=7), at), (1, "003PG", at - dt.timedelta(days=7), at)],
        "request_id long, requested_id string, window_start timestamp, window_end timestamp",
    )
    landing = f"{scratch_dir}/landing"
    obs = fetch.land(fetch.fetch_observations(spark, planned, transport, "https://x.test", 2),
                     f"{landing}/observations")
    got = {r.requested_id: r for r in obs.collect()}
    assert got["KATL"].http_status == 200 and got["003PG"].http_status == 404
    meta = fetch.land(fetch.fetch_station_metadata(spark, obs, transport, "https://x.test", 2),
                      f"{landing}/metadata")
    assert [r.requested_id for r in meta.collect()] == ["KATL"]

    session.prepare(spark)
    store = open_store(spark, f"{scratch_dir}/store")
    result = single.load(spark, store, obs, meta)
    rows = store.observations(spark).orderBy("observation_timestamp").collect()
    assert [(r.station_id, r.temperature) for r in rows] == [("KATL", 1.0), ("KATL", 2.67)]
    assert store.stations(spark).collect()[0].station_name == "Test"
    statuses = {r.requested_id: r.status for r in result.report.collect()}
    assert statuses == {"KATL": "loaded", "003PG": "error"}
    assert result.report.where(F.col("requested_id") == "KATL").first().mode == "backfill"
