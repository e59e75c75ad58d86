"""Fetching from the weather service on the executors, and landing responses.

Each planned window becomes one GET of
``{base}/stations/{id}/observations?start=..&end=..``; each station whose
observation fetch returned reports gets one GET of ``{base}/stations/{id}``.
Requests run inside ``mapInArrow`` tasks, so they are spread over the cluster
and ``parallelism`` (the number of partitions) caps how many run at once. The
raw response is landed as it came (status, body, error text), never parsed
here: parsing, validation and loading read the landed rows, and a load can be
replayed from them without fetching again.

The transport is injectable: any picklable callable
``transport(url, params, timeout) -> (http_status, body, error)``. The default
uses ``urllib``; tests use a file-backed one.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import http.client
import sys
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow import schemas, session
from wxflow.operators import windows
from wxflow.sources import payloads as pl
from wxflow.sources import roster
from wxflow.sources.tables import read_table

# Functions of this module run inside Python tasks; shipping them by value
# means executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BASE_URL = "https://api.weather.gov"
BASE_URL_CONF = "wxflow.apiBaseUrl"
USER_AGENT_CONF = "wxflow.userAgent"
DEFAULT_USER_AGENT = "wxflow weather loader"
OBSERVATIONS_TIMEOUT = 30.0
METADATA_TIMEOUT = 10.0


@dataclass(frozen=True)
class HttpTransport:
    """GET over HTTP(S) with ``urllib``; failures become landed error rows."""

    user_agent: str = DEFAULT_USER_AGENT

    def __call__(self, url: str, params: dict | None, timeout: float):
        full = url + ("?" + urllib.parse.urlencode(params) if params else "")
        req = urllib.request.Request(full, headers={"User-Agent": self.user_agent})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, _error_body(e), f"the service answered {e.code} for {url}"
        except (http.client.HTTPException, OSError) as e:
            # Also a response that was cut off: it fails this fetch and no other.
            return None, None, f"no complete response from {url}: {e!r}"


def _error_body(error: urllib.error.HTTPError) -> str | None:
    """What the service sent along with an error, if it arrived whole."""
    try:
        return error.read().decode("utf-8", "replace") if error.fp is not None else None
    except (http.client.HTTPException, OSError):
        return None


@dataclass(frozen=True)
class FileTransport:
    """Serves responses from files under ``root``, named after the URL path.

    ``{root}/stations/KATL/observations.json`` answers the observations of
    KATL (any window); a missing file answers 404. Useful for tests and for
    replaying captured responses.
    """

    root: str

    def __call__(self, url: str, params: dict | None, timeout: float):
        path = urllib.parse.urlparse(url).path.strip("/")
        target = Path(self.root) / f"{path}.json"
        if not target.is_file():
            return 404, '{"title": "Not Found", "status": 404}', f"no file {target.name} under {self.root}"
        return 200, target.read_text(), None


def _fetch_id(*parts) -> int:
    """A stable 63-bit id for a fetch, from what identifies it."""
    digest = hashlib.sha1("|".join(str(p) for p in parts).encode()).digest()
    return int.from_bytes(digest[:8], "big") & 0x7FFFFFFFFFFFFFFF


def _iso(ts) -> str:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return ts.astimezone(_dt.timezone.utc).isoformat()


_LANDED = pa.schema(
    [
        ("fetch_id", pa.int64()),
        ("request_id", pa.int64()),
        ("requested_id", pa.string()),
        ("fetched_at", pa.timestamp("us", tz="UTC")),
        ("http_status", pa.int32()),
        ("body", pa.string()),
        ("error", pa.string()),
    ]
)


def _fetcher(base_url: str, transport, kind: str, timeout: float):
    base = base_url.rstrip("/")

    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                sid = r["requested_id"]
                quoted = urllib.parse.quote(sid if sid is not None else "", safe="")
                if kind == "observations":
                    url = f"{base}/stations/{quoted}/observations"
                    params = {"start": _iso(r["window_start"]), "end": _iso(r["window_end"])}
                else:
                    url = f"{base}/stations/{quoted}"
                    params = None
                status, body, error = transport(url, params, timeout)
                landed_at = _dt.datetime.now(_dt.timezone.utc)
                landed = {
                    "fetch_id": _fetch_id(kind, r["request_id"], sid, landed_at.isoformat()),
                    "request_id": r["request_id"],
                    "requested_id": sid,
                    "fetched_at": landed_at,
                    "http_status": status,
                    "body": body,
                    "error": error,
                }
                # Passed on at once, so a task holds one response at a time.
                yield pa.RecordBatch.from_pylist([landed], schema=_LANDED)

    return run


def _conf(spark: SparkSession, key: str, default: str) -> str:
    return spark.conf.get(key, None) or default


def fetch_observations(
    spark: SparkSession,
    planned: DataFrame,
    transport=None,
    base_url: str | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """One landed response per planned window (``request_id, requested_id,
    window_start, window_end``), fetched on the executors."""
    transport = transport or HttpTransport(_conf(spark, USER_AGENT_CONF, DEFAULT_USER_AGENT))
    base = base_url or _conf(spark, BASE_URL_CONF, DEFAULT_BASE_URL)
    n = parallelism or spark.sparkContext.defaultParallelism
    work = planned.select("request_id", "requested_id", "window_start", "window_end").repartition(n)
    return work.mapInArrow(
        _fetcher(base, transport, "observations", OBSERVATIONS_TIMEOUT), schemas.PAYLOADS
    )


def fetch_station_metadata(
    spark: SparkSession,
    observation_fetches: DataFrame,
    transport=None,
    base_url: str | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """One landed metadata response per observation fetch that returned reports."""
    with_reports = pl.feature_counts(observation_fetches).where(F.col("n_features") > 0)
    return fetch_metadata_of(spark, with_reports, transport, base_url, parallelism)


def fetch_metadata_of(
    spark: SparkSession,
    requests: DataFrame,
    transport=None,
    base_url: str | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """One metadata response for each ``request_id`` and ``requested_id``."""
    transport = transport or HttpTransport(_conf(spark, USER_AGENT_CONF, DEFAULT_USER_AGENT))
    base = base_url or _conf(spark, BASE_URL_CONF, DEFAULT_BASE_URL)
    n = parallelism or spark.sparkContext.defaultParallelism
    work = requests.select(
        "request_id",
        "requested_id",
        F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("timestamp").alias("window_end"),
    ).repartition(n)
    return work.mapInArrow(
        _fetcher(base, transport, "metadata", METADATA_TIMEOUT), schemas.PAYLOADS
    )


def land(responses: DataFrame, path: str) -> DataFrame:
    """Append fetched responses to a landing folder (fetching happens once,
    here); returns the landed rows read back."""
    spark = responses.sparkSession
    responses.write.mode("append").parquet(path)
    return spark.read.schema(schemas.PAYLOADS).parquet(path)


def latest_request_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows every recorded request plans against the stored marks."""
    requests = read_table(spark, tables_dir, "load_requests")
    ids = roster.first_requests(roster.resolve_roster(requests))
    station_marks = windows.marks(read_table(spark, tables_dir, "weather_observations"))
    return windows.request_windows(ids, requests, station_marks)


def fetch_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan each recorded request's windows against the stored marks, fetch
    them from the service (``wxflow.apiBaseUrl``), and land the responses in a
    folder of this job's own; returns the landed rows."""
    session.prepare(spark)
    planned = latest_request_windows(spark, tables_dir)
    landed = session.scratch_path(spark, "landed-observations")
    return land(fetch_observations(spark, planned), landed)


def fetch_station_metadata_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch metadata for every landed observation fetch that returned
    reports, and land the responses; returns the landed rows."""
    session.prepare(spark)
    obs = read_table(spark, tables_dir, "observation_payloads")
    landed = session.scratch_path(spark, "landed-metadata")
    return land(fetch_station_metadata(spark, obs), landed)
