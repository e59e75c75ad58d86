"""The whole load for a list of stations in one call: plan, fetch, store, report."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow import session
from wxflow.functions.timestamps import utc_instant
from wxflow.operators import merge, windows
from wxflow.plans import load as single
from wxflow.schemas import MEASURES, OBSERVATION_KEY
from wxflow.sources import fetch
from wxflow.sources import payloads as pl
from wxflow.sources.store import Store


def load_stations(
    spark: SparkSession,
    store: Store,
    station_ids: DataFrame,
    now=None,
    transport=None,
    base_url: str | None = None,
) -> DataFrame:
    """Bring the store up to date for the stations in ``station_ids`` (column ``requested_id``).

    Windows start from the store's own marks and end at ``now``, by default the
    present. Stations are asked for their description only if they have
    something new, and all valid descriptions are stored before reports are
    checked. A station that fails leaves the others loaded. Raw responses stay
    under the store's ``landed`` folder, and the load is one version of it.

    Returns one row per station: ``requested_id``, ``mode``, ``window_start``,
    ``window_end``, ``metadata_requested``, ``status``, ``n_upserted``, ``error``.
    ``transport`` answers the requests (see ``wxflow.sources.fetch``).
    """
    session.prepare(spark)
    session.checkpoint_root(spark)
    run_time = utc_instant(now or _dt.datetime.now(_dt.timezone.utc))
    version = store.version(spark)
    landed = f"{store.root}/landed/{version.number + 1:012d}-{uuid.uuid4().hex[:8]}"

    asked = station_ids.select("requested_id").distinct()
    planned = windows.with_marks(asked, store.marks(spark, version)).select(
        F.lit(version.number + 1).cast("long").alias("request_id"),
        "requested_id",
        *windows.window_columns(F.lit(run_time), F.col("mark")),
    )
    # Fixed before anything is fetched, so every step sees the same windows.
    planned = planned.checkpoint(eager=True)
    responses = fetch.land(fetch.fetch_observations(spark, planned, transport, base_url), f"{landed}/observations")

    parsed = pl.parse_fetches(responses).checkpoint(eager=True)
    wanted = planned.select(F.col("requested_id").alias("_asked"), "mode", "window_start", "window_end")
    fetches = parsed.drop("features").join(wanted, F.col("requested_id").eqNullSafe(F.col("_asked"))).drop("_asked")
    features = pl.flatten_features(pl.explode_parsed(parsed)).select(
        "fetch_id", "pos", *OBSERVATION_KEY, *MEASURES, "reject_reason"
    )
    admitted = windows.admit(features, fetches).checkpoint(eager=True)

    news = fetches.join(admitted.select("fetch_id"), "fetch_id", "left_semi")
    described = fetch.land(fetch.fetch_metadata_of(spark, news, transport, base_url), f"{landed}/metadata")
    valid = single.valid_station_candidates(described).checkpoint(eager=True)
    stations = merge.upsert_station_rows(store.stations(spark, version), valid).checkpoint(eager=True)
    found = valid.select(F.col("requested_id").alias("_described"), F.lit(True).alias("meta_valid"))
    metadata = news.join(found, F.col("requested_id").eqNullSafe(F.col("_described"))).select("fetch_id", "meta_valid")

    plan = single.judge_fetches(admitted, fetches, stations, metadata, ("requested_id", "pos"))
    result = single.write_load(spark, store, single.materialise(plan), responses)
    return result.outcomes.select(
        "requested_id",
        "mode",
        "window_start",
        "window_end",
        (F.col("n_admitted") > 0).alias("metadata_requested"),
        "status",
        "n_upserted",
        "error",
    )
