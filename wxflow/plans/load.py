"""One load of landed fetches into a store, for all stations at once.

Order of work, as set-based steps:

1. marks from the stored facts, and each observation fetch's window;
2. features of usable fetches, flattened and validated; admitted by window
   (or all of them when replaying);
3. each observation fetch paired with the first metadata fetch of the same
   request and station after it;
4. the station dimension upserted from every valid metadata response *first*,
   so that station references are checked against the updated dimension;
5. a per-fetch outcome: loaded, nothing new, or error with a reason; a fetch
   with any bad admitted feature, an unknown station or failed metadata loads
   nothing, so one station's bad batch never blocks another's;
6. the last version of each key among the loaded fetches' features replaces
   the stored row whole; only the touched dates are rewritten.

All of it is published as one new version of the store (``wxflow.sources.store``),
so a load that stops at any point has changed nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxflow import session
from wxflow.operators import merge, windows
from wxflow.schemas import MEASURES, OBSERVATION_KEY
from wxflow.sources import payloads as pl
from wxflow.sources.store import Store

FEATURE_ORDER = ["fetched_at", "fetch_id", "pos"]


@dataclass
class LoadPlan:
    """The DataFrames of one planned load (nothing written yet)."""

    stations: DataFrame  # the station dimension after the metadata upsert
    features: DataFrame  # candidate features with window, reason and fetch outcome
    outcomes: DataFrame  # one row per observation fetch
    rows: DataFrame  # the last version of each key among loaded features
    row_order: tuple = ("fetched_at", "fetch_id", "pos")  # later wins among one key's versions
    station_upserts: DataFrame | None = None  # every metadata upsert, in order (sequential)


def loaded_rows(features: DataFrame, outcomes: DataFrame, order) -> DataFrame:
    """Features of the fetches ``outcomes`` marks 'loaded', with the columns of
    ``order`` that live on the fetch (every version, not yet reduced)."""
    extra = [c for c in order if c not in features.columns]
    loaded = outcomes.where(F.col("status") == "loaded").select("fetch_id", *extra)
    return features.join(loaded, "fetch_id")


def last_versions(features: DataFrame, outcomes: DataFrame, order) -> DataFrame:
    """The last version of each key among the loaded fetches' features."""
    return merge.last_per_key(
        loaded_rows(features, outcomes, order),
        OBSERVATION_KEY,
        list(order),
        OBSERVATION_KEY + MEASURES,
    )


def metadata_pairs(obs_payloads: DataFrame, station_payloads: DataFrame) -> DataFrame:
    """Per observation fetch, ``meta_fetch_id``: the earliest metadata fetch of
    the same request and requested id landed strictly after it (NULL if none).

    A window over (request, requested id) ordered by time finds it without
    pairing every fetch of a group with every other; at equal times metadata
    sorts first, so it is not "after".
    """
    keys = ["request_id", "requested_id"]
    obs = obs_payloads.select(
        *keys, "fetched_at", F.col("fetch_id"), F.lit(None).cast("long").alias("meta_id"), F.lit(1).alias("_kind")
    )
    meta = station_payloads.select(
        *keys, "fetched_at", F.lit(None).cast("long").alias("fetch_id"), F.col("fetch_id").alias("meta_id"), F.lit(0).alias("_kind")
    )
    w = (
        Window.partitionBy(*keys)
        .orderBy("fetched_at", "_kind", "meta_id", "fetch_id")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    both = obs.unionByName(meta)
    return (
        both.withColumn("meta_fetch_id", F.first("meta_id", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
        .select("fetch_id", "meta_fetch_id")
    )


def valid_station_candidates(station_payloads: DataFrame) -> DataFrame:
    """Flattened metadata responses the loader can use (``valid``)."""
    return pl.station_rows(station_payloads).where("valid")


def metadata_validity(
    obs_payloads: DataFrame, station_payloads: DataFrame, metadata_rows: DataFrame
) -> DataFrame:
    """``fetch_id, meta_fetch_id, meta_valid`` per observation fetch."""
    meta_ok = metadata_rows.where("valid").select(
        F.col("fetch_id").alias("meta_fetch_id"), F.lit(True).alias("meta_valid")
    )
    return metadata_pairs(obs_payloads, station_payloads).join(meta_ok, "meta_fetch_id", "left")


def plan_load(
    obs_payloads: DataFrame,
    station_payloads: DataFrame,
    stored_stations: DataFrame,
    station_marks: DataFrame,
    admission: bool = True,
) -> LoadPlan:
    """Plan a single-batch load of landed fetches (no writes).

    With ``admission`` (the normal load) only features inside each fetch's
    window are candidates; without it (a replay) every feature of a usable
    fetch is, so corrections at or before a mark are applied too.
    ``station_marks`` holds each station's latest stored report time.
    """
    parsed = pl.parse_fetches(obs_payloads).checkpoint(eager=True)
    fetches = parsed.select(*pl.FETCH_COLUMNS, "http_status", "error", "usable")
    metadata_rows = pl.station_rows(station_payloads).checkpoint(eager=True)
    fetch_windows = windows.fetch_windows(fetches, station_marks)

    features = pl.flatten_features(pl.explode_parsed(parsed)).select(
        "fetch_id", "pos", "station_id", "observation_timestamp", *MEASURES, "reject_reason"
    )
    if admission:
        candidates = windows.admit(features, fetch_windows)
    else:
        candidates = features

    updated_stations = merge.upsert_station_rows(stored_stations, metadata_rows.where("valid"))
    pairs = metadata_validity(obs_payloads, station_payloads, metadata_rows)
    return judge_fetches(candidates, fetch_windows, updated_stations, pairs)


def judge_fetches(
    candidates: DataFrame,
    fetch_windows: DataFrame,
    stations: DataFrame,
    metadata: DataFrame,
    row_order: tuple = tuple(FEATURE_ORDER),
) -> LoadPlan:
    """Decide what becomes of each fetch, given the features it would load.

    ``stations`` are those known after the metadata upsert, and ``metadata``
    tells per ``fetch_id`` whether its response was valid (``meta_valid``).
    """
    known = stations.select(F.col("station_id").alias("_known_id")).distinct()
    candidates = candidates.join(
        known, candidates["station_id"] == known["_known_id"], "left"
    )
    reason = F.coalesce(
        F.col("reject_reason"),
        F.when(F.col("_known_id").isNull() | (F.col("station_id") == ""), F.lit("unknown_station")),
    )
    # Materialised once: every later step reads the parsed candidates, not
    # the payload bodies.
    candidates = (
        candidates.withColumn("reason", reason)
        .drop("_known_id", "reject_reason")
        .checkpoint(eager=True)
    )
    stats = candidates.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("n_admitted"),
        F.min(F.when(F.col("reason").isNotNull(), F.struct("pos", "reason"))).alias("_bad"),
    )
    outcomes = outcome_columns(fetch_windows.join(stats, "fetch_id", "left").join(metadata, "fetch_id", "left"))
    return LoadPlan(
        stations=stations,
        features=candidates,
        outcomes=outcomes,
        rows=last_versions(candidates, outcomes, row_order),
        row_order=row_order,
    )


def outcome_columns(o: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The per-fetch outcome from a fetch's window, admitted-feature stats
    (``n_admitted``, ``_bad`` = lowest-position bad feature) and metadata
    validity (``meta_valid``).

    Status is 'error' for an unusable fetch, 'no_new_data' when nothing was
    admitted, 'error' again when metadata failed or a feature was bad, and
    'loaded' otherwise. ``reason`` is set for fetches with a 200 response that
    load nothing because of their content (the quarantine).
    """
    n_admitted = F.coalesce(F.col("n_admitted"), F.lit(0)).cast("long")
    error_class = pl.fetch_error_class(F.col("http_status"), F.col("usable"))
    reason = (
        F.when(~F.col("usable") & (F.col("http_status") == 200), "bad_body")
        .when(~F.col("usable"), F.lit(None))
        .when(n_admitted == 0, F.lit(None))
        .when(~F.coalesce(F.col("meta_valid"), F.lit(False)), "metadata_failed")
        .otherwise(F.col("_bad.reason"))
    )
    status = (
        F.when(~F.col("usable"), "error")
        .when(n_admitted == 0, "no_new_data")
        .when(reason.isNotNull(), "error")
        .otherwise("loaded")
    )
    error_text = F.when(~F.col("usable"), F.concat_ws(": ", error_class, F.col("error"))).when(
        status == "error", reason
    )
    return o.select(
        *pl.FETCH_COLUMNS,
        *(extra or []),
        "http_status",
        "mode",
        "window_start",
        "window_end",
        n_admitted.alias("n_admitted"),
        reason.alias("reason"),
        F.when(reason.isin("bad_body", "metadata_failed"), F.lit(None))
        .otherwise(F.col("_bad.pos"))
        .cast("int")
        .alias("bad_pos"),
        status.alias("status"),
        F.when(status == "loaded", n_admitted).otherwise(F.lit(0)).cast("long").alias("n_upserted"),
        error_text.alias("error"),
    )


def run_report(outcomes: DataFrame) -> DataFrame:
    """The per-fetch report: mode, window, status, rows upserted, error."""
    return outcomes.select(
        "fetch_id",
        "request_id",
        "requested_id",
        "mode",
        "window_start",
        "window_end",
        "status",
        "n_upserted",
        "error",
    )


def quarantined(outcomes: DataFrame) -> DataFrame:
    """Observation fetches with a 200 response that load nothing, with the reason."""
    return outcomes.where(F.col("reason").isNotNull()).select(
        "fetch_id",
        "requested_id",
        "reason",
        "bad_pos",
        F.col("n_admitted").alias("n_features"),
    )


@dataclass
class LoadResult:
    """What a load writes, as materialised DataFrames."""

    stations: DataFrame
    outcomes: DataFrame
    rows: DataFrame

    @property
    def report(self) -> DataFrame:
        return run_report(self.outcomes)

    @property
    def quarantine(self) -> DataFrame:
        return quarantined(self.outcomes)


def materialise(plan: LoadPlan) -> LoadResult:
    """Work out once what several of a load's tables are written from."""
    outcomes = plan.outcomes.checkpoint(eager=True)
    rows = last_versions(plan.features, outcomes, plan.row_order).checkpoint(eager=True)
    return LoadResult(stations=plan.stations, outcomes=outcomes, rows=rows)


def write_load(
    spark: SparkSession,
    store: Store,
    result: LoadResult,
    obs_payloads: DataFrame,
    micro_batch: tuple[str, int] | None = None,
) -> LoadResult:
    """Publish a load as the store's next version: stations, observations, quarantine and run report together.

    ``micro_batch`` (a stream's id and the batch's number) is recorded with it.
    """
    outcomes = result.outcomes
    change = store.change(spark)
    change.replace("stations", result.stations)
    change.merge_observations(result.rows)
    rejected = quarantined(outcomes).join(obs_payloads.select("fetch_id", "body"), "fetch_id")
    change.append("quarantine", rejected.withColumn("quarantined_at", F.current_timestamp()))
    change.append("run_reports", run_report(outcomes).withColumn("reported_at", F.current_timestamp()))
    if micro_batch:
        change.next.batches[micro_batch[0]] = micro_batch[1]
    change.publish(known_at=outcomes.agg(F.max("fetched_at")).first()[0])
    return result


def load(
    spark: SparkSession,
    store: Store,
    obs_payloads: DataFrame,
    station_payloads: DataFrame,
    admission: bool = True,
) -> LoadResult:
    """Plan and write one load of landed fetches into ``store``."""
    session.prepare(spark)
    session.checkpoint_root(spark)
    version = store.version(spark)
    plan = plan_load(
        obs_payloads,
        station_payloads,
        store.stations(spark, version),
        admission=admission,
        station_marks=store.marks(spark, version),
    )
    return write_load(spark, store, materialise(plan), obs_payloads)


__all__ = [
    "LoadPlan",
    "LoadResult",
    "load",
    "judge_fetches",
    "last_versions",
    "loaded_rows",
    "materialise",
    "metadata_pairs",
    "outcome_columns",
    "plan_load",
    "quarantined",
    "run_report",
    "valid_station_candidates",
    "write_load",
]
