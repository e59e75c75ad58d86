"""Structured Streaming loads over landed payload files.

``streaming_load`` reads observation payloads as they land, and for every
micro-batch applies its fetches one at a time (in ``fetched_at``, then
``fetch_id`` order) against the marks and stations the earlier fetches left,
through ``plans.sequential``. The store itself is the state, and the stream's
checkpoint records which files are done. A micro-batch is one version of the
store that carries the batch's number, so after a stop it is either missing and
applied then, or there and left alone.

Payloads come from a table's own path, which may be one file or a folder.

``streaming_station_load`` keeps the station dimension current from a stream
of metadata responses. Each stored station remembers the version
(``fetched_at``, ``fetch_id``) of the response it came from, so a response that
arrives late never overwrites a newer one and arrival order does not matter.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow import schemas, session
from wxflow.functions.timestamps import utc_instant
from wxflow.operators import export, merge
from wxflow.plans import load as single
from wxflow.plans import sequential
from wxflow.schemas import OBSERVATION_KEY, STATION_ATTRIBUTES
from wxflow.sources import payloads as pl
from wxflow.sources.store import Store, store_over_tables
from wxflow.sources.tables import read_table


def payload_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
):
    """Landed payloads (Parquet, payload schema) as a streaming DataFrame.

    ``path`` is a single file or a folder that files land in. It is given as a
    pattern that only it matches, because Spark takes a plain path for a folder.
    """
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}" if parent else f"{{{name}}}")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps in its checkpoint; a stream that starts anew has a new one."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def start_observation_stream(
    spark: SparkSession,
    store: Store,
    obs_path: str,
    station_payloads_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    after_load=None,
):
    """Start the observation load stream; returns the StreamingQuery.

    Metadata responses are read from ``station_payloads_path`` at each
    micro-batch (they land right after their observation fetch).
    ``available_now`` processes what has landed and stops; otherwise the
    stream runs hourly, the load cadence. A backlog is one micro-batch unless
    ``max_files_per_trigger`` splits it; use that only if files land in the
    order of their fetches, since a fetch that comes after a newer one of its
    station finds its reports taken for old.
    """
    session.prepare(spark)
    session.checkpoint_root(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        metadata = spark.read.schema(schemas.PAYLOADS).parquet(station_payloads_path)
        order = sequential.arrival_order(batch, ["fetched_at", "fetch_id"])
        sequential.apply_sequential(spark, store, order, batch, metadata, (stream_id(spark, checkpoint), batch_id))
        if after_load is not None:
            after_load(batch_id)

    writer = (
        payload_stream(spark, obs_path, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 hour"
    )
    return writer.start()


def upsert_station_batch(spark: SparkSession, store: Store, batch: DataFrame) -> None:
    """Apply one micro-batch of metadata responses to the station dimension.

    Per station the newest valid response (greatest ``fetched_at``, then
    ``fetch_id``) seen so far wins, whichever micro-batch brought it. Where each
    row came from is published together with the rows.
    """
    version = ["fetched_at", "fetch_id"]
    latest = merge.last_per_key(
        single.valid_station_candidates(batch), ["station_id"], version, ["station_id", *STATION_ATTRIBUTES, *version]
    )
    sources = store.table(spark, "station_sources")
    known = sources.select("station_id", F.struct(*version).alias("known"))
    newer = (
        latest.join(known, "station_id", "left")
        .where(F.col("known").isNull() | (F.struct(*version) > F.col("known")))
        .drop("known")
        .checkpoint(eager=True)
    )
    if newer.isEmpty():
        return
    change = store.change(spark)
    change.replace("stations", merge.upsert_station_rows(store.stations(spark), newer))
    others = sources.join(newer.select("station_id"), "station_id", "left_anti")
    change.replace("station_sources", others.unionByName(newer.select("station_id", *version)))
    change.publish()


def start_station_stream(
    spark: SparkSession,
    store: Store,
    station_payloads_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the station-dimension stream; returns the StreamingQuery."""
    session.prepare(spark)
    session.checkpoint_root(spark)
    writer = (
        payload_stream(spark, station_payloads_path, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, _epoch: upsert_station_batch(spark, store, batch))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 hour"
    )
    return writer.start()


def served_metrics_path(store: Store) -> str:
    return f"{store.root}/served_metrics"


def refresh_metrics(spark: SparkSession, store: Store, as_of) -> None:
    """Recompute both metrics over the store and replace the served records."""
    records = export.metric_records(store.observations(spark, with_date=True), as_of)
    export.write_records(records.checkpoint(eager=True), served_metrics_path(store))


# --- jobs over a tables folder --------------------------------------------


def run_observation_stream(spark: SparkSession, tables_dir: str, after=None) -> Store:
    """Stream all of the folder's observation payloads into a store of its own."""
    session.prepare(spark)
    store = store_over_tables(spark, tables_dir, session.scratch_path(spark, "stream"))
    base = tables_dir.rstrip("/")
    query = start_observation_stream(
        spark,
        store,
        f"{base}/observation_payloads.parquet",
        f"{base}/station_payloads.parquet",
        f"{store.root}/_stream_checkpoint",
        after_load=after,
    )
    query.awaitTermination()
    return store


def streaming_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's observation payloads into a store of its own;
    returns the final observation table."""
    return run_observation_stream(spark, tables_dir).observations(spark)


def unloaded_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reports that were received but are not in the table after the stream.

    One row per station and report time: how many reports carried it, and when
    the first and the last of them arrived. Only the reports' keys meet the
    fact table.
    """
    stored = run_observation_stream(spark, tables_dir).observations(spark).select(*OBSERVATION_KEY)
    received = pl.observation_rows(read_table(spark, tables_dir, "observation_payloads"))
    carried = (
        pl.keep_parsed(received, F.col("reject_reason").isNull())
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").alias("n_carried"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return carried.join(stored, OBSERVATION_KEY, "left_anti")


def observations_as_of_job(spark: SparkSession, tables_dir: str, known_at="2024-02-01T12:00:00Z") -> DataFrame:
    """The observation table as it stood when the fetches made until ``known_at`` were loaded, and no later one.

    All landed fetches are loaded, those up to that instant first; the answer is
    read from the version of the store that was current then.
    """
    session.prepare(spark)
    store = store_over_tables(spark, tables_dir, session.scratch_path(spark, "history"))
    fetches = read_table(spark, tables_dir, "observation_payloads")
    metadata = read_table(spark, tables_dir, "station_payloads")
    until = F.col("fetched_at") <= F.lit(utc_instant(known_at))
    for part in (fetches.where(until), fetches.where(~until)):
        if not part.isEmpty():
            order = sequential.arrival_order(part, ["fetched_at", "fetch_id"])
            sequential.apply_sequential(spark, store, order, part, metadata)
    return store.observations(spark, version=store.version_known_at(spark, known_at))


def streaming_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetches the observation stream quarantined, with reasons."""
    store = run_observation_stream(spark, tables_dir)
    return store.table(spark, "quarantine").select(*schemas.QUARANTINE.fieldNames())


def streaming_run_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-fetch report the observation stream appended."""
    store = run_observation_stream(spark, tables_dir)
    return store.table(spark, "run_reports").select(*schemas.RUN_REPORT.fieldNames())


def streaming_metrics_refresh_job(spark: SparkSession, tables_dir: str, as_of=None):
    """Both metrics as served after the observation stream, refreshed after
    every micro-batch."""
    from wxflow.jobs import resolve_as_of

    t = resolve_as_of(spark, as_of)
    holder: dict = {}

    def after(_epoch):
        refresh_metrics(spark, holder["store"], t)

    session.prepare(spark)
    store = store_over_tables(spark, tables_dir, session.scratch_path(spark, "stream"))
    holder["store"] = store
    refresh_metrics(spark, store, t)
    base = tables_dir.rstrip("/")
    query = start_observation_stream(
        spark,
        store,
        f"{base}/observation_payloads.parquet",
        f"{base}/station_payloads.parquet",
        f"{store.root}/_stream_checkpoint",
        after_load=after,
    )
    query.awaitTermination()
    return export.read_records(spark, served_metrics_path(store))


def streaming_station_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's metadata responses into a station dimension of its
    own; returns the final table."""
    session.prepare(spark)
    store = store_over_tables(spark, tables_dir, session.scratch_path(spark, "stations"))
    query = start_station_stream(
        spark,
        store,
        f"{tables_dir.rstrip('/')}/station_payloads.parquet",
        f"{store.root}/_station_stream_checkpoint",
    )
    query.awaitTermination()
    return store.stations(spark)


__all__ = [
    "observations_as_of_job",
    "refresh_metrics",
    "run_observation_stream",
    "start_observation_stream",
    "start_station_stream",
    "streaming_load_job",
    "streaming_metrics_refresh_job",
    "streaming_quarantine_job",
    "streaming_run_report_job",
    "streaming_station_load_job",
    "unloaded_reports_job",
    "upsert_station_batch",
]
