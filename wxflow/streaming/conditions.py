"""Every station's current weather, kept up to date as reports land.

Two things are kept. The stream's own state holds one version of each report,
the latest, spread by station and time, so a busy station is no burden to one
task. A store holds those reports by date and, per station and measurement, the
latest value that is there. Each micro-batch rewrites only the dates that its
reports belong to and is one version of the store.

A bad report doesn't hold back others of its fetch, so this store may have
reports that the loads reject; keep it apart from theirs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow import session
from wxflow.schemas import MEASURES, OBSERVATION_KEY
from wxflow.sources import payloads as pl
from wxflow.sources.store import Change, Store, open_store
from wxflow.sources.tables import PARTITION_COLUMN, with_partition_date
from wxflow.streaming.stream_load import payload_stream, stream_id

PAIR = ["station_id", "measure"]
#: Keeps a stream's state on disk, where it may outgrow an executor's memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def counting_reports(payloads: DataFrame) -> DataFrame:
    """The latest version of each valid report, replaced whole, as stored observations.

    Reports without a station, or made after they were fetched, don't count.
    """
    rows = pl.observation_rows(payloads).where(
        F.col("reject_reason").isNull()
        & (F.col("station_id") != "")
        & (F.col("observation_timestamp") <= F.col("fetched_at"))
    )
    latest = rows.groupBy(*OBSERVATION_KEY).agg(
        F.max(F.struct("fetched_at", "fetch_id", "pos", *MEASURES)).alias("latest")
    )
    return latest.select(*OBSERVATION_KEY, *[f"latest.{m}" for m in MEASURES])


def latest_values(observations: DataFrame) -> DataFrame:
    """``station_id``, ``measure``, ``value`` and ``observation_timestamp`` of each measurement's latest value."""
    latest = observations.groupBy("station_id").agg(
        *[
            F.max(F.when(F.col(m).isNotNull(), F.struct("observation_timestamp", F.col(m).alias("value")))).alias(m)
            for m in MEASURES
        ]
    )
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("latest")) for m in MEASURES])
    return (
        latest.select("station_id", F.inline(each))
        .where("latest IS NOT NULL")
        .select(*PAIR, "latest.value", "latest.observation_timestamp")
    )


def conditions_after(spark: SparkSession, change: Change) -> DataFrame:
    """The current conditions once the observations of ``change`` are in force.

    Only the dates that it rewrites are read. Earlier ones are read for those
    stations alone whose current value was taken back and not replaced on a
    rewritten date.
    """
    dates = [_dt.date.fromisoformat(d) for d, write in change.next.dates.items() if write == change.write_id]
    rewritten = F.col(PARTITION_COLUMN).isin(dates)
    observations = change.store.observations(spark, with_date=True, version=change.next)
    before = with_partition_date(change.store.table(spark, "current_conditions", change.before))
    fresh = latest_values(observations.where(rewritten)).checkpoint(eager=True)

    known = with_partition_date(fresh).select(*PAIR, F.col(PARTITION_COLUMN).alias("_fresh"))
    lost = (
        before.where(rewritten)
        .join(known, PAIR, "left")
        .where(F.col("_fresh").isNull() | (F.col("_fresh") < F.col(PARTITION_COLUMN)))
        .select(*PAIR)
        .checkpoint(eager=True)
    )
    candidates = fresh.unionByName(before.where(~rewritten).drop(PARTITION_COLUMN))
    if not lost.isEmpty():
        others = observations.where(~rewritten).join(lost.select("station_id").distinct(), "station_id", "left_semi")
        candidates = candidates.unionByName(latest_values(others).join(lost, PAIR, "left_semi"))
    newest = candidates.groupBy(*PAIR).agg(F.max(F.struct("observation_timestamp", "value")).alias("latest"))
    return newest.select(*PAIR, "latest.value", "latest.observation_timestamp")


def start_conditions_stream(
    spark: SparkSession,
    store: Store,
    observations_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start keeping ``current_conditions`` of ``store``; returns the StreamingQuery.

    Landing order and the split into micro-batches make no difference to the
    final table. ``available_now`` takes in what has landed and stops; otherwise
    the stream looks for new responses every minute. Streams that the session
    starts anew from then on keep their state on disk too.
    """
    session.prepare(spark)
    session.checkpoint_root(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Always read whole, also when it was published before: that is what moves the stream's state on.
        reports = batch.checkpoint(eager=True)
        stream = stream_id(spark, checkpoint)
        if store.version(spark).batches.get(stream, -1) >= batch_id or reports.isEmpty():
            return
        change = store.change(spark)
        change.merge_observations(reports)
        change.replace("current_conditions", conditions_after(spark, change))
        change.next.batches[stream] = batch_id
        change.publish()

    writer = (
        counting_reports(payload_stream(spark, observations_path, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()


def streaming_current_conditions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's observation payloads; returns the current conditions after the last one."""
    session.prepare(spark)
    store = open_store(spark, session.scratch_path(spark, "conditions"))
    start_conditions_stream(
        spark,
        store,
        f"{tables_dir.rstrip('/')}/observation_payloads.parquet",
        f"{store.root}/_stream_checkpoint",
    ).awaitTermination()
    return store.table(spark, "current_conditions")
