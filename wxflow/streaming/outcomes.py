"""Live counts of how fetches went, from the landed responses of both kinds.

Every micro-batch publishes its own counts in a folder of its own. A micro-batch
that runs again after a stop replaces that folder, so no fetch is lost or
counted twice, and a fetch counts in the hour it was made however late it
lands. The totals are the sums over all micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow import session
from wxflow.sources import payloads as pl
from wxflow.sources.tables import path_exists
from wxflow.streaming.stream_load import payload_stream

COUNTS = "hour timestamp, source string, outcome string, n long"


def batch_counts(fetches: DataFrame) -> DataFrame:
    """``hour``, ``source``, ``outcome`` and ``n`` of landed responses that carry their ``source``."""
    outcomes = pl.fetch_outcomes(fetches).withColumn("hour", F.date_trunc("hour", "fetched_at"))
    return outcomes.groupBy("hour", "source", "outcome").agg(F.count("*").alias("n"))


def start_outcome_stream(
    spark: SparkSession,
    observations_path: str,
    metadata_path: str,
    counts_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start counting outcomes as responses land; returns the StreamingQuery.

    ``available_now`` counts what has landed and stops; otherwise the stream
    looks for new responses every minute. One ``counts_path`` belongs to one
    ``checkpoint``.
    """
    session.prepare(spark)
    observations = payload_stream(spark, observations_path, max_files_per_trigger)
    metadata = payload_stream(spark, metadata_path, max_files_per_trigger)
    both = observations.withColumn("source", F.lit("observations")).unionByName(
        metadata.withColumn("source", F.lit("metadata"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch_counts(batch).write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}")

    writer = both.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()


def published_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """What each micro-batch counted, with its number as ``batch``."""
    if not path_exists(spark, counts_path):
        return spark.createDataFrame([], f"{COUNTS}, batch long")
    return spark.read.schema(f"{COUNTS}, batch long").parquet(counts_path)


def outcome_totals(counts: DataFrame) -> DataFrame:
    """One row per hour, source and outcome over all micro-batches."""
    return counts.groupBy("hour", "source", "outcome").agg(F.sum("n").alias("n"))


def streaming_fetch_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the folder's landed responses of both kinds as a stream; returns the totals per hour."""
    session.prepare(spark)
    root = session.scratch_path(spark, "fetch-outcomes")
    base = tables_dir.rstrip("/")
    start_outcome_stream(
        spark,
        f"{base}/observation_payloads.parquet",
        f"{base}/station_payloads.parquet",
        f"{root}/counts",
        f"{root}/checkpoint",
    ).awaitTermination()
    return outcome_totals(published_counts(spark, f"{root}/counts"))
