"""Applying flat observation batches (corrections and new reports) to a store.

A batch is accepted whole or rejected whole: one row without a key, or naming
a station the dimension does not hold, rejects it. Accepted rows are applied
in (``fetched_at``, ``batch_id``, ``pos``) order, so per key the last one wins
and replaces the stored row entirely. Batches that landed twice repeat whole
rows (same ``batch_id`` and ``pos``); applying them again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow import session
from wxflow.operators import merge
from wxflow.schemas import MEASURES, OBSERVATION_KEY
from wxflow.sources.store import Store


def batch_counts(updates: DataFrame, stations: DataFrame) -> DataFrame:
    """Per batch: ``accepted``, ``n_rows`` (repeats and copies included),
    ``n_upserted`` (``n_rows`` if accepted, else 0) and ``n_keys`` (distinct
    non-NULL keys)."""
    rejected = merge.batch_rejections(updates, stations).select(
        "batch_id", F.lit(True).alias("_rejected")
    )
    key = F.when(
        F.col("station_id").isNotNull() & F.col("observation_timestamp").isNotNull(),
        F.struct(*OBSERVATION_KEY),
    )
    per_batch = updates.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_keys")
    )
    joined = per_batch.join(rejected, "batch_id", "left")
    accepted = F.col("_rejected").isNull()
    return joined.select(
        "batch_id",
        accepted.alias("accepted"),
        "n_rows",
        F.when(accepted, F.col("n_rows")).otherwise(F.lit(0)).cast("long").alias("n_upserted"),
        F.col("n_keys").cast("long").alias("n_keys"),
    )


def accepted_last_rows(updates: DataFrame, stations: DataFrame) -> DataFrame:
    """The last version of each key among the accepted batches' rows."""
    rejections = merge.batch_rejections(updates, stations)
    return merge.dedupe_last_wins(merge.accepted_updates(updates, rejections))


def replaced_keys(updates: DataFrame, stations: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored keys named by accepted rows, with ``n_rows`` naming each."""
    rejections = merge.batch_rejections(updates, stations)
    accepted = merge.accepted_updates(updates, rejections)
    counts = accepted.groupBy(*OBSERVATION_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    # Probe the large table with the short list of named keys (the build
    # side), then bring the counts back to the stored keys found.
    found = (
        stored.select(*OBSERVATION_KEY)
        .join(counts.select(*OBSERVATION_KEY), OBSERVATION_KEY, "left_semi")
        .distinct()
    )
    return counts.join(found, OBSERVATION_KEY)


def changed_values(updates: DataFrame, stations: DataFrame, stored: DataFrame) -> DataFrame:
    """Per stored key and measurement the upsert changes: old and new value."""
    return merge.changed_measurements(stored, accepted_last_rows(updates, stations))


def repeated_keys(updates: DataFrame) -> DataFrame:
    """Keys carried by more than one incoming row: rows, batches and distinct
    versions of the six measurements (NULL equal to NULL)."""
    keyed = updates.where(
        F.col("station_id").isNotNull() & F.col("observation_timestamp").isNotNull()
    )
    agg = keyed.groupBy(*OBSERVATION_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.count_distinct(F.struct(*MEASURES)).alias("n_versions"),
    )
    return agg.where(F.col("n_rows") > 1).select(
        *OBSERVATION_KEY,
        "n_rows",
        F.col("n_batches").cast("long"),
        F.col("n_versions").cast("long"),
    )


def orphan_rows(updates: DataFrame, stations: DataFrame) -> DataFrame:
    """Incoming rows whose station id matches no stored station exactly."""
    return (
        updates.where(F.col("station_id").isNotNull())
        .join(stations.select("station_id"), "station_id", "left_anti")
        .select("batch_id", "pos", "station_id", "observation_timestamp")
    )


def apply_batches(spark: SparkSession, store: Store, updates: DataFrame) -> DataFrame:
    """Upsert accepted batches into ``store``; returns the applied rows.

    Rejected batches are kept with their reason in ``rejected_batches``, and
    their rows in ``rejected_rows``. Only the UTC dates that the accepted rows
    touch are rewritten, and input without rows publishes nothing.
    """
    session.prepare(spark)
    session.checkpoint_root(spark)
    rejections = merge.batch_rejections(updates, store.stations(spark)).checkpoint(eager=True)
    rows = merge.dedupe_last_wins(merge.accepted_updates(updates, rejections)).checkpoint(eager=True)
    change = store.change(spark)
    rejected = not rejections.isEmpty()
    if rejected:
        change.append("rejected_batches", rejections.withColumn("rejected_at", F.current_timestamp()))
        change.append("rejected_rows", updates.join(rejections.select("batch_id", "reason"), "batch_id"))
    change.merge_observations(rows)
    if rejected or not rows.isEmpty():
        change.publish()
    return rows
