"""Upserts on the stored tables, and audits of what an upsert changes.

An upsert inserts new keys and replaces existing rows *whole*: an incoming
NULL erases a stored value. Among incoming rows with the same key, the one
applied last wins. Nothing is ever deleted. On Parquet this becomes

    survivors = stored rows whose key no incoming row names   (anti-join)
    result    = survivors  UNION  last incoming row per key

and only the UTC dates the incoming rows touch have to be rewritten.

Batches of flat rows are rejected whole when any row lacks a key or names a
station the dimension does not hold, as a foreign key would refuse them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxflow.schemas import MEASURES, OBSERVATION_KEY, STATION_ATTRIBUTES

UPDATE_ORDER = ["fetched_at", "batch_id", "pos"]


def last_per_key(rows: DataFrame, key: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per ``key``: the one greatest in ``order``, with columns ``keep``.

    ``max_by`` over a struct is computed partially on each map task, so a key
    repeated many times is reduced before the shuffle. The winner's values are
    kept as they are; NULLs are not filled in from other rows.
    """
    cols = [c for c in keep if c not in key]
    rec = F.struct(*[F.col(c).alias(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    picked = rows.groupBy(*key).agg(F.max_by(rec, rank).alias("_w"))
    return picked.select(*key, *[F.col(f"_w.{c}").alias(c) for c in cols])


def dedupe_last_wins(updates: DataFrame, order: list[str] = UPDATE_ORDER) -> DataFrame:
    """One row per observation key: the row applied last (by ``order``).

    Rows without a full key are dropped; whole-row copies count once.
    """
    keyed = updates.where(
        F.col("station_id").isNotNull() & F.col("observation_timestamp").isNotNull()
    )
    return last_per_key(
        keyed, OBSERVATION_KEY, order, OBSERVATION_KEY + ["batch_id", "pos"] + MEASURES
    )


def batch_rejections(updates: DataFrame, stations: DataFrame) -> DataFrame:
    """Batches that must load nothing: ``batch_id, reason, bad_pos, n_rows``.

    A row is bad when its station id or timestamp is NULL ('missing_station',
    'missing_timestamp') or its station id matches no stored station exactly
    ('unknown_station'); the batch's reason is that of its lowest bad position.
    """
    known = stations.select(F.col("station_id").alias("_known_id")).distinct()
    flagged = updates.join(known, updates["station_id"] == known["_known_id"], "left")
    reason = (
        F.when(F.col("station_id").isNull(), "missing_station")
        .when(F.col("observation_timestamp").isNull(), "missing_timestamp")
        .when(F.col("_known_id").isNull(), "unknown_station")
    )
    bad = flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
    first_bad = F.min_by(F.struct("pos", "reason"), "pos")
    return bad.groupBy("batch_id").agg(first_bad.alias("_b"), F.count(F.lit(1)).alias("n_bad")).select(
        "batch_id",
        F.col("_b.reason").alias("reason"),
        F.col("_b.pos").alias("bad_pos"),
        "n_bad",
    )


def accepted_updates(updates: DataFrame, rejections: DataFrame) -> DataFrame:
    """Rows of the batches that were not rejected."""
    return updates.join(rejections.select("batch_id"), "batch_id", "left_anti")


def merge_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The whole table after replacing or inserting ``incoming`` (one row per key)."""
    survivors = stored.join(incoming.select(*OBSERVATION_KEY), OBSERVATION_KEY, "left_anti")
    cols = OBSERVATION_KEY + MEASURES
    return survivors.select(*cols).unionByName(incoming.select(*cols))


def touched_dates(incoming: DataFrame) -> DataFrame:
    """Distinct UTC dates (``obs_date``) of the incoming rows."""
    return incoming.select(F.to_date("observation_timestamp").alias("obs_date")).distinct()


def upsert_station_rows(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """The station dimension after applying candidate rows.

    Per ``station_id`` the candidate with the greatest ``fetched_at``, then
    ``fetch_id``, replaces the stored row whole, NULLs included; stations
    without a candidate stay as they are.
    """
    latest = last_per_key(
        candidates, ["station_id"], ["fetched_at", "fetch_id"], ["station_id"] + STATION_ATTRIBUTES
    )
    survivors = stored.join(latest.select("station_id"), "station_id", "left_anti")
    cols = ["station_id"] + STATION_ATTRIBUTES
    return survivors.select(*cols).unionByName(latest.select(*cols))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def changed_measurements(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per replaced key and measurement whose value changes: old and new values."""
    old = stored.select(*OBSERVATION_KEY, *[F.col(m).alias(f"old_{m}") for m in MEASURES])
    new = incoming.select(*OBSERVATION_KEY, *[F.col(m).alias(f"new_{m}") for m in MEASURES])
    both = old.join(new, OBSERVATION_KEY)
    entries = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"old_{m}").alias("old_value"),
                F.col(f"new_{m}").alias("new_value"),
            )
            for m in MEASURES
        ]
    )
    stacked = both.select(*OBSERVATION_KEY, F.inline(entries))
    return stacked.where(_differs(F.col("old_value"), F.col("new_value")))


def station_differences(stored: DataFrame, updated: DataFrame) -> DataFrame:
    """Stations the upsert adds ('new') or alters ('changed'), with the columns
    that differ, in table order (all four for a new station)."""
    old = stored.select("station_id", *[F.col(c).alias(f"old_{c}") for c in STATION_ATTRIBUTES])
    joined = updated.join(old.withColumn("_present", F.lit(True)), "station_id", "left")
    diffs = F.filter(
        F.array(
            *[
                F.when(
                    F.col("_present").isNull() | _differs(F.col(c), F.col(f"old_{c}")), F.lit(c)
                )
                for c in STATION_ATTRIBUTES
            ]
        ),
        lambda x: x.isNotNull(),
    )
    out = joined.select(
        "station_id",
        F.when(F.col("_present").isNull(), "new").otherwise("changed").alias("change"),
        diffs.alias("changed_columns"),
    )
    return out.where(F.size("changed_columns") > 0)
