"""Filling stretches that are missing from stored series.

The recurring load asks only for what is newer than a station's latest report,
so a stretch it once missed stays missing. The repair asks the service for each
such stretch again.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxflow import session
from wxflow.functions.timestamps import seconds_between
from wxflow.operators import merge
from wxflow.operators.pairs import consecutive_pairs
from wxflow.schemas import MEASURES, OBSERVATION_KEY
from wxflow.sources import fetch
from wxflow.sources import payloads as pl
from wxflow.sources.store import Store

MIN_GAP = _dt.timedelta(hours=2)
GAP = ["station_id", "gap_start", "gap_end"]


def series_gaps(observations: DataFrame, min_gap: _dt.timedelta = MIN_GAP) -> DataFrame:
    """``station_id``, ``gap_start`` and ``gap_end`` of consecutive reports more than ``min_gap`` apart."""
    pairs = consecutive_pairs(observations, "station_id", "observation_timestamp", []).select(
        "station_id",
        F.col("prev_observation_timestamp").alias("gap_start"),
        F.col("observation_timestamp").alias("gap_end"),
    )
    return pairs.where(F.col("gap_end") > F.col("gap_start") + F.lit(min_gap))


def recovered_reports(responses: DataFrame, gaps: DataFrame) -> DataFrame:
    """The valid reports that fall into the gap they were fetched for, one per timestamp, with that gap.

    A response belongs to the gap of its station that starts ``request_id``
    microseconds after 1970.
    """
    of_gap = F.col("reject_reason").isNull() & (F.col("station_id") == F.col("requested_id"))
    rows = pl.keep_parsed(pl.observation_rows(responses), of_gap)
    inside = rows.join(gaps.withColumn("request_id", F.unix_micros("gap_start")), ["station_id", "request_id"]).where(
        (F.col("observation_timestamp") >= F.col("gap_start") + F.lit(_dt.timedelta(seconds=1)))
        & (F.col("observation_timestamp") < F.col("gap_end"))
    )
    columns = ["gap_start", "gap_end", *MEASURES]
    return merge.last_per_key(inside, OBSERVATION_KEY, ["fetched_at", "fetch_id", "pos"], columns)


def repair_gaps(
    spark: SparkSession,
    store: Store,
    min_gap: _dt.timedelta = MIN_GAP,
    transport=None,
    base_url: str | None = None,
) -> DataFrame:
    """Fetch the reports missing between stored ones and store what the service still has.

    Returns one row per gap, filled or not: ``station_id``, ``gap_start``,
    ``gap_end``, ``n_recovered`` and ``longest_left_seconds``, the longest
    silence that remains in it. A fetch that fails leaves its own gap open and
    no other. Stored reports stay as they are, and a second call stores nothing
    unless the service has more by then. Raw responses stay under the store's
    ``landed`` folder. ``transport`` answers the requests (see ``wxflow.sources.fetch``).
    """
    session.prepare(spark)
    session.checkpoint_root(spark)
    gaps = series_gaps(store.observations(spark), min_gap).checkpoint(eager=True)
    planned = gaps.select(
        F.unix_micros("gap_start").alias("request_id"),
        F.col("station_id").alias("requested_id"),
        (F.col("gap_start") + F.lit(_dt.timedelta(seconds=1))).alias("window_start"),
        F.col("gap_end").alias("window_end"),
    )
    landed = f"{store.root}/landed/repair-{uuid.uuid4().hex[:12]}"
    responses = fetch.land(fetch.fetch_observations(spark, planned, transport, base_url), landed)
    found = recovered_reports(responses, gaps).checkpoint(eager=True)
    if not found.isEmpty():
        change = store.change(spark)
        change.merge_observations(found.select(*OBSERVATION_KEY, *MEASURES))
        change.publish()

    # The reports of one gap came in one response, so each of these windows is small.
    times = found.select(*GAP, "observation_timestamp").unionByName(
        gaps.withColumn("observation_timestamp", F.col("gap_end"))
    )
    before = F.lag("observation_timestamp").over(Window.partitionBy(*GAP).orderBy("observation_timestamp"))
    silences = times.withColumn(
        "silence", seconds_between(F.col("observation_timestamp"), F.coalesce(before, F.col("gap_start")))
    )
    return silences.groupBy(*GAP).agg(
        (F.count("*") - 1).alias("n_recovered"), F.max("silence").alias("longest_left_seconds")
    )
