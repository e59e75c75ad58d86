"""High-water marks, fetch windows and the admission rule.

A station's *mark* is its latest stored observation time. A load asks the
source for ``[mark + 1 s, run time]`` (both inclusive), or for the last 7 days
when the station has no rows yet. Landed responses may still carry reports
outside that window (re-sent, late or future-dated); only reports inside it
are *admitted*. Reports without a readable time are passed on, so validation
can reject their batch. The mark is looked up by the id that was requested,
not by the station id inside the reports.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxflow.operators.monitoring import latest_observation

BACKFILL_DAYS = 7


def marks(obs: DataFrame) -> DataFrame:
    """``station_id, mark``: one row per station with stored observations."""
    return latest_observation(obs).withColumnRenamed("latest_observation", "mark")


def window_columns(
    run_time: Column, mark: Column, backfill_days: int = BACKFILL_DAYS
) -> list[Column]:
    """``mode``, ``window_start`` and ``window_end`` from a run time and a mark.

    A mark, however old (or later than the run time), gives an incremental
    window from one second after it; no mark gives a backfill window.
    """
    start = F.when(mark.isNotNull(), mark + F.expr("INTERVAL 1 SECOND")).otherwise(
        run_time - F.expr(f"INTERVAL {int(backfill_days)} DAYS")
    )
    mode = F.when(mark.isNotNull(), "incremental").otherwise("backfill")
    return [mode.alias("mode"), start.alias("window_start"), run_time.alias("window_end")]


def with_marks(df: DataFrame, station_marks: DataFrame, id_column: str = "requested_id"):
    """Attach each row's mark, looked up by ``id_column`` with exact matching.

    The marks table has one row per station; adaptive execution broadcasts it
    when its measured size is small and shuffles both sides otherwise.
    """
    m = station_marks.select(F.col("station_id").alias("_mark_id"), "mark")
    return df.join(m, df[id_column] == m["_mark_id"], "left").drop("_mark_id")


def fetch_windows(fetches: DataFrame, station_marks: DataFrame) -> DataFrame:
    """Per observation fetch, its window: the run ended when the response landed."""
    joined = with_marks(fetches, station_marks)
    return joined.select("*", *window_columns(F.col("fetched_at"), F.col("mark")))


def in_window(ts: Column, start: Column, end: Column) -> Column:
    """True for admitted reports: inside the window, or with no readable time."""
    return ts.isNull() | ((ts >= start) & (ts <= end))


def admit(features: DataFrame, windows: DataFrame) -> DataFrame:
    """Features inside their fetch's window (or without a time), with the window.

    ``windows`` holds one row per fetch; the join is on ``fetch_id``.
    """
    w = windows.select("fetch_id", "mode", "window_start", "window_end")
    joined = features.join(w, "fetch_id")
    return joined.where(
        in_window(F.col("observation_timestamp"), F.col("window_start"), F.col("window_end"))
    )


def outside_window(features: DataFrame, windows: DataFrame) -> DataFrame:
    """Features with a time outside their fetch's window, with ``side``."""
    w = windows.select("fetch_id", "window_start", "window_end")
    ts = F.col("observation_timestamp")
    joined = features.join(w, "fetch_id").where(
        ts.isNotNull() & ((ts < F.col("window_start")) | (ts > F.col("window_end")))
    )
    return joined.withColumn(
        "side", F.when(ts < F.col("window_start"), "before").otherwise("after")
    )


def request_windows(roster: DataFrame, requests: DataFrame, station_marks: DataFrame):
    """Per (request, requested id), the window a run starting at ``requested_at`` asks for."""
    runs = roster.join(requests.select("request_id", "requested_at"), "request_id")
    joined = with_marks(runs, station_marks)
    return joined.select(
        "request_id",
        "requested_id",
        *window_columns(F.col("requested_at"), F.col("mark")),
    )


def backfill_interval(days: int = BACKFILL_DAYS) -> _dt.timedelta:
    return _dt.timedelta(days=days)
