"""Regular hourly series from irregular reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxflow.operators.metrics import TS

#: Measurements that describe a state. Precipitation is a total over an hour and can't be interpolated.
STATES = ["temperature", "dewpoint", "wind_speed", "barometric_pressure", "relative_humidity"]

HOUR = 3_600_000_000  # microseconds


def _hour_edges(obs: DataFrame) -> DataFrame:
    """Per station and UTC hour, the first and last reading of each state as (``at``, ``value``).

    Only these can be next to a full hour. They are found by partial
    aggregation, so a busy station's reports are reduced where they are read.
    """
    at = F.unix_micros(TS)
    edges = []
    for m in STATES:
        reading = F.when(F.col(m).isNotNull(), F.struct(at.alias("at"), F.col(m).alias("value")))
        edges += [F.min(reading).alias(f"first_{m}"), F.max(reading).alias(f"last_{m}")]
    return obs.groupBy("station_id", F.unix_micros(F.date_trunc("hour", TS)).alias("hour")).agg(*edges)


def hourly_series(obs: DataFrame, max_gap: _dt.timedelta) -> DataFrame:
    """The value of each state at every full UTC hour, on the straight line between its neighbours in time.

    A value needs a reading at or before the hour and one at or after it, at
    most ``max_gap`` apart, among the station's non-NULL readings of that
    measurement. Returns ``station_id``, ``hour`` and the states, one row per
    station and hour with at least one value.

    Each hour that has a reading fills the hours since the reading before it.
    A station sends one row per hour to this step, whatever its reports.
    """
    limit = round(max_gap.total_seconds() * 1e6)
    earlier = Window.partitionBy("station_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    rows = _hour_edges(obs).select(
        "station_id",
        "hour",
        *[f"first_{m}" for m in STATES],
        *[F.last(f"last_{m}", ignorenulls=True).over(earlier).alias(f"before_{m}") for m in STATES],
    )

    def bridged(m: str) -> Column:
        """Whether the readings around the gap before this hour's first one are close enough."""
        return F.coalesce(F.col(f"first_{m}.at") - F.col(f"before_{m}.at") <= limit, F.lit(False))

    def value(m: str, hour: Column) -> Column:
        a, b = F.col(f"before_{m}"), F.col(f"first_{m}")
        share = (hour - a["at"]) / (b["at"] - a["at"])
        return (
            F.when(hour == b["at"], b["value"])
            .when(bridged(m) & (hour > a["at"]), a["value"] + (b["value"] - a["value"]) * share)
            .alias(m)
        )

    # The first full hour after the earliest reading that a bridge starts from.
    starts = [F.when(bridged(m), F.floor(F.col(f"before_{m}.at") / HOUR) * HOUR + HOUR) for m in STATES]
    filled = rows.withColumn("hour", F.explode(F.sequence(F.least("hour", *starts), "hour", F.lit(HOUR))))
    values = filled.select("station_id", "hour", *[value(m, F.col("hour")) for m in STATES])
    return (
        values.groupBy("station_id", "hour")
        .agg(*[F.max(m).alias(m) for m in STATES])
        .where(F.coalesce(*STATES).isNotNull())
        .withColumn("hour", F.timestamp_micros("hour"))
    )
