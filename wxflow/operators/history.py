"""What each station's name, time zone and position were, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxflow.operators.pairs import consecutive_pairs
from wxflow.schemas import STATION_ATTRIBUTES


def station_versions(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Runs of equal states of every station, with the time in which each was valid.

    A station's states are its ``stored`` row, if any, and then its
    ``candidates`` (valid metadata responses) by ``fetched_at`` and
    ``fetch_id``. Returns one row per run: ``station_id``, ``version`` from 1,
    ``valid_from`` (NULL for the stored row), ``valid_to`` (NULL for the last
    version) and the attributes. A state that comes back is a new version.

    States are compared hour by hour first, so a station that is asked for very
    often is spread over many tasks; only changes are then numbered per station.
    """
    columns = ["station_id", "fetched_at", "fetch_id", *STATION_ATTRIBUTES]
    first = stored.withColumn("fetched_at", F.lit(None).cast("timestamp")).withColumn("fetch_id", F.lit(None).cast("long"))
    states = (
        first.select(columns)
        .unionByName(candidates.select(columns))
        # Stored rows come before every response.
        .withColumn("at", F.coalesce("fetched_at", F.lit("0001-01-01").cast("timestamp")))
    )
    steps = consecutive_pairs(
        states, "station_id", "at", ["fetched_at", *STATION_ATTRIBUTES], tiebreak="fetch_id", with_first=True
    )
    same = F.col("prev_at").isNotNull()
    for attribute in STATION_ATTRIBUTES:
        same = same & F.col(attribute).eqNullSafe(F.col(f"prev_{attribute}"))
    order = Window.partitionBy("station_id").orderBy("at", "fetch_id")
    return steps.where(~same).select(
        "station_id",
        F.row_number().over(order).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"),
        *STATION_ATTRIBUTES,
    )
