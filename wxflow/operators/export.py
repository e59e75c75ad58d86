"""Metric results as JSON records, the form the metric responses take.

Each record holds ``station_id``, the metric's value (a JSON number), and
``first_observation`` / ``last_observation`` as ISO 8601 text with a +00:00
offset; NULL values are written as JSON null, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow.functions.timestamps import format_iso_instant
from wxflow.operators import metrics

_KEEP_NULLS = {"ignoreNullFields": "false"}


def records(result: DataFrame, metric: str, value_column: str) -> DataFrame:
    """``metric, station_id, record`` for one metric's result rows."""
    rec = F.struct(
        F.col("station_id"),
        F.col(value_column).cast("double").alias(value_column),
        format_iso_instant(F.col("first_observation")).alias("first_observation"),
        format_iso_instant(F.col("last_observation")).alias("last_observation"),
    )
    return result.select(
        F.lit(metric).alias("metric"), "station_id", F.to_json(rec, _KEEP_NULLS).alias("record")
    )


def metric_records(obs: DataFrame, as_of) -> DataFrame:
    """Both metrics over ``obs`` at ``as_of``, one record per station and metric."""
    avg = records(metrics.avg_temperature_last_week(obs, as_of), "avg_temperature", "avg_temperature")
    wind = records(
        metrics.max_wind_speed_change(obs, as_of), "max_wind_speed_change", "max_wind_speed_change"
    )
    return avg.unionByName(wind)


def write_records(recs: DataFrame, path: str) -> None:
    """Write the records as JSON-lines text files, one folder per metric.

    Replaces all earlier records, also those of a metric that has none now.
    """
    (
        recs.select("metric", "record")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("metric")
        .text(path)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read written records back as ``metric, station_id, record``; no rows if none were written."""
    df = spark.read.text(path)
    if "metric" not in df.columns:
        df = df.withColumn("metric", F.lit(None))
    return df.select(
        F.col("metric").cast("string").alias("metric"),
        F.get_json_object("value", "$.station_id").alias("station_id"),
        F.col("value").alias("record"),
    )
