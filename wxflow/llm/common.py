"""Helpers shared by the text-corpus operators."""

from __future__ import annotations

import string
import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow.session import scratch_path


#: Memory that a row takes besides its text, roughly.
ROW_BYTES = 128


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often ``result`` uses it."""
    return F.get(F.transform(F.array(value), lambda x: result(x)), F.lit(0))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or it with underscores added until no column has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def groups_of(df: DataFrame, text: str, group_bytes: int) -> int:
    """How many groups of about ``group_bytes`` the rows make, counting their text and ROW_BYTES for each; at least one."""
    total = df.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(ROW_BYTES).cast("long"))).first()[0] or 0
    return -(-total // group_bytes) or 1


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write the rows once to the shared checkpoint folder and read them from there.

    Later reads do not repeat the work, and no executor's loss can undo it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship(module_name: str) -> None:
    """Send a module's functions to the executors by value, so that they need not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
