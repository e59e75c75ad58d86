"""Reading landed and stored tables from a folder.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``
(the layout landed data and exports use).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow import schemas
from wxflow.schemas import MEASURES, OBSERVATION_KEY

PARTITION_COLUMN = "obs_date"


def table_path(tables_dir: str, name: str) -> str:
    """Where a tables folder keeps a table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    path = table_path(tables_dir, name)
    reader = spark.read
    if name in schemas.TABLES:
        reader = reader.schema(schemas.TABLES[name])
    return reader.parquet(path)


def observation_columns(df: DataFrame) -> DataFrame:
    """The fact table's eight columns, in table order."""
    return df.select(*OBSERVATION_KEY, *MEASURES)


def with_partition_date(df: DataFrame) -> DataFrame:
    """Add the ``obs_date`` partition column (UTC date of the report)."""
    return df.withColumn(PARTITION_COLUMN, F.to_date("observation_timestamp"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file or folder is there; a storage error is raised, not taken for a no."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
