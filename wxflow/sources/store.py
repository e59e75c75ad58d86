"""The writable home of the tables that loads maintain.

A store never changes a file it has written. Every load writes new folders and
then publishes one small file that lists the folders in force: the store's next
version. Until that file is there readers see the version before, so a load that
stops at any point leaves the tables as they were, and the next one starts from
the last whole version.

The fact table, ``weather_observations``, is kept in one folder per UTC date of
the report, and a load rewrites only the dates it touches. A store may rest on
an existing dataset: dates that no load has touched are read from there and
never copied.

Many small runs can share one write: their rows lie beside the table, numbered
by run, and the version of each run counts those up to its own. The next load
that writes the table takes them in.

The other tables are ``stations`` (latest values only), ``station_marks`` (each
station's latest report time, from which fetch windows are planned),
``station_sources`` (which response each station's row came from) and what
loads leave for operators: ``run_reports``, ``quarantine``, ``rejected_batches``
and ``rejected_rows``.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxflow import schemas
from wxflow.functions.timestamps import utc_instant
from wxflow.operators import merge
from wxflow.schemas import OBSERVATION_KEY
from wxflow.sources.tables import PARTITION_COLUMN, observation_columns, path_exists, table_path, with_partition_date

OBSERVATIONS = "weather_observations"
DATED_OBSERVATIONS = T.StructType(
    [*schemas.WEATHER_OBSERVATIONS.fields, T.StructField(PARTITION_COLUMN, T.DateType())]
)


@dataclass
class Version:
    """What one published version consists of."""

    number: int = 0
    #: Table name to the folders that make it up.
    folders: dict[str, list[str]] = field(default_factory=dict)
    #: An existing dataset with the observations of all dates not listed in ``dates``.
    base: str | None = None
    #: UTC date to the write that holds its observations.
    dates: dict[str, str] = field(default_factory=dict)
    #: Table name to the folder with rows of later runs, and the last run that counts.
    runs: dict[str, tuple[str, int]] = field(default_factory=dict)
    #: Stream id to its last micro-batch that is part of this version.
    batches: dict[str, int] = field(default_factory=dict)
    #: The time of the last fetch that is part of this version.
    known_at: str | None = None


@dataclass(frozen=True)
class Store:
    """The tables of the store rooted at ``root``."""

    root: str

    def _file(self, number: int) -> str:
        return f"{self.root}/versions/{number:012d}.json"

    def versions(self, spark: SparkSession) -> list[int]:
        """Numbers of all published versions, in order."""
        path = f"{self.root}/versions"
        if not path_exists(spark, path):
            return []
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        names = [entry.getPath().getName() for entry in _file_system(spark, path).listStatus(folder)]
        return sorted(int(name.removesuffix(".json")) for name in names if name[0].isdigit())

    def version(self, spark: SparkSession, number: int | None = None) -> Version:
        """The latest version, or that of the given number."""
        if number is None:
            number = max(self.versions(spark), default=0)
        if not number:
            return Version()
        return Version(**json.loads(spark.read.text(self._file(number), wholetext=True).first()[0]))

    def version_known_at(self, spark: SparkSession, instant) -> Version:
        """The last version that holds no fetch made after ``instant``."""
        limit = utc_instant(instant).isoformat()
        for number in reversed(self.versions(spark)):
            version = self.version(spark, number)
            if version.known_at is None or version.known_at <= limit:
                return version
        return Version()

    def table(self, spark: SparkSession, name: str, version: Version | None = None) -> DataFrame:
        """A table other than the observations; without rows if nothing was written."""
        version = version or self.version(spark)
        schema = schemas.STORE_TABLES[name]
        if not version.folders.get(name):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*version.folders[name])

    def stations(self, spark: SparkSession, version: Version | None = None) -> DataFrame:
        version = version or self.version(spark)
        stored = self.table(spark, "stations", version)
        if "stations" not in version.runs:
            return stored
        latest = self._of_runs(spark, version, "stations", ["station_id"])
        return merge.upsert_station_rows(stored, latest.withColumns({"fetched_at": F.lit(0), "fetch_id": F.lit(0)}))

    def write_runs(self, name: str, rows: DataFrame) -> str:
        """Write the rows of numbered runs (``run``, one row per key and run) beside a table; returns their folder."""
        path = f"{self.root}/{name}_of_runs/write={uuid.uuid4().hex}"
        rows.select("run", *schemas.TABLES[name].fieldNames()).write.parquet(path)
        return path

    def _of_runs(self, spark: SparkSession, version: Version, name: str, key: list[str]) -> DataFrame:
        """The last row of each key among the runs that count in this version."""
        folder, last = version.runs[name]
        fields = schemas.TABLES[name].fields
        rows = spark.read.schema(T.StructType([T.StructField("run", T.LongType()), *fields])).parquet(folder)
        return merge.last_per_key(rows.where(F.col("run") <= last), key, ["run"], [f.name for f in fields])

    def observations(self, spark: SparkSession, with_date: bool = False, version: Version | None = None) -> DataFrame:
        """The fact table; ``with_date`` adds ``obs_date``, on which filters prune whole folders."""
        version = version or self.version(spark)
        parts = []
        if version.base:
            base = with_partition_date(spark.read.schema(schemas.WEATHER_OBSERVATIONS).parquet(version.base))
            parts.append(base.where(~F.col(PARTITION_COLUMN).isin(_dates(version.dates))) if version.dates else base)
        if version.dates:
            root = f"{self.root}/{OBSERVATIONS}"
            paths = [f"{root}/write={write}/{PARTITION_COLUMN}={date}" for date, write in version.dates.items()]
            reader = spark.read.schema(DATED_OBSERVATIONS).option("basePath", root)
            parts.append(reader.parquet(*paths).select(DATED_OBSERVATIONS.fieldNames()))
        rows = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], DATED_OBSERVATIONS)
        if OBSERVATIONS in version.runs:
            rows = with_partition_date(merge.merge_rows(rows, self._of_runs(spark, version, OBSERVATIONS, OBSERVATION_KEY)))
        return rows if with_date else observation_columns(rows)

    def marks(self, spark: SparkSession, version: Version | None = None) -> DataFrame:
        """``station_id, mark``: each station's latest stored report time.

        Loads keep them; a store that rests on a dataset works them out until the first load.
        """
        version = version or self.version(spark)
        if not version.folders.get("station_marks") and (version.base or version.dates):
            return latest_marks(self.observations(spark, version=version))
        known = self.table(spark, "station_marks", version)
        if OBSERVATIONS not in version.runs:
            return known
        later = self._of_runs(spark, version, OBSERVATIONS, OBSERVATION_KEY).select(*OBSERVATION_KEY)
        return latest_marks(known.withColumnRenamed("mark", "observation_timestamp").unionByName(later))

    def change(self, spark: SparkSession, before: Version | None = None) -> Change:
        """Begin the next version, after the latest one unless it is given."""
        return Change(spark, self, before)


class Change:
    """A version in the making. Nothing shows before ``publish``."""

    def __init__(self, spark: SparkSession, store: Store, before: Version | None = None) -> None:
        self.spark, self.store = spark, store
        self.before = before or store.version(spark)
        self.next = Version(**json.loads(json.dumps(asdict(self.before))))
        self.next.number += 1
        self.write_id = f"{self.next.number:012d}-{uuid.uuid4().hex[:8]}"

    def _write(self, name: str, rows: DataFrame) -> str:
        path = f"{self.store.root}/{name}/write={self.write_id}"
        rows.select(schemas.STORE_TABLES[name].fieldNames()).write.parquet(path)
        return path

    def replace(self, name: str, rows: DataFrame) -> None:
        """Let ``rows`` take the place of a table."""
        self.next.runs.pop(name, None)
        self.next.folders[name] = [self._write(name, rows.hint("rebalance"))]

    def append(self, name: str, rows: DataFrame) -> None:
        """Add ``rows`` to a table."""
        self.next.folders.setdefault(name, []).append(self._write(name, rows))

    def merge_observations(self, rows: DataFrame) -> None:
        """Insert or replace observations (one row per key) and move their stations' marks.

        Only the UTC dates of ``rows`` are read and written. There is one value
        per day, so their list is bounded by the calendar. Files are sorted by
        station and time, which lets filters skip parts of them.
        """
        if self.next.runs.pop(OBSERVATIONS, None):
            waiting = self.store._of_runs(self.spark, self.before, OBSERVATIONS, OBSERVATION_KEY)
            rows = merge.merge_rows(waiting, rows).checkpoint(eager=True)
        dates = sorted(r[0] for r in merge.touched_dates(rows).collect())
        if not dates:
            return
        stored = self.store.observations(self.spark, with_date=True, version=self.before)
        first = _dt.datetime.combine(dates[0], _dt.time(), _dt.timezone.utc)
        end = _dt.datetime.combine(dates[-1], _dt.time(), _dt.timezone.utc) + _dt.timedelta(days=1)
        touched = stored.where(
            F.col(PARTITION_COLUMN).isin(dates) & F.col("observation_timestamp").between(F.lit(first), F.lit(end))
        )
        (
            with_partition_date(merge.merge_rows(touched, rows))
            .hint("rebalance", PARTITION_COLUMN)
            .sortWithinPartitions(PARTITION_COLUMN, *OBSERVATION_KEY)
            .write.partitionBy(PARTITION_COLUMN)
            .parquet(f"{self.store.root}/{OBSERVATIONS}/write={self.write_id}")
        )
        self.next.dates |= {date.isoformat(): self.write_id for date in dates}
        known = self.store.marks(self.spark, self.before).withColumnRenamed("mark", "observation_timestamp")
        self.replace("station_marks", latest_marks(known.unionByName(rows.select(*OBSERVATION_KEY))))

    def publish(self, known_at=None) -> Version:
        """Make the version the current one.

        Fails if another writer has published in the meantime: a store takes one load at a time.
        """
        if known_at is not None:
            self.next.known_at = max(utc_instant(known_at).isoformat(), self.next.known_at or "")
        target, draft = self.store._file(self.next.number), f"{self.store.root}/drafts/{self.write_id}.json"
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = _file_system(self.spark, target)
        stream = files.create(path(draft))
        stream.write(bytearray(json.dumps(asdict(self.next)).encode()))
        stream.close()
        files.mkdirs(path(target).getParent())
        if files.exists(path(target)) or not files.rename(path(draft), path(target)):
            raise RuntimeError(f"version {self.next.number} of {self.store.root} was published by another load")
        return self.next


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _dates(texts) -> list[_dt.date]:
    return [_dt.date.fromisoformat(text) for text in texts]


def latest_marks(rows: DataFrame) -> DataFrame:
    """``station_id`` and ``mark``, its latest ``observation_timestamp``."""
    return rows.groupBy("station_id").agg(F.max("observation_timestamp").alias("mark"))


def open_store(spark: SparkSession, root: str) -> Store:
    """The store at ``root``, with empty tables if it is new. Safe to repeat."""
    store = Store(root.rstrip("/"))
    if not store.versions(spark):
        store.change(spark).publish()
    return store


def store_over_tables(spark: SparkSession, tables_dir: str, root: str) -> Store:
    """A new store at ``root`` that starts from the stored tables of a tables folder, without copying them."""
    store = Store(root.rstrip("/"))
    change = store.change(spark)
    change.next.folders["stations"] = [table_path(tables_dir, "stations")]
    change.next.base = table_path(tables_dir, OBSERVATIONS)
    change.publish()
    return store


def register_views(spark: SparkSession, store: Store) -> None:
    """Expose the current ``stations`` and ``weather_observations`` to ``spark.sql``.

    The latter has its ``obs_date``, so date filters in SQL prune folders.
    """
    store.stations(spark).createOrReplaceTempView("stations")
    store.observations(spark, with_date=True).createOrReplaceTempView(OBSERVATIONS)
