"""The streaming loads: restart from the checkpoint, replayed micro-batches."""

import datetime as dt
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F
from plain_rules import brute_force_load, features, flatten
from test_load import _inputs, _same, _table

from wxflow import session
from wxflow.sources.store import store_over_tables
from wxflow.sources.tables import read_table
from wxflow.streaming import stream_load


def _land_in_parts(spark, tables, folder, parts):
    """Split the landed observation fetches into ``parts`` files by time."""
    obs = read_table(spark, tables, "observation_payloads")
    ranked = obs.withColumn("_part", F.ntile(parts).over(Window.orderBy("fetched_at", "fetch_id")))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_file(src_dir, dst_dir):
    Path(dst_dir).mkdir(parents=True, exist_ok=True)
    for f in Path(src_dir).glob("*.parquet"):
        f.rename(Path(dst_dir) / f.name)


def test_stream_restart_and_replay(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.001")
    stored, stations, obs, meta = _inputs(spark, tables)
    expected, _, _ = brute_force_load(stored, stations, obs, meta, sequential=True)

    session.prepare(spark)
    staged = _land_in_parts(spark, tables, f"{scratch_dir}/staged", 4)
    landing = f"{scratch_dir}/landing"
    store = store_over_tables(spark, tables, f"{scratch_dir}/store")
    checkpoint = f"{scratch_dir}/checkpoint"
    meta_path = f"{tables}/station_payloads.parquet"

    def run():
        q = stream_load.start_observation_stream(
            spark, store, landing, meta_path, checkpoint, max_files_per_trigger=1
        )
        q.awaitTermination()

    for part in staged[:2]:
        _move_file(part, landing)
    run()  # stops when the first half is done
    for part in staged[2:]:
        _move_file(part, landing)
    run()  # resumes from the checkpoint
    first = _table(store.observations(spark))
    _same(first, expected)

    def told():
        """What the stream reported and set aside, without the times it did so."""
        report = store.table(spark, "run_reports")
        kept = store.table(spark, "quarantine")
        rows = [report.drop("reported_at").collect(), kept.drop("quarantined_at").collect()]
        return [sorted(map(str, r)) for r in rows]

    before = told()

    # Forget the last committed micro-batch: it runs again and changes nothing.
    commits = sorted(Path(checkpoint, "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    crc = last.with_name(f".{last.name}.crc")
    if crc.exists():
        crc.unlink()
    run()
    assert _table(store.observations(spark)) == first
    assert told() == before
    assert len(before[0]) == len(obs)


def test_streams_read_tables_of_many_files(spark, data_root, scratch_dir):
    """A table split into files, newest fetches first, loads as the single file does."""
    tables, split = str(data_root / "sf0.001"), f"{scratch_dir}/tables"
    for name in ("stations", "weather_observations"):
        read_table(spark, tables, name).write.parquet(f"{split}/{name}.parquet")
    for name in ("observation_payloads", "station_payloads"):
        newest_first = read_table(spark, tables, name).repartitionByRange(3, F.desc("fetched_at"))
        newest_first.write.parquet(f"{split}/{name}.parquet")
    for job in (stream_load.streaming_load_job, stream_load.streaming_station_load_job):
        one, many = (sorted(map(str, job(spark, path).collect())) for path in (tables, split))
        assert one == many


def test_station_stream_ignores_arrival_order(spark, data_root, scratch_dir):
    tables = str(data_root / "sf0.001")
    session.prepare(spark)
    meta = read_table(spark, tables, "station_payloads")
    landing = f"{scratch_dir}/landing"
    # Newest responses land first, oldest last.
    ranked = meta.withColumn("_part", F.ntile(3).over(Window.orderBy(F.col("fetched_at").desc())))
    for i in (1, 2, 3):
        staged = f"{scratch_dir}/staged/p{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(staged)
        _move_file(staged, landing)
    store = store_over_tables(spark, tables, f"{scratch_dir}/store")
    q = stream_load.start_station_stream(
        spark, store, landing, f"{scratch_dir}/checkpoint", max_files_per_trigger=1,
    )
    q.awaitTermination()
    from wxflow import jobs

    expected = sorted(tuple(r) for r in jobs.upsert_stations(spark, tables).collect())
    assert sorted(tuple(r) for r in store.stations(spark).collect()) == expected


def test_unloaded_reports_and_earlier_tables(spark, data_root):
    tables = str(data_root / "odd")
    stored, stations, obs, meta = _inputs(spark, tables)
    final, _, _ = brute_force_load(stored, stations, obs, meta, sequential=True)
    arrived = {f["fetch_id"]: f["fetched_at"] for f in obs}
    carried = {}
    for fetch, _, feature in features(obs):
        row = flatten(feature)
        if row["reject_reason"] is None:
            carried.setdefault((row["station_id"], row["observation_timestamp"]), []).append(arrived[fetch])
    expected = {(*k, len(v), min(v), max(v)) for k, v in carried.items() if k not in final}
    assert expected and {tuple(r) for r in stream_load.unloaded_reports_job(spark, tables).collect()} == expected

    times = sorted(arrived.values())
    for known_at in (times[0] - dt.timedelta(days=1), times[len(times) // 2], times[-1]):
        early = [f for f in obs if f["fetched_at"] <= known_at]
        expected, _, _ = brute_force_load(stored, stations, early, meta, sequential=True)
        instant = known_at.astimezone(dt.timezone.utc)
        _same(_table(stream_load.observations_as_of_job(spark, tables, instant)), expected)
