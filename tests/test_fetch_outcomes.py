"""Live outcome counts: landing order, micro-batches, restarts and repeats don't matter."""

from collections import Counter
from pathlib import Path

from plain_rules import parse_object
from pyspark.sql import functions as F
from test_streaming import _move_file

from wxflow import session
from wxflow.sources.tables import read_table
from wxflow.streaming import outcomes


def plain_outcome(source, fetch):
    status = fetch["http_status"]
    if status != 200:
        return {None: "not_reachable", 404: "not_found", 503: "unavailable"}.get(status, "api_error")
    doc = parse_object(fetch["body"])
    if doc is None:
        return "bad_body"
    reports = doc.get("features")
    return "empty" if source == "observations" and not (isinstance(reports, list) and reports) else "ok"


def test_counts_equal_one_fetch_at_a_time(spark, data_root, scratch_dir):
    session.prepare(spark)
    tables = str(data_root / "odd")
    expected, folders = Counter(), {}
    for source, name in (("observations", "observation_payloads"), ("metadata", "station_payloads")):
        fetches = read_table(spark, tables, name)
        for f in fetches.collect():
            hour = f.fetched_at.replace(minute=0, second=0, microsecond=0)
            expected[hour, source, plain_outcome(source, f.asDict())] += 1
        # The latest fetches land first.
        for i, part in enumerate(fetches.randomSplit([1.0, 2.0, 1.0], seed=1)[::-1]):
            part.orderBy(F.desc("fetched_at")).coalesce(1).write.parquet(f"{scratch_dir}/staged/{source}/{i}")
        folders[source] = f"{scratch_dir}/landing/{source}"

    counts, checkpoint = f"{scratch_dir}/counts", f"{scratch_dir}/checkpoint"

    def run():
        outcomes.start_outcome_stream(
            spark, folders["observations"], folders["metadata"], counts, checkpoint, max_files_per_trigger=1
        ).awaitTermination()
        found = outcomes.outcome_totals(outcomes.published_counts(spark, counts)).collect()
        return {(r.hour, r.source, r.outcome): r.n for r in found}

    for i in range(3):
        for source, folder in folders.items():
            if i < 2 or source == "observations":
                _move_file(f"{scratch_dir}/staged/{source}/{i}", folder)
        run()  # Starts again from the checkpoint each time.
    _move_file(f"{scratch_dir}/staged/metadata/2", folders["metadata"])
    assert run() == expected
    assert outcomes.published_counts(spark, counts).select("batch").distinct().count() >= 3

    # Forget that the last micro-batch was finished: it runs again and its counts are replaced.
    last = max(Path(checkpoint, "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    assert run() == expected
