import http.client
import urllib.request

from pyspark.sql import functions as F

from wxflow import jobs
from wxflow.functions.timestamps import parse_iso_instant
from wxflow.operators import export
from wxflow.sources.fetch import HttpTransport

RECORDS = "metric string, station_id string, record string"


def test_no_records(spark, data_root):
    assert jobs.export_metrics(spark, str(data_root / "sf0.001"), as_of="2030-01-01T00:00:00Z").count() == 0


def test_a_metric_without_records_leaves_none_behind(spark, scratch_dir):
    path = f"{scratch_dir}/records"
    both = spark.createDataFrame([("a", "S1", '{"station_id":"S1"}'), ("b", "S1", '{"station_id":"S1"}')], RECORDS)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    export.write_records(both, path)
    export.write_records(both.where("metric = 'a'"), path)
    assert [tuple(r) for r in export.read_records(spark, path).collect()] == [("a", "S1", '{"station_id":"S1"}')]


def test_a_line_break_after_an_instant_is_no_instant(spark):
    rows = spark.createDataFrame([("2024-01-01T00:00:00Z",), ("2024-01-01T00:00:00Z\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_iso_instant(F.col("t"))).collect()] == [False, True]


def test_a_response_cut_off_is_an_error_row(monkeypatch):
    def cut_off(*args, **kwargs):
        raise http.client.IncompleteRead(b"{")

    monkeypatch.setattr(urllib.request, "urlopen", cut_off)
    status, body, error = HttpTransport()("http://localhost/x", None, 1.0)
    assert status is None and body is None and "IncompleteRead" in error
