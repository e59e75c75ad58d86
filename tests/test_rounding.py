"""Exact rounding and ISO text, checked against Python's own rules."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxflow.functions.rounding import half_away_mean_2dp, round_half_even_2dp
from wxflow.functions.timestamps import format_iso_instant, parse_iso_instant


def _tie_heavy_values(n: int) -> list[float]:
    rng = random.Random(7)
    vals = [2.675, 2.665, 0.125, 0.375, 1.005, -2.675, 0.0, -0.0, 1e-300, 123456.785, 2.0**46, 1e17]
    for _ in range(n):
        k = rng.randint(-10_000_000, 10_000_000)
        vals.append(k / 1000.0)  # many x.xx5 values, ties and near-ties
        vals.append(k / 1000.0 + rng.choice([-1, 1]) * 1e-12)
        vals.append(rng.uniform(-1e5, 1e5))
    return vals


def test_round_half_even_matches_python(spark):
    vals = _tie_heavy_values(20_000)
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    got = df.select("x", round_half_even_2dp(F.col("x")).alias("r")).collect()
    bad = [
        (row.x, row.r, round(row.x, 2))
        for row in got
        if row.x is not None and not (row.r == round(row.x, 2) or (math.isnan(row.r) and math.isnan(row.x)))
    ]
    assert bad == []
    assert [row.r for row in got if row.x is None] == [None]


def test_examples_from_the_rounding_rule(spark):
    cases = {2.675: 2.67, 2.665: 2.67, 0.125: 0.12, 0.375: 0.38, 1.005: 1.0, -2.675: -2.67}
    df = spark.createDataFrame([(k,) for k in cases], "x double")
    got = {r.x: r.r for r in df.select("x", round_half_even_2dp(F.col("x")).alias("r")).collect()}
    assert got == cases


def test_half_away_mean_is_exact(spark):
    rng = random.Random(3)
    groups = []
    for g in range(400):
        n = rng.randint(1, 30)
        cents = [rng.randint(-5000, 5000) for _ in range(n)]
        groups.append((g, cents))
    groups.append((1000, [100, 101]))  # 1.00 and 1.01 -> 1.01 (tie, away from zero)
    groups.append((1001, [-100, -101]))  # -1.00 and -1.01 -> -1.01
    rows = [(g, c / 100.0) for g, cs in groups for c in cs]
    df = spark.createDataFrame(rows, "g int, t double")
    agg = df.groupBy("g").agg(
        F.sum(F.round(F.col("t") * 100).cast("bigint")).alias("s"), F.count("t").alias("n")
    )
    got = {r.g: r.m for r in agg.select("g", half_away_mean_2dp("s", "n").alias("m")).collect()}
    for g, cs in groups:
        s, n = sum(cs), len(cs)
        q = (2 * abs(s) + n) // (2 * n)
        expected = math.copysign(q, s) / 100 if s else 0.0
        assert got[g] == expected, (g, cs)
    assert got[1000] == 1.01 and got[1001] == -1.01


def test_iso_parse_and_format(spark):
    texts = [
        "2024-01-01T00:00:00Z",
        "2024-01-01T00:00:00-05:00",
        "2024-01-01T00:00:00.5+01:30",
        "2024-01-01T00:00:00.123456Z",
        "2024",
        "2024-01-01",
        "",
        "2024-02-30T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01 00:00:00Z",
        "2024-01-01T00:00:00.1234567Z",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.ts for r in df.select(parse_iso_instant(F.col("s")).alias("ts")).collect()]
    utc = dt.timezone.utc
    expected = [
        dt.datetime(2024, 1, 1, tzinfo=utc),
        dt.datetime(2024, 1, 1, 5, tzinfo=utc),
        dt.datetime(2023, 12, 31, 22, 30, 0, 500000, tzinfo=utc),
        dt.datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=utc),
    ] + [None] * 8
    got_utc = [g.replace(tzinfo=utc) if g is not None else None for g in got]
    assert got_utc == expected

    stamps = spark.createDataFrame(
        [(dt.datetime(2025, 6, 9, tzinfo=utc),), (dt.datetime(2025, 6, 9, 1, 2, 3, 40, tzinfo=utc),)],
        T.StructType([T.StructField("ts", T.TimestampType())]),
    )
    texts = [r.t for r in stamps.select(format_iso_instant(F.col("ts")).alias("t")).collect()]
    assert texts == ["2025-06-09T00:00:00+00:00", "2025-06-09T01:02:03.000040+00:00"]
