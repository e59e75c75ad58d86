"""Physical plans: pruning reaches the scan, metrics stay in the JVM."""

from wxflow import jobs, session
from wxflow.operators import metrics
from wxflow.plans import upserts
from wxflow.sources.store import store_over_tables
from wxflow.sources.tables import read_table

AS_OF = "2024-01-31T00:00:00Z"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weekly_metric_is_one_shuffle_with_pushed_filters(spark, data_root):
    df = jobs.avg_temperature_last_week(spark, str(data_root / "sf0.001"))
    plan = _plan(df)
    assert plan.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(observation_timestamp), GreaterThanOrEqual" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_store_scans_prune_dates(spark, data_root, scratch_dir):
    session.prepare(spark)
    store = store_over_tables(spark, str(data_root / "sf0.001"), f"{scratch_dir}/store")
    upserts.apply_batches(spark, store, read_table(spark, str(data_root / "sf0.001"), "observation_updates"))
    obs = store.observations(spark, with_date=True)
    for df in (metrics.avg_temperature_last_week(obs, AS_OF),
               metrics.max_wind_speed_change(obs, AS_OF)):
        plan = _plan(df)
        assert "PartitionFilters: [isnotnull(obs_date" in plan and "obs_date#" in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_wind_metric_limits_before_the_shuffle(spark, data_root):
    df = jobs.max_wind_speed_change(spark, str(data_root / "sf0.001"))
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_neighbours_hours_never_become_rows(spark, data_root):
    plan = _plan(jobs.neighbour_temperature_check(spark, str(data_root / "sf0.001")))
    assert "FlatMapGroupsInPandas" in plan and "Generate inline" not in plan


def test_wind_history_spreads_only_the_largest_changes_over_days(spark, data_root):
    plan = _plan(jobs.daily_max_wind_change_history(spark, str(data_root / "sf0.001")))
    assert "WindowGroupLimit" in plan[plan.index("Generate explode(sequence(") :]
