"""Plan checks: the feature job runs natively, windows are partitioned, scans are pruned."""

from __future__ import annotations

import os

from batterbox.plans.common import TRAIN_END, TRAIN_START, plate_appearances
from batterbox.plans.features import feature_columns, feature_matrix
from batterbox.plans.jobs import complete_park_factors
from batterbox.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_matrix_plan(spark, mid_dir):
    pa = plate_appearances(spark, mid_dir)
    calendar = read_table(spark, mid_dir, "season_calendar")
    matrix = feature_matrix(pa, calendar, complete_park_factors(spark, mid_dir), TRAIN_START, TRAIN_END)
    assert len(feature_columns()) == 72
    assert matrix.columns == ["pa_id", *feature_columns(), "label"]
    plan = _plan(matrix)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    logical = matrix._jdf.queryExecution().optimizedPlan().toString()
    for line in logical.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line and "windowspecdefinition(unix_date" not in line


def test_scan_reads_only_needed_columns(spark, mid_dir):
    pa = plate_appearances(spark, mid_dir).select("pa_id", "batter")
    plan = _plan(pa)
    assert "ReadSchema" in plan
    read_schema = [ln for ln in plan.splitlines() if "ReadSchema" in ln] or [plan]
    assert all("release_spin_rate" not in s and "des:" not in s for s in read_schema)


def test_window_row_count_law(spark, mid_dir):
    from batterbox.operators.rolling import attach_rolling_features, daily_rollup
    from batterbox.sources.tables import read_requests

    req = read_requests(spark, mid_dir)
    daily = daily_rollup(plate_appearances(spark, mid_dir), "batter", TRAIN_START, TRAIN_END)
    assert attach_rolling_features(req, daily).count() == req.count()
    assert os.path.isdir(mid_dir)


def test_leakage_free_matrix_is_causal(spark, mid_dir):
    """Point-in-time head-to-head features of a day ignore that day's and later outcomes."""
    import datetime as dt

    from pyspark.sql import functions as F

    from batterbox.operators.matchup import point_in_time_matchup_features

    pa = plate_appearances(spark, mid_dir)
    cut = dt.date(2019, 6, 1)
    full = point_in_time_matchup_features(pa, pa.filter(F.col("game_date") <= cut).select(
        "pa_id", "batter", "pitcher", "game_date"))
    early = pa.filter(F.col("game_date") <= cut)
    part = point_in_time_matchup_features(early.filter(F.col("game_date") < cut).unionByName(
        early.filter(F.col("game_date") == cut).withColumn("events", F.lit("hr"))),
        early.select("pa_id", "batter", "pitcher", "game_date"))
    assert sorted(full.collect()) == sorted(part.collect())


def test_feature_matrix_agrees_with_its_parts(spark, mid_dir):
    from pyspark.sql import functions as F

    from batterbox.plans import jobs

    pa = plate_appearances(spark, mid_dir)
    calendar = read_table(spark, mid_dir, "season_calendar")
    matrix = feature_matrix(pa, calendar, complete_park_factors(spark, mid_dir), TRAIN_START, TRAIN_END).cache()
    parts = (
        jobs.game_state_features(spark, mid_dir)
        .join(jobs.attach_matchup_features(spark, mid_dir), "pa_id")
        .join(jobs.attach_park_factors(spark, mid_dir), "pa_id")
    )
    cols = [c for c in parts.columns if c != "pa_id"]
    joined = matrix.alias("m").join(parts.alias("p"), "pa_id")
    assert joined.count() == matrix.count()
    diff = joined.filter(
        F.reduce(F.array(*[~F.col(f"m.{c}").eqNullSafe(F.col(f"p.{c}")) for c in cols]), F.lit(False),
                 lambda a, b: a | b)
    )
    assert diff.count() == 0
    stats = jobs.rolling_pa(spark, mid_dir).withColumnRenamed("pa", "expected")
    with_day = matrix.join(pa.select("pa_id", "batter", "game_date"), "pa_id")
    check = with_day.join(stats, (with_day.batter == stats.batter) & (with_day.game_date == stats.day))
    assert check.filter(F.col("batter_365d_pa") != F.col("expected")).count() == 0
    assert check.count() == matrix.count()
    matrix.unpersist()
