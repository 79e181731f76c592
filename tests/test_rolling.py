"""Trailing-window stats on a hand-checked case: window edges, same-day exclusion,
platoon choice, expiry, debuts and the warm-up guard."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from batterbox.operators import rolling

from rows import pa_frame

START, END, N = "2023-04-01", "2023-04-08", 3

# (row, date, batter, pitcher, event, p_throws, exit velocity)
GOLDEN = [
    (1, "2023-04-01", 1, 10, "s", "R", 100.0),
    (2, "2023-04-01", 1, 10, "so", "R", None),
    (3, "2023-04-02", 1, 20, "hr", "L", 110.0),
    (4, "2023-04-03", 1, 30, "fo", "R", 90.0),
    (5, "2023-04-04", 1, 10, "w", "R", None),
    (6, "2023-04-04", 1, 20, "d", "L", 95.0),
    (7, "2023-04-05", 1, 30, "so", "R", None),
    (8, "2023-04-05", 2, 10, "t", "R", 105.0),
    (9, "2023-04-08", 1, 20, "fo", "L", 80.0),
    (10, "2023-04-08", 2, 20, "fo", "L", 70.0),
]

# row -> (pa, r_1b, woba, mev, aev, ppa, pwoba)
EXPECTED = {
    1: (0, 0, 0, 0, 0, 0, 0), 2: (0, 0, 0, 0, 0, 0, 0), 3: (0, 0, 0, 0, 0, 0, 0), 4: (0, 0, 0, 0, 0, 0, 0),
    5: (4, 0.25, 0.73275, 110, 99.999997, 3, 0.297333),
    6: (4, 0.25, 0.73275, 110, 99.999997, 1, 2.039),
    7: (4, 0, 1.0005, 110, 98.33333, 2, 0.351),
    8: (0, 0, 0, 0, 0, 0, 0),
    9: (1, 0, 0, 0, 0, 0, 0),
    10: (1, 0, 1.593, 105, 104.99999, 0, 0),
}


def golden_pa(spark):
    return pa_frame(spark, [
        {"pa_id": row, "game_date": d, "batter": b, "pitcher": p, "events": e, "p_throws": h,
         "launch_speed": ev, "game_pk": 5000 + row}
        for row, d, b, p, e, h, ev in GOLDEN
    ])


def test_golden_case(spark):
    pa = golden_pa(spark)
    daily = rolling.daily_rollup(pa, "batter", START, END)
    out = rolling.attach_rolling_features(pa, daily, "batter", {N: rolling.FULL_STATS}, START, name_prefix="")
    got = {r["pa_id"]: r for r in out.collect()}
    assert len(got) == len(GOLDEN)
    for row, (pa_n, r1b, woba, mev, aev, ppa, pwoba) in EXPECTED.items():
        r = got[row]
        assert r["3d_pa"] == pa_n, row
        assert r["3d_r_1b"] == pytest.approx(r1b, abs=1e-6), row
        assert r["3d_woba"] == pytest.approx(woba, abs=1e-6), row
        assert r["3d_mev"] == pytest.approx(mev, abs=1e-6), row
        assert r["3d_aev"] == pytest.approx(aev, abs=1e-5), row
        assert r["3d_ppa"] == ppa, row
        assert r["3d_pwoba"] == pytest.approx(pwoba, abs=1e-6), row


def test_unseen_days_unknown_players_and_odd_hands(spark):
    """Scoring rows not in the fitted history: a day without play, a day after the
    fitted range, an unknown batter, and a null hand (which reads the 'L' side)."""
    pa = golden_pa(spark)
    daily = rolling.daily_rollup(pa, "batter", START, END)
    probes = spark.createDataFrame(
        [(1, 1, dt.date(2023, 4, 5), None), (2, 1, dt.date(2023, 4, 6), "R"),
         (3, 99, dt.date(2023, 4, 6), "R"), (4, 1, dt.date(2023, 4, 10), "r")],
        "request_id long, batter long, game_date date, p_throws string",
    )
    out = rolling.attach_rolling_features(probes, daily, "batter", {N: rolling.FULL_STATS}, START, name_prefix="")
    got = {r["request_id"]: r for r in out.collect()}
    # 04-05 with a null hand: L side of 04-02..04-04 is rows 3 and 6.
    assert got[1]["3d_pa"] == 4
    assert got[1]["3d_ppa"] == 2
    assert got[1]["3d_pwoba"] == pytest.approx((2.039 + 1.261) / 2, abs=1e-6)
    # 04-06, a day without play: window 04-03..04-05 holds rows 4, 5, 6, 7.
    assert got[2]["3d_pa"] == 4
    assert got[2]["3d_woba"] == pytest.approx((0.702 + 1.261) / 4, abs=1e-6)
    assert got[3]["3d_pa"] == 0 and got[3]["3d_woba"] == 0.0 and got[3]["3d_mev"] == 0.0
    # 04-10, after the fitted range: window 04-07..04-09 holds row 9 only.
    assert got[4]["3d_pa"] == 1
    assert got[4]["3d_ppa"] == 1


def test_causality(spark):
    """Changing PAs on day d or later never changes the stats of day d."""
    pa = golden_pa(spark)
    later = pa.filter(F.col("game_date") <= dt.date(2023, 4, 5)).unionByName(
        pa_frame(spark, [{"pa_id": 99, "game_date": "2023-04-05", "batter": 1, "pitcher": 10, "events": "hr",
                          "launch_speed": 120.0, "game_pk": 9999}])
    )
    a = rolling.rolling_stats(pa, "batter", N, START, END).filter(F.col("day") <= dt.date(2023, 4, 5))
    b = rolling.rolling_stats(later, "batter", N, START, END).filter(F.col("day") <= dt.date(2023, 4, 5))
    assert sorted(a.collect()) == sorted(b.collect())


def test_independent_of_partitioning(spark):
    pa = golden_pa(spark)
    a = rolling.rolling_stats(pa, "batter", N, START, END).collect()
    b = rolling.rolling_stats(pa.repartition(7, "pa_id").orderBy(F.rand(3)), "batter", N, START, END).collect()
    assert sorted(a) == sorted(b)


def test_series_arrays_have_one_element_per_day(spark):
    pa = golden_pa(spark)
    out = rolling.rolling_series_arrays(pa, "batter", N, START, END).collect()
    by_batter = {r["batter"]: r for r in out}
    assert set(by_batter) == {1, 2}
    assert len(by_batter[1]["pa_series"]) == 5  # 04-04 .. 04-08
    assert by_batter[1]["pa_series"][0] == 4.0
    assert by_batter[1]["woba_series"][1] == pytest.approx(1.0005, abs=1e-6)


def test_densify_law(spark):
    pa = golden_pa(spark)
    dense = rolling.densify_calendar(pa, "batter", START, END)
    totals = {r["batter"]: r["s"] for r in dense.groupBy("batter").agg(F.sum("pa").alias("s")).collect()}
    assert totals == {1: 8, 2: 2}
    assert dense.count() == 2 * 8


def test_rookie_prior(spark):
    pa = golden_pa(spark)
    out = rolling.rolling_rate_rookie_prior(pa, "batter", N, START, END).collect()
    assert all(r["hr_rate"] == 0.1 for r in out)


def test_fitted_range_shortcut_gives_the_same_rows(spark):
    """Scoring the history's own PAs with or without probing every day agrees,
    including PAs dated outside the fitted range."""
    pa = golden_pa(spark)
    daily = rolling.daily_rollup(pa, "batter", "2023-04-02", "2023-04-07")
    windows = {N: rolling.FULL_STATS}
    a = rolling.attach_rolling_features(pa, daily, "batter", windows, "2023-04-02").collect()
    b = rolling.attach_rolling_features(pa, daily, "batter", windows, "2023-04-02",
                                        fitted_range=("2023-04-02", "2023-04-07")).collect()
    assert sorted(a) == sorted(b)
