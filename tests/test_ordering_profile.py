"""Newest-first rank, top-k, exact medians and approximate aggregates against brute force."""

from __future__ import annotations

import random

import numpy as np

from batterbox.operators import ordering, profile

from rows import pa_frame


def _pa(spark, n=300, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append({"game_date": f"2021-05-{rnd.randint(1, 4):02d}", "game_pk": rnd.randint(1, 6),
                     "at_bat_number": rnd.randint(1, 5), "pitch_number": rnd.randint(1, 3),
                     "batter": rnd.randint(1, 4), "pitcher": 10, "events": "s", "pa_id": i,
                     "launch_speed": rnd.choice([None, 80.0, 90.5, 99.0, 101.25, rnd.uniform(60, 120)])})
    return pa_frame(spark, rows), rows


def test_rank_matches_sort(spark):
    df, rows = _pa(spark)
    def key(r):
        return (r["game_date"], r["game_pk"], r["at_bat_number"], r["pitch_number"], r["pa_id"])

    expected = {r["pa_id"]: i + 1 for i, r in enumerate(sorted(rows, key=key, reverse=True))}
    got = {r["pa_id"]: r["rank"] for r in ordering.sort_newest_first(df).collect()}
    assert got == expected
    top = ordering.latest_rows(df, 7).collect()
    assert [r["rank"] for r in sorted(top, key=lambda r: r["rank"])] == list(range(1, 8))
    assert {r["pa_id"] for r in top} == {p for p, k in expected.items() if k <= 7}


def test_exact_median(spark):
    df, rows = _pa(spark)
    got = {r["batter"]: r["median"] for r in profile.exact_median(df, "batter", "launch_speed").collect()}
    for b in {r["batter"] for r in rows}:
        vals = [r["launch_speed"] for r in rows if r["batter"] == b and r["launch_speed"] is not None]
        assert got[b] == float(np.median(vals))


def test_approx_quantiles_rank_error(spark):
    df, rows = _pa(spark, 2000, 11)
    for r in profile.approx_launch_speed_quantiles(df).collect():
        vals = sorted(x["launch_speed"] for x in rows if x["batter"] == r["batter"] and x["launch_speed"] is not None)
        n = len(vals)
        assert r["n_measured"] == n
        for q, got in ((0.5, r["q50"]), (0.9, r["q90"])):
            target = int(np.ceil(q * n))
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_column_profile_counts_nulls(spark):
    df, rows = _pa(spark)
    prof = {r["column_name"]: r for r in profile.column_profile(df).collect()}
    assert prof["launch_speed"]["null_count"] == sum(r["launch_speed"] is None for r in rows)
    assert prof["launch_speed"]["data_type"] == "double" and prof["pa_id"]["row_count"] == len(rows)


def test_exact_median_with_one_hot_key(spark):
    """A key with many distinct values spread over several slices still gets its exact median."""
    rnd = np.random.default_rng(9)
    hot = rnd.normal(90, 10, size=4001)
    rows = [(1, float(v)) for v in hot] + [(2, 5.0), (2, 7.0), (3, None)]
    df = spark.createDataFrame(rows, "k long, v double").repartition(8)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {r["k"]: r["median"] for r in profile.exact_median(df, "k", "v").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == {1: float(np.median(hot)), 2: 6.0}


def test_approx_distinct_players_within_five_percent(spark, mid_dir):
    from pyspark.sql import functions as F

    from batterbox.sources.tables import read_pitches

    pitches = read_pitches(spark, mid_dir)
    approx = {r["game_year"]: r for r in profile.approx_distinct_players(pitches).collect()}
    exact = pitches.groupBy("game_year").agg(
        F.count_distinct("batter").alias("b"), F.count_distinct("pitcher").alias("p")).collect()
    assert len(approx) == len(exact)
    for r in exact:
        a = approx[r["game_year"]]
        assert abs(a["batters_approx"] - r["b"]) <= 0.05 * r["b"]
        assert abs(a["pitchers_approx"] - r["p"]) <= 0.05 * r["p"]
    doubled = profile.approx_distinct_players(pitches.unionByName(pitches)).collect()
    assert sorted(map(tuple, doubled)) == sorted(map(tuple, approx.values()))
