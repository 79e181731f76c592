"""Head-to-head state on the hand-checked case, with both pair-keeping settings."""

from __future__ import annotations

import pytest

from batterbox.operators import matchup as mu

from test_rolling import golden_pa


def test_state_keeps_pairs_with_both_outcome_kinds(spark):
    state = {(r["batter"], r["pitcher"]): r for r in mu.fit_matchup_state(golden_pa(spark)).collect()}
    assert set(state) == {(1, 10), (1, 20)}
    assert state[(1, 10)]["pa"] == 3
    assert state[(1, 10)]["r_1b"] == pytest.approx(1 / 3)
    assert state[(1, 10)]["r_bb"] == pytest.approx(1 / 3)
    assert state[(1, 10)]["woba"] == pytest.approx(0.531333, abs=1e-6)
    assert state[(1, 20)]["woba"] == pytest.approx(1.1, abs=1e-9)


def test_keep_all_pairs(spark):
    state = {(r["batter"], r["pitcher"]): r for r in mu.fit_matchup_state(golden_pa(spark), True).collect()}
    assert state[(1, 30)]["pa"] == 2 and state[(1, 30)]["r_so"] == 0.5
    assert state[(2, 10)]["woba"] == pytest.approx(1.593)
    assert state[(2, 20)]["pa"] == 1


def test_attach_zeroes_dropped_pairs(spark):
    pa = golden_pa(spark)
    out = {r["pa_id"]: r for r in mu.attach_matchup_features(pa, mu.fit_matchup_state(pa)).collect()}
    assert len(out) == 10
    assert out[4]["h2h_pa"] == 0 and out[4]["h2h_so"] == 0.0
    assert out[1]["h2h_pa"] == 3


def test_point_in_time_sees_only_earlier_days(spark):
    pa = golden_pa(spark)
    out = {r["pa_id"]: r for r in mu.point_in_time_matchup_features(pa).collect()}
    assert out[1]["h2h_pa"] == 0 and out[2]["h2h_pa"] == 0
    assert out[5]["h2h_pa"] == 2
    assert out[5]["h2h_woba"] == pytest.approx(0.892 / 2)
    assert out[7]["h2h_pa"] == 1 and out[7]["h2h_so"] == 0.0


def test_pair_key_is_two_columns(spark):
    from rows import pa_frame

    pa = pa_frame(spark, [
        {"game_date": "2021-05-01", "batter": 1, "pitcher": 23, "events": "s"},
        {"game_date": "2021-05-01", "batter": 12, "pitcher": 3, "events": "w"},
    ])
    state = {(r["batter"], r["pitcher"]) for r in mu.matchup_pa(pa).collect()}
    assert state == {(1, 23), (12, 3)}
