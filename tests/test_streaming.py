"""Micro-batch maintenance: re-landed versions, removals and replayed batches."""

from __future__ import annotations

import datetime as dt

from batterbox.session import work_dir
from batterbox.sources import pa_store
from batterbox.streaming.landing import apply_batch, run_landing_stream, streamed_plate_appearances, streamed_rollup

from rows import raw_frame

T0, T1, T2 = dt.datetime(2021, 5, 2), dt.datetime(2021, 5, 9), dt.datetime(2021, 6, 1)
ROLLUPS = ("player_daily", "matchup_counts")


def _batches(spark):
    first = raw_frame(spark, [
        {"game_pk": 1, "events": "single", "launch_speed": 90.0, "fetched_at": T0},
        {"game_pk": 2, "events": "walk", "fetched_at": T0},
        {"game_pk": 3, "events": "home_run", "pitcher": 11, "launch_speed": 105.0, "fetched_at": T0},
        {"game_pk": 4, "events": None, "fetched_at": T0},
    ])
    second = raw_frame(spark, [
        {"game_pk": 1, "events": "field_error", "launch_speed": 92.0, "fetched_at": T1},  # scoring change
        {"game_pk": 3, "events": None, "fetched_at": T1},                                  # no longer a PA
        {"game_pk": 2, "events": "strikeout", "fetched_at": T0},                           # same version again
        {"game_pk": 5, "events": "double", "game_date": "2021-05-03", "launch_speed": 99.0, "fetched_at": T2},
    ])
    return first, second


def _state(spark, state_dir):
    return {
        "pa": sorted((r["game_pk"], r["events"]) for r in streamed_plate_appearances(spark, state_dir).collect()),
        "daily": sorted(tuple(r) for r in streamed_rollup(spark, state_dir, "player_daily").collect()),
        "pairs": sorted(tuple(r) for r in streamed_rollup(spark, state_dir, "matchup_counts").collect()),
    }


def test_replayed_batches_change_nothing(spark):
    state_dir = work_dir(spark, "stream-test")
    first, second = _batches(spark)
    apply_batch(spark, state_dir, first, 0, ROLLUPS)
    apply_batch(spark, state_dir, second, 1, ROLLUPS)
    once = _state(spark, state_dir)
    apply_batch(spark, state_dir, second, 1, ROLLUPS)
    assert _state(spark, state_dir) == once
    assert once["pa"] == [(1, "e"), (2, "w"), (5, "d")]
    daily = {(r[0], r[1]): r for r in once["daily"]}
    assert daily[(1, dt.date(2021, 5, 1))][2:] == (2, 0.702, 1, 92.0)
    assert daily[(1, dt.date(2021, 5, 3))][2:] == (1, 1.261, 1, 99.0)
    pairs = {(r[0], r[1]): r[2:] for r in once["pairs"]}
    assert pairs == {(1, 10): (3, 0, 1, 0, 1, 0, 1.963)}


def test_a_batch_is_brought_to_its_latest_versions_once(spark, monkeypatch):
    calls, latest = [], pa_store.latest_versions
    monkeypatch.setattr(pa_store, "latest_versions", lambda *args: calls.append(1) or latest(*args))
    apply_batch(spark, work_dir(spark, "stream-test"), _batches(spark)[0], 0, ROLLUPS)
    assert len(calls) == 1


def test_a_maximum_can_be_taken_back(spark):
    state_dir = work_dir(spark, "maximum")
    hit = {"game_pk": 1, "events": "single", "launch_speed": 110.0, "fetched_at": T0}
    other = {"game_pk": 2, "events": "single", "launch_speed": 95.5, "fetched_at": T0}
    apply_batch(spark, state_dir, raw_frame(spark, [hit, other]), 0, ROLLUPS)
    assert [r[5] for r in streamed_rollup(spark, state_dir, "player_daily").collect()] == [110.0]
    apply_batch(spark, state_dir, raw_frame(spark, [hit | {"launch_speed": 80.0, "fetched_at": T1}]), 1, ROLLUPS)
    assert [r[5] for r in streamed_rollup(spark, state_dir, "player_daily").collect()] == [95.5]
    apply_batch(spark, state_dir, raw_frame(spark, [other | {"launch_speed": None, "fetched_at": T2}]), 2, ROLLUPS)
    assert [tuple(r)[2:] for r in streamed_rollup(spark, state_dir, "player_daily").collect()] == [(2, 1.784, 1, 80.0)]


def test_stream_restart_continues_with_new_files(spark, tmp_path):
    first, second = _batches(spark)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    first.write.mode("append").parquet(landing)
    run_landing_stream(spark, landing, state, ROLLUPS)
    second.write.mode("append").parquet(landing)
    run_landing_stream(spark, landing, state, ROLLUPS)
    got = sorted((r["game_pk"], r["events"]) for r in streamed_plate_appearances(spark, state).collect())
    assert got == [(1, "e"), (2, "w"), (5, "d")]
    pairs = {(r[0], r[1]): r[2] for r in streamed_rollup(spark, state, "matchup_counts").collect()}
    assert pairs == {(1, 10): 3}


def test_order_of_versions_does_not_matter(spark):
    # Game 2 is left out: its two versions landed at the same time.
    first, second = (batch.filter("game_pk <> 2") for batch in _batches(spark))
    forward, backward = work_dir(spark, "forward"), work_dir(spark, "backward")
    for state_dir, batches in ((forward, (first, second)), (backward, (second, first))):
        for batch_id, batch in enumerate(batches):
            apply_batch(spark, state_dir, batch, batch_id, ROLLUPS)
    assert _state(spark, backward) == _state(spark, forward)
    assert 3 not in [game for game, _ in _state(spark, backward)["pa"]]
