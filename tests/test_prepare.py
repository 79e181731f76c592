"""PA preparation from landed rows: versions, repeats, odd outcome names and dates."""

from __future__ import annotations

import datetime as dt

from batterbox.operators import prepare

from rows import raw_frame

T0 = dt.datetime(2021, 5, 2, 12, 0, 0)
T1 = dt.datetime(2021, 5, 20, 8, 30, 0)


def landed(spark):
    return raw_frame(spark, [
        # a PA landed twice identically, then re-landed later with a scoring change
        {"game_pk": 1, "at_bat_number": 1, "pitch_number": 3, "events": "single", "fetched_at": T0},
        {"game_pk": 1, "at_bat_number": 1, "pitch_number": 3, "events": "single", "fetched_at": T0},
        {"game_pk": 1, "at_bat_number": 1, "pitch_number": 3, "events": "field_error", "fetched_at": T1,
         "launch_speed": 101.5},
        # a non-terminal pitch of the same PA
        {"game_pk": 1, "at_bat_number": 1, "pitch_number": 2, "events": None},
        # odd outcome names drop the row
        {"game_pk": 2, "at_bat_number": 1, "pitch_number": 1, "events": "Single"},
        {"game_pk": 2, "at_bat_number": 2, "pitch_number": 1, "events": "home_run "},
        {"game_pk": 2, "at_bat_number": 3, "pitch_number": 1, "events": "intent_walk"},
        {"game_pk": 2, "at_bat_number": 4, "pitch_number": 1, "events": "caught_stealing_2b"},
        # a later version without an outcome removes the PA
        {"game_pk": 3, "at_bat_number": 1, "pitch_number": 1, "events": "walk", "fetched_at": T0},
        {"game_pk": 3, "at_bat_number": 1, "pitch_number": 1, "events": None, "fetched_at": T1},
        # runners as float ids, an invalid date
        {"game_pk": 4, "at_bat_number": 1, "pitch_number": 1, "events": "double", "on_1b": 660271.0,
         "on_3b": 5.0},
        {"game_pk": 5, "at_bat_number": 1, "pitch_number": 1, "events": "double", "game_date": "2021-02-30"},
    ])


def test_plate_appearances(spark):
    out = {r["pa_id"]: r for r in prepare.prepare_plate_appearances(landed(spark)).collect()}
    assert set(out) == {100103, 400101}
    assert out[100103]["events"] == "e" and out[100103]["launch_speed"] == 101.5
    assert out[400101]["on_1b"] == 660271 and out[400101]["on_2b"] == 0 and out[400101]["on_3b"] == 5
    assert out[400101]["game_date"] == dt.date(2021, 5, 1)


def test_latest_versions_counts(spark):
    out = {(r["game_pk"], r["at_bat_number"], r["pitch_number"]): r
           for r in prepare.latest_pitch_versions(landed(spark)).collect()}
    r = out[(1, 1, 3)]
    assert (r["n_rows"], r["n_versions"], r["events"]) == (3, 2, "field_error")
    assert out[(3, 1, 1)]["events"] is None


def test_terminal_and_normalized(spark):
    rows = landed(spark)
    assert prepare.filter_terminal_pitches(rows).count() == 10
    codes = sorted(r["events"] for r in prepare.normalize_events(prepare.filter_terminal_pitches(rows)).collect())
    assert codes == ["d", "d", "e", "s", "s", "w"]


def test_validation_reasons(spark):
    tagged = prepare.validate_raw_pitches(landed(spark))
    reasons = sorted(r["reason"] for r in tagged.filter("reason IS NOT NULL").collect())
    assert reasons == ["bad_date", "unknown_event", "unknown_event", "unknown_event"]


def test_staging_and_quarantine_cover_every_row(spark, tmp_path):
    rows = landed(spark)
    out = str(tmp_path / "validated")
    prepare.stage_validated(rows, out)
    staging = spark.read.parquet(f"{out}/staging")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    report = {r["reason"]: r["n_rows"] for r in spark.read.json(f"{out}/report").collect()}
    assert staging.count() + quarantine.count() == rows.count()
    assert report == {"passed": 8, "bad_date": 1, "unknown_event": 3}
    assert "reason" not in staging.columns
