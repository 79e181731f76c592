"""Pitch versions on two time axes: change sets of the PA table, and features as known on a request's day."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from batterbox.operators import landings, matchup, prepare, rolling
from batterbox.plans import request_jobs
from batterbox.plans.common import TRAIN_END, TRAIN_START
from batterbox.plans.jobs import ROLLING_REQUEST_STATS
from batterbox.sources import change_sets
from batterbox.sources.tables import read_pitches, read_requests

from rows import raw_frame


def at(day, hour=12):
    return dt.datetime(2021, 5, day, hour)


# Made-up landings: a correction, a removal and return, two versions in one day, an equal repeat, and no PA at all.
LANDED = [
    {"game_pk": 1, "events": "single", "fetched_at": at(2)},
    {"game_pk": 1, "events": "field_error", "fetched_at": at(4)},
    {"game_pk": 2, "events": "walk", "fetched_at": at(2)},
    {"game_pk": 2, "events": None, "fetched_at": at(3)},
    {"game_pk": 2, "events": "walk", "fetched_at": at(5)},
    {"game_pk": 3, "events": "single", "fetched_at": at(3, 1)},
    {"game_pk": 3, "events": "double", "fetched_at": at(3, 2)},
    {"game_pk": 4, "events": "walk", "fetched_at": at(2)},
    {"game_pk": 4, "events": "walk", "fetched_at": at(6)},
    {"game_pk": 5, "events": None, "fetched_at": at(2)},
]
EXPECTED = {
    (2, 1, "insert", "s"), (4, 1, "update", "e"), (2, 2, "insert", "w"), (3, 2, "delete", "w"), (5, 2, "insert", "w"),
    (3, 3, "insert", "d"), (2, 4, "insert", "w"),
}


def listed(changes):
    return {(r.landed_on.day, r.game_pk, r.change, r.events) for r in changes.collect()}


def assert_current(spark, path, pitches):
    wanted = prepare.prepare_plate_appearances(pitches)
    found = change_sets.read_table_rows(spark, path).select(*wanted.columns)
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()


def test_changes_name_what_each_day_did(spark):
    assert listed(landings.table_changes(raw_frame(spark, LANDED + LANDED[:3]))) == EXPECTED


def test_days_landed_one_by_one_give_the_same_table(spark, tmp_path, monkeypatch):
    pitches, path = raw_frame(spark, LANDED), str(tmp_path / "table")
    for day in range(2, 7):
        change_sets.add_landing(spark, path, pitches.where(F.dayofmonth("fetched_at") == day))
        assert_current(spark, path, pitches.where(F.dayofmonth("fetched_at") <= day))
        if day == 3:
            change_sets.fold(spark, path)
    assert listed(change_sets.read_changes(spark, path)) == EXPECTED

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(change_sets, "publish_text_file", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            change_sets.fold(spark, path)
    assert_current(spark, path, pitches)
    change_sets.fold(spark, path)
    change_sets.fold(spark, path)
    assert_current(spark, path, pitches)
    assert listed(change_sets.read_changes(spark, path, dt.date(2021, 5, 4))) == {(5, 2, "insert", "w")}


def test_empty_landing_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    change_sets.add_landing(spark, path, raw_frame(spark, []))
    change_sets.fold(spark, path)
    assert change_sets.read_table_rows(spark, path).isEmpty()


def test_replayed_features_equal_those_of_the_rows_known_then(spark, mid_dir):
    found = request_jobs.replay_request_features(spark, mid_dir).toPandas().set_index("request_id")
    requests = read_requests(spark, mid_dir).withColumn("day", landings.utc_day("requested_at"))
    days = [r[0] for r in requests.select("day").distinct().orderBy(F.xxhash64("day")).limit(3).collect()]
    for day in days:
        known = read_pitches(spark, mid_dir).where(landings.utc_day("fetched_at") < F.lit(day))
        pa = prepare.prepare_plate_appearances(known)
        rows = rolling.attach_rolling_features(
            requests.where(F.col("day") == F.lit(day)), rolling.daily_rollup(pa, "batter", TRAIN_START, TRAIN_END), "batter",
            {365: ROLLING_REQUEST_STATS}, TRAIN_START, name_prefix="",
        )
        wanted = matchup.point_in_time_matchup_features(pa, rows).select(
            "request_id", *[F.col(f"365d_{s}").alias(s) for s in ROLLING_REQUEST_STATS], *matchup.H2H_FEATURES
        ).toPandas().set_index("request_id")
        assert list(wanted.columns) == list(found.columns) and len(wanted)
        assert np.allclose(found.loc[wanted.index].to_numpy(float), wanted.to_numpy(float), atol=1e-9)
