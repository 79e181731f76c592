"""Builders of small PA and pitch rows for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from batterbox.schema import PA_COLUMNS, PA_SCHEMA, RAW_PITCH_SCHEMA

PA_DEFAULTS = {
    "description": "hit_into_play", "game_type": "R", "stand": "R", "p_throws": "R", "home_team": "HER",
    "away_team": "OWL", "on_3b": 0, "on_2b": 0, "on_1b": 0, "outs_when_up": 0, "inning": 1,
    "inning_topbot": "Top", "launch_speed": None, "at_bat_number": 1, "pitch_number": 1, "bat_score": 0,
    "fld_score": 0,
}


def pa_frame(spark: SparkSession, rows: list[dict]):
    """PA rows from dicts; pa_id, game_pk and game_year are filled in when absent."""
    out = []
    for i, r in enumerate(rows):
        rec = dict(PA_DEFAULTS)
        rec.update(r)
        d = rec["game_date"]
        rec["game_date"] = d if isinstance(d, dt.date) else dt.date.fromisoformat(d)
        rec.setdefault("game_year", rec["game_date"].year)
        rec.setdefault("game_pk", 1000 + i)
        rec.setdefault("pa_id", (rec["game_pk"] * 1000 + rec["at_bat_number"]) * 100 + rec["pitch_number"])
        out.append(tuple(rec[c] for c in PA_COLUMNS))
    return spark.createDataFrame(out, PA_SCHEMA)


RAW_DEFAULTS = {
    "game_date": "2021-05-01", "batter": 1, "pitcher": 10, "events": None, "description": "ball",
    "game_type": "R", "stand": "R", "p_throws": "R", "home_team": "HER", "away_team": "OWL", "game_year": 2021,
    "outs_when_up": 0, "inning": 1, "inning_topbot": "Top", "at_bat_number": 1, "pitch_number": 1,
    "bat_score": 0, "fld_score": 0, "balls": 0, "strikes": 0, "season": 2021, "team": "HER",
    "fetched_at": dt.datetime(2021, 5, 2, 12, 0, 0),
}


def raw_frame(spark: SparkSession, rows: list[dict]):
    """Raw pitch rows with the extract schema; unspecified columns are null or defaults."""
    out = []
    for r in rows:
        rec = dict(RAW_DEFAULTS)
        rec.update(r)
        out.append(tuple(rec.get(f.name) for f in RAW_PITCH_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_PITCH_SCHEMA)
