"""Each job equals its reference SQL, run by DuckDB over the same input tables."""

from __future__ import annotations

import os

import pytest

from batterbox.plans import io_jobs, jobs
from batterbox.plans import jobs_sql as sql

from compare import assert_same_rows, duckdb_frame

CASES = {
    "prepare_plate_appearances": (jobs.prepare_plate_appearances, sql.PLATE_APPEARANCES_SQL, ["pa_id"]),
    "project_pa_columns": (jobs.project_pa_columns, sql.PROJECT_PA_COLUMNS_SQL, None),
    "filter_terminal_pitches": (jobs.filter_terminal_pitches, sql.FILTER_TERMINAL_PITCHES_SQL, None),
    "normalize_events": (jobs.normalize_events, sql.NORMALIZE_EVENTS_SQL, None),
    "fill_and_cast_ids": (jobs.fill_and_cast_ids, sql.FILL_AND_CAST_IDS_SQL, None),
    "latest_pitch_versions": (jobs.latest_pitch_versions, sql.LATEST_PITCH_VERSIONS_SQL, None),
    "validate_raw_pitches": (jobs.validate_raw_pitches, sql.VALIDATE_RAW_PITCHES_SQL, None),
    "value_counts": (jobs.value_counts, sql.VALUE_COUNTS_SQL, None),
    "column_profile": (jobs.column_profile, sql.COLUMN_PROFILE_SQL, ["column_name"]),
    "grouped_mean_median": (jobs.grouped_mean_median, sql.GROUPED_MEAN_MEDIAN_SQL, ["pitcher"]),
    "parse_game_date": (jobs.parse_game_date, sql.PARSE_GAME_DATE_SQL, ["game_date_text"]),
    "passthrough_columns": (jobs.passthrough_columns, sql.PASSTHROUGH_COLUMNS_SQL, ["pa_id"]),
    "trim_warmup": (jobs.trim_warmup, sql.TRIM_WARMUP_SQL, ["pa_id"]),
    "encode_label": (jobs.encode_label, sql.ENCODE_LABEL_SQL, ["pa_id"]),
    "sort_newest_first": (jobs.sort_newest_first, sql.SORT_NEWEST_FIRST_SQL, ["pa_id"]),
    "latest_rows": (jobs.latest_rows, sql.LATEST_ROWS_SQL, ["pa_id"]),
    "base_occupancy": (jobs.base_occupancy, sql.BASE_OCCUPANCY_SQL, ["pa_id"]),
    "net_score": (jobs.net_score, sql.NET_SCORE_SQL, ["pa_id"]),
    "days_since_season_start": (jobs.days_since_season_start, sql.DAYS_SINCE_SEASON_START_SQL, ["pa_id"]),
    "encode_handedness": (jobs.encode_handedness, sql.ENCODE_HANDEDNESS_SQL, ["pa_id"]),
    "encode_inning_half": (jobs.encode_inning_half, sql.ENCODE_INNING_HALF_SQL, ["pa_id"]),
    "woba_weight": (jobs.woba_weight, sql.WOBA_WEIGHT_SQL, ["pa_id"]),
    "scale_by_mean": (jobs.scale_by_mean, sql.SCALE_BY_MEAN_SQL, ["pa_id"]),
    "game_state_features": (jobs.game_state_features, sql.GAME_STATE_FEATURES_SQL, ["pa_id"]),
    "player_daily_rollup": (jobs.player_daily_rollup, sql.PLAYER_DAILY_ROLLUP_SQL, ["batter", "game_date"]),
    "matchup_pa": (jobs.matchup_pa, sql.MATCHUP_PA_SQL, ["batter", "pitcher"]),
    "matchup_event_rates": (jobs.matchup_event_rates, sql.MATCHUP_EVENT_RATES_SQL, ["batter", "pitcher"]),
    "matchup_woba": (jobs.matchup_woba, sql.MATCHUP_WOBA_SQL, ["batter", "pitcher"]),
    "fit_matchup_state": (jobs.fit_matchup_state, sql.FIT_MATCHUP_STATE_SQL, ["batter", "pitcher"]),
    "attach_matchup_features": (jobs.attach_matchup_features, sql.ATTACH_MATCHUP_FEATURES_SQL, ["pa_id"]),
    "point_in_time_matchup_features": (
        jobs.point_in_time_matchup_features, sql.POINT_IN_TIME_MATCHUP_FEATURES_SQL, ["pa_id"]),
    "rolling_pa": (jobs.rolling_pa, sql.ROLLING_PA_SQL, ["batter", "day"]),
    "rolling_event_rates": (jobs.rolling_event_rates, sql.ROLLING_EVENT_RATES_SQL, ["pitcher", "day"]),
    "rolling_woba": (jobs.rolling_woba, sql.ROLLING_WOBA_SQL, ["batter", "day"]),
    "rolling_max_ev": (jobs.rolling_max_ev, sql.ROLLING_MAX_EV_SQL, ["batter", "day"]),
    "rolling_avg_ev": (jobs.rolling_avg_ev, sql.ROLLING_AVG_EV_SQL, ["batter", "day"]),
    "rolling_platoon_pa": (jobs.rolling_platoon_pa, sql.ROLLING_PLATOON_PA_SQL, ["batter", "day"]),
    "rolling_platoon_woba": (jobs.rolling_platoon_woba, sql.ROLLING_PLATOON_WOBA_SQL, ["pitcher", "day"]),
    "rolling_rate_rookie_prior": (
        jobs.rolling_rate_rookie_prior, sql.ROLLING_RATE_ROOKIE_PRIOR_SQL, ["batter", "day"]),
    "densify_calendar": (jobs.densify_calendar, sql.DENSIFY_CALENDAR_SQL, ["batter", "day"]),
    "attach_rolling_features": (jobs.attach_rolling_features, sql.ATTACH_ROLLING_FEATURES_SQL, ["request_id"]),
    "park_page_extract": (jobs.park_page_extract, sql.PARK_PAGE_EXTRACT_SQL, ["year", "pos"]),
    "map_club_to_team": (jobs.map_club_to_team, sql.MAP_CLUB_TO_TEAM_SQL, ["year", "pos"]),
    "override_venue_team": (jobs.override_venue_team, sql.OVERRIDE_VENUE_TEAM_SQL, ["year", "pos"]),
    "park_factor_table": (jobs.park_factor_table, sql.PARK_FACTOR_TABLE_SQL, ["team", "year"]),
    "missing_teams": (jobs.missing_teams, sql.MISSING_TEAMS_SQL, ["year", "team"]),
    "impute_park_factors": (jobs.impute_park_factors, sql.IMPUTE_PARK_FACTORS_SQL, ["team", "year"]),
    "build_park_factors": (jobs.build_park_factors, sql.BUILD_PARK_FACTORS_SQL, ["team", "year"]),
    "park_json_roundtrip": (jobs.park_json_roundtrip, sql.PARK_JSON_ROUNDTRIP_SQL, ["team", "stat", "year"]),
    "park_coverage_audit": (jobs.park_coverage_audit, sql.PARK_COVERAGE_AUDIT_SQL, ["team", "stat"]),
    "attach_park_factors": (jobs.attach_park_factors, sql.ATTACH_PARK_FACTORS_SQL, ["pa_id"]),
    "land_raw_partitions": (io_jobs.land_raw_partitions, sql.LAND_RAW_PARTITIONS_SQL, ["season", "team"]),
    "sink_csv": (io_jobs.sink_csv, sql.SINK_CSV_SQL, ["pa_id"]),
    "feature_state_roundtrip": (io_jobs.feature_state_roundtrip, sql.FEATURE_STATE_ROUNDTRIP_SQL, ["request_id"]),
    "rolling_series_arrays": (jobs.rolling_series_arrays, sql.ROLLING_SERIES_ARRAYS_SQL, ["batter"]),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, statement, keys = CASES[name]
    expected = duckdb_frame(folder, statement)
    assert_same_rows(job(spark, folder), expected, keys)
