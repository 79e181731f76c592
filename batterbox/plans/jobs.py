"""Jobs over a data folder: one function per published result.

Every job takes ``(spark, data_dir)``, reads the folder's tables and returns a
lazy DataFrame with the documented columns.  Jobs that must persist results
write them under the session's shared checkpoint folder and return what they
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.codes import RATE_STATS
from batterbox.functions import label_index
from batterbox.operators import game_state as gs
from batterbox.operators import matchup as mu
from batterbox.operators import ordering, parks, prepare, profile, rolling
from batterbox.plans.common import (
    TRAIN_END, TRAIN_START, WARMUP_DAYS, page_years, park_records, plate_appearances,
)
from batterbox.schema import PA_COLUMNS, PA_SCHEMA, PITCH_KEY
from batterbox.session import work_dir
from batterbox.sources.park_json import read_factors_json, write_factors_json
from batterbox.sources.park_pages import park_page_extract as extract_records
from batterbox.sources.tables import read_pitches, read_requests, read_table

# ---------------------------------------------------------------------------
# Raw pitches and the PA table


def project_pa_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23 model columns of every landed row, raw types."""
    return prepare.project_pa_columns(read_pitches(spark, data_dir))


def filter_terminal_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that end a PA (non-null ``events``), repeats kept."""
    rows = prepare.filter_terminal_pitches(read_pitches(spark, data_dir))
    return rows.select(*PITCH_KEY, "fetched_at", "events")


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal rows with outcome codes; dropped and unlisted names removed."""
    rows = prepare.normalize_events(prepare.filter_terminal_pitches(read_pitches(spark, data_dir)))
    return rows.select(*PITCH_KEY, "fetched_at", "events")


def fill_and_cast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runner ids as bigint with 0 for an empty base, every landed row."""
    rows = prepare.fill_and_cast_ids(read_pitches(spark, data_dir))
    return rows.select(*PITCH_KEY, "fetched_at", "batter", "pitcher", "on_1b", "on_2b", "on_3b")


def latest_pitch_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pitch key with its latest version and version counts."""
    return prepare.latest_pitch_versions(read_pitches(spark, data_dir))


def prepare_plate_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PA table, written as Parquet partitioned by ``game_year`` and read back."""
    out = work_dir(spark, "plate_appearances")
    plate_appearances(spark, data_dir).write.mode("overwrite").partitionBy("game_year").parquet(out)
    return spark.read.schema(PA_SCHEMA).parquet(out).select(*PA_COLUMNS)


def validate_raw_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows with the first rule each breaks.

    Passing rows go to a staging table, failing rows with their reason to a
    quarantine table, and the row count per reason to a report; the job
    returns the quarantine table.
    """
    out = work_dir(spark, "validated_pitches")
    prepare.stage_validated(read_pitches(spark, data_dir), out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    return quarantine.select(*PITCH_KEY, "fetched_at", "events", "reason")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(read_pitches(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(read_pitches(spark, data_dir), "events")


def grouped_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.grouped_mean_median(read_pitches(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_players(read_pitches(spark, data_dir))


def approx_launch_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_launch_speed_quantiles(plate_appearances(spark, data_dir))


def parse_game_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return gs.parse_game_date(read_pitches(spark, data_dir))


# ---------------------------------------------------------------------------
# Row-wise features of the PA table


def passthrough_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return gs.passthrough_columns(plate_appearances(spark, data_dir))


def base_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return gs.base_occupancy(plate_appearances(spark, data_dir))


def net_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return gs.net_score(plate_appearances(spark, data_dir))


def days_since_season_start(spark: SparkSession, data_dir: str) -> DataFrame:
    calendar = read_table(spark, data_dir, "season_calendar")
    return gs.days_since_season_start(plate_appearances(spark, data_dir), calendar)


def encode_handedness(spark: SparkSession, data_dir: str) -> DataFrame:
    return gs.encode_handedness(plate_appearances(spark, data_dir))


def encode_inning_half(spark: SparkSession, data_dir: str) -> DataFrame:
    return gs.encode_inning_half(plate_appearances(spark, data_dir))


def woba_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each PA's linear outcome weight."""
    return gs.woba_weights(plate_appearances(spark, data_dir))


def scale_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return gs.scale_by_mean(plate_appearances(spark, data_dir), 90.0)


def game_state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    calendar = read_table(spark, data_dir, "season_calendar")
    return gs.game_state_features(plate_appearances(spark, data_dir), calendar)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return plate_appearances(spark, data_dir).select("pa_id", label_index("events").alias("label"))


def trim_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    first_kept = TRAIN_START + dt.timedelta(days=WARMUP_DAYS)
    pa = plate_appearances(spark, data_dir)
    return pa.filter(F.col("game_date") >= F.lit(first_kept)).select("pa_id", "batter", "pitcher", "events")


def sort_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordering.sort_newest_first(plate_appearances(spark, data_dir))


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordering.latest_rows(plate_appearances(spark, data_dir), 20)


# ---------------------------------------------------------------------------
# Trailing windows


def player_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.player_daily_rollup(plate_appearances(spark, data_dir), "batter")


def densify_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.densify_calendar(plate_appearances(spark, data_dir), "batter", TRAIN_START, TRAIN_END)


def _rolling(spark: SparkSession, data_dir: str, role: str, n_days: int, cols: list[str]) -> DataFrame:
    stats = rolling.rolling_stats(plate_appearances(spark, data_dir), role, n_days, TRAIN_START, TRAIN_END)
    return stats.select(role, "day", *cols)


def rolling_pa(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir, "batter", 365, ["pa"])


def rolling_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir, "pitcher", 365, [f"r_{s}" for s in RATE_STATS])


def rolling_woba(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir, "batter", 30, ["woba"])


def rolling_max_ev(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir, "batter", 365, ["mev"])


def rolling_avg_ev(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir, "batter", 365, ["aev"])


def rolling_platoon_pa(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir, "batter", 365, ["pa_vs_l", "pa_vs_r"])


def rolling_platoon_woba(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rolling(spark, data_dir, "pitcher", 365, ["woba_vs_l", "woba_vs_r"])


def rolling_rate_rookie_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.rolling_rate_rookie_prior(
        plate_appearances(spark, data_dir), "batter", 365, TRAIN_START, TRAIN_END
    )


def rolling_series_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.rolling_series_arrays(
        plate_appearances(spark, data_dir), "batter", 365, TRAIN_START, TRAIN_END
    )


ROLLING_REQUEST_STATS: tuple[str, ...] = (
    "pa", *[f"r_{s}" for s in RATE_STATS], "woba", "mev", "aev", "pwoba", "ppa",
)


def attach_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring request with its batter's 365-day trailing stats as of the request day."""
    pa = plate_appearances(spark, data_dir)
    daily = rolling.daily_rollup(pa, "batter", TRAIN_START, TRAIN_END)
    req = read_requests(spark, data_dir)
    scored = rolling.attach_rolling_features(
        req, daily, "batter", {365: ROLLING_REQUEST_STATS}, TRAIN_START, name_prefix=""
    )
    return scored.select("request_id", *[F.col(f"365d_{s}").alias(s) for s in ROLLING_REQUEST_STATS])


# ---------------------------------------------------------------------------
# Head-to-head


def matchup_pa(spark: SparkSession, data_dir: str) -> DataFrame:
    return mu.matchup_pa(plate_appearances(spark, data_dir))


def matchup_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return mu.matchup_event_rates(plate_appearances(spark, data_dir))


def matchup_woba(spark: SparkSession, data_dir: str) -> DataFrame:
    return mu.matchup_woba(plate_appearances(spark, data_dir))


def fit_matchup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The head-to-head state, saved as a table for later scoring and read back."""
    out = work_dir(spark, "matchup_state")
    mu.fit_matchup_state(plate_appearances(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def attach_matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    pa = plate_appearances(spark, data_dir)
    state = mu.fit_matchup_state(pa)
    return mu.attach_matchup_features(pa.select("pa_id", "batter", "pitcher"), state).drop("batter", "pitcher")


def point_in_time_matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    pa = plate_appearances(spark, data_dir)
    rows = pa.select("pa_id", "batter", "pitcher", "game_date")
    return mu.point_in_time_matchup_features(pa, rows).select("pa_id", *mu.H2H_FEATURES)


# ---------------------------------------------------------------------------
# Park factors


def park_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_records(read_table(spark, data_dir, "park_pages"))


def map_club_to_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with team codes; unknown clubs are written to a report."""
    records = parks.map_club_to_team(
        extract_records(read_table(spark, data_dir, "park_pages")), read_table(spark, data_dir, "club_teams")
    )
    report = work_dir(spark, "unknown_clubs")
    parks.unknown_club_records(records).write.mode("overwrite").json(report)
    return records.select("year", "pos", "club", "team")


def override_venue_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return park_records(spark, data_dir).select("year", "pos", "club", "venue", "team")


def park_factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return parks.park_factor_table(park_records(spark, data_dir))


def missing_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    clubs = read_table(spark, data_dir, "club_teams")
    return parks.missing_teams(park_records(spark, data_dir), clubs, page_years(spark, data_dir))


def impute_park_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    clubs = read_table(spark, data_dir, "club_teams")
    table = parks.park_factor_table(park_records(spark, data_dir))
    return parks.impute_park_factors(table, clubs, page_years(spark, data_dir))


def park_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    clubs = read_table(spark, data_dir, "club_teams")
    records = park_records(spark, data_dir)
    imputed = parks.impute_park_factors(parks.park_factor_table(records), clubs, page_years(spark, data_dir))
    return parks.park_coverage_audit(records, imputed)


def complete_park_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete factor table as a lazy plan, with no reports written."""
    clubs = read_table(spark, data_dir, "club_teams")
    records = park_records(spark, data_dir)
    imputed = parks.impute_park_factors(parks.park_factor_table(records), clubs, page_years(spark, data_dir))
    return imputed.select("team", "year", *parks.FACTOR_COLUMNS)


def park_factors(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The whole park-factor job, persisted under ``out``.

    Writes the unknown-club report, the coverage audit, the complete factor
    table (Parquet) and its nested JSON form, and returns the table read back.
    """
    out = out or work_dir(spark, "park_factors")
    clubs = read_table(spark, data_dir, "club_teams")
    records = park_records(spark, data_dir)
    records.write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    parks.unknown_club_records(records).write.mode("overwrite").json(f"{out}/unknown_clubs")
    imputed = parks.impute_park_factors(parks.park_factor_table(records), clubs, page_years(spark, data_dir))
    imputed.write.mode("overwrite").parquet(f"{out}/imputed")
    imputed = spark.read.parquet(f"{out}/imputed")
    parks.park_coverage_audit(records, imputed).write.mode("overwrite").json(f"{out}/coverage_audit")
    table = imputed.select("team", "year", *parks.FACTOR_COLUMNS)
    table.write.mode("overwrite").parquet(f"{out}/table")
    write_factors_json(table, f"{out}/json")
    return spark.read.parquet(f"{out}/table")


def build_park_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return park_factors(spark, data_dir)


def park_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factor table written as nested JSON and read back as (team, stat, year, value)."""
    out = work_dir(spark, "park_json")
    table = park_factors(spark, data_dir, f"{out}/build")
    write_factors_json(table, f"{out}/doc")
    return read_factors_json(spark, f"{out}/doc")


def attach_park_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    pa = plate_appearances(spark, data_dir)
    table = park_factors(spark, data_dir)
    rows = pa.select("pa_id", "home_team", "game_year")
    return parks.attach_park_factors(rows, table).drop("home_team", "game_year")



# ---------------------------------------------------------------------------
# Feature matrix


def feature_matrix_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The 72-feature matrix with labels, written as Parquet for training and read back."""
    from batterbox.plans.features import feature_matrix
    from batterbox.session import materialize

    out = out or work_dir(spark, "feature_matrix")
    pa = materialize(spark, plate_appearances(spark, data_dir), "pa_for_features")
    calendar = read_table(spark, data_dir, "season_calendar")
    table = materialize(spark, complete_park_factors(spark, data_dir), "park_factors_for_features")
    matrix = feature_matrix(pa, calendar, table, TRAIN_START, TRAIN_END, WARMUP_DAYS)
    matrix.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def leakage_free_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 72-feature matrix with point-in-time head-to-head features.

    Each PA's head-to-head stats come only from its pair's PAs on earlier days,
    so no feature of a PA depends on its own or a later outcome.  Written for
    training and read back.
    """
    from batterbox.plans.features import feature_matrix
    from batterbox.session import materialize

    out = work_dir(spark, "leakage_free_feature_matrix")
    pa = materialize(spark, plate_appearances(spark, data_dir), "pa_for_features")
    calendar = read_table(spark, data_dir, "season_calendar")
    table = materialize(spark, complete_park_factors(spark, data_dir), "park_factors_for_features")
    matrix = feature_matrix(pa, calendar, table, TRAIN_START, TRAIN_END, WARMUP_DAYS, point_in_time=True)
    matrix.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
