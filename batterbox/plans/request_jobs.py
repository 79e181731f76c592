"""Jobs that describe scoring requests: trailing stats, park factors, and what was known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.operators import landings, parks, rolling
from batterbox.operators.matchup import H2H_FEATURES
from batterbox.plans.common import TRAIN_END, TRAIN_START, plate_appearances
from batterbox.plans.features import ROLE_WINDOWS
from batterbox.plans.jobs import ROLLING_REQUEST_STATS, complete_park_factors
from batterbox.schema import PITCH_KEY
from batterbox.session import materialize
from batterbox.sources.tables import read_pitches, read_requests

NEUTRAL_PARK_FACTOR = 100


def pitcher_rolling_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with its pitcher's 365-day and both players' 30-day trailing stats, as the feature matrix has them."""
    pa = materialize(spark, plate_appearances(spark, data_dir), "pa_for_requests")
    out = read_requests(spark, data_dir)
    names = []
    for role, lengths in (("pitcher", (365, 30)), ("batter", (30,))):
        windows = {n: ROLE_WINDOWS[role][n] for n in lengths}
        out = rolling.attach_rolling_features(out, rolling.daily_rollup(pa, role, TRAIN_START, TRAIN_END), role, windows, TRAIN_START)
        names = [f"{role}_{n}d_{stat}" for n in lengths for stat in windows[n]] + names
    order = ["pitcher_365d", "batter_30d", "pitcher_30d"]
    names.sort(key=lambda name: order.index(name.rsplit("d_", 1)[0] + "d"))
    return out.select("request_id", *[F.col(n).alias(n.replace("d_r_", "d_")) for n in names])


def park_factor_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with its home park's five indexes, neutral where no page covers the team and year."""
    rows = read_requests(spark, data_dir).select("request_id", "home_team", "game_year")
    table = complete_park_factors(spark, data_dir)
    return parks.attach_park_factors(rows, table, NEUTRAL_PARK_FACTOR).drop("home_team", "game_year")


def replay_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a live scorer knew: each request's stats from only the rows that had landed before its day.

    Late games are missing and later corrections unseen, so models can be
    tested on the features they would really have had.
    """
    known = landings.landed_versions(read_pitches(spark, data_dir)).where("pa is not null")
    versions = materialize(spark, known.select(*PITCH_KEY, *landings.KNOWN, "pa.*"), "landed_versions")
    requests = read_requests(spark, data_dir).withColumn("requested_on", landings.utc_day("requested_at"))
    rolled = landings.replay_rolling_features(requests, versions, "batter", 365, ROLLING_REQUEST_STATS, TRAIN_START, TRAIN_END)
    scored = landings.replay_matchup_features(rolled, versions)
    return scored.select("request_id", *[F.col(f"365d_{s}").alias(s) for s in ROLLING_REQUEST_STATS], *H2H_FEATURES)
