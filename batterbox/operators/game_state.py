"""Game-state features of a plate appearance: the situation before the pitch.

All are row-wise built-in expressions except the season start, which joins the
season calendar (one row per season); Spark broadcasts it after checking its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batterbox.functions import hand_flag, occupied, parse_date, woba_weight
from batterbox.functions.columns import DATE_FORMAT

GAME_STATE_COLUMNS: tuple[str, ...] = (
    "outs_when_up", "inning", "on_1b", "on_2b", "on_3b", "net_score",
    "days_since_start", "batter_stand", "pitcher_throws", "topbot",
)


def parse_game_date(df: DataFrame, column: str = "game_date") -> DataFrame:
    """Distinct date texts, parsed to a date and formatted back as ``yyyy-MM-dd``."""
    texts = df.select(F.col(column).alias("game_date_text")).distinct()
    parsed = texts.withColumn("game_date", parse_date("game_date_text"))
    return parsed.withColumn("formatted", F.date_format("game_date", DATE_FORMAT))


def passthrough_columns(pa: DataFrame) -> DataFrame:
    """Columns the model takes unchanged."""
    return pa.select("pa_id", "game_date", "outs_when_up", "inning")


def base_occupancy(pa: DataFrame) -> DataFrame:
    return pa.select("pa_id", *[occupied(c).alias(c) for c in ("on_1b", "on_2b", "on_3b")])


def net_score_col():
    return (F.col("bat_score") - F.col("fld_score")).alias("net_score")


def net_score(pa: DataFrame) -> DataFrame:
    """Batting team's runs minus fielding team's runs."""
    return pa.select("pa_id", net_score_col())


def with_days_since_start(df: DataFrame, calendar: DataFrame, date_col: str = "game_date") -> DataFrame:
    """Add ``days_since_start``: days from the opening day of the date's calendar year.

    Negative before opening day (spring games), null when the calendar lacks
    the year.  The calendar holds one row per season; the join strategy is
    left to Spark's size checks, which broadcast a table this small.
    """
    cal = calendar.select(F.col("season").alias("_season"), F.col("opening_day").alias("_opening"))
    joined = df.join(cal, F.year(F.col(date_col)) == F.col("_season"), "left")
    return joined.withColumn(
        "days_since_start", F.datediff(F.col(date_col), F.col("_opening")).cast("int")
    ).drop("_season", "_opening")


def days_since_season_start(pa: DataFrame, calendar: DataFrame) -> DataFrame:
    return with_days_since_start(pa.select("pa_id", "game_date"), calendar).select(
        "pa_id", "days_since_start"
    )


def encode_handedness(pa: DataFrame) -> DataFrame:
    """Batter side and pitcher hand: 1 for exactly 'R', 0 for exactly 'L', else null."""
    return pa.select(
        "pa_id",
        hand_flag("stand").alias("batter_stand"),
        hand_flag("p_throws").alias("pitcher_throws"),
    )


def encode_inning_half(pa: DataFrame) -> DataFrame:
    """1 for exactly 'Top', 0 for exactly 'Bot', else null."""
    return pa.select("pa_id", hand_flag("inning_topbot", "Top", "Bot").alias("topbot"))


def woba_weights(pa: DataFrame) -> DataFrame:
    return pa.select("pa_id", woba_weight("events").alias("woba_weight"))


def scale_by_mean(pa: DataFrame, mean: float = 90.0, column: str = "launch_speed") -> DataFrame:
    """Divide a column by a supplied mean; null for a null value or a zero mean."""
    return pa.select(
        "pa_id", F.try_divide(F.col(column), F.lit(float(mean))).alias(f"{column}_scaled")
    )


def game_state_features(df: DataFrame, calendar: DataFrame, keep: tuple[str, ...] = ("pa_id",)) -> DataFrame:
    """The ten game-state features, in model order, after the ``keep`` columns.

    Works on PA rows and on scoring requests alike: runner ids may be bigint
    with 0 for empty or doubles with null for empty.
    """
    with_days = with_days_since_start(df, calendar)
    return with_days.select(
        *keep,
        F.col("outs_when_up").cast("int").alias("outs_when_up"),
        F.col("inning").cast("int").alias("inning"),
        occupied("on_1b").alias("on_1b"),
        occupied("on_2b").alias("on_2b"),
        occupied("on_3b").alias("on_3b"),
        net_score_col().cast("int").alias("net_score"),
        F.col("days_since_start"),
        hand_flag("stand").alias("batter_stand"),
        hand_flag("p_throws").alias("pitcher_throws"),
        hand_flag("inning_topbot", "Top", "Bot").alias("topbot"),
    )
