"""Which plate appearances a correction reaches: those whose features could have used a changed one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batterbox.operators.matchup import PAIR
from batterbox.schema import PA_COLUMNS

REACHED_BY = ("by_self", "by_batter", "by_pitcher", "by_pair")


def changed_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """The old and the new version of every PA that differs between two states of the table.

    Columns ``pa_id``, ``batter``, ``pitcher`` and ``game_date``.  A PA that is in
    only one of them has one version; nulls are equal.
    """
    values = [c for c in PA_COLUMNS if c != "pa_id"]
    old = before.select("pa_id", F.struct(*values).alias("old"))
    new = after.select("pa_id", F.struct(*values).alias("new"))
    differing = old.join(new, "pa_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    versions = differing.select("pa_id", F.explode(F.array("old", "new")).alias("version")).where("version is not null")
    return versions.select("pa_id", "version.batter", "version.pitcher", "version.game_date")


def _with_recent_change(rows: DataFrame, versions: DataFrame, role: str, n_days: int) -> DataFrame:
    """Add ``by_<role>``: whether a version of the same player is dated within the ``n_days`` before the row's day.

    Works on distinct days of play, so a popular player costs no more than a
    career's days.
    """
    key = [role, "game_date"]
    changed = versions.select(*key).distinct().withColumn("_changed", F.lit(1))
    asked = rows.select(*key).distinct().withColumn("_changed", F.lit(None).cast("int"))
    recent = Window.partitionBy(role).orderBy(F.unix_date("game_date")).rangeBetween(-n_days, -1)
    days = changed.unionByName(asked).withColumn("_recent", F.count("_changed").over(recent))
    reached = days.where("_recent > 0").select(*key, F.lit(True).alias("_hit")).distinct()
    return rows.join(reached, key, "left").withColumn(f"by_{role}", F.col("_hit").isNotNull()).drop("_hit")


def reached_rows(rows: DataFrame, versions: DataFrame, n_days: int = 365) -> DataFrame:
    """The PAs among ``rows`` that changed versions reach, with the reasons as flags.

    ``by_self``: the PA itself changed; ``by_batter``, ``by_pitcher``: one of
    that player within the ``n_days`` before; ``by_pair``: one of both players on
    any earlier day.
    """
    own = versions.select("pa_id", F.lit(True).alias("_own")).distinct()
    first = versions.groupBy(*PAIR).agg(F.min("game_date").alias("_first"))
    flagged = rows.select("pa_id", *PAIR, "game_date")
    for role in PAIR:
        flagged = _with_recent_change(flagged, versions, role, n_days)
    flagged = flagged.join(own, "pa_id", "left").join(first, list(PAIR), "left").withColumns({
        "by_self": F.col("_own").isNotNull(), "by_pair": F.coalesce(F.col("_first") < F.col("game_date"), F.lit(False)),
    })
    return flagged.where(" or ".join(REACHED_BY)).select("pa_id", *REACHED_BY)
