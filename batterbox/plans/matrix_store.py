"""The leakage-free feature matrix as a stored table that follows corrections of the PA table.

A corrected PA changes its own features and those of PAs that look back on it:
its players' next 365 days and its pair's later meetings.  A refresh recomputes
these rows from their own players' history and takes all others as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.functions import label_index
from batterbox.operators import rolling
from batterbox.operators.matchup import PAIR
from batterbox.operators.reach import REACHED_BY, changed_versions, reached_rows
from batterbox.plans.common import TRAIN_END, TRAIN_START, WARMUP_DAYS
from batterbox.plans.features import add_features, feature_columns, feature_matrix
from batterbox.session import materialize
from batterbox.sources.pa_store import read_years, replace_years

FIRST_DAY = TRAIN_START + dt.timedelta(days=WARMUP_DAYS)


def store_feature_matrix(spark: SparkSession, path: str, pa: DataFrame, calendar: DataFrame, park_table: DataFrame) -> None:
    """Compute the matrix of all PAs and make it the stored one."""
    matrix = feature_matrix(
        pa, calendar, park_table, TRAIN_START, TRAIN_END, WARMUP_DAYS, point_in_time=True, keep=("game_year",)
    )
    replace_years(spark, path, matrix)


def features_of(rows: DataFrame, pa: DataFrame, calendar: DataFrame, park_table: DataFrame) -> DataFrame:
    """Matrix rows of some PAs, computed from the history of their players and pairs alone."""
    daily = {
        role: rolling.daily_rollup(pa.join(rows.select(role).distinct(), role, "left_semi"), role, TRAIN_START, TRAIN_END)
        for role in PAIR
    }
    met = pa.join(rows.select(*PAIR).distinct(), list(PAIR), "left_semi")
    added = add_features(rows, met, calendar, park_table, TRAIN_START, TRAIN_END, point_in_time=True, daily_states=daily)
    return added.select("pa_id", "game_year", *feature_columns(), label_index("events").alias("label"))


def refresh_feature_matrix(
    spark: SparkSession, path: str, before: DataFrame, after: DataFrame, calendar: DataFrame, park_table: DataFrame
) -> DataFrame:
    """Bring the matrix stored for the PAs ``before`` up to date with those ``after``; return the rows it touched.

    One row per PA: ``state`` is 'added', 'removed' or 'recomputed', and the
    flags of :func:`reached_rows` say why.  Only years with such rows are
    written, and they replace the old ones in one step.
    """
    versions = materialize(spark, changed_versions(before, after), "changed_pas")
    current = after.where(F.col("game_date") >= F.lit(FIRST_DAY))
    reached = materialize(spark, reached_rows(current, versions), "reached_pas")
    rows = current.join(reached, "pa_id", "left_semi")
    fresh = features_of(rows, after, calendar, park_table)

    stored = read_years(spark, path, fresh.schema)
    known = stored.select("pa_id", F.col("game_year").alias("old_year"), F.lit(True).alias("known"))
    kept = reached.join(rows.select("pa_id", "game_year"), "pa_id").join(known, "pa_id", "left")
    kept = kept.withColumn("state", F.when(F.col("known"), "recomputed").otherwise("added"))
    gone = known.join(versions, "pa_id", "left_semi").join(current, "pa_id", "left_anti").withColumns(
        {"state": F.lit("removed"), "game_year": F.col("old_year"), **{flag: F.lit(flag == "by_self") for flag in REACHED_BY}}
    )
    listed = materialize(spark, kept.unionByName(gone), "refreshed_rows")

    touched = listed.select("game_year").union(listed.where("known").select("old_year")).distinct()
    years = [row[0] for row in touched.collect()]
    if years:
        untouched = read_years(spark, path, fresh.schema, years).join(listed, "pa_id", "left_anti")
        replace_years(spark, path, untouched.unionByName(fresh), years)
    return listed.select("pa_id", "state", *REACHED_BY)
