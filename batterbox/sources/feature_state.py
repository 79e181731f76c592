"""Saving and loading fitted feature state.

The rolling state is the per-player daily rollup of each role; the
head-to-head state is one row per pair.  Both are plain Parquet tables, so any
session can reload them and score exactly as the session that fitted them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def save_feature_state(path: str, daily_states: Mapping[str, DataFrame], matchup_state: DataFrame | None) -> None:
    for role, daily in daily_states.items():
        daily.write.mode("overwrite").parquet(f"{path}/rolling_{role}")
    if matchup_state is not None:
        matchup_state.write.mode("overwrite").parquet(f"{path}/matchup")


def load_feature_state(spark: SparkSession, path: str, roles=("batter",), matchup: bool = True):
    daily = {role: spark.read.parquet(f"{path}/rolling_{role}") for role in roles}
    state = spark.read.parquet(f"{path}/matchup") if matchup else None
    return daily, state
