"""Jobs that move data between storage layouts and formats."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.operators import matchup as mu
from batterbox.operators import rolling
from batterbox.operators.landings import table_changes
from batterbox.plans.common import TRAIN_END, TRAIN_START, plate_appearances
from batterbox.schema import PA_SCHEMA, RAW_PITCH_SCHEMA
from batterbox.session import materialize, work_dir
from batterbox.sources import change_sets
from batterbox.sources.extracts import NEWEST_FIRST, landed_partition_summary, plate_appearances_from_extracts
from batterbox.sources.extracts import land_raw_partitions as land
from batterbox.sources.extracts import read_csv_by_header, write_csv
from batterbox.sources.feature_state import load_feature_state, save_feature_state
from batterbox.sources.tables import read_pitches, read_requests


def land_raw_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows laid out by season and pitching team, newest first; one summary row per partition."""
    out = work_dir(spark, "landed_pitches")
    land(read_pitches(spark, data_dir), out)
    return landed_partition_summary(spark, out, RAW_PITCH_SCHEMA).select(
        "season", "team", "n_rows", "min_game_date", "max_game_date"
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the PA table, the feature matrix and both splits as header CSV folders.

    Returns the PA table read back from its CSV folder with the declared schema.
    """
    from batterbox.model.training import train_val_split
    from batterbox.plans.jobs import feature_matrix_table

    out = work_dir(spark, "csv_exports")
    pa = materialize(spark, plate_appearances(spark, data_dir), "pa_for_csv")
    write_csv(pa, f"{out}/plate_appearances")
    matrix = feature_matrix_table(spark, data_dir)
    write_csv(matrix, f"{out}/feature_matrix")
    split = train_val_split(matrix)
    write_csv(split.filter(F.col("split") == "train").drop("split"), f"{out}/train")
    write_csv(split.filter(F.col("split") == "validation").drop("split"), f"{out}/validation")
    return read_csv_by_header(spark, f"{out}/plate_appearances", PA_SCHEMA)


def _score_requests(requests: DataFrame, daily: DataFrame, state: DataFrame) -> DataFrame:
    with_rolling = rolling.attach_rolling_features(
        requests, daily, "batter", {365: ("pa", "woba")}, TRAIN_START, name_prefix="batter_"
    )
    scored = mu.attach_matchup_features(with_rolling, state)
    return scored.select(
        "request_id",
        F.col("batter_365d_pa").alias("batter_pa"),
        F.col("batter_365d_woba").alias("batter_woba"),
        "h2h_pa", "h2h_woba",
    )


def feature_state_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests from feature state saved to storage and reloaded in a new session.

    The batter rolling state (daily rollup) and the head-to-head state are
    written, reloaded in a fresh session, and used to score the requests; the
    scores are checked bit for bit against those of the in-memory state.
    """
    out = work_dir(spark, "feature_state")
    pa = materialize(spark, plate_appearances(spark, data_dir), "pa_for_state")
    daily = rolling.daily_rollup(pa, "batter", TRAIN_START, TRAIN_END)
    state = mu.fit_matchup_state(pa)
    save_feature_state(out, {"batter": daily}, state)
    in_memory = _score_requests(read_requests(spark, data_dir), daily, state)

    fresh = spark.newSession()
    daily2, state2 = load_feature_state(fresh, out)
    reloaded = _score_requests(read_requests(fresh, data_dir), daily2["batter"], state2)
    reloaded.write.mode("overwrite").parquet(f"{out}/scores_reloaded")
    after = spark.read.parquet(f"{out}/scores_reloaded")

    cols = ["batter_pa", "batter_woba", "h2h_pa", "h2h_woba"]
    diff = in_memory.alias("a").join(after.alias("b"), "request_id", "full_outer").filter(
        F.col("a.request_id").isNull() | F.col("b.request_id").isNull()
        | F.reduce(F.array(*[~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in cols]),
                   F.lit(False), lambda acc, x: acc | x)
    )
    if diff.limit(1).count():
        raise AssertionError("scores from the reloaded state differ from the in-memory state")
    return after.select("request_id", *cols)


def pa_store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of the PA table, landing day by landing day, from a table stored as snapshot and change sets."""
    path = work_dir(spark, "pa_change_sets")
    change_sets.add_changes(spark, path, table_changes(read_pitches(spark, data_dir)))
    change_sets.fold(spark, path)
    return change_sets.read_changes(spark, path)


def prepare_raw_extracts(spark: SparkSession, folder: str, seasons: Iterable[int], teams: Iterable[str]) -> DataFrame:
    """Downloaded season/team files to the PA table, written newest first and read back."""
    out = work_dir(spark, "pa_from_extracts")
    newest = [F.desc(c) for c in NEWEST_FIRST]
    pa = plate_appearances_from_extracts(spark, folder, seasons, teams)
    pa.repartitionByRange(*newest).sortWithinPartitions(*newest).write.parquet(out)
    return spark.read.schema(PA_SCHEMA).parquet(out)
