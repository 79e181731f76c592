"""Keep the PA table and its rollups current from a stream of landed pitch files.

The stream reads new Parquet files of the landing folder with Structured
Streaming; each micro-batch is applied in ``foreachBatch``:

1. what the batch changes is recorded once per batch id (write-ahead: a
   replay reuses the record): the old and new version of every pitch key the
   batch wins, and the groups those versions belong to;
2. the batch is merged into the stored PA table (latest ``fetched_at`` wins,
   a key whose latest version no longer qualifies is removed; a replay
   changes nothing);
3. rollups append per-group deltas, new minus old contribution, computed from
   the change record alone, so a batch costs its own size.  A maximum cannot be
   taken back from a running maximum, so such a rollup counts its PAs by value:
   the maximum is the highest value whose count is still above zero.

Progress lives in the stream checkpoint, so a stopped job restarts with the
next unprocessed files; every step is idempotent for a replayed batch, so
nothing is lost or counted twice.  A rollup reads as the sum of its deltas.
Rows are never dropped for lateness: versions are ordered by ``fetched_at``, not by arrival.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.codes import MATCHUP_RATE_STATS
from batterbox.functions import woba_weight_milli
from batterbox.schema import PA_COLUMNS, PITCH_KEY, RAW_PITCH_SCHEMA
from batterbox.session import path_exists, write_text_file
from batterbox.sources.pa_store import (
    batch_years,
    ensure_pa_table,
    merge_candidates,
    read_pa_table,
    read_versions,
    staged_candidates,
)


def daily_rollup_terms(prefix: str) -> dict:
    """One PA's contribution to its batter's day, from ``<prefix>`` columns."""
    return {
        "pa": F.lit(1).cast("bigint"),
        "woba_milli": woba_weight_milli(F.col(f"{prefix}events")).cast("bigint"),
        "ev_n": F.col(f"{prefix}launch_speed").isNotNull().cast("bigint"),
    }


def matchup_count_terms(prefix: str) -> dict:
    """One PA's contribution to the head-to-head counts, from ``<prefix>`` columns."""
    ev = F.col(f"{prefix}events")
    terms = {"pa": F.lit(1).cast("bigint")}
    for code in MATCHUP_RATE_STATS.values():
        terms[f"n_{code}"] = (ev == code).cast("bigint")
    terms["woba_milli"] = woba_weight_milli(ev).cast("bigint")
    return terms


@dataclass(frozen=True)
class Rollup:
    """A rollup of the PA table: its group key and one PA's additive contribution.

    ``maximum`` names a column to add and the value whose maximum it holds.
    """

    keys: tuple[str, ...]
    terms: Callable[[str], dict]
    maximum: tuple[str, str] | None = None

    @property
    def counted_by(self) -> tuple[str, ...]:
        """Columns that deltas are kept by: the key, and the value whose maximum is asked for."""
        return self.keys if self.maximum is None else (*self.keys, self.maximum[1])


ROLLUPS: dict[str, Rollup] = {
    "player_daily": Rollup(("batter", "game_date"), daily_rollup_terms, ("ev_max", "launch_speed")),
    "matchup_counts": Rollup(("batter", "pitcher"), matchup_count_terms),
}

_VERSION_COLS = ("batter", "pitcher", "game_date", "events", "launch_speed", "fetched_at")


def _paths(state_dir: str) -> dict[str, str]:
    return {
        "table": f"{state_dir}/pa_table",
        "checkpoint": f"{state_dir}/checkpoint",
        "changes": f"{state_dir}/changes",
        "updates": f"{state_dir}/updates",
    }


def _changes(spark: SparkSession, table: str, candidates: DataFrame) -> DataFrame:
    """Old (stored) and new (winning) version of each pitch key that a batch's ``candidates`` change.

    ``old_*`` columns are null when the key is not stored, and all but
    ``old_fetched_at`` when its stored version is no PA; ``new_events`` is
    null when the winning version does not qualify as a PA.
    """
    stored = read_versions(spark, table, batch_years(candidates))
    stored = stored.join(candidates.select(*PITCH_KEY), list(PITCH_KEY), "left_semi")
    joined = candidates.select(*PITCH_KEY, *[F.col(c).alias(f"new_{c}") for c in _VERSION_COLS]).join(
        stored.select(*PITCH_KEY, *[F.col(c).alias(f"old_{c}") for c in _VERSION_COLS]), list(PITCH_KEY), "left"
    )
    return joined.filter(F.col("old_fetched_at").isNull() | (F.col("new_fetched_at") > F.col("old_fetched_at")))


def _deltas(changes: DataFrame, rollup: Rollup) -> DataFrame:
    """Per group: the new versions' contributions minus the old versions'."""
    def side(prefix: str, sign: int) -> DataFrame:
        rows = changes.filter(F.col(f"{prefix}events").isNotNull())
        return rows.select(
            *[F.col(f"{prefix}{k}").alias(k) for k in rollup.counted_by],
            *[(col * sign).alias(name) for name, col in rollup.terms(prefix).items()],
        )

    both = side("old_", -1).unionByName(side("new_", 1))
    names = list(rollup.terms("new_"))
    return both.groupBy(*rollup.counted_by).agg(*[F.sum(n).alias(n) for n in names])


def apply_batch(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id: int,
                rollups: Sequence[str] = ()) -> None:
    """Apply one micro-batch of landed rows (idempotent for a replayed ``batch_id``)."""
    paths = _paths(state_dir)
    ensure_pa_table(spark, paths["table"])
    record = f"{paths['changes']}/batch_id={batch_id}"
    with staged_candidates(spark, batch) as candidates:
        if rollups and not path_exists(spark, f"{record}/_DONE"):
            _changes(spark, paths["table"], candidates).write.mode("overwrite").parquet(record)
            write_text_file(spark, f"{record}/_DONE", "")
        merge_candidates(spark, paths["table"], candidates)
    if not rollups:
        return
    changes = spark.read.parquet(record)
    for name in rollups:
        target = f"{paths['updates']}/{name}/batch_id={batch_id}"
        _deltas(changes, ROLLUPS[name]).write.mode("overwrite").parquet(target)


def run_landing_stream(spark: SparkSession, landing: str, state_dir: str, rollups: Sequence[str] = (),
                       max_files_per_trigger: int = 1) -> None:
    """Process every landed file not yet processed, then stop.

    Restart by calling again with the same ``state_dir``: the checkpoint makes
    the stream continue with the files that arrived since.
    """
    paths = _paths(state_dir)
    stream = (
        spark.readStream.schema(RAW_PITCH_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    query = (
        stream.writeStream
        .foreachBatch(lambda df, batch_id: apply_batch(df.sparkSession, state_dir, df, batch_id, rollups))
        .option("checkpointLocation", paths["checkpoint"])
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streamed_plate_appearances(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_pa_table(spark, _paths(state_dir)["table"]).select(*PA_COLUMNS)


def streamed_rollup(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """The rollup's current rows, summed from its deltas; groups without PAs are dropped."""
    rollup = ROLLUPS[name]
    log = spark.read.parquet(f"{_paths(state_dir)['updates']}/{name}")
    names = list(rollup.terms(""))
    sums = log.groupBy(*rollup.counted_by).agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
    out = [(F.col(n) / F.lit(1e3)).alias("woba_sum") if n == "woba_milli" else F.col(n) for n in names]
    if rollup.maximum is not None:
        column, value = rollup.maximum
        highest = F.max(F.when(F.col("pa") > 0, F.col(value))).alias(column)
        sums = sums.groupBy(*rollup.keys).agg(*[F.sum(n).alias(n) for n in names], highest)
        out.append(F.col(column))
    return sums.filter(F.col("pa") > 0).select(*rollup.keys, *out)
