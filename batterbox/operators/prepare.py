"""From landed pitch rows to the plate-appearance (PA) table.

The extract lands every pitch, sometimes more than once: exact repeats, and
re-landed versions with a later ``fetched_at`` whose values were corrected.  A
PA is the last pitch of a batter's turn, the one with a recorded outcome.

The PA table is built in one narrow scan and one aggregation: the latest version
of each pitch key is picked with ``max_by``, whose partial phase runs before the
shuffle, so repeated rows collapse map-side and no key can hold more than one row
per task after it.  Most pitches end no PA; only their key and ``fetched_at`` are
shuffled, which is what it takes to replace an older version that did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batterbox.codes import DROPPED_EVENTS, EVENT_CODES
from batterbox.functions import event_code, parse_date
from batterbox.schema import PA_COLUMNS, PA_RAW_COLUMNS, PITCH_KEY, RUNNER_COLUMNS


def project_pa_columns(pitches: DataFrame) -> DataFrame:
    """Keep the 23 model columns, in model order, with their raw types."""
    return pitches.select(*PA_RAW_COLUMNS)


def filter_terminal_pitches(pitches: DataFrame) -> DataFrame:
    """Keep the pitches that end a PA: those whose ``events`` is not null."""
    return pitches.filter(F.col("events").isNotNull())


def normalize_events(pitches: DataFrame) -> DataFrame:
    """Replace raw outcome names by codes; drop dropped, unlisted and null names."""
    return pitches.withColumn("events", event_code("events")).filter(F.col("events").isNotNull())


def fill_and_cast_ids(pitches: DataFrame) -> DataFrame:
    """Runner ids (doubles, null when the base is empty) -> bigint with 0 for empty.

    Player and game ids are typed as bigint.  The integer part of a runner id is
    kept, so a float-written id such as ``660271.0`` reads back exactly.
    """
    out = pitches
    for c in RUNNER_COLUMNS:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")))
    for c in ("batter", "pitcher", "game_pk"):
        out = out.withColumn(c, F.col(c).cast("bigint"))
    return out


def pa_id(game_pk: str = "game_pk", at_bat: str = "at_bat_number", pitch: str = "pitch_number"):
    """Unique PA id derived from the pitch key."""
    return (F.col(game_pk) * 1000 + F.col(at_bat)) * 100 + F.col(pitch)


def latest_versions(
    pitches: DataFrame, columns: list[str] | tuple[str, ...], values_where: Column | None = None
) -> DataFrame:
    """One row per pitch key: the values of the version with the greatest fetched_at.

    Rows tied on fetched_at are copies of each other, so any of them is the
    answer.  ``columns`` are the value columns to keep (key and fetched_at are
    always kept).  A version for which ``values_where`` does not hold has null
    values, which keeps them out of the shuffle.
    """
    value_cols = [c for c in columns if c not in PITCH_KEY and c != "fetched_at"]
    values = F.struct(*value_cols)
    if values_where is not None:
        values = F.when(values_where, values)
    latest = F.max_by(F.struct("fetched_at", values.alias("values")), F.col("fetched_at"))
    return pitches.groupBy(*PITCH_KEY).agg(latest.alias("_v")).select(*PITCH_KEY, "_v.fetched_at", "_v.values.*")


def latest_pitch_versions(pitches: DataFrame) -> DataFrame:
    """Per pitch key: the latest version's events and launch_speed, with counts.

    ``n_rows`` counts input rows of the key, repeats included; ``n_versions``
    counts distinct fetched_at values.  Nothing is filtered.
    """
    latest = F.max_by(F.struct("fetched_at", "events", "launch_speed"), F.col("fetched_at"))
    return pitches.groupBy(*PITCH_KEY).agg(
        latest.alias("_v"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("fetched_at").alias("n_versions"),
    ).select(*PITCH_KEY, "_v.fetched_at", "_v.events", "_v.launch_speed", "n_rows", "n_versions")


def to_plate_appearances(latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed PA rows from latest pitch versions: mapped outcome and valid date only."""
    typed = (
        latest.withColumn("events", event_code("events"))
        .withColumn("game_date", parse_date("game_date"))
        .filter(F.col("events").isNotNull() & F.col("game_date").isNotNull())
        .withColumn("pa_id", pa_id())
    )
    return fill_and_cast_ids(typed).select(*PA_COLUMNS, *keep)


def prepare_plate_appearances(pitches: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """The PA table: latest version per pitch key, terminal with a mapped outcome.

    ``pitches`` are landed raw rows.  Returns the 24 typed columns of
    :data:`batterbox.schema.PA_SCHEMA` (plus ``fetched_at`` when asked).
    """
    ends_pa = event_code("events").isNotNull() & parse_date("game_date").isNotNull()
    latest = latest_versions(pitches, PA_RAW_COLUMNS, ends_pa)
    return to_plate_appearances(latest, ("fetched_at",) if keep_fetched_at else ())


def validate_raw_pitches(pitches: DataFrame) -> DataFrame:
    """Tag each landed row with the first extract rule it breaks, or null.

    Rules in order: ``bad_date`` (game_date not a valid yyyy-MM-dd date),
    ``missing_key`` (a player, game or pitch key column is null) and
    ``unknown_event`` (events set but neither mapped nor a known dropped name).
    """
    known = list(EVENT_CODES) + list(DROPPED_EVENTS)
    key_missing = F.lit(False)
    for c in ("batter", "pitcher", "game_pk", "at_bat_number", "pitch_number"):
        key_missing = key_missing | F.col(c).isNull()
    reason = (
        F.when(parse_date("game_date").isNull(), F.lit("bad_date"))
        .when(key_missing, F.lit("missing_key"))
        .when(F.col("events").isNotNull() & ~F.col("events").isin(known), F.lit("unknown_event"))
    )
    return pitches.withColumn("reason", reason)


def stage_validated(pitches: DataFrame, out: str) -> None:
    """Write passing rows to ``out/staging``, failing rows with their reason to
    ``out/quarantine`` and the row count per reason to ``out/report`` (JSON).

    Rows are tagged once and stored, so both outputs come from the same pass.
    """
    spark = pitches.sparkSession
    validate_raw_pitches(pitches).write.mode("overwrite").partitionBy("reason").parquet(f"{out}/tagged")
    stored = spark.read.parquet(f"{out}/tagged")
    stored.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/staging")
    stored.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    counts = stored.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.coalesce("reason", F.lit("passed")).alias("reason"), "n_rows"
    )
    counts.coalesce(1).write.mode("overwrite").json(f"{out}/report")
