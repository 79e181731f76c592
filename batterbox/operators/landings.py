"""What was known when: pitch rows on two time axes, the day played and the day landed.

A pitch can land several times, and each landing replaces the one before.  A
version therefore counts from the day it lands until the day the next one does.
Days are UTC days of ``fetched_at``, whatever the session's time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batterbox.functions import event_code, parse_date
from batterbox.operators import matchup, rolling
from batterbox.operators.prepare import fill_and_cast_ids, pa_id
from batterbox.schema import PA_COLUMNS, PA_RAW_COLUMNS, PITCH_KEY

_VALUES = tuple(c for c in PA_COLUMNS if c not in (*PITCH_KEY, "pa_id"))
KNOWN = ("landed_on", "replaced_on")


def utc_day(timestamp: str) -> Column:
    """The UTC date of a timestamp column."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))


def landed_versions(pitches: DataFrame) -> DataFrame:
    """Per pitch key and landing day, the version that ends the day, as ``pa``: a PA's values or null.

    ``replaced_on`` is the next day on which the key landed again, and
    ``before`` the version replaced (null, with ``first_landing``, if there was
    none).  One shuffle by pitch key serves both the
    pick of the day's last version and the look at its neighbours; pitches that
    end no PA carry only their key and times.
    """
    raw = pitches.select(*PA_RAW_COLUMNS, "fetched_at")
    typed = fill_and_cast_ids(raw.withColumn("events", event_code("events")).withColumn("game_date", parse_date("game_date")))
    is_pa = F.col("events").isNotNull() & F.col("game_date").isNotNull()
    rows = typed.select(*PITCH_KEY, "fetched_at", utc_day("fetched_at").alias("landed_on"), F.when(is_pa, F.struct(*_VALUES)).alias("pa"))
    last = F.max_by(F.struct("pa"), F.col("fetched_at")).alias("last")
    daily = rows.repartition(*PITCH_KEY).groupBy(*PITCH_KEY, "landed_on").agg(last)
    order = Window.partitionBy(*PITCH_KEY).orderBy("landed_on")
    return daily.select(
        *PITCH_KEY, "landed_on", "last.pa",
        F.lead("landed_on").over(order).alias("replaced_on"),
        F.lag("last.pa").over(order).alias("before"),
        F.lag("landed_on").over(order).isNull().alias("first_landing"),
    )


def table_changes(pitches: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """How each landing day changed the PA table: ``landed_on``, ``change`` and the PA columns.

    ``change`` is 'insert', 'update' or 'delete'; a deleted row has its last
    values.  Landings that leave the row as it was are no change.  ``stored``
    is the table before the first of these landings; without it, it was empty.
    """
    change = (
        F.when(F.col("before").isNull(), "insert").when(F.col("pa").isNull(), "delete").otherwise("update").alias("change")
    )
    versions = landed_versions(pitches).withColumn("pa_id", pa_id())
    if stored is not None:
        known = stored.select("pa_id", F.struct(*_VALUES).alias("_stored"))
        before = F.when(F.col("first_landing"), F.col("_stored")).otherwise(F.col("before"))
        versions = versions.join(known, "pa_id", "left").withColumn("before", before)
    changed = versions.where(~F.col("pa").eqNullSafe(F.col("before")))
    rows = changed.select("pa_id", *PITCH_KEY, "landed_on", change, F.coalesce("pa", "before").alias("row"))
    return rows.select("pa_id", *PITCH_KEY, "landed_on", "change", "row.*").select("landed_on", "change", *PA_COLUMNS)


def _known_on_request() -> Column:
    """Whether a version had landed before the request's day, and its successor had not."""
    day = F.col("requested_on")
    return (F.col("landed_on") < day) & (F.col("replaced_on").isNull() | (F.col("replaced_on") >= day))


def replay_rolling_features(
    requests: DataFrame, versions: DataFrame, role: str, n_days: int, stats: tuple[str, ...],
    start: str | dt.date, end: str | dt.date,
) -> DataFrame:
    """Trailing stats of each request's player, from what had landed before the request's day.

    ``versions`` are PA rows with ``landed_on`` and ``replaced_on``.  They are
    first rolled up by player, day and the time they were known, so a request
    meets at most the player's days of its window, never single pitches.
    Windows are cut into blocks of ``n_days`` that join on equality; equal
    requests (player, day, request day) are computed once.
    """
    daily = rolling.daily_rollup(versions, role, start, end, KNOWN).withColumnsRenamed({role: "_own", "game_date": "_met"})
    daily = daily.withColumn("_block", F.expr(f"unix_date(_met) div {n_days}"))
    keys = requests.select(role, "game_date", "requested_on").distinct()
    day = F.unix_date("game_date")
    probes = keys.select(
        F.col(role).alias("_player"), F.col("game_date").alias("_day"), "requested_on",
        F.explode(F.array_distinct(F.array(F.floor((day - n_days) / n_days), F.floor((day - 1) / n_days)))).alias("_at"),
    )
    inside = F.datediff("_day", "_met").between(1, n_days)
    same = (F.col("_player") == F.col("_own")) & (F.col("_at") == F.col("_block"))
    met = probes.join(daily, same & inside & _known_on_request())
    sums = met.groupBy(F.col("_player").alias(role), F.col("_day").alias("game_date"), "requested_on").agg(
        *[F.sum(c).alias(f"t_{c}") for c in rolling.COUNTERS], F.sum("ev_sum").alias("t_ev_sum"), F.max("ev_max").alias("t_ev_max")
    )
    needed = rolling.needed_stats(stats)
    columns = rolling.stat_columns(start, n_days, "t_", needed)
    found = sums.select(role, "game_date", "requested_on", *[columns[s].alias(f"{n_days}d_{s}") for s in needed])
    joined = requests.join(found, [role, "game_date", "requested_on"], "left")
    return joined.select(*[F.col(c) for c in requests.columns], *rolling.served_stats(role, {n_days: stats}, ""))


def replay_matchup_features(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Head-to-head stats over the pair's earlier days, from what had landed before the request's day."""
    pair = list(matchup.PAIR)
    daily = matchup.pair_counts(versions, (*pair, "game_date", *KNOWN)).withColumnRenamed("game_date", "_met")
    keys = requests.select(*pair, "game_date", "requested_on").distinct()
    met = keys.join(daily, pair).where((F.col("_met") < F.col("game_date")) & _known_on_request())
    counters = [c for c in daily.columns if c.startswith("n_") or c in ("pa", "woba_milli")]
    sums = met.groupBy(*pair, "game_date", "requested_on").agg(*[F.sum(c).alias(c) for c in counters])
    return matchup.attach_counted_features(requests, sums, [*pair, "game_date", "requested_on"])
