"""Head-to-head (batter versus pitcher) features.

The pair is two columns, never a concatenated id, so (1, 23) and (12, 3) stay
apart.  Rates are plain ``count / pa`` with no smoothing.

All-time state is one hash aggregate per pair (partial phase before the
shuffle).  The point-in-time variant rolls PAs up per pair and day first, so a
pair's window partition is bounded by the days it met, and uses a running frame
that ends the day before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batterbox.codes import MATCHUP_RATE_EVENTS, MATCHUP_RATE_STATS, MATCHUP_WOBA_EVENTS
from batterbox.functions import woba_weight_milli

PAIR = ("batter", "pitcher")
H2H_FEATURES: tuple[str, ...] = (
    "h2h_1b", "h2h_2b", "h2h_hr", "h2h_bb", "h2h_so", "h2h_pa", "h2h_woba",
)


def pair_counts(pa: DataFrame, keys: tuple[str, ...] = PAIR) -> DataFrame:
    """Per pair (and any extra key): PAs, the five rate outcomes, weight sum, and the
    two flags that decide whether the default state keeps the pair."""
    ev = F.col("events")
    return pa.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pa"),
        *[F.count_if(ev == code).alias(f"n_{code}") for code in MATCHUP_RATE_STATS.values()],
        F.sum(woba_weight_milli("events")).cast("bigint").alias("woba_milli"),
        F.bool_or(ev.isin(list(MATCHUP_RATE_EVENTS))).alias("has_rate_event"),
        F.bool_or(ev.isin(list(MATCHUP_WOBA_EVENTS))).alias("has_woba_event"),
    )


def _rates(pa_col: str = "pa") -> list:
    pa = F.col(pa_col)
    cols = [(F.col(f"n_{code}") / pa).alias(f"r_{stat}") for stat, code in MATCHUP_RATE_STATS.items()]
    cols.append(((F.col("woba_milli") / F.lit(1e3)) / pa).alias("woba"))
    return cols


def matchup_pa(pa: DataFrame) -> DataFrame:
    """All-time PA count of each batter-pitcher pair."""
    return pa.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("pa"))


def matchup_event_rates(pa: DataFrame) -> DataFrame:
    """Per pair: PAs and the share ending in a single, double, home run, walk, strikeout."""
    counts = pair_counts(pa)
    return counts.select(*PAIR, "pa", *_rates()[:-1])


def matchup_woba(pa: DataFrame) -> DataFrame:
    """Per pair: PAs and the weighted on-base average over all of them."""
    counts = pair_counts(pa)
    return counts.select(*PAIR, "pa", _rates()[-1])


def fit_matchup_state(pa: DataFrame, keep_all_pairs: bool = False) -> DataFrame:
    """Head-to-head state: per pair, PAs, five rates and wOBA.

    By default a pair is kept only when it has a PA among the rate outcomes
    (s, d, hr, w, so) and one among the weighted outcomes (w, hbp, s, d, t, hr),
    so a strikeouts-only pair is absent and scores 0.
    ``keep_all_pairs=True`` keeps every pair.
    """
    counts = pair_counts(pa)
    if not keep_all_pairs:
        counts = counts.filter(F.col("has_rate_event") & F.col("has_woba_event"))
    return counts.select(*PAIR, "pa", *_rates())


def attach_matchup_features(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Give each row its pair's head-to-head stats; zeros for a pair absent from the state.

    Row count is unchanged: the state has one row per pair.
    """
    s = state.select(
        *PAIR,
        *[F.col(f"r_{stat}").alias(f"h2h_{stat}") for stat in MATCHUP_RATE_STATS],
        F.col("pa").alias("h2h_pa"),
        F.col("woba").alias("h2h_woba"),
    )
    joined = rows.join(s, list(PAIR), "left")
    fills = [
        F.coalesce(F.col(c), F.lit(0).cast("bigint") if c == "h2h_pa" else F.lit(0.0)).alias(c)
        for c in H2H_FEATURES
    ]
    return joined.select(*[F.col(c) for c in rows.columns], *fills)


def point_in_time_matchup_features(pa: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Leakage-free head-to-head: each row sees only its pair's PAs on earlier days.

    ``rows`` (default ``pa``) are the rows to describe; they need ``batter``,
    ``pitcher`` and ``game_date``.  No pair is zeroed for its outcome mix.
    """
    rows = pa if rows is None else rows
    daily = pair_counts(pa, (*PAIR, "game_date")).drop("has_rate_event", "has_woba_event")
    keys = rows.select(*PAIR, "game_date").distinct()
    zero = keys.select(
        *PAIR, "game_date",
        *[F.lit(0).cast(f.dataType).alias(f.name) for f in daily.schema.fields if f.name not in (*PAIR, "game_date")],
    )
    w = (
        Window.partitionBy(*PAIR)
        .orderBy(F.unix_date("game_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    counters = [c for c in daily.columns if c not in (*PAIR, "game_date")]
    before = daily.unionByName(zero).select(
        *PAIR, "game_date",
        *[F.coalesce(F.sum(c).over(w), F.lit(0)).cast("bigint").alias(c) for c in counters],
    ).dropDuplicates([*PAIR, "game_date"])
    return attach_counted_features(rows, before.repartition(*PAIR, "game_date"), [*PAIR, "game_date"])


def attach_counted_features(rows: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    """Give each row the head-to-head stats of its ``keys`` from their counts; zeros where there are none."""
    pa_col = F.col("pa")
    feats = counts.select(
        *keys,
        *[
            F.when(pa_col > 0, F.col(f"n_{code}") / pa_col).otherwise(F.lit(0.0)).alias(f"h2h_{stat}")
            for stat, code in MATCHUP_RATE_STATS.items()
        ],
        pa_col.alias("h2h_pa"),
        F.when(pa_col > 0, (F.col("woba_milli") / F.lit(1e3)) / pa_col).otherwise(F.lit(0.0)).alias("h2h_woba"),
    )
    joined = rows.join(feats, keys, "left")
    fills = [
        F.coalesce(F.col(c), F.lit(0).cast("bigint") if c == "h2h_pa" else F.lit(0.0)).alias(c)
        for c in H2H_FEATURES
    ]
    return joined.select(*[F.col(c) for c in rows.columns], *fills)
