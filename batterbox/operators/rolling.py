"""Trailing-window player stats: daily rollup, windows and as-of lookups.

For a player, a day ``d`` and a window length ``N``, the window ``S`` holds the
player's PAs dated within ``[start, end]`` and within ``[d - N, d - 1]``:
calendar days, with the whole current day excluded.  Stats over ``S``:

* ``pa``: number of PAs;
* ``r_<stat>``: PAs with that outcome over ``pa + 1e-7``;
* ``woba``: sum of linear weights over ``pa + 1e-7`` (every PA in the denominator);
* ``mev``: highest non-null exit velocity, 0 when there is none;
* ``aev``: sum of non-null exit velocities over (their count + 1e-7);
* ``pa_vs_l``/``pa_vs_r`` and ``woba_vs_l``/``woba_vs_r``: the same over the PAs
  against an opponent whose hand is exactly 'L' or 'R' (``p_throws`` for a
  batter, ``stand`` for a pitcher).

Before ``start + N`` every stat is 0, even when partial history exists.

Plan shape.  PAs are first rolled up per player and day (one hash aggregate
with a map-side partial phase), which bounds a player's window partition by the
number of days played, however many PAs a popular player has.  Additive
counters use the difference of two running sums, each an incremental frame,
so a row costs O(1) whatever ``N`` is; counters are integers (weights in
thousandths), so the difference is exact.  Only the exit-velocity max and sum
use a sliding frame.  All windows of one role share one partitioning and order,
so they run in a single window operator after a single shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batterbox.codes import EPSILON, LABELS, RATE_STATS
from batterbox.functions import woba_weight_milli

# Opposing hand of each role: a batter faces the pitcher's hand and vice versa.
OPPOSING_HAND: dict[str, str] = {"batter": "p_throws", "pitcher": "stand"}

# Stats of the long (365-day) and short (30-day) feature groups.
FULL_STATS: tuple[str, ...] = (
    "pa", "r_1b", "r_2b", "r_3b", "r_hr", "r_bb", "r_so", "r_dp", "r_fo", "r_hbp",
    "r_sf", "r_sh", "woba", "mev", "aev", "pwoba", "ppa",
)
SHORT_STATS: tuple[str, ...] = ("pa", "r_1b", "r_2b", "r_3b", "r_hr", "r_bb", "r_so", "woba")

# Counters of the daily rollup that windows add up.
COUNTERS: tuple[str, ...] = (
    "pa", *[f"n_{c}" for c in LABELS], "woba_milli", "ev_n", "pa_vs_l", "pa_vs_r",
    "woba_milli_vs_l", "woba_milli_vs_r",
)


def _date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def daily_rollup(
    pa: DataFrame,
    role: str = "batter",
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Per player and day: PA count, outcome counts, weight sum, EV and platoon sums.

    Columns: ``<role>``, ``game_date``, ``pa``, ``n_<code>`` for the 14 codes,
    ``woba_milli`` (weights in integer thousandths), ``ev_sum``, ``ev_n``,
    ``ev_max``, and ``pa_vs_l``/``pa_vs_r``/``woba_milli_vs_l``/``woba_milli_vs_r``.
    With ``start``/``end`` only PAs dated within them count; ``extra_keys``
    split the days further.
    """
    hand = F.col(OPPOSING_HAND[role])
    rows = pa
    if start is not None:
        rows = rows.filter(F.col("game_date") >= F.lit(_date(start)))
    if end is not None:
        rows = rows.filter(F.col("game_date") <= F.lit(_date(end)))
    w = woba_weight_milli("events")
    aggs = [F.count(F.lit(1)).alias("pa")]
    aggs += [F.count_if(F.col("events") == c).alias(f"n_{c}") for c in LABELS]
    aggs += [
        F.sum(w).cast("bigint").alias("woba_milli"),
        F.coalesce(F.sum("launch_speed"), F.lit(0.0)).alias("ev_sum"),
        F.count("launch_speed").alias("ev_n"),
        F.max("launch_speed").alias("ev_max"),
        F.count_if(hand == "L").alias("pa_vs_l"),
        F.count_if(hand == "R").alias("pa_vs_r"),
        F.coalesce(F.sum(F.when(hand == "L", w)), F.lit(0)).cast("bigint").alias("woba_milli_vs_l"),
        F.coalesce(F.sum(F.when(hand == "R", w)), F.lit(0)).cast("bigint").alias("woba_milli_vs_r"),
    ]
    return rows.groupBy(role, "game_date", *extra_keys).agg(*aggs)


def player_daily_rollup(pa: DataFrame, role: str = "batter") -> DataFrame:
    """The daily rollup with weight sums as doubles (``woba_sum``, ``woba_vs_l``, ...)."""
    daily = daily_rollup(pa, role)
    return daily.select(
        role, "game_date", "pa", *[f"n_{c}" for c in LABELS],
        (F.col("woba_milli") / F.lit(1e3)).alias("woba_sum"),
        "ev_sum", "ev_n", "ev_max",
        "pa_vs_l", (F.col("woba_milli_vs_l") / F.lit(1e3)).alias("woba_vs_l"),
        "pa_vs_r", (F.col("woba_milli_vs_r") / F.lit(1e3)).alias("woba_vs_r"),
    )


def _zero_rows(keys: DataFrame, daily: DataFrame, role: str) -> DataFrame:
    """Probe keys as rollup rows that contribute nothing."""
    cols = []
    for f in daily.schema.fields:
        if f.name in (role, "game_date"):
            cols.append(F.col(f.name))
        elif f.name == "ev_max":
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(0).cast(f.dataType).alias(f.name))
    return keys.select(*cols)


def _counters_for(stats: Iterable[str]) -> list[str]:
    """Rollup counters that the window sums of ``stats`` need."""
    need = {"pa"}
    for stat in stats:
        if stat.startswith("r_"):
            need.add(f"n_{RATE_STATS[stat[2:]]}")
        elif stat == "woba":
            need.add("woba_milli")
        elif stat == "aev":
            need.add("ev_n")
        elif stat in ("ppa", "pa_vs_l", "pa_vs_r"):
            need |= {"pa_vs_l", "pa_vs_r"}
        elif stat in ("pwoba", "woba_vs_l", "woba_vs_r"):
            need |= {"pa_vs_l", "pa_vs_r", "woba_milli_vs_l", "woba_milli_vs_r"}
        elif stat.startswith("n_"):
            need.add(stat)
    return [c for c in COUNTERS if c in need]


def _needs_ev(stats: Iterable[str]) -> bool:
    return bool({"mev", "aev"} & set(stats))


def window_sums(daily: DataFrame, role: str, windows: Mapping[int, Iterable[str]]) -> DataFrame:
    """Add ``t<N>_<counter>`` window sums for every window length and the stats it serves.

    The running frame that ends yesterday is shared by all lengths; each
    length adds one running frame ending ``N + 1`` days ago, and a sliding
    frame only when exit-velocity stats are asked for.  Rows sharing a player
    and day get the same values, as the current day is excluded.  Expressions
    are written as SQL text, so building the plan costs one call per column.
    """
    over = f"OVER (PARTITION BY `{role}` ORDER BY unix_date(game_date) RANGE BETWEEN {{}})"
    upto_yesterday = over.format("UNBOUNDED PRECEDING AND 1 PRECEDING")
    needs = {n: _counters_for(stats) for n, stats in windows.items()}
    cols = []
    for n_days, counters in needs.items():
        before_window = over.format(f"UNBOUNDED PRECEDING AND {n_days + 1} PRECEDING")
        for c in counters:
            cols.append(F.expr(
                f"CAST(coalesce(sum({c}) {upto_yesterday}, 0) - coalesce(sum({c}) {before_window}, 0) AS BIGINT)"
            ).alias(f"t{n_days}_{c}"))
        if _needs_ev(windows[n_days]):
            sliding = over.format(f"{n_days} PRECEDING AND 1 PRECEDING")
            cols.append(F.expr(f"coalesce(sum(ev_sum) {sliding}, 0D)").alias(f"t{n_days}_ev_sum"))
            cols.append(F.expr(f"max(ev_max) {sliding}").alias(f"t{n_days}_ev_max"))
    return daily.select("*", *cols)


def _ratio(num: Column, den: Column) -> Column:
    return num / (den + F.lit(EPSILON))


_COUNT_STATS = ("pa", "pa_vs_l", "pa_vs_r")

_EPS = repr(EPSILON)


def _stat_sql(name: str, p: str) -> str:
    """SQL of one trailing stat from window sums prefixed ``p``."""
    def ratio(num: str, den: str) -> str:
        return f"({num}) / ({den} + {_EPS}D)"

    if name in _COUNT_STATS:
        return f"{p}{name}"
    if name == "woba":
        return ratio(f"{p}woba_milli / 1000D", f"{p}pa")
    if name == "mev":
        return f"coalesce({p}ev_max, 0D)"
    if name == "aev":
        return ratio(f"{p}ev_sum", f"{p}ev_n")
    if name in ("woba_vs_l", "woba_vs_r"):
        side = name[-1]
        return ratio(f"{p}woba_milli_vs_{side} / 1000D", f"{p}pa_vs_{side}")
    if name.startswith("r_"):
        return ratio(f"{p}n_{RATE_STATS[name[2:]]}", f"{p}pa")
    raise ValueError(f"unknown trailing stat {name}")


def stat_columns(
    start: str | dt.date, n_days: int, prefix: str = "t_", stats: Iterable[str] | None = None
) -> dict[str, Column]:
    """Trailing stats from window sums, by stat name; all 0 before ``start + n_days``."""
    first_day = _date(start) + dt.timedelta(days=n_days)
    names = list(stats) if stats is not None else list(PLAYER_DAY_STATS)
    out = {}
    for name in names:
        zero = "CAST(0 AS BIGINT)" if name in _COUNT_STATS else "0D"
        out[name] = F.expr(
            f"CASE WHEN game_date >= DATE'{first_day.isoformat()}' THEN {_stat_sql(name, prefix)} ELSE {zero} END"
        )
    return out


def stats_from_sums(
    start: str | dt.date, n_days: int, prefix: str = "t_", out_prefix: str = "",
    stats: Iterable[str] | None = None,
) -> list[Column]:
    """Trailing stats from window sums, as aliased columns."""
    return [c.alias(f"{out_prefix}{name}") for name, c in stat_columns(start, n_days, prefix, stats).items()]


PLAYER_DAY_STATS: tuple[str, ...] = (
    "pa", *[f"r_{s}" for s in RATE_STATS], "woba", "mev", "aev",
    "pa_vs_l", "pa_vs_r", "woba_vs_l", "woba_vs_r",
)


def rolling_stats(
    pa: DataFrame,
    role: str = "batter",
    n_days: int = 365,
    start: str | dt.date = "2016-01-01",
    end: str | dt.date = "2023-12-31",
    stats: Iterable[str] = PLAYER_DAY_STATS,
) -> DataFrame:
    """Trailing stats as of each day the player has a PA, for days in ``[start + N, end]``.

    One row per (player, day) with the requested ``stats`` (default: all of
    :data:`PLAYER_DAY_STATS`); only the window sums they need are computed.
    """
    stats = list(stats)
    first_day = _date(start) + dt.timedelta(days=n_days)
    daily = daily_rollup(pa, role, start, end)
    sums = window_sums(daily, role, {n_days: stats})
    return sums.filter(F.col("game_date") >= F.lit(first_day)).select(
        role, F.col("game_date").alias("day"), *stats_from_sums(start, n_days, f"t{n_days}_", stats=stats)
    )


def rolling_rate_rookie_prior(
    pa: DataFrame,
    role: str = "batter",
    n_days: int = 365,
    start: str | dt.date = "2016-01-01",
    end: str | dt.date = "2023-12-31",
    code: str = "hr",
    min_pa: int = 10,
    prior: float = 0.1,
) -> DataFrame:
    """Trailing outcome rate smoothed for newcomers: ``prior`` under ``min_pa`` PAs,
    else ``k / (n + 1)``."""
    first_day = _date(start) + dt.timedelta(days=n_days)
    daily = daily_rollup(pa, role, start, end)
    sums = window_sums(daily, role, {n_days: ["pa", f"n_{code}"]}).filter(F.col("game_date") >= F.lit(first_day))
    n, k = F.col(f"t{n_days}_pa"), F.col(f"t{n_days}_n_{code}")
    rate = F.when(n < min_pa, F.lit(prior)).otherwise(k / (n + 1))
    return sums.select(role, F.col("game_date").alias("day"), rate.alias(f"{code}_rate"))


def densify_calendar(
    pa: DataFrame,
    role: str = "batter",
    start: str | dt.date = "2016-01-01",
    end: str | dt.date = "2023-12-31",
    counters: Iterable[str] = ("pa",),
) -> DataFrame:
    """One row per player and calendar day of ``[start, end]``, zero-filled.

    Players are those with a PA within the range; the calendar is generated per
    player with ``sequence``, so no join multiplies rows.
    """
    daily = daily_rollup(pa, role, start, end)
    players = daily.select(role).distinct()
    days = players.select(
        role, F.explode(F.sequence(F.lit(_date(start)), F.lit(_date(end)))).alias("day")
    )
    counters = list(counters)
    rolled = daily.select(role, F.col("game_date").alias("day"), *counters)
    dense = days.join(rolled, [role, "day"], "left")
    return dense.select(role, "day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counters])


def rolling_series_arrays(
    pa: DataFrame,
    role: str = "batter",
    n_days: int = 365,
    start: str | dt.date = "2016-01-01",
    end: str | dt.date = "2023-12-31",
) -> DataFrame:
    """Per player, the daily trailing PA count and wOBA from ``start + N`` to ``end``.

    Element ``i`` of each array describes day ``start + N + i``.  A player's
    array length is fixed by the parameters, not by the data.
    """
    first_day = _date(start) + dt.timedelta(days=n_days)
    dense = densify_calendar(pa, role, start, end, counters=("pa", "woba_milli"))
    order = Window.partitionBy(role).orderBy(F.unix_date("day"))
    recent = order.rangeBetween(Window.unboundedPreceding, -1)
    old = order.rangeBetween(Window.unboundedPreceding, -(n_days + 1))

    def windowed(c: str) -> Column:
        return F.coalesce(F.sum(c).over(recent), F.lit(0)) - F.coalesce(F.sum(c).over(old), F.lit(0))

    sums = dense.select(role, "day", windowed("pa").alias("t_pa"), windowed("woba_milli").alias("t_w"))
    daily_vals = sums.filter(F.col("day") >= F.lit(first_day)).select(
        role,
        F.struct(
            F.col("day"),
            F.col("t_pa").cast("double").alias("pa"),
            _ratio(F.col("t_w") / F.lit(1e3), F.col("t_pa")).alias("woba"),
        ).alias("v"),
    )
    packed = daily_vals.groupBy(role).agg(F.array_sort(F.collect_list("v")).alias("vs"))
    return packed.select(
        role,
        F.lit(first_day).alias("first_day"),
        F.transform("vs", lambda x: x["pa"]).alias("pa_series"),
        F.transform("vs", lambda x: x["woba"]).alias("woba_series"),
    )


def needed_stats(stats: Iterable[str]) -> list[str]:
    """Player-day stats needed to serve ``stats`` (platoon stats need both sides)."""
    need: list[str] = []
    for stat in stats:
        parts = {"ppa": ["pa_vs_l", "pa_vs_r"], "pwoba": ["woba_vs_l", "woba_vs_r"]}.get(stat, [stat])
        need += [p for p in parts if p not in need]
    return need


def player_day_features(
    daily: DataFrame,
    probe_keys: DataFrame | None,
    role: str,
    windows: Mapping[int, tuple[str, ...]],
    start: str | dt.date,
) -> DataFrame:
    """Trailing stats per (player, day) for the fitted days and any probe days.

    ``daily`` is the fitted rollup (the state); ``probe_keys`` holds distinct
    ``(<role>, game_date)`` pairs to score, fitted or not.  Probe keys join the
    rollup as zero rows, so unseen days (and days after the fitted range) get
    the window over the fitted history, and unknown players get zeros.  Columns
    are named ``<N>d_<stat>``, including the platoon parts scoring picks from.

    The union and all windows share one shuffle by player; removing the
    duplicate (player, day) rows afterwards needs no further shuffle, because
    the data is already clustered by player.
    """
    rows = daily
    if probe_keys is not None:
        rows = rows.unionByName(_zero_rows(probe_keys, daily, role))
    needed = {n_days: needed_stats(stats) for n_days, stats in windows.items()}
    sums = window_sums(rows, role, needed)
    out_cols = []
    for n_days, names in needed.items():
        cols = stat_columns(start, n_days, f"t{n_days}_", names)
        out_cols += [cols[name].alias(f"{n_days}d_{name}") for name in names]
    return sums.select(role, "game_date", *out_cols).dropDuplicates([role, "game_date"])


def attach_rolling_features(
    rows: DataFrame,
    daily: DataFrame,
    role: str = "batter",
    windows: Mapping[int, tuple[str, ...]] | None = None,
    start: str | dt.date = "2016-01-01",
    name_prefix: str | None = None,
    fitted_range: tuple[str | dt.date, str | dt.date] | None = None,
) -> DataFrame:
    """Give each row (a PA or a scoring request) its player's trailing stats as of its day.

    ``rows`` need ``<role>``, ``game_date`` and the opposing-hand column; the
    platoon stats ``ppa``/``pwoba`` read the side of that hand ('R' only for
    exactly 'R', anything else reads 'L').  Adds ``<prefix><N>d_<stat>``
    columns; the prefix defaults to ``<role>_``.  Row count is unchanged.

    The per-day stats are re-partitioned on the full join key, so the large
    side is spread by (player, day) and a popular player never lands in one
    task; AQE turns the join into a broadcast when the stats are small.

    ``fitted_range=(start, end)`` says that ``rows`` are PAs of the history
    the rollup was fitted on: every (player, day) within the range is then
    already a rollup row, so only days outside it are added as probes, which
    saves a distinct over all rows and keeps the window input to the rollup.
    """
    windows = dict(windows or {365: FULL_STATS})
    prefix = f"{role}_" if name_prefix is None else name_prefix
    probes = rows
    if fitted_range is not None:
        lo, hi = (_date(d) for d in fitted_range)
        probes = rows.filter((F.col("game_date") < F.lit(lo)) | (F.col("game_date") > F.lit(hi)))
    keys = probes.select(role, "game_date").distinct()
    feats = player_day_features(daily, keys, role, windows, start).repartition(role, "game_date")
    joined = rows.join(feats, [role, "game_date"], "left")
    return joined.select(*[F.col(c) for c in rows.columns], *served_stats(role, windows, prefix))


def served_stats(role: str, windows: Mapping[int, tuple[str, ...]], prefix: str) -> list[Column]:
    """``<prefix><N>d_<stat>`` from joined player-day stats: 0 without history, platoon stats by the row's hand."""
    hand = OPPOSING_HAND[role]
    out_cols = []
    for n_days, stats in windows.items():
        src = f"{n_days}d_"
        for stat in stats:
            if stat in ("ppa", "pwoba"):
                base = "pa_vs" if stat == "ppa" else "woba_vs"
                # Only an exact 'R' reads the right-handed side; anything else reads 'L'.
                value = f"CASE WHEN `{hand}` = 'R' THEN `{src}{base}_r` ELSE `{src}{base}_l` END"
            else:
                value = f"`{src}{stat}`"
            zero = "CAST(0 AS BIGINT)" if stat in ("pa", "ppa") else "0D"
            out_cols.append(F.expr(f"coalesce({value}, {zero})").alias(f"{prefix}{n_days}d_{stat}"))
    return out_cols
