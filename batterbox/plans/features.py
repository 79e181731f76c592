"""The feature matrix: every feature group of a PA, warm-up trimmed, with its label.

Groups, in column order (72 features by default):

* game state (10): outs, inning, three base flags, net score, days since
  opening day, batter side, pitcher hand, inning half;
* batter 365 days (17) and pitcher 365 days (17): PA, eleven outcome rates,
  wOBA, max and mean exit velocity, platoon wOBA and PA;
* batter 30 days (8) and pitcher 30 days (8): PA, six rates, wOBA;
* head-to-head (7): five rates, PA, wOBA;
* ballpark (5): the home park's five indexes.

Plan: one shuffle per role joins that role's per-day stats (both window lengths
from one window operator), one shuffle joins the head-to-head state, and the
row-wise game state and the small park-factor join come last, so the shuffled
rows stay narrow.  The warm-up year is trimmed after the windows, so kept rows still
see the history before them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batterbox.functions import label_index
from batterbox.operators import game_state as gs
from batterbox.operators import matchup as mu
from batterbox.operators import parks
from batterbox.operators import rolling

ROLE_WINDOWS: dict[str, dict[int, tuple[str, ...]]] = {
    "batter": {365: rolling.FULL_STATS, 30: rolling.SHORT_STATS},
    "pitcher": {365: rolling.FULL_STATS, 30: rolling.SHORT_STATS},
}

GROUPS: tuple[str, ...] = (
    "game_state", "batter_365d", "pitcher_365d", "batter_30d", "pitcher_30d", "h2h", "park",
)

_CARRIED = (
    "pa_id", "game_date", "batter", "pitcher", "events", "stand", "p_throws", "home_team",
    "game_year", "on_1b", "on_2b", "on_3b", "outs_when_up", "inning", "inning_topbot",
    "bat_score", "fld_score",
)


def feature_columns(groups: Sequence[str] = GROUPS) -> list[str]:
    """Feature column names of the chosen groups, in model order."""
    cols: list[str] = []
    for g in groups:
        if g == "game_state":
            cols += list(gs.GAME_STATE_COLUMNS)
        elif g == "h2h":
            cols += list(mu.H2H_FEATURES)
        elif g == "park":
            cols += [f"park_{c[2:]}" for c in parks.FACTOR_COLUMNS]
        else:
            role, window = g.split("_")
            n_days = int(window[:-1])
            cols += [f"{role}_{n_days}d_{s}" for s in ROLE_WINDOWS[role][n_days]]
    return cols


def _windows_for(role: str, groups: Sequence[str]) -> dict[int, tuple[str, ...]]:
    return {n: stats for n, stats in ROLE_WINDOWS[role].items() if f"{role}_{n}d" in groups}


def add_features(
    rows: DataFrame,
    history: DataFrame,
    calendar: DataFrame,
    park_table: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    groups: Sequence[str] = GROUPS,
    point_in_time: bool = False,
    keep_all_pairs: bool = False,
    park_missing: str | int = "raise",
    matchup_state: DataFrame | None = None,
    daily_states: Mapping[str, DataFrame] | None = None,
    rows_are_history: bool = False,
) -> DataFrame:
    """Add the chosen feature groups to ``rows`` (PAs or scoring requests).

    ``history`` is the PA table the stats are fitted on.  ``rows`` need the
    game-state columns, ``batter``, ``pitcher``, ``game_date``, ``stand``,
    ``p_throws``, ``home_team`` and ``game_year``.  Fitted states can be passed
    in (``daily_states`` by role, ``matchup_state``) to score with saved state.
    ``rows_are_history=True`` says ``rows`` are the history's own PAs, which
    lets the window step skip probing days it has already fitted.
    """
    out = rows
    for role in ("batter", "pitcher"):
        windows = _windows_for(role, groups)
        if windows:
            daily = (daily_states or {}).get(role)
            if daily is None:
                daily = rolling.daily_rollup(history, role, start, end)
            fitted = (start, end) if rows_are_history and daily_states is None else None
            out = rolling.attach_rolling_features(out, daily, role, windows, start, fitted_range=fitted)
    if "h2h" in groups:
        if point_in_time:
            out = mu.point_in_time_matchup_features(history, out)
        else:
            state = matchup_state if matchup_state is not None else mu.fit_matchup_state(history, keep_all_pairs)
            out = mu.attach_matchup_features(out, state)
    if "game_state" in groups:
        others = tuple(c for c in out.columns if c not in gs.GAME_STATE_COLUMNS)
        out = gs.game_state_features(out, calendar, keep=others)
    if "park" in groups:
        out = parks.attach_park_factors(out, park_table, park_missing)
    return out


def feature_matrix(
    pa: DataFrame,
    calendar: DataFrame,
    park_table: DataFrame,
    start: str | dt.date = "2016-01-01",
    end: str | dt.date = "2023-12-31",
    warmup_days: int = 365,
    groups: Sequence[str] = GROUPS,
    point_in_time: bool = False,
    keep_all_pairs: bool = False,
    park_missing: str | int = "raise",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``pa_id``, the columns of ``keep``, the features of ``groups`` in model order, and the 0-13 ``label``.

    Rows dated before ``start + warmup_days`` are dropped after the features
    are computed.  ``point_in_time=True`` gives leakage-free head-to-head
    features; the default reproduces the all-time state, which includes each
    row's own outcome.
    """
    start_d = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    rows = pa.select(*_CARRIED)
    feats = add_features(
        rows, pa, calendar, park_table, start, end, groups, point_in_time, keep_all_pairs, park_missing,
        rows_are_history=True,
    )
    kept = feats.filter(F.col("game_date") >= F.lit(start_d + dt.timedelta(days=warmup_days)))
    return kept.select("pa_id", *keep, *feature_columns(groups), label_index("events").alias("label"))
