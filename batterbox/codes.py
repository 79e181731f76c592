"""Code tables of the outcome model.

These values define the model's vocabulary and must stay as they are for the
features and labels to mean what downstream users expect.
"""

from __future__ import annotations

# Raw outcome name on the last pitch of a plate appearance -> outcome code.
# Matching is exact: case and spaces count.  Names absent here (for example
# intent_walk) and the two names listed in DROPPED_EVENTS remove the row.
EVENT_CODES: dict[str, str] = {
    "single": "s",
    "double": "d",
    "triple": "t",
    "home_run": "hr",
    "walk": "w",
    "strikeout": "so",
    "strikeout_double_play": "so",
    "field_out": "fo",
    "force_out": "fo",
    "fielders_choice_out": "fo",
    "grounded_into_double_play": "dp",
    "double_play": "dp",
    "field_error": "e",
    "catcher_interf": "e",
    "fielders_choice": "fc",
    "hit_by_pitch": "hbp",
    "sac_fly": "sf",
    "sac_bunt": "sh",
    "triple_play": "tp",
}

# Raw outcome names that are known to the extract but deliberately dropped.
DROPPED_EVENTS: tuple[str, ...] = ("caught_stealing_2b", "pickoff_1b")

# Outcome codes in the model's label order: label i is LABELS[i].
LABELS: tuple[str, ...] = (
    "s", "d", "t", "hr", "w", "so", "fo", "dp", "e", "fc", "hbp", "sf", "sh", "tp",
)

# Linear weights of weighted on-base average (wOBA), the same for all seasons.
# Every other code weighs 0.
WOBA_WEIGHTS: dict[str, float] = {
    "w": 0.702,
    "hbp": 0.733,
    "s": 0.892,
    "d": 1.261,
    "t": 1.593,
    "hr": 2.039,
}

# The same weights in integer thousandths.  Sums are taken in integers and
# divided by 1000 once, so they do not depend on summation order.
WOBA_WEIGHTS_MILLI: dict[str, int] = {code: round(w * 1000) for code, w in WOBA_WEIGHTS.items()}

# Trailing-window stat name -> outcome code whose rate it is.
RATE_STATS: dict[str, str] = {
    "1b": "s",
    "2b": "d",
    "3b": "t",
    "hr": "hr",
    "bb": "w",
    "so": "so",
    "dp": "dp",
    "fo": "fo",
    "hbp": "hbp",
    "sf": "sf",
    "sh": "sh",
}

# Head-to-head rates: stat name -> code.
MATCHUP_RATE_STATS: dict[str, str] = {"1b": "s", "2b": "d", "hr": "hr", "bb": "w", "so": "so"}

# A pair keeps its head-to-head state only with at least one PA among each set.
MATCHUP_RATE_EVENTS: tuple[str, ...] = ("s", "d", "hr", "w", "so")
MATCHUP_WOBA_EVENTS: tuple[str, ...] = ("w", "hbp", "s", "d", "t", "hr")

# Smoothing constant added to trailing-window denominators.
EPSILON = 1e-7

# Park-factor stats: JSON stat key -> (record field, output suffix).
PARK_STATS: dict[str, tuple[str, str]] = {
    "1B": ("index_1b", "1b"),
    "2B": ("index_2b", "2b"),
    "3B": ("index_3b", "3b"),
    "HR": ("index_hr", "hr"),
    "BB": ("index_bb", "bb"),
}

# Value given to a park factor that the page does not list.
PARK_DEFAULT = 100

# Known source errors on the park pages: (year, venue) -> (club, team).
PARK_OVERRIDES: dict[tuple[int, str], tuple[str, str]] = {
    (2020, "Lakeshore Dome"): ("Herons", "HER"),
}

# Marker team for park records whose club is not in the club table.
UNKNOWN_TEAM = "INVESTIGATE"
