"""Column expressions shared by the operators."""

from batterbox.functions.columns import (
    event_code,
    hand_flag,
    label_index,
    occupied,
    parse_date,
    side_of,
    woba_weight,
    woba_weight_milli,
)

__all__ = [
    "event_code",
    "hand_flag",
    "label_index",
    "occupied",
    "parse_date",
    "side_of",
    "woba_weight",
    "woba_weight_milli",
]
