"""Column expressions: outcome codes, weights, encodings and date parsing.

All are built-in Spark expressions (literal maps and ``CASE`` chains), so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from itertools import chain
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from batterbox.codes import EVENT_CODES, LABELS, WOBA_WEIGHTS, WOBA_WEIGHTS_MILLI

DATE_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: Mapping) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def event_code(c: str | Column = "events", codes: Mapping[str, str] = EVENT_CODES) -> Column:
    """Raw outcome name -> outcome code by exact match; null when unlisted or null."""
    return F.try_element_at(_literal_map(codes), _col(c))


def woba_weight(c: str | Column = "events", weights: Mapping[str, float] = WOBA_WEIGHTS) -> Column:
    """Outcome code -> linear weight; 0 for every other code."""
    return F.coalesce(F.try_element_at(_literal_map(weights), _col(c)), F.lit(0.0))


def woba_weight_milli(
    c: str | Column = "events", weights: Mapping[str, int] = WOBA_WEIGHTS_MILLI
) -> Column:
    """Outcome code -> linear weight in integer thousandths; 0 for other codes."""
    return F.coalesce(F.try_element_at(_literal_map(weights), _col(c)), F.lit(0))


def label_index(c: str | Column = "events", labels: tuple[str, ...] = LABELS) -> Column:
    """Outcome code -> 0-based class index; an unknown code fails the job."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), _col(c))
    return F.when(pos > 0, (pos - 1).cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("unknown outcome code: "), F.coalesce(_col(c), F.lit("NULL"))))
    )


def occupied(c: str | Column) -> Column:
    """1 when a base's runner id is set and not 0, else 0 (null means empty)."""
    return F.when(F.coalesce(_col(c), F.lit(0)) != 0, 1).otherwise(0)


def hand_flag(c: str | Column, one: str = "R", zero: str = "L") -> Column:
    """1 for exactly ``one``, 0 for exactly ``zero``, null for anything else."""
    col = _col(c)
    return F.when(col == one, 1).when(col == zero, 0).otherwise(F.lit(None).cast("int"))


def side_of(c: str | Column) -> Column:
    """Platoon side read for an opposing hand: 'R' only for exactly 'R', else 'L'."""
    return F.when(_col(c) == "R", F.lit("R")).otherwise(F.lit("L"))


def parse_date(c: str | Column = "game_date") -> Column:
    """``yyyy-MM-dd`` text -> date; null for text that is not a valid date."""
    return F.try_to_date(_col(c), DATE_FORMAT)
