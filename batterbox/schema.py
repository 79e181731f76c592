"""Declared schemas at every boundary of the library."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def struct_of(ddl: str) -> T.StructType:
    """A nullable struct from ``name type, name type, ...`` with simple type names."""
    fields = []
    for part in ddl.replace("\n", " ").split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)

# Landed raw pitch extract, one row per pitch.  Reading with this schema keeps
# the scan independent of inference and lets Parquet prune to the used columns.
RAW_PITCH_DDL = """
pitch_type string, game_date string, release_speed double, player_name string,
batter bigint, pitcher bigint, events string, description string, des string,
game_type string, stand string, p_throws string, home_team string, away_team string,
type string, bb_type string, zone double, balls int, strikes int, game_year int,
plate_x double, plate_z double, on_3b double, on_2b double, on_1b double,
outs_when_up int, inning int, inning_topbot string, fielder_2 bigint,
hit_distance_sc double, launch_speed double, launch_angle double, game_pk bigint,
at_bat_number int, pitch_number int, pitch_name string, bat_score int, fld_score int,
release_pos_x double, release_pos_z double, release_pos_y double, pfx_x double,
pfx_z double, vx0 double, vy0 double, vz0 double, ax double, ay double, az double,
sz_top double, sz_bot double, effective_speed double, release_spin_rate double,
release_extension double, spin_axis double, hc_x double, hc_y double,
estimated_ba_using_speedangle double, delta_run_exp double, season int, team string,
fetched_at timestamp
"""

RAW_PITCH_SCHEMA: T.StructType = struct_of(RAW_PITCH_DDL)

# Identity of one pitch across re-landed versions.
PITCH_KEY: tuple[str, ...] = ("game_pk", "at_bat_number", "pitch_number")

# The 23 raw columns the plate-appearance table is built from, in model order.
PA_RAW_COLUMNS: tuple[str, ...] = (
    "game_date", "batter", "pitcher", "events", "description", "game_type", "stand",
    "p_throws", "home_team", "away_team", "game_year", "on_3b", "on_2b", "on_1b",
    "outs_when_up", "inning", "inning_topbot", "launch_speed", "at_bat_number",
    "pitch_number", "game_pk", "bat_score", "fld_score",
)

RUNNER_COLUMNS: tuple[str, ...] = ("on_1b", "on_2b", "on_3b")

# Plate-appearance table: pa_id plus the 23 columns, typed.
PA_DDL = """
pa_id bigint, game_date date, batter bigint, pitcher bigint, events string,
description string, game_type string, stand string, p_throws string, home_team string,
away_team string, game_year int, on_3b bigint, on_2b bigint, on_1b bigint,
outs_when_up int, inning int, inning_topbot string, launch_speed double,
at_bat_number int, pitch_number int, game_pk bigint, bat_score int, fld_score int
"""

PA_SCHEMA: T.StructType = struct_of(PA_DDL)
PA_COLUMNS: tuple[str, ...] = tuple(f.name for f in PA_SCHEMA.fields)

# Scoring requests: the game state of a plate appearance before it happens.
REQUEST_DDL = """
request_id bigint, requested_at timestamp, game_date date, batter bigint, pitcher bigint,
stand string, p_throws string, home_team string, away_team string, game_year int,
inning int, inning_topbot string, outs_when_up int, on_1b double, on_2b double,
on_3b double, bat_score int, fld_score int
"""

REQUEST_SCHEMA: T.StructType = struct_of(REQUEST_DDL)
