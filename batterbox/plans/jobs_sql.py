"""Reference SQL (DuckDB dialect) for the jobs in :mod:`batterbox.plans.jobs`.

Each constant states, over the input tables registered as views under their
names, what one job returns.  The rolling and head-to-head statements are
written as brute-force range joins rather than windows, so they check the
window plans independently.  Weight sums use integer thousandths and the same
division order as the jobs.
"""

from __future__ import annotations

import datetime as dt

from batterbox.codes import (
    EVENT_CODES, LABELS, MATCHUP_RATE_EVENTS, MATCHUP_RATE_STATS, MATCHUP_WOBA_EVENTS,
    RATE_STATS, WOBA_WEIGHTS, WOBA_WEIGHTS_MILLI,
)
from batterbox.schema import PA_RAW_COLUMNS, RAW_PITCH_SCHEMA

_CODE_VALUES = ", ".join(f"('{raw}', '{code}')" for raw, code in EVENT_CODES.items())
_LABEL_LIST = "[" + ", ".join(f"'{c}'" for c in LABELS) + "]"


def _weight_milli(col: str = "events") -> str:
    whens = " ".join(f"WHEN '{c}' THEN {m}" for c, m in WOBA_WEIGHTS_MILLI.items())
    return f"(CASE {col} {whens} ELSE 0 END)"


def _weight(col: str = "events") -> str:
    whens = " ".join(f"WHEN '{c}' THEN {w!r}" for c, w in WOBA_WEIGHTS.items())
    return f"(CASE {col} {whens} ELSE 0.0 END)"


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


_START = dt.date(2016, 1, 1)
_END = dt.date(2023, 12, 31)

LATEST_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY fetched_at DESC) AS rn
    FROM pitches
) WHERE rn = 1
"""

PLATE_APPEARANCES_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL}),
code_map(raw_name, code) AS (VALUES {_CODE_VALUES})
SELECT (l.game_pk * 1000 + l.at_bat_number) * 100 + l.pitch_number AS pa_id,
       CAST(try_strptime(l.game_date, '%Y-%m-%d') AS DATE) AS game_date,
       l.batter, l.pitcher, m.code AS events, l.description, l.game_type, l.stand, l.p_throws,
       l.home_team, l.away_team, l.game_year,
       CAST(coalesce(trunc(l.on_3b), 0) AS BIGINT) AS on_3b,
       CAST(coalesce(trunc(l.on_2b), 0) AS BIGINT) AS on_2b,
       CAST(coalesce(trunc(l.on_1b), 0) AS BIGINT) AS on_1b,
       l.outs_when_up, l.inning, l.inning_topbot, l.launch_speed, l.at_bat_number,
       l.pitch_number, l.game_pk, l.bat_score, l.fld_score
FROM latest l JOIN code_map m ON l.events = m.raw_name
WHERE try_strptime(l.game_date, '%Y-%m-%d') IS NOT NULL
"""

PLATE_APPEARANCES_WITH_FETCHED_AT_SQL = PLATE_APPEARANCES_SQL.replace(
    "l.bat_score, l.fld_score\n", "l.bat_score, l.fld_score, l.fetched_at\n"
)


def _over_pa(select: str) -> str:
    return f"WITH pa AS ({PLATE_APPEARANCES_SQL})\n{select}"


PROJECT_PA_COLUMNS_SQL = f"SELECT {', '.join(PA_RAW_COLUMNS)} FROM pitches"

FILTER_TERMINAL_PITCHES_SQL = """
SELECT game_pk, at_bat_number, pitch_number, fetched_at, events FROM pitches WHERE events IS NOT NULL
"""

NORMALIZE_EVENTS_SQL = f"""
WITH code_map(raw_name, code) AS (VALUES {_CODE_VALUES})
SELECT p.game_pk, p.at_bat_number, p.pitch_number, p.fetched_at, m.code AS events
FROM pitches p JOIN code_map m ON p.events = m.raw_name
"""

FILL_AND_CAST_IDS_SQL = """
SELECT game_pk, at_bat_number, pitch_number, fetched_at, batter, pitcher,
       CAST(coalesce(trunc(on_1b), 0) AS BIGINT) AS on_1b,
       CAST(coalesce(trunc(on_2b), 0) AS BIGINT) AS on_2b,
       CAST(coalesce(trunc(on_3b), 0) AS BIGINT) AS on_3b
FROM pitches
"""

LATEST_PITCH_VERSIONS_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL}),
counts AS (
    SELECT game_pk, at_bat_number, pitch_number, count(*) AS n_rows,
           count(DISTINCT fetched_at) AS n_versions
    FROM pitches GROUP BY ALL)
SELECT l.game_pk, l.at_bat_number, l.pitch_number, l.fetched_at, l.events, l.launch_speed,
       c.n_rows, c.n_versions
FROM latest l JOIN counts c USING (game_pk, at_bat_number, pitch_number)
"""

VALIDATE_RAW_PITCHES_SQL = f"""
SELECT game_pk, at_bat_number, pitch_number, fetched_at, events, reason FROM (
    SELECT *, CASE
        WHEN try_strptime(game_date, '%Y-%m-%d') IS NULL THEN 'bad_date'
        WHEN batter IS NULL OR pitcher IS NULL OR game_pk IS NULL OR at_bat_number IS NULL
             OR pitch_number IS NULL THEN 'missing_key'
        WHEN events IS NOT NULL AND events NOT IN {_in(list(EVENT_CODES) + ['caught_stealing_2b', 'pickoff_1b'])}
             THEN 'unknown_event'
    END AS reason FROM pitches
) WHERE reason IS NOT NULL
"""

VALUE_COUNTS_SQL = "SELECT events, count(*) AS n FROM pitches GROUP BY events"

_SPARK_TYPE_NAMES = {"StringType": "string", "DoubleType": "double", "LongType": "bigint",
                     "IntegerType": "int", "TimestampType": "timestamp"}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, '{_SPARK_TYPE_NAMES[type(f.dataType).__name__]}' AS data_type, "
    f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS null_count, count(*) AS row_count FROM pitches"
    for f in RAW_PITCH_SCHEMA.fields
)

GROUPED_MEAN_MEDIAN_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL})
SELECT pitcher, avg(release_speed) AS mean_release_speed, median(launch_speed) AS median_launch_speed
FROM latest GROUP BY pitcher
"""

PARSE_GAME_DATE_SQL = """
SELECT game_date AS game_date_text,
       CAST(try_strptime(game_date, '%Y-%m-%d') AS DATE) AS game_date,
       strftime(CAST(try_strptime(game_date, '%Y-%m-%d') AS DATE), '%Y-%m-%d') AS formatted
FROM (SELECT DISTINCT game_date FROM pitches)
"""

APPROX_DISTINCT_PLAYERS_EXACT_SQL = """
SELECT game_year, count(DISTINCT batter) AS batters_approx, count(DISTINCT pitcher) AS pitchers_approx
FROM pitches GROUP BY game_year
"""

PASSTHROUGH_COLUMNS_SQL = _over_pa("SELECT pa_id, game_date, outs_when_up, inning FROM pa")

TRIM_WARMUP_SQL = _over_pa(
    "SELECT pa_id, batter, pitcher, events FROM pa WHERE game_date >= DATE '2016-12-31'"
)

ENCODE_LABEL_SQL = _over_pa(
    f"SELECT pa_id, CAST(list_position({_LABEL_LIST}, events) - 1 AS INTEGER) AS label FROM pa"
)

_NEWEST_FIRST = (
    "row_number() OVER (ORDER BY game_date DESC, game_pk DESC, at_bat_number DESC, "
    "pitch_number DESC, pa_id DESC)"
)

SORT_NEWEST_FIRST_SQL = _over_pa(
    f"SELECT pa_id, {_NEWEST_FIRST} AS rank, game_date, game_pk, at_bat_number, pitch_number FROM pa"
)

LATEST_ROWS_SQL = _over_pa(
    f"SELECT * FROM (SELECT pa_id, {_NEWEST_FIRST} AS rank, game_date, batter, pitcher, events FROM pa)"
    " WHERE rank <= 20"
)

BASE_OCCUPANCY_SQL = _over_pa(
    "SELECT pa_id, "
    + ", ".join(f"CASE WHEN coalesce({c}, 0) <> 0 THEN 1 ELSE 0 END AS {c}" for c in ("on_1b", "on_2b", "on_3b"))
    + " FROM pa"
)

NET_SCORE_SQL = _over_pa("SELECT pa_id, bat_score - fld_score AS net_score FROM pa")

DAYS_SINCE_SEASON_START_SQL = _over_pa(
    "SELECT pa.pa_id, CAST(pa.game_date - c.opening_day AS INTEGER) AS days_since_start "
    "FROM pa LEFT JOIN season_calendar c ON year(pa.game_date) = c.season"
)


def _flag(col: str, one: str, zero: str) -> str:
    return f"CASE WHEN {col} = '{one}' THEN 1 WHEN {col} = '{zero}' THEN 0 END"


ENCODE_HANDEDNESS_SQL = _over_pa(
    f"SELECT pa_id, {_flag('stand', 'R', 'L')} AS batter_stand, "
    f"{_flag('p_throws', 'R', 'L')} AS pitcher_throws FROM pa"
)

ENCODE_INNING_HALF_SQL = _over_pa(f"SELECT pa_id, {_flag('inning_topbot', 'Top', 'Bot')} AS topbot FROM pa")

WOBA_WEIGHT_SQL = _over_pa(f"SELECT pa_id, {_weight()} AS woba_weight FROM pa")

SCALE_BY_MEAN_SQL = _over_pa("SELECT pa_id, launch_speed / 90.0 AS launch_speed_scaled FROM pa")

GAME_STATE_FEATURES_SQL = _over_pa(
    "SELECT pa.pa_id, pa.outs_when_up, pa.inning, "
    + ", ".join(f"CASE WHEN coalesce(pa.{c}, 0) <> 0 THEN 1 ELSE 0 END AS {c}" for c in ("on_1b", "on_2b", "on_3b"))
    + ", pa.bat_score - pa.fld_score AS net_score, "
    "CAST(pa.game_date - c.opening_day AS INTEGER) AS days_since_start, "
    f"{_flag('pa.stand', 'R', 'L')} AS batter_stand, {_flag('pa.p_throws', 'R', 'L')} AS pitcher_throws, "
    f"{_flag('pa.inning_topbot', 'Top', 'Bot')} AS topbot "
    "FROM pa LEFT JOIN season_calendar c ON year(pa.game_date) = c.season"
)

_COUNT_CODES = ", ".join(f"count(*) FILTER (WHERE events = '{c}') AS n_{c}" for c in LABELS)

PLAYER_DAILY_ROLLUP_SQL = _over_pa(f"""
SELECT batter, game_date, count(*) AS pa, {_COUNT_CODES},
       CAST(sum({_weight_milli()}) AS BIGINT) / 1e3 AS woba_sum,
       coalesce(sum(launch_speed), 0.0) AS ev_sum, count(launch_speed) AS ev_n,
       max(launch_speed) AS ev_max,
       count(*) FILTER (WHERE p_throws = 'L') AS pa_vs_l,
       CAST(coalesce(sum({_weight_milli()}) FILTER (WHERE p_throws = 'L'), 0) AS BIGINT) / 1e3 AS woba_vs_l,
       count(*) FILTER (WHERE p_throws = 'R') AS pa_vs_r,
       CAST(coalesce(sum({_weight_milli()}) FILTER (WHERE p_throws = 'R'), 0) AS BIGINT) / 1e3 AS woba_vs_r
FROM pa GROUP BY batter, game_date
""")

_PAIR_COUNTS = (
    "count(*) AS pa, "
    + ", ".join(f"count(*) FILTER (WHERE events = '{c}') AS n_{c}" for c in MATCHUP_RATE_STATS.values())
    + f", CAST(sum({_weight_milli()}) AS BIGINT) AS woba_milli, "
    f"bool_or(events IN {_in(MATCHUP_RATE_EVENTS)}) AS has_rate, "
    f"bool_or(events IN {_in(MATCHUP_WOBA_EVENTS)}) AS has_woba"
)
_PAIR_RATES = ", ".join(f"n_{c} / pa AS r_{s}" for s, c in MATCHUP_RATE_STATS.items())

MATCHUP_PA_SQL = _over_pa("SELECT batter, pitcher, count(*) AS pa FROM pa GROUP BY batter, pitcher")

MATCHUP_EVENT_RATES_SQL = _over_pa(
    f"SELECT batter, pitcher, pa, {_PAIR_RATES} FROM (SELECT batter, pitcher, {_PAIR_COUNTS} "
    "FROM pa GROUP BY batter, pitcher)"
)

MATCHUP_WOBA_SQL = _over_pa(
    f"SELECT batter, pitcher, pa, (woba_milli / 1e3) / pa AS woba FROM (SELECT batter, pitcher, {_PAIR_COUNTS} "
    "FROM pa GROUP BY batter, pitcher)"
)

_STATE = (
    f"SELECT batter, pitcher, pa, {_PAIR_RATES}, (woba_milli / 1e3) / pa AS woba FROM "
    f"(SELECT batter, pitcher, {_PAIR_COUNTS} FROM pa GROUP BY batter, pitcher) WHERE has_rate AND has_woba"
)

FIT_MATCHUP_STATE_SQL = _over_pa(_STATE)

ATTACH_MATCHUP_FEATURES_SQL = _over_pa(f"""
SELECT pa.pa_id,
       coalesce(s.r_1b, 0.0) AS h2h_1b, coalesce(s.r_2b, 0.0) AS h2h_2b, coalesce(s.r_hr, 0.0) AS h2h_hr,
       coalesce(s.r_bb, 0.0) AS h2h_bb, coalesce(s.r_so, 0.0) AS h2h_so,
       coalesce(s.pa, 0) AS h2h_pa, coalesce(s.woba, 0.0) AS h2h_woba
FROM pa LEFT JOIN ({_STATE}) s USING (batter, pitcher)
""")

POINT_IN_TIME_MATCHUP_FEATURES_SQL = _over_pa(f"""
SELECT r.pa_id,
       {", ".join(f"CASE WHEN count(e.pa_id) > 0 THEN count(e.pa_id) FILTER (WHERE e.events = '{c}') / count(e.pa_id) ELSE 0.0 END AS h2h_{s}" for s, c in MATCHUP_RATE_STATS.items())},
       count(e.pa_id) AS h2h_pa,
       CASE WHEN count(e.pa_id) > 0
            THEN (CAST(sum({_weight_milli('e.events')}) AS BIGINT) / 1e3) / count(e.pa_id) ELSE 0.0 END AS h2h_woba
FROM pa r LEFT JOIN pa e
  ON e.batter = r.batter AND e.pitcher = r.pitcher AND e.game_date < r.game_date
GROUP BY r.pa_id
""")


def _window_rows(role: str, n_days: int, probes: str, probe_day: str, probe_hand: str | None) -> str:
    """Brute-force trailing sums for probe rows ``probes`` (aliased r) over the PA set."""
    hand = {"batter": "p_throws", "pitcher": "stand"}[role]
    wm = _weight_milli("e.events")
    counts = ", ".join(f"count(e.pa_id) FILTER (WHERE e.events = '{c}') AS n_{c}" for c in LABELS)
    return f"""
SELECT r.*, count(e.pa_id) AS t_pa, {counts},
       coalesce(CAST(sum({wm}) AS BIGINT), 0) AS t_wm,
       coalesce(sum(e.launch_speed), 0.0) AS t_ev_sum, count(e.launch_speed) AS t_ev_n,
       max(e.launch_speed) AS t_ev_max,
       count(e.pa_id) FILTER (WHERE e.{hand} = 'L') AS t_pa_l,
       count(e.pa_id) FILTER (WHERE e.{hand} = 'R') AS t_pa_r,
       coalesce(CAST(sum({wm}) FILTER (WHERE e.{hand} = 'L') AS BIGINT), 0) AS t_wm_l,
       coalesce(CAST(sum({wm}) FILTER (WHERE e.{hand} = 'R') AS BIGINT), 0) AS t_wm_r
FROM ({probes}) r LEFT JOIN pa e
  ON e.{role} = r.{role}
 AND e.game_date BETWEEN r.{probe_day} - {n_days} AND r.{probe_day} - 1
 AND e.game_date BETWEEN DATE '{_START}' AND DATE '{_END}'
GROUP BY ALL
"""


def _stat_exprs(n_days: int, day: str) -> dict[str, str]:
    first = _START + dt.timedelta(days=n_days)
    live = f"{day} >= DATE '{first}'"
    exprs = {"pa": "t_pa"}
    for s, c in RATE_STATS.items():
        exprs[f"r_{s}"] = f"n_{c} / (t_pa + 1e-7)"
    exprs["woba"] = "(t_wm / 1e3) / (t_pa + 1e-7)"
    exprs["mev"] = "coalesce(t_ev_max, 0.0)"
    exprs["aev"] = "t_ev_sum / (t_ev_n + 1e-7)"
    exprs["pa_vs_l"] = "t_pa_l"
    exprs["pa_vs_r"] = "t_pa_r"
    exprs["woba_vs_l"] = "(t_wm_l / 1e3) / (t_pa_l + 1e-7)"
    exprs["woba_vs_r"] = "(t_wm_r / 1e3) / (t_pa_r + 1e-7)"
    zero = {"pa": "0", "pa_vs_l": "0", "pa_vs_r": "0"}
    return {k: f"CASE WHEN {live} THEN {v} ELSE {zero.get(k, '0.0')} END" for k, v in exprs.items()}


def rolling_stats_sql(role: str, n_days: int, stats: list[str]) -> str:
    """Trailing stats per (player, day played) for days in ``[start + N, end]``."""
    first = _START + dt.timedelta(days=n_days)
    probes = (
        f"SELECT DISTINCT {role}, game_date AS day FROM pa "
        f"WHERE game_date BETWEEN DATE '{first}' AND DATE '{_END}'"
    )
    exprs = _stat_exprs(n_days, "day")
    cols = ", ".join(f"{exprs[s]} AS {s}" for s in stats)
    return _over_pa(f"SELECT {role}, day, {cols} FROM ({_window_rows(role, n_days, probes, 'day', None)})")


ROLLING_PA_SQL = rolling_stats_sql("batter", 365, ["pa"])
ROLLING_EVENT_RATES_SQL = rolling_stats_sql("pitcher", 365, [f"r_{s}" for s in RATE_STATS])
ROLLING_WOBA_SQL = rolling_stats_sql("batter", 30, ["woba"])
ROLLING_MAX_EV_SQL = rolling_stats_sql("batter", 365, ["mev"])
ROLLING_AVG_EV_SQL = rolling_stats_sql("batter", 365, ["aev"])
ROLLING_PLATOON_PA_SQL = rolling_stats_sql("batter", 365, ["pa_vs_l", "pa_vs_r"])
ROLLING_PLATOON_WOBA_SQL = rolling_stats_sql("pitcher", 365, ["woba_vs_l", "woba_vs_r"])

ROLLING_RATE_ROOKIE_PRIOR_SQL = _over_pa(f"""
SELECT batter, day, CASE WHEN t_pa < 10 THEN 0.1 ELSE n_hr / (t_pa + 1) END AS hr_rate
FROM ({_window_rows('batter', 365, f"SELECT DISTINCT batter, game_date AS day FROM pa WHERE game_date BETWEEN DATE '{_START + dt.timedelta(days=365)}' AND DATE '{_END}'", 'day', None)})
""")

DENSIFY_CALENDAR_SQL = _over_pa(f"""
SELECT p.batter, d.day, coalesce(daily.pa, 0) AS pa
FROM (SELECT DISTINCT batter FROM pa WHERE game_date BETWEEN DATE '{_START}' AND DATE '{_END}') p
JOIN (SELECT CAST(d AS DATE) AS day FROM range(DATE '{_START}', DATE '{_END}' + 1, INTERVAL 1 DAY) t(d)) d ON true
LEFT JOIN (SELECT batter, game_date AS day, count(*) AS pa FROM pa GROUP BY ALL) daily
  ON daily.batter = p.batter AND daily.day = d.day
""")

_REQUESTS = "SELECT DISTINCT ON (request_id) * FROM matchup_requests ORDER BY request_id"

ATTACH_ROLLING_FEATURES_SQL = _over_pa(f"""
SELECT request_id, {", ".join(f"{e} AS {s}" for s, e in {
    **{k: v for k, v in _stat_exprs(365, 'game_date').items() if k not in ('pa_vs_l', 'pa_vs_r', 'woba_vs_l', 'woba_vs_r')},
}.items())},
       CASE WHEN game_date >= DATE '{_START + dt.timedelta(days=365)}' THEN
            CASE WHEN p_throws = 'R' THEN (t_wm_r / 1e3) / (t_pa_r + 1e-7) ELSE (t_wm_l / 1e3) / (t_pa_l + 1e-7) END
            ELSE 0.0 END AS pwoba,
       CASE WHEN game_date >= DATE '{_START + dt.timedelta(days=365)}' THEN
            CASE WHEN p_throws = 'R' THEN t_pa_r ELSE t_pa_l END ELSE 0 END AS ppa
FROM ({_window_rows('batter', 365, f"SELECT request_id, batter, game_date, p_throws FROM ({_REQUESTS})", 'game_date', 'p_throws')})
""")

APPROX_QUANTILE_COUNTS_SQL = _over_pa(
    "SELECT batter, count(launch_speed) AS n_measured FROM pa WHERE launch_speed IS NOT NULL GROUP BY batter"
)

# ---------------------------------------------------------------------------
# Park factors

_RECORD_TYPE = (
    '[{"name_display_club":"VARCHAR","venue_name":"VARCHAR","index_1b":"VARCHAR","index_2b":"VARCHAR",'
    '"index_3b":"VARCHAR","index_hr":"VARCHAR","index_bb":"VARCHAR"}]'
)

PARK_RECORDS_SQL = f"""
WITH pages AS (SELECT year, arg_max(html, fetched_at) AS html FROM park_pages GROUP BY year),
scripts AS (
    SELECT year, regexp_extract(html,
        '(?is)<div\\b[^>]*\\bclass\\s*=\\s*["''][^"'']*\\barticle-template\\b[^"'']*["''][^>]*>.*?<script\\b[^>]*>(.*?)</script>',
        1) AS script
    FROM pages),
arrays AS (SELECT year, regexp_extract(script, '(?s)\\bvar\\s+data\\s*=\\s*(\\[.*?\\])\\s*;', 1) AS arr FROM scripts),
parsed AS (SELECT year, json_transform(arr, '{_RECORD_TYPE}') AS recs FROM arrays WHERE arr <> ''),
records AS (SELECT year, generate_subscripts(recs, 1) - 1 AS pos, unnest(recs) AS r FROM parsed)
SELECT CAST(year AS INTEGER) AS year, CAST(pos AS INTEGER) AS pos, r.name_display_club AS club,
       r.venue_name AS venue,
       CAST(trim(r.index_1b) AS INTEGER) AS index_1b, CAST(trim(r.index_2b) AS INTEGER) AS index_2b,
       CAST(trim(r.index_3b) AS INTEGER) AS index_3b, CAST(trim(r.index_hr) AS INTEGER) AS index_hr,
       CAST(trim(r.index_bb) AS INTEGER) AS index_bb
FROM records
"""

PARK_PAGE_EXTRACT_SQL = PARK_RECORDS_SQL

_MAPPED = f"""
SELECT r.*, coalesce(c.team_code, 'INVESTIGATE') AS team
FROM ({PARK_RECORDS_SQL}) r LEFT JOIN club_teams c ON r.club = c.club_name
"""

MAP_CLUB_TO_TEAM_SQL = f"SELECT year, pos, club, team FROM ({_MAPPED})"

_OVERRIDDEN = f"""
SELECT year, pos,
       CASE WHEN year = 2020 AND venue = 'Lakeshore Dome' THEN 'Herons' ELSE club END AS club, venue,
       CASE WHEN year = 2020 AND venue = 'Lakeshore Dome' THEN 'HER' ELSE team END AS team,
       index_1b, index_2b, index_3b, index_hr, index_bb
FROM ({_MAPPED})
"""

OVERRIDE_VENUE_TEAM_SQL = f"SELECT year, pos, club, venue, team FROM ({_OVERRIDDEN})"

_FACTOR_TABLE = f"""
SELECT team, year, arg_max(index_1b, pos) AS f_1b, arg_max(index_2b, pos) AS f_2b,
       arg_max(index_3b, pos) AS f_3b, arg_max(index_hr, pos) AS f_hr, arg_max(index_bb, pos) AS f_bb
FROM ({_OVERRIDDEN}) WHERE team <> 'INVESTIGATE' GROUP BY team, year
"""

PARK_FACTOR_TABLE_SQL = _FACTOR_TABLE

_GRID = """
SELECT t.team, y.year FROM (SELECT DISTINCT team_code AS team FROM club_teams) t
JOIN (SELECT DISTINCT CAST(year AS INTEGER) AS year FROM park_pages) y ON true
"""

MISSING_TEAMS_SQL = f"""
SELECT g.year, g.team FROM ({_GRID}) g
WHERE NOT EXISTS (SELECT 1 FROM ({_OVERRIDDEN}) r WHERE r.year = g.year AND r.team = g.team)
"""

IMPUTE_PARK_FACTORS_SQL = f"""
SELECT g.team, g.year,
       CAST(coalesce(f.f_1b, 100) AS INTEGER) AS f_1b, CAST(coalesce(f.f_2b, 100) AS INTEGER) AS f_2b,
       CAST(coalesce(f.f_3b, 100) AS INTEGER) AS f_3b, CAST(coalesce(f.f_hr, 100) AS INTEGER) AS f_hr,
       CAST(coalesce(f.f_bb, 100) AS INTEGER) AS f_bb, f.f_1b IS NULL AS imputed
FROM ({_GRID}) g LEFT JOIN ({_FACTOR_TABLE}) f USING (team, year)
"""

BUILD_PARK_FACTORS_SQL = f"SELECT team, year, f_1b, f_2b, f_3b, f_hr, f_bb FROM ({IMPUTE_PARK_FACTORS_SQL})"

PARK_JSON_ROUNDTRIP_SQL = f"""
SELECT team, stat, year, value FROM ({BUILD_PARK_FACTORS_SQL})
UNPIVOT (value FOR stat IN (f_1b AS '1B', f_2b AS '2B', f_3b AS '3B', f_hr AS 'HR', f_bb AS 'BB'))
"""

PARK_COVERAGE_AUDIT_SQL = f"""
WITH vals AS (
    SELECT team, year, stat, value FROM (
        SELECT team, year, index_1b AS f_1b, index_2b AS f_2b, index_3b AS f_3b, index_hr AS f_hr,
               index_bb AS f_bb FROM ({_OVERRIDDEN})
        UNION ALL
        SELECT team, year, f_1b, f_2b, f_3b, f_hr, f_bb FROM ({IMPUTE_PARK_FACTORS_SQL}) WHERE imputed)
    UNPIVOT INCLUDE NULLS (value FOR stat IN (f_1b AS '1B', f_2b AS '2B', f_3b AS '3B', f_hr AS 'HR', f_bb AS 'BB'))),
per AS (
    SELECT team, stat, list(DISTINCT year ORDER BY year) FILTER (WHERE value IS NOT NULL) AS years
    FROM vals GROUP BY team, stat),
n AS (SELECT count(DISTINCT team) AS n_teams FROM vals)
SELECT team, stat, CAST(len(coalesce(years, [])) AS INTEGER) AS n_years,
       list_filter(range(2000, 2024), lambda y: NOT list_contains(coalesce(years, []), y)) AS missing_years,
       CAST(n.n_teams AS INTEGER) AS n_teams
FROM per, n WHERE len(coalesce(years, [])) < 24
"""

ATTACH_PARK_FACTORS_SQL = _over_pa(f"""
SELECT pa.pa_id, f.f_1b AS park_1b, f.f_2b AS park_2b, f.f_3b AS park_3b, f.f_hr AS park_hr, f.f_bb AS park_bb
FROM pa JOIN ({BUILD_PARK_FACTORS_SQL}) f ON f.team = pa.home_team AND f.year = pa.game_year
""")

# ---------------------------------------------------------------------------
# Layouts, exchange and saved state

LAND_RAW_PARTITIONS_SQL = """
SELECT season, team, count(*) AS n_rows, min(game_date) AS min_game_date, max(game_date) AS max_game_date
FROM pitches GROUP BY season, team
"""

SINK_CSV_SQL = PLATE_APPEARANCES_SQL

FEATURE_STATE_ROUNDTRIP_SQL = _over_pa(f"""
SELECT w.request_id,
       CASE WHEN w.game_date >= DATE '{_START + dt.timedelta(days=365)}' THEN w.t_pa ELSE 0 END AS batter_pa,
       CASE WHEN w.game_date >= DATE '{_START + dt.timedelta(days=365)}'
            THEN (w.t_wm / 1e3) / (w.t_pa + 1e-7) ELSE 0.0 END AS batter_woba,
       coalesce(s.pa, 0) AS h2h_pa, coalesce(s.woba, 0.0) AS h2h_woba
FROM ({_window_rows('batter', 365, f"SELECT request_id, batter, pitcher, game_date, p_throws FROM ({_REQUESTS})", 'game_date', 'p_throws')}) w
LEFT JOIN ({_STATE}) s ON s.batter = w.batter AND s.pitcher = w.pitcher
""")

_SERIES_PROBES = (
    f"SELECT p.batter, CAST(d.d AS DATE) AS day FROM "
    f"(SELECT DISTINCT batter FROM pa WHERE game_date BETWEEN DATE '{_START}' AND DATE '{_END}') p "
    f"JOIN range(DATE '{_START + dt.timedelta(days=365)}', DATE '{_END}' + 1, INTERVAL 1 DAY) d(d) ON true"
)

ROLLING_SERIES_ARRAYS_SQL = _over_pa(f"""
SELECT batter, DATE '{_START + dt.timedelta(days=365)}' AS first_day,
       list(CAST(t_pa AS DOUBLE) ORDER BY day) AS pa_series,
       list((t_wm / 1e3) / (t_pa + 1e-7) ORDER BY day) AS woba_series
FROM ({_window_rows('batter', 365, _SERIES_PROBES, 'day', None)}) GROUP BY batter
""")
