"""Park factors: per team and year, five integer indexes (100 is a neutral park).

Records come from :mod:`batterbox.sources.park_pages`.  The club table and the
factor table are dimensions bounded by the league (one row per club, and one
per team and page year).  Joins to them carry no broadcast hint: Spark checks
their measured size (statically and again with AQE at run time) against
``spark.sql.autoBroadcastJoinThreshold`` and broadcasts them when they fit.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batterbox.codes import PARK_DEFAULT, PARK_OVERRIDES, PARK_STATS, UNKNOWN_TEAM
from batterbox.sources.park_pages import INDEX_COLUMNS

FACTOR_COLUMNS: tuple[str, ...] = tuple(f"f_{suffix}" for _, suffix in PARK_STATS.values())
#: Years that the coverage audit expects.
FIRST_PAGE_YEAR = 2000
LAST_PAGE_YEAR = 2023


def known_teams(clubs: DataFrame) -> DataFrame:
    return clubs.select(F.col("team_code").alias("team")).distinct()


def map_club_to_team(records: DataFrame, clubs: DataFrame) -> DataFrame:
    """Add ``team``: the club's code by exact name match, else ``INVESTIGATE``.

    A renamed club keeps its code, because the club table lists both names.
    """
    names = clubs.select(F.col("club_name").alias("_club"), F.col("team_code").alias("_code"))
    joined = records.join(names, F.col("club") == F.col("_club"), "left")
    return joined.withColumn("team", F.coalesce(F.col("_code"), F.lit(UNKNOWN_TEAM))).drop("_club", "_code")


def override_venue_team(
    records: DataFrame,
    overrides: Mapping[tuple[int, str], tuple[str, str]] = PARK_OVERRIDES,
) -> DataFrame:
    """Force club and team for records of a listed (year, venue): known source errors."""
    club, team = F.col("club"), F.col("team")
    for (year, venue), (new_club, new_team) in overrides.items():
        hit = (F.col("year") == year) & (F.col("venue") == venue)
        club = F.when(hit, F.lit(new_club)).otherwise(club)
        team = F.when(hit, F.lit(new_team)).otherwise(team)
    return records.withColumn("club", club).withColumn("team", team)


def unknown_club_records(records: DataFrame) -> DataFrame:
    """Records whose club is not in the club table, for investigation."""
    return records.filter(F.col("team") == UNKNOWN_TEAM).select("year", "pos", "club", "venue")


def park_factor_table(records: DataFrame) -> DataFrame:
    """One row per known team and year; the record listed last on the page wins."""
    last = F.max_by(F.struct(*INDEX_COLUMNS), F.col("pos"))
    table = records.filter(F.col("team") != UNKNOWN_TEAM).groupBy("team", "year").agg(last.alias("_r"))
    return table.select(
        "team", "year",
        *[F.col(f"_r.{src}").alias(dst) for src, dst in zip(INDEX_COLUMNS, FACTOR_COLUMNS)],
    )


def _team_years(clubs: DataFrame, page_years: DataFrame) -> DataFrame:
    """Every known team for every year that has a page."""
    years = page_years.where("year is not null").select(F.col("year").cast("int")).distinct().collect()
    listed = F.array(*[F.lit(year) for (year,) in sorted(years)]).cast("array<int>")
    return known_teams(clubs).select("team", F.explode(listed).alias("year"))


def missing_teams(
    records: DataFrame,
    clubs: DataFrame,
    page_years: DataFrame,
) -> DataFrame:
    """Per page year, the known teams with no record mapped to them that year."""
    present = records.select("year", "team").distinct()
    grid = _team_years(clubs, page_years)
    return grid.join(present, ["year", "team"], "left_anti").select("year", "team")


def impute_park_factors(
    table: DataFrame,
    clubs: DataFrame,
    page_years: DataFrame,
    default: int = PARK_DEFAULT,
) -> DataFrame:
    """Every known team and page year, with the page's factors or ``default`` for all five."""
    grid = _team_years(clubs, page_years)
    joined = grid.join(table, ["team", "year"], "left")
    present = F.col(FACTOR_COLUMNS[0]).isNotNull()
    return joined.select(
        "team", "year",
        *[F.when(present, F.col(c)).otherwise(F.lit(default)).cast("int").alias(c) for c in FACTOR_COLUMNS],
        (~present).alias("imputed"),
    )


def unpivot_factors(table: DataFrame) -> DataFrame:
    """``(team, year, f_...)`` -> ``(team, stat, year, value)`` with stats 1B 2B 3B HR BB."""
    renamed = table.select(
        "team", "year", *[F.col(f"f_{suffix}").alias(stat) for stat, (_, suffix) in PARK_STATS.items()]
    )
    return renamed.unpivot(["team", "year"], list(PARK_STATS), "stat", "value").select(
        "team", "stat", "year", F.col("value").cast("int").alias("value")
    )


def park_coverage_audit(
    records: DataFrame,
    imputed: DataFrame,
    first_year: int = FIRST_PAGE_YEAR,
    last_year: int = LAST_PAGE_YEAR,
) -> DataFrame:
    """Teams and stats whose factors miss some of the years, and which ones.

    ``records`` are all records after the overrides, unknown clubs included;
    ``imputed`` is the output of :func:`impute_park_factors`, whose default
    values count as present.  ``n_teams`` is the number of distinct teams.
    """
    rec = records.select(
        "team", "year",
        *[F.col(src).alias(f"f_{suffix}") for src, (_, suffix) in zip(INDEX_COLUMNS, PARK_STATS.values())],
    )
    filled = imputed.filter(F.col("imputed")).select("team", "year", *FACTOR_COLUMNS)
    values = unpivot_factors(rec.unionByName(filled))
    n_years_total = last_year - first_year + 1
    per_stat = values.groupBy("team", "stat").agg(
        F.array_sort(F.collect_set(F.when(F.col("value").isNotNull(), F.col("year")))).alias("years")
    )
    teams_per_stat = values.groupBy("stat").agg(F.count_distinct("team").cast("int").alias("n_teams"))
    gaps = per_stat.filter(F.size("years") < n_years_total).select(
        "team", "stat",
        F.size("years").cast("int").alias("n_years"),
        F.array_except(F.sequence(F.lit(first_year), F.lit(last_year)), F.col("years")).alias("missing_years"),
    )
    return gaps.join(teams_per_stat, "stat").select(
        "team", "stat", "n_years", "missing_years", "n_teams"
    )


def attach_park_factors(rows: DataFrame, table: DataFrame, missing: str | int = "raise") -> DataFrame:
    """Give each row the five park indexes of its ``home_team`` and ``game_year``.

    A (team, year) absent from the table fails the job with an error naming it,
    unless ``missing`` is a number to fill instead.  The table holds one row per
    team and page year; Spark broadcasts it when its measured size allows.
    """
    t = table.select(
        F.col("team").alias("_team"), F.col("year").alias("_year"),
        *[F.col(c).alias(f"park_{c[2:]}") for c in FACTOR_COLUMNS],
    )
    joined = rows.join(
        t,
        (F.col("home_team") == F.col("_team")) & (F.col("game_year") == F.col("_year")),
        "left",
    )
    park_cols = [f"park_{c[2:]}" for c in FACTOR_COLUMNS]
    if missing == "raise":
        err = F.raise_error(
            F.concat(
                F.lit("no park factors for team "), F.coalesce(F.col("home_team"), F.lit("NULL")),
                F.lit(" in year "), F.coalesce(F.col("game_year").cast("string"), F.lit("NULL")),
            )
        )
        fixed = [
            F.when(F.col("_team").isNull(), err.cast("int")).otherwise(F.col(c)).alias(c) for c in park_cols
        ]
    else:
        fixed = [F.coalesce(F.col(c), F.lit(int(missing))).cast("int").alias(c) for c in park_cols]
    return joined.select(*[F.col(c) for c in rows.columns], *fixed)
