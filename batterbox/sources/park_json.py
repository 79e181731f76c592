"""The park-factor table as one nested JSON document ``{team: {stat: {year: value}}}``.

The document is assembled with Spark map aggregates.  The table is bounded by
the league (teams x page years x five stats), so the final single-row
aggregate that builds the top-level map is small by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.operators.parks import unpivot_factors

DOC_SCHEMA = "map<string, map<string, map<string, int>>>"


def factors_document(table: DataFrame) -> DataFrame:
    """One row, column ``value``: the nested JSON text of the factor table."""
    long = unpivot_factors(table)
    per_stat = long.groupBy("team", "stat").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("year").cast("string"), F.col("value")))).alias("years")
    )
    per_team = per_stat.groupBy("team").agg(
        F.map_from_entries(F.collect_list(F.struct("stat", "years"))).alias("stats")
    )
    doc = per_team.agg(F.map_from_entries(F.collect_list(F.struct("team", "stats"))).alias("doc"))
    return doc.select(F.to_json("doc").alias("value"))


def write_factors_json(table: DataFrame, path: str) -> None:
    factors_document(table).coalesce(1).write.mode("overwrite").text(path)


def read_factors_json(spark: SparkSession, path: str) -> DataFrame:
    """The document read back as ``(team, stat, year, value)`` rows."""
    doc = spark.read.text(path, wholetext=True).select(F.from_json("value", DOC_SCHEMA).alias("doc"))
    teams = doc.select(F.explode("doc").alias("team", "stats"))
    stats = teams.select("team", F.explode("stats").alias("stat", "years"))
    years = stats.select("team", "stat", F.explode("years").alias("year", "value"))
    return years.select("team", "stat", F.col("year").cast("int").alias("year"), F.col("value").cast("int"))
