"""Inputs shared by the jobs: the PA table, park records and the training range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.operators.parks import map_club_to_team, override_venue_team
from batterbox.operators.prepare import prepare_plate_appearances
from batterbox.sources.park_pages import park_page_extract
from batterbox.sources.tables import read_pitches, read_table

# Training range of the feature jobs: the first year warms the windows up.
TRAIN_START = dt.date(2016, 1, 1)
TRAIN_END = dt.date(2023, 12, 31)
WARMUP_DAYS = 365


def plate_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PA table of the folder's landed pitches."""
    return prepare_plate_appearances(read_pitches(spark, data_dir))


def park_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Park-page records with team codes and the known source errors repaired."""
    pages = read_table(spark, data_dir, "park_pages")
    clubs = read_table(spark, data_dir, "club_teams")
    return override_venue_team(map_club_to_team(park_page_extract(pages), clubs))


def page_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "park_pages").select(F.col("year").cast("int")).distinct()
