"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batterbox.schema import RAW_PITCH_SCHEMA, REQUEST_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any table of the folder, with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed raw pitch rows, read with the declared extract schema."""
    return spark.read.schema(RAW_PITCH_SCHEMA).parquet(table_path(data_dir, "pitches"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests with the declared schema; a repeated request counts once."""
    return (
        spark.read.schema(REQUEST_SCHEMA)
        .parquet(table_path(data_dir, "matchup_requests"))
        .dropDuplicates(["request_id"])
    )
