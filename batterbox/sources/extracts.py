"""Raw extract files: season/team CSV layouts, typed CSV exchange, landing layout."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batterbox.functions.columns import DATE_FORMAT
from batterbox.operators.prepare import prepare_plate_appearances
from batterbox.schema import PA_RAW_COLUMNS, RAW_PITCH_SCHEMA
from batterbox.session import first_line, visible_files

# Folder of one (season, team) extract under a base folder.
SEASON_TEAM_LAYOUT = "{base}/season={season}/team={team}"
# The same with one file per team.
SEASON_TEAM_FILES = "{base}/{season}/{team}.csv"

_SIMPLE = {
    T.StringType: "string", T.DoubleType: "double", T.LongType: "bigint",
    T.IntegerType: "int", T.TimestampType: "timestamp", T.DateType: "date", T.BooleanType: "boolean",
}


def _type_name(dt: T.DataType) -> str:
    return _SIMPLE[type(dt)]


def typed_column(raw: str, field: T.StructField):
    """Cast a CSV text column to the field's type; text that does not parse fails
    the job with an error naming the column and the value."""
    col = F.col(f"`{raw}`")
    name = _type_name(field.dataType)
    if name == "string":
        return col.alias(field.name)
    if name == "date":
        parsed = F.try_to_date(col, DATE_FORMAT)
    else:
        parsed = col.try_cast(name)
    err = F.raise_error(F.concat(
        F.lit(f"column {field.name}: cannot read '"), col, F.lit(f"' as {name}")
    ))
    return F.when(col.isNotNull() & parsed.isNull(), err.cast(field.dataType)).otherwise(parsed).alias(field.name)


# Null marker for reading: only an unquoted empty field reads as null, so an
# empty string (written quoted, as "") reads back as an empty string.
_READ_NULL = "\u0000"


def _csv_reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("nullValue", _READ_NULL)
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", True)
    )


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV folder with a declared schema, binding columns by header name.

    Column order in the files does not matter; a declared column missing from
    the header fails the read.  Every value is typed, and a value that does not
    parse fails with an error naming its column.
    """
    raw = _csv_reader(spark).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: columns missing from the CSV header: {missing}")
    return raw.select(*[typed_column(f.name, f) for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV folder: nulls as empty fields, dates as yyyy-MM-dd, doubles in
    shortest round-trip form.

    Outer spaces, quotes, backslashes and line breaks in values are kept.  A
    file with line breaks in values is read by one task, so its size is that
    of one partition of ``df``.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def _layout_regex(layout: str) -> str:
    """A regex over a file path under ``layout`` capturing season and team."""
    pieces = {"{base}": ".*", "{season}": r"(\d+)", "{team}": r"([^/]+)"}
    parts = re.split(r"(\{base\}|\{season\}|\{team\})", layout)
    return "".join(pieces.get(p, re.escape(p)) for p in parts) + "(?:/[^/]*)?$"


def scan_season_team(
    spark: SparkSession,
    base: str,
    seasons: Iterable[int],
    teams: Iterable[str],
    schema: T.StructType,
    layout: str = SEASON_TEAM_LAYOUT,
) -> DataFrame:
    """Read the header CSV extracts of a seasons x teams grid, skipping missing ones.

    ``layout`` names a folder or a single file per season and team; only these
    are opened.  Columns are bound by header name: files with equal headers are
    read in one scan, so files may differ in column order, and a column that a
    file lacks is null there.  Values are typed with ``schema``; ``season`` and
    ``team`` come from each file's path.  Where ``schema`` has ``fetched_at``
    and a file does not, it is the time the file was written.
    """
    pattern = _layout_regex(layout)
    by_header: dict[str, list[str]] = {}
    for season in seasons:
        for team in teams:
            for file in visible_files(spark, layout.format(base=base.rstrip("/"), season=season, team=team)):
                by_header.setdefault(first_line(spark, file), []).append(file)
    by_header.pop("", None)
    wanted = [f for f in schema.fields if f.name not in ("season", "team")]
    if not by_header:
        empty = T.StructType(wanted + [T.StructField("season", T.IntegerType()), T.StructField("team", T.StringType())])
        return spark.createDataFrame([], empty)

    def scan(files: list[str]) -> DataFrame:
        header = _csv_reader(spark).csv(files[0]).columns
        file_schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
        columns = [typed_column(f.name, f) for f in wanted if f.name in header]
        if "fetched_at" in schema.names and "fetched_at" not in header:
            columns.append(F.col("_metadata.file_modification_time").alias("fetched_at"))
        path = F.col("_metadata.file_path")
        return _csv_reader(spark).option("enforceSchema", False).schema(file_schema).csv(files).select(
            *columns,
            F.regexp_extract(path, pattern, 1).cast("int").alias("season"),
            F.regexp_extract(path, pattern, 2).alias("team"),
        )

    rows = union_extracts(map(scan, by_header.values()))
    return rows.select(*[f.name for f in wanted if f.name in rows.columns], "season", "team")


def plate_appearances_from_extracts(
    spark: SparkSession, base: str, seasons: Iterable[int], teams: Iterable[str], layout: str = SEASON_TEAM_FILES
) -> DataFrame:
    """The PA table of raw season/team CSV extracts, in one call.

    A pitch found in several files counts once, with the values of the file
    fetched last.
    """
    columns = [f for f in RAW_PITCH_SCHEMA.fields if f.name in (*PA_RAW_COLUMNS, "fetched_at")]
    return prepare_plate_appearances(scan_season_team(spark, base, seasons, teams, T.StructType(columns), layout))


def union_extracts(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate extracts by column name (in the first one's order), keeping repeats."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*frames[0].columns, *[c for c in out.columns if c not in frames[0].columns])


NEWEST_FIRST = ("game_date", "game_pk", "at_bat_number", "pitch_number")


def land_raw_partitions(pitches: DataFrame, path: str, n_partitions: int | None = None) -> None:
    """Write landed rows under ``path`` partitioned by season and team, newest first.

    Rows are range-partitioned on (season, team, newest-first sort key), so a
    large season/team spreads over several tasks and files whose order follows
    the range, and each task sorts only its own range.  The number of ranges
    is ``spark.sql.shuffle.partitions`` unless given.
    """
    order = [F.col("season"), F.col("team")] + [F.desc(c) for c in NEWEST_FIRST]
    ranged = pitches.repartitionByRange(n_partitions, *order) if n_partitions else pitches.repartitionByRange(*order)
    (
        ranged
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .partitionBy("season", "team")
        .parquet(path)
    )


def landed_partition_summary(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Per written (season, team) partition: rows and the date span, read back from the layout."""
    back = spark.read.schema(schema).parquet(path)
    return back.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("game_date").alias("min_game_date"),
        F.max("game_date").alias("max_game_date"),
    )
