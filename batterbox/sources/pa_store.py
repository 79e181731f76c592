"""The stored PA table: Parquet, per year a full layer and the few landed on top of it.

Rows carry their ``fetched_at``.  A landing adds a layer with only the rows it
wins, so it writes in proportion to its own size; readers take the latest
version of each pitch key.  Once a year has ``MAX_LAYERS`` they are folded into
one.  Every write makes a new folder, ``version=<id>/game_year=<year>``, and then
a numbered file in ``_current`` that lists the folders each year is read from.
That file appears in one step, so a write or a fold that stops halfway leaves
the table as it was and is simply run again.  Folders that the newest list does
not name are no longer read; delete them when no reader of an older list is left.

Files are sorted by (game_date, batter), so Parquet row-group statistics let
a date filter skip most of a folded year.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batterbox.functions import event_code, parse_date
from batterbox.operators.prepare import fill_and_cast_ids, latest_versions, pa_id
from batterbox.schema import PA_COLUMNS, PA_RAW_COLUMNS, PA_SCHEMA, PITCH_KEY
from batterbox.session import (
    first_line,
    path_exists,
    publish_text_file,
    remove_own_path,
    subfolders,
    visible_files,
    work_dir,
)

STORE_SCHEMA = T.StructType(PA_SCHEMA.fields + [T.StructField("fetched_at", T.TimestampType(), True)])
STORE_COLUMNS = tuple(f.name for f in STORE_SCHEMA.fields)
#: Layers of a year that readers merge at most.
MAX_LAYERS = 8


_VERSION_COLUMNS = (*PITCH_KEY, "game_year", "fetched_at", "events")


def _year_folder(year: int | None) -> str:
    return f"game_year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"


def _current(spark: SparkSession, path: str) -> tuple[int, dict[str, list[str]]]:
    """Number of the newest list, and the version folders that each year folder is read from, oldest first."""
    lists = visible_files(spark, f"{path}/_current")
    return (int(lists[-1].rsplit("/", 1)[-1]), json.loads(first_line(spark, lists[-1]))) if lists else (0, {})


def _write_layer(spark: SparkSession, path: str, rows: DataFrame) -> dict[str, list[str]]:
    """Write rows to a new version folder; the years it holds, as the list names them."""
    version = f"version={uuid.uuid4().hex[:12]}"
    rows.write.partitionBy("game_year").parquet(f"{path}/{version}")
    return {year: [version] for year in subfolders(spark, f"{path}/{version}")}


def _publish(spark: SparkSession, path: str, number: int, folders: dict[str, list[str]]) -> None:
    publish_text_file(spark, f"{path}/_current/{number + 1:010d}", json.dumps(folders))


def replace_years(spark: SparkSession, path: str, rows: DataFrame, years: Iterable[int | None] | None = None) -> None:
    """Make ``rows``, which have a ``game_year``, the contents of ``years`` (of the whole table without them), in one step."""
    number, current = _current(spark, path)
    replaced = current if years is None else set(map(_year_folder, years))
    kept = {year: layers for year, layers in current.items() if year not in replaced}
    _publish(spark, path, number, kept | _write_layer(spark, path, rows))


def _layers_of(spark: SparkSession, path: str, years: Iterable[int | None] | None) -> dict[str, list[str]]:
    """The folders of each year, or of each of ``years``."""
    _, current = _current(spark, path)
    wanted = current if years is None else set(map(_year_folder, years))
    return {year: [f"{path}/{layer}/{year}" for layer in layers] for year, layers in sorted(current.items()) if year in wanted}


def _read_folders(spark: SparkSession, path: str, schema: T.StructType, years: Iterable[list[str]]) -> DataFrame:
    folders = [folder for layers in years for folder in layers]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def read_years(
    spark: SparkSession, path: str, schema: T.StructType, years: Iterable[int | None] | None = None
) -> DataFrame:
    """Rows of a table that is only written with :func:`replace_years`; of ``years`` if given."""
    return _read_folders(spark, path, schema, _layers_of(spark, path, years).values())


def _by_game_date(rows: DataFrame) -> DataFrame:
    """The rows to store, sorted in even shares of limited size.

    A scan packs many narrow rows into one task, and sorting them there would take more memory the more rows land.
    """
    return rows.select(*STORE_COLUMNS).hint("rebalance").sortWithinPartitions("game_year", "game_date", "batter")


def read_versions(spark: SparkSession, path: str, years: Iterable[int | None] | None = None) -> DataFrame:
    """The winning version of every pitch key that was merged, PA or not; of ``years`` if given.

    A version that ends no PA has null ``events`` and only its key, year and
    ``fetched_at``.  It stays in the table so that an older version that is
    merged later cannot bring a removed PA back.  Years with one layer are
    read as they are; only the others need a shuffle.
    """
    layers = _layers_of(spark, path, years).values()
    rows = _read_folders(spark, path, STORE_SCHEMA, [one for one in layers if len(one) == 1])
    layered = [several for several in layers if len(several) > 1]
    if not layered:
        return rows
    latest = F.max_by(F.struct(*[c for c in STORE_COLUMNS if c not in PITCH_KEY]), F.struct("fetched_at")).alias("_w")
    # A key is in few layers, so picking its latest version before the shuffle would only sort all that a task scans.
    merged = _read_folders(spark, path, STORE_SCHEMA, layered).repartition(*PITCH_KEY).groupBy(*PITCH_KEY).agg(latest)
    return rows.unionByName(merged.select(*PITCH_KEY, "_w.*").select(*STORE_COLUMNS))


def read_pa_table(spark: SparkSession, path: str) -> DataFrame:
    return read_versions(spark, path).filter(F.col("events").isNotNull())


def write_pa_table(df: DataFrame, path: str) -> None:
    """Make PA rows (with ``fetched_at``) the whole contents of the table at ``path``."""
    replace_years(df.sparkSession, path, _by_game_date(df))


def landed_candidates(pitches: DataFrame) -> DataFrame:
    """Latest version of each landed pitch key, typed; ``events`` is null when the
    version does not qualify as a PA (which removes the key on merge)."""
    latest = latest_versions(pitches, list(PA_RAW_COLUMNS))
    typed = (
        latest.withColumn("events", event_code("events"))
        .withColumn("game_date", parse_date("game_date"))
        .withColumn("events", F.when(F.col("game_date").isNotNull(), F.col("events")))
        .withColumn("pa_id", pa_id())
    )
    is_pa = F.col("events").isNotNull()
    return fill_and_cast_ids(typed).select(
        *[F.col(c) if c in _VERSION_COLUMNS else F.when(is_pa, F.col(c)).alias(c) for c in STORE_COLUMNS]
    )


def ensure_pa_table(spark: SparkSession, path: str) -> None:
    """Create an empty stored PA table at ``path`` if there is none."""
    if not path_exists(spark, f"{path}/_current"):
        publish_text_file(spark, f"{path}/_current/{0:010d}", "{}")


def batch_years(candidates: DataFrame) -> list[int | None]:
    return [r[0] for r in candidates.select("game_year").distinct().collect()]


@contextmanager
def staged_candidates(spark: SparkSession, batch: DataFrame) -> Iterator[DataFrame]:
    """:func:`landed_candidates` of a batch, computed once and stored while in use."""
    staging = work_dir(spark, "landed_candidates")
    landed_candidates(batch).write.parquet(staging)
    yield spark.read.schema(STORE_SCHEMA).parquet(staging)
    remove_own_path(spark, staging)


def merge_plate_appearances(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Upsert newly landed raw rows into the stored PA table at ``path``; see :func:`merge_candidates`."""
    with staged_candidates(spark, batch) as candidates:
        merge_candidates(spark, path, candidates)


def merge_candidates(spark: SparkSession, path: str, candidates: DataFrame) -> None:
    """Upsert a batch's stored :func:`landed_candidates` into the PA table at ``path``.

    Per pitch key the version with the latest ``fetched_at`` wins; on a tie the
    stored row stays, so merging the same batch again changes nothing.  A key
    whose winning version has no mapped outcome is removed, whatever the order
    in which its versions arrive.  A pitch key belongs to one game and so to one
    year: of the batch's years only keys and times are read, and only the
    versions that win are written.
    """
    stored = read_versions(spark, path, batch_years(candidates)).select(*PITCH_KEY, F.struct("fetched_at").alias("_stored"))
    newer = F.col("_stored").isNull() | (F.struct("fetched_at") > F.col("_stored"))
    number, current = _current(spark, path)
    added = _write_layer(spark, path, _by_game_date(candidates.join(stored, list(PITCH_KEY), "left").where(newer)))
    if added:
        _publish(spark, path, number, current | {year: [*current.get(year, []), *layer] for year, layer in added.items()})
    fold_layers(spark, path)


def fold_layers(spark: SparkSession, path: str, at_least: int = MAX_LAYERS) -> None:
    """Turn the layers of every year that has ``at_least`` so many into one."""
    number, current = _current(spark, path)
    full = {year: layers for year, layers in current.items() if len(layers) >= max(at_least, 2)}
    if full:
        years = [None if year == _year_folder(None) else int(year.split("=")[1]) for year in full]
        _publish(spark, path, number, current | _write_layer(spark, path, _by_game_date(read_versions(spark, path, years))))


def rebuild_partitions(spark: SparkSession, path: str, pitches: DataFrame, years: Iterable[int]) -> None:
    """Recompute the PA rows of ``years`` from landed rows and replace just those partitions.

    The year filter applies to the landed rows before the latest-version pick,
    so the scan reads only those years; a pitch key belongs to one game and so
    to one year.  Other partitions are not touched; a rerun gives the same table.
    """
    years = sorted(set(int(y) for y in years))
    landed = landed_candidates(pitches.filter(F.col("game_year").isin(years)))
    replace_years(spark, path, _by_game_date(landed), years)


def pa_table_rows(spark: SparkSession, path: str) -> DataFrame:
    """The stored table as PA rows, without ``fetched_at``."""
    return read_pa_table(spark, path).select(*PA_COLUMNS)
