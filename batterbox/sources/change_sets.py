"""The PA table as a snapshot plus one small change set per landing day.

A landing writes only the rows it changes.  Readers merge the change sets that
came after the snapshot; ``fold`` writes a new snapshot now and then, so that
they stay few.  What belongs to the table is named in a numbered file in
``_current``, which appears in one step: a write or a fold that stops halfway
leaves the table as it was and is simply run again.  Change sets are kept after
a fold, for jobs that follow the table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batterbox.operators.landings import table_changes
from batterbox.schema import PA_COLUMNS, PA_SCHEMA
from batterbox.session import first_line, publish_text_file, subfolders, visible_files

CHANGE_SCHEMA = T.StructType([T.StructField("landed_on", T.DateType()), T.StructField("change", T.StringType()), *PA_SCHEMA.fields])


def _state(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number and contents of the newest list: change folders, snapshot, and the last day it covers."""
    lists = visible_files(spark, f"{path}/_current")
    if not lists:
        return 0, {"changes": [], "snapshot": None, "folded_through": None}
    return int(lists[-1].rsplit("/", 1)[-1]), json.loads(first_line(spark, lists[-1]))


def _publish(spark: SparkSession, path: str, number: int, state: dict) -> None:
    publish_text_file(spark, f"{path}/_current/{number + 1:010d}", json.dumps(state))


def read_changes(spark: SparkSession, path: str, after: dt.date | None = None) -> DataFrame:
    """All change sets, or those of days later than ``after``: only their folders are read."""
    _, state = _state(spark, path)
    if not state["changes"]:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    folders = [f"{path}/changes/{name}" for name in state["changes"]]
    sets = [spark.read.schema(CHANGE_SCHEMA).parquet(folder) for folder in folders]
    found = sets[0]
    for one in sets[1:]:
        found = found.unionByName(one)
    found = found.select(*CHANGE_SCHEMA.names)
    return found if after is None else found.where(F.col("landed_on") > F.lit(after))


def read_table_rows(spark: SparkSession, path: str) -> DataFrame:
    """The PA table as of the last landing: the snapshot with later change sets merged in."""
    _, state = _state(spark, path)
    folded = state["folded_through"] and dt.date.fromisoformat(state["folded_through"])
    rows = read_changes(spark, path, folded)
    if state["snapshot"]:
        stored = spark.read.schema(PA_SCHEMA).parquet(f"{path}/snapshots/{state['snapshot']}")
        rows = rows.unionByName(stored.withColumns({"landed_on": F.lit(folded), "change": F.lit("insert")}))
    latest = F.max_by(F.struct("change", *[c for c in PA_COLUMNS if c != "pa_id"]), F.col("landed_on")).alias("_v")
    return rows.groupBy("pa_id").agg(latest).select("pa_id", "_v.*").where("change <> 'delete'").select(*PA_COLUMNS)


def add_changes(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Write change sets, a folder per landing day, and make them part of the table in one step.

    Their days must be later than those already stored.
    """
    number, state = _state(spark, path)
    name = uuid.uuid4().hex[:12]
    ordered = changes.select(*CHANGE_SCHEMA.names).repartitionByRange("landed_on", "pa_id").sortWithinPartitions("landed_on", "pa_id")
    ordered.write.partitionBy("landed_on").parquet(f"{path}/changes/{name}")
    if subfolders(spark, f"{path}/changes/{name}"):
        _publish(spark, path, number, state | {"changes": [*state["changes"], name]})


def add_landing(spark: SparkSession, path: str, pitches: DataFrame) -> None:
    """Bring the table up to date with rows that landed after everything stored so far.

    Only rows of pitches that landed are compared with the table, and only what
    differs is written.
    """
    add_changes(spark, path, table_changes(pitches, read_table_rows(spark, path)))


def fold(spark: SparkSession, path: str) -> None:
    """Merge all change sets into a new snapshot that readers start from."""
    number, state = _state(spark, path)
    last = read_changes(spark, path).agg(F.max("landed_on")).first()[0]
    if last is None or state["folded_through"] == last.isoformat():
        return
    name = uuid.uuid4().hex[:12]
    read_table_rows(spark, path).write.parquet(f"{path}/snapshots/{name}")
    _publish(spark, path, number, state | {"snapshot": name, "folded_through": last.isoformat()})
