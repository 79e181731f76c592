"""Newest-first ordering of plate appearances, as a distributed rank.

A global ``row_number`` without a partition key would funnel every row through
one task.  Instead rows are range-partitioned on the sort key and stored, each
slice numbers its own rows, and a slice's offset is the number of rows in the
slices before it, taken from a table with one row per slice:

rank = rows in earlier slices + position inside the slice.

No slice is larger than a range partition, whatever the skew of any day or
game, and the offset table is bounded by the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batterbox.session import materialize

SORT_COLUMNS: tuple[str, ...] = ("game_date", "game_pk", "at_bat_number", "pitch_number", "pa_id")


def sort_newest_first(pa: DataFrame) -> DataFrame:
    """Each PA's 1-based rank, newest first by date, game, at-bat, pitch, then pa_id."""
    order = [F.desc(c) for c in SORT_COLUMNS]
    rows = pa.select(*SORT_COLUMNS)
    sliced = materialize(
        pa.sparkSession, rows.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()), "rank_slices"
    )
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    # One row per slice: the running total over slices is a small table.
    offsets = sizes.select(
        "_slice",
        F.coalesce(F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    positioned = sliced.withColumn("_pos", F.row_number().over(Window.partitionBy("_slice").orderBy(*order)))
    ranked = positioned.join(offsets, "_slice")
    return ranked.select(
        "pa_id",
        (F.col("_offset") + F.col("_pos")).cast("bigint").alias("rank"),
        "game_date", "game_pk", "at_bat_number", "pitch_number",
    )


def latest_rows(pa: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most recent PAs with their rank 1 to k (fewer when there are fewer).

    ``orderBy(...).limit(k)`` plans a per-partition top-k and a final merge, so
    only ``k`` rows per task move.
    """
    order = [F.desc(c) for c in SORT_COLUMNS]
    top = pa.orderBy(*order).limit(k)
    return top.select(
        "pa_id",
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "game_date", "batter", "pitcher", "events",
    )
