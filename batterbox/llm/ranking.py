"""Global positions of rows without a global sort in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batterbox.llm.tables import store


def with_position(rows: DataFrame, *order: Column) -> tuple[DataFrame, int]:
    """``rows`` with ``position`` (0-based, in ``order``), and the number of rows.

    ``order`` must end in something unique.  Rows are range-partitioned and
    stored; a row's position is its place in its slice plus the sizes of the
    slices before it, a table with one row per slice.
    """
    sliced, _ = store(rows.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()), "slices")
    sizes, _ = store(sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size")), "slice_sizes")
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_slice").orderBy(*order)) - 1
    placed = sliced.withColumn("_place", place).join(offsets, "_slice")
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    return placed.withColumn("position", F.col("_offset") + F.col("_place")).drop("_slice", "_offset", "_place"), total
