"""A distributed radix sort that gives every row its global position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batterbox.llm.tables import store
from batterbox.session import remove_own_path

DIGIT_BITS = 16
#: Neighbouring positions that one task counts and places together.
BLOCK_ROWS = 100_000


def _digit(key: str, shift: int) -> Column:
    """``DIGIT_BITS`` bits of a long column; with the sign bit flipped, digits sort as the numbers do."""
    unsigned = F.col(key).bitwiseXOR(F.lit(-(1 << 63)).cast("bigint"))
    return F.shiftrightunsigned(unsigned, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int")


def radix_positions(rows: DataFrame, keys: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``position``, counted from 0 in ascending order of the long columns ``keys``.

    The first key counts most; keys must not be null.  The composite key is
    sorted digit by digit, from the least significant one.  A pass is a stable
    counting sort: rows are counted by digit and block, running totals over
    digits and then blocks give each such group its first destination, and a
    row adds its place within the group.  Blocks are runs of positions, so a
    task's share never depends on the values.  Digits that are equal in all
    rows need no pass.  Rows with equal keys get positions of their own.  Each
    pass is stored and the one before it removed; an empty table stays empty.
    """
    current, path = store(
        rows.withColumn("_block", F.spark_partition_id().cast("bigint")).withColumn("position", F.monotonically_increasing_id()),
        "radix_rows",
    )
    digits = [(key, shift) for key in reversed(keys) for shift in range(0, 64, DIGIT_BITS)]
    ends = current.agg(*[f(_digit(*d)) for d in digits for f in (F.min, F.max)]).first()
    varying = [d for i, d in enumerate(digits) if ends[2 * i] != ends[2 * i + 1]]
    if not varying:  # equal keys only: one pass turns the ids of the first reading into positions
        varying = digits[:1]
    for key, shift in varying:
        marked = current.withColumn("_digit", _digit(key, shift))
        counts = marked.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
        # At most 2 ** DIGIT_BITS rows, so one task can add them up.
        totals = counts.groupBy("_digit").agg(F.sum("_n").alias("_total"))
        before = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
        starts = totals.select("_digit", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
        earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.join(starts, "_digit").select(
            "_digit", "_block", (F.col("_start") + F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_offset")
        )
        place = F.row_number().over(Window.partitionBy("_block", "_digit").orderBy("position")) - 1
        placed = marked.withColumn("_place", place).join(offsets, ["_block", "_digit"])
        moved = placed.withColumn("position", F.col("_offset") + F.col("_place")).withColumn(
            "_block", F.expr(f"position div {block_rows}")
        )
        following, new_path = store(moved.select(*current.columns), "radix_rows")
        remove_own_path(rows.sparkSession, path)
        current, path = following, new_path
    return current.drop("_block")
