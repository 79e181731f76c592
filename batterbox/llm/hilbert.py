"""Shards cut from documents in the order of a Hilbert curve over their metadata."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from batterbox.llm.ranking import with_position
from batterbox.llm.tables import read_table, store
from batterbox.session import ship_package

SHARDS = 40
DIMENSIONS = ("lang", "source", "n_chars")
#: Each dimension is cut into 2 ** LEVEL_BITS levels of about equal weight.
LEVEL_BITS = 5
#: Stored besides the text of each document.
ROW_OVERHEAD_BYTES = 16


def hilbert_index(levels: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``levels`` (points by dimensions).

    Levels lie in 0 to 2**bits - 1.  Neighbours on the curve differ by one in a
    single dimension.
    """
    x = levels.astype(np.int64).T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the rotations and reflections of each finer cube
        low = bit - 1
        for i in range(len(x)):
            flip = (x[i] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):  # Gray code across dimensions
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << shift), (1 << shift) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for row in x:
            index = (index << 1) | ((row >> shift) & 1)
    return index


def _text_levels(docs: DataFrame, name: str, bits: int) -> DataFrame:
    """``value`` and ``level`` of a text column: values in order, cut into levels of about equal row counts."""
    sizes = docs.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    sliced, _ = store(sizes.repartitionByRange("value").withColumn("slice", F.spark_partition_id()), "value_counts")
    slices = sliced.groupBy("slice").agg(F.sum("n").alias("total"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("slice", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    earlier = Window.partitionBy("slice").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    passed = sliced.withColumn("passed", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(starts, "slice")
    total = sliced.agg(F.sum("n")).first()[0] or 1
    return passed.select("value", F.expr(f"cast((start + passed + n div 2) * {2**bits} div {total} as int)").alias("level"))


def hilbert_shards(
    docs: DataFrame, shards: int = SHARDS, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = LEVEL_BITS
) -> DataFrame:
    """Assign every document to a shard: ``doc_id``, ``size``, ``text_crc32``, ``curve``, ``shard``, ``slot``.

    Every dimension is quantised at its own quantiles, texts by their whole values.  Rows are ordered by
    their Hilbert index and cut into ``shards`` runs whose row counts differ by
    at most one.  A file then covers a small box of metadata, so filters on any
    of the dimensions skip most files.  ``slot`` counts from 0 in each shard.
    Ties go by text checksum, then ``doc_id``, which keeps copies together.

    Null metadata sorts first; null texts have size ``ROW_OVERHEAD_BYTES`` and
    checksum 0; repeated rows each get a slot; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *[F.col(name).alias(f"_{i}") for i, name in enumerate(dimensions)],
    )
    texts = [i for i, name in enumerate(dimensions) if isinstance(docs.schema[name].dataType, StringType)]
    numbers = [i for i in range(len(dimensions)) if i not in texts]
    levels = {}
    if numbers:
        value = {i: F.coalesce(F.col(f"_{i}").cast("double"), F.lit(-1.0)) for i in numbers}
        shares = [i / 2**bits for i in range(1, 2**bits)]
        found = narrow.agg(*[F.percentile_approx(value[i], shares) for i in numbers]).first()
        for i, cuts in zip(numbers, found, strict=True):
            levels[i] = sum((F.when(value[i] > cut, 1).otherwise(0) for cut in cuts or []), F.lit(0))
    for i in texts:
        placed = _text_levels(narrow, f"_{i}", bits).withColumnsRenamed({"value": f"_value{i}", "level": f"_level{i}"})
        narrow = narrow.join(placed, narrow[f"_{i}"].eqNullSafe(placed[f"_value{i}"]))
        levels[i] = F.col(f"_level{i}")

    @F.pandas_udf("bigint")
    def curve(levels: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack(levels.to_numpy()), bits) if len(levels) else [], dtype="int64")

    placed = narrow.select("doc_id", "size", "text_crc32", curve(F.array(*[levels[i] for i in range(len(dimensions))])).alias("curve"))
    ordered, total = with_position(placed, F.col("curve"), F.col("text_crc32"), F.col("doc_id"))
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).withColumn("slot", F.col("position") - first).select(
        "doc_id", "size", "text_crc32", "curve", F.col("shard").cast("int"), "slot"
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` as one folder per shard, rows in slot order; ``doc_id`` must be unique."""
    places = hilbert_shards(docs, shards).select(F.col("doc_id").alias("_id"), "shard", "slot")
    placed = docs.join(places, docs["doc_id"] == places["_id"]).drop("_id")
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.drop("slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts along the curve."""
    placed = hilbert_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), F.col("curve").alias("curve_index"),
    )
