"""Profiling and descriptive aggregates of the raw pitch table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batterbox.operators.prepare import latest_versions


def value_counts(df: DataFrame, column: str = "events") -> DataFrame:
    """Rows per distinct value of a column; null is a group of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, number of nulls, and the table's row count.

    One pass: a single aggregate of all null counts, then an unpivot.
    """
    names = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(names)],
    )
    types = {c: t for c, t in df.dtypes}
    long = stats.unpivot(["__rows"], [f"n{i}" for i in range(len(names))], "slot", "null_count")
    type_map = F.create_map(*[x for i, c in enumerate(names) for x in (F.lit(f"n{i}"), F.lit(types[c]))])
    name_map = F.create_map(*[x for i, c in enumerate(names) for x in (F.lit(f"n{i}"), F.lit(c))])
    return long.select(
        F.element_at(name_map, F.col("slot")).alias("column_name"),
        F.element_at(type_map, F.col("slot")).alias("data_type"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("__rows").cast("bigint").alias("row_count"),
    )


def exact_median(df: DataFrame, key: str, value: str, out: str = "median") -> DataFrame:
    """Exact per-key median of non-null values (mean of the two middle ones for an even count).

    No key is ever held by one task:

    1. values are counted per (key, value) with a partial aggregate;
    2. those counts are range-partitioned on (key, value) and stored, so a key
       with many distinct values spans several slices, each a contiguous range;
    3. each slice's count per key, summed over the slices before it, gives the
       slice's rank offset (a table of at most keys + slices rows);
    4. ranks inside a slice come from a running count over that slice alone,
       and the rows holding the middle ranks give the median.
    """
    from batterbox.session import materialize

    spark = df.sparkSession
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    sliced = materialize(
        spark, counts.repartitionByRange(key, value).withColumn("_slice", F.spark_partition_id()), "median_slices"
    )
    per_slice = sliced.groupBy(key, "_slice").agg(F.sum("_c").alias("_sc"))
    offsets = per_slice.select(
        key, "_slice",
        F.coalesce(F.sum("_sc").over(
            Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        ), F.lit(0)).alias("_offset"),
        F.sum("_sc").over(Window.partitionBy(key)).alias("_n"),
    )
    ranked = sliced.select(
        key, value, "_slice", "_c",
        F.sum("_c").over(
            Window.partitionBy(key, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        ).alias("_upto_in_slice"),
    ).join(offsets, [key, "_slice"])
    upto = F.col("_offset") + F.col("_upto_in_slice")
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    hit_lo = (upto - F.col("_c") < lo) & (upto >= lo)
    hit_hi = (upto - F.col("_c") < hi) & (upto >= hi)
    picked = ranked.filter(hit_lo | hit_hi).groupBy(key).agg(
        F.max(F.when(hit_lo, F.col(value))).alias("_lo"),
        F.max(F.when(hit_hi, F.col(value))).alias("_hi"),
    )
    return picked.select(key, ((F.col("_lo") + F.col("_hi")) / 2).alias(out))


def grouped_mean_median(
    pitches: DataFrame, key: str = "pitcher", mean_of: str = "release_speed", median_of: str = "launch_speed"
) -> DataFrame:
    """Per key, over the latest version of each pitch: mean of one column, exact median of another."""
    latest = latest_versions(pitches, [key, mean_of, median_of])
    means = latest.groupBy(key).agg(F.avg(mean_of).alias(f"mean_{mean_of}"))
    medians = exact_median(latest, key, median_of, f"median_{median_of}")
    return means.join(medians, key, "left")


def approx_distinct_players(pitches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per season, HyperLogLog++ estimates of distinct batters and pitchers."""
    return pitches.groupBy("game_year").agg(
        F.approx_count_distinct("batter", rsd).alias("batters_approx"),
        F.approx_count_distinct("pitcher", rsd).alias("pitchers_approx"),
    )


def approx_launch_speed_quantiles(pa: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per batter: exact count of measured balls, approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded sketch per group, merged across tasks.
    """
    measured = pa.filter(F.col("launch_speed").isNotNull())
    return measured.groupBy("batter").agg(
        F.count(F.lit(1)).alias("n_measured"),
        F.percentile_approx("launch_speed", [0.5, 0.9], accuracy).alias("_q"),
    ).select("batter", "n_measured", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"))
