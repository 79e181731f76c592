"""A sample of documents whose words are distributed like those of a target set."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.radix import radix_positions
from batterbox.llm.tables import read_table, store
from batterbox.llm.text import small_batches
from batterbox.session import ship_package

BUCKETS = 10_000
LONGEST_FEATURE = 1
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
#: Gains and noise are whole thousandths, so scores add up exactly.
SCALE = 1000

#: Lower-cases A-Z, keeps digits, letters and all bytes of other scripts, and blanks the rest.
_WORD_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 0x20 for b in range(256)
)


def feature_buckets(text: bytes, longest: int = LONGEST_FEATURE, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the bucket of every run of 1 to ``longest`` words."""
    words = text.translate(_WORD_BYTES).split()
    features = list(words)
    for size in range(2, longest + 1):
        features += [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
    return len(words), np.fromiter(map(crc32, features), np.int64, len(features)) % buckets


def _text_bytes(rows: DataFrame) -> F.Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")


def bucket_counts(texts: DataFrame, longest: int = LONGEST_FEATURE, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts by bucket; every task adds up its own before the shuffle."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in small_batches(batches):
            found = [feature_buckets(text.as_py(), longest, buckets)[1] for text in batch.column(0)]
            total += np.bincount(np.concatenate(found), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = texts.select(_text_bytes(texts)).mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():
        counts[bucket] = n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket says for the target: its log likelihood ratio in thousandths, rounded down."""
    raw_total, target_total = float(raw.sum() + len(raw)), float(target.sum() + len(target))
    ratios = [(t + 1.0) * raw_total / ((s + 1.0) * target_total) for s, t in zip(raw.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    min_words: int = MIN_WORDS,
    longest: int = LONGEST_FEATURE,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` words or more, without replacement.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for
    every row of ``docs``; ``rank`` counts from 1 over the drawn ones and is
    null for the others.  ``weight`` is the mean gain of a whole text's
    features, looked up in one array by bucket.  ``score`` adds Gumbel noise
    hashed from ``seed`` and ``doc_id``, so the highest scores are a sample in
    proportion to the exponential of the weights, and the same one each time.

    Null and empty texts have no features and weight 0.  Ties in score go to
    the smaller ``doc_id``; a null ``doc_id`` comes last and is hashed as an
    empty one.  Repeated rows are drawn one by one.  Other columns are ignored,
    an empty target leaves only the raw counts, an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [feature_buckets(text.as_py(), longest, buckets) for text in batch.column(1)]
            sizes = [len(features) for _, features in found]
            means = [int(gains[features].sum()) // max(len(features), 1) for _, features in found]
            columns = [batch.column(0), pa.array([n for n, _ in found]), pa.array(sizes), pa.array(means, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    weights = docs.select(F.col("doc_id").cast("bigint"), _text_bytes(docs)).mapInArrow(
        weighed, "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
    )
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn_hash = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-SCALE * F.log(-F.log((drawn_hash + 0.5) / 4294967296.0)))
    scored, _ = store(weights.withColumn("score", F.col("weight") + noise), "target_scores")

    long_enough = F.col("n_words") >= min_words
    low, high, eligible = scored.agg(F.min("score"), F.max("score"), F.count_if(long_enough)).first()
    keyed = scored.withColumns({
        # Highest score first; documents that are too short follow after all others.
        "_down": F.when(long_enough, F.lit(high or 0) - F.col("score")).otherwise(F.lit((high or 0) - (low or 0) + 1)),
        "_id": F.coalesce("doc_id", F.lit((1 << 63) - 1)),
    })
    placed = radix_positions(keyed, ["_down", "_id"])
    rank = F.when(F.col("position") < eligible * percent // 100, F.col("position") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's wording; every document with its score."""
    return draw_like_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
