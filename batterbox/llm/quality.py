"""Documents that resemble a target set, drawn by importance resampling."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.ranking import with_position
from batterbox.llm.tables import pick_rows, read_table, row_name, store
from batterbox.llm.text import small_batches, word_hash
from batterbox.session import ship_package

TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 10_000
#: Scales the random part of the draw: 1 samples in proportion to the weights, 0 just ranks.
TEMPERATURE = 1.0
SEED = 17
#: Most well-rated documents that the target model learns from: a random sample of them beyond that.
MAX_TARGET_DOCUMENTS = 50_000
REPEATED = 0x9E3779B1


def ngram_buckets(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """Hash buckets of a text's single tokens and neighbouring pairs, in lower case.

    A token equal to the one before it is replaced by one common mark, so that
    repetition itself is a feature.
    """
    tokens = TOKEN.findall(text.lower())
    hashes = np.fromiter(map(word_hash, tokens), np.uint64, len(tokens))
    if not tokens:
        return hashes.astype(np.int64)
    marked = hashes.copy()
    marked[1:][hashes[1:] == hashes[:-1]] = REPEATED
    pairs = marked[:-1] * np.uint64(0x100000001B3) + marked[1:]
    pairs ^= pairs >> np.uint64(29)
    return (np.concatenate((marked, pairs)) % np.uint64(buckets)).astype(np.int64)


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """N-gram counts of all texts by bucket: each task adds up its own before the shuffle."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in small_batches(batches):
            for text in batch.column(0):
                total += np.bincount(ngram_buckets(text.as_py(), buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = texts.mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets)
    for bucket, n in sums.collect():
        counts[bucket] = n
    return counts


def importance_weights(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``row`` (its name) and ``log_weight``: log of target over raw likelihood of each whole text.

    Both generative models are bags of hashed n-grams with add-one smoothing,
    counted over all of ``target`` and all of ``docs``.  A text's own n-grams
    are taken out of the raw counts, which would else speak against it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    whole = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    wanted, raw = _bucket_counts(target.select(whole), buckets) + 1, _bucket_counts(docs.select(whole), buckets) + 1
    log_wanted, total = np.log(wanted / wanted.sum()), raw.sum()

    def weight(text: str) -> float:
        found = ngram_buckets(text, buckets)
        others = raw[found] - np.bincount(found, minlength=buckets)[found]
        return float((log_wanted[found] - np.log(np.maximum(others, 1))).sum() + len(found) * np.log(total - len(found)))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            weights = [weight(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(weights, pa.float64())], ["doc_id", "row", "log_weight"])

    named = docs.select(F.col("doc_id").cast("bigint"), row_name(docs).alias("row"), whole)
    return named.mapInArrow(weighed, "doc_id bigint, row bigint, log_weight double")


def _separating_weight(weights: DataFrame, labels: DataFrame) -> float:
    """The log weight that best separates labelled good from bad documents; -inf without both."""
    squeezed = F.signum("log_weight") * F.log1p(F.abs("log_weight"))
    judged = weights.join(labels.select(F.col("doc_id").alias("_id"), "quality"), F.col("doc_id") == F.col("_id"))
    bins = judged.groupBy(F.round(squeezed, 2).alias("bin")).agg(
        F.sum((F.col("quality") == 1).cast("int")).alias("good"), F.sum((F.col("quality") == 0).cast("int")).alias("bad")
    )
    rows = np.array(sorted((r["bin"], r["good"] or 0, r["bad"] or 0) for r in bins.collect()), float).reshape(-1, 3)
    if not len(rows) or not rows[:, 2].sum() or not rows[:, 1].sum():
        return -np.inf
    good, bad = rows[:, 1] / rows[:, 1].sum(), rows[:, 2] / rows[:, 2].sum()
    lost = np.concatenate(([0], np.cumsum(good)))
    missed = np.concatenate((np.cumsum(bad[::-1])[::-1], [0]))
    errors = lost + missed
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate(([rows[0, 0] - 0.01], (rows[1:, 0] + rows[:-1, 0]) / 2, [rows[-1, 0] + 0.01]))
    cut = edges[best[len(best) // 2]]
    return float(np.sign(cut) * np.expm1(abs(cut)))


def resample(docs: DataFrame, labels: DataFrame, temperature: float = TEMPERATURE, seed: int = SEED) -> DataFrame:
    """The documents drawn: ``doc_id``, ``row`` (its name) and ``log_weight``.

    The target is the text of every second document labelled ``quality`` 1, at
    most ``MAX_TARGET_DOCUMENTS``; the other labelled documents set the number
    drawn.  Adding Gumbel noise to the log weights and keeping the k largest
    draws k documents without replacement; k is the number of documents on the
    good side of the weight that best separates the labelled ones.  The noise
    is a hash of ``doc_id`` and text, so a draw can be repeated.

    Null and empty texts have log weight 0.  Documents with a null ``doc_id``
    have no label but are drawn like others; equal rows get equal scores.
    Other columns are ignored and an empty table gives no rows.  Without labels
    of both kinds nothing can be told apart and every document is kept.
    """
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2)) == 1
    good = labels.where((F.col("quality") == 1) & ~held_out).select(F.col("doc_id").alias("_id")).distinct()
    share = MAX_TARGET_DOCUMENTS / max(good.count(), 1)
    # Bounded by MAX_TARGET_DOCUMENTS, so it may be sent to every task and no text is shuffled.
    sample = F.broadcast(good.where(F.pmod(F.xxhash64("_id", F.lit(seed + 1)), F.lit(2**30)) < int(2**30 * min(1, share))))
    target = docs.join(sample, docs["doc_id"] == sample["_id"], "left_semi")
    weights, _ = store(importance_weights(docs, target), "quality_weights")
    cut = _separating_weight(weights, labels.where(held_out))
    wanted = weights.where(F.col("log_weight") > cut).count()
    uniform = (F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(2**40)) + 0.5) / 2**40
    noisy = weights.withColumn("_key", F.col("log_weight") - temperature * F.log(-F.log(uniform)))
    ranked, _ = with_position(noisy, F.desc("_key"), F.col("row"))
    return ranked.where(F.col("position") < wanted).select("doc_id", "row", "log_weight")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the draw leaves out; ``doc_id`` may be null or repeated."""
    return pick_rows(docs, resample(docs, labels).select("row"))


def selected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents whose text resembles the well-rated ones, with their log weight."""
    drawn = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return drawn.select("doc_id", "log_weight")
