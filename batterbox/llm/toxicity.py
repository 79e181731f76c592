"""Toxicity categories by a chain of linear classifiers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.tables import read_table, store
from batterbox.llm.text import small_batches
from batterbox.session import ship_package

WORD = re.compile(r"\w+")
#: Most labelled documents used for training: a random sample of them beyond that.
MAX_TRAINING_ROWS = 10_000
#: Words known to the models: the most frequent ones found in several training documents.
MAX_WORDS = 20_000
MIN_DOCUMENTS = 4
STEM_LETTERS = 4
FOLDS = 3
STEPS = 200
RATE = 2.0
PENALTY = 1e-5
#: Words scaled by less than this are left out.
MIN_SCALE = 0.01
SEED = 11


def _words(text: str) -> set[str]:
    """Distinct words, and word starts marked ``*`` that stand for all inflections of a stem."""
    words = set(WORD.findall(text.lower()))
    return words | {word[:STEM_LETTERS] + "*" for word in words if len(word) > STEM_LETTERS}


def fit_linear(rows: np.ndarray, columns: np.ndarray, extra: np.ndarray, truth: np.ndarray, width: int) -> np.ndarray:
    """Logistic regression on present words and ``extra`` dense columns.

    ``rows`` and ``columns`` list the present words.  Words are scaled by their
    chi-square statistic with the truth, up to a tenth of the largest one, so
    that thousands of chance words carry nothing.  Returns ``width`` word weights, one weight per extra
    column, and the intercept.  Accelerated full-batch gradient descent: the
    same rows always give the same model.
    """
    count, dense = len(truth), np.column_stack([extra, np.ones(len(truth))])
    base = truth.mean() if count else 0.0
    scale = np.zeros(width)
    if 0 < base < 1:
        seen, hits = np.bincount(columns, minlength=width), np.bincount(columns, truth[rows], minlength=width)
        chi_square = (hits - seen * base) ** 2 / np.maximum(seen * base * (1 - base), 1e-9)
        scale = np.minimum(chi_square / max(0.1 * chi_square.max(initial=0), 1e-9), 1)
        scale[scale < MIN_SCALE] = 0
    telling = scale[columns] > 0
    rows, columns = rows[telling], columns[telling]
    weights = before = np.zeros(width + dense.shape[1])
    for step in range(STEPS):
        ahead = weights + step / (step + 3) * (weights - before)
        score = np.bincount(rows, (scale * ahead[:width])[columns], minlength=count) + dense @ ahead[width:]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - truth) / max(count, 1)
        slope = np.concatenate((scale * np.bincount(columns, error[rows], minlength=width), error @ dense))
        slope[:-1] += PENALTY * ahead[:-1]
        weights, before = ahead - RATE * slope, weights
    return np.concatenate((scale * weights[:width], weights[width:]))


def _chain(present: np.ndarray, models: np.ndarray, width: int) -> np.ndarray:
    """Probabilities of all categories for one document, each fed with the probabilities before it."""
    base, chances = models[:, present].sum(axis=1), np.zeros(len(models))
    for i in range(len(models)):
        score = base[i] + models[i, width : width + i] @ chances[:i] + models[i, -1]
        chances[i] = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return chances


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Fit one linear model per category, in order: vocabulary and a row of weights each.

    A model sees the words of a document and the probabilities of all earlier
    categories.  For training these come from models that did not see the
    document (out of fold), so later models learn from honest probabilities.
    At most ``MAX_TRAINING_ROWS`` labelled documents are used.
    """
    total = labels.count()
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(2**30)) < int(2**30 * min(1, MAX_TRAINING_ROWS / max(total, 1)))
    truth = F.array(*[F.coalesce(F.col(c).cast("int"), F.lit(0)) for c in categories])
    # The sample has a fixed bound, so it may be sent to every task.
    sample = F.broadcast(labels.where(chosen).select(F.col("doc_id").alias("_id"), truth.alias("truth")).dropDuplicates(["_id"]))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "truth": batch["truth"], "words": [sorted(_words(t)) for t in batch["text"]]})

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    labelled = docs.join(sample, docs["doc_id"] == sample["_id"]).select(F.col("doc_id").cast("bigint"), "truth", text)
    rows, _ = store(labelled.mapInPandas(listed, "doc_id bigint, truth array<int>, words array<string>"), "toxicity_sample")

    spread = rows.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    frequent = spread.where(F.col("n") >= MIN_DOCUMENTS).orderBy(F.desc("n"), "word").limit(MAX_WORDS)
    vocabulary = {r["word"]: i for i, r in enumerate(frequent.collect())}
    width, depth = len(vocabulary), len(categories)

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        fold, category = int(group["left_out"].iloc[0]), int(group["category"].iloc[0])
        group = group.sort_values("doc_id", ignore_index=True)
        present = [np.array([vocabulary[w] for w in words if w in vocabulary], np.int64) for words in group["words"]]
        extra = np.stack(group["earlier"].to_numpy()).reshape(len(group), category)
        truth = np.array([t[category] for t in group["truth"]], float)
        train = (group["fold"] != fold).to_numpy()
        used = [p for p, keep in zip(present, train, strict=True) if keep]
        places = np.repeat(np.arange(len(used)), [len(p) for p in used])
        weights = fit_linear(places, np.concatenate([*used, np.zeros(0, np.int64)]), extra[train], truth[train], width)
        held = np.flatnonzero(~train)
        scores = [weights[present[i]].sum() + extra[i] @ weights[width:-1] + weights[-1] for i in held]
        chances = 1 / (1 + np.exp(-np.clip(np.array(scores, float), -30, 30)))
        return pd.DataFrame({
            "left_out": [fold], "weights": [weights], "ids": [group["doc_id"].to_numpy()[held]], "chances": [chances],
        })

    models = np.zeros((depth, width + depth))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")
    current = rows.select("doc_id", "truth", "words", fold.alias("fold"), F.array().cast("array<double>").alias("earlier"))
    for category in range(depth):
        # One group per fold left out, and one, -1, that leaves none out.
        runs = current.withColumn("left_out", F.explode(F.array(*map(F.lit, range(-1, FOLDS))))).withColumn("category", F.lit(category))
        results, _ = store(
            runs.groupBy("left_out").applyInPandas(
                fitted, "left_out int, weights array<double>, ids array<bigint>, chances array<double>"
            ),
            "toxicity_models",
        )
        whole = results.where("left_out = -1").select("weights").first()
        if whole is None:
            break
        weights = np.array(whole["weights"])
        models[category, : width + category], models[category, -1] = weights[:-1], weights[-1]
        if category + 1 < depth:
            out_of_fold = results.select(F.explode(F.arrays_zip("ids", "chances")).alias("z")).select(
                F.col("z.ids").alias("doc_id"), F.col("z.chances").alias("chance")
            )
            current = current.join(out_of_fold, "doc_id").withColumn("earlier", F.array_append("earlier", F.col("chance"))).drop("chance")
    return vocabulary, models


def category_probabilities(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """``doc_id`` and one probability per category, in chain order, for every document.

    ``labels`` has ``doc_id`` and a 0/1 column per category; null counts as 0.
    Whole texts are scored; null and empty texts have no words and get the
    models' base rates.  Without any labelled document every probability is
    0.5.  Other columns are ignored, repeated rows are each scored, and an
    empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    vocabulary, models = fit_chain(docs, labels, categories)
    width = len(vocabulary)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            chances = np.zeros((batch.num_rows, len(categories)))
            for i, text in enumerate(batch.column(1)):
                known = [vocabulary[w] for w in _words(text.as_py()) if w in vocabulary]
                chances[i] = _chain(np.array(known, np.int64), models, width)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, chances.T)], ["doc_id", *categories])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    schema = "doc_id bigint, " + ", ".join(f"`{c}` double" for c in categories)
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text")).mapInArrow(scored, schema)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents judged toxic, with the probability that they are and that they are toxic junk.

    Junk comes first in the chain, so the toxicity verdict builds on it.
    """
    labels = read_table(spark, data_dir, "labels")
    labels = labels.withColumn("toxic_junk", ((F.col("toxic") == 1) & (F.col("quality") == 0)).cast("int"))
    found = category_probabilities(read_table(spark, data_dir, "documents"), labels, ["toxic_junk", "toxic"])
    return found.where("toxic >= 0.5")
