"""The language of texts, from string kernels against a few landmark texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.tables import read_table
from batterbox.llm.text import small_batches
from batterbox.session import ship_package

#: Letter runs of 1 to this length are compared.
LONGEST_GRAM = 3
#: Present runs are told apart by this many bits of their hash.
GRAM_BITS = 14
#: Labelled texts used for training, and those of them that serve as landmarks, shared out over the languages.
MAX_TRAINING_TEXTS = 4000
LANDMARKS = 128
PENALTY = 1e-2
UNKNOWN = "und"
#: Each third part of the documents, by checksum of their id, is kept out of training.
FOLDS, HELD_OUT_FOLD = 3, 1
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def present_grams(text: str | None, longest: int = LONGEST_GRAM, bits: int = GRAM_BITS) -> np.ndarray | None:
    """Which hashed runs of 1 to ``longest`` characters a whole text holds; None if it has no letter.

    Letters are lower-cased; everything else reads as a blank.
    """
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32).astype(np.uint64)
    found, runs = np.zeros(1 << bits, bool), np.zeros_like(codes)
    for size in range(1, longest + 1):
        runs = runs[: len(codes) - size + 1] * np.uint64(0x110001) + codes[size - 1 :]
        found[(runs * _SPREAD) >> np.uint64(64 - bits)] = True
    return found


def blended_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of runs that each text of ``a`` has in common with each text of ``b`` (cosine of presence)."""
    a, b = a.astype(np.float32), b.astype(np.float32)
    sizes = np.sqrt(np.outer(a.sum(axis=1), b.sum(axis=1)))
    return (a @ b.T) / np.maximum(sizes, 1)


@dataclass
class LanguageModel:
    """Landmark texts as present runs, and a column of kernel weights per language."""

    langs: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        return blended_kernel(present, self.landmarks) @ self.weights


def fit_ridge(present: np.ndarray, langs: np.ndarray, landmarks: int = LANDMARKS, penalty: float = PENALTY) -> LanguageModel:
    """One-versus-rest kernel ridge regression in the space that the landmarks span (Nystrom).

    The first texts of each language are its landmarks.
    """
    names = sorted(set(langs.tolist()))
    each = max(landmarks // max(len(names), 1), 1)
    chosen = [i for name in names for i in np.flatnonzero(langs == name)[:each]]
    marks = present[chosen]
    values, vectors = np.linalg.eigh(blended_kernel(marks, marks).astype(np.float64))
    used = values > 1e-6
    whiten = vectors[:, used] / np.sqrt(values[used])
    mapped = np.concatenate([blended_kernel(present[i : i + 500], marks) for i in range(0, len(present), 500)]) @ whiten
    truth = (langs[:, None] == np.array(names)[None, :]).astype(float)
    ridge = np.linalg.solve(mapped.T @ mapped + penalty * len(mapped) * np.eye(mapped.shape[1]) / len(names), mapped.T @ truth)
    return LanguageModel(names, marks, (whiten @ ridge).astype(np.float32))


def fit_languages(labelled: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> LanguageModel | None:
    """Learn the values of ``lang`` from ``text``; None if no row has both.

    At most about ``max_texts`` different texts are used, the same number of
    each language, picked by a hash of the text, so copies count once.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
    texts = rows.select("lang", F.xxhash64("text").alias("name")).distinct()
    sizes = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.lit(max_texts) / F.lit(max(sizes.count(), 1)) / F.col("n")
    uniform = F.pmod(F.xxhash64("name"), F.lit(1 << 30)) / (1 << 30)
    # Bounded by max_texts, so it may be sent to every task.
    sample = F.broadcast(texts.join(sizes, "lang").where(uniform < share).select("lang", "name"))
    chosen = rows.withColumn("name", F.xxhash64("text")).join(sample, ["lang", "name"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, int]] = set()
        for batch in small_batches(batches):
            out = []
            for lang, name, text in zip(*batch.columns, strict=True):
                key = (lang.as_py(), name.as_py())
                present = None if key in seen else present_grams(text.as_py())
                seen.add(key)
                if present is not None:
                    out.append((*key, np.packbits(present).tobytes()))
            columns = list(zip(*out, strict=True)) or [(), (), ()]
            types = (pa.string(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["lang", "name", "grams"])

    found = chosen.select("lang", "name", "text").mapInArrow(listed, "lang string, name bigint, grams binary")
    table = found.groupBy("lang", "name").agg(F.first("grams").alias("grams")).orderBy("name", "lang").toArrow()
    if not table.num_rows:
        return None
    packed = np.frombuffer(b"".join(table["grams"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
    return fit_ridge(np.unpackbits(packed, axis=1).view(bool), np.array(table["lang"].to_pylist()))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row's whole text.

    ``score`` is the regression value of the winning language, held to 0 to 1;
    of equal values the first language wins.  Texts without a letter, null and
    empty ones included, are ``und`` with score 0, as is every text without a
    model.  ``doc_id`` is only carried along: it may be null or repeated.
    Other columns are ignored; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            langs, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            present = [present_grams(text.as_py()) if model else None for text in batch.column(1)]
            known = [i for i, grams in enumerate(present) if grams is not None]
            if known:
                values = model.scores(np.stack([present[i] for i in known]))
                langs[known] = np.array(model.langs, object)[values.argmax(axis=1)]
                scores[known] = np.clip(values.max(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        judged, "doc_id bigint, lang_pred string, score double"
    )


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept out of training, by a checksum of its id; a null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
