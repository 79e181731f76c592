"""Documents to training tokens, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written
and reread as the ``docs`` of the next one.  All but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batterbox.llm.bpe import token_digests
from batterbox.llm.containment import drop_contaminated
from batterbox.llm.quality import keep_good_documents
from batterbox.llm.secrets import redact_secrets
from batterbox.llm.simhash import drop_near_duplicates
from batterbox.llm.tables import read_table, store


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that do not resemble the well-rated ones."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a marker."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text, and digest its tokens and their decoding."""
    return token_digests(docs)


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs, _ = store(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
