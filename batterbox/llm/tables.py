"""Input tables and stored intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.session import work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write a table under the shared checkpoint folder; return it reread, and its path.

    The reread table has no lineage, so losing an executor costs a re-read, and
    Spark knows its exact size when it picks a join.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def row_name(docs: DataFrame) -> Column:
    """A hash that names a document by ``doc_id`` and ``text``, null or not.

    Decisions about documents are joined back on it, so they hold for documents
    without an id and never for another text under the same id.  Equal rows
    share a name.
    """
    parts = [docs["doc_id"].cast("string"), docs["text"].cast("string")]
    return F.xxhash64(*[part for c in parts for part in (c.isNull(), F.coalesce(c, F.lit("")))])


def pick_rows(docs: DataFrame, names: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose name is in ``names.row``; with ``left_anti``, the others."""
    return docs.join(names, row_name(docs) == names["row"], how)
