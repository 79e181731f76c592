"""Benchmark items inside documents, proposed by their rarest shingles and counted over the whole text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.tables import pick_rows, read_table, row_name, store
from batterbox.llm.text import small_batches, word_hash
from batterbox.session import ship_package

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Bits of the filter that keeps shingles of no item out of the join. Its size does not depend on the data.
FILTER_BITS = 26


def shingle_hashes(text: str, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hashes of a text's word shingles, in order; a shorter text is one shingle."""
    words = WORD.findall(text.lower())
    hashes = np.fromiter(map(word_hash, words), np.uint64, len(words))
    last = min(shingle_words, len(words)) - 1
    joined = np.zeros(max(len(words) - last, 0) if words else 0, np.uint64)
    for place in range(last + 1):
        joined = (joined ^ (joined >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[place : place + len(joined)]
    return joined


def _item_shingles(items: DataFrame) -> DataFrame:
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, np.unique(shingle_hashes(text)).view(np.int64)) for i, text in zip(batch["item_id"], batch["text"], strict=True)]
            yield pd.DataFrame([row for row in rows if len(row[1])], columns=["item_id", "shingles"])

    whole = items.where("text is not null").select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
    return whole.mapInPandas(hashed, "item_id bigint, shingles array<bigint>").withColumn("item", F.monotonically_increasing_id())


def _rarest_shingles(sketches: DataFrame, min_containment: float) -> DataFrame:
    """Rows ``key``, ``item``: as many shingles of each item as no document that contains it can lack.

    A document may lack ``size - needed`` shingles, so it has at least one of any
    ``size - needed + 1``.  Those that the fewest items share propose the fewest pairs.
    """
    each = sketches.select("item", F.size("shingles").alias("size"), F.explode("shingles").alias("key"))
    ranked = each.join(each.groupBy("key").agg(F.count(F.lit(1)).alias("items")), "key").groupBy("item", "size").agg(
        F.sort_array(F.collect_list(F.struct("items", "key"))).alias("ranked")
    )
    needed = F.greatest(F.ceil(F.col("size") * min_containment - 1e-6), F.lit(1)).cast("int")
    return ranked.select("item", F.explode(F.slice("ranked", 1, F.col("size") - needed + 1)["key"]).alias("key"))


def _shingle_filter(sketches: DataFrame) -> np.ndarray:
    """A bit array with two bits set for every shingle of an item."""
    shingle = F.explode("shingles").alias("shingle")
    ends = F.array(F.shiftrightunsigned("shingle", 64 - FILTER_BITS), F.col("shingle").bitwiseAND(F.lit(2**FILTER_BITS - 1)))
    octets = sketches.select(shingle).select(F.explode(ends).alias("place")).groupBy(
        F.expr("cast(place div 8 as int)").alias("octet")
    ).agg(F.expr("bit_or(shiftleft(1, cast(place % 8 as int)))").alias("bits"))
    known = np.zeros(2**FILTER_BITS // 8, np.uint8)
    for octet, bits in octets.toLocalIterator():
        known[octet] = bits
    return known


def _known_shingles(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """The distinct shingles of each whole document that pass the filter: ``doc_id``, ``held``, ``row``."""

    def passes(places: np.ndarray) -> np.ndarray:
        return (known[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, held = [], []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                shingles = shingle_hashes(text.as_py())
                shingles = shingles[passes(shingles >> np.uint64(64 - FILTER_BITS))]
                shingles = shingles[passes(shingles & np.uint64(2**FILTER_BITS - 1))]
                if len(shingles):
                    ids.append(doc_id.as_py())
                    held.append(np.unique(shingles).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(held, pa.list_(pa.int64()))], ["doc_id", "held"])

    whole = docs.where("text is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return whole.mapInArrow(filtered, "doc_id bigint, held array<bigint>").withColumn("row", F.monotonically_increasing_id())


def find_contained(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Items found inside documents: ``doc_id``, ``item_id``, ``containment``.

    Containment is the share of an item's distinct five-word shingles (letters
    and digits, lower case) that the document holds, wherever they stand in it,
    so an item interrupted by other text is found too.  A document that contains
    an item has at least one of its rarest shingles, which propose the pairs; no
    pair is missed.  The shared shingles are then counted over the whole document.

    A filter of fixed size, built from all items, keeps the other shingles of the
    documents out of the join.  Null, empty and wordless texts on either
    side match nothing; an item of fewer than five words matches only a document
    that has exactly those words; an item repeated under several ids matches under each;
    other columns are ignored; empty tables give an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sketches, _ = store(_item_shingles(items), "item_shingles")
    if sketches.isEmpty():
        return spark.createDataFrame([], "doc_id bigint, item_id bigint, containment double")
    held, _ = store(_known_shingles(docs, _shingle_filter(sketches)), "known_shingles")
    rarest, _ = store(_rarest_shingles(sketches, min_containment), "rarest_shingles")
    pairs = held.select("row", F.explode("held").alias("key")).join(rarest, "key").select("row", "item").distinct()
    shared = F.size(F.array_intersect("held", "shingles")) / F.size("shingles")
    found = pairs.join(held, "row").join(sketches, "item").select("doc_id", "item_id", shared.alias("containment"))
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")).where(
        F.col("containment") >= min_containment
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item; ``doc_id`` may be null or repeated."""
    found = find_contained(docs.select(row_name(docs).alias("doc_id"), "text"), items)
    return pick_rows(docs, found.select(F.col("doc_id").alias("row")).distinct(), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_contained(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
