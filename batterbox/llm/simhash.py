"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.components import connected_components
from batterbox.llm.tables import pick_rows, read_table, row_name, store
from batterbox.llm.text import small_batches
from batterbox.session import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BLOCKS = 4
#: Members of one block compared pair by pair; larger blocks are linked over shared neighbours.
PAIRED_MEMBERS = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are the runs between ASCII white space after lower-casing A-Z.  Each
    run of ``shingle_words`` words, repeats included, is hashed with XXH64; a
    bit is set when over half of the hashes have it.  A shorter text is one
    shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (signed 64-bit SimHash) of every document's whole text."""
    ship_package(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            fps = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        hashed, "doc_id bigint, fp bigint"
    )


def _block_masks(blocks: int, shared: int) -> list[int]:
    """Signed 64-bit masks that keep ``shared`` of ``blocks`` equal slices of a fingerprint."""
    width = 64 // blocks
    slices = [((1 << (64 - i * width if i == blocks - 1 else width)) - 1) << (i * width) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(slices, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits.

    ``distinct`` has one row per fingerprint: ``fp`` and ``node``, its id.  Two
    fingerprints within ``max_distance`` bits agree on at least ``blocks -
    max_distance`` of ``blocks`` slices, so they meet in a join on that many
    slices, where the distance is checked.  A block with many members is not
    compared pair by pair: its members are listed under every value at most
    half the distance away, and two fingerprints share such a value exactly
    when they are within the distance.  At most 65 fingerprints share one
    value, so a crowded block costs rows in proportion to its members.
    """
    if max_distance not in (0, 2) or blocks <= max_distance:
        raise ValueError("max_distance must be 0 or 2, and below the number of blocks")
    masks = _block_masks(blocks, blocks - max_distance)
    keyed = distinct.select(
        "fp", "node",
        F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m).cast("bigint")) for m in masks])).alias("slice", "part"),
    )
    sizes = keyed.groupBy("slice", "part").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocked, _ = store(keyed.join(sizes, ["slice", "part"]), "simhash_blocks")

    paired = blocked.where(F.col("members") <= PAIRED_MEMBERS)
    left = paired.select("slice", "part", F.col("fp").alias("fp_a"), F.col("node").alias("a"))
    right = paired.select("slice", "part", F.col("fp").alias("fp_b"), F.col("node").alias("b"))
    same_block = (left["slice"] == right["slice"]) & (left["part"] == right["part"])
    close = left.join(right, same_block & (F.col("a") < F.col("b")) & (_distance("fp_a", "fp_b") <= max_distance))

    crowded = blocked.where(F.col("members") > PAIRED_MEMBERS).select("fp", "node").distinct()
    near = [F.col("fp")]
    if max_distance:
        near += [F.col("fp").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63)).cast("bigint")) for i in range(64)]
    listed = crowded.select("node", F.explode(F.array(*near)).alias("near"))
    shared = listed.groupBy("near").agg(F.collect_list("node").alias("nodes")).where("size(nodes) > 1")
    starred = shared.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).where("a < b")
    return close.select("a", "b").union(starred).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id``, ``fp``, ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Equal fingerprints are collapsed before any comparison, so copies cost one
    row whatever their number.  Null, empty and blank texts have fingerprint 0
    and are linked like others; columns besides ``doc_id`` and ``text`` are
    ignored; an empty table gives an empty result.
    """
    hashed, _ = store(fingerprints(docs, shingle_words), "simhash")
    distinct, _ = store(hashed.groupBy("fp").agg(F.min("doc_id").alias("node")), "simhash_distinct")
    groups = connected_components(link_fingerprints(distinct, max_distance))
    classes = distinct.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(classes, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest ``doc_id``, a null one last.

    ``doc_id`` may be null or repeated; of equal rows one stays.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    names = docs.select(row_name(docs).alias("doc_id"), "text")
    ids = docs.select(row_name(docs).alias("doc_id"), F.col("doc_id").cast("bigint").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", F.col("doc_id").alias("row")))
    kept = near_duplicates(names).join(ids, "doc_id").groupBy("component_id").agg(first.alias("first")).select("first.row")
    return pick_rows(docs, kept).withColumn(row, row_name(docs)).dropDuplicates([row]).drop(row)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
