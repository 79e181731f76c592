"""Web archives (WARC): writing with revisits, and reading by verified record boundaries."""

from __future__ import annotations

import hashlib
import re
from datetime import UTC, datetime
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batterbox.llm.tables import read_table, store
from batterbox.session import remove_own_path, ship_package, work_dir

MAGIC = "WARC/1.1\r\n"
#: Tells readers that a revisit stands for a payload with the same digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
#: Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 100
_HEADER = re.compile(rb"([A-Za-z-]+): *([^\r\n]*)\r\n")
_FIELDS = {b"warc-type": "record_type", b"warc-record-id": "record_id", b"warc-refers-to": "refers_to", b"warc-payload-digest": "digest"}
_PIECES = (
    "path string, block bigint, name bigint, start bigint, length bigint, size bigint, record_type string, record_id string, "
    "refers_to string, digest string, own_digest string, payload_bytes bigint"
)


def write_archives(pages: DataFrame, path: str, captured: datetime | None = None) -> None:
    """Write one record per page under ``path``; equal payloads are stored once.

    The payload is the ``html`` in UTF-8 (null: empty).  Of pages with equal
    payloads of ``MIN_REVISIT_BYTES`` or more, the smallest ``page_id`` is a
    response and the others are revisits that name it.  Copies are found on
    digests alone; page texts are joined with the outcome by ``page_id`` and
    digest, so a payload shared by many pages does not gather in one task.

    Every row gets a record, named by its ``page_id`` and digest.  Pages that
    repeat a ``page_id`` with another payload are therefore told apart.  A page
    without a ``page_id`` is never named by a revisit, but can be one.
    ``captured`` (default: now) dates all records.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digest = F.sha2(html, 256).alias("digest")
    digests = pages.select("page_id", digest, F.octet_length(html).alias("size"))
    digests = digests.where(F.col("size") >= MIN_REVISIT_BYTES)
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = F.col("refers_to").isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") > F.col("refers_to")))
    revisits = digests.join(shared, "digest").where(later)
    known, _ = store(revisits.select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "refers_to").distinct(), "revisits")
    joined = pages.select("page_id", F.col("url").cast("string").alias("url"), html.alias("html"), digest).join(
        known, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left"
    )

    def name(page_id: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("none")), F.lit(":"), "digest", F.lit(">"))

    again = F.col("refers_to").isNotNull()
    payload = F.when(again, "").otherwise(F.col("html"))
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")
    record = F.concat(
        F.lit(MAGIC),
        F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name("page_id"),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), target,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), "digest",
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), name("refers_to"))).otherwise(""),
        F.lit("\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit(RECORD_END), payload,
    )
    joined.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def _pieces(archives: DataFrame) -> DataFrame:
    """What stands between two occurrences of the magic, with the record it claims to start.

    ``start`` counts bytes from the start of the file block; ``size`` is the
    whole length of the claimed record, or null.
    """
    magic, end = len(MAGIC), len(RECORD_END)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, block = 0, None
        schema = pa.schema([
            (field, pa.int64() if kind == "bigint" else pa.string()) for field, kind in (c.split() for c in _PIECES.split(", "))
        ])
        for batch in batches:
            rows = []
            for path, first, name, value in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (path, first) != block:
                    place, block = 0, (path, first)
                row = {"path": path, "block": first, "name": name, "start": place, "length": len(value) + magic}
                head = value.find(b"\r\n\r\n")
                fields = {k.lower(): v for k, v in _HEADER.findall(value[: head + 2])} if head >= 0 else {}
                if fields.get(b"content-length", b"").isdigit():
                    size = int(fields[b"content-length"])
                    row |= {field: fields[k].decode("utf-8", "replace") for k, field in _FIELDS.items() if k in fields}
                    row |= {"size": magic + head + 4 + size + end, "payload_bytes": size}
                    if head + 4 + size <= len(value):
                        row["own_digest"] = hashlib.sha256(value[head + 4 : head + 4 + size]).hexdigest()
                rows.append(row)
                place += len(value) + magic
            yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.mapInArrow(parsed, _PIECES)


def _read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Everything between two magics: its file and block, ``name`` (a hash of its bytes) and ``value``."""
    lines = spark.read.option("lineSep", MAGIC).text(path)
    place = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block")]
    return lines.select(*place, F.xxhash64("value").alias("name"), F.col("value").cast("binary"))


def _reachable(pieces: DataFrame) -> DataFrame:
    """The pieces that start a record: those on the chain from the start of their file.

    Neighbouring pieces that point at each other form a run, so an archive
    without a magic inside a payload is one run.  From run to run the chain is
    followed by pointer jumping: each round doubles the distance covered.
    """
    spark = pieces.sparkSession
    in_file = Window.partitionBy("path").orderBy("offset")
    follows = F.lag("next").over(in_file) == F.col("offset")
    run = F.sum(F.when(follows, 0).otherwise(1)).over(in_file)
    runs, _ = store(pieces.withColumn("run", run), "archive_runs")
    exits = runs.groupBy("path", "run").agg(F.max_by("next", "offset").alias("exit"))
    entries = runs.select("path", F.col("offset").alias("exit"), F.col("run").alias("to"))
    jumps, jump_path = store(
        exits.join(entries, ["path", "exit"], "left").select("path", "run", "to", F.col("exit").alias("entry")), "archive_jumps"
    )
    first = jumps.where("run = 1").select("path", "run", F.lit(0).cast("bigint").alias("entry"))
    reached, reached_path = store(first, "archive_reached")
    count = reached.count()
    while True:
        ahead = reached.select("path", "run").join(jumps.where("to is not null"), ["path", "run"])
        wider, wider_path = store(
            reached.union(ahead.select("path", F.col("to").alias("run"), "entry")).distinct(), "archive_reached"
        )
        remove_own_path(spark, reached_path)
        grown, reached, reached_path = wider.count(), wider, wider_path
        if grown == count:
            break
        count = grown
        onward = jumps.select("path", F.col("run").alias("to"), F.col("to").alias("_to"), F.col("entry").alias("_entry"))
        doubled, doubled_path = store(
            jumps.join(onward, ["path", "to"]).select("path", "run", F.col("_to").alias("to"), F.col("_entry").alias("entry")), "archive_jumps"
        )
        remove_own_path(spark, jump_path)
        jumps, jump_path = doubled, doubled_path
    return runs.join(reached, ["path", "run"]).where(F.col("offset") >= F.col("entry")).drop("run", "entry")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed archives under ``path``, payloads as digest and length.

    Returns ``record_type``, ``record_id``, ``refers_to``, ``digest`` (as
    recorded), ``own_digest`` (of the bytes read) and ``payload_bytes``.

    Files are read in blocks by many tasks.  Each task lists the places where a
    record seems to start, and where that record would end.  Payloads may hold
    the same magic, so only places on the chain of records from the start of a
    file are kept.  A payload that holds the magic is put together from its
    pieces in a second, joined reading; archives without one skip that.
    """
    ship_package(spark)
    listed, _ = store(_pieces(_read_pieces(spark, path)), "archive_pieces")
    # A block's first byte in the file: the lengths of the blocks before it.
    blocks = listed.groupBy("path", "block").agg(F.sum("length").alias("bytes"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    # What a file has before its first magic is an empty piece, which shifts all others by one magic.
    offset = F.col("base") + F.col("start") - len(MAGIC)
    placed = listed.join(blocks, ["path", "block"]).withColumn("offset", offset)
    records = _reachable(placed.where("offset >= 0").withColumn("next", F.col("offset") + F.col("size")))
    records, _ = store(records.where("size is not null"), "archive_records")
    fields = ["record_type", "record_id", "refers_to", "digest", "own_digest", "payload_bytes"]
    whole = records.where("own_digest is not null").select(*fields)
    split = records.where("own_digest is null")
    if split.isEmpty():
        return whole
    return whole.union(_assembled(spark, path, split, placed).select(*fields))


def _assembled(spark: SparkSession, path: str, split: DataFrame, placed: DataFrame) -> DataFrame:
    """Records whose payload holds the magic, with the digest of all their pieces.

    The second reading finds the pieces by file and hash, not by place, so it
    may cut the files into other blocks than the first one.
    """
    starts = split.select("path", "offset", F.struct(F.col("offset").alias("record"), "next").alias("own"))
    upto = Window.partitionBy("path").orderBy("offset")
    # Records do not overlap: a piece can only belong to the last record that starts before it.
    owned = placed.select("path", "offset", "name").join(starts, ["path", "offset"], "left")
    owned = owned.withColumn("own", F.last("own", ignorenulls=True).over(upto)).where("offset < own.next")
    inside, _ = store(owned.select("path", "name", "offset", "own.record"), "archive_parts")
    wanted = inside.select("path", "name").distinct()
    again = _read_pieces(spark, path).join(wanted, ["path", "name"], "left_semi").groupBy("path", "name").agg(F.first("value").alias("value"))
    parts = again.join(inside, ["path", "name"]).groupBy("path", "record").agg(
        F.sort_array(F.collect_list(F.struct("offset", F.concat(F.lit(MAGIC).cast("binary"), "value").alias("bytes")))).alias("parts")
    )
    record = F.aggregate("parts", F.lit(b"").cast("binary"), lambda done, part: F.concat(done, part["bytes"]))
    payload = F.expr(f"substring(bytes, cast(size - payload_bytes - {len(RECORD_END)} + 1 as int), cast(payload_bytes as int))")
    joined = split.drop("own_digest").join(
        parts.select("path", F.col("record").alias("offset"), record.alias("bytes")), ["path", "offset"]
    )
    return joined.withColumn("own_digest", F.sha2(payload, 256))


def page_records(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives, read them back, and give the record of each page.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``; a revisit has the payload of the response it refers to.
    Null and empty pages have an empty payload; pages whose ``page_id`` is null or
    repeated each have their row; an empty table gives no rows.
    """
    spark = pages.sparkSession
    path = work_dir(spark, "archives")
    write_archives(pages, path)
    records = read_archives(spark, path)

    def page(column: str) -> F.Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d+):\w+>$", 1).try_cast("bigint")

    read = records.select(
        page("record_id").alias("page_id"), "payload_bytes", "own_digest", "record_type", page("refers_to").alias("refers_to"),
        "record_id", F.col("refers_to").alias("response_id"),
    )
    responses = read.where("record_type = 'response'")
    full = responses.select(F.col("record_id").alias("_id"), F.col("payload_bytes").alias("_bytes"), F.col("own_digest").alias("_digest"))
    revisits = read.where("record_type = 'revisit'").join(full.dropDuplicates(["_id"]), F.col("response_id") == F.col("_id"), "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.withColumnRenamed("own_digest", "payload_digest").select(*columns).union(
        revisits.drop("payload_bytes").withColumnsRenamed({"_bytes": "payload_bytes", "_digest": "payload_digest"}).select(*columns)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive record of every page."""
    return page_records(read_table(spark, data_dir, "pages"))
