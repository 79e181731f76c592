"""The corpus pipeline and its stages, on made-up documents with null, repeated and shared ids."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from batterbox.llm import containment, hilbert, quality, secrets, simhash, warc

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, blob string"


def table(spark, rows):
    """Documents of (doc_id, text), with extra columns whose names the stages use inside."""
    full = [(i, t, "en", f"host/{i}", None if t is None else len(t), "r", "b") for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def texts_of(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def sentence(rng, words=60):
    return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(words))


def test_secrets_leave_documents_without_a_unique_id(spark):
    # The credentials are made up for the test.
    secret, clean = "now password = 'abcdef1' x", "a much longer clean text here"
    rows = [(1, secret), (1, secret), (None, secret), (2, secret), (2, clean), (None, None)]
    found = texts_of(secrets.redact_secrets(table(spark, rows)))
    gone = "now [SECRET]' x"
    assert found == sorted([(1, gone), (1, gone), (None, gone), (2, gone), (2, clean), (None, None)], key=str)


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(1)
    one, two, three = sentence(rng), sentence(rng), sentence(rng)
    rows = [(5, one), (4, one), (None, one), (7, two), (7, two), (7, three), (None, None), (None, "")]
    found = texts_of(simhash.drop_near_duplicates(table(spark, rows)))
    assert found[:-1] == sorted([(4, one), (7, two), (7, three)], key=str) and found[-1][0] is None
    assert simhash.drop_near_duplicates(table(spark, [])).count() == 0


def test_benchmark_items_leave_documents_without_an_id(spark):
    rng = random.Random(2)
    item, clean = sentence(rng, 30), sentence(rng)
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    rows = [(None, f"x {item} y"), (3, item), (3, clean), (None, clean), (4, None)]
    assert texts_of(containment.drop_contaminated(table(spark, rows), items)) == sorted([(3, clean), (None, clean), (4, None)], key=str)


def good_and_bad(rng, count):
    good = [(i, " ".join(rng.choices(["river", "stone", "walks", "under", "light", "again"], k=50))) for i in range(0, count, 2)]
    return good, [(i + 1, "zz " * 40 + " ".join(rng.choices(["buy", "cheap", "click"], k=30))) for i, _ in good]


def test_quality_judges_documents_without_an_id(spark):
    rng = random.Random(3)
    good, bad = good_and_bad(rng, 200)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id bigint, quality int")
    odd = [(None, good[0][1]), (None, bad[0][1]), (2, good[1][1]), (2, bad[1][1])]
    found = texts_of(quality.keep_good_documents(table(spark, good + bad + odd), labels))
    assert found == sorted([*good, odd[0], odd[2]], key=str)


def test_pipeline_from_documents_to_tokens(spark, tmp_path):
    # The credential is made up for the test.
    rng = random.Random(4)
    good, bad = good_and_bad(rng, 200)
    item = " ".join(rng.choices(["river", "stone", "walks", "under", "light", "again"], k=40))
    extra = [(900, good[0][1]), (901, f"{item} river stone"), (902, good[3][1] + " again token = abcdef123"), (None, good[5][1])]
    table(spark, good + bad + extra).drop("row", "blob").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(200)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The copies leave, as do the item's document and everything badly rated.
    assert set(found) - {902} == {i for i, _ in good}
    assert all(r.n_tokens > 0 for r in found.values())


@pytest.mark.parametrize("first, second", [(3000, 1100), (1100, 1 << 27)])
def test_archives_may_be_split_differently_in_each_reading(spark, monkeypatch, first, second):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:9>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = spark.createDataFrame([(i, "u", f"{i} " + "x" * (i % 7 * 90) + inner * (i % 3)) for i in range(80)], "page_id bigint, url string, html string")
    read, sizes = warc._read_pieces, iter([first, second])

    def resized(*args):
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(next(sizes)))
        pieces = read(*args)
        pieces.rdd.getNumPartitions()  # fixes the split size of this reading
        return pieces

    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(warc, "_read_pieces", resized)
    try:
        found = {r.page_id: r.payload_digest for r in warc.page_records(pages.coalesce(2)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert found == {r.page_id: hashlib.sha256(r.html.encode()).hexdigest() for r in pages.collect()}


def test_sources_with_a_common_prefix_lie_apart(spark):
    docs = table(spark, [(i % 8, "same") for i in range(400)])
    shards = hilbert.hilbert_shards(docs, shards=8, dimensions=("source",)).groupBy("shard")
    found = shards.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(i, i, 50) for i in range(8)]
    rows = hilbert.hilbert_shards(docs, shards=8).toPandas()
    assert rows["size"].eq(4 + hilbert.ROW_OVERHEAD_BYTES).all() and rows["text_crc32"].nunique() == 1
