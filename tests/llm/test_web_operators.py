"""URL, archive and embedding operators against brute force, on made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from batterbox.llm import spherical, url_filter, warc


def test_urls_follow_the_longest_rule_and_then_the_model(spark):
    urls = [None, "", "no scheme", "HTTP://A.Example.COM/en/1?x", "https://www.example.com/en/2", "http://b.com", "http://x.net/es/1#a"]
    urls += [f"http://good{i}.com/plain/{i}" for i in range(60)] + [f"http://spam{i}.net/fr/win-{i}" for i in range(60)]
    urls += ["http://spam7.org/win-3", "http://good7.org/plain/3"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id bigint, url string, host string, gram string")
    rows = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert len(rows) == len(urls)
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(7)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, rows[2].verdict),
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("b.com", "", None, rows[5].verdict), ("x.net", "/es/1", "net/es/", "block"),
    ]
    assert (rows[len(urls) - 2].verdict, rows[len(urls) - 1].verdict) == ("block", "allow")
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_archives_survive_payloads_that_look_like_records(spark):
    # Made-up payloads that hold whole archive records and bare magics.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:9>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rows = [(i, f"http://a/{i}", "x" * (i % 9 * 40) + inner * (i % 3) + "WARC/1.1\r\n" * (i % 2) + "é\r\n\r\n") for i in range(60)]
    rows += [(100, None, None), (101, "a b\n", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = {r.page_id: r for r in warc.page_records(pages).collect()}
        assert warc.page_records(pages.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    first = {}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        response = first.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        expected = ("response", None) if response == page_id else ("revisit", response)
        assert (row.record_type, row.refers_to) == expected


def test_pages_with_null_or_repeated_ids_keep_their_records(spark):
    # Made-up pages: ids that are null, or repeated with the same and with another payload.
    long, other = "long page " * 20, "another page " * 20
    rows = [(1, long), (None, "short"), (2, long), (None, long), (2, other), (3, other), (3, "x"), (None, other * 2), (None, other * 2), (1, long), (4, "last")]
    pages = spark.createDataFrame([(i, "http://a/b", html) for i, html in rows], "page_id bigint, url string, html string").coalesce(1)
    found = [(r.page_id, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to) for r in warc.page_records(pages).collect()]
    revisits = {(2, long): 1, (None, long): 1, (3, other): 2}
    expected = [
        (i, hashlib.sha256(html.encode()).hexdigest(), len(html), "revisit" if (i, html) in revisits else "response", revisits.get((i, html)))
        for i, html in rows
    ]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(120, 16))
    near = base[:60] + rng.normal(size=(60, 16)) * 0.2
    crowd = base[0] + rng.normal(size=(150, 16)) * 0.05
    vectors = [list(map(float, v)) for v in np.concatenate([base, near, crowd, base[:20], base[:1].repeat(9, axis=0)])]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0], [1e300] * 16]
    table = spark.createDataFrame(
        [(i, v, 0, 0) for i, v in enumerate(vectors + odd)], "vec_id bigint, embedding array<double>, node int, links int"
    )
    found = {r.vec_id: r for r in spherical.near_duplicate_vectors(table).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= spherical.MIN_COSINE
    label = np.arange(len(unit))
    while not ((lower := np.where(linked, label, len(label)).min(axis=1)) == label).all():
        label = lower
    got = [found[i].n_links for i in range(len(unit))]
    assert sum(got) >= 0.98 * (linked.sum() - len(unit)) and all(np.array(got) <= linked.sum(axis=1) - 1)
    assert np.mean([found[i].component_id == label[i] for i in range(len(unit))]) >= 0.98
    start = len(unit)
    assert [found[start + i].n_links for i in range(len(odd))] == [0, 0, 0, 0, 0, 0, 1, 1, 0]
    assert found[start + 7].component_id == start + 6
    assert spherical.near_duplicate_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("vectors", [80_000, 1_000_000, 10_000_000, 30_000_000, 100_000_000])
def test_near_vectors_share_a_filter_in_tables_of_any_size(vectors):
    rng = np.random.default_rng(2)
    one, other = rng.normal(size=(2, 2_000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = spherical.MIN_COSINE * one + np.sqrt(1 - spherical.MIN_COSINE**2) * other
    filters = spherical.CapFilters(64, vectors)
    listed = [set(zip(*(column.tolist() for column in filters.passed(units)), strict=True)) for units in (one, near)]
    assert min(np.bincount([row for row, _ in listed[0]], minlength=len(one))) >= spherical.FILTERS_PER_VECTOR
    assert len({row for row, _ in listed[0] & listed[1]}) >= 0.998 * len(one)
