"""Document operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from batterbox.llm import bpe, containment, hilbert, quality, secrets, simhash, toxicity
from batterbox.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, fp string, node string"


def documents(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", None if t is None else len(t), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def invented_texts(count=60, seed=1):
    """Made-up texts: random words, copies, near copies, and empty, null and long ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(count)]
    near = [t + " end" for t in texts[:15]]
    return [*texts, *near, *texts[:10], None, "", "  \n", "one", "two words", " ".join(rng.choices(words, k=20_000))]


def test_components_reach_the_smallest_node(spark):
    chain = [(i + 1, i) for i in range(20, 40)] + [(1, 2), (2, 1), (5, 5), (7, 3), (3, 40)]
    found = connected_components(spark.createDataFrame(chain, "a bigint, b bigint"))
    expected = {n: 3 for n in [3, 7, *range(20, 41)]} | {1: 1, 2: 1}
    assert {r.node: r.component for r in found.collect()} == expected
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def close_groups(fingerprints, distance=2):
    """Smallest index reachable over pairs that differ in at most ``distance`` bits."""
    values = np.array([f & (2**64 - 1) for f in fingerprints], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= distance
    label = np.arange(len(values))
    while True:
        lower = np.where(near, label[None, :], len(values)).min(axis=1)
        if (lower == label).all():
            return label.tolist()
        label = lower


def test_simhash_groups_equal_brute_force(spark):
    texts = invented_texts()
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].fp for i in range(len(texts))] == [simhash.fingerprint(t) for t in texts]
    assert [found[i].component_id for i in range(len(texts))] == close_groups([simhash.fingerprint(t) for t in texts])
    assert simhash.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_crowded_simhash_blocks_lose_no_link(spark):
    rng = random.Random(5)
    base = rng.getrandbits(62)
    values = sorted({base ^ (1 << rng.randrange(32)) ^ (1 << rng.randrange(32)) ^ (1 << rng.randrange(32)) for _ in range(300)})
    links = simhash.link_fingerprints(spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fp bigint, node bigint"))
    groups = {r.node: r.component for r in connected_components(links).collect()}
    assert [groups.get(i, i) for i in range(len(values))] == close_groups(values)


def test_secrets_are_found_once_and_redacted(spark, tmp_path):
    # All credentials here are made up for the test.
    texts = ["password = 'abcdef1' x", "AKIA" + "Q7" * 9 + " and " + "0af9" * 8, None, "", "token: abc", "password = 'abcdef1' x"]
    docs, ledger = documents(spark, texts), str(tmp_path / "ledger")
    found = {r.doc_id: [(f.kind, f.start, f.end) for f in r.found] for r in secrets.find_secrets(docs, ledger).collect()}
    assert found == {0: [("assign", 0, 19)], 1: [("access", 0, 22), ("hex", 27, 59)], 2: [], 3: [], 4: [], 5: [("assign", 0, 19)]}
    rows = spark.read.parquet(ledger).count()
    assert rows == 4 * len(secrets.RULES)
    secrets.update_ledger(docs, ledger)
    assert spark.read.parquet(ledger).count() == rows
    secrets.update_ledger(docs, ledger, secrets.RULES | {"hex": 2})
    assert spark.read.parquet(ledger).count() == rows + 4
    clean = {r.doc_id: r for r in secrets.redact_secrets(docs).collect()}
    assert clean[0].text == "[SECRET]' x" and clean[1].text == "[SECRET] and [SECRET]" and clean[4].text == "token: abc"
    assert clean[0].n_chars == len(clean[0].text) and clean[2].text is None


def test_bpe_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    odd = ["".join(chr(rng.choice([rng.randrange(1, 0x600), rng.randrange(0x3000, 0xD000)])) for _ in range(50)) for _ in range(50)]
    texts = [*invented_texts(20), *odd, "I'll <|endoftext|> É ΣΑΣ 漢字 😀 12", "<|endoftext|>"]
    for row in bpe.encode_documents(documents(spark, texts), path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_shards_are_even_and_gapless(spark):
    texts = invented_texts()
    rows = hilbert.hilbert_shards(documents(spark, texts), shards=7).toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(texts)))
    sizes = rows.groupby("shard").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    assert all(sorted(group) == list(range(len(group))) for _, group in rows.groupby("shard")["slot"])
    assert hilbert.hilbert_shards(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("dimensions", [2, 3])
def test_hilbert_neighbours_are_adjacent(dimensions):
    points = np.stack(np.meshgrid(*[np.arange(8)] * dimensions), -1).reshape(-1, dimensions)
    index = hilbert.hilbert_index(points, 3)
    assert sorted(index) == list(range(8**dimensions))
    assert np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1).max() == 1


def test_contained_items_equal_brute_force(spark):
    texts = invented_texts()
    items = [texts[0][:200], "never seen anywhere in any of these made up texts", None, "", " ".join(texts[-1].split()[900:940])]
    items += [" ".join(texts[-1].split()[i : i + 5 + i % 4]) for i in range(1000, 19_000, 450)] + ["two words"]
    texts.append(texts[3] + " " + items[4].upper() + ". " + texts[4])
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in containment.find_contained(documents(spark, texts), table).collect()}
    sets = [set(containment.shingle_hashes(t or "").tolist()) for t in texts]
    expected = {
        (d, i) for i, item in enumerate(items) if item for d, s in enumerate(sets)
        if len(s & (own := set(containment.shingle_hashes(item).tolist()))) >= 0.8 * len(own)
    }
    assert set(found) == expected and (len(texts) - 1, 4) in expected
    assert containment.find_contained(documents(spark, texts), table.limit(0)).count() == 0


def test_interrupted_items_are_found(spark):
    words = [f"w{i}" for i in range(60)]
    apart = [" ".join([*words[:30], *[f"x{i}" for i in range(gap)], *words[30:]]) for gap in (0, 30, 60, 100, 5_000)]
    texts = [" ".join(f"y{i}" for i in range(shift)) + " " + text for text in apart for shift in range(0, 60, 7)]
    items = spark.createDataFrame([(0, " ".join(words))], "item_id bigint, text string")
    found = {r.doc_id: r.containment for r in containment.find_contained(documents(spark, texts), items).collect()}
    assert found == {i: 1.0 if i < 9 else 52 / 56 for i in range(len(texts))}


def test_no_barely_contained_item_is_missed(spark):
    items = [[f"w{i}x{j}" for j in range(37)] for i in range(3_000)]
    texts = [" ".join([*[f"y{i}x{j}" for j in range(i % 40)], *item[:31], *[f"z{i}x{j}" for j in range(40)]]) for i, item in enumerate(items)]
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    found = containment.find_contained(documents(spark, texts), table).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(i, i, 27 / 33) for i in range(len(items))]


def test_resampling_keeps_the_good_held_out_documents(spark):
    rng = random.Random(3)
    plain = [" ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(60)) for _ in range(300)]
    texts = [t.replace(" ", "!! ") if i % 5 == 0 else t for i, t in enumerate(plain)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(150)], "doc_id bigint, quality int")
    drawn = {r.doc_id for r in quality.resample(documents(spark, texts), labels).collect()}
    unlabelled = range(150, 300)
    assert sum((i in drawn) == (i % 5 > 0) for i in unlabelled) >= 0.95 * len(unlabelled)
    assert quality.resample(documents(spark, texts), labels.limit(0)).count() == len(texts)


def test_chain_finds_held_out_toxic_documents(spark):
    # Made-up words stand for insults.
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=3)) for _ in range(50)) for _ in range(300)]
    texts = [f"{t} zork{rng.choice(['a', 'en'])}" if i % 4 == 0 else t for i, t in enumerate(texts)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 8 == 0)) for i in range(200)], "doc_id bigint, toxic int, severe int")
    found = toxicity.category_probabilities(documents(spark, texts), labels, ["toxic", "severe"]).toPandas().set_index("doc_id")
    assert len(found) == len(texts) and found.notna().all().all()
    assert all((found.loc[i, "toxic"] >= 0.5) == (i % 4 == 0) for i in range(200, 300))
    assert found.loc[[300, 301], "toxic"].max() < 0.5


def test_base_digest_names_all_spans(spark, data_root):
    row = secrets.document_secrets(spark, os.path.join(data_root, "sf0.001")).where("spans <> ''").first()
    if row:
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert re.fullmatch(r"(\w+:\d+:\d+,?)+", row.spans)
