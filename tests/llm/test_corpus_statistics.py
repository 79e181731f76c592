"""Phrase mining, target sampling, language identification and the radix sort, against brute force.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from batterbox.llm import collocations, language, target_sampling
from batterbox.llm.radix import radix_positions

SCHEMA = "doc_id bigint, text string, lang string, position int, words string, n bigint, name string, phrase string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = 1 << 62


def rows(spark, texts, langs=None, ids=None):
    """Documents with extra columns whose names the operators use inside."""
    langs, ids = langs or [None] * len(texts), ids or range(len(texts))
    return spark.createDataFrame([(i, t, lang, 1, "x", 2, "y", "z") for i, t, lang in zip(ids, texts, langs, strict=True)], SCHEMA)


def invented_texts(count=80, seed=3):
    """Random words of few letters, so that phrases repeat, with odd blanks, marks and scripts between them."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abCdÉж", k=rng.randint(1, 3))) for _ in range(40)] + ["New York city", "x7", "naïve"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "; ", "\x0b", "-", " ", "\x1f"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(1, 90))) for _ in range(count)]
    return [*texts, *texts[:9], None, "", " \t.\n", "one", "one two", "".join(rng.choice(words) + " " for _ in range(20_000))]


def brute_collocations(texts, langs, min_count, top):
    """All phrases counted in one table, then cut, dropped and ranked one by one."""
    counts, totals = Counter(), Counter()
    for text, lang in zip(texts, langs, strict=True):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    inside = {(p[0], *p[i : i + k]) for p, a in found.items() for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1) if a >= counts[(p[0], *p[i : i + k])]}
    out = []
    for lang in totals:
        ranked = []
        for phrase, a in found.items():
            if phrase[0] == lang and phrase not in inside:
                parts = [(counts[phrase[: k + 1]], counts[(lang, *phrase[k + 1 :])]) for k in range(1, len(phrase) - 1)]
                score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
                ranked.append((-score, -a, " ".join(phrase[1:]).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize("chunk_bytes, shards", [(500, 4), (1 << 26, 1)])
def test_collocations_equal_brute_force(spark, monkeypatch, chunk_bytes, shards):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(collocations, "SHARDS", shards)
    monkeypatch.setattr(collocations, "SLICE_ROWS", 7)
    monkeypatch.setattr(collocations, "WINDOW_BYTES", 64)
    texts = invented_texts()
    langs = [("de", "fr", None)[i % 3] for i in range(len(texts))]
    docs = rows(spark, texts, langs).repartition(4)
    found = collocations.collocations(docs, min_count=9, top=50)
    assert sorted(map(tuple, found.collect())) == brute_collocations(texts, langs, 9, 50)


def test_collocations_of_odd_tables(spark):
    assert collocations.collocations(rows(spark, [])).count() == 0
    assert collocations.collocations(rows(spark, [None, "", " . "])).count() == 0
    repeated = rows(spark, ["big apple"] * 100, ids=[1] * 100)
    assert [tuple(r) for r in collocations.collocations(repeated).collect()] == [("und", 1, "big apple", 100, 100, 100, 200, 2000)]


def test_each_frequent_phrase_is_spelled_out_once_however_many_tasks_meet_it(spark):
    texts = [f"the same few words in text number{i}" for i in range(160)]
    docs = rows(spark, texts).repartition(16).select(F.lit("und").alias("lang"), F.encode("text", "utf-8").alias("text"))
    frequent = collocations._frequent(docs, 100, range(1, 3))
    named = collocations.spell_out(docs, frequent, collocations._bitmap(frequent), 2).where("key is not null")
    assert frequent.count() == 6 + 5
    assert frequent.join(named, "key").count() == frequent.count()


def brute_sample(texts, ids, target):
    """The draw by its definition, one document after the other."""
    def buckets(text):
        return [crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))]

    found, wanted = [buckets(t) for t in texts], [b for t in target for b in buckets(t)]
    raw, near = Counter(b for f in found for b in f), Counter(wanted)
    total, near_total = sum(raw.values()) + 10_000, len(wanted) + 10_000
    gain = {b: math.floor(1000 * math.log((near[b] + 1) * total / ((raw[b] + 1) * near_total))) for b in raw}
    out = []
    for i, f in zip(ids, found, strict=True):
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        out.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    long_enough = sorted((o for o in out if o[1] >= 20), key=lambda o: (-o[3], LONG if o[0] is None else o[0]))
    for rank, row in enumerate(long_enough[: len(long_enough) // 10]):
        row[4] = rank + 1
    return out


def by_id(found):
    return sorted(map(tuple, found), key=lambda r: (r[0] is None, r[0] or 0, r[4] or 0))


def test_target_sample_equals_brute_force(spark):
    texts, target = invented_texts(300), ["a naïve text ab", None, "ab x7 ab"]
    ids = [5 * i - 600 for i in range(len(texts))]
    ids[7], ids[8] = None, ids[9]
    found = target_sampling.draw_like_target(rows(spark, texts, ids=ids).repartition(5), rows(spark, target))
    assert by_id(found.collect()) == by_id(brute_sample(texts, ids, target))


def test_target_sample_of_odd_tables(spark):
    assert target_sampling.draw_like_target(rows(spark, []), rows(spark, ["a"])).count() == 0
    copies = rows(spark, ["word " * 25] * 40, ids=[3] * 40)
    ranks = sorted(r["rank"] for r in target_sampling.draw_like_target(copies, rows(spark, [])).collect() if r["rank"])
    assert ranks == [1, 2, 3, 4]


def test_word_runs_are_features():
    words, found = target_sampling.feature_buckets(b"A b\xc3\xa9! c", longest=3)
    expected = [b"a", b"b\xc3\xa9", b"c", b"a b\xc3\xa9", b"b\xc3\xa9 c", b"a b\xc3\xa9 c"]
    assert words == 3 and found.tolist() == [crc32(f) % 10_000 for f in expected]


def test_radix_positions_sort_signed_keys(spark):
    rng = random.Random(5)
    pairs = [(rng.choice([-1, 0, 7]), rng.randint(-(2**63), 2**63 - 1)) for _ in range(900)] + [(7, 2**63 - 1), (-1, -(2**63))]
    table = spark.createDataFrame(pairs, "a bigint, b bigint").repartition(6)
    found = radix_positions(table, ["a", "b"], block_rows=50).orderBy("position").collect()
    assert [(r.a, r.b) for r in found] == sorted(pairs)
    assert [r.position for r in found] == list(range(len(pairs)))
    equal = radix_positions(spark.createDataFrame([(1,)] * 30, "a bigint").repartition(3), ["a"], block_rows=7)
    assert sorted(r.position for r in equal.collect()) == list(range(30))


def syllable_texts(count, seed):
    """Texts of two made-up languages with syllables of their own."""
    rng = random.Random(seed)
    syllables = {"aa": ["ka", "lo", "mi", "ne", "tu"], "bb": ["sch", "ang", "ürt", "ost", "elb"]}
    langs = [rng.choice(["aa", "bb"]) for _ in range(count)]
    return [" ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randint(2, 40))) for lang in langs], langs


def test_languages_of_unseen_texts(spark):
    texts, langs = syllable_texts(300, 1)
    model = language.fit_languages(rows(spark, [*texts, None, "123", "kalo"], [*langs, "aa", "bb", None]))
    assert model.langs == ["aa", "bb"]
    unseen, truth = syllable_texts(200, 2)
    odd = [None, "", "12 !?", "x" * 300_000]
    found = {r.doc_id: r for r in language.identify_languages(rows(spark, unseen + odd), model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, lang in enumerate(truth)]) > 0.98
    assert [(found[200 + i].lang_pred, found[200 + i].score) for i in range(3)] == [("und", 0.0)] * 3
    assert found[203].lang_pred in model.langs and all(0 <= r.score <= 1 for r in found.values())


def test_kernel_equals_shared_runs():
    texts = ["Kalo mi", "milo ka", "ost elb"]
    grams = [{f" {t.lower()} "[i : i + k] for k in (1, 2, 3) for i in range(len(t) + 3 - k)} for t in texts]
    expected = [[len(a & b) / math.sqrt(len(a) * len(b)) for b in grams] for a in grams]
    present = np.stack([language.present_grams(t, bits=22) for t in texts])
    assert np.allclose(language.blended_kernel(present, present), expected, atol=1e-6)


def test_languages_without_labels(spark):
    assert language.fit_languages(rows(spark, ["a", "b"])) is None
    found = language.identify_languages(rows(spark, ["a", "b"], ids=[None, None]), None).collect()
    assert [(r.doc_id, r.lang_pred, r.score) for r in found] == [(None, "und", 0.0)] * 2
    assert language.identify_languages(rows(spark, []), None).count() == 0


def test_held_out_documents_do_not_train(spark):
    ids = spark.range(60).withColumn("out", language.held_out("id")).collect()
    assert [r.out for r in ids] == [crc32(str(r.id).encode()) % 3 == 1 for r in ids]
