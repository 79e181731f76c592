"""Phrases whose words stand together far more often than chance explains, per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batterbox.llm.tables import read_table, store
from batterbox.llm.text import word_hash
from batterbox.session import ship_package

LONGEST_PHRASE = 5
MIN_COUNT = 100
TOP_PHRASES = 2000
UNKNOWN = "und"
#: Texts fall into so many shards by their hash. Each phrase is spelled out by the texts of one shard only.
SHARDS = 1 << 20
#: Text whose phrases a task counts at a time.
CHUNK_BYTES = 8 << 20
#: Candidates are remembered by this many bits of their hash, in a bitmap of fixed size.
BITMAP_BITS = 27
#: Phrases whose texts a task holds before it hands them on.
HELD_PHRASES = 500_000
#: Rows and bytes of text turned into words at a time.
SLICE_ROWS = 500
WINDOW_BYTES = 1 << 18

_BLANK, _BREAK = 1, 2
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_ODD = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * _MIX
    return keys ^ (keys >> np.uint64(29))


@lru_cache(2)
def _powers(base: int, count: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every ``data[start:end]``: polynomials taken from running sums over the bytes."""
    out, first = np.empty(len(starts), np.uint64), 0
    powers, inverse = _powers(_ODD, WINDOW_BYTES), _powers(pow(_ODD, -1, 1 << 64), WINDOW_BYTES)
    while first < len(starts):
        low = starts[first]
        last = max(int(np.searchsorted(ends, low + WINDOW_BYTES, "right")), first + 1)
        width = int(ends[last - 1] - low)
        if width > len(powers):  # one word longer than a window
            powers, inverse = _powers(_ODD, width), _powers(pow(_ODD, -1, 1 << 64), width)
        sums = np.zeros(width + 1, np.uint64)
        np.cumsum((data[low : low + width].astype(np.uint64) + np.uint64(1)) * powers[:width], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[b] - sums[a]) * inverse[a]
        first = last
    return _mixed(out)


@dataclass
class Words:
    """The words of some texts in order: where each lies, its piece, and a hash of language and word."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    keys: np.ndarray
    docs: np.ndarray


def split_words(texts: list[bytes], langs: list[str]) -> Words:
    """Words of UTF-8 texts with A-Z lower-cased.  A piece ends at punctuation, a line end, or its text's end."""
    data = b"\n".join(texts).translate(_LOWER)
    kind = _KIND[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    pieces = np.searchsorted(np.flatnonzero(kind == _BREAK), starts)
    limits = np.cumsum([len(text) + 1 for text in texts])
    docs = np.searchsorted(limits, starts, "right")
    own = np.array([word_hash(lang) for lang in langs], np.uint64)
    keys = _mixed(_byte_hashes(np.frombuffer(data, np.uint8), starts, ends) ^ own[docs]) if len(starts) else np.zeros(0, np.uint64)
    return Words(data, starts, ends, pieces, keys, docs)


class PhraseKeys:
    """Hashes of the phrases that start at each word, one word longer with each call of ``extend``."""

    def __init__(self, keys: np.ndarray, pieces: np.ndarray):
        self.words, self.pieces, self.size = keys, pieces, 1
        self.at, self.found = np.arange(len(keys), dtype=np.int32), keys
        self._keys = keys.copy()

    def extend(self, kept: np.ndarray) -> None:
        """Lengthen the phrases of which both shorter parts were ``kept`` (a flag for each one found)."""
        alive = np.zeros(len(self.words) + 1, bool)
        alive[self.at] = kept
        start = np.flatnonzero(alive[:-1] & alive[1:]).astype(np.int32)
        start = start[start + self.size < len(self.words)]
        start = start[self.pieces[start] == self.pieces[start + self.size]]
        self.found = _mixed(self._keys[start] * np.uint64(_ODD) + self.words[start + self.size])
        self._keys[start] = self.found
        self.at, self.size = start, self.size + 1


def _slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def _listed(bitmap: np.ndarray, keys: np.ndarray, shards: np.ndarray | int = 0) -> np.ndarray:
    """Whether the bitmap may hold each key (with its shard, if given): never false for one that was put in."""
    slot = _slots(keys, BITMAP_BITS) ^ shards
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def count_keys(
    keys: np.ndarray, pieces: np.ndarray, sizes: range, pairs: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and counts of all phrases whose number of words is in ``sizes``, and the word where each first starts.

    With ``pairs``, phrases of three or more words are left out unless every
    two neighbouring words are listed there.
    """
    phrases, found = PhraseKeys(keys, pieces), []
    for size in range(1, sizes.stop):
        if size in sizes:
            own, first, counts = np.unique(phrases.found, return_index=True, return_counts=True)
            found.append((own, counts, phrases.at[first]))
        if size + 1 < sizes.stop:
            kept = np.ones(len(phrases.found), bool) if size != 2 or pairs is None else _listed(pairs, phrases.found)
            phrases.extend(kept)
    own, counts, first = map(np.concatenate, zip(*found, strict=True))
    return own, counts, first


def _lang_and_text(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), text.alias("text"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes]]]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            yield part.column(0).to_pylist(), part.column(1).to_pylist()


def _shards(texts: list[bytes], count: int) -> np.ndarray:
    return np.array([crc32(text) % count for text in texts], np.int32)


def _frequent(texts: DataFrame, min_count: int, sizes: range, pairs: np.ndarray | None = None) -> DataFrame:
    """``key`` (hash), ``n`` and ``shard`` of every phrase of ``sizes`` words that occurs ``min_count`` times.

    ``shard`` is that of some text with the phrase.
    """
    listed = None if pairs is None else texts.sparkSession.sparkContext.broadcast(pairs)

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, pieces = [], 0, 0

        def counts() -> Iterator[pa.RecordBatch]:
            keys, places, shards = (np.concatenate(parts) for parts in zip(*held, strict=True))
            held.clear()
            keys, n, first = count_keys(keys, places, sizes, listed and listed.value)
            columns = shards[first], keys.view(np.int64), n.astype(np.int32)
            for i in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[i : i + 100_000]) for c in columns], ["shard", "key", "n"])

        for langs, whole in _slices(batches):
            words = split_words(whole, langs)
            held.append((words.keys, (words.pieces + pieces).astype(np.int32), _shards(whole, SHARDS)[words.docs]))
            pieces += int(words.pieces[-1]) + 1 if len(words.pieces) else 0
            size += sum(map(len, whole))
            if size >= CHUNK_BYTES:
                yield from counts()
                size = 0
        if held:
            yield from counts()

    local = texts.mapInArrow(mined, "shard int, key bigint, n int")
    summed = local.groupBy("key").agg(F.sum("n").alias("n"), F.min("shard").alias("shard"))
    return store(summed.where(F.col("n") >= min_count), "frequent_phrases")[0]


def _bitmap(frequent: DataFrame, shard: Column | int = 0) -> np.ndarray:
    """A bitmap of fixed size that lists the phrases, each with its ``shard`` if given."""
    slots = frequent.select(F.shiftrightunsigned("key", 64 - BITMAP_BITS).bitwiseXOR(shard).alias("slot"))
    bits = slots.groupBy(F.shiftright("slot", 6).alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    bitmap, found = np.zeros(1 << (BITMAP_BITS - 6), np.int64), bits.toArrow()
    bitmap[found["place"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint8)


def spell_out(texts: DataFrame, frequent: DataFrame, known: np.ndarray, longest: int) -> DataFrame:
    """``key``, ``lang`` and ``phrase`` of the ``frequent`` phrases, and without a key each language's words, ``n``.

    Only texts of a phrase's own shard name it, so there are about as many rows
    as phrases, however many tasks read the texts.  A few rows name phrases that
    are not frequent.
    """
    context = texts.sparkSession.sparkContext
    listed, homes = context.broadcast(known), context.broadcast(_bitmap(frequent, F.col("shard")))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[str, bytes]] = {}
        totals: dict[str, int] = {}

        def handed_on() -> Iterator[pa.RecordBatch]:
            rows = ((key, lang, phrase, 0) for key, (lang, phrase) in held.items())
            while part := list(islice(rows, 50_000)):
                yield batch_of(part)
            held.clear()

        def batch_of(part: list[tuple]) -> pa.RecordBatch:
            types = pa.int64(), pa.string(), pa.binary(), pa.int64()
            return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*part, strict=True), types)), ["key", "lang", "phrase", "n"])

        for langs, whole in _slices(batches):
            words = split_words(whole, langs)
            for lang, n in zip(langs, np.bincount(words.docs, minlength=len(langs)).tolist(), strict=True):
                totals[lang] = totals.get(lang, 0) + n
            shards, phrases = _shards(whole, SHARDS)[words.docs], PhraseKeys(words.keys, words.pieces)
            for size in range(1, longest + 1):
                kept = _listed(listed.value, phrases.found)
                keys, at = phrases.found[kept], phrases.at[kept]
                own = _listed(homes.value, keys, shards[at])
                for key, word in zip(keys[own].view(np.int64).tolist(), at[own].tolist(), strict=True):
                    if key not in held:
                        text = words.data[words.starts[word] : words.ends[word + size - 1]]
                        held[key] = langs[words.docs[word]], b" ".join(text.split())
                phrases.extend(kept)
            if len(held) > HELD_PHRASES:
                yield from handed_on()
        yield from handed_on()
        if totals:
            yield batch_of([(None, lang, b"", n) for lang, n in totals.items()])

    return texts.mapInArrow(spelled, "key bigint, lang string, phrase binary, n bigint")


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST_PHRASE) -> DataFrame:
    """Counts of every phrase of 1 to ``longest`` words that occurs ``min_count`` times in its language.

    Columns ``lang``, ``phrase`` (words joined by one space) and ``n``.  The
    empty phrase stands for the number of all words of the language.

    Phrases are counted by a 64-bit hash of language and words: first words and
    pairs, then longer phrases made of frequent pairs.  The frequent ones are
    then spelled out.  Counts are exact unless two phrases share a hash.
    """
    ship_package(docs.sparkSession)
    texts = _lang_and_text(docs)
    frequent = _frequent(texts, min_count, range(1, 3))
    known = _bitmap(frequent)
    if longest > 2:
        longer = _frequent(texts, min_count, range(3, longest + 1), known)
        frequent, known = frequent.unionByName(longer), known | _bitmap(longer)
    named = spell_out(texts, frequent, known, longest)
    named = named.groupBy("key", "lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("words"))
    counts = named.join(frequent.select("key", "n"), "key", "left")
    n = F.when(F.col("key").isNull(), F.col("words")).otherwise(F.col("n")).alias("n")
    return store(counts.select("lang", "phrase", n).where("n is not null"), "phrase_counts")[0]


def _words(start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST_PHRASE, top: int = TOP_PHRASES
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase has 2 to ``longest`` words inside one piece of text and occurs
    ``a`` times, at least ``min_count``.  Cut in two, its parts occur ``l`` and
    ``r`` times among the language's ``n`` words, and ``score`` is the number
    of times per thousand that ``a`` exceeds what independent parts give,
    rounded down.  The weakest cut counts, of equal ones the first.  A phrase
    that only occurs inside a longer one is left out.

    Null and empty texts have no words, a null ``lang`` is ``und``, repeated
    rows count each time, other columns are ignored, and an empty table gives
    no rows.
    """
    counts = count_phrases(docs, min_count, longest)
    found = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    totals = counts.where("phrase = ''").select("lang", "n")

    ends = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cuts = found.select("lang", "phrase", "a", "words", ends).select("lang", "phrase", "a", "k", _words(1, F.col("k")).alias("left"), _words(F.col("k") + 1, F.size("words")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    parts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    parts = parts.withColumn("over", wide["a"] * wide["n"] * 1000).withColumn("under", wide["l"] * wide["r"])
    parts = parts.withColumn("score", F.expr("over div under"))
    weakest = parts.groupBy("lang", "phrase").agg(F.min_by(F.struct("a", "l", "r", "n", "score"), F.struct("score", "k")).alias("cut"))

    sizes = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")
    longer = found.where(F.size("words") > 2).select("lang", "a", "words", sizes)
    spots = longer.select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start"))
    inside = spots.select("lang", _words(F.col("start"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    own = weakest.select("lang", "phrase", "cut.*").join(inside, ["lang", "phrase"], "left").where("_longer is null or _longer < a")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
