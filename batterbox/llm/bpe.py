"""BPE encoding and decoding that cuts words where no vocabulary token can cross."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import add

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.tables import read_table
from batterbox.llm.text import small_batches
from batterbox.session import ship_package

VOCABULARY = "word_bpe_49k.json"
#: Distinct words whose ids a worker remembers; the least used are encoded again when met later.
REMEMBERED_WORDS = 300_000
#: Characters beyond this range are normalised and split by the tokenizers library itself.
BEYOND_LATIN = re.compile("[^\x00-\u024f]")


class FragmentEncoder:
    """Encodes and decodes with a word-end BPE vocabulary file of the tokenizers library.

    A pair of neighbouring bytes that occurs inside no vocabulary token can
    never be merged over, whatever the order of merges: it marks a certain cut.
    White space occurs in no token, so a text falls into chunks; a word is cut
    further wherever two of its bytes never meet in a token.  The fragments are
    encoded on their own and their ids joined, which equals encoding the text
    as a whole and lets a worker reuse the ids of every word it has seen.
    """

    def __init__(self, path: str):
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.last = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=suffix)
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.any_words = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        # The vocabulary writes each byte as one printable character.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.byte_chars = {b: chr(256 + i) for i, b in enumerate(others)}
        tokens = (t.removesuffix(suffix) for t in model["vocab"])
        self.joinable = {t[i : i + 2] for t in tokens for i in range(len(t) - 1)}
        self.word_ids = lru_cache(REMEMBERED_WORDS)(self._word_ids)
        self.chunk_ids = lru_cache(REMEMBERED_WORDS)(self._chunk_ids)

    def fragments(self, word: str) -> list[str]:
        """The word's bytes, as vocabulary characters, cut at every pair that no token contains."""
        chars = word.encode("utf-8").decode("latin-1").translate(self.byte_chars)
        if self.joinable.issuperset(map(add, chars, chars[1:])):
            return [chars]
        cuts = [i + 1 for i in range(len(chars) - 1) if chars[i : i + 2] not in self.joinable]
        return [chars[a:b] for a, b in zip([0, *cuts], [*cuts, len(chars)], strict=True)]

    def _word_ids(self, word: str) -> tuple[int, ...]:
        *inner, last = self.fragments(word)
        tokens = [*chain.from_iterable(map(self.inner.tokenize, inner)), *self.last.tokenize(last)]
        return tuple([token.id for token in tokens])

    def _chunk_ids(self, chunk: bytes) -> tuple[int, ...]:
        text = chunk.decode("utf-8")
        if BEYOND_LATIN.search(text):
            words = [w for w, _ in self.any_words.pre_tokenize_str(self.library.normalizer.normalize_str(text))]
        else:
            words = self.words.findall(text.lower())
        return self.word_ids(words[0]) if len(words) == 1 else tuple(chain.from_iterable(map(self.word_ids, words)))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens written in it keep their own ids."""
        ids: list[int] = []
        for part in self.special.split(text):
            if part in self.specials:
                ids.append(self.specials[part])
            else:
                ids.extend(chain.from_iterable(map(self.chunk_ids, part.encode("utf-8").lower().split())))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text the vocabulary gives for token ids, special tokens included."""
        return self.library.decode(ids, skip_special_tokens=False)


@lru_cache(1)
def _encoder(path: str) -> FragmentEncoder:
    return FragmentEncoder(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``: every whole text encoded and decoded again.

    ``vocabulary`` is the path of a word-end BPE file on the submitting
    machine; it is shipped to the executors.  Null and empty texts give no ids
    and an empty text.  Other columns are ignored, repeated rows are each
    encoded, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for batch in small_batches(batches):
            ids = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
            columns = [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        coded, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string"
    )


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the decoded text."""
    coded = encode_documents(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, data_dir, "documents"))
