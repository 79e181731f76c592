"""Helpers for tasks that work on texts in Python."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash

#: Rows handled at a time. Results of one slice are handed on before the next is built.
SLICE_ROWS = 500


@lru_cache(200_000)
def word_hash(word: str) -> int:
    """64-bit hash of a word; a worker remembers the ones it met last."""
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of ``SLICE_ROWS``, which bounds what a task holds at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)
