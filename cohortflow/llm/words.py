"""Texts as integer word codes over Arrow memory.

A word is a run of characters other than the ASCII white space characters.
Work that depends only on the word is done once per distinct word of a slice
of texts and spread over its occurrences by code, so its cost follows the
vocabulary and not the length of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources.sinks import shared_dir

SLICE_BYTES = 16 << 20

_BYTE_KEYS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers; equal in, equal out."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """0, 1, .. n-1 for each n in ``lengths``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def stable_order(keys: np.ndarray) -> np.ndarray:
    """The places of ``keys`` in sorted order, equal ones as they come; faster than a stable sort."""
    order = np.argsort(keys)
    run = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return np.sort(run << 32 | order) & 0xFFFFFFFF


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``starts``; empty segments give 0."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string's bytes."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint64)
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
    data = strings.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    lengths = np.diff(offsets)
    powers = np.cumprod(np.full(max(int(lengths.max()), 1), _STEP))
    terms = _BYTE_KEYS[data] * powers[run_positions(lengths)]
    sums = segment_sums(terms, offsets - offsets[0])
    return mix(sums + lengths.astype(np.uint64))


@dataclass
class Words:
    """The words of some texts: text ``i`` has ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray
    starts: np.ndarray
    vocab: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        return hash_strings(self.vocab)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts at ASCII white space; a null text has no words.

    With ``lower`` the letters A-Z count as a-z; other letters stay.
    """
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    kept = np.asarray(pc.binary_length(flat)) > 0
    encoded = flat.dictionary_encode()
    before = np.concatenate([[0], np.cumsum(kept)])
    offsets = np.asarray(lists.offsets).astype(np.int64)
    return Words(np.asarray(encoded.indices)[kept], before[offsets - offsets[0]], encoded.dictionary)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``size`` bytes of text; a longer text stays whole."""
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
        part = (np.cumsum(lengths) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)


def map_texts(docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None],
              schema: object, column: str = "text") -> DataFrame:
    """Apply ``work`` to slices of ``docs``, task by task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, column):
            out = work(part)
            if out is not None and out.num_rows:
                yield out
        # The worker lives on for other tasks; memory that Arrow holds in reserve would add up there.
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    spark: SparkSession = df.sparkSession
    shared_dir(spark)
    return df.checkpoint()
