"""Sets of word n-grams ("shingles"), sorted in a global order that puts rare shingles first.

Prefix filtering is exact under any fixed order, and rare-first ordering makes it selective.
Counting every shingle would shuffle more data than the corpus itself, so frequencies are estimated
from two fixed-size hashed count tables: one for words, and one for shingles shared by neighbouring
documents. The latter detects boilerplate and large duplicate clusters.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensepick.llm.ragged import Ragged
from sensepick.llm.text import (
    buckets,
    iter_text_chunks,
    hash_words,
    splitmix64,
    sanitize_text,
)

_WORD_BITS = 18
_SHARED_BITS = 22
# A shingle counts as shared if it occurs in enough documents within one text chunk of this size.
_NEIGHBOURHOOD_BYTES = 4 << 20
_MIN_SHARING_DOCS = 3

# Shingle key layout, most significant bit first: a zero bit, 4 bits of shared-shingle frequency,
# 7 bits of word frequency and 52 hash bits. The global order is the numeric order of the keys.
_SHARING_SHIFT = 59
_FREQUENCY_SHIFT = 52
# Keys at or above this value belong to shingles that may have a very high document frequency.
MIN_FREQUENT_KEY = 1 << _SHARING_SHIFT


class ShingleOrder(NamedTuple):
    """The global shingle order for a corpus. Uses about 4 MiB regardless of corpus size."""

    n_words: int
    commonness: np.ndarray
    sharing: np.ndarray

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingle keys in ascending order."""
        words = hash_words(texts)
        hashes = _hash_shingles(words, self.n_words)
        word_freq = words.with_values(
            self.commonness[buckets(words.values, _WORD_BITS)]
        )
        mean_freq = (
            _window_sums(word_freq, np.ones(self.n_words, np.uint64)).values
            // self.n_words
        )
        shared_freq = self.sharing[buckets(hashes.values, _SHARED_BITS)].astype(
            np.uint64
        )
        keys = shared_freq << _SHARING_SHIFT | mean_freq << _FREQUENCY_SHIFT
        keys |= hashes.values & ((1 << _FREQUENCY_SHIFT) - 1)
        return hashes.with_values(keys.view(np.int64)).distinct()


def fit_shingle_order(docs: DataFrame, n_words: int) -> ShingleOrder:
    """Fit the order on the `text` of all documents. Each task emits its non-empty buckets once."""
    n_word_buckets = 1 << _WORD_BITS
    n_buckets = n_word_buckets + (1 << _SHARED_BITS)

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int32)
        for batch in batches:
            for texts in iter_text_chunks(batch.column(0), _NEIGHBOURHOOD_BYTES):
                words = hash_words(texts)
                np.add.at(counts, buckets(words.values, _WORD_BITS), np.int32(1))
                hashes = np.sort(_hash_shingles(words, n_words).distinct().values)
                shifted = hashes[_MIN_SHARING_DOCS - 1 :]
                shared = shifted[shifted == hashes[: len(shifted)]]
                np.add.at(
                    counts, n_word_buckets + buckets(shared, _SHARED_BITS), np.int32(1)
                )
        non_empty = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": non_empty.astype(np.int32), "n": counts[non_empty]}
        )

    partial_counts = docs.select(sanitize_text()).mapInArrow(
        count_buckets, "bucket int, n int"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    counts = np.zeros(n_buckets, np.float32)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    word_counts = counts[:n_word_buckets]
    shared_counts = counts[n_word_buckets:]
    # Hash collisions fill every bucket in a large corpus, so ignore counts below the noise floor.
    noise_floor = 2 * np.median(shared_counts) + 1
    return ShingleOrder(
        n_words,
        commonness=np.minimum(3 * np.log2(1 + word_counts), 127).astype(np.uint8),
        sharing=np.minimum(
            np.ceil(np.log(1 + shared_counts // noise_floor)), 15
        ).astype(np.uint8),
    )


def _hash_shingles(words: Ragged, n_words: int) -> Ragged:
    sums = _window_sums(words, splitmix64(np.arange(n_words)) | 1)
    return sums.with_values(splitmix64(sums.values))


def _window_sums(rows: Ragged, weights: np.ndarray) -> Ragged:
    """Compute weighted sliding-window sums. A non-empty row shorter than a window gives one sum."""
    pad = len(weights) - 1
    indices = np.arange(len(rows.values)) + pad * rows.rows()
    padded = np.zeros(len(rows.values) + pad * (len(rows) + 1), np.uint64)
    padded[indices] = rows.values
    sums = sum(
        weight * padded[k : len(padded) - pad + k] for k, weight in enumerate(weights)
    )
    is_window_start = rows.positions() < rows.spread(np.maximum(rows.lengths - pad, 1))
    return rows.with_values(sums[indices]).where(is_window_start)
