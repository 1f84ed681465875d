"""Word tokenization and hashing, as column expressions and for Arrow batches inside tasks."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from sensepick.llm.ragged import Ragged

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bytes of text processed per chunk. Temporary arrays use tens of times as much memory.
CHUNK_BYTES = 1 << 20


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def extract_words(text: Column | str = "text") -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str = "text") -> Column:
    return F.size(extract_words(text)).cast("long")


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES, row_cost: int = 16
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about `chunk_bytes`, or larger to avoid splitting a long text."""
    costs = pc.binary_length(texts).to_numpy().astype(np.int64) + row_cost
    starts = np.flatnonzero(np.diff((np.cumsum(costs) - costs) // chunk_bytes)) + 1
    for start, end in itertools.pairwise([0, *starts.tolist(), len(texts)]):
        yield texts[start:end]


def dictionary_encode_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode each text's words, returning the word IDs and the vocabulary they index."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = Ragged.of_lengths(
        encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
    )
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    return word_ids.where(is_word[word_ids.values]), encoded.dictionary


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection that decorrelates similar inputs."""
    values = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def byte_hash_terms(strings: Ragged) -> Ragged:
    """Hash each (position, byte) to a 64-bit term. Summing terms hashes a string or part of one."""
    return strings.with_values(splitmix64(strings.positions() << 8 | strings.values))


def hash_strings(strings: pa.Array) -> np.ndarray:
    return byte_hash_terms(Ragged.of_bytes(strings)).sums()


def hash_words(texts: pa.Array) -> Ragged:
    """Return the 64-bit hashes of each text's words in order, after ASCII lowercasing."""
    word_ids, vocabulary = dictionary_encode_words(texts)
    return word_ids.with_values(
        hash_strings(pc.ascii_lower(vocabulary))[word_ids.values]
    )


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit hashes to bucket indices using their most significant bits."""
    return (hashes >> (64 - bits)).astype(np.int32)
