"""Document quality classifier: logistic regression on hashed word n-grams, trained with FTRL."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensepick.llm.linear import (
    Ftrl,
    LogisticModel,
    SparseVectors,
    sample_labelled_vectors,
)
from sensepick.llm.ragged import Ragged
from sensepick.llm.text import (
    buckets,
    byte_hash_terms,
    iter_text_chunks,
    hash_strings,
    splitmix64,
    dictionary_encode_words,
    sanitize_text,
)

# A model has 2^20 weights, which take 8 MiB.
FEATURE_BITS = 20

# Word shapes keep punctuation and map each run of capitals, digits or other letters to one symbol.
_BYTE_SHAPES = np.arange(256, dtype=np.uint8)
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[128:] = ord("a")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    max_examples: int = 10_000,
    max_entries: int = 1 << 23,
) -> LogisticModel:
    """Train on documents (doc_id, text) and labels (doc_id, quality), where 1 is good and 0 is bad.

    Training data comes from `sample_labelled_vectors`, capped at `max_examples` documents and
    `max_entries` distinct n-grams in total. Null labels are skipped and duplicate documents count
    once. Without labels, every text scores 0.5. Other columns are ignored.
    """
    targets = labels.selectExpr("doc_id", "int(quality > 0) AS label")
    vectors, targets = sample_labelled_vectors(
        docs, targets, ngram_vectors, max_examples, max_entries
    )
    return learner.fit(vectors, targets, 1 << FEATURE_BITS)


def quality_score(model: LogisticModel, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality, using a map-side sparse dot product.

    The score depends only on the full text, so identical texts get identical scores. Null or blank
    text has no n-grams and is scored on the bias term alone.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model.probabilities(ngram_vectors(chunk))
            for chunk in iter_text_chunks(texts)
        ]
        return pa.array(np.concatenate(scores))

    return score(sanitize_text(text))


def ngram_vectors(texts: pa.Array) -> SparseVectors:
    """Build hashed unigram and bigram features, weighted by the square root of relative frequency.

    Each word contributes its lowercase form and its word shape, which is flagged if the word
    repeats the previous one. Shape features let the model detect all-caps text, navigation menus
    and keyword stuffing even when the words are out of vocabulary.
    """
    word_ids, vocabulary = dictionary_encode_words(texts)
    vocab_bytes = Ragged.of_bytes(vocabulary)
    symbols = vocab_bytes.with_values(_BYTE_SHAPES[vocab_bytes.values])
    shape_hashes = byte_hash_terms(symbols.where(symbols.run_starts())).sums()[
        word_ids.values
    ]
    word_hashes = hash_strings(pc.utf8_lower(vocabulary))[word_ids.values]
    is_first = word_ids.positions() == 0
    columns = []
    for unigrams in (word_hashes, splitmix64(shape_hashes + word_ids.run_starts())):
        prev_unigrams = np.where(is_first, 0, np.roll(unigrams, 1))
        columns += [unigrams, splitmix64(prev_unigrams) + unigrams]
    ngrams = np.stack([buckets(hashes, FEATURE_BITS) for hashes in columns], axis=1)
    features, counts = Ragged(ngrams.ravel(), word_ids.offsets * len(columns)).counted()
    return SparseVectors(features, np.sqrt(counts / features.spread(word_ids.lengths)))
