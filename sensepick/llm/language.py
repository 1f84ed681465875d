"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. An n-gram's vector is the elementwise product
of its letters' vectors, each rotated by its position. A text's profile is the sum of its n-grams'
vectors, and a language's prototype is the sum of its texts' profiles.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensepick.llm.ragged import Ragged
from sensepick.llm.text import CHUNK_BYTES, iter_text_chunks, splitmix64, sanitize_text

UNDETERMINED = "und"
# Prototypes are broadcast, so their number is capped. Fitting more labels raises an error.
MAX_LANGUAGES = 2048

# Number of texts and distinct n-grams per matrix multiplication.
_TEXT_BATCH_SIZE = 512
_NGRAMS_AT_ONCE = 2048
_SPACE = ord(" ")


class ProfileEncoder(NamedTuple):
    """Encodes texts as profiles. `dimensions` must be a multiple of 64, `n_letters` at most 3."""

    dimensions: int = 2048
    n_letters: int = 3
    seed: int = 0

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return one vector per letter, derived from its code point to support any script."""
        seeds = splitmix64(code_points.astype(np.int64) + (self.seed << 21))
        hashes = splitmix64(
            seeds[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        )
        return (
            np.unpackbits(hashes.astype("<u8").view(np.uint8), axis=1).view(np.int8) * 2
            - 1
        )

    def profiles(self, letters: Ragged, pooled: bool = False) -> np.ndarray:
        """Return a profile per row of `extract_letter_runs`, or their sum as one row if `pooled`.

        Each distinct n-gram is encoded once, and the vectors are summed by a matrix product with
        the n-gram counts.
        """
        encoded = pa.array(letters.values).dictionary_encode()
        vectors = self.letter_vectors(encoded.dictionary.to_numpy())
        rotated = [np.roll(vectors, shift, axis=1) for shift in range(self.n_letters)]
        digits = encoded.indices.to_numpy().astype(np.int64)
        base = len(vectors)
        codes = sum(np.roll(digits, lag) * base**lag for lag in range(self.n_letters))
        ngrams = letters.with_values(codes).where(
            letters.positions() >= self.n_letters - 1
        )
        if pooled:
            ngrams = Ragged(ngrams.values, ngrams.offsets[[0, -1]])
        ngrams, counts = ngrams.counted()
        encoded = pa.array(ngrams.values).dictionary_encode()
        distinct_codes = encoded.dictionary.to_numpy()
        rows = ngrams.rows()
        batch_ids, columns = np.divmod(encoded.indices.to_numpy(), _NGRAMS_AT_ONCE)

        profiles = np.zeros((len(ngrams), self.dimensions))
        for batch_id, start in enumerate(
            range(0, len(distinct_codes), _NGRAMS_AT_ONCE)
        ):
            codes = distinct_codes[start : start + _NGRAMS_AT_ONCE]
            ngram_vectors = rotated[0][codes % base]
            for lag in range(1, self.n_letters):
                ngram_vectors *= rotated[lag][codes // base**lag % base]
            batch_indices = np.flatnonzero(batch_ids == batch_id)
            weights = np.zeros((len(ngrams), len(codes)), np.float32)
            weights[rows[batch_indices], columns[batch_indices]] = counts[batch_indices]
            profiles += weights @ ngram_vectors.astype(np.float32)
        return profiles


class LanguageModel(NamedTuple):
    """A language identification model: sorted language labels, with one prototype row each."""

    encoder: ProfileEncoder
    languages: list[str]
    prototypes: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        profiles = self.encoder.profiles(extract_letter_runs(texts))
        norms = np.outer(
            np.linalg.norm(profiles, axis=1), np.linalg.norm(self.prototypes, axis=1)
        )
        # The last column is the "undetermined" fallback, selected only when no cosine is defined.
        cosines = np.full((len(profiles), len(self.languages) + 1), -np.inf)
        cosines[:, -1] = -2
        np.divide(
            profiles @ self.prototypes.T, norms, out=cosines[:, :-1], where=norms > 0
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(cosines.argmax(axis=1))
        scores = cosines.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])


def fit_language_model(
    docs: DataFrame, encoder: ProfileEncoder = ProfileEncoder()
) -> LanguageModel:
    """Fit one prototype per language by summing the profiles of its documents (text, lang).

    Each task pre-aggregates by language, so a dominant language does not become a hot key. Rows
    with a null language or no letters are skipped, and duplicate rows count each time. Other
    columns are ignored. Empty input produces a model with no languages.
    """
    if encoder.dimensions % 64 or not 1 <= encoder.n_letters <= 3:
        raise ValueError(
            "dimensions must be a multiple of 64, and n_letters from 1 to 3"
        )

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(encoder.dimensions))
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in iter_text_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    sums[lang.as_py()] += encoder.profiles(
                        extract_letter_runs(texts), pooled=True
                    )[0]
                _check_language_count(len(sums))
        for lang, total in sums.items():
            if total.any():
                yield pa.record_batch({"lang": [lang], "total": [total]})

    labelled = docs.where("lang IS NOT NULL").select(
        "lang", sanitize_text().alias("text")
    )
    partial_sums = labelled.mapInArrow(sum_profiles, "lang string, total array<double>")
    entries = partial_sums.selectExpr("lang", "posexplode(total) AS (position, value)")
    sums = entries.groupBy("lang", "position").agg(F.sum("value").alias("value"))
    prototype_expr = F.expr(
        "array_sort(collect_list(struct(position, value))).value AS prototype"
    )
    prototype_table = (
        sums.groupBy("lang")
        .agg(prototype_expr)
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
        .sort_by("lang")
    )
    _check_language_count(len(prototype_table))
    prototypes = Ragged.of_lists(prototype_table["prototype"]).values.reshape(
        -1, encoder.dimensions
    )
    return LanguageModel(encoder, prototype_table["lang"].to_pylist(), prototypes)


def identify_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return the `lang` whose prototype best matches the full text, with the cosine as `score`.

    Negative cosines are clipped to 0, and ties go to the first language in code point order. Null
    texts and texts without letters return "und" with score 0, as does every text if the model has
    no languages.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, row_cost=CHUNK_BYTES // _TEXT_BATCH_SIZE)
        return pa.concat_arrays([model.identify(chunk) for chunk in chunks])

    return identify(sanitize_text(text))


def extract_letter_runs(texts: pa.Array) -> Ragged:
    """Return each text's lower-cased letters as code points, with one space around every run."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4")
    char_map = np.full(code_points.max(initial=_SPACE) + 1, _SPACE, np.int32)
    letters = [
        code
        for code in pc.unique(pa.array(code_points)).to_pylist()
        if chr(code).isalpha()
    ]
    char_map[letters] = letters
    rows = Ragged.of_lengths(
        char_map[code_points], np.array(list(map(len, padded)), np.int64)
    )
    is_letter = rows.values != _SPACE
    has_letter = rows.with_values(is_letter).sums()
    return rows.where(is_letter | rows.run_starts() & rows.spread(has_letter))


def _check_language_count(n_languages: int) -> None:
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
