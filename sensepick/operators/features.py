"""TF-IDF: hashed term counts, the fitted IDF model, and weighted vectors.

Each document remains a single row. Terms are counted and weighted within that row, so the only
shuffle is the partially aggregated document frequency count.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from sensepick.functions import vectors
from sensepick.functions.tokens import hash_token
from sensepick.settings import DEFAULT_SETTINGS, HASH_WIDTH
from sensepick.sources.scratch import materialize

# Sentinel feature counted once per article, so its document frequency equals the corpus size.
ALL_ARTICLES_FEATURE = -1


def with_item_counts(df: DataFrame, items: Column) -> DataFrame:
    """Add `distinct_items`, the sorted distinct values of an array, and their `item_counts`."""
    run_ends = "transform(_items, (item, i) -> if(item = get(_items, i + 1), 0, i + 1))"
    return (
        df.withColumn("_items", F.sort_array(items))
        .selectExpr("*", f"array_remove({run_ends}, 0) AS _ends")
        .selectExpr(
            "* EXCEPT (_items, _ends)",
            "transform(_ends, last -> _items[last - 1]) AS distinct_items",
            "transform(_ends, (last, i) -> last - coalesce(get(_ends, i - 1), 0)) AS item_counts",
        )
    )


def with_counts(tokens_df: DataFrame) -> DataFrame:
    """Add `counts`, the hashed term counts of each row's `tokens`."""
    # Declaring the features non-null lets Spark sort them as primitives.
    features = F.transform(
        "tokens", lambda token: F.coalesce(hash_token(token), F.lit(0))
    )
    counts = vectors.to_mllib_struct(
        HASH_WIDTH, "distinct_items", "item_counts::array<double>"
    )
    counts_df = with_item_counts(tokens_df, features).withColumn("counts", counts)
    return counts_df.drop("distinct_items", "item_counts")


def with_struct_counts(counts_df: DataFrame) -> DataFrame:
    """Unwrap `counts` to a struct of `indices` and `values` if it was materialized as a vector."""
    if isinstance(counts_df.schema["counts"].dataType, VectorUDT):
        return counts_df.withColumn("counts", F.unwrap_udt("counts"))
    return counts_df


def term_frequencies(counts_df: DataFrame) -> DataFrame:
    """Return one (`doc_id`, `feature`, `tf`) row for each feature of each article."""
    return (
        with_struct_counts(counts_df)
        .selectExpr(
            "doc_id",
            "inline(arrays_zip(counts.indices, counts.values)) AS (feature, tf)",
        )
        .selectExpr("doc_id", "feature", "bigint(tf) AS tf")
    )


def document_frequencies(counts_df: DataFrame) -> DataFrame:
    """Return the document frequency (`df`) of each `feature`, including `ALL_ARTICLES_FEATURE`.

    Results are additive: summing them for two sets of articles gives the result for their union.
    """
    return (
        with_struct_counts(counts_df)
        .selectExpr(
            f"explode(concat(counts.indices, array({ALL_ARTICLES_FEATURE}))) AS feature"
        )
        .groupBy("feature")
        .agg(F.expr("count(*) AS df"))
    )


@dataclass(frozen=True)
class Idf:
    """Smoothed inverse document frequencies, derived from a `document_frequencies` table.

    The hash width caps this model at 8 MiB regardless of corpus size, so it is serialized with
    the tasks instead of being joined.
    """

    frequencies: DataFrame
    min_doc_freq: int = DEFAULT_SETTINGS.min_doc_freq

    def table(self, with_corpus_size: bool = False) -> DataFrame:
        """Return the `df`, `n_articles` and `idf` of each `feature`.

        Set `with_corpus_size` to include the `ALL_ARTICLES_FEATURE` row.
        """
        idf_expr = (
            f"if(df >= {self.min_doc_freq}, ln({self.n_articles + 1}L / (df + 1)), 0D)"
        )
        idf_df = self.frequencies.selectExpr(
            "*", f"{self.n_articles}L AS n_articles", f"{idf_expr} AS idf"
        )
        return (
            idf_df
            if with_corpus_size
            else idf_df.where(f"feature != {ALL_ARTICLES_FEATURE}")
        )

    @property
    def n_articles(self) -> int:
        features, doc_freqs = self._frequency_arrays
        return int(doc_freqs[features == ALL_ARTICLES_FEATURE].sum())

    @cached_property
    def vocabulary(self) -> np.ndarray:
        """The features with a non-zero IDF, in ascending order."""
        features, doc_freqs = self._frequency_arrays
        return features[
            (doc_freqs >= self.min_doc_freq) & (doc_freqs < self.n_articles)
        ]

    def factors(self) -> np.ndarray:
        """Return the IDF weights applied by `weigh`, as a dense array of length `HASH_WIDTH`."""
        return self._scaler.getScalingVec().toArray()

    def weigh(self, counts_df: DataFrame, output_col: str = "vector") -> DataFrame:
        """Add the TF-IDF vector of each row's `counts`, dropping out-of-vocabulary features.

        Struct counts are materialized first, which converts them to MLlib vectors.
        """
        return _apply_scaler(counts_df, self._scaler, output_col)

    def known_counts(
        self, counts_df: DataFrame, output_col: str = "vector"
    ) -> DataFrame:
        """Add each row's unweighted `counts` as a vector, dropping out-of-vocabulary features."""
        return _apply_scaler(
            counts_df, self._scaler_by(np.ones(len(self.vocabulary))), output_col
        )

    @cached_property
    def _frequency_arrays(self) -> tuple[np.ndarray, np.ndarray]:
        table = self.frequencies.toArrow().sort_by("feature")
        return table["feature"].to_numpy(), table["df"].to_numpy()

    @cached_property
    def _scaler(self) -> ElementwiseProduct:
        features, doc_freqs = self._frequency_arrays
        vocab_doc_freqs = doc_freqs[np.searchsorted(features, self.vocabulary)]
        return self._scaler_by(np.log((self.n_articles + 1) / (vocab_doc_freqs + 1)))

    def _scaler_by(self, weights: np.ndarray) -> ElementwiseProduct:
        if len(weights) < HASH_WIDTH // 16:
            scaling_vec = Vectors.sparse(HASH_WIDTH, self.vocabulary, weights)
        else:
            scaling_vec = Vectors.dense(
                np.bincount(self.vocabulary, weights, HASH_WIDTH)
            )
        return ElementwiseProduct(
            scalingVec=scaling_vec, inputCol="counts", outputCol="_scaled"
        )


def _apply_scaler(
    counts_df: DataFrame, scaler: ElementwiseProduct, output_col: str
) -> DataFrame:
    if not isinstance(counts_df.schema["counts"].dataType, VectorUDT):
        counts_df = materialize(counts_df, "counts")
    scaled = scaler.transform(counts_df).withColumn("_scaled", F.unwrap_udt("_scaled"))
    return scaled.selectExpr(
        "* EXCEPT (_scaled)",
        f"""named_struct(
            'features', filter(_scaled.indices, (feature, i) -> _scaled.values[i] != 0),
            'weights', array_remove(_scaled.values, 0D),
            'norm2', aggregate(_scaled.values, 0D, (total, x) -> total + x * x)) AS {output_col}""",
    )


def to_triples(
    df: DataFrame, key_col: str = "doc_id", vector: str = "vector"
) -> DataFrame:
    """Unpivot vectors to (`key_col`, `feature`, `weight`) rows, dropping zeros and nulls.

    The column may hold this library's vectors, MLlib vectors, maps or dense arrays.
    """
    data_type = df.schema[vector].dataType
    if isinstance(data_type, VectorUDT):
        df = df.withColumn(vector, F.unwrap_udt(vector))
        indices = f"coalesce({vector}.indices, transform({vector}.values, (x, i) -> i))"
        entries = F.expr(
            f"inline(arrays_zip({indices}, {vector}.values)) AS (feature, weight)"
        )
    elif isinstance(data_type, ArrayType):
        entries = F.posexplode(vector).alias("feature", "weight")
    elif isinstance(data_type, MapType):
        entries = F.explode(vector).alias("feature", "weight")
    else:
        entries = vectors.entries(vector)
    triples = df.select(key_col, entries).selectExpr(
        key_col, "feature", "double(weight) AS weight"
    )
    return triples.where("weight != 0")
