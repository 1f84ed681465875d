"""Latent topic factors from implicit-feedback alternating least squares (ALS) on a sparse matrix.

The model follows Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback
Datasets" (2008), with documents as users and features as items. `Settings.solver` alone selects
between two solvers of the same equations:

- `sweep` iterates as described in `matrices` and supports any number of documents.
- `mllib` uses `pyspark.ml.recommendation.ALS`. It supports at most 2**31 documents, and it shuffles
  the factors of all documents containing a frequent word to a single task.
"""

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensepick.functions.kernels import to_lists
from sensepick.functions.learners import ImplicitALS
from sensepick.operators import matrices
from sensepick.operators.index import Index
from sensepick.operators.ordering import number_rows
from sensepick.operators.partitioning import salted_join
from sensepick.session import ensure_checkpoint_dir
from sensepick.settings import DEFAULT_SETTINGS, Settings
from sensepick.sources.scratch import materialize

_FACTORS_SCHEMA = "factors array<float>"


def compute_article_factors(index: Index) -> DataFrame:
    """Return `doc_id` and `factors` for every article with a non-empty vector."""
    matrix = matrices.vectors_to_matrix(index.articles).select(
        "doc_id", "features", "weights"
    )
    return _factorize_matrix(matrix, len(index.idf.vocabulary), index.settings)[0]


def factorize_triples(
    triples: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Factorize a table of `doc_id`, `feature` and `weight`, without requiring a corpus or index.

    Returns `side` ("document" or "feature"), `id` and `factors`. A positive weight is a preference,
    and a negative one is confidence in its absence. Entries with a null or a non-finite weight are
    dropped, and the weights of duplicate (document, feature) pairs are summed.
    """
    entries = triples.selectExpr(
        "bigint(doc_id)", "bigint(feature)", "double(weight)"
    ).dropna()
    entries = entries.where("abs(weight) < double('inf')").groupBy("doc_id", "feature")
    doc_entries = entries.agg(F.expr("sum(weight) AS weight")).groupBy("doc_id")
    doc_entries = doc_entries.agg(
        F.expr("sort_array(collect_list(struct(feature, weight))) AS own")
    )
    matrix = doc_entries.selectExpr(
        "doc_id", "own.feature AS features", "own.weight AS weights"
    )
    matrix = materialize(matrix, "matrix")
    features = matrix.selectExpr("explode(features) AS feature")
    n_features = features.agg(F.approx_count_distinct("feature")).first()[0]
    documents, features = _factorize_matrix(matrix, n_features, settings)
    documents = documents.selectExpr("'document' AS side", "doc_id AS id", "factors")
    return documents.union(features.selectExpr("'feature'", "feature", "factors"))


@dataclass(frozen=True)
class FeatureFactors:
    """The item factors of an ALS model: a `table` of each `feature` with its `factors`."""

    table: DataFrame
    settings: Settings

    @classmethod
    def fit(cls, index: Index) -> "FeatureFactors":
        """Factorize the articles' vectors."""
        matrix = matrices.vectors_to_matrix(index.articles)
        return cls.fit_matrix(matrix, len(index.idf.vocabulary), index.settings)

    @classmethod
    def fit_matrix(
        cls, matrix: DataFrame, n_features: int, settings: Settings
    ) -> "FeatureFactors":
        if settings.solver == "mllib" and n_features:
            return cls(_fit_mllib_factors(matrix, settings), settings)
        with matrices.fitting(
            matrix, n_features, _make_learner(settings)
        ) as initial_state:
            model = initial_state.advance(settings.iterations).model()
        return cls(model.table.withColumnRenamed("parameters", "factors"), settings)

    def with_factors(self, df: DataFrame) -> DataFrame:
        """Return the rows with a non-empty `vector`, with fitted `factors`. Requires `doc_id`."""
        return self.solve(matrices.vectors_to_matrix(df))

    def solve(self, matrix: DataFrame) -> DataFrame:
        """Solve for the `factors` of each matrix row. Features not in the model are ignored."""
        learner = _make_learner(self.settings)
        model = matrices.Model(
            learner, self.table.withColumnRenamed("factors", "parameters")
        )
        return model.apply(matrix, _FACTORS_SCHEMA, _make_solver(learner))


def _factorize_matrix(
    matrix: DataFrame, n_features: int, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Factorize a matrix into two `factors` tables, keyed by `doc_id` and by `feature`."""
    if settings.solver == "mllib":
        model = FeatureFactors.fit_matrix(matrix, n_features, settings)
        return model.solve(matrix), model.table
    learner = _make_learner(settings)
    with matrices.fitting(matrix, n_features, learner) as initial_state:
        fitted = initial_state.advance(settings.iterations)
        doc_factors = fitted.per_document(_FACTORS_SCHEMA, _make_solver(learner))
    return doc_factors, fitted.model().table.withColumnRenamed("parameters", "factors")


def _make_solver(learner: ImplicitALS) -> matrices.BlockFunction:
    return lambda *block: to_lists(learner.factors(*block))


def _make_learner(settings: Settings) -> ImplicitALS:
    return ImplicitALS(
        settings.rank, settings.confidence, settings.regularization, settings.seed
    )


def _fit_mllib_factors(matrix: DataFrame, settings: Settings) -> DataFrame:
    spark = matrix.sparkSession
    ensure_checkpoint_dir(spark)
    # Reindex documents and features because MLlib only supports 32-bit ids.
    documents = number_rows(
        matrix.select("doc_id", "features", "weights"), ["doc_id"], "row"
    )
    entries = documents.selectExpr(
        "row", "inline(arrays_zip(features, weights)) (feature, weight)"
    )
    features = number_rows(entries.select("feature").distinct(), ["feature"], "id")
    n_blocks = spark.sparkContext.defaultParallelism
    model = ALS(
        userCol="row",
        itemCol="id",
        ratingCol="weight",
        implicitPrefs=True,
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.regularization,
        alpha=settings.confidence,
        seed=settings.seed,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
    ).fit(salted_join(entries, features, "feature", left_id="row"))
    return features.join(model.itemFactors, "id").selectExpr(
        "feature", "features AS factors"
    )
