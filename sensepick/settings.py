"""Tunable parameters for indexing, topic modelling and query resolution."""

from dataclasses import dataclass

# Number of buckets for feature hashing. A bucket index fits in five hex digits.
HASH_WIDTH = 1 << 20

METRICS = ("cosine", "squared_norm")
SOLVERS = ("sweep", "mllib")


@dataclass(frozen=True)
class Settings:
    """Model settings, saved with the index so that downstream jobs use the same values.

    Attributes:
        min_doc_freq: Minimum document frequency. Rarer features get zero weight.
        rank: Number of latent factors, which is also the number of topics.
        iterations: Number of alternating least squares (ALS) iterations.
        regularization: L2 (ridge) penalty for the factorization.
        confidence: Confidence added to an observed entry per unit of TF-IDF weight.
        solver: Factorization solver, one of `SOLVERS`.
        smoothing: Additive smoothing for the Naive Bayes classifier.
        train_share: Fraction of labelled articles used for training when evaluating a classifier.
        seed: Seed for all random operations.
        metric: Similarity metric used to rank candidates, one of `METRICS`.
        host: Scheme and host prepended to every URL path, such as "https://example.org".
    """

    min_doc_freq: int = 2
    rank: int = 50
    iterations: int = 10
    regularization: float = 0.01
    confidence: float = 0.01
    solver: str = "sweep"
    smoothing: float = 1.0
    train_share: float = 0.6
    seed: int = 0
    metric: str = "cosine"
    host: str = ""

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, not {self.metric!r}")
        if self.solver not in SOLVERS:
            raise ValueError(f"solver must be one of {SOLVERS}, not {self.solver!r}")
        for name in (
            "min_doc_freq",
            "rank",
            "iterations",
            "regularization",
            "smoothing",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        if not 0 <= self.train_share <= 1:
            raise ValueError("train_share must lie between 0 and 1")


DEFAULT_SETTINGS = Settings()
