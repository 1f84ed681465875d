"""Linear algebra on one Arrow batch of sparse vectors, for use inside Spark tasks.

Multiplying a vector by a matrix with Spark's built-in functions requires an explode, a join and a
shuffle. These kernels compute the product locally within each partition.
"""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Entries processed per group, sized so that the corresponding model rows fit in the CPU cache.
_ENTRIES_PER_GROUP = 4096
# Entries per slice. The rows of a sparse model are densified one slice at a time.
_SLICE_ENTRIES = 1 << 16
# A column with more entries than this is cheaper to multiply in dense form.
_DENSE_COLUMN_MIN_ROWS = 24
# Columns densified per block, which bounds memory usage for very long texts.
_DENSE_BLOCK_COLUMNS = 4096
# Added to denominators to avoid division by zero.
_EPSILON = 1e-25


class SparseRows:
    """A batch of sparse vectors whose features are indexed by vocabulary position.

    Entry `i` has value `weights[i]` at row `rows[i]` and column `columns[i]`. Out-of-vocabulary
    features map to column `len(vocabulary)`.
    """

    def __init__(
        self, sizes: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> None:
        self.sizes = sizes
        self.rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.columns = columns
        self.weights = weights

    @staticmethod
    def of_lists(
        features: pa.Array, weights: pa.Array, vocabulary: np.ndarray
    ) -> "SparseRows":
        flat_features = pc.list_flatten(features).cast(pa.int64())
        columns = pc.index_in(
            flat_features, pa.array(np.asarray(vocabulary), pa.int64())
        )
        sizes = pc.list_value_length(features).fill_null(0)
        arrays = sizes, columns.fill_null(len(vocabulary)), pc.list_flatten(weights)
        return SparseRows(*(array.to_numpy() for array in arrays))

    @staticmethod
    def slices_of(
        features: pa.Array, weights: pa.Array
    ) -> Iterator[tuple[slice, "SparseRows"]]:
        """Split a batch into bounded-size slices, using the feature ids as column indices."""
        sizes = pc.list_value_length(features).fill_null(0)
        arrays = sizes, pc.list_flatten(features), pc.list_flatten(weights)
        return _iter_row_slices(*(array.to_numpy() for array in arrays))

    @staticmethod
    def of_entries(
        rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, n_rows: int
    ) -> "SparseRows":
        order = np.argsort(rows, kind="stable")
        return SparseRows(
            np.bincount(rows, minlength=n_rows), columns[order], weights[order]
        )

    def norms(self) -> np.ndarray:
        return np.sqrt(self.row_sums(self.weights**2))

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        return np.bincount(self.rows, values, len(self.sizes))

    def per_entry(self, values: np.ndarray) -> np.ndarray:
        """Repeat each per-row value once for every entry in that row."""
        return np.repeat(values, self.sizes)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute `self @ matrix`. Identical rows produce bitwise-identical results."""
        products = np.zeros((len(self.sizes), matrix.shape[1]))
        for rows, entries, mask in self.padded_groups():
            weights = (self.weights[entries] * mask).astype(matrix.dtype)
            products[rows] = np.einsum(
                "re,rek->rk", weights, matrix.take(self.columns[entries], 0)
            )
        return products

    def add_to_columns(
        self, sums: np.ndarray, scales: np.ndarray, row_vectors: np.ndarray
    ) -> None:
        """For each entry, add its scaled row of `row_vectors` to its column of `sums`, in place."""
        scales = scales.astype(sums.dtype)
        for sums_row, values in zip(sums, row_vectors.T.astype(sums.dtype, order="C")):
            np.add.at(sums_row, self.columns, scales * self.per_entry(values))

    def padded_groups(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Bucket non-empty rows by size and yield (row indices, padded entry indices, mask)."""
        starts = np.cumsum(self.sizes) - self.sizes
        size_buckets = np.ceil(3 * np.log2(self.sizes + 1))
        for bucket in np.unique(size_buckets[self.sizes > 0]):
            bucket_rows = np.flatnonzero(size_buckets == bucket)
            offsets = np.arange(self.sizes[bucket_rows].max())
            rows_per_group = max(1, _ENTRIES_PER_GROUP // max(len(offsets), 32))
            for start in range(0, len(bucket_rows), rows_per_group):
                rows = bucket_rows[start : start + rows_per_group]
                mask = offsets < self.sizes[rows, None]
                yield rows, starts[rows, None] + offsets * mask, mask


def _iter_row_slices(
    sizes: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[slice, SparseRows]]:
    """Yield (row range, chunk) pairs of about `_SLICE_ENTRIES` entries, never splitting a row."""
    offsets = np.append(0, np.cumsum(sizes))
    slice_starts = np.unique(offsets[:-1] // _SLICE_ENTRIES, return_index=True)[1]
    for start, end in itertools.pairwise([*slice_starts, len(sizes)]):
        rows = slice(start, end)
        entries = slice(offsets[start], offsets[end])
        yield rows, SparseRows(sizes[rows], columns[entries], weights[entries])


class SparseMatrix:
    """A narrow matrix in compressed sparse row (CSR) format; row `i` has `sizes[i]` non-zeros."""

    def __init__(
        self, sizes: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
    ) -> None:
        self.starts = np.zeros(len(sizes) + 1, np.int32)
        np.cumsum(sizes, dtype=np.int32, out=self.starts[1:])
        self.columns = columns
        self.values = values
        self.width = width

    def take(self, rows: np.ndarray) -> np.ndarray:
        """Return the selected rows as a dense array."""
        dense = np.zeros((len(rows), self.width))
        # The index arrays use several times more memory than the values, so build them in chunks.
        for start in range(0, len(rows), _ENTRIES_PER_GROUP):
            group = rows[start : start + _ENTRIES_PER_GROUP]
            starts = self.starts[group]
            sizes = self.starts[group + 1] - starts
            entries = np.arange(sizes.sum()) + np.repeat(
                starts + sizes - np.cumsum(sizes), sizes
            )
            offsets = np.repeat(
                np.arange(start, start + len(group)) * self.width, sizes
            )
            dense.ravel()[offsets + self.columns[entries]] = self.values[entries]
        return dense

    def products(self, batch: SparseRows) -> np.ndarray:
        """Compute `batch @ self`, densifying only a bounded part of this matrix at a time."""
        products = np.zeros((len(batch.sizes), self.width))
        for rows, chunk in _iter_row_slices(batch.sizes, batch.columns, batch.weights):
            chunk.columns, unique_columns = pd.factorize(chunk.columns)
            products[rows] = chunk.times(self.take(unique_columns))
        return products


def solve_row_factors(
    batch: SparseRows,
    factors: np.ndarray,
    gram: np.ndarray,
    confidence: float,
    ridge: float,
    dtype: type | None = None,
) -> np.ndarray:
    """Solve for each row's implicit-feedback least-squares factors, given the feature `factors`.

    `gram` is the Gram matrix of all feature factors, and the ridge penalty is scaled by each
    row's number of positive entries. Unknown features are ignored. `dtype` defaults to the dtype
    of `factors`.
    """
    dtype = dtype or factors.dtype
    eigenvalues, basis = (array.astype(dtype) for array in np.linalg.eigh(gram))
    solution = np.zeros((len(batch.sizes), len(basis)), dtype)
    for rows, entries, mask in batch.padded_groups() if len(factors) else ():
        columns = batch.columns[entries]
        weights = batch.weights[entries] * (mask & (columns < len(factors)))
        entry_factors = factors.take(columns, 0, mode="clip").astype(dtype, copy=False)
        extra_conf = (confidence * np.abs(weights)).astype(dtype)
        is_positive = weights > 0
        penalty = ridge * is_positive.sum(axis=1, keepdims=True, dtype=dtype).clip(
            min=1
        )
        # Preconditioning reduces the system to the identity plus a small term from `extra_conf`.
        scale = (eigenvalues.clip(min=0) + penalty) ** -0.5
        solution[rows] = _conjugate_gradient(
            entry_factors, is_positive * (1 + extra_conf), extra_conf, basis, scale
        )
    return solution


def _conjugate_gradient(
    entry_factors: np.ndarray,
    targets: np.ndarray,
    extra_conf: np.ndarray,
    basis: np.ndarray,
    scale: np.ndarray,
) -> np.ndarray:
    """Solve a batch of rows to a relative residual of 1e-7 (1e-6 in single precision)."""
    tolerance = 1e-7 if entry_factors.dtype == np.float64 else 1e-6
    residual = direction = np.vecmat(targets, entry_factors) @ basis * scale
    solution = np.zeros_like(residual)
    error = initial_error = np.vecdot(residual, residual)[:, None]
    for _ in range(4 * len(basis)):
        if (error <= tolerance**2 * initial_error).all():
            break
        weighted_dots = extra_conf * np.matvec(
            entry_factors, (direction * scale) @ basis.T
        )
        matvec_product = (
            direction + np.vecmat(weighted_dots, entry_factors) @ basis * scale
        )
        step = error / (np.vecdot(direction, matvec_product)[:, None] + _EPSILON)
        solution = solution + step * direction
        residual = residual - step * matvec_product
        prev_error = error
        error = np.vecdot(residual, residual)[:, None]
        direction = residual + error / (prev_error + _EPSILON) * direction
    return (solution * scale) @ basis.T


def infer_topic_mixtures(
    batch: SparseRows, likelihoods: np.ndarray, prior: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Dirichlet parameters of each row's topic mixture by variational inference.

    `likelihoods` must have one row per column of `batch`. Also returns each entry's count divided
    by its likelihood under the mixture.
    """
    posterior = np.full((len(batch.sizes), likelihoods.shape[1]), prior, np.float32)
    count_ratios = np.zeros(len(batch.rows), np.float32)
    for rows, entries, mask in batch.padded_groups():
        term_probs = likelihoods.take(batch.columns[entries], 0)
        counts = (batch.weights[entries] * mask).astype(np.float32)
        topic_weights = np.ones((len(rows), likelihoods.shape[1]), np.float32)
        for _ in range(steps):
            ratios = counts / (np.matvec(term_probs, topic_weights) + _EPSILON)
            estimate = prior + topic_weights * np.vecmat(ratios, term_probs)
            topic_weights = exp_digamma(estimate)
        posterior[rows] = estimate
        count_ratios[entries[mask]] = (
            counts / (np.matvec(term_probs, topic_weights) + _EPSILON)
        )[mask]
    return posterior, count_ratios


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) within 0.1% by two recurrence steps and the asymptotic series."""
    return (x + 1.5 + 1 / (24 * x + 37)) * np.exp(-1 / x - 1 / (x + 1))


def sample_features(
    features: pa.Array, weights: pa.Array, n_samples: int, seed: int
) -> np.ndarray:
    """Sample features from each non-empty row in proportion to their squared weights.

    This is a weighted MinHash. For each sample, every feature is hashed to an exponential variate
    shared by all rows, and each row selects the feature that minimizes variate / weight**2. The
    collision probability of two rows therefore approximates their weighted overlap (Moulton and
    Jiang, 2018).
    """
    flat_features = features.flatten().to_numpy()
    sizes = features.value_lengths().to_numpy()
    unique_features, inverse = np.unique(flat_features, return_inverse=True)
    inv_sq_weights = (weights.flatten().to_numpy() ** -2).astype(np.float32)
    samples = np.empty((len(sizes), n_samples), np.int32)
    for i, salt in enumerate(
        np.random.default_rng(seed).integers(1 << 62, size=n_samples)
    ):
        uniform = (pd.util.hash_array(unique_features + salt) >> 11) / (1 << 53)
        variates = -np.log1p(-uniform).astype(np.float32)[inverse] * inv_sq_weights
        # Positive floats sort like their bit patterns, so pack the feature id into the low 32 bits.
        sort_keys = variates.view(np.int32).astype(np.int64) << 32 | flat_features
        samples[:, i] = (
            np.minimum.reduceat(sort_keys, np.cumsum(sizes) - sizes) & 0xFFFFFFFF
        )
    return samples


def cosines_within_groups(
    features: pa.Array, weights: pa.Array, groups: pa.Array
) -> np.ndarray:
    """Return the pairwise cosine similarity matrix, with 0 on the diagonal and across groups."""
    n_rows = len(features)
    rows = features.value_parent_indices().to_numpy()
    values = weights.flatten().to_numpy()
    values = values / np.sqrt(np.bincount(rows, values**2))[rows]
    group_ids = groups.dictionary_encode().indices.to_numpy().astype(np.int64)
    columns = group_ids[rows] << 32 | features.flatten().to_numpy()
    order = np.argsort(columns)
    rows = rows[order]
    columns = columns[order]
    values = values[order]
    columns = np.cumsum(np.diff(columns, prepend=columns[:1]) > 0)

    # Multiply frequent columns as a dense matrix and the remaining ones entry by entry.
    is_frequent = np.bincount(columns) > _DENSE_COLUMN_MIN_ROWS
    is_dense = is_frequent[columns]
    cosines = np.zeros((n_rows, n_rows))
    block_ids, block_columns = np.divmod(
        is_frequent.cumsum()[columns] - 1, _DENSE_BLOCK_COLUMNS
    )
    for block_id in np.unique(block_ids[is_dense]):
        in_block = is_dense & (block_ids == block_id)
        dense = np.zeros((n_rows, block_columns[in_block].max() + 1))
        dense[rows[in_block], block_columns[in_block]] = values[in_block]
        cosines += dense @ dense.T
    padded_columns = np.append(columns, -1)
    pair_starts = np.flatnonzero(~is_dense)
    for offset in range(1, _DENSE_COLUMN_MIN_ROWS):
        pair_starts = pair_starts[
            padded_columns[pair_starts + offset] == columns[pair_starts]
        ]
        for i, j in (
            (pair_starts, pair_starts + offset),
            (pair_starts + offset, pair_starts),
        ):
            np.add.at(
                cosines.ravel(), rows[i] * n_rows + rows[j], values[i] * values[j]
            )
    np.fill_diagonal(cosines, 0)
    return cosines


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
