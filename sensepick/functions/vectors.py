"""Arithmetic on sparse vectors and dense factor arrays.

A sparse vector is a struct of ascending `features`, their non-zero `weights`, and `norm2`, the sum
of the squared weights. The functions here take the name of such a column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SMALL_VECTOR_FEATURES = 4
_MEDIUM_VECTOR_FEATURES = 64


def entries(vector: str = "vector") -> Column:
    """Explode a vector into (`feature`, `weight`) rows. An empty vector yields no rows."""
    return F.expr(
        f"inline(arrays_zip({vector}.features, {vector}.weights)) AS (feature, weight)"
    )


def n_features(vector: str = "vector") -> Column:
    return F.expr(f"bigint(size({vector}.features)) AS n_features")


def array_sum(values: str) -> Column:
    """Return the sum of a numeric array, or 0 if it is empty."""
    return F.expr(f"aggregate({values}, 0D, (total, x) -> total + x)")


def fingerprint(vector: str = "vector") -> Column:
    """Return a compact deduplication key for a vector: a 64-bit hash and the exact squared norm."""
    return F.expr(
        f"struct(xxhash64({vector}.features, {vector}.weights) AS hash, {vector}.norm2)"
    )


def dot(left: str, right: str) -> Column:
    """Compute the dot product in feature order, so equal vectors give bit-identical results.

    For a short `right` vector, such as most categories, the sum is unrolled, because Spark
    generates code for that but interprets lambdas. If either vector is of moderate length, the few
    shared features are looked up. Two long vectors are sort-merged. Each strategy takes time linear
    in the vector lengths.
    """

    def weight_sql(vector: str, feature: str) -> str:
        return f"get({vector}.weights, int(array_position({vector}.features, {feature})) - 1)"

    unrolled_sql = " + ".join(
        f"coalesce(get({right}.weights, {i}) * {weight_sql(left, f'get({right}.features, {i})')}, 0D)"
        for i in range(_SMALL_VECTOR_FEATURES)
    )
    lookup_sql = f"""aggregate(
        array_intersect({left}.features, {right}.features),
        0D,
        (total, shared) -> total + {weight_sql(left, "shared")} * {weight_sql(right, "shared")})"""
    entries_sql = ", ".join(
        f"arrays_zip({side}.features, {side}.weights)" for side in (left, right)
    )
    merge_sql = f"""aggregate(
        sort_array(concat({entries_sql})),
        named_struct('feature', -1, 'weight', 0D, 'total', 0D),
        (last, entry) -> named_struct(
            'feature', entry.features,
            'weight', entry.weights,
            'total',
            last.total + if(entry.features = last.feature, last.weight * entry.weights, 0D)),
        last -> last.total)"""
    min_size_sql = f"least(size({left}.features), size({right}.features))"
    return F.expr(f"""
        CASE WHEN size({right}.features) <= {_SMALL_VECTOR_FEATURES} THEN {unrolled_sql}
             WHEN {min_size_sql} <= {_MEDIUM_VECTOR_FEATURES} THEN {lookup_sql}
             ELSE {merge_sql} END""")


def cosine(left: str, right: str) -> Column:
    """Return the cosine similarity, or 0 if either vector is empty."""
    return _ratio(
        dot(left, right), F.expr(f"sqrt({left}.norm2 * {right}.norm2)"), at_most=1.0
    )


def squared_norm_similarity(left: str, right: str) -> Column:
    """Divide the dot product by the product of the squared norms, which favours short texts."""
    return _ratio(dot(left, right), F.expr(f"{left}.norm2 * {right}.norm2"))


def argmax(values: str) -> Column:
    """Return the 0-based index of an array's first maximum, or null if it contains no numbers."""
    # Add zero to normalize -0.0 to 0.0, and null out NaN, which Spark sorts above every number.
    normalized_sql = f"transform({values}, x -> nanvl(x + 0D, NULL))"
    return F.expr(
        f"int(array_position({normalized_sql}, array_max({normalized_sql})) - 1)"
    )


def to_mllib_struct(width: int, indices: str, values: str) -> Column:
    """Build a struct in MLlib's sparse vector layout. `materialize` reads it back as a vector."""
    return F.expr(
        f"named_struct('type', 0Y, 'size', {width}, 'indices', {indices}, 'values', {values})"
    )


def _ratio(
    numerator: Column, denominator: Column, at_most: float | None = None
) -> Column:
    ratio = F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
    return ratio if at_most is None else F.least(ratio, F.lit(at_most))
