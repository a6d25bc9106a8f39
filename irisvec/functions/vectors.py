"""Vector arithmetic as native Spark expressions.

Spark has no vector type or distance function, so vectors are
``ARRAY<FLOAT>`` columns and the arithmetic is written with higher-order
functions (``aggregate``, ``zip_with``, ``transform``).  Everything is
computed in double.  These run inside the JVM, so they are the right tool
for row-wise work (validating, scoring a pair, normalising); large
query x item scoring goes through the block kernel in
``irisvec.operators.knn`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _zero() -> Column:
    return F.lit(0.0).cast("double")


def _c(v) -> Column:
    return F.col(v) if isinstance(v, str) else v


def bad_element(v) -> Column:
    """True when any element is null, NaN or infinite."""
    v = _c(v)
    return F.exists(
        v,
        lambda x: x.isNull() | F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf"))),
    )


def sq_norm(v) -> Column:
    """Sum of squares, in double."""
    return F.aggregate(_c(v), _zero(), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def norm(v) -> Column:
    return F.sqrt(sq_norm(v))


def dot(a, b) -> Column:
    """Inner product in double; null when lengths differ (zip_with pads with null)."""
    return F.aggregate(
        F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double")),
        _zero(),
        lambda acc, p: acc + p,
    )


def l2_squared(a, b) -> Column:
    """Sum of squared differences in double, no square root."""
    return F.aggregate(
        F.zip_with(_c(a), _c(b), lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))),
        _zero(),
        lambda acc, p: acc + p,
    )


def is_valid_vector(v, dim: int | None = None, nonzero: bool = True) -> Column:
    """Non-null, of length ``dim`` (when given), finite non-null elements and, optionally, norm above zero."""
    v = _c(v)
    cond = v.isNotNull() & ~bad_element(v)
    if dim is not None:
        cond = cond & (F.size(v) == F.lit(dim))
    else:
        cond = cond & (F.size(v) > 0)
    if nonzero:
        cond = cond & (sq_norm(v) > 0)
    # A null from the length test (null array) must mean invalid, never unknown.
    return F.coalesce(cond, F.lit(False))


def pair_comparable(a, b) -> Column:
    """Both vectors present, equally long and free of null, NaN and infinite elements."""
    a, b = _c(a), _c(b)
    cond = a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b)) & ~bad_element(a) & ~bad_element(b)
    return F.coalesce(cond, F.lit(False))


def cosine(a, b) -> Column:
    """a.b / (|a| |b|) in double; null when not comparable or either norm is zero."""
    na, nb = norm(a), norm(b)
    ok = pair_comparable(a, b) & (na > 0) & (nb > 0)
    return F.when(ok, dot(a, b) / (na * nb))


def l2_distance_squared(a, b) -> Column:
    """Squared Euclidean distance in double; null when not comparable."""
    return F.when(pair_comparable(a, b), l2_squared(a, b))


def unit(v) -> Column:
    """The vector scaled to unit length (float elements); null when its norm is zero.

    The norm is evaluated once per row (as the argument of ``array_repeat``)
    rather than inside the element lambda, which would recompute it for
    every element.
    """
    v = _c(v)
    n = norm(v)
    scaled = F.zip_with(v, F.array_repeat(n, F.size(v)), lambda x, m: (x.cast("double") / m).cast("float"))
    return F.when(n > 0, scaled)


def to_float_vector(v) -> Column:
    """Elements converted to the nearest 32-bit float; nulls, NaN and infinities kept."""
    return _c(v).cast("array<float>")


def weighted_sum(a, b, wa, wb) -> Column:
    """wa*a + wb*b element-wise, in double, as floats."""
    return F.zip_with(
        _c(a), _c(b), lambda x, y: (x.cast("double") * wa + y.cast("double") * wb).cast("float")
    )
