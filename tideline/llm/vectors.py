"""Column functions for embeddings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    floor,
    forall,
    hypot,
    lit,
    nvl,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from tideline.functions.columns import as_column


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite component. Spark sorts NaN above infinity."""
    all_finite = forall(
        as_column(vector), lambda x: nvl(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    return nvl(all_finite, lit(False))


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to the integer floor(scale * x). Return null if the vector fails :func:`is_finite`."""
    return when(
        is_finite(vector),
        transform(as_column(vector), lambda x: floor(x.cast("double") * scale)),
    )


def l2_normalize(vector: Column | str) -> Column:
    """Divide a vector by its L2 norm. The vector must be nonzero."""
    return zip_with(
        vector, array_repeat(_l2_norm(vector), size(vector)), lambda x, norm: x / norm
    )


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two equal-length vectors in double precision, or null if either is zero."""
    dot = aggregate(
        zip_with(left, right, lambda x, y: x.cast("double") * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return try_divide(dot, _l2_norm(left) * _l2_norm(right))


def _l2_norm(vector: Column | str) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))
