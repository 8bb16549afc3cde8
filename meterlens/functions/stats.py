"""Statistical expressions that Spark lacks, or whose built-in versions fail on constant series."""

import math
from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    covar_pop,
    get,
    greatest,
    least,
    lit,
    log,
    signum,
    size,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

Number = TypeVar("Number", float, Column)

# Numerator and denominator coefficients of the normal quantile, lowest power first:
# Wichura (1988), Algorithm AS 241, routine PPND16.
_CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666080e0,
        1.3314166789178437745e2,
        1.9715909503065514427e3,
        1.3731693765509461125e4,
        4.5921953931549871457e4,
        6.7265770927008700853e4,
        3.3430575583588128105e4,
        2.5090809287301226727e3,
    ),
    (
        1.0,
        4.2313330701600911252e1,
        6.8718700749205790830e2,
        5.3941960214247511077e3,
        2.1213794301586595867e4,
        3.9307895800092710610e4,
        2.8729085735721942674e4,
        5.2264952788528545610e3,
    ),
)
_NEAR_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734e0,
        4.63033784615654529590e0,
        5.76949722146069140550e0,
        3.64784832476320460504e0,
        1.27045825245236838258e0,
        2.41780725177450611770e-1,
        2.27238449892691845833e-2,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187e0,
        1.67638483018380384940e0,
        6.89767334985100004550e-1,
        1.4810397642748007459e-1,
        1.51986665636164571966e-2,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.65790464350110377720e0,
        5.46378491116411436990e0,
        1.78482653991729133580e0,
        2.96560571828504891230e-1,
        2.6532189526576123093e-2,
        1.2426609473880784386e-3,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        5.99832206555887937690e-1,
        1.36929880922735805310e-1,
        1.48753612908506148525e-2,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)


def _evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    total = lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        total = total * x + coefficient
    return total


def _evaluate_rational(
    x: Column, numerator: Sequence[float], denominator: Sequence[float]
) -> Column:
    return _evaluate_polynomial(x, numerator) / _evaluate_polynomial(x, denominator)


def normal_quantile(share: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) for a probability in (0, 1), to double precision."""
    offset = share - 0.5
    tail_distance = sqrt(-log(least(share, 1 - share)))
    is_far_tail = tail_distance > 5
    is_tail = F.abs(offset) > 0.425
    # With one argument for all regions, Spark computes it once and the generated code stays small enough to compile.
    x = (
        when(is_far_tail, tail_distance - 5)
        .when(is_tail, tail_distance - 1.6)
        .otherwise(0.180625 - offset * offset)
    )
    return (
        when(
            is_far_tail, signum(offset) * _evaluate_rational(x, *_FAR_TAIL_COEFFICIENTS)
        )
        .when(is_tail, signum(offset) * _evaluate_rational(x, *_NEAR_TAIL_COEFFICIENTS))
        .otherwise(offset * _evaluate_rational(x, *_CENTRAL_COEFFICIENTS))
    )


def is_non_constant(value: Column) -> Column:
    """Aggregate: whether the values vary. Uses min and max, as rounding can give constant values a nonzero variance."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation over non-null pairs. Null if either column is constant, where corr() raises."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clipped = greatest(least(correlation, lit(1.0)), lit(-1.0))
    return when(
        is_non_constant(x) & is_non_constant(y) & (F.abs(correlation) < math.inf),
        clipped,
    )


def iqr_bounds(q1: Number, q3: Number) -> tuple[Number, Number]:
    """Return the inclusive lower and upper bounds for non-outliers under the IQR rule."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def sorted_quantile(values: Column, share: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array, or null if the array is empty."""
    position = (size(values) - 1) * share
    lower = get(values, position.cast("int"))
    upper = get(values, ceil(position).cast("int"))
    return lower + (upper - lower) * (position % 1)
