"""Column expressions for numeric vectors, stored as arrays or as one column per coordinate."""

import json
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, as_column
from flintmill.functions.numbers import is_finite


def is_complete_vector(vector: ColumnOrName, size: int) -> Column:
    """Check that an array has exactly `size` elements, all non-null and finite."""
    return (F.size(vector) == size) & F.forall(vector, is_finite)


def all_finite(coordinates: Sequence[ColumnOrName]) -> Column:
    """Check that every coordinate is non-null and finite."""
    return reduce(operator.and_, map(is_finite, coordinates))


def weighted(coordinates: Sequence[ColumnOrName], weights: Sequence[float]) -> Column:
    """Return the element-wise product of the coordinates and weights."""
    pairs = zip(coordinates, weights, strict=True)
    return F.array(*(as_column(coordinate) * weight for coordinate, weight in pairs))


def unit_vector(coordinates: Sequence[ColumnOrName], p: float = 2) -> Column:
    """Normalize a vector by its p-norm. Zero vectors are left unchanged."""
    power_sum = reduce(
        operator.add, (F.pow(F.abs(coordinate), p) for coordinate in coordinates)
    )
    norm = F.when(power_sum > 0, F.pow(power_sum, 1 / p)).otherwise(1.0)
    return F.array(*(as_column(coordinate) / norm for coordinate in coordinates))


def polynomial_terms(coordinates: Sequence[ColumnOrName], degree: int = 2) -> Column:
    """Generate polynomial features of degree 1 to `degree`, ordered x, xx, y, xy, yy, z, etc."""
    terms = [(F.lit(1.0), 0)]
    for coordinate in map(as_column, coordinates):
        new_terms = terms
        while new_terms := [
            (term * coordinate, d + 1) for term, d in new_terms if d < degree
        ]:
            terms = terms + new_terms
    return F.array(*(term for term, _ in terms[1:]))


def one_hot(index: ColumnOrName, size: int, value: Column | float = 1.0) -> Column:
    """Build a one-hot vector with `value` at 0-based `index`, or all zeros if `index` is `size`."""
    index, zero = as_column(index), F.lit(0.0)
    hot = F.array(F.lit(value).cast("double"))
    return F.slice(
        F.concat(F.array_repeat(zero, index), hot, F.array_repeat(zero, size)), 1, size
    )


def squared_distance(left: ColumnOrName, right: ColumnOrName, size: int) -> Column:
    """Compute the squared Euclidean distance of two length-`size` arrays, unrolled for codegen."""
    diffs = (as_column(left)[i] - as_column(right)[i] for i in range(size))
    return reduce(operator.add, (diff * diff for diff in diffs))


def constant_vector(values: Sequence[float]) -> Column:
    """Build one array literal of finite doubles. `lit` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")
