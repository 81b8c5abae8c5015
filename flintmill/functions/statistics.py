"""Correlation that handles constant columns, and p-values for common statistical tests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, as_column

# Commons Math ships with Spark, so its special functions can be called without leaving the JVM.
_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    qualified_name = F.lit(f"{_SPECIAL_FUNCTIONS}.{class_name}")
    return F.try_reflect(qualified_name, F.lit(method), *double_args).cast("double")


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate function: check whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def normalized_product(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Compute `sum_xy / sqrt(sum_xx * sum_yy)`, clamped to [-1, 1]."""
    ratio = F.try_divide(sum_xy, F.sqrt(sum_xx * sum_yy))
    return F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate function: return Pearson's r of two non-null columns, or null if either is constant.

    The built-in `corr` fails on a constant column in ANSI mode.
    """
    r = normalized_product(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y))
    return F.when(has_multiple_values(x) & has_multiple_values(y), r)


def correlation_p_value(r: ColumnOrName, n: ColumnOrName) -> Column:
    """Return the two-sided t-test p-value for correlation `r` over `n` samples, or null if n < 3."""
    r, n = as_column(r), as_column(n)
    p_value = _call_special_function(
        "Beta", "regularizedBeta", (1 - r) * (1 + r), (n - 2) / 2, F.lit(0.5)
    )
    return F.when(r.isNotNull() & (n >= 3), p_value)


def chi_square_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail p-value of a chi-square statistic, or 1 for zero degrees of freedom."""
    statistic = as_column(statistic)
    dof = as_column(dof)
    p_value = _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2, statistic / 2
    )
    return F.when(dof == 0, 1.0).otherwise(p_value)
