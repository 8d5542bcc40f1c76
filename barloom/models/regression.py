"""Per-instrument ordinary least squares (OLS) regression of the next bar's return on the three indicators."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, least, try_divide, when

from barloom.settings import INDICATORS

_TARGET = "target"
_BASIS_POINTS = 10_000
# Treat variances and correlation determinants within these tolerances as zero, to allow for floating-point error.
_VARIANCE_TOLERANCE = 1e-16
_SINGULARITY_TOLERANCE = 1e-12


def fit_return_models(examples: DataFrame, min_examples: int) -> DataFrame:
    """Return the intercept, weights and R-squared per symbol; null if the system is singular or the target is constant.

    Covariances are computed in a single aggregation and the three normal equations are solved by Cramer's rule,
    so a symbol's examples never need to be collected.
    """
    variables = [*INDICATORS, _TARGET]
    pairs = list(combinations_with_replacement(sorted(variables), 2))
    moments_df = (
        examples.withColumn(_TARGET, _BASIS_POINTS * col("gain"))
        .groupBy("symbol")
        .agg(
            count("*").alias("example_count"),
            *[avg(name).alias(f"mean_{name}") for name in variables],
            *[covar_pop(*pair).alias("_".join(pair)) for pair in pairs],
        )
        .where(col("example_count") >= min_examples)
    )
    variances = [_covariance(name, name) for name in variables]
    is_full_rank = (
        _determinant(INDICATORS)
        > _SINGULARITY_TOLERANCE * variances[0] * variances[1] * variances[2]
    )
    determinant = when(
        is_full_rank & (least(*variances) > _VARIANCE_TOLERANCE),
        _determinant(INDICATORS),
    )
    weights = {}
    for name in INDICATORS:
        numerator_cols = [
            _TARGET if indicator == name else indicator for indicator in INDICATORS
        ]
        weights[f"{name}_weight"] = _determinant(numerator_cols) / col("_determinant")
    intercept = col(f"mean_{_TARGET}") - sum(
        col(f"{name}_weight") * col(f"mean_{name}") for name in INDICATORS
    )
    explained_variance = sum(
        col(f"{name}_weight") * _covariance(name, _TARGET) for name in INDICATORS
    )
    r_squared = try_divide(explained_variance, variances[-1]).alias("r_squared")
    fitted_df = moments_df.withColumn("_determinant", determinant).withColumns(weights)
    return fitted_df.select(
        "symbol", "example_count", intercept.alias("intercept"), *weights, r_squared
    )


def _covariance(left_col: str, right_col: str) -> Column:
    return col("_".join(sorted([left_col, right_col])))


def _determinant(columns: list[str]) -> Column:
    """Return the determinant of the 3x3 cross-covariance matrix of the indicators and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance(row, column) for column in columns] for row in INDICATORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
