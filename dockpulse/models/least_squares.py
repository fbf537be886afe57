"""Linear least squares regression computed with a single aggregation."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.columns import sum_columns


def column_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Return the pairs in the upper triangle of a matrix over ``columns``, in row-major order."""
    return list(combinations_with_replacement(columns, 2))


def symmetric_matrix(upper_triangle: Sequence[float | None], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle in ``column_pairs`` order; nulls are 0."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = [value or 0.0 for value in upper_triangle]
    return matrix + np.triu(matrix, 1).T


def _solve_normal_equations(
    df: DataFrame, features: Sequence[str], products: list[Column]
) -> dict[str, float]:
    moments = symmetric_matrix(df.agg(*map(F.sum, products)).first(), len(features) + 1)
    weights = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-10)[0]
    return dict(zip(features, weights.tolist()))


def _product(left: str, right: str) -> Column:
    return F.expr(f"CAST({left} AS DOUBLE) * {right}")


def fit(df: DataFrame, features: Sequence[str], label: str) -> dict[str, float]:
    """Fit a weight for each feature. Only the sums of products are collected to the driver.

    Empty input or collinear features yield the minimum-norm solution, so the fit never fails.
    Without training data, a model that predicts a correction therefore applies none.
    """
    return _solve_normal_equations(
        df, features, [_product(*pair) for pair in column_pairs([*features, label])]
    )


def fit_from_group_stats(
    groups: DataFrame,
    features: Sequence[str],
    label: str,
    covariances: Mapping[tuple[str, str], Column],
) -> dict[str, float]:
    """Compute the same weights as ``fit`` from each group's ``row_count`` and column means.

    ``covariances`` holds the within-group covariance for each of the ``column_pairs`` in which
    both columns vary within a group.
    """
    products = [
        F.col("row_count") * (_product(*pair) + covariances.get(pair, 0.0))
        for pair in column_pairs([*features, label])
    ]
    return _solve_normal_equations(groups, features, products)


def linear_prediction(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the feature columns."""
    return sum_columns(F.col(name) * weight for name, weight in weights.items())
