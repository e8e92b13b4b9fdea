"""Per-group linear regression for groups of any size."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, pandas_udf, struct


def fit_per_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    penalty: float = 0.0,
) -> DataFrame:
    """Fit a ridge regression per group, minimising the squared errors plus `penalty` times the squared coefficients.

    A single aggregation reduces each group to one row of means and covariances, from which the normal equations
    are solved. Features are not scaled, and the intercept is not penalised. Inputs must not contain nulls.

    Returns the keys, `training_rows`, `intercept`, and a coefficient column named after each feature. The intercept
    and coefficients are null for a group whose values are so large that their squares overflow.
    """
    row_count = count("*")

    def build_scatter_entry(col_a: str, col_b: str) -> Column:
        return covar_pop(*sorted((col_a, col_b))) * row_count + (
            penalty if col_a == col_b else 0.0
        )

    equations = array(
        *(
            array(*(build_scatter_entry(feature, name) for name in (*features, target)))
            for feature in features
        )
    )
    solved = (
        df.groupBy(*keys)
        .agg(
            row_count.alias("training_rows"),
            struct(*(avg(name).alias(name) for name in (*features, target))).alias(
                "means"
            ),
            equations.alias("equations"),
        )
        .withColumn("solution", _solve_linear_system(col("equations")))
    )
    coefficients = {name: col("solution")[index] for index, name in enumerate(features)}
    intercept = col("means")[target] - sum(
        col("means")[name] * coefficients[name] for name in features
    )
    return solved.select(
        *keys,
        "training_rows",
        intercept.alias("intercept"),
        *(coefficient.alias(name) for name, coefficient in coefficients.items()),
    )


def _solve_linear_system(equations: Column) -> Column:
    """Solve a linear system given as an augmented matrix: each row holds its coefficients, then its right-hand side."""

    def solve_system(system: np.ndarray) -> np.ndarray | None:
        system = np.stack(system)
        if not np.isfinite(system).all():
            return None
        # Scale to a unit diagonal so that one large-magnitude feature does not cause precision loss in the others.
        scale = np.sqrt(np.where(system.diagonal() > 0, system.diagonal(), 1))
        return (
            np.linalg.lstsq(
                system[:, :-1] / np.outer(scale, scale),
                system[:, -1] / scale,
                rcond=None,
            )[0]
            / scale
        )

    @pandas_udf("array<double>")
    def solve_batch(systems: pd.Series) -> pd.Series:
        return systems.map(solve_system)

    return solve_batch(equations)
