"""Regression of sync run duration on workload, and detection of abnormally slow runs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit, sqrt

from feedweir.monitoring.runs import has_finite_duration, has_status
from feedweir.schemas import SUCCESS

WORKLOAD_COLUMNS = ["rows_processed", "post_ids"]
DURATION_COLUMN = "duration_seconds"

# Relative differences below this are treated as floating-point error.
NUMERICAL_TOLERANCE = 1e-11


@dataclass(frozen=True)
class DurationModel:
    """A mean-centred linear regression, with slopes in seconds per unit of each workload column."""

    mean_seconds: float
    mean_work: tuple[float, ...]
    slopes: tuple[float, ...]

    def expected_seconds(self) -> Column:
        terms = zip(WORKLOAD_COLUMNS, self.mean_work, self.slopes)
        effects = [(col(name) - mean) * slope for name, mean, slope in terms]
        return sum(effects, lit(self.mean_seconds))


def filter_timed_runs(run_log: DataFrame) -> DataFrame:
    """Return successful runs with a non-null workload and a finite duration."""
    runs = run_log.where(has_status(SUCCESS) & has_finite_duration())
    post_count_expr = "bigint(array_size(affected_post_ids)) AS post_ids"
    return runs.selectExpr(
        "log_id", "rows_processed", post_count_expr, DURATION_COLUMN
    ).dropna()


def fit_duration_model(runs: DataFrame) -> DurationModel:
    """Fit ordinary least squares from means and covariances aggregated in a single pass.

    The standardized normal equations are solved by pseudo-inverse to tolerate constant or collinear
    features.
    """
    columns = [*WORKLOAD_COLUMNS, DURATION_COLUMN]
    means, covariances = runs.agg(
        array(*[avg(name) for name in columns]),
        array(*[array(*[covar_pop(a, b) for b in columns]) for a in WORKLOAD_COLUMNS]),
    ).first()
    means = np.nan_to_num(np.array(means, dtype=float))
    covariances = np.nan_to_num(np.array(covariances, dtype=float))
    cov_xx = covariances[:, :-1]
    cov_xy = covariances[:, -1]
    stddev = np.sqrt(np.diag(cov_xx))
    stddev[stddev == 0] = 1
    inverse = np.linalg.pinv(
        cov_xx / np.outer(stddev, stddev), rcond=NUMERICAL_TOLERANCE, hermitian=True
    )
    slopes = inverse @ (cov_xy / stddev) / stddev
    return DurationModel(
        float(means[-1]), tuple(means[:-1].tolist()), tuple(slopes.tolist())
    )


def flag_slow_runs(run_log: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Return each timed run with its `expected_seconds` and an `is_slow` flag.

    A run is slow if its residual exceeds `deviations` times the model's RMSE.
    """
    runs = filter_timed_runs(run_log)
    fitted = runs.withColumn(
        "expected_seconds", fit_duration_model(runs).expected_seconds()
    )
    residual = col(DURATION_COLUMN) - col("expected_seconds")
    threshold = fitted.agg(
        deviations * sqrt(avg(residual * residual))
        + NUMERICAL_TOLERANCE * F.max(F.abs(DURATION_COLUMN))
    )
    return fitted.withColumn("is_slow", residual > threshold.scalar())
