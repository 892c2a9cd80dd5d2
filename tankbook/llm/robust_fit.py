"""Minimum covariance determinant (MCD) estimates for many groups at once, in Spark SQL.

A group's estimate is the mean and covariance of the fixed-size subset of points whose covariance
has the smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999):
select the points nearest to the current estimate, refit, and repeat. Two deterministic initial
estimates are refined in parallel, and the one with the smaller determinant is kept. A variance
floor keeps the matrix invertible when most points agree on a coordinate (Boudt et al., 2020).

Each step is a single pass. Points are aggregated map-side into narrow distance bins, and the subset
is selected from those bins, so no task holds a whole group and groups can be arbitrarily large.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log1p,
    min_by,
    struct,
)

from tankbook.llm.corpus import broadcast_if_small
from tankbook.partitioning import join_lookup
from tankbook.sources.scratch import materialize

log = logging.getLogger(__name__)

_BINS_PER_LOG_UNIT = 32
_MAX_BROADCAST_ESTIMATES = 50_000


def fit(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = 0.75,
    tolerance: float = 1e-2,
    max_steps: int = 30,
) -> DataFrame:
    """Fit one estimate per group from a materialized table of ``group`` and ``point`` (an array).

    An estimate has ``centre``, ``whitener`` (the rows of the inverse Cholesky factor of the
    covariance) and ``log_det``. ``min_stddevs`` holds each coordinate's minimum standard deviation,
    and ``support_fraction`` is the fraction of points used for each estimate.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("The support must be at least 0.5 and below 1.")
    estimates = materialize(
        _compute_initial_estimates(points, min_stddevs), "estimates"
    )
    for _ in range(max_steps):
        estimates = materialize(
            _run_concentration_step(points, estimates, min_stddevs, support_fraction),
            "estimates",
        )
        max_change = estimates.agg(
            F.max(F.abs(col("log_det") - col("log_det_before")))
        ).first()[0]
        if max_change is None or max_change <= tolerance:
            break
    else:
        log.warning("The robust estimates still changed after %d steps.", max_steps)
    best = min_by(struct("centre", "whitener", "log_det"), struct("log_det", "start"))
    best = estimates.groupBy("group").agg(best.alias("best")).select("group", "best.*")
    return materialize(best, "estimates")


def with_squared_distance(
    points: DataFrame, estimates: DataFrame, n_dims: int, how: str
) -> DataFrame:
    """Join points to their group's estimates and add the Mahalanobis ``squared_distance``."""
    whitened = [
        " + ".join(
            f"whitener[{i}][{j}] * (point[{j}] - centre[{j}])" for j in range(i + 1)
        )
        for i in range(n_dims)
    ]
    distance = expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))
    joined = join_lookup(
        points, broadcast_if_small(estimates, _MAX_BROADCAST_ESTIMATES), ["group"], how
    )
    return joined.withColumn("squared_distance", distance)


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Compute the chi-squared quantile for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = _chi_squared_cdf(middle, dof) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _chi_squared_cdf(value: float, dof: int) -> float:
    x, a = value / 2, dof / 2
    return sum(
        math.exp((a + n) * math.log(x) - x - math.lgamma(a + n + 1))
        for n in range(1000)
    )


def _compute_initial_estimates(
    points: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Build two initial estimates: medians with minimal variance, and empirical mean and covariance."""
    n_dims = len(min_stddevs)
    # Quantize the values so that the exact median only needs a small frequency table.
    medians = [
        f"median(round(point[{i}] / {std / 8}D)) * {std / 8}D"
        for i, std in enumerate(min_stddevs)
    ]
    summary = points.groupBy("group").agg(
        _array_expr(medians).alias("medians"),
        _array_expr(f"avg(point[{i}])" for i in range(n_dims)).alias("means"),
        _array_expr(
            f"covar_pop(point[{i}], point[{j}])"
            for i, j in _lower_triangle_indices(n_dims)
        ).alias("plain"),
    )
    initial_estimates = summary.withColumn(
        "start", explode(lit(["median", "mean"]))
    ).selectExpr(
        "group",
        "start",
        "if(start = 'mean', means, medians) AS centre",
        "if(start = 'mean', plain, array_repeat(0D, size(plain))) AS covariance",
        "double('inf') AS log_det_before",
    )
    return _factorise_covariance(initial_estimates, min_stddevs)


def _run_concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float,
) -> DataFrame:
    """Refit on the nearest points. All points in the cutoff bin get the same fractional weight."""
    n_dims = len(min_stddevs)
    moments = {f"m{i}": f"point[{i}]" for i in range(n_dims)}
    moments |= {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _lower_triangle_indices(n_dims)
    }
    distance_bin = floor(log1p("squared_distance") * _BINS_PER_LOG_UNIT).alias("ring")
    bin_stats = (
        with_squared_distance(points, estimates, n_dims, "inner")
        .groupBy("group", "start", distance_bin)
        .agg(
            count("*").alias("n"),
            F.max("log_det").alias("log_det"),
            *[expr(f"avg({value}) AS {name}") for name, value in moments.items()],
        )
    )

    fit_window = Window.partitionBy("group", "start")
    support_size = ceil(support_fraction * F.sum("n").over(fit_window))
    preceding_count = F.sum("n").over(fit_window.orderBy("ring")) - col("n")
    support_moments = (
        bin_stats.withColumn("taken", least("n", support_size - preceding_count))
        .filter("taken > 0")
        .groupBy("group", "start")
        .agg(
            F.max("log_det").alias("log_det_before"),
            *[expr(f"sum(taken * {name}) / sum(taken) AS {name}") for name in moments],
        )
    )
    # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
    correction = support_fraction / _chi_squared_cdf(
        chi_squared_quantile(support_fraction, n_dims), n_dims + 2
    )
    covariance = _array_expr(
        f"{correction}D * (m{i}_{j} - m{i} * m{j})"
        for i, j in _lower_triangle_indices(n_dims)
    )
    centre = _array_expr(f"m{i}" for i in range(n_dims))
    return _factorise_covariance(
        support_moments.withColumns({"centre": centre, "covariance": covariance}),
        min_stddevs,
    )


def _factorise_covariance(
    estimates: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Compute ``whitener`` and ``log_det`` from ``covariance``, a row-major lower triangle.

    Each row of the Cholesky factor is computed by applying the preceding whitener rows to that row
    of the covariance, and is then used to derive the next whitener row.
    """
    n_dims = len(min_stddevs)
    cov = {
        pair: f"covariance[{idx}]"
        for idx, pair in enumerate(_lower_triangle_indices(n_dims))
    }
    for i, min_stddev in enumerate(min_stddevs):
        cholesky_row = (
            " + ".join(f"w{j}[{k}] * {cov[i, k]}" for k in range(j + 1))
            for j in range(i)
        )
        explained_terms = "".join(f" - pow(l{i}[{j}], 2)" for j in range(i))
        dot_products = (
            " + ".join(f"l{i}[{j}] * w{j}[{k}]" for j in range(k, i)) for k in range(i)
        )
        unscaled_row = ", ".join([*(f"-({value})" for value in dot_products), "1D"])
        estimates = (
            estimates.withColumn(f"l{i}", _array_expr(cholesky_row))
            .selectExpr(
                "*", f"sqrt({cov[i, i]} + {min_stddev**2}D{explained_terms}) AS d{i}"
            )
            .selectExpr(
                "*", f"transform(array({unscaled_row}), value -> value / d{i}) AS w{i}"
            )
        )
    return estimates.select(
        "group",
        "start",
        "centre",
        _array_expr(f"w{i}" for i in range(n_dims)).alias("whitener"),
        expr(" + ".join(f"2 * ln(d{i})" for i in range(n_dims))).alias("log_det"),
        "log_det_before",
    )


def _lower_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n_dims) for j in range(i + 1)]


def _array_expr(expressions) -> Column:
    return expr(f"array({', '.join(expressions)})")
