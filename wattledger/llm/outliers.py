"""Adaptive quality filtering: reject documents that are outliers for their language and source.

Each group is modelled by the minimum covariance determinant (MCD) estimate (Rousseeuw and Van Driessen, 1999): the mean
and covariance of its most concentrated 75%, which is robust to outliers in the other 25%. It is fitted by concentration
steps (C-steps) that run for all groups at once. Each step is one partial aggregation over all documents, so a group may
be of any size. Only DataFrame and SQL functions are used.
"""

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.text_statistics import text_statistics
from wattledger.operators.joins import lookup_join
from wattledger.operators.ordering import latest_per_key
from wattledger.scratch import Store, materialize, workspace

# Features, transformed to be roughly normal, each with a standard deviation for ridge regularization. Without the
# ridge, a feature that is zero in most of a group would make the covariance singular and every other value extreme.
STATISTICS = (
    ("ln(word_chars / n_words)", 0.10),
    ("sqrt(n_symbols / word_chars)", 0.04),
    ("sqrt(n_capitals / word_chars)", 0.08),
    ("sqrt(n_dup_lines / n_lines)", 0.15),
    ("sqrt(n_repeat_words / n_words)", 0.15),
)

# An estimate is about 350 bytes, so this many groups with two initializations each stay under 10 MB.
MAX_BROADCAST_GROUPS = 10_000

_NUM_FEATURES = len(STATISTICS)
_FEATURE_INDICES = range(_NUM_FEATURES)
_COVARIANCE_PAIRS = [
    (row, column)
    for row in _FEATURE_INDICES
    for column in _FEATURE_INDICES
    if row <= column
]
_GLOBAL_COHORT_SQL = "xxhash64('all documents')"
_BINS_PER_DOUBLING = 32
_CONVERGENCE_TOLERANCE = 0.001

_SQUARED_DISTANCE_SQL = " + ".join(
    f"{1 if i == j else 2} * inverse[{i * _NUM_FEATURES + j}] * (x{i} - centre[{i}]) * (x{j} - centre[{j}])"
    for i, j in _COVARIANCE_PAIRS
)
_MOMENT_TERMS = (
    {"n": "1D"}
    | {f"s{i}": f"x{i}" for i in _FEATURE_INDICES}
    | {f"s{i}{j}": f"x{i} * x{j}" for i, j in _COVARIANCE_PAIRS}
)

DistanceFunction = Callable[[DataFrame], DataFrame]


def flag_outliers(
    docs: DataFrame,
    support_fraction: float = 0.75,
    confidence: float = 0.9999,
    min_group_size: int = 25,
    max_steps: int = 20,
) -> DataFrame:
    """Return each row's :func:`text_statistics`, robust Mahalanobis ``distance`` and ``kept`` flag.

    Documents that fail the base rules, including null and empty texts, are rejected, have a null distance and are
    excluded from fitting. The others are kept if they lie within the ``confidence`` ellipsoid of their ``lang`` and
    ``source``, where null is a valid grouping value. Groups smaller than ``min_group_size`` fall back to the
    corpus-wide estimate. Duplicate rows each count, identical documents in a group get the same result, and extra
    columns are ignored.
    """
    with workspace(docs.sparkSession, "outliers") as store:
        stats = store(text_statistics(docs, "doc_id", "lang", "source"))
        rows = stats.selectExpr(
            "*",
            "xxhash64(to_json(array(lang, source))) AS cohort",
            *[
                f"IF(base_failed, NULL, {expression}) AS x{axis}"
                for axis, (expression, _) in enumerate(STATISTICS)
            ],
        )
        large_cohorts = (
            rows.filter("NOT base_failed")
            .groupBy("cohort")
            .count()
            .filter(F.col("count") >= min_group_size)
        )
        large_cohorts = store(large_cohorts.hint("rebalance"))
        join = (
            _broadcast_join
            if large_cohorts.count() <= MAX_BROADCAST_GROUPS
            else lookup_join
        )
        rows = join(rows, large_cohorts, "cohort", "left").withColumn(
            "cohort", F.expr(f"nvl2(count, cohort, {_GLOBAL_COHORT_SQL})")
        )

        cohort_and_global = F.explode(
            F.array_distinct(F.array("cohort", F.expr(_GLOBAL_COHORT_SQL)))
        )
        points = rows.filter("NOT base_failed").select(
            cohort_and_global.alias("cohort"),
            *[f"x{axis}" for axis in _FEATURE_INDICES],
        )
        compute_distances = partial(_with_distance, join, points)
        estimates = store(
            _reweight_estimates(
                compute_distances(
                    _fit_min_covariance_determinant(
                        points, compute_distances, store, support_fraction, max_steps
                    )
                )
            )
        )

        is_inlier = F.coalesce(
            F.col("squared") <= chi_squared_quantile(confidence, _NUM_FEATURES),
            F.lit(False),
        )
        flagged = _with_distance(join, rows, estimates, "left").select(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
                "base_failed",
            ),
            is_inlier.alias("kept"),
            F.sqrt("squared").alias("distance"),
        )
        return materialize(flagged, "outliers")


def _broadcast_join(rows: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    return rows.join(F.broadcast(table), key, how)


def _with_distance(
    join: Callable, points: DataFrame, estimates: DataFrame, how: str = "inner"
) -> DataFrame:
    return join(points, estimates, "cohort", how).withColumn(
        "squared", F.abs(F.expr(_SQUARED_DISTANCE_SQL))
    )


def _fit_min_covariance_determinant(
    points: DataFrame,
    compute_distances: DistanceFunction,
    store: Store,
    support_fraction: float,
    max_steps: int,
) -> DataFrame:
    """Fit each group's MCD estimate by refitting on the closest documents until the determinant stops decreasing."""
    history = []
    unconverged = store(_initial_estimates(points))
    for _ in range(max_steps):
        history.append(
            store(
                _estimates_from_moments(
                    _aggregate_support_moments(
                        compute_distances(unconverged), support_fraction
                    ),
                    support_fraction,
                )
            )
        )
        unconverged = history[-1].filter(
            f"before IS NULL OR before - log_determinant > {_CONVERGENCE_TOLERANCE}"
        )
        if unconverged.isEmpty():
            break
    return latest_per_key(
        reduce(DataFrame.unionByName, history),
        ["cohort"],
        [-F.col("log_determinant"), "start"],
    )


def _initial_estimates(points: DataFrame) -> DataFrame:
    """Return two initial estimates per group (Olive and Hawkins, 2010): the classical estimate and the median ball."""
    classical = _estimates_from_moments(
        points.groupBy("cohort")
        .agg(*_moment_aggregates())
        .join(_medians(points), "cohort"),
        coverage=1.0,
    )
    diagonal_precision = F.lit(
        [
            (row == column) / STATISTICS[row][1] ** 2
            for row in _FEATURE_INDICES
            for column in _FEATURE_INDICES
        ]
    )
    initializations = F.array(
        F.struct(F.lit(0).alias("start"), "centre", "inverse"),
        F.struct(
            F.lit(1).alias("start"),
            F.col("medians").alias("centre"),
            diagonal_precision.alias("inverse"),
        ),
    )
    return classical.select(
        "cohort",
        F.inline(initializations),
        F.lit(None).cast("double").alias("log_determinant"),
    )


def _medians(points: DataFrame) -> DataFrame:
    """Compute each group's feature medians to the nearest 0.01 from value counts, which allow partial aggregation."""
    values = F.posexplode(
        F.array(*[F.rint(F.col(f"x{axis}") * 100) / 100 for axis in _FEATURE_INDICES])
    ).alias("axis", "value")
    counts = points.select("cohort", values).groupBy("cohort", "axis", "value").count()
    feature_window = Window.partitionBy("cohort", "axis")
    is_upper = 2 * F.sum("count").over(feature_window.orderBy("value")) >= F.sum(
        "count"
    ).over(feature_window)
    upper_halves = counts.withColumn("is_upper", is_upper).filter("is_upper")
    medians = F.array(
        *[
            F.min(F.when(F.col("axis") == axis, F.col("value")))
            for axis in _FEATURE_INDICES
        ]
    )
    return upper_halves.groupBy("cohort").agg(medians.alias("medians"))


def _moment_aggregates() -> list[Column]:
    return [
        F.expr(f"sum({expression})").alias(name)
        for name, expression in _MOMENT_TERMS.items()
    ]


def _aggregate_support_moments(
    distances: DataFrame, support_fraction: float
) -> DataFrame:
    """Sum the moments over each group's closest ``support_fraction``, using a distance histogram instead of a sort.

    The bins are 2% wide. The boundary bin gets a fractional weight, which also handles ties.
    """
    keys = ["cohort", "start", "before"]
    distance_bin = F.floor(_BINS_PER_DOUBLING * F.log2(F.col("squared") + 1e-6)).alias(
        "ring"
    )
    histogram = (
        distances.withColumn("before", F.col("log_determinant"))
        .groupBy(*keys, distance_bin)
        .agg(*_moment_aggregates())
    )
    group_window = Window.partitionBy(*keys)
    remaining_support = support_fraction * F.sum("n").over(group_window) - (
        F.sum("n").over(group_window.orderBy("ring")) - F.col("n")
    )
    weighted = histogram.withColumn(
        "weight", F.least(remaining_support / F.col("n"), F.lit(1.0))
    ).filter("weight > 0")
    return weighted.groupBy(*keys).agg(
        *[F.expr(f"sum({name} * weight)").alias(name) for name in _MOMENT_TERMS]
    )


def _reweight_estimates(distances: DataFrame, coverage: float = 0.975) -> DataFrame:
    """Refit on all inliers of the robust estimate to improve statistical efficiency."""
    inliers = distances.filter(
        F.col("squared") <= chi_squared_quantile(coverage, _NUM_FEATURES)
    )
    return _estimates_from_moments(
        inliers.groupBy("cohort").agg(*_moment_aggregates()), coverage
    )


def _estimates_from_moments(moments: DataFrame, coverage: float) -> DataFrame:
    """Compute ``centre``, ``inverse`` and ``log_determinant`` from moment sums over a group's central ``coverage``."""
    consistency_factor = coverage / chi_squared_cdf(
        chi_squared_quantile(coverage, _NUM_FEATURES), _NUM_FEATURES + 2
    )
    covariance_exprs = [
        f"{consistency_factor}D * (s{min(i, j)}{max(i, j)} - s{i} * s{j} / n) / n + {(i == j) * STATISTICS[i][1] ** 2}D"
        for i in _FEATURE_INDICES
        for j in _FEATURE_INDICES
    ]
    estimates = moments.selectExpr(
        *[name for name in moments.columns if name not in _MOMENT_TERMS],
        f"array({', '.join(f's{axis} / n' for axis in _FEATURE_INDICES)}) AS centre",
        f"array({', '.join(covariance_exprs)}) AS inverse",
        "0D AS log_determinant",
    )
    # Gauss-Jordan elimination in place. The matrix is positive definite, so its pivots are positive.
    for axis in _FEATURE_INDICES:
        pivot = f"inverse[{axis * _NUM_FEATURES + axis}]"
        row = f"int(at DIV {_NUM_FEATURES})"
        column = f"at % {_NUM_FEATURES}"
        eliminated = f"""transform(inverse, (cell, at) -> CASE
            WHEN {row} = {axis} THEN IF({column} = {axis}, 1, cell) / {pivot}
            WHEN {column} = {axis} THEN -cell / {pivot}
            ELSE cell - inverse[{row} * {_NUM_FEATURES} + {axis}] * inverse[{axis * _NUM_FEATURES} + {column}] / {pivot} END)"""
        log_determinant = F.expr(f"log_determinant + ln({pivot})")
        estimates = estimates.withColumns(
            {"inverse": F.expr(eliminated), "log_determinant": log_determinant}
        )
    return estimates


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + term for term in range(400))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_squared_cdf` by bisection."""
    low, high = 0.0, 200.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
