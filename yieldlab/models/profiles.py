"""Models of chip profiles. A profile is a chip's mean reading in each of the standard tests."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from yieldlab.functions.linalg import (
    covariance,
    covariance_matrix,
    dot,
    array_elements,
    inverse_covariance,
    matrix_vector_product,
)
from yieldlab.functions.metrics import (
    failure_count,
    row_count,
    stable_mean,
    scale_factor,
)
from yieldlab.operators.lookups import Lookup, join_lookup
from yieldlab.operators.selection import drop_nulls, filter_finite_measurements
from yieldlab.schema import STANDARD_TESTS
from yieldlab.sources.scratch import materialize

# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
OUTLIER_SQUARED_DISTANCE = 20.515


def build_chip_profiles(
    tests: DataFrame, chip_keys: Sequence[str], required_tests: Sequence[str]
) -> DataFrame:
    """Return the profile and ``has_failure`` flag of each chip that took all ``required_tests``."""
    means = [
        stable_mean(when(col("test_type") == test, col("measurement"))).alias(test)
        for test in STANDARD_TESTS
    ]
    has_failure = (failure_count() > 0).alias("has_failure")
    return materialize(
        drop_nulls(
            filter_finite_measurements(tests)
            .groupBy(*chip_keys)
            .agg(*means, has_failure),
            *required_tests
        )
    )


def predict_skipped_measurement(
    tests: DataFrame, target: str = "peak_clock", min_chips: int = 10
) -> DataFrame:
    """Predict each chip's ``target`` reading from the other four using least squares per fab.

    The fit needs only a fab's means and covariances. Predictions are null if it has no unique
    solution.
    """
    predictors = [test for test in STANDARD_TESTS if test != target]
    profiles = build_chip_profiles(tests, ["fab", "chip_id"], predictors)
    profiles = _rescale_readings(
        profiles.withColumn("measured", col(target)), "fab", isnotnull(target)
    )
    moments = (
        drop_nulls(profiles, target)
        .groupBy("fab")
        .agg(
            row_count().alias("training_chips"),
            avg(target).alias("level"),
            array(*map(avg, predictors)).alias("center"),
            covariance_matrix(predictors).alias("covariances"),
            array(*(covariance(col(test), col(target)) for test in predictors)).alias(
                "with_target"
            ),
        )
    )
    slopes = matrix_vector_product(
        col("inverse"), array_elements(col("with_target"), len(predictors))
    )
    fab_models = moments.withColumn(
        "inverse", inverse_covariance(col("covariances"), len(predictors))
    ).select("fab", "training_chips", "level", "center", array(*slopes).alias("slopes"))
    predicted = col("level") + dot(
        array_elements(col("slopes"), len(predictors)), _center_readings(predictors)
    )
    predicted *= col("units")[target]
    return join_lookup(profiles, fab_models, ["fab"], "left").select(
        "fab",
        "chip_id",
        "measured",
        when(col("training_chips") >= min_chips, predicted).alias("predicted"),
        coalesce("training_chips", lit(0)).alias("training_chips"),
    )


def multivariate_chip_outliers(tests: DataFrame, min_chips: int = 10) -> DataFrame:
    """Compute each chip's squared Mahalanobis distance from the failure-free chips of its type.

    This detects chips whose readings are individually in range but jointly anomalous. The distance
    is null for types with fewer than ``min_chips`` failure-free chips or with perfectly collinear
    readings.
    """
    profiles = build_chip_profiles(
        drop_nulls(tests, "chip_type"), ["chip_type", "chip_id"], STANDARD_TESTS
    )
    profiles = _rescale_readings(profiles, "chip_type", ~col("has_failure"))
    baselines = (
        profiles.filter(~col("has_failure"))
        .groupBy("chip_type")
        .agg(
            row_count().alias("chips"),
            array(*map(avg, STANDARD_TESTS)).alias("center"),
            covariance_matrix(STANDARD_TESTS).alias("covariances"),
        )
        .filter(col("chips") >= min_chips)
        .withColumn(
            "inverse", inverse_covariance(col("covariances"), len(STANDARD_TESTS))
        )
    )
    deviations = _center_readings(STANDARD_TESTS)
    distance = dot(deviations, matrix_vector_product(col("inverse"), deviations)).alias(
        "squared_distance"
    )
    return (
        join_lookup(profiles, baselines, ["chip_type"], "left")
        .select("chip_type", "chip_id", "has_failure", distance)
        .withColumn("is_outlier", col("squared_distance") > OUTLIER_SQUARED_DISTANCE)
    )


def chip_profile_clusters(
    tests: DataFrame, clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Run k-means on standardised profiles and return each chip's cluster and centroid distance.

    The clusters are a starting point for speed and power grades.
    """
    profiles = _standardise_profiles(
        build_chip_profiles(tests, ["chip_id"], STANDARD_TESTS)
    )
    if profiles.isEmpty():
        return profiles.selectExpr("chip_id", "0 AS cluster_no", "0D AS distance")
    vectors = profiles.withColumn("features", array_to_vector(array(*STANDARD_TESTS)))
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=200, tol=0.01, predictionCol="cluster_no"
    )
    assignments = kmeans.fit(vectors).transform(vectors).drop("features")

    while True:
        centroids = Lookup.stored(
            assignments.groupBy("cluster_no").agg(
                array(*(stable_mean(col(test)) for test in STANDARD_TESTS)).alias(
                    "center"
                )
            )
        )
        deviations = _center_readings(STANDARD_TESTS)
        chips = centroids.join_to(assignments, ["cluster_no"]).withColumn(
            "distance", sqrt(dot(deviations, deviations))
        )
        # K-means can miss a rare profile among many duplicates and leave a cluster empty.
        # Reassign the profile farthest from its centroid to that cluster.
        empty_clusters = set(range(clusters)) - {
            row.cluster_no for row in centroids.rows.collect()
        }
        farthest = (
            chips.orderBy(desc("distance"), "chip_id").first()
            if empty_clusters
            else None
        )
        if farthest is None or farthest.distance == 0:
            return chips.select("chip_id", "cluster_no", "distance")
        is_farthest = array(*STANDARD_TESTS) == lit(
            [farthest[test] for test in STANDARD_TESTS]
        )
        assignments = assignments.withColumn(
            "cluster_no",
            when(is_farthest, min(empty_clusters)).otherwise(col("cluster_no")),
        )


def _center_readings(tests: Sequence[str]) -> list[Column]:
    return [col(test) - col("center")[index] for index, test in enumerate(tests)]


def _rescale_readings(
    profiles: DataFrame, group_col: str, is_training: Column
) -> DataFrame:
    """Scale readings by per-group ``units`` so the training chips' covariances stay finite."""
    scales = struct(
        *(scale_factor(when(is_training, col(t))).alias(t) for t in STANDARD_TESTS)
    )
    rescaled = {test: col(test) / col("units")[test] for test in STANDARD_TESTS}
    group_scales = profiles.groupBy(group_col).agg(scales.alias("units"))
    return join_lookup(profiles, group_scales, [group_col], "left").withColumns(
        rescaled
    )


def _standardise_profiles(profiles: DataFrame) -> DataFrame:
    scales = profiles.agg(
        *(scale_factor(col(test)).alias(test) for test in STANDARD_TESTS)
    ).first()
    profiles = profiles.withColumns(
        {test: col(test) / scales[test] for test in STANDARD_TESTS}
    )
    stats = profiles.agg(
        *(
            struct(avg(test), stddev_pop(test), F.min(test) < F.max(test))
            for test in STANDARD_TESTS
        )
    ).first()
    z_scores = [
        ((col(test) - mean) / stddev if varies and stddev > 0 else lit(0.0)).alias(test)
        for test, (mean, stddev, varies) in zip(STANDARD_TESTS, stats)
    ]
    return profiles.select("chip_id", *z_scores)
