"""A failure classifier over hashed features, and feature encoders for measurements."""

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    exp,
    from_json,
    lit,
    percentile_approx,
    pmod,
    sequence,
    transform,
)

from yieldlab.functions.metrics import row_count
from yieldlab.operators.lookups import join_lookup
from yieldlab.session import cached

# Fraction of a test type's readings beyond each threshold, applied to both tails.
_TAIL_FRACTIONS = (0.35, 0.2, 0.1, 0.05, 0.025, 0.01, 0.003)

_NUM_FEATURES = 2**15

# Below this many examples, a training task's startup overhead exceeds its run time.
_EXAMPLES_PER_TASK = 100_000


def with_tail_steps(tests: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add ``tail_steps``, the number of lower (-) or upper (+) tail quantiles a reading is beyond.

    Quantiles are computed per test type from ``training_df``; unseen test types get 0. The steps
    are rank-based, so they are scale-invariant and robust to outliers.
    """
    fractions = [*_TAIL_FRACTIONS, *(1 - fraction for fraction in _TAIL_FRACTIONS)]
    quantiles = training_df.groupBy("test_type").agg(
        percentile_approx("measurement", fractions, 2000).alias("cuts")
    )
    reading = col("measurement")
    num_steps = len(_TAIL_FRACTIONS)
    lower_steps = sum(
        (reading < col("cuts")[step]).cast("int") for step in range(num_steps)
    )
    upper_steps = sum(
        (reading > col("cuts")[num_steps + step]).cast("int")
        for step in range(num_steps)
    )
    joined = join_lookup(tests, quantiles, ["test_type"], "left")
    return joined.withColumn(
        "tail_steps", coalesce(upper_steps - lower_steps, lit(0))
    ).drop("cuts")


def hash_feature(name: str, *values: Column | str) -> Column:
    """Hash a feature name and its value columns into an integer feature ID."""
    return F.hash(lit(name), *values)


def encode_step_features(name: Column, steps: Column) -> Column:
    """Thermometer-encode ``steps`` as one hashed feature for each step from 0 to ``steps``.

    Adjacent values differ by only one feature, so regularisation smooths their effect.
    """
    return transform(sequence(lit(0), steps), lambda step: F.hash(name, step))


@dataclass(frozen=True)
class Classifier:
    """A logistic regression model. Feature hashing fixes its size and handles unseen values."""

    intercept: float
    weights: list[float]

    def failure_chance(self, features: Column) -> Column:
        """Predict failure probability with built-ins, which outperform MLlib's ``transform``."""
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        # ``hash`` uses the same MurmurHash3 as HashingTF.
        indices = transform(
            features, lambda feature: pmod(F.hash(feature), lit(len(self.weights)))
        )
        log_odds = aggregate(
            indices, lit(self.intercept), lambda acc, index: acc + weights[index]
        )
        return 1 / (1 + exp(-log_odds))


def fit_classifier(
    examples: DataFrame, l2_penalty: float = 10.0, max_iter: int = 30
) -> Classifier:
    """Fit a ridge logistic regression of ``failed`` on the ``traits`` array, weighted by ``count``."""
    weighted = examples.select(
        "traits",
        col("failed").cast("double").alias("label"),
        col("count").cast("double").alias("weight"),
    )
    # A Jeffreys prior (a pseudo-count of 0.5 per class) keeps the fit well-defined on any input.
    # The union must not widen the type of ``traits``, or it would hash differently at scoring time.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        array().cast(examples.schema["traits"].dataType),
        col("id").cast("double"),
        lit(0.5),
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, inputCol="traits", outputCol="features"
    )
    with cached(
        hashing_tf.transform(weighted.union(prior)).drop("traits")
    ) as training_df:
        num_rows, total_weight = training_df.agg(row_count(), F.sum("weight")).first()
        model = LogisticRegression(
            weightCol="weight",
            regParam=l2_penalty / total_weight,
            standardization=False,
            maxIter=max_iter,
            tol=1e-5,
        ).fit(training_df.coalesce(num_rows // _EXAMPLES_PER_TASK + 1))
    return Classifier(model.intercept, model.coefficients.toArray().tolist())
