"""Shared model helpers: train/test splitting, calendar features, fitting and persistence."""

from collections.abc import Sequence
from math import tau

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    hour,
    lit,
    minute,
    sin,
    weekday,
    when,
    zeroifnull,
)

from tidemark.functions import clock
from tidemark.functions.numbers import floor_div
from tidemark.operators.folds import total
from tidemark.operators.running import with_running_aggregates
from tidemark.sources.scratch import materialize

# The most recent 1 / TEST_SHARE_DIVISOR of the examples are held out for the backtest.
TEST_SHARE_DIVISOR = 5
EXAMPLES_PER_CHUNK = 4_096

# Light ridge regularisation keeps the fit solvable with few examples or constant features.
REGULARISATION = 1e-3


def chronological_split(examples: DataFrame, order_col: str) -> DataFrame:
    """Materialize the examples with an ``is_test`` flag marking the latest 20%, rounded up."""
    with_counts = with_running_aggregates(
        examples,
        chunks=[floor_div(order_col, EXAMPLES_PER_CHUNK)],
        order=[order_col],
        before={"earlier": total(lit(1))},
        after={"later": total(lit(1))},
    )
    rows_before = zeroifnull("earlier")
    rows_after = zeroifnull("later")
    is_test = rows_after * TEST_SHARE_DIVISOR < rows_before + rows_after + 1
    return materialize(with_counts.select(*examples.columns, is_test.alias("is_test")))


def calendar_features(time: Column) -> list[Column]:
    """Return two daily Fourier harmonics and weekend flags for the previous, current and next hour."""
    phase = (hour(time) + minute(time) / 60) * (tau / 24)
    fourier_terms = [fn(phase * harmonic) for harmonic in (1, 2) for fn in (sin, cos)]
    weekend_flags = [weekday(time + offset * clock.HOUR) >= 5 for offset in (-1, 0, 1)]
    return [*fourier_terms, *weekend_flags]


def feature_array(features: Sequence[Column]) -> Column:
    """Build the ``features`` array column. Nulls become 0, so 0 must be a safe fill value."""
    return array(*(zeroifnull(value.cast("double")) for value in features)).alias(
        "features"
    )


def with_feature_vectors(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def fit_and_reload(estimator: Estimator, training: DataFrame, model_path: str) -> Model:
    """Fit a model, save it to a new path and reload it, so predictions use the saved model."""
    model = estimator.fit(with_feature_vectors(training))
    model.save(model_path)
    return type(model).load(model_path)


def fit_predict_regression(
    training: DataFrame, to_score: DataFrame, model_path: str, weight: str | None = None
) -> DataFrame:
    """Fit a linear regression of ``label`` on ``features`` and add ``prediction`` to ``to_score``.

    Predictions are clamped to the training label range, and are null if the training set is empty.
    """
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label is None:
        return to_score.withColumn("prediction", lit(None).cast("double"))
    estimator = LinearRegression(solver="normal", regParam=REGULARISATION)
    if weight:
        estimator.setWeightCol(weight)
    predictions = fit_and_reload(estimator, training, model_path).transform(
        with_feature_vectors(to_score)
    )
    return predictions.withColumn(
        "prediction", clamp(col("prediction"), min_label, max_label)
    )


def clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)
