"""Generalised linear models fitted by Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit


def fit_linear_predictor(
    df: DataFrame,
    family: str,
    features: Sequence[Column],
    label: Column,
    weight: Column,
) -> Column:
    """Fit a weighted GLM of the given ``family`` and return its linear predictor as a column expression.

    A small ridge penalty keeps coefficients finite when features are constant or perfectly separate the labels.
    """
    features = [feature.cast("double") for feature in features]
    training_df = df.select(
        array_to_vector(array(*features)).alias("features"),
        label.cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    )
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1e-3, tol=1e-4
    ).fit(training_df)
    terms = (
        feature * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
