"""Helpers for using named feature columns with Spark ML linear models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble feature columns into the ``features`` vector column that estimators expect."""
    return array_to_vector(F.array(*features)).alias("features")


def linear_score(model, features: Sequence[Column]) -> Column:
    """Express a fitted linear model as column arithmetic, so scoring stays within whole-stage codegen."""
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return sum(terms, F.lit(float(model.intercept)))
