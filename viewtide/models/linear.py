"""Fitted linear models as plain column expressions."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def fit_linear_score(
    estimator: LinearRegression | LogisticRegression, train_df: DataFrame
) -> Column:
    """Fit on the `features` array and `label`, and return the linear predictor as a column.

    Only the coefficients go into the query plan. `model.transform` would serialize the model's
    training summary, and with it the session, to the executors, which fails in some sessions.
    """
    features = col("features")
    model = estimator.fit(train_df.withColumn("features", array_to_vector(features)))
    terms = (
        features[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return sum(terms, start=lit(model.intercept))
