"""MELD score prediction from laboratory values, for the dashboard's prediction tile.

A least-squares linear model predicts the log-form MELD score from the raw (unlogged, unclamped)
bilirubin, INR and creatinine values.  It is fitted with Spark MLlib's normal-equation solver,
which sums the feature cross-products across tasks, so the training cost grows with the data
but only a 4 × 4 system reaches the driver.  Every score row gets its prediction and residual.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("bilirubin_value", "inr_value", "creatinine_value")


def fit_meld_model(scores: DataFrame) -> LinearRegressionModel:
    """Ordinary least squares of meld_score on the three raw lab values, with an intercept."""
    rows = scores.dropna(subset=[*FEATURES, "meld_score"])
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(rows)
    lr = LinearRegression(featuresCol="_features", labelCol="meld_score", solver="normal",
                          regParam=0.0, fitIntercept=True, standardization=False)
    return lr.fit(assembled)


def meld_score_prediction(scores: DataFrame,
                          model: LinearRegressionModel | None = None) -> DataFrame:
    """Score rows with the model's predicted score and the residual (actual − predicted)."""
    model = model or fit_meld_model(scores)
    coef = [float(c) for c in model.coefficients]
    predicted = F.lit(float(model.intercept))
    for c, name in zip(coef, FEATURES):
        predicted = predicted + F.col(name) * c
    return scores.select(
        "subject_id", "charttime", *FEATURES, "meld_score",
        predicted.alias("predicted_meld_score"),
        (F.col("meld_score") - predicted).alias("residual"),
    )
