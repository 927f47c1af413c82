"""Predict the popularity of recent tracks from their audio features using linear regression."""

import logging
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, sqrt

from sluicework.functions.numbers import all_finite

log = logging.getLogger(__name__)

FEATURE_COLUMNS = (
    "year",
    "acousticness",
    "danceability",
    "duration_ms",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "speechiness",
    "tempo",
    "valence",
)
LOWEST, HIGHEST = 0.0, 100.0

# Minimal regularization to keep the normal equations solvable with collinear features or few rows.
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class PopularityForecast:
    """Predictions for the held-out tracks."""

    tracks: DataFrame
    """Columns: ``row_no, id, popularity, predicted_popularity``."""
    root_mean_squared_error: float | None
    """None if no held-out track has a non-null popularity."""


def predict_popularity(
    tracks: DataFrame, holdout_start_year: int
) -> PopularityForecast:
    """Train on tracks released before the given year and predict the rest. Skip tracks with any non-finite feature."""
    valid_tracks = tracks.filter(all_finite(FEATURE_COLUMNS))
    is_train = col("year") < holdout_start_year
    estimate = _fit_ridge_regression(
        valid_tracks.filter(is_train & col("popularity").isNotNull())
    )
    prediction = least(greatest(estimate, lit(LOWEST)), lit(HIGHEST)).alias(
        "predicted_popularity"
    )
    predictions = valid_tracks.filter(~is_train).select(
        "row_no", "id", "popularity", prediction
    )

    rmse = predictions.agg(
        sqrt(avg((col("predicted_popularity") - col("popularity")) ** 2))
    ).first()[0]
    log.info("Held-out root mean squared error: %s", rmse)
    return PopularityForecast(predictions, rmse)


def _fit_ridge_regression(train_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression. The normal equation solver needs one pass over the rows."""
    min_label, max_label = train_df.agg(
        F.min("popularity"), F.max("popularity")
    ).first()
    if min_label == max_label:
        return lit((LOWEST + HIGHEST) / 2 if min_label is None else float(min_label))
    assembled = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(
        labelCol="popularity", solver="normal", regParam=_RIDGE_PENALTY
    ).fit(assembled)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(FEATURE_COLUMNS, model.coefficients, strict=True)
    )
    return sum(terms, lit(model.intercept))
