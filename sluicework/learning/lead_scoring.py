"""Predict the probability that a lead closes, using logistic regression on features known at the Lead stage."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    ln,
    lower,
    trim,
    when,
    zeroifnull,
)

from sluicework.storage import materialize

log = logging.getLogger(__name__)

CATEGORICAL_COLUMNS = ("salesperson", "segment", "region")

# Feature hashing bounds the model size regardless of the number of salespeople, and gives unseen values no weight.
_NUM_HASHED_FEATURES = 2**14
# L2 regularization, expressed as a zero-mean Gaussian prior on the weights with a standard deviation of 0.5.
_PRIOR_PRECISION = 4.0


@dataclass(frozen=True)
class LeadScores:
    """Scores of the held-out leads."""

    leads: DataFrame
    """Columns: ``lead_name, closed, close_probability``."""
    area_under_roc: float | None
    """None unless the held-out set contains both classes."""


def build_lead_features(opportunities: DataFrame) -> DataFrame:
    """Return one row per lead: the date and features from its dated Lead-stage entries, and whether it closed."""
    is_dated_lead = (col("opportunity_stage") == "Lead") & col("entry_date").isNotNull()
    features = {name: lower(trim(name)) for name in CATEGORICAL_COLUMNS}
    features |= {
        "log_revenue": ln("forecasted_monthly_revenue"),
        "lead_date": col("entry_date"),
    }
    leads = opportunities.groupBy("lead_name").agg(
        *(
            F.min(when(is_dated_lead, value)).alias(name)
            for name, value in features.items()
        ),
        (count_if("closed_opportunity") > 0).alias("closed"),
    )
    return leads.dropna(subset=["lead_name", "lead_date"])


def score_leads(opportunities: DataFrame, holdout_start: date) -> LeadScores:
    """Train on the leads dated before ``holdout_start`` and score the rest."""
    leads = materialize(
        build_lead_features(opportunities).withColumn(
            "label", col("closed").cast("double")
        ),
        "leads",
    )
    is_train = col("lead_date") < holdout_start
    summary = leads.filter(is_train).agg(
        count("*"), count_if("closed"), avg("log_revenue")
    )
    train_count, closed_count, mean_log_revenue = summary.first()
    leads = leads.withColumn(
        "log_revenue", zeroifnull(col("log_revenue") - lit(mean_log_revenue))
    )

    if 0 < closed_count < train_count:
        hasher = FeatureHasher(
            inputCols=[*CATEGORICAL_COLUMNS, "log_revenue"],
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            regParam=_PRIOR_PRECISION / train_count, standardization=False, tol=1e-4
        )
        model = Pipeline(stages=[hasher, regression]).fit(leads.filter(is_train))
        scored = model.transform(leads.filter(~is_train))
        probability = vector_to_array("probability")[1]
    else:
        scored = leads.filter(~is_train)
        probability = lit((closed_count + 1) / (train_count + 2))
    scored = scored.select(
        "lead_name", "closed", probability.alias("close_probability"), "label"
    )

    auc = None
    if scored.select("closed").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="close_probability"
        ).evaluate(scored)
    log.info(
        "Trained on %d leads; held-out area under the ROC curve: %s", train_count, auc
    )
    return LeadScores(scored.drop("label"), auc)
