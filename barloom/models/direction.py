"""A single market-wide classifier that predicts whether the next bar closes higher."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from barloom.functions.times import as_utc
from barloom.models.examples import build_indicator_examples
from barloom.settings import INDICATORS
from barloom.storage import stage

_MODEL_NAME = "direction_model"
# One synthetic example per class, at neutral indicator values and with this weight, keeps the fit well defined when
# the training set is empty or has only one class. The weight is too small to affect any other fit.
_PRIOR_WEIGHT = 1e-6
_NEUTRAL_VALUES = {"slowd": 50.0, "cci3": 0.0, "cci9": 0.0}


def train_direction(examples: DataFrame, model_dir: str) -> None:
    """Fit an unregularized logistic regression on the three indicators and save it under ``model_dir``."""
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *[lit(_NEUTRAL_VALUES[name]) for name in INDICATORS],
        col("id") == 1,
        lit(_PRIOR_WEIGHT),
    )
    weighted = examples.select(*INDICATORS, "rose", lit(1.0).alias("weight")).union(
        prior
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=0.0, tol=1e-8
    )
    estimator.fit(_add_features(weighted)).write().overwrite().save(
        f"{model_dir}/{_MODEL_NAME}"
    )


def score_direction(examples: DataFrame, model_dir: str) -> DataFrame:
    """Score examples with the saved model, returning the true ``label`` and the predicted ``prob_up``."""
    scored = LogisticRegressionModel.load(f"{model_dir}/{_MODEL_NAME}").transform(
        _add_features(examples)
    )
    return scored.select(
        "symbol",
        "date_time",
        "label",
        vector_to_array("probability")[1].alias("prob_up"),
    )


def train_and_score(bars: DataFrame, split_time: datetime, model_dir: str) -> DataFrame:
    """Train on labels known before ``split_time``, save the model under ``model_dir``, and score the later bars."""
    examples = stage(
        build_indicator_examples(bars).select(
            "symbol", "date_time", "next_time", *INDICATORS, "rose"
        )
    )
    cutoff = lit(as_utc(split_time))
    train_direction(examples.where(col("next_time") < cutoff), model_dir)
    return score_direction(examples.where(col("date_time") >= cutoff), model_dir)


def _add_features(examples: DataFrame) -> DataFrame:
    return examples.withColumns(
        {
            "features": array_to_vector(array(*INDICATORS)),
            "label": col("rose").cast("int"),
        }
    )
