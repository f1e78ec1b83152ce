"""Train, save, apply and evaluate a probabilistic binary classifier."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, exp, lit

from trackdelta.sources import files

_log = logging.getLogger(__name__)

# Distributed floating-point sums vary slightly between runs. Round the weights to keep scores reproducible.
_WEIGHT_DECIMALS = 4


def save_report(spark: SparkSession, model_dir: str, name: str, report: dict) -> None:
    """Log a model report and write it to ``model_dir`` as ``<name>.json``."""
    _log.info("%s of %s: %s", name, model_dir, report)
    files.create_text_atomically(spark, model_dir, f"{name}.json", json.dumps(report))


def _count_labels(examples: DataFrame, label: str) -> tuple[int, int]:
    return examples.agg(count_if(label), count("*")).first()


def _train(
    examples: DataFrame, features: Sequence[str], label: str, model_dir: str
) -> Column:
    """Fit and save a logistic regression, and return the reloaded model as a probability expression.

    Falls back to the Laplace-smoothed base rate if the examples do not include both classes.
    """
    positives, total = _count_labels(examples, label)
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(
        vectors.withColumn("label", col(label).cast("double"))
    )
    model.save(f"{model_dir}/model")
    saved_model = LogisticRegressionModel.load(f"{model_dir}/model")
    terms = (
        col(name) * round(float(weight), _WEIGHT_DECIMALS)
        for name, weight in zip(features, saved_model.coefficients)
    )
    return 1 / (
        1 + exp(-sum(terms, lit(round(saved_model.intercept, _WEIGHT_DECIMALS))))
    )


def train_and_score(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    label: str,
    model_dir: str,
) -> DataFrame:
    """Train on ``train_df`` and return ``test_df`` with the predicted ``probability`` of the boolean ``label``.

    The model and its test metrics are saved to ``model_dir``.
    """
    scored = test_df.withColumn(
        "probability", _train(train_df, features, label, model_dir)
    )
    positives, total = _count_labels(test_df, label)
    metrics = {
        "features": list(features),
        "test_rows": total,
        "test_positives": positives,
        "area_under_roc": None,
    }
    if 0 < positives < total:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        metrics["area_under_roc"] = evaluator.evaluate(
            scored.withColumn("label", col(label).cast("double"))
        )
    save_report(test_df.sparkSession, model_dir, "quality", metrics)
    return scored
