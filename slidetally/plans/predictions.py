"""Prediction jobs. Each logs its score on a holdout set alongside a naive baseline."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from slidetally.operators import learning
from slidetally.sources.tables import Tables

log = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)


def _log_metrics_and_get_predictions(
    metric: str, baseline_name: str, result: learning.EvaluationResult
) -> DataFrame:
    log.info(
        "Held-out %s: %s (%s: %s)", metric, result.score, baseline_name, result.baseline
    )
    return result.predictions


def learn_assay_type(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict assay types, mainly for files excluded because their type is missing."""
    result = learning.suggest_assay_types(Tables(spark, folder).imaging, cutoff)
    return _log_metrics_and_get_predictions("accuracy", "commonest label", result)


def learn_render_failure(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the risk that a samplesheet entry yields no assets, so it can be fixed in advance."""
    tables = Tables(spark, folder)
    result = learning.predict_failures(
        tables.submissions, tables.records, tables.imaging, cutoff
    )
    return _log_metrics_and_get_predictions(
        "area under the ROC curve", "chance", result
    )


def learn_render_time(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each samplesheet entry's time to first asset in minutes, for launch planning."""
    tables = Tables(spark, folder)
    inputs = tables.submissions, tables.records, tables.imaging
    result = learning.predict_render_times(*inputs, cutoff)
    return _log_metrics_and_get_predictions(
        "mean absolute error in minutes", "training median", result
    )
