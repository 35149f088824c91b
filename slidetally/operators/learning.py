"""Catalog and renderer models, trained and evaluated on a time-based train/test split.

The assay model is a table of counts applied with a join, and the others use feature hashing, so no
model is limited by label or feature cardinality.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    log2,
    lower,
    min_by,
    nullif,
    percentile_approx,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring_index,
    when,
)

from slidetally.functions.imaging import (
    file_suffix,
    folded_spelling,
    is_ome_tiff,
    storage_bucket,
)
from slidetally.operators.catalog import normalize_catalog_table
from slidetally.operators.launches import RESULT_WINDOW, minutes_to_first_asset
from slidetally.operators.skew import lookup_join
from slidetally.sources.scratch import materialize

_NAIVE_BAYES_SMOOTHING = 0.1
# Decimal sums do not depend on summation order, which keeps results deterministic.
_DECIMAL_TYPE = "decimal(20, 12)"
_NUM_ATTEMPT_FEATURES = 2**12
_ATTEMPT_FEATURE_COLUMNS = (
    "revision",
    "compute_env",
    "type",
    "center",
    "format",
    "scheme",
    "size",
)
# Regularization strength, expressed as an equivalent number of training examples.
_PRIOR_EXAMPLES = 3
_SOLVER_ITERATIONS = 25
_MIN_DURATION_MINUTES = 1 / 60
_MAX_DURATION_MINUTES = RESULT_WINDOW.total_seconds() / 60


class EvaluationResult(NamedTuple):
    """Held-out predictions with the model and baseline scores, which are None if undefined."""

    predictions: DataFrame
    score: float | None
    baseline: float | None


def _log_size() -> Column:
    """Return log2 of the file size in GiB, or null if the size is missing or not positive."""
    return when(col("file_size") > 0, log2("file_size") - 30)


def _file_format() -> Column:
    filename = col("filename")
    return concat(
        when(is_ome_tiff(filename), "ome.").otherwise(""), file_suffix(filename)
    )


def _assay_features() -> Column:
    def make_token(prefix: str, *parts: Column) -> Column:
        return concat_ws(":", lit(prefix), *parts)

    path = col("cloud_storage_path")
    basename = substring_index(
        coalesce(nullif("filename", lit("")), path, lit("")), "/", -1
    )
    name_tokens = regexp_extract_all(
        lower(substring_index(basename, ".", 1)), lit(r"\p{L}+"), 0
    )
    origin = coalesce(folded_spelling(col("center")), storage_bucket(path))
    metadata_tokens = [
        make_token("format", _file_format()),
        make_token("origin", origin),
        make_token("size", floor(_log_size())),
    ]
    return array_union(name_tokens, array(*metadata_tokens))


def suggest_assay_types(imaging: DataFrame, cutoff: datetime) -> EvaluationResult:
    """Predict the assay type of every row that is unlabeled or not known to precede ``cutoff``.

    Uses naive Bayes over all training labels, with filename tokens, format, center and size as
    features. Rows with no known feature get the majority class. The score is accuracy on the
    labeled held-out rows, and the baseline always predicts the majority class.
    """
    actual = col("actual_type")
    rows = imaging.withColumnRenamed("imaging_assay_type", "actual_type")
    rows = rows.withColumn("clues", _assay_features())
    is_training = ((actual != "") & (col("updated_at") < lit(cutoff))).eqNullSafe(True)
    training = rows.filter(is_training).select(actual.alias("label"), "clues")
    held_out = rows.filter(~is_training)

    count_aggs = count("*").alias("examples"), F.sum(F.size("clues")).alias("all_clues")
    label_stats = materialize(training.groupBy("label").agg(*count_aggs), "labels")
    majority_agg = min_by("label", struct(-col("examples"), "label"))
    majority_label, prior = label_stats.agg(
        majority_agg, F.max("examples") / F.sum("examples")
    ).first()
    majority_label, prior = lit(majority_label).cast("string"), lit(prior).cast(
        "double"
    )

    top_labels = _predict_naive_bayes(
        training, label_stats, held_out.select("clues").distinct()
    )
    suggestions = lookup_join(held_out, top_labels, "clues", "left").select(
        "entity_id",
        "filename",
        actual,
        coalesce("label", majority_label).alias("predicted_type"),
        coalesce("chance", prior).alias("confidence"),
    )
    predictions = materialize(suggestions, "assays")
    accuracies = [
        avg((actual == pred).cast("int"))
        for pred in (col("predicted_type"), majority_label)
    ]
    return EvaluationResult(
        predictions, *predictions.filter(actual != "").agg(*accuracies).first()
    )


def _predict_naive_bayes(
    training: DataFrame, label_stats: DataFrame, feature_sets: DataFrame
) -> DataFrame:
    """Return the most likely ``label`` and its probability (``chance``) for each feature set.

    Only labels seen in training with at least one of the features in ``clues`` are considered.
    """
    feature = explode("clues").alias("clue")
    counts = materialize(
        training.select("label", feature).groupBy("clue", "label").count(), "clues"
    )
    (vocab_size,) = counts.agg(count_distinct("clue")).first()

    # Score every feature as unseen for the label, then add a correction for the observed ones.
    correction = F.sum(
        log1p(col("count") / _NAIVE_BAYES_SMOOTHING).cast(_DECIMAL_TYPE)
    ).alias("excess")
    observed = lookup_join(
        feature_sets.select("clues", feature), counts, "clue"
    ).groupBy("clues", "label")
    unseen_log_prob = -log(col("all_clues") / _NAIVE_BAYES_SMOOTHING + vocab_size)
    score = log("examples") + F.size("clues") * unseen_log_prob + col("excess")
    scored = lookup_join(observed.agg(correction), label_stats, "label").withColumn(
        "score", score
    )

    odds = exp(col("score") - F.max("score").over(Window.partitionBy("clues"))).cast(
        _DECIMAL_TYPE
    )
    top_label = min_by("label", struct(-col("score"), "label")).alias("label")
    probability = (1 / F.sum("odds").cast("double")).alias("chance")
    return scored.withColumn("odds", odds).groupBy("clues").agg(top_label, probability)


def _split_attempts_by_cutoff(
    submissions: DataFrame, records: DataFrame, imaging: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split attempts into those submitted before ``cutoff`` and those at or after it.

    Both splits include the outcome and ``_ATTEMPT_FEATURE_COLUMNS``.
    """
    metadata = struct("updated_at", "file_size", "filename", "image", "type", "center")
    latest_metadata = (
        normalize_catalog_table(imaging)
        .groupBy("id")
        .agg(F.max(metadata).alias("row"))
        .select("id", "row.*")
    )
    file_features = latest_metadata.select(
        "id",
        folded_spelling(col("type")).alias("type"),
        folded_spelling(col("center")).alias("center"),
        _file_format().alias("format"),
        regexp_extract("image", r"\A[^/]*://", 0).alias("scheme"),
        (floor(2 * _log_size()) / 2).alias("size"),
    )
    durations = minutes_to_first_asset(submissions, records, "revision", "compute_env")
    enriched = lookup_join(durations, file_features, "id", "left")
    examples = materialize(enriched.withColumn("failed", isnull("minutes")), "attempts")
    is_training = col("submitted_at") < lit(cutoff)
    return examples.filter(is_training), examples.filter(~is_training)


def _with_features(df: DataFrame) -> DataFrame:
    """Add the hashed ``features`` vector.

    Missing values get their own category. Size is both a numeric and a categorical feature.
    """
    size = col("size")
    size_features = {
        "size_class": floor(size).cast("string"),
        "size": coalesce(size / 4, lit(0)),
    }
    hasher = FeatureHasher(numFeatures=_NUM_ATTEMPT_FEATURES, outputCol="features")
    hasher.setInputCols([*_ATTEMPT_FEATURE_COLUMNS, "size_class"])
    return hasher.transform(df.withColumns(size_features).fillna("unknown"))


def _fit_and_predict(
    estimator: Estimator,
    training: DataFrame,
    label: Column,
    num_examples: int,
    held_out: DataFrame,
) -> DataFrame:
    """Fit a regularized linear model to the ``label`` of attempts and apply it to ``held_out``.

    Attempts with the same features and outcome are aggregated into one weighted row with their mean
    label. This preserves the optimum and stops the cost per iteration growing with the history.
    """
    weighted_examples = training.groupBy(*_ATTEMPT_FEATURE_COLUMNS, "failed").agg(
        avg(label).alias("label"), count("*").alias("weight")
    )
    solver = estimator.setParams(
        weightCol="weight",
        regParam=_PRIOR_EXAMPLES / num_examples,
        standardization=False,
        maxIter=_SOLVER_ITERATIONS,
    )
    return solver.fit(_with_features(weighted_examples)).transform(
        _with_features(held_out)
    )


def predict_failures(
    submissions: DataFrame, records: DataFrame, imaging: DataFrame, cutoff: datetime
) -> EvaluationResult:
    """Predict the ``risk`` that each attempt at or after ``cutoff`` produces no asset.

    Uses logistic regression. The score is ROC AUC, with a random baseline of 0.5.
    """
    training, held_out = _split_attempts_by_cutoff(
        submissions, records, imaging, cutoff
    )
    label = col("failed").cast("double")

    def count_failures_and_total(df: DataFrame) -> tuple[int, int]:
        return df.agg(count_if("failed"), count("*")).first()

    failures, total = count_failures_and_total(training)
    risk = lit((failures + 1) / (total + 2))
    if 0 < failures < total:
        held_out = _fit_and_predict(
            LogisticRegression(), training, label, total, held_out
        )
        risk = vector_to_array(col("probability"))[1]

    held_out = held_out.withColumns({"risk": risk, "label": label})
    failures, total = count_failures_and_total(held_out)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(held_out) if 0 < failures < total else None
    return EvaluationResult(
        held_out.select("submission_id", "id", "failed", "risk"), auc, 0.5
    )


def predict_render_times(
    submissions: DataFrame, records: DataFrame, imaging: DataFrame, cutoff: datetime
) -> EvaluationResult:
    """Predict the minutes to the first asset for each successful attempt at or after ``cutoff``.

    Size, assay and machine affect duration multiplicatively, so this fits a linear model to the log
    duration, which predicts the median. The score is the mean absolute error, and the baseline
    always predicts the training median.
    """
    splits = _split_attempts_by_cutoff(submissions, records, imaging, cutoff)
    training, held_out = (split.filter("NOT failed") for split in splits)
    minutes = col("minutes")

    def clamp_duration(duration: Column) -> Column:
        return least(
            greatest(duration, lit(_MIN_DURATION_MINUTES)), lit(_MAX_DURATION_MINUTES)
        )

    total, median = training.agg(count("*"), percentile_approx(minutes, 0.5)).first()
    predicted = lit(_MAX_DURATION_MINUTES / 2)
    if total:
        regression = LinearRegression(solver="l-bfgs")
        label = log(clamp_duration(minutes))
        held_out = _fit_and_predict(regression, training, label, total, held_out)
        predicted = clamp_duration(exp("prediction"))

    mae_aggs = [avg(F.abs(minutes - pred)) for pred in (predicted, lit(median))]
    columns = ["submission_id", "id", minutes, predicted.alias("predicted_minutes")]
    return EvaluationResult(held_out.select(columns), *held_out.agg(*mae_aggs).first())
