"""Tests for the ML models and backlog forecast: holdout metrics, data leakage and minimal inputs."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from itertools import product
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, lit, when

from slidetally import Tables
from slidetally.functions.times import known_before
from slidetally.operators import learning
from slidetally.operators.progress import forecast_clearance
from slidetally.plans import predictions
from slidetally.plans.predictions import TRAINING_CUTOFF
from tests.made_up import IMAGE_COMPONENT, parse_utc, make_submission, write_tables
from tests.support import query_with_shared_ctes, row_multiset, rows

RENDER_MINUTES_SQL = """
    SELECT submission_id, id, submitted_at < '2025-07-01 00:00:00+00',
           (epoch_us(min(rendered_at)) - epoch_us(submitted_at)) / 60e6
    FROM attempts a LEFT JOIN identified r
      ON synid = id AND a.run_id = r.run_id AND (thumbnail <> '' OR minerva <> '')
     AND rendered_at >= submitted_at AND rendered_at < submitted_at + INTERVAL 24 HOUR
    GROUP BY submission_id, id, submitted_at
"""
TRAINING_FILTER = "imaging_assay_type <> '' AND updated_at < '2025-07-01 00:00:00+00'"


def attempt_inputs(spark, folder: str) -> list:
    tables = Tables(spark, folder)
    return [tables.submissions, tables.records, tables.imaging, TRAINING_CUTOFF]


def test_assay_classifier_beats_majority_class_baseline(spark, medium):
    result = learning.suggest_assay_types(
        Tables(spark, medium).imaging, TRAINING_CUTOFF
    )
    ((majority_label,),) = query_with_shared_ctes(
        medium,
        f"SELECT mode(imaging_assay_type) FROM imaging_level2 WHERE {TRAINING_FILTER}",
    )
    labeled = [row for row in result.predictions.collect() if row.actual_type]
    assert result.score == pytest.approx(
        mean(r.actual_type == r.predicted_type for r in labeled)
    )
    assert result.baseline == pytest.approx(
        mean(r.actual_type == majority_label for r in labeled)
    )
    assert result.score > result.baseline + 0.25


def test_assay_classifier_scores_all_non_training_rows_without_label_leakage(
    spark, messy, caplog
):
    caplog.set_level("INFO", "slidetally")
    predictions_df = predictions.learn_assay_type(spark, messy)
    assert "Held-out accuracy" in caplog.text
    select_sql = "SELECT entity_id, filename, imaging_assay_type FROM imaging_level2"
    non_training_rows = query_with_shared_ctes(
        messy, f"{select_sql} WHERE ({TRAINING_FILTER}) IS NOT TRUE"
    )
    labels = {
        label
        for *_, label in query_with_shared_ctes(
            messy, f"{select_sql} WHERE {TRAINING_FILTER}"
        )
    }
    assert Counter(row[:3] for row in rows(predictions_df)) == Counter(
        non_training_rows
    )
    assert all(
        label in labels and 0 <= prob <= 1 for *_, label, prob in rows(predictions_df)
    )

    before_cutoff = col("updated_at") < lit(TRAINING_CUTOFF)
    relabeled_df = Tables(spark, messy).imaging.withColumn(
        "imaging_assay_type",
        when(before_cutoff, col("imaging_assay_type")).otherwise("Other"),
    )
    rescored_df = learning.suggest_assay_types(
        relabeled_df, TRAINING_CUTOFF
    ).predictions
    assert row_multiset(rescored_df.drop("actual_type")) == row_multiset(
        predictions_df.drop("actual_type")
    )


def test_assay_classifier_supports_high_cardinality_labels(spark, tmp_path):
    labels = ["".join(letters) for letters in product("abcdefg", repeat=3)]
    days = [parse_utc("2025-01-01"), parse_utc("2025-08-01")]
    imaging = [
        ("a", f"{label}.svs", None, label, None, None, day)
        for label in labels
        for day in days
    ]
    predictions_df = predictions.learn_assay_type(
        spark, write_tables(tmp_path, imaging_level2=imaging)
    )
    assert sorted(rows(predictions_df["actual_type", "predicted_type"])) == list(
        zip(labels, labels)
    )


def test_failure_model_auc_exceeds_threshold(spark, medium):
    result = learning.predict_failures(*attempt_inputs(spark, medium))
    scored_pdf = result.predictions.toPandas()
    positives = scored_pdf.failed.sum()
    negatives = (~scored_pdf.failed).sum()
    rank_sum = scored_pdf.risk.rank()[scored_pdf.failed].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert result.score == pytest.approx(auc, abs=0.005)
    assert auc > 0.7


def test_render_time_model_beats_median_baseline(spark, medium):
    result = learning.predict_render_times(*attempt_inputs(spark, medium))
    train_median = median(
        m
        for *_, is_train, m in query_with_shared_ctes(medium, RENDER_MINUTES_SQL)
        if is_train and m is not None
    )
    scored = result.predictions.collect()
    assert result.score == pytest.approx(
        mean(abs(r.minutes - r.predicted_minutes) for r in scored)
    )
    assert result.baseline == pytest.approx(
        mean(abs(r.minutes - train_median) for r in scored), rel=0.01
    )
    assert result.score < 0.7 * result.baseline


def test_holdout_predictions_include_actual_outcomes(spark, messy):
    holdout = [
        (submission_id, file_id, m)
        for submission_id, file_id, is_train, m in query_with_shared_ctes(
            messy, RENDER_MINUTES_SQL
        )
        if not is_train
    ]
    risks = rows(predictions.learn_render_failure(spark, messy))
    assert sorted(row[:3] for row in risks) == sorted(
        (*key, m is None) for *key, m in holdout
    )
    assert all(0 <= risk <= 1 for *_, risk in risks)
    times = rows(predictions.learn_render_time(spark, messy))
    assert sorted(row[:3] for row in times) == sorted(
        row for row in holdout if row[2] is not None
    )
    assert times and all(minutes > 0 for *_, minutes in times)


@pytest.mark.parametrize(
    "model", [learning.predict_failures, learning.predict_render_times]
)
def test_holdout_outcomes_do_not_leak_into_predictions(spark, small, model):
    submissions_df, records_df, *other_args = attempt_inputs(spark, small)
    after_training = col("rendered_at") > lit(TRAINING_CUTOFF + timedelta(days=1))
    delay = when(after_training, lit(timedelta(hours=23))).otherwise(lit(timedelta(0)))
    delayed_df = records_df.withColumn("rendered_at", col("rendered_at") + delay)
    before, after = (
        rows(model(submissions_df, df, *other_args).predictions)
        for df in (records_df, delayed_df)
    )
    assert after and {row[:3] for row in before} != {row[:3] for row in after}
    predicted = {row[:2]: row[3] for row in before}
    assert all(row[3] == pytest.approx(predicted[row[:2]], rel=1e-3) for row in after)


@pytest.mark.parametrize("days", [["2025-08-01"], ["2025-01-01", "2025-08-01"]])
def test_models_handle_empty_or_single_row_training_set(spark, tmp_path, days):
    record = json.dumps({"synid": "a", "minerva": "m"})
    folder = write_tables(
        tmp_path,
        imaging_level2=[
            ("b", None, None, "H&E", None, None, parse_utc(day)) for day in days
        ],
        asset_records=[(n, record, "r", parse_utc(day)) for n, day in enumerate(days)],
        sheet_submissions=[
            make_submission(n, "r", parse_utc(d), "id,image\na,x")
            for n, d in enumerate(days)
        ],
    )
    assert 0 < predictions.learn_render_failure(spark, folder).first().risk < 1
    assert predictions.learn_render_time(spark, folder).first().predicted_minutes > 0
    suggestion = predictions.learn_assay_type(spark, folder).first()[-2:]
    assert suggestion == (("H&E", 1.0) if len(days) > 1 else (None, None))


def test_forecast_extrapolates_rates_per_center(spark, tmp_path):
    start = parse_utc("2025-01-01")
    # (release day, completion day) for each file, keyed by center.
    intervals = {
        "shrinking": [
            (0, 11),
            (0, 12),
            (0, 19),
            (0, 20),
            (0, None),
            (15, None),
            (15, None),
        ],
        "not_shrinking": [(0, 20), (12, None), (13, None)],
        "stalled": [(0, None), (0, 5), (15, 15)],
        "cleared": [(0, 3)],
    }
    files = [
        (f"{c}{n}", c, *pair)
        for c, pairs in intervals.items()
        for n, pair in enumerate(pairs)
    ]
    assets = {"thumbnail": "t", "minerva": "m"}
    folder = write_tables(
        tmp_path,
        entities=[
            (name, IMAGE_COMPONENT, "R", start + timedelta(day))
            for name, _, day, _ in files
        ]
        * 2,
        imaging_level2=[
            (name, "a", "s3://b/a", "H&E", center) for name, center, *_ in files
        ]
        * 2,
        asset_records=[
            (n, json.dumps({"synid": name, **assets}), None, start + timedelta(day))
            for n, (name, *_, day) in enumerate(files)
            if day is not None
        ],
    )
    tables = Tables(spark, folder)
    forecast_df = forecast_clearance(
        tables.catalog, tables.records, history_days=10, horizon_days=10
    )
    assert all(row.center == row.outlook for row in forecast_df.collect())
    date_cols = ["clears_on", "clears_on_without_releases"]
    assert set(
        rows(forecast_df.select("center", "waiting", "waiting_at_horizon", *date_cols))
    ) == {
        ("shrinking", 3, 1, date(2025, 2, 5), date(2025, 1, 29)),
        ("not_shrinking", 2, 3, None, date(2025, 2, 10)),
        ("stalled", 1, 1, None, None),
        ("cleared", 0, 0, date(2025, 1, 21), date(2025, 1, 21)),
    }


def test_forecast_backtest_beats_no_change_baseline(spark, medium):
    tables = Tables(spark, medium)

    def forecast_as_of(cutoff) -> dict:
        entities_df = tables.catalog.entities.where(
            known_before(col("released_at"), cutoff)
        )
        records_df = tables.records.where(known_before(col("rendered_at"), cutoff))
        forecast_df = forecast_clearance(
            replace(tables.catalog, entities=entities_df), records_df
        )
        return {row.center: row for row in forecast_df.collect()}

    forecast = forecast_as_of(parse_utc("2025-07-01"))
    actual = forecast_as_of(parse_utc("2025-07-01") + timedelta(90))
    error = sum(
        abs(row.waiting_at_horizon - actual[c].waiting) for c, row in forecast.items()
    )
    assert error < 0.8 * sum(
        abs(row.waiting - actual[c].waiting) for c, row in forecast.items()
    )
