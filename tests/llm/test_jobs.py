"""Test the corpus jobs on the sample tables against reference SQL or held-out labels."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from matinee.llm import jobs, jobs_sql
from matinee.llm.corpus import read_table
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "repeated_passages",
        "nearest_embeddings",
        "benchmark_contamination",
    ],
)
def test_job_matches_reference_sql(spark, medium, name):
    result_df = getattr(jobs, name)(spark, medium).drop("n_near_items")
    assert_matches_sql(result_df, medium, getattr(jobs_sql, name.upper()))


def test_language_accuracy_and_calibration_on_held_out_documents(spark, medium):
    predictions_df = jobs.document_languages(spark, medium).join(
        read_table(spark, medium, "documents"), "doc_id"
    )
    eval_df = predictions_df.filter("held_out AND lang_pred != 'und'")
    total, accuracy, confidence = eval_df.agg(
        count("*"), expr("avg(int(lang_pred = lang))"), avg("score")
    ).first()
    assert (
        total > 150
        and accuracy >= 0.96
        and confidence == pytest.approx(accuracy, abs=0.05)
    )


def test_toxicity_f1_on_held_out_documents(spark, medium):
    scored_df = jobs.toxicity_scores(spark, medium).join(
        read_table(spark, medium, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = (
        scored_df.filter("held_out")
        .agg(expr("sum(predicted * toxic)"), F.sum("predicted"), F.sum("toxic"))
        .first()
    )
    assert 2 * true_positives / (predicted_positives + actual_positives) >= 0.7
