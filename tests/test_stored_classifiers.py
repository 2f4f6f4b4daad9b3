"""Verify that saved classifiers score new exams the same as freshly trained ones."""

import numpy as np
import pytest
from tallyfit.plans.exams.logistic import score_new_patients
from tallyfit.plans.exams.scoring import diagnosis_scoring_job
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.scratch import live_tables
from tallyfit.sources.tables import read_table
from tests import awkward
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def output_dir(spark, awkward_dir, tmp_path_factory):
    scores_dir = str(tmp_path_factory.mktemp("scores"))
    tables_before = live_tables()
    diagnosis_scoring_job(spark, awkward_dir, scores_dir)
    assert live_tables() == tables_before
    return scores_dir


def test_saved_models_reproduce_predictions_without_training_data(
    spark, output_dir, tmp_path
):
    visits = awkward.tables()["patient_intake"][:30]
    awkward.write_table(tmp_path / "patient_intake.parquet", "patient_intake", visits)
    rerun_df = diagnosis_scoring_job(
        spark, str(tmp_path), model_dir=f"{output_dir}/models"
    )
    saved_df = CommitFolder(spark, output_dir).read("predictions")
    assert_same_rows(
        rerun_df, saved_df.filter(saved_df.visit_id.isin([row[0] for row in visits]))
    )
