"""Tests that the default estimator gives the same results on replicated and partitioned training samples."""

import numpy as np

from redloom.estimators import boosting
from redloom.estimators.basis_density import BasisEstimator
from redloom.plans.tables import table

FAST_SETTINGS = {"regression_params": {"rounds": 2, "max_depth": 3}}


def run_with_both_plans(monkeypatch, func):
    replicated = func()
    monkeypatch.setattr(boosting, "MAX_COPY_BYTES", 0)
    return replicated, func()


def test_both_plans_give_identical_models_and_validation_errors(
    spark, medium_tables, monkeypatch
):
    train_df = table(spark, medium_tables, "spec_objects")
    replicated, partitioned = run_with_both_plans(
        monkeypatch, lambda: BasisEstimator(**FAST_SETTINGS).fit(train_df)
    )
    assert np.array_equal(
        partitioned.state["validation_errors"], replicated.state["validation_errors"]
    )
    assert partitioned.fingerprint() == replicated.fingerprint()


def test_both_plans_give_identical_tuning_losses(spark, medium_tables, monkeypatch):
    train_df = table(spark, medium_tables, "spec_objects")
    replicated, partitioned = run_with_both_plans(
        monkeypatch, lambda: BasisEstimator(**FAST_SETTINGS).tune(train_df)
    )
    assert partitioned.equals(replicated)
