"""Test neural networks trained in shared passes over the data against separate MLlib fits."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from tallymill.classify import networks
from tallymill.classify.models import PERCEPTRON, to_ml_vectors
from tests.helpers import generate_labelled_examples


@pytest.mark.parametrize("scale", ["1", "1 / 3"], ids=["whole numbers", "fractions"])
def test_weights_and_losses_match_mllib(spark, monkeypatch, scale):
    monkeypatch.setattr(networks, "MAX_VALUES_PER_TASK", 2_000)
    monkeypatch.setattr(networks, "MAX_COLLECTED_SUMS", 1 if scale == "1" else 256)
    train_df = to_ml_vectors(
        generate_labelled_examples(spark, 700, scale).selectExpr(
            "*", "int(row_id % 3) AS fold"
        )
    ).checkpoint()
    estimators = [
        PERCEPTRON.estimator({"rounds": max_iter, "hidden": "4-3"}, 4)
        for max_iter in (3, 14)
    ]
    fit_specs = list(product(estimators, (1, None)))
    for (estimator, fold), model in zip(
        fit_specs, networks.fit_networks(fit_specs, train_df, 700), strict=True
    ):
        expected = estimator.fit(
            train_df if fold is None else train_df.filter(train_df.fold != fold)
        )
        assert model.training_losses == pytest.approx(
            expected.summary().objectiveHistory, abs=1e-8
        )
        assert model.weights.toArray() == pytest.approx(
            expected.weights.toArray(), abs=1e-6
        )
        assert model.extractParamMap() == expected.extractParamMap()


@pytest.mark.parametrize(
    ("value", "n_bytes"), [(-128, 1), (128, 2), (0.5, 4), (0.1, 8), (1e300, 8)]
)
def test_downcast_is_lossless(value, n_bytes):
    result = networks._downcast(np.array([[1.0, value]]))
    assert result.itemsize == n_bytes and result.tolist() == [[1, value]]
