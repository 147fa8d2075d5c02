import numpy as np
import pytest

from reelframe.llm.linear import Bags, fit_logistic


def compute_unique_feature_weights(sample_weights):
    """Fit a model with one unique feature per row and return each feature's learned weight."""
    num_rows = len(sample_weights)
    bags = Bags.count(num_rows, 15, [(np.arange(num_rows), np.arange(num_rows))])
    return fit_logistic(bags.to_arrow(), np.ones((num_rows, 1)), sample_weights, 15)[
        0, :num_rows
    ]


@pytest.mark.parametrize("rows", [1, 20_001])
def test_every_row_contributes_to_model_weights(rows):
    assert np.count_nonzero(compute_unique_feature_weights(np.ones(rows))) == rows


def test_high_sample_weights_increase_influence_without_excluding_other_rows():
    weights = compute_unique_feature_weights(np.repeat([50.0, 1.0], [100, 5000]))
    assert weights[:100].min() > weights[100:].max()
    assert np.count_nonzero(weights) == 5100
