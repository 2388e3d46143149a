"""Test that model comparison scores the baselines only once when it also has to train the model."""

from unittest.mock import patch

from tallyshelf.operators import baselines
from tallyshelf.plans import forecasts
from tests.chains import make_edge_case_chain, write_chain


def test_first_comparison_scores_baselines_once(spark, tmp_path):
    data_dir = write_chain(tmp_path, make_edge_case_chain())
    with patch.object(
        baselines, "baseline_scores", wraps=baselines.baseline_scores
    ) as baseline_scores_spy:
        comparison = forecasts.forecast_model_comparison(spark, data_dir).collect()
    assert baseline_scores_spy.call_count == 1
    assert sorted(row.model for row in comparison) == [
        "boosted_trees",
        "ma28",
        "naive",
        "weekday4",
    ]
    assert sum(row.is_selected for row in comparison) == 1
