"""Test that Spark's generated code compiles when binning all panel features."""

from quadra.models.boosted_trees import Boosting, fit_boosted_trees
from quadra.models.scaling import fit_scaler
from quadra.queries.inputs import load_price_split
from tests.generated_code import only_compilable_code


def test_bin_edge_computation_generates_compilable_code(spark, tiny_dir):
    split = load_price_split(spark, tiny_dir)
    scaler = fit_scaler(split)
    with only_compilable_code(spark):
        assert fit_boosted_trees(split, scaler, Boosting(max_trees=1)).numFeatures == 19
