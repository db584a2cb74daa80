"""On a small panel, queries that train without early stopping run fewer Spark jobs than the number of trees."""

from quadra.queries import streams, training
from tests.job_counts import NO_EARLY_STOPPING, fewer_jobs_than


def test_stream_model_refresh(spark, tiny_dir):
    with fewer_jobs_than(spark, 3 * NO_EARLY_STOPPING.max_trees):
        assert (
            streams.stream_model_refresh(spark, tiny_dir, NO_EARLY_STOPPING).count()
            == 3
        )


def test_score_with_saved_model(spark, tiny_dir):
    with fewer_jobs_than(spark, NO_EARLY_STOPPING.max_trees):
        assert training.score_with_saved_model(
            spark, tiny_dir, NO_EARLY_STOPPING
        ).collect()


def test_train_and_evaluate(spark, tiny_dir):
    with fewer_jobs_than(spark, NO_EARLY_STOPPING.max_trees):
        assert training.train_and_evaluate(spark, tiny_dir, NO_EARLY_STOPPING).collect()


def test_boosted_trees_fit(spark, tiny_dir):
    with fewer_jobs_than(spark, NO_EARLY_STOPPING.max_trees):
        assert training.boosted_trees_fit(spark, tiny_dir, NO_EARLY_STOPPING).collect()


def test_feature_importance(spark, tiny_dir):
    with fewer_jobs_than(spark, NO_EARLY_STOPPING.max_trees):
        assert training.feature_importance(spark, tiny_dir, NO_EARLY_STOPPING).collect()


def test_past_only_training(spark, tiny_dir):
    with fewer_jobs_than(spark, NO_EARLY_STOPPING.max_trees):
        assert training.past_only_training(spark, tiny_dir, NO_EARLY_STOPPING).collect()


def test_train_on_external_panel(spark, tiny_dir):
    with fewer_jobs_than(spark, NO_EARLY_STOPPING.max_trees):
        assert training.train_on_external_panel(
            spark, tiny_dir, NO_EARLY_STOPPING
        ).collect()


def test_listing_appraisal(spark, tiny_dir):
    with fewer_jobs_than(spark, NO_EARLY_STOPPING.max_trees):
        assert training.listing_appraisal(spark, tiny_dir, NO_EARLY_STOPPING).collect()


def test_listings_to_saved_model(spark, tiny_dir):
    with fewer_jobs_than(spark, NO_EARLY_STOPPING.max_trees):
        assert training.listings_to_saved_model(
            spark, tiny_dir, NO_EARLY_STOPPING
        ).collect()
