"""Maintain the latest features for each series from a stream of panel updates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quadra.plans.refresh import INITIAL_LOAD_LABEL, StoredLatestFeatures
from quadra.streaming.batches import start_foreach_batch


def start_feature_stream(
    panel: DataFrame,
    updates: DataFrame,
    feature_store: StoredLatestFeatures,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the initial load from ``panel``, then apply each micro-batch of updates, which may be out of order."""
    feature_store.apply(panel, INITIAL_LOAD_LABEL)
    return start_foreach_batch(
        updates, feature_store.apply, feature_store.table.path, interval
    )
