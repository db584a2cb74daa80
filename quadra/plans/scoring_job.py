"""Batch scoring job: apply a saved model to an entire panel."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.functions.names import column
from quadra.operators.features import (
    PAST_ONLY_LAG_SPEC,
    DEFAULT_LAG_SPEC,
    with_temporal_features,
)
from quadra.schema import TARGET_COL
from quadra.sources.artifacts import DEFAULT_ARTIFACTS_DIR, load_model, read_spec
from quadra.sources.inputs import read_normalized_panel
from quadra.sources.tables import quarantine_path, require_safe_overwrite, write_table

logger = logging.getLogger(__name__)


def run_scoring_job(
    spark: SparkSession,
    input_path: str,
    output: str,
    artifacts_dir: str = DEFAULT_ARTIFACTS_DIR,
    *,
    line: str | None = None,
    date_format: str | None = None,
    input_format: str | None = None,
) -> DataFrame:
    """Write a predicted price for every panel row, even those with missing features, and return the written table.

    Features are rebuilt according to the saved model spec, and nothing is refitted. Rows with a malformed
    date are quarantined in ``<output>.quarantine``.
    """
    require_safe_overwrite(spark, output)
    lag_spec = (
        PAST_ONLY_LAG_SPEC
        if read_spec(spark, artifacts_dir).get("past_only")
        else DEFAULT_LAG_SPEC
    )
    model = load_model(spark, artifacts_dir)
    panel_df, order_col = read_normalized_panel(
        spark, input_path, quarantine_path(output), line, date_format, input_format
    )
    features_df = with_temporal_features(
        panel_df, lag_spec, order=["date", order_col] if order_col else ["date"]
    )
    scored_df = model.score(features_df.drop(TARGET_COL)).withColumn(
        "model_name", F.lit(model.name)
    )
    key_cols = [column(line), "id", "date"] if line else ["id", "date"]
    output_df = write_table(
        scored_df.select(*key_cols, "model_name", "n_imputed", "y_pred"), output
    )
    logger.info("Scores of %s written to %s", model.name, output)
    return output_df
