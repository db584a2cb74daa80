"""Maintain error metrics for both models per run and month from a stream of scored rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadra.functions.dates import month_key
from quadra.functions.errors import mae, mape, rmse
from quadra.operators.evaluation import is_valid_score
from quadra.runtime import SHUFFLE_PARTITIONS_KEY, materialize, session_settings
from quadra.schema import LINEAR_MODEL_NAME, TREE_MODEL_NAME
from quadra.sources.stored import UpsertTable
from quadra.streaming.batches import start_foreach_batch

ERROR_METRICS = {"MAPE_{}_pct": mape, "MAE_{}": mae, "RMSE_{}": rmse}
MODELS = ("hgb", "enet")

# Kept low: each state partition writes files every micro-batch, and the state is only a few sums per run and month.
STATE_PARTITIONS = 4


def monthly_model_errors(scores: DataFrame) -> DataFrame:
    """Compute error metrics and the best model (``leader``) per run and month from batch or streaming scores."""
    is_valid = is_valid_score()
    # Set the actual value to null for invalid rows so that every metric ignores them.
    actual = F.when(is_valid, F.col("y_true"))
    metrics = scores.groupBy("run_id", F.trunc("date", "month").alias("mes")).agg(
        F.count_if(is_valid).alias("n_test"),
        F.count_if(~is_valid).alias("n_skipped"),
        *[
            metric_fn(actual, F.col(f"y_pred_{model}")).alias(template.format(model))
            for template, metric_fn in ERROR_METRICS.items()
            for model in MODELS
        ],
    )
    is_tree_best = F.col("MAPE_hgb_pct") <= F.col("MAPE_enet_pct")
    best_model = F.when(is_tree_best, TREE_MODEL_NAME).when(
        ~is_tree_best, LINEAR_MODEL_NAME
    )
    return metrics.withColumns({"mes": month_key("mes"), "leader": best_model})


class ErrorMonitor:
    """Tracks monthly error metrics with a stateful streaming aggregation.

    The state is only a few sums per run and month, so no watermark is needed and late rows are never dropped.
    """

    def __init__(self, spark: SparkSession, output: str):
        metrics_ddl = ", ".join(
            f"{template.format(model)} double"
            for template in ERROR_METRICS
            for model in MODELS
        )
        schema = f"run_id bigint, mes string, n_test bigint, n_skipped bigint, {metrics_ddl}, leader string"
        self.table = UpsertTable(spark, output, schema, ["run_id", "mes"])

    def start(self, scores: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that upserts the monthly metrics changed by each micro-batch."""
        # The number of state partitions is fixed when a streaming query first starts.
        with session_settings(
            scores.sparkSession, {SHUFFLE_PARTITIONS_KEY: STATE_PARTITIONS}
        ):
            return start_foreach_batch(
                monthly_model_errors(scores),
                self._store,
                self.table.path,
                interval,
                "update",
            )

    def read(self) -> DataFrame:
        """Return the error metrics as of the last completed micro-batch."""
        return self.table.read().drop("load_no")

    def _store(self, updated_metrics: DataFrame, load_label: str) -> None:
        # Materialize even if this load is already stored, because evaluating the batch commits the state.
        self.table.upsert(materialize(updated_metrics), load_label)
