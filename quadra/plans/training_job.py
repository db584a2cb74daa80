"""Training job: fit models on a panel, write test predictions and error reports, and save the best model."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.functions.names import column
from quadra.models.boosted_trees import Boosting
from quadra.models.elastic_net import ElasticNetPenalty
from quadra.models.price_model import Candidates, fit_candidates
from quadra.operators.evaluation import with_blended_prediction
from quadra.operators.features import build_training_matrix
from quadra.operators.split import TemporalSplit, temporal_split
from quadra.operators.timeline import DEFAULT_TRAIN_FRACTION, validate_fraction
from quadra.plans.panel_job import DEFAULT_PANEL
from quadra.runtime import materialize
from quadra.schema import TARGET_COL
from quadra.sources.artifacts import DEFAULT_ARTIFACTS_DIR, save_model
from quadra.sources.inputs import read_normalized_panel
from quadra.sources.reports import Report, write_report
from quadra.sources.tables import write_quarantine

logger = logging.getLogger(__name__)

DEFAULT_REPORT_DIR = "resultados"


@dataclass(frozen=True)
class TrainingOptions:
    """Configuration for the training job.

    ``line`` names a row order column, which breaks ties between equal dates and is included in the
    predictions. CSV panels do not need one, as their line order is known. ``past_only`` and ``exclude``
    prevent target leakage; see ``build_training_matrix``. ``extra`` is merged into the model spec.
    With ``whole_days``, dates that include a time component are treated as malformed.
    """

    frac_train: float = DEFAULT_TRAIN_FRACTION
    line: str | None = None
    date_format: str | None = None
    whole_days: bool = False
    past_only: bool = False
    exclude: tuple[str, ...] = ()
    boosting: Boosting = Boosting()
    penalty: ElasticNetPenalty = ElasticNetPenalty()
    exact_quantiles: bool = True
    report_format: str = "parquet"
    extra: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        validate_fraction(self.frac_train)

    def spec_entries(self) -> dict[str, Any]:
        """Return the model spec entries needed to rebuild features at scoring time, plus ``extra``."""
        return {"past_only": self.past_only, **self.extra}


class TrainingRun(NamedTuple):
    """The train/test split, fitted models, report and model spec of a completed training job."""

    split: TemporalSplit
    models: Candidates
    report: Report
    spec: dict[str, Any]

    def scored_test_rows(self) -> DataFrame:
        """Return the test rows with untruncated times, features, and predictions from both models and the blend."""
        scored_df = self.models.predict(self.split.test).withColumn("run_id", F.lit(0))
        return (
            with_blended_prediction(scored_df, self.report.runs)
            .drop("run_id")
            .withColumnRenamed(TARGET_COL, "y_true")
        )


def run_training_job(
    spark: SparkSession,
    input_path: str = DEFAULT_PANEL,
    output: str = DEFAULT_REPORT_DIR,
    artifacts_dir: str = DEFAULT_ARTIFACTS_DIR,
    options: TrainingOptions = TrainingOptions(),
    input_format: str | None = None,
) -> TrainingRun:
    """Train both models on a temporal split, evaluate them on the test set, and save the better one.

    Malformed rows and training rows with an invalid price are quarantined under
    ``output/quarantine``. All outputs overwrite those of any previous run.
    """
    quarantine_dir = f"{output}/quarantine/dates"
    panel_df, order_col = read_normalized_panel(
        spark,
        input_path,
        quarantine_dir,
        options.line,
        options.date_format,
        input_format,
        options.whole_days,
    )
    split = split_panel(panel_df, options, order_col)
    split.require_both_sides()
    quarantine_rejected_rows(split, output)
    models = fit_candidates(
        split, options.boosting, options.penalty, options.exact_quantiles
    )

    scores_df = score_test_rows(split, models, options.line)
    report = write_report(scores_df, output, options.report_format, show_run=False)
    best_model = models.named(report.runs.first().saved.modelo)
    spec = save_model(best_model, report.runs, artifacts_dir, options.spec_entries())
    logger.info(
        "Report written to %s; %s saved as %s",
        output,
        best_model.name,
        spec["model_file"],
    )
    return TrainingRun(split, models, report, spec)


def split_panel(
    panel_df: DataFrame,
    options: TrainingOptions = TrainingOptions(),
    order_col: str | None = None,
) -> TemporalSplit:
    """Build the training matrix from a normalized panel and split its complete rows by time."""
    features_df, feature_cols = build_training_matrix(
        panel_df, order_col, options.past_only, options.exclude
    )
    return temporal_split(features_df, feature_cols, options.frac_train)


def quarantine_rejected_rows(split: TemporalSplit, output: str) -> None:
    """Quarantine training rows whose price cannot be log-transformed, and log the split's row counts."""
    write_quarantine(split.rejected, f"{output}/quarantine/rejected")
    log_level = logging.WARNING if split.n_rejected else logging.INFO
    logger.log(
        log_level,
        "%d train, %d test and %d rejected rows",
        split.n_train,
        split.n_test,
        split.n_rejected,
    )


def score_test_rows(
    split: TemporalSplit, models: Candidates, order_col: str | None = None
) -> DataFrame:
    """Score the test set with both models, under a single ``run_id`` for evaluation."""
    key_cols = [
        F.lit(0).alias("run_id"),
        *([column(order_col)] if order_col else []),
        "id",
        "date",
    ]
    scored_df = models.predict(split.test)
    return materialize(
        scored_df.select(
            *key_cols, F.col(TARGET_COL).alias("y_true"), "y_pred_hgb", "y_pred_enet"
        )
    )
