"""Retrain on streaming panel updates and promote the new model when it outperforms the served one."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadra.functions.errors import mape
from quadra.models.price_model import PriceModel, fit_candidates
from quadra.operators.evaluation import summarize_runs
from quadra.operators.split import TemporalSplit
from quadra.plans.refresh import INITIAL_LOAD_LABEL, StoredPanel
from quadra.plans.training_job import TrainingOptions, score_test_rows, split_panel
from quadra.runtime import materialize
from quadra.schema import MEASURES, TARGET_COL
from quadra.sources.artifacts import (
    MODEL_LOCATION,
    load_model,
    read_spec,
    save_model,
    write_spec,
)
from quadra.sources.stored import AppendTable
from quadra.sources.tables import create_small_dataframe
from quadra.streaming.batches import start_foreach_batch

VERSIONS_DIR = "versions"
DECISION_SCHEMA = (
    "step int, load string, cutoff date, n_train bigint, n_test bigint, challenger string, n_compared bigint, "
    "MAPE_challenger_pct double, MAPE_served_pct double, promoted boolean"
)


class ModelRefresher:
    """Keeps the model spec under ``artifacts_dir`` pointing at the best model so far.

    After each micro-batch, both candidates are refitted and the better one is compared with the served
    model on test rows that neither was trained on. A promoted model is saved to its own version directory,
    then recorded in ``decisions``, and only then served, so an interruption never exposes a partial model.
    """

    def __init__(
        self,
        spark: SparkSession,
        artifacts_dir: str,
        options: TrainingOptions = TrainingOptions(),
    ):
        self.spark = spark
        self.artifacts_dir = artifacts_dir
        self.options = options
        self.panel = StoredPanel(spark, f"{artifacts_dir}/panel")
        self.decisions = AppendTable(
            spark, f"{artifacts_dir}/decisions", DECISION_SCHEMA
        )

    def start(
        self, panel: DataFrame, updates: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Train the initial model on ``panel`` if not already trained, then start the streaming query."""
        self.panel.initialize(panel)
        self._refresh(INITIAL_LOAD_LABEL)
        return start_foreach_batch(updates, self.apply, self.artifacts_dir, interval)

    def apply(self, updates: DataFrame, load_label: str) -> None:
        """Merge a micro-batch of updates into the stored panel, retrain, and serve the best model."""
        self.panel.apply(updates, load_label)
        self._refresh(load_label)

    def _refresh(self, load_label: str) -> None:
        if not self.decisions.has_load(load_label):
            self._challenge(load_label)
        version = self._last_promotion().load
        promoted_spec = read_spec(self.spark, self._version_folder(version))
        promoted_spec[MODEL_LOCATION] = (
            f"{VERSIONS_DIR}/{version}/{promoted_spec[MODEL_LOCATION]}"
        )
        write_spec(self.spark, self.artifacts_dir, promoted_spec)

    def _challenge(self, load_label: str) -> None:
        options = self.options
        split = split_panel(self.panel.read().select("date", "id", *MEASURES), options)
        split.require_both_sides()
        models = fit_candidates(
            split, options.boosting, options.penalty, options.exact_quantiles
        )
        run_summary = materialize(summarize_runs(score_test_rows(split, models)))
        best = run_summary.first().saved
        challenger = models.named(best.modelo)

        last_promotion = self._last_promotion()
        if last_promotion is None:
            comparison = (split.n_test, best.MAPE_pct, None)
            promoted = True
        else:
            comparison = self._compare(split, challenger, last_promotion)
            promoted = comparison.n > 0 and comparison.challenger < comparison.served
        if promoted:
            save_model(
                challenger,
                run_summary,
                self._version_folder(load_label),
                options.spec_entries(),
            )

        step = self.decisions.n_loads()
        decision = (
            step,
            load_label,
            split.cutoff_day,
            split.n_train,
            split.n_test,
            best.modelo,
            *comparison,
            promoted,
        )
        self.decisions.append(
            create_small_dataframe(self.spark, [decision], DECISION_SCHEMA), load_label
        )

    def _compare(
        self, split: TemporalSplit, challenger: PriceModel, last_promotion: Row
    ) -> Row:
        holdout = split.test.filter(F.col("date") > last_promotion.cutoff)
        served_model = load_model(self.spark, self._version_folder(last_promotion.load))
        scored = served_model.predict(
            challenger.predict(holdout, "challenger"), "served"
        )
        mape_cols = [
            mape(F.col(TARGET_COL), F.col(name)).alias(name)
            for name in ("challenger", "served")
        ]
        return scored.agg(F.count("*").alias("n"), *mape_cols).first()

    def _last_promotion(self) -> Row | None:
        return self.decisions.read().filter("promoted").orderBy(F.desc("step")).first()

    def _version_folder(self, load_label: str) -> str:
        return f"{self.artifacts_dir}/{VERSIONS_DIR}/{load_label}"
