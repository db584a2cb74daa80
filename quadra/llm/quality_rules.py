"""Quality rules with statistically certified cutoffs, using Learn then Test (Angelopoulos et al., 2021).

A tuning split of the labelled documents produces increasingly strict candidate cutoff sets (``ladder``). On the
holdout split, each stratum tests the candidates in order and stops once the exact binomial upper bound on its false
rejection rate, across all rules combined, exceeds the limit. Fixed-sequence testing needs no multiple-testing
correction across candidates; a Bonferroni correction is applied across strata.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadra.functions.names import column
from quadra.llm.batches import use_small_arrow_batches
from quadra.llm.binomial import clopper_pearson_upper_bound
from quadra.llm.documents import text_hash_fraction, join_labels
from quadra.llm.text_statistics import COUNT_COLUMNS, compute_text_statistics
from quadra.operators.skew import lookup_join
from quadra.runtime import materialize
from quadra.sources.tables import materialize_table

BASE_FAILED_SQL = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Each rule is a ratio between 0 and 1. A document fails the rule if its ratio exceeds the cutoff.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}
GRID_STEPS = 500

# One cost per candidate: the number of bad documents a cutoff must reject for each good document it rejects.
FALSE_REJECTION_COSTS = (1024, 256, 64, 16, 8, 4, 2, 1)


@dataclass(frozen=True)
class RiskLimit:
    """Risk target: with probability ``confidence``, the rules reject at most a ``false_rejection`` fraction of the
    good documents that pass the base check, in all strata simultaneously."""

    false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    tuning_share: float = 0.3
    seed: int = 42


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Return each row's counts, ``base_failed``, ``kept``, ``failed_rules``, and its stratum's cutoffs and bound.

    The base check requires at least 20 words with at most 30% in repeated windows, so null and empty texts fail it.
    A ratio equal to its cutoff passes. Null is treated as its own stratum. A stratum with too few good labels to
    certify any candidate gets null ``cutoffs``, and the rules reject none of its rows. Duplicate rows are preserved
    in the output but count once for tuning and certification.
    """
    prepared_docs = docs.select(
        "doc_id",
        "text",
        F.struct(column(limit.stratum).alias("name")).alias("stratum"),
        F.xxhash64("text").alias("text_hash"),
        (text_hash_fraction(limit.seed) < limit.tuning_share).alias("tunes"),
    )
    with use_small_arrow_batches(docs.sparkSession):
        counts = materialize_table(compute_text_statistics(prepared_docs), "statistics")
    metrics = counts.withColumns(
        {
            "base_failed": F.expr(BASE_FAILED_SQL),
            "shares": F.array(*map(F.expr, RULES.values())),
        }
    )
    labelled = join_labels(
        metrics.filter(~F.col("base_failed")), labels, F.col("quality") == 1
    )
    samples = materialize(
        labelled.select("stratum", "text_hash", "tunes", "good", "shares").distinct()
    )
    candidates = propose_cutoff_candidates(samples.filter("tunes"))
    certified = materialize(
        certify_cutoffs(samples.filter("good AND NOT tunes"), candidates, limit)
    )

    rule_names = F.lit(list(RULES))
    exceeded = _exceeds_cutoffs(F.col("cutoffs"))
    failed_rules = F.array_compact(
        F.array(
            *[F.when(exceeded[index], F.lit(name)) for index, name in enumerate(RULES)]
        )
    )
    return lookup_join(metrics, certified, ["stratum"]).select(
        "doc_id",
        *COUNT_COLUMNS[:5],
        "base_failed",
        (~F.col("base_failed") & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
        F.col("stratum.name").alias("stratum"),
        F.map_from_arrays(rule_names, "cutoffs").alias("cutoffs"),
        "false_rejection_bound",
    )


def propose_cutoff_candidates(tuning: DataFrame) -> list[list[float]]:
    """Fit one cutoff per rule for each of the ``FALSE_REJECTION_COSTS``, using the ``shares`` and ``good`` columns.

    Each candidate is at least as strict as the previous one.
    """
    ratios = tuning.select("good", F.posexplode("shares").alias("rule", "share"))
    histogram = np.zeros((2, len(RULES), GRID_STEPS + 1))
    for good, rule, step, count in (
        ratios.groupBy("good", "rule", F.ceil(F.col("share") * GRID_STEPS))
        .count()
        .collect()
    ):
        histogram[int(good), rule, step] = count
    bad_above, good_above = histogram.sum(axis=2, keepdims=True) - histogram.cumsum(
        axis=2
    )
    candidates = [
        [_select_best_cutoff(gains) for gains in bad_above - cost * good_above]
        for cost in FALSE_REJECTION_COSTS
    ]
    return np.minimum.accumulate(candidates).tolist()


def certify_cutoffs(
    holdout: DataFrame, ladder: list[list[float]], limit: RiskLimit
) -> DataFrame:
    """Return the strictest certified ``cutoffs`` and their bound per stratum, given a ``holdout`` of good documents."""
    errors = F.array(
        *[
            F.count_if(F.array_contains(_exceeds_cutoffs(F.lit(cutoffs)), True))
            for cutoffs in ladder
        ]
    )
    strata = materialize(
        holdout.groupBy("stratum").agg(
            F.count("*").alias("trials"), errors.alias("errors")
        )
    )
    significance = (1 - limit.confidence) / max(strata.count(), 1)
    result_schema = StructType.fromDDL(
        "cutoffs array<double>, false_rejection_bound double"
    )
    certify = partial(_certify_batches, ladder, limit.false_rejection, significance)
    return strata.mapInArrow(
        certify, StructType([strata.schema["stratum"], *result_schema])
    )


def _exceeds_cutoffs(cutoffs: Column) -> Column:
    return F.array(
        *[F.col("shares")[index] > cutoffs[index] for index in range(len(RULES))]
    )


def _select_best_cutoff(gains: np.ndarray) -> float:
    """Return the median of the highest-gain cutoffs, to leave a margin on both sides.

    If no cutoff has a positive gain, return 1.0, which disables the rule.
    """
    best_steps = np.flatnonzero(gains == gains.max())
    return best_steps[len(best_steps) // 2] / GRID_STEPS if gains.max() > 0 else 1.0


def _certify_batches(
    ladder: list[list[float]],
    limit: float,
    significance: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def find_strictest_cutoffs(
        trials: int, errors: list[int]
    ) -> tuple[list[float] | None, float | None]:
        certified = None, None
        for cutoffs, n_errors in zip(ladder, errors):
            bound = clopper_pearson_upper_bound(n_errors, trials, significance)
            if bound > limit:
                break
            certified = cutoffs, bound
        return certified

    for batch in batches:
        cutoffs, bounds = zip(
            *map(
                find_strictest_cutoffs,
                batch["trials"].to_pylist(),
                batch["errors"].to_pylist(),
            )
        )
        yield pa.record_batch(
            {
                "stratum": batch["stratum"],
                "cutoffs": pa.array(cutoffs, pa.list_(pa.float64())),
                "false_rejection_bound": pa.array(bounds, pa.float64()),
            }
        )
