"""Resample the sources of a corpus to target weights, using only built-in DataFrame functions.

Weights are converted to target word counts, entropy balancing derives a sampling rate per document, and the rates
are rounded to integer copy counts. Rounding uses Pareto order sampling (Rosén, 1997) with a word budget:
documents get one extra copy in priority order, favoring larger fractional rates, until the source's target is
reached. The resulting plan has one row per source, so copy counts can be computed without shuffling any text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadra.llm.documents import as_row_struct, word_count
from quadra.llm.entropy_balancing import TiltingConfig, materialize_summary, solve_tilts
from quadra.operators.ordering import with_row_index
from quadra.operators.skew import lookup_join
from quadra.sources.tables import materialize_table

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightingFn = Callable[[DataFrame], DataFrame]

# Each source is split by priority into segments of about this many documents, or sqrt(n_docs) if that is larger.
DOCS_PER_SEGMENT = 256
MIN_FRACTION = 1e-9


def named_weights(weights: Mapping[str | None, float]) -> WeightingFn:
    """Assign weights by source name. Sources without a weight are excluded from the mixture."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cyclic_weights(cycle: Sequence[float]) -> WeightingFn:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    weight = F.lit([float(value) for value in cycle])[
        (F.col("rank") % len(cycle)).cast("int")
    ]
    return (
        lambda sources: with_row_index(sources, ["source"], "rank")
        .withColumn("weight", weight)
        .drop("rank")
    )


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: per-document sampling columns (``measured``) and a sampling ``plan`` with one row per source."""

    measured: DataFrame
    plan: DataFrame
    tilting: TiltingConfig
    seed: int

    def decisions(self) -> DataFrame:
        """Return each row's ``size`` in words, source size and target, sampling rate, copy count and words ``taken``."""
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        copies_df = self._with_copies(self.measured)
        return copies_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "origin.source",
            "rate",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample the documents the mixture was fitted on, repeating each full row by its copy count."""
        sampling_df = docs.select(as_row_struct(docs), *_sampling_columns(self.seed))
        return self._with_copies(sampling_df).select(
            F.inline(F.array_repeat("row", F.col("copies")))
        )

    def _with_copies(self, sampling_df: DataFrame) -> DataFrame:
        prioritized_df = _with_sampling_priority(sampling_df, self.plan, self.tilting)
        has_extra_copy = (F.col("stretch") < F.col("last_stretch")) | F.array_contains(
            "chosen", F.col("draw")
        )
        return prioritized_df.withColumn(
            "copies",
            (F.floor("rate") + F.when(has_extra_copy, 1).otherwise(0)).cast("int"),
        )


def fit_mixture(
    docs: DataFrame,
    weighting: WeightingFn,
    budget: float = 1.0,
    tilting: TiltingConfig = TiltingConfig(),
    seed: int = 42,
) -> Mixture:
    """Allocate ``budget`` times the word count of ``docs`` across its sources by weight.

    Each target is capped at ``tilting.cap`` times the source's size, and the excess is redistributed to the other
    sources. A source deviates from its target by at most half a document. A null source is treated as its own source,
    and null or blank text has size 0. Rows with the same id and text get the same copy count and count as one document
    in that error bound. The result depends only on the rows and the seed, not on their partitioning or order.
    """
    sampling_df = materialize_table(
        docs.select("doc_id", *_sampling_columns(seed)), "sizes"
    )
    histogram_df = materialize_summary(
        sampling_df.groupBy("origin", "size").agg(
            F.sum("size").alias("words"), F.count("*").alias("n")
        )
    )
    sources = materialize_summary(
        histogram_df.groupBy("origin").agg(
            F.sum("words").alias("source_size"), F.sum("n").alias("n_docs")
        )
    )
    weighted_df = materialize_summary(
        weighting(sources.withColumn("source", F.col("origin.source"))).drop("source")
    )
    tilts_df = solve_tilts(
        histogram_df, _with_targets(weighted_df, budget, tilting.cap), tilting
    )
    plan = tilts_df.join(
        _compute_sampling_cutoffs(
            _with_sampling_priority(sampling_df, tilts_df, tilting)
        ),
        "origin",
        "left",
    )
    return Mixture(sampling_df, materialize_summary(plan), tilting, seed)


def _sampling_columns(seed: int) -> list[Column]:
    """Return the source as a non-null join key, the word count, and a seeded hash used as the random draw."""
    draw = F.xxhash64("doc_id", "text", F.lit(seed))
    return [
        F.struct("source").alias("origin"),
        word_count(F.col("text")).alias("size"),
        draw.alias("draw"),
    ]


def _with_targets(sources: DataFrame, budget: float, cap: int) -> DataFrame:
    """Add each ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    size = F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap * size <= level * weight
        remaining_words = budget * F.sum(size) - F.sum(
            F.when(is_capped, cap * size).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).collect()[0][0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(cap * size, level * weight)
            ).drop("weight")
        level = next_level


def _with_sampling_priority(
    sampling_df: DataFrame, sources: DataFrame, tilting: TiltingConfig
) -> DataFrame:
    """Add ``rate`` and, for documents eligible for an extra copy, ``priority`` and its segment index (``stretch``)."""
    rate = F.col("rate")
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2**52
    fraction = F.least(
        F.greatest(rate - F.floor(rate), F.lit(MIN_FRACTION)), F.lit(1 - MIN_FRACTION)
    )
    priority = F.log(uniform / (1 - uniform) * (1 - fraction) / fraction)
    # The priority density is at most 1/4 regardless of the rates, and the budget is exhausted near priority zero.
    segment_width = (
        4 * F.greatest(F.lit(DOCS_PER_SEGMENT), F.sqrt("n_docs")) / F.col("n_docs")
    )
    return (
        lookup_join(sampling_df, sources, ["origin"])
        .withColumn("rate", tilting.rate())
        .withColumn(
            "priority",
            F.when((rate > 0) & (rate < tilting.cap) & (F.col("size") > 0), priority),
        )
        .withColumn("stretch", F.floor(F.col("priority") / segment_width + 0.5))
    )


def _compute_sampling_cutoffs(prioritized_df: DataFrame) -> DataFrame:
    """Return each source's last segment reached by the budget (``last_stretch``) and the draws ``chosen`` within it."""
    segments_df = prioritized_df.groupBy("origin", "target", "stretch").agg(
        F.sum(F.floor("rate") * F.col("size")).alias("granted"),
        F.sum("size").alias("wanted"),
    )
    source_window = Window.partitionBy("origin")
    preceding_words = F.sum("wanted").over(
        source_window.orderBy(F.asc_nulls_last("stretch"))
    ) - F.col("wanted")
    remaining_words = (
        F.round("target").cast("bigint")
        - F.sum("granted").over(source_window)
        - preceding_words
    )
    in_budget_df = segments_df.withColumn("spare", remaining_words).filter(
        "stretch IS NOT NULL AND spare >= 0"
    )
    cutoffs_df = materialize_summary(
        in_budget_df.groupBy("origin").agg(
            F.max("stretch").alias("last_stretch"), F.min("spare").alias("spare")
        )
    )

    candidates_df = (
        lookup_join(prioritized_df, cutoffs_df, ["origin"], "inner")
        .filter("stretch = last_stretch")
        .groupBy(*cutoffs_df.columns, "priority", "draw")
        .agg(F.sum("size").alias("words"))
    )
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("priority", "draw", "words"))
    )
    grouped_df = candidates_df.groupBy(*cutoffs_df.columns).agg(
        sorted_candidates.alias("queue")
    )
    return grouped_df.select(
        "origin",
        "last_stretch",
        _select_within_budget(F.col("queue"), F.col("spare")).alias("chosen"),
    )


def _select_within_budget(candidates: Column, remaining_words: Column) -> Column:
    """Greedily select the draws of documents that fit, plus the shortest skipped one if it gets closer to the target."""

    def merge(acc: Column, candidate: Column) -> Column:
        selected_state = F.struct(
            (acc["spare"] - candidate["words"]).alias("spare"),
            F.array_append(acc["chosen"], candidate["draw"]).alias("chosen"),
            acc["shortest"].alias("shortest"),
        )
        skipped_candidate = F.struct(
            candidate["words"].alias("words"), candidate["draw"].alias("draw")
        )
        skipped_state = acc.withField(
            "shortest", F.least(acc["shortest"], skipped_candidate)
        )
        return F.when(candidate["words"] <= acc["spare"], selected_state).otherwise(
            skipped_state
        )

    def finish(acc: Column) -> Column:
        with_shortest = F.array_append(acc["chosen"], acc["shortest"]["draw"])
        return F.when(
            acc["shortest"]["words"] < 2 * acc["spare"], with_shortest
        ).otherwise(acc["chosen"])

    initial_state = F.struct(
        remaining_words.alias("spare"),
        F.array().cast("array<bigint>").alias("chosen"),
        F.lit(None).cast("struct<words: bigint, draw: bigint>").alias("shortest"),
    )
    return F.aggregate(candidates, initial_state, merge, finish)
