"""Quality filter that drops documents with high perplexity under a language model trained on trusted text."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.llm.batches import use_small_arrow_batches
from quadra.llm.documents import text_hash_fraction, as_row_struct, join_labels
from quadra.llm.kneser_ney import fit_trigram_model
from quadra.operators.quantiles import exact_quantiles
from quadra.operators.skew import lookup_join
from quadra.runtime import materialize, session_settings
from quadra.sources.tables import materialize_table

# Each count table is written to shared storage, so its shuffle files are never needed again and can be cleaned up.
SHUFFLE_CLEANUP_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}

# Texts are re-read on every pass, and by default each task holds 4,096 of them in memory at a time.
SMALL_READ_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": 128}


@dataclass(frozen=True)
class PerplexityOptions:
    """A language's cutoff is ``slack`` times the ``quantile`` of the perplexities of its held-out trusted documents.

    A language with fewer than ``min_held_out`` such documents uses a fallback quantile: its own median times the
    quantile-to-median ratio of trusted documents, bounded below by the pooled quantile of all held-out documents. The
    median comes from its held-out documents or, if it has none, from all its documents, which assumes that most of
    them are good quality. If no language has a held-out document, the cutoffs are infinite.
    """

    quantile: float = 0.99
    slack: float = 1.25
    held_out_share: float = 0.25
    min_held_out: int = 5
    n_words: int = 8192
    seed: int = 42


def classify_by_perplexity(
    docs: DataFrame, labels: DataFrame, options: PerplexityOptions = PerplexityOptions()
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``perplexity``, per-language ``cutoff`` and ``kept`` flag.

    A document is trusted if all its labels have quality 1 and none marks it toxic. Trusted documents are split into a
    training set and a held-out set that calibrates the cutoffs. Null and empty texts are scored as just the end token,
    a null language forms its own group, a perplexity equal to the cutoff is kept, and duplicate rows are preserved.
    """
    return _classify_documents(docs, labels, options).drop("key")


def drop_high_perplexity_documents(
    docs: DataFrame, labels: DataFrame, options: PerplexityOptions = PerplexityOptions()
) -> DataFrame:
    """Return the rows of ``docs`` that ``classify_by_perplexity`` keeps, with all their columns."""
    rejected_df = (
        _classify_documents(docs, labels, options)
        .filter(~F.col("kept"))
        .select("key", "kept")
        .distinct()
    )
    flagged_df = lookup_join(
        docs.select(as_row_struct(docs), _row_key().alias("key")),
        materialize(rejected_df),
        ["key"],
    )
    return flagged_df.filter(F.col("kept").isNull()).select("row.*")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text", F.col("lang").isNull(), "lang")


def _classify_documents(
    docs: DataFrame, labels: DataFrame, options: PerplexityOptions
) -> DataFrame:
    keyed_df = docs.select("doc_id", "text", "lang", _row_key().alias("key"))
    is_trusted = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    trusted_df = join_labels(keyed_df, labels, is_trusted).filter("good")
    is_held_out = text_hash_fraction(options.seed) < options.held_out_share
    with use_small_arrow_batches(docs.sparkSession), session_settings(
        docs.sparkSession, SHUFFLE_CLEANUP_CONF | SMALL_READ_BATCH_CONF
    ):
        model = fit_trigram_model(trusted_df.filter(~is_held_out), options.n_words)
        perplexities_df = materialize_table(
            model.log_perplexities(keyed_df.select("key", "text")), "perplexities"
        )

    metadata_df = keyed_df.select(
        "doc_id",
        "key",
        F.struct("lang").alias("language"),
        is_held_out.alias("held_out"),
    )
    scored_df = materialize_table(metadata_df.join(perplexities_df, "key"), "scored")
    held_out_df = join_labels(scored_df.filter("held_out"), labels, is_trusted).filter(
        "good"
    )
    held_out_df = materialize(held_out_df.select("language", "log_perplexity"))
    return lookup_join(
        scored_df,
        materialize(_compute_log_cutoffs(scored_df, held_out_df, options)),
        ["language"],
    ).select(
        "doc_id",
        "language.lang",
        F.exp("log_perplexity").alias("perplexity"),
        F.exp("cutoff").alias("cutoff"),
        (F.col("log_perplexity") <= F.col("cutoff")).alias("kept"),
        "key",
    )


def _compute_log_cutoffs(
    scored_df: DataFrame, held_out_df: DataFrame, options: PerplexityOptions
) -> DataFrame:
    """Return the log-perplexity cutoff for each language."""
    probabilities = {"median": 0.5, "quantile": options.quantile}
    counts_df = held_out_df.groupBy("language").agg(F.count("*").alias("n_held_out"))
    stats_df = materialize(
        exact_quantiles(
            held_out_df, ["language"], "log_perplexity", probabilities
        ).join(counts_df, "language")
    )
    uncalibrated_df = lookup_join(scored_df, stats_df, ["language"]).filter(
        F.col("n_held_out").isNull()
    )
    medians_df = exact_quantiles(
        uncalibrated_df, ["language"], "log_perplexity", {"median": 0.5}
    )

    has_enough_samples = F.col("n_held_out") >= options.min_held_out
    # A single document says nothing about spread, so weight each language by its degrees of freedom (n - 1).
    weight = F.col("n_held_out") - 1
    log_ratio = F.try_divide(
        F.sum((F.col("quantile") - F.col("median")) * weight), F.sum(weight)
    )
    pooled_df = held_out_df.withColumn("pool", F.lit(0))
    pooled_quantile_df = exact_quantiles(
        pooled_df, ["pool"], "log_perplexity", {"pooled": options.quantile}
    ).agg(F.max("pooled"))
    fallback_quantile = F.lit(math.inf)
    if (lower_bound := pooled_quantile_df.first()[0]) is not None:
        fallback_quantile = F.greatest(
            F.col("median") + (stats_df.agg(log_ratio).first()[0] or 0.0),
            F.lit(lower_bound),
        )
    cutoff = F.when(has_enough_samples, F.col("quantile")).otherwise(
        fallback_quantile
    ) + math.log(options.slack)
    return stats_df.unionByName(medians_df, allowMissingColumns=True).select(
        "language", cutoff.alias("cutoff")
    )
