"""Test that aggregating or scoring a trigram model shard uses little memory beyond the counts themselves."""

import tracemalloc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quadra.llm import kneser_ney
from quadra.llm.kneser_ney import (
    TRIGRAM_COUNTS,
    GlobalEstimates,
    _score_shard,
    _sum_shard_counts,
    fit_trigram_model,
)
from quadra.llm.ngrams import pack_ngrams, unpack_ngrams
from quadra.llm.smoothing import estimate_discounts
from quadra.sources.tables import create_small_dataframe
from tests.llm.corpus import generate_text

N_GRAMS = 300_000


@pytest.fixture(scope="module")
def grams() -> np.ndarray:
    """Generate synthetic trigrams, each with two common words and one rare word."""
    return np.random.default_rng(1).integers(300, [[800], [800], [2**62]], (3, N_GRAMS))


def make_trigram_batch(grams: np.ndarray) -> pa.RecordBatch:
    packed = pack_ngrams(grams, np.ones(grams.shape[1], np.int64))
    return pa.record_batch({"kind": [TRIGRAM_COUNTS], "grams": [packed], "keys": [b""]})


def run_with_peak_memory(
    task: Iterator[pa.RecordBatch],
) -> tuple[list[pa.RecordBatch], int]:
    tracemalloc.start()
    try:
        return list(task), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_shard_aggregation_memory_is_bounded_by_output_size(grams):
    batches = [make_trigram_batch(chunk) for chunk in np.split(grams, 30, axis=1)] * 4
    (summed_batch,), peak_bytes = run_with_peak_memory(
        _sum_shard_counts((pa.scalar(TRIGRAM_COUNTS), pa.scalar(0)), iter(batches))
    )
    unpacked, counts = unpack_ngrams(summed_batch["grams"][0].as_py())
    np.testing.assert_array_equal(
        unpacked[:, np.lexsort(unpacked)], grams[:, np.lexsort(grams)]
    )
    assert set(counts) == {4}
    assert peak_bytes / N_GRAMS < 110


def test_shard_scoring_memory_stays_near_twice_shard_size(grams):
    discounts = estimate_discounts([0] * 4)
    global_estimates = GlobalEstimates(
        None, np.zeros(800, np.int64), discounts, discounts
    )
    _, peak_bytes = run_with_peak_memory(
        _score_shard(global_estimates, iter([make_trigram_batch(grams)]))
    )
    assert peak_bytes / N_GRAMS < 80


def test_large_shard_is_split_into_small_rows(spark, grams):
    packed = make_trigram_batch(grams)["grams"][0].as_py()
    summed_df = kneser_ney._sum_counts(
        create_small_dataframe(
            spark, [(TRIGRAM_COUNTS, 0, packed)] * 2, kneser_ney.COUNT_SCHEMA
        )
    )
    size, total, max_row_bytes = summed_df.agg(
        F.sum("size"), F.sum("total"), F.max(F.length("grams"))
    ).first()
    assert (size, total) == (N_GRAMS, 2 * N_GRAMS) and max_row_bytes < 2**19


def test_splitting_counts_across_rows_preserves_scores(spark, monkeypatch):
    texts_df = create_small_dataframe(
        spark,
        [(seed, generate_text(seed, 150)) for seed in range(40)],
        "key bigint, text string",
    ).coalesce(2)
    baseline_model = fit_trigram_model(texts_df.filter("key < 30"))
    monkeypatch.setattr(kneser_ney, "GRAMS_PER_ROW", 20)
    monkeypatch.setattr(kneser_ney, "ROWS_PER_COUNT", 3)
    chunked_model = fit_trigram_model(texts_df.filter("key < 30"))
    assert chunked_model.trigrams.count() > 5 * baseline_model.trigrams.count()
    assert chunked_model.shard_words.tolist() == baseline_model.shard_words.tolist()
    assert sorted(chunked_model.log_perplexities(texts_df).collect()) == sorted(
        baseline_model.log_perplexities(texts_df).collect()
    )
