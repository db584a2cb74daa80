"""Test the sharded Kneser-Ney model against a reference implementation, and the classifier on held-out documents."""

import math
import string
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quadra.llm.batches import split_words
from quadra.llm.kneser_ney import fit_trigram_model
from quadra.llm.ngrams import (
    END,
    FIRST_WORD,
    N_SHAPES,
    START,
    STUTTER,
    pack_short_ngrams,
    pack_ngrams,
    unpack_short_ngrams,
    unpack_ngrams,
    word_ids,
)
from quadra.llm.perplexity_filter import (
    PerplexityOptions,
    classify_by_perplexity,
    drop_high_perplexity_documents,
)
from quadra.runtime import MAX_BROADCAST_BYTES_KEY, SHUFFLE_PARTITIONS_KEY
from quadra.sources.tables import load_table, create_small_dataframe
from tests.llm.brute_force import KneserNey
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    labels,
    generate_text,
    make_document_row,
    words_in,
)
from tests.support import assert_same_rows, to_tuples, settings


@pytest.mark.parametrize("n_words", [300, 1, 100_000])
def test_perplexities_match_reference_model(spark, n_words):
    train_texts = [generate_text(seed, 150) for seed in range(40)] + ["", None]
    texts = [
        *train_texts[-5:],
        *[generate_text(seed, 80) for seed in range(100, 110)],
        "ba " * 20,
        "NEW!! words### 12",
        "ba",
    ]
    model = fit_trigram_model(
        create_small_dataframe(spark, zip(train_texts), "text string").coalesce(3),
        n_words,
        words_per_shard=300,
    )
    assert model.grid.side == 5 and model.vocabulary.value[0].as_py() == "ba"

    def get_word_shapes(text: str | None) -> list[tuple[str, int]]:
        words, doc_indices = split_words(pa.array([text or ""], pa.large_string()))
        return list(
            zip(words_in(text), word_ids(words, doc_indices, words[:0]).tolist())
        )

    def to_padded_tokens(text: str | None) -> list[int | str]:
        return [
            START,
            START,
            *[
                STUTTER if shape == STUTTER else word
                for word, shape in get_word_shapes(text)
            ],
            END,
        ]

    def compute_log_perplexity(text: str | None) -> float:
        oov_shapes = [
            shape for word, shape in get_word_shapes(text) if word not in shape_by_word
        ]
        shape_log_prob = sum(
            math.log((shape_counts[shape] + 1) / (len(shape_by_word) + N_SHAPES))
            for shape in oov_shapes
        )
        return reference.log_perplexity(to_padded_tokens(text)) - shape_log_prob / (
            len(words_in(text)) + 1
        )

    shape_by_word = dict(pair for text in train_texts for pair in get_word_shapes(text))
    shape_counts = Counter(shape_by_word.values())
    symbols = {*shape_by_word, END, STUTTER, "any unseen word"}
    reference = KneserNey(
        [to_padded_tokens(text) for text in train_texts], len(symbols)
    )
    assert model.unigrams.agg(F.sum("size")).first()[0] == len(shape_by_word) + 1 > 300
    assert sum(
        reference.probability(("ba", "baba"), word) for word in symbols
    ) == pytest.approx(1)
    assert model.shared.trigram_discounts.tolist() == pytest.approx(
        reference.discounts[2]
    )
    assert reference.discounts[2][1] != 0.5
    with settings(spark, {"spark.sql.shuffle.partitions": 50}):
        actual = to_tuples(
            model.log_perplexities(
                create_small_dataframe(
                    spark, enumerate(texts), "key bigint, text string"
                )
            )
        )
    assert_same_rows(
        actual,
        [(key, compute_log_perplexity(text)) for key, text in enumerate(texts)],
        5e-4,
    )


def test_rare_words_with_same_shape_have_distinct_contexts(spark):
    model = fit_trigram_model(
        create_small_dataframe(
            spark, zip(["the red fox", "the old owl"] * 5), "text string"
        ),
        n_words=1,
    )
    texts_df = create_small_dataframe(
        spark, enumerate(["the red fox", "the red owl"]), "key bigint, text string"
    )
    scores = dict(model.log_perplexities(texts_df).collect())
    assert scores[0] + 0.5 < scores[1]


def test_large_input_is_scored_in_multiple_passes_with_limited_shard_replication(spark):
    texts_df = create_small_dataframe(
        spark,
        [(seed, generate_text(seed, 150)) for seed in range(40)],
        "key bigint, text string",
    ).coalesce(2)
    model = fit_trigram_model(texts_df)
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: 64}):
        assert model.tasks_per_shard(model.trusted_bytes).sum() > 48
        replicated_scores = sorted(model.log_perplexities(texts_df).collect())
        with settings(spark, {MAX_BROADCAST_BYTES_KEY: 0}):
            assert model.tasks_per_shard(model.trusted_bytes).tolist() == [1] * 16
            assert model.tasks_per_shard(20 * model.trusted_bytes).sum() > 48
            multi_pass_df = model.log_perplexities(texts_df)
    assert sorted(multi_pass_df.collect()) == replicated_scores
    pass_dirs = {path.rpartition("/")[0] for path in multi_pass_df.inputFiles()}
    assert max(spark.read.parquet(pass_dir).count() for pass_dir in pass_dirs) < 30


@pytest.mark.parametrize("n_rows", [1, 2, 3])
def test_long_and_short_ngram_keys_round_trip(n_rows):
    keys = [0, FIRST_WORD, 2**16 - 2, 2**16 - 1, 2**16, 2**63 - 1, -1, -(2**63)]
    grams = np.random.default_rng(0).choice(keys, (n_rows, 200))
    unpacked, positions = unpack_ngrams(pack_ngrams(grams, np.arange(200)))
    np.testing.assert_array_equal(unpacked[:, np.argsort(positions)], grams)


def test_unknown_words_map_to_shape_ids_and_long_runs_to_repetition_token():
    texts = pa.array(["known cheap### dear### cheap", "known " * 9, "known"])
    ids = word_ids(*split_words(texts), pa.array(["known"])).tolist()
    assert ids[0] == FIRST_WORD and ids[1] == ids[2] != ids[3]
    assert ids[4:] == [*[FIRST_WORD] * 7, STUTTER, STUTTER, FIRST_WORD]


@pytest.mark.parametrize("size", [1, 1000])
@pytest.mark.parametrize(
    "bits",
    [2**48 - 1, 2**63 - 1, 0x4001_8001_8001_8001],
    ids=["trigrams", "spellings", "runs"],
)
def test_packed_counts_round_trip(bits, size):
    rng = np.random.default_rng(0)
    grams = np.sort(rng.integers(2**63, size=size) & bits)
    counts = rng.integers(2**40, size=size)
    np.testing.assert_array_equal(
        unpack_short_ngrams(pack_short_ngrams(grams, counts)), [grams, counts]
    )


def test_accuracy_on_held_out_labels(spark, sample_dir):
    labels_df = load_table(spark, sample_dir, "labels")
    is_held_out = (F.col("quality") == 0) | (
        F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    )
    results_pdf = classify_by_perplexity(
        load_table(spark, sample_dir, "documents"), labels_df.where(~is_held_out)
    ).toPandas()
    keep_rates = (
        results_pdf.merge(labels_df.where(is_held_out).toPandas())
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[1] >= 0.95 and keep_rates[0] <= 0.15
    assert (
        results_pdf.groupby("lang").cutoff.nunique().eq(1).all()
        and results_pdf.cutoff.nunique() == 4
    )


def test_rejects_gibberish_even_when_corpus_has_many_rare_words(spark):
    rng = Random(0)
    # Synthetic text made of random letters.
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(120)
    )
    docs_df = create_documents_df(
        spark,
        [
            *[make_document_row(n, generate_text(1000 + n, 120)) for n in range(80)],
            make_document_row(200, gibberish),
        ],
    )
    labels_df = labels(spark, [(n, 1, 0) for n in range(80)])
    results_df = classify_by_perplexity(
        docs_df, labels_df, PerplexityOptions(n_words=40)
    )
    assert [result.doc_id for result in results_df.where("NOT kept").collect()] == [200]


def test_corrupted_text_does_not_inflate_cutoff_for_language_with_few_labels(spark):
    rows, corrupted_rows = [
        make_document_row(n, generate_text(1000 + n, 120)) for n in range(80)
    ], []
    for first_id, lang in ((100, "rare"), (200, None)):
        rows += [
            make_document_row(n, generate_text(n, 120), lang)
            for n in range(first_id, first_id + 10)
        ]
        # Synthetic corrupted text.
        corrupted_rows += [
            make_document_row(n, generate_text(n, 90).replace(" ", "### "), lang)
            for n in range(first_id + 10, first_id + 13)
        ]
    # Valid text in a language that is entirely out of vocabulary.
    rows += [
        make_document_row(n, generate_text(n, 300).upper(), "unlabelled")
        for n in range(300, 310)
    ]
    labels_df = labels(spark, [(n, 1, 0) for n in [*range(80), *range(100, 104)]])
    results_df = classify_by_perplexity(
        create_documents_df(spark, rows + corrupted_rows), labels_df
    )
    assert_same_rows(
        results_df.where("NOT kept").select("doc_id"),
        [doc[:1] for doc in corrupted_rows],
    )


def test_handles_edge_case_rows_and_labels(spark):
    # The last two texts are intentionally corrupted.
    corrupted_rows = [
        make_document_row(201, generate_text(1, 90).replace(" ", "### ")),
        make_document_row(202, "ba " * 90),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *[make_document_row(n, generate_text(1000 + n, 120)) for n in range(80)],
        *corrupted_rows,
    ]
    doc_labels = [(n, 1, None) for n in range(80)] * 2
    doc_labels += [(201, 1, 0), (201, 0, 0), (202, None, 0), (None, 1, 0), (777, 1, 0)]
    docs_df = create_documents_df(spark, rows)
    doc_labels = labels(spark, doc_labels)
    results = classify_by_perplexity(docs_df, doc_labels).collect()
    assert_same_rows(
        [result[:2] for result in results], [(row[0], row[2]) for row in rows]
    )
    assert all(
        1 < result.perplexity < np.inf and result.kept is not None for result in results
    )
    assert {result.doc_id for result in results if not result.kept} & {
        *range(300),
        9007,
        9009,
    } == {201, 202}

    filtered_df = drop_high_perplexity_documents(docs_df, doc_labels)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(result.doc_id,) for result in results if result.kept],
    )


def test_keeps_all_documents_without_training_text(spark):
    assert drop_high_perplexity_documents(
        create_documents_df(spark, EDGE_CASE_ROWS), labels(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
