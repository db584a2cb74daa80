"""Test text counts against a reference, exact confidence bounds, and the false rejection limit on unlabelled data."""

import math
import random

import pytest

from quadra.llm.binomial import clopper_pearson_upper_bound
from quadra.llm.quality_rules import (
    RULES,
    RiskLimit,
    apply_quality_rules,
    certify_cutoffs,
)
from quadra.llm.queries import quality_rule_results
from quadra.llm.queries_sql import TEXT_COUNTS_SQL
from quadra.sources.tables import create_small_dataframe
from tests.llm.brute_force import text_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    labels,
    generate_text,
    make_document_row,
)
from tests.support import assert_matches_sql, assert_same_rows


def test_sample_document_counts_match_sql_and_base_failures_are_rejected(
    spark, tiny_dir
):
    results_df = quality_rule_results(spark, tiny_dir)
    assert_matches_sql(
        results_df.select(results_df.columns[:7]), TEXT_COUNTS_SQL, tiny_dir
    )
    assert results_df.where("base_failed AND kept").isEmpty()


def test_counts_match_reference_for_unlabelled_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\r\n", "| "], [9, 9, 2, 1, 1], k=n))
        for n in range(150)
    ]
    repetitive_texts += ["a " * 8, "a " * 8, "a " * 9, "x\n \nx\n \nx "]
    rows = EDGE_CASE_ROWS + [
        make_document_row(n, text) for n, text in enumerate(repetitive_texts)
    ]
    expected = []
    for doc_id, text, *_ in rows:
        counts = text_counts(text)
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        expected.append((doc_id, *counts, failed, not failed))
    results_df = apply_quality_rules(
        create_documents_df(spark, rows), labels(spark, [(None, 1, 0), (1, None, None)])
    )
    assert_same_rows(results_df.select(results_df.columns[:8]), expected)


def test_rules_apply_only_to_strata_within_false_rejection_limit(spark):
    rows, label_rows = [], []
    for doc_id in range(3000):
        lang = "rare" if doc_id < 30 else "code" if doc_id < 430 else None
        is_bad = doc_id % 3 == 0
        text = generate_text(doc_id, 100)
        # Intentionally corrupt the bad texts, plus some good ones in the stratum where symbols are normal.
        has_symbols = is_bad or (lang == "code" and doc_id % 5 == 0)
        rows.append(
            make_document_row(
                doc_id, text.replace(" ", "$ ") if has_symbols else text, lang
            )
        )
        label_rows += [(doc_id, int(not is_bad), 0)] if doc_id < 2000 else []
    results_pdf = (
        apply_quality_rules(create_documents_df(spark, rows), labels(spark, label_rows))
        .toPandas()
        .fillna({"stratum": "none"})
    )
    good_pdf = results_pdf[results_pdf.doc_id % 3 > 0]
    bad_pdf = results_pdf[results_pdf.doc_id % 3 == 0]
    assert (
        good_pdf.groupby("stratum").kept.mean().min() >= 0.95
        and good_pdf[good_pdf.doc_id >= 2000].kept.mean() >= 0.95
    )
    assert not bad_pdf[bad_pdf.stratum == "none"].kept.any()
    assert results_pdf[results_pdf.stratum == "rare"].kept.all()
    assert results_pdf.false_rejection_bound.max() <= 0.05


@pytest.mark.parametrize("n_strata, certified", [(1, True), (2, False)])
def test_more_strata_require_more_samples_per_stratum(spark, n_strata, certified):
    # At least 59 error-free trials are needed to bound the error rate below 5% with 95% confidence.
    rows = [(stratum, [0.0] * len(RULES)) for stratum in range(n_strata)] * 59
    cutoffs_df = certify_cutoffs(
        create_small_dataframe(spark, rows, "stratum int, shares array<double>"),
        [[0.5] * len(RULES)],
        RiskLimit(),
    )
    assert [stratum.cutoffs is not None for stratum in cutoffs_df.collect()] == [
        certified
    ] * n_strata


@pytest.mark.parametrize("errors, trials", [(0, 10), (3, 100), (40, 900), (9, 10)])
def test_clopper_pearson_bound_is_exact(errors, trials):
    rate = clopper_pearson_upper_bound(errors, trials, 0.01)
    tail_probability = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(errors + 1)
    )
    assert tail_probability == pytest.approx(0.01)


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_quality_rules(create_documents_df(spark, []), labels(spark, [])).collect()
        == []
    )
