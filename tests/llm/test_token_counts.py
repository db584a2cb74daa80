"""Test that incrementally updated token counts match a full re-encoding of the edited text."""

import random

import pytest

from quadra.llm.segment_tree import ROOT, SegmentTree
from quadra.llm.token_counts import apply_edits, index_documents
from quadra.llm.tokenizer import resolve_tokenizer_path
from quadra.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    make_document_row,
)
from tests.llm.test_tokenizer import (
    FRAGMENTS,
    TOKENIZERS,
    tokenizers_named,
    encode_full_text,
)
from tests.support import assert_same_rows

EDITS_SCHEMA = (
    "doc_id bigint, edit_no bigint, start bigint, n_deleted bigint, inserted string"
)


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize("leaf_chunks", [1, 32])
def test_segment_tree_counts_stay_exact_after_random_edits(
    monkeypatch, name, leaf_chunks
):
    monkeypatch.setattr("quadra.llm.segment_tree.LEAF_CHUNKS", leaf_chunks)
    rng = random.Random(leaf_chunks)
    text = ""
    tree = SegmentTree.from_leaves([], [])
    for _ in range(1500):
        start = rng.randint(0, len(text))
        end = min(start + rng.choice([0, 0, 1, 1, 2, 5, 400]), len(text))
        inserted = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 0, 1, 1, 2, 5, 60])))
        text, _ = tree.splice(text, start, end, inserted, tokenizers_named(name)[1])
        assert (tree.chars[ROOT], tree.tokens[ROOT]) == (
            len(text),
            len(encode_full_text(name, text)),
        )
    for sums in (tree.chars, tree.tokens):
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(ROOT, len(sums) // 2)
        )
    assert len(tree.chars) <= 2048


@pytest.mark.parametrize("name", TOKENIZERS)
def test_handles_edge_case_rows_and_edits(spark, name):
    edits = [
        (9001, 0, 5, 5, "new text"),
        (9004, None, None, None, "!"),
        (9004, 2, 0, 1, None),
        (9004, 1, -3, 0, "A "),
        *[(9005, 1, 3, -1, "s")] * 2,
        (9006, 0, 0, 10**12, ""),
        (9007, 0, 70_000, 3, " in the middle "),
        (9009, 0, 0, 0, "Note: "),
        (None, 0, 0, 9, "nobody's"),
        (123, 0, 0, 9, "nobody's"),
    ]
    expected_changes = {
        9001: lambda _: "new text",
        9004: lambda _: " Solo!",
        9005: lambda _: "Twoss  words",
        9006: lambda _: "",
        9007: lambda text: text[:70_000] + " in the middle " + text[70_003:],
        9009: lambda text: f"Note: {text}",
    }
    index_df = index_documents(
        create_documents_df(spark, EDGE_CASE_ROWS), resolve_tokenizer_path(name)
    )
    edited_rows = apply_edits(
        index_df,
        create_small_dataframe(spark, edits, EDITS_SCHEMA),
        resolve_tokenizer_path(name),
    ).collect()
    texts = [
        (doc_id, text, expected_changes.get(doc_id, str)(text or ""))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected = [
        (
            doc_id,
            new,
            len(encode_full_text(name, new)),
            len(encode_full_text(name, old)),
        )
        for doc_id, old, new in texts
    ]
    assert_same_rows(
        [
            (row.doc_id, row.text, row.n_tokens, row.original_tokens)
            for row in edited_rows
        ],
        expected,
    )
    assert all(
        0 < row.reencoded_chars < 500 for row in edited_rows if row.doc_id == 9007
    )


def test_applies_edits_in_multiple_passes_and_resumes_from_saved_index(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(TOKENIZERS[0])
    text = generate_text(1, 200)
    edits_df = create_small_dataframe(
        spark,
        [(1, edit_no, None, 0, f" w{edit_no}") for edit_no in range(50)],
        EDITS_SCHEMA,
    )
    apply_edits(
        index_documents(
            create_documents_df(spark, [make_document_row(1, text)]), tokenizer_path
        ),
        edits_df,
        tokenizer_path,
        20,
    ).write.parquet(f"{tmp_path}/i")
    actual = apply_edits(
        spark.read.parquet(f"{tmp_path}/i"), edits_df, tokenizer_path
    ).first()
    text += "".join(f" w{edit_no}" for edit_no in range(50)) * 2
    assert (actual.text, actual.n_tokens, actual.n_edits) == (
        text,
        len(encode_full_text(TOKENIZERS[0], text)),
        100,
    )


def test_empty_input_returns_no_rows(spark):
    tokenizer_path = resolve_tokenizer_path(TOKENIZERS[0])
    assert (
        apply_edits(
            index_documents(create_documents_df(spark, []), tokenizer_path),
            create_small_dataframe(spark, [], EDITS_SCHEMA),
            tokenizer_path,
        ).collect()
        == []
    )
