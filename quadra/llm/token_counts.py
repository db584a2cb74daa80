"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

``index_documents`` stores a segment tree alongside each text. ``apply_edits`` re-encodes only the leaves affected by
an edit and propagates the change to the root. It returns an updated index, so further edits can be applied to it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.llm.batches import (
    lengths_to_offsets,
    ranges,
    segment_sums,
    iter_text_slices,
)
from quadra.llm.segment_tree import LEAF_CHUNKS, ROOT, SegmentTree
from quadra.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    ChunkTokenizer,
    broadcast_tokenizer,
    split_all_chunks,
    get_worker_tokenizer,
)
from quadra.operators.ordering import with_rank
from quadra.sources.tables import materialize_table

INDEX_SCHEMA = (
    "doc_id bigint, text string, n_tokens bigint, char_tree array<int>, token_tree array<int>, "
    "original_tokens bigint, n_edits bigint, reencoded_chars bigint"
)
EDIT_FIELDS = ("start", "n_deleted", "inserted")


def index_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Build one ``INDEX_SCHEMA`` row per input row, including duplicates. Null text is treated as empty (0 tokens)."""
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(partial(_index_batches, tokenizer), INDEX_SCHEMA)


def apply_edits(
    index: DataFrame,
    edits: DataFrame,
    tokenizer_path: str,
    edits_per_pass: int = 50_000,
) -> DataFrame:
    """Apply edits ``(doc_id, edit_no, start, n_deleted, inserted)`` and return the updated index.

    The tokenizer must be the one that built the index. Each document's edits are applied in ``edit_no`` order, with
    nulls last and ties broken by the remaining fields. Duplicate edits are each applied. ``start`` is a 0-based code
    point offset into the text after all earlier edits. Ranges are clamped to the text, a null ``start`` appends, and
    a null ``n_deleted`` or ``inserted`` deletes or inserts nothing. An edit applies to every row with its ``doc_id``
    and is ignored if that is null. Documents with more than ``edits_per_pass`` edits take multiple passes.
    """
    tokenizer = broadcast_tokenizer(index.sparkSession, tokenizer_path)
    ranked = with_rank(
        edits.select("doc_id", "edit_no", *EDIT_FIELDS),
        ["doc_id"],
        ["edit_no", *EDIT_FIELDS],
        "rank",
    )
    edit_scripts = ranked.groupBy(
        "doc_id", F.expr(f"(rank - 1) DIV {edits_per_pass}").alias("pass")
    )
    edit_scripts = edit_scripts.agg(
        F.sort_array(F.collect_list(F.struct("rank", *EDIT_FIELDS))).alias("edits")
    )
    edit_scripts = materialize_table(edit_scripts.filter("doc_id IS NOT NULL"), "edits")

    index = index.select(*[field.split()[0] for field in INDEX_SCHEMA.split(", ")])
    for pass_no in range((edit_scripts.agg(F.max("pass")).collect()[0][0] or 0) + 1):
        pass_edits = edit_scripts.filter(F.col("pass") == pass_no).drop("pass")
        index = materialize_table(index, "index") if pass_no else index
        index = index.join(pass_edits, "doc_id", "left").mapInArrow(
            partial(_edit_batches, tokenizer), INDEX_SCHEMA
        )
    return index


def _build_index_batch(
    doc_ids: pa.Array,
    texts: pa.Array,
    trees: list[SegmentTree],
    **edit_stats: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": texts.cast(pa.string()),
            "n_tokens": pa.array([tree.tokens[ROOT] for tree in trees], pa.int64()),
            "char_tree": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
            "token_tree": pa.array(
                [tree.tokens for tree in trees], pa.list_(pa.int32())
            ),
            **edit_stats,
        }
    )


def _index_batches(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        tokenizer = get_worker_tokenizer(definition)
        chunks, doc_offsets = split_all_chunks(texts)
        token_counts = (
            pc.binary_length(tokenizer.encode_all(chunks)).to_numpy()
            // TOKEN_ID_DTYPE.itemsize
        )
        n_leaves = -(-np.diff(doc_offsets) // LEAF_CHUNKS)
        zeros = np.zeros_like(n_leaves)
        leaf_offsets = np.append(
            np.repeat(doc_offsets[:-1], n_leaves)
            + LEAF_CHUNKS * ranges(zeros, n_leaves),
            len(chunks),
        )
        leaf_chars = segment_sums(
            pc.utf8_length(chunks).to_numpy(), leaf_offsets
        ).tolist()
        leaf_tokens = segment_sums(token_counts, leaf_offsets).tolist()
        trees = [
            SegmentTree.from_leaves(leaf_chars[start:end], leaf_tokens[start:end])
            for start, end in pairwise(lengths_to_offsets(n_leaves).tolist())
        ]
        totals = segment_sums(token_counts, doc_offsets)
        yield _build_index_batch(
            batch["doc_id"],
            texts,
            trees,
            original_tokens=totals,
            n_edits=zeros,
            reencoded_chars=zeros,
        )


def _edit_batches(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        tokenizer = get_worker_tokenizer(definition)
        trees = list(
            map(
                SegmentTree,
                _to_int_lists(batch["char_tree"]),
                _to_int_lists(batch["token_tree"]),
            )
        )
        edit_scripts = [script or [] for script in batch["edits"].to_pylist()]
        edited_texts, reencoded_chars = zip(
            *map(
                partial(_apply_edit_script, tokenizer),
                texts.to_pylist(),
                trees,
                edit_scripts,
            )
        )
        yield _build_index_batch(
            batch["doc_id"],
            pa.array(edited_texts, pa.string()),
            trees,
            original_tokens=batch["original_tokens"].to_numpy(),
            n_edits=batch["n_edits"].to_numpy()
            + [len(script) for script in edit_scripts],
            reencoded_chars=batch["reencoded_chars"].to_numpy() + reencoded_chars,
        )


def _to_int_lists(lists: pa.ListArray) -> list[list[int]]:
    values = lists.values.to_numpy()
    return [
        values[start:end].tolist()
        for start, end in pairwise(lists.offsets.to_numpy().tolist())
    ]


def _apply_edit_script(
    tokenizer: ChunkTokenizer, text: str, tree: SegmentTree, script: list[dict]
) -> tuple[str, int]:
    reencoded_chars = 0
    for edit in script:
        start = (
            len(text)
            if edit["start"] is None
            else min(max(edit["start"], 0), len(text))
        )
        end = min(start + max(edit["n_deleted"] or 0, 0), len(text))
        text, n_chars = tree.splice(text, start, end, edit["inserted"] or "", tokenizer)
        reencoded_chars += n_chars
    return text, reencoded_chars
