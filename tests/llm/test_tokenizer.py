"""Test that chunked tokenization produces the same token IDs as encoding the full text."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quadra.llm import tokenizer as tokenizing
from quadra.llm.batches import strings_to_buffers
from quadra.llm.packing import _tokenize_batches
from quadra.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    ChunkTokenizer,
    broadcast_tokenizer,
    split_all_chunks,
    split_chunks,
    resolve_tokenizer_path,
)
from quadra.schema import InputError

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\t\r.,!*'<|>1aZéΣ中😀 \u0085́ 　\x1f",
    "  ",
    "'s",
    "word ",
    "<|endoftext|>",
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@cache
def tokenizers_named(name: str) -> tuple[Tokenizer, ChunkTokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), ChunkTokenizer(tokenizer_json)


def encode_full_text(name: str, text: str | None) -> list[int]:
    return tokenizers_named(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    chunks, chunk_offsets = split_all_chunks(pa.array(["skipped", *texts])[1:])
    data, offsets = strings_to_buffers(tokenizers_named(name)[1].encode_all(chunks))
    for text, start, end in zip(texts, chunk_offsets, chunk_offsets[1:]):
        assert chunks[start:end].to_pylist() == [
            chunk for chunk in split_chunks(text) if chunk
        ]
        assert np.frombuffer(
            data[offsets[start] : offsets[end]], TOKEN_ID_DTYPE
        ).tolist() == encode_full_text(name, text)


def test_rejects_tokenizer_incompatible_with_chunking(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer.add_prefix_space = True
    tokenizer.save(f"{tmp_path}/prefixed.json")
    with pytest.raises(InputError, match="independently"):
        broadcast_tokenizer(spark, f"{tmp_path}/prefixed.json")


def test_worker_reuses_chunk_cache_across_tasks(spark, monkeypatch):
    broadcast = broadcast_tokenizer(spark, resolve_tokenizer_path(TOKENIZERS[0]))
    encoded_chunks = []

    def encode_spy(
        tokenizer: Tokenizer,
        chunks: list[str],
        original_encode=Tokenizer.encode,
        **kwargs,
    ):
        encoded_chunks.extend(chunks)
        return original_encode(tokenizer, chunks, **kwargs)

    monkeypatch.setattr(Tokenizer, "encode", encode_spy)
    for text in ("the red fox", "the red owl"):
        assert list(
            _tokenize_batches(
                broadcast,
                2048,
                0,
                iter([pa.record_batch({"doc_id": [1], "text": [text]})]),
            )
        )
    assert sorted(encoded_chunks) == [" fox", " owl", " red", "the"]


@pytest.mark.parametrize(
    "setting, value",
    [("xxh3_64_intdigest", len), ("MEMO_BYTES", 0)],
    ids=["collisions", "full"],
)
def test_hash_collisions_and_full_cache_preserve_token_ids(monkeypatch, setting, value):
    monkeypatch.setattr(tokenizing, setting, value)
    tokenizer = ChunkTokenizer(
        Path(resolve_tokenizer_path(TOKENIZERS[0])).read_text(encoding="utf-8")
    )
    for text in ("the red fox", "", "the old owl saw the red fox", "a fox, an owl"):
        data, _ = strings_to_buffers(
            tokenizer.encode_all(split_all_chunks(pa.array([text]))[0])
        )
        assert np.frombuffer(data, TOKEN_ID_DTYPE).tolist() == encode_full_text(
            TOKENIZERS[0], text
        )
