"""Tests for best-fit decreasing sequence packing and the round trip between texts and token shards."""

import random
from collections import defaultdict
from urllib.parse import urlparse

import numpy as np
import pytest

from terracelake.llm import tokens
from terracelake.llm.packing import best_fit_decreasing, with_input_ids, write_packed
from terracelake.llm.tokens import Tokenizer
from tests.llm.making import make_documents_df, generate_text


@pytest.fixture(scope="module")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark)


@pytest.mark.parametrize("length", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_search(length):
    sizes = random.Random(length).choices(range(1, length + 1), k=500)
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            index for index, load in enumerate(loads) if load + size <= length
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    packed = best_fit_decreasing(sizes, length)
    assert sorted(sum(sizes[item] for item in items) for items in packed) == sorted(
        loads
    )
    assert sorted(item for items in packed for item in items) == list(range(len(sizes)))


def test_texts_round_trip_through_shards(spark, tmp_path, tokenizer):
    texts = [
        None,
        "",
        "<|endoftext|> é😀\x00",
        generate_text(1, 3_000),
        *(generate_text(seed, seed % 30) for seed in range(2, 150)),
    ]
    documents_df = make_documents_df(
        spark, [*enumerate(texts), (None, "twice"), (None, "twice")]
    )
    rows = with_input_ids(
        write_packed(
            documents_df, str(tmp_path), tokenizer, length=128, pool_tokens=4_000
        )
    ).collect()
    chunks_by_doc = defaultdict(list)
    for row in rows:
        bounds = list(zip(row.cu_seqlens, row.cu_seqlens[1:]))
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, bounds, strict=True
        ):
            chunks_by_doc[doc_id].append((offset, row.input_ids[start:end]))
        padding = 128 - row.n_tokens
        assert row.input_ids[row.n_tokens :] == [tokenizer.end_of_text] * padding
        layout = np.load(f"{urlparse(row.shard).path}.segments.npz")
        positions = [
            position for start, end in bounds for position in range(end - start)
        ]
        assert layout["position_ids"][row.row_no].tolist() == positions + [0] * padding
        assert (
            layout["cu_seqlens"][
                slice(*layout["row_bounds"][row.row_no :][:2])
            ].tolist()
            == row.cu_seqlens
        )
    assert [tokenizer.decode(ids) for _, ids in chunks_by_doc.pop(None)] == [
        "twice",
        "twice",
    ]
    for doc_id, text in enumerate(texts):
        ids = [token for _, chunk in sorted(chunks_by_doc[doc_id]) for token in chunk]
        assert (tokenizer.decode(ids), ids.index(tokenizer.end_of_text)) == (
            text or "",
            len(ids) - 1,
        )
        assert len(chunks_by_doc[doc_id]) == -(-len(ids) // 128)
    assert sum(row.n_tokens for row in rows) > 0.93 * 128 * len(rows)


def test_chunked_encoding_preserves_token_ids(tokenizer, monkeypatch):
    text = generate_text(1, 500).replace("a ", "a \n  ")
    whitespace = " " * 1_200_000
    expected_ids = tokenizer.encode(text).tolist()
    assert tokenizer.decode(tokenizer.encode(whitespace).tolist()) == whitespace
    monkeypatch.setattr(tokens, "MAX_PART", 50)
    assert tokenizer.encode(text).tolist() == expected_ids
