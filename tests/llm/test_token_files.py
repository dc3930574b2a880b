"""Tests for Huffman-coded token files against brute force and the tokenizers library."""

import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podiumcast.llm.huffman import BLOCK_TOKENS, CanonicalCode, compute_code_lengths
from podiumcast.llm.queries import token_file_digests
from podiumcast.llm.token_files import read_token_files, write_token_files
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_document_texts,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, limit):
    candidates = np.array(list(product(range(1, limit + 1), repeat=len(counts))))
    min_bits = (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    lengths = compute_code_lengths(np.array(counts), limit)
    assert (
        lengths @ counts == min_bits
        and lengths.max() <= limit
        and (0.5**lengths).sum() == 1
    )


def test_codes_are_canonical():
    lengths = compute_code_lengths(np.array([1, 0, 8, 1, 3]), 8)
    assert lengths.tolist() == [3, 0, 1, 3, 2]
    packed, _ = CanonicalCode(lengths).encode(np.array([2, 4, 0, 3]), np.array([4]))
    assert packed == [bytes([0b0_10_110_11, 0b1_0000000])]


def test_rejects_vocabulary_too_large_for_length_limit():
    with pytest.raises(ValueError, match="no code"):
        compute_code_lengths(np.ones(5, int), 2)


@pytest.mark.parametrize("vocabulary, limit", [(1, 1), (2, 1), (300, 9), (50_000, 24)])
def test_documents_round_trip_and_blocks_decode_independently(vocabulary, limit):
    doc_lengths = np.array(
        [1, BLOCK_TOKENS, BLOCK_TOKENS + 1, 7, 20 * BLOCK_TOKENS + 5]
    )
    token_ids = np.random.default_rng(0).zipf(1.3, doc_lengths.sum()) % vocabulary
    code = CanonicalCode(compute_code_lengths(np.bincount(token_ids) ** 3, limit))
    packed, checkpoints = code.encode(token_ids, doc_lengths)
    assert (code.decode(packed, checkpoints, doc_lengths) == token_ids).all()
    block = code.decode_blocks(packed[-1], checkpoints[-2:-1], np.array([BLOCK_TOKENS]))
    assert (block == token_ids[-5 - BLOCK_TOKENS : -5]).all()


def test_writes_edge_case_documents_in_order_across_shards(
    spark, odd_docs, tokenizer, output_dir, uncoalesced
):
    docs_df = odd_docs.unionByName(
        make_documents_df(spark, ["one", "no id"], [3, None]), allowMissingColumns=True
    )
    write_token_files(docs_df.repartition(3), output_dir, end_id=70_000)
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    offset = 0
    for row, text in zip(
        rows, ["no id", *EDGE_CASE_TEXTS[:4], *EDGE_CASE_TEXTS[3:]], strict=True
    ):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            70_000,
        ]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (
            offset,
            len(token_ids),
            token_ids,
        )
        offset += len(token_ids)
    files = sorted(Path(output_dir, "shards").glob("part-*"))
    stored_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [row.doc_id for row in rows]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, end_id=1)


def test_empty_corpus_round_trips(spark, no_docs, output_dir):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, output_dir)
    write_token_files(no_docs, output_dir, end_id=1)
    assert read_token_files(spark, output_dir).isEmpty()


def test_sample_matches_reference_tokenizer_and_is_compressed(spark, sample, tokenizer):
    rows = collect_by_id(token_file_digests(spark, sample))
    offset = 0
    for doc_id, text in sorted(read_document_texts(sample).items()):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        assert rows[doc_id][1:4] == (
            offset,
            len(token_ids),
            zlib.crc32(token_ids.tobytes()),
        )
        offset += len(token_ids)
    assert sum(row.packed_bytes for row in rows.values()) < 1.3 * offset
