"""Tests for tokenization, chunking and sequence packing."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from polypin.llm import jobs
from polypin.llm.kernels import subwords
from polypin.llm.kernels.subwords import SubwordEncoder, read_vocabulary
from polypin.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_edge_case_corpus,
    make_documents_df,
    sample_database,
    table,
)
from tests.support.compare import assert_same, grouped, rows
from tests.support.frames import fail_first_attempt


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_vocabulary(None))


@pytest.fixture(scope="module")
def encoder():
    return SubwordEncoder(read_vocabulary(None))


def encode_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def chunk_documents(tokenizer, documents, capacity):
    for doc_id, text in documents:
        ids = np.array(encode_token_ids(tokenizer, text), "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start:][:capacity]), ids[start:][
                :capacity
            ].tobytes()


def assert_encodes_like(encoder, tokenizer, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()), 0)
    expected = [encode_token_ids(tokenizer, text) for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])] == expected


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text() | st.text("aZs' .,!1é\u0301Σ\n\x1c\x85"), min_size=1)
)
def test_per_word_encoding_matches_full_text_tokenization(encoder, tokenizer, texts):
    assert_encodes_like(encoder, tokenizer, texts)


def test_whitespace_preserving_vocabulary_encodes_full_texts():
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    assert_encodes_like(
        SubwordEncoder(vocabulary), Tokenizer.from_str(vocabulary), EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_packer_selects_best_fit_bin_and_closes_fullest(open_bins):
    rng, packer, open_fills, fill_by_bin = (
        random.Random(1),
        BestFitPacker(40, open_bins),
        [],
        {},
    )
    for length in (rng.randint(1, 40) for _ in range(2000)):
        best_fill = max((fill for fill in open_fills if fill + length <= 40), default=0)
        if best_fill:
            open_fills.remove(best_fill)
        if best_fill + length < 40:
            open_fills = [*sorted(open_fills)[: open_bins - 1], best_fill + length]
        bin_id, offset = packer.place(length)
        assert offset == best_fill == fill_by_bin.get(bin_id, 0)
        fill_by_bin[bin_id] = offset + length


def test_chunks_preserve_all_tokens_and_pack_without_gaps(spark, tokenizer):
    documents = [*generate_edge_case_corpus(), (7, "long text " * 70_000)]
    chunks_df = pack_documents(
        make_documents_df(spark, documents), capacity=64, open_bins=8
    ).checkpoint()
    actual = rows(chunks_df.select("doc_id", "piece", "start", "length", "ids"))
    assert_same(actual, chunk_documents(tokenizer, documents, 64))
    sequences = dict(rows(assemble_sequences(chunks_df).select("sequence_id", "ids")))
    chunks_by_sequence = grouped(
        rows(chunks_df.select("sequence_id", "offset", "ids")), lambda row: row[0]
    )
    for sequence_id, chunks in chunks_by_sequence.items():
        assert (
            sum(len(ids) for _, _, ids in chunks)
            == len(sequences[sequence_id])
            <= 4 * 64
        )
        assert all(
            sequences[sequence_id][4 * offset :].startswith(ids)
            for _, offset, ids in chunks
        )


def test_manifest_sequence_count_is_near_optimal(spark, tokenizer):
    manifest = rows(jobs.packing_manifest(spark, sample_database()))
    expected = chunk_documents(tokenizer, table("documents", "doc_id", "text"), 2048)
    assert_same(
        [row[:5] for row in manifest],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    assert (
        len({row[5] for row in manifest}) <= sum(row[3] for row in manifest) / 2048 + 2
    )


def test_retried_task_packs_identically_regardless_of_row_order(spark):
    documents = generate_edge_case_corpus()
    retried_df = pack_documents(
        fail_first_attempt(make_documents_df(spark, documents[::-1], 1)), capacity=64
    )
    assert_same(
        rows(retried_df),
        rows(pack_documents(make_documents_df(spark, documents, 1), capacity=64)),
    )


def test_encoder_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(subwords, "_REMEMBERED_WORDS", 200)
    encoder = SubwordEncoder(read_vocabulary(None))
    for _, text in generate_edge_case_corpus():
        assert_encodes_like(encoder, tokenizer, [text])


def test_encoder_cache_eviction_retains_earliest_words(tokenizer, monkeypatch):
    monkeypatch.setattr(subwords, "_REMEMBERED_WORDS", 200)
    encoder = SubwordEncoder(read_vocabulary(None))
    cache_misses = []
    original_encode = encoder._ids

    def spy_encode(texts):
        cache_misses.extend(" ".join(texts).split())
        return original_encode(texts)

    monkeypatch.setattr(encoder, "_ids", spy_encode)
    for batch in range(4):
        rare_words = " ".join(f"w{batch}x{i}" for i in range(300))
        assert_encodes_like(encoder, tokenizer, [f"frequent {rare_words} frequent"])
    assert cache_misses.count("frequent") == 1
