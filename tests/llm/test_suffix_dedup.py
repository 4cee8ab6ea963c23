"""Tests for induced suffix sorting, its spill queues, and byte-level substring deduplication."""

import hashlib
import random
import tracemalloc

import numpy as np
import pytest

from polypin.llm import jobs
from polypin.llm.kernels.induced_sort import sort_suffixes
from polypin.llm.kernels.spill import ScratchSpace, SpillQueue
from polypin.llm.suffix_dedup import SPILL_FOLDER_SETTING, remove_repeated_bytes
from tests.llm import corpus


def common_prefix_length(left, right):
    return next(pos for pos, (a, b) in enumerate(zip(left, right)) if a != b)


@pytest.mark.parametrize("memory_bytes", [64, 4000, 1 << 20])
def test_induced_sort_matches_naive_sort(tmp_path, memory_bytes):
    rng = random.Random(memory_bytes)
    for _ in range(40):
        alphabet_size, length = rng.choice([1, 2, 3, 50]), rng.choice(
            [0, 1, 2, 30, 300]
        )
        pattern = [
            rng.randint(1, alphabet_size) for _ in range(rng.choice([3, 20, 300]))
        ]
        text, max_lcp = [*(pattern * length)[:length], *pattern[:9], 0], rng.choice(
            [1, 5, 200]
        )
        scratch = ScratchSpace(str(tmp_path), memory_bytes)
        suffix_array = sort_suffixes(
            np.array(text, np.uint16), alphabet_size + 1, max_lcp, scratch
        )
        order = sorted(range(len(text)), key=lambda pos: text[pos:])
        lcp = [
            min(common_prefix_length(text[a:], text[b:]), max_lcp)
            for a, b in zip(order, order[1:])
        ]
        assert suffix_array.positions.tolist() == order
        assert suffix_array.common.tolist() == [0, *lcp, 0]


def test_sort_peak_memory_is_under_half_of_suffix_array_size(tmp_path):
    text = np.append(np.random.default_rng(0).integers(1, 5, 1_000_000), 0).astype(
        np.uint16
    )
    tracemalloc.start()
    suffix_array = sort_suffixes(text, 5, 200, ScratchSpace(str(tmp_path), 256 << 10))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < (suffix_array.positions.nbytes + suffix_array.common.nbytes) / 2
    data = text.astype(np.uint8).tobytes()
    prefixes = [data[pos : pos + 40] for pos in suffix_array.positions.tolist()]
    assert prefixes == sorted(set(prefixes))
    assert not list(tmp_path.iterdir())


def test_spill_queue_preserves_priority_and_insertion_order(tmp_path):
    pushed = [(i * 7 % 5, i) for i in range(300)]
    with SpillQueue(ScratchSpace(str(tmp_path), 100)) as queue:
        for priority, record in pushed:
            queue.push(priority, np.array([record]))
        popped = []
        while (priority := queue.least()) is not None:
            popped += [(priority, record) for record in queue.pop(3)]
    assert popped == sorted(pushed)


def expected_rows(documents, min_bytes):
    for (doc_id, text), removed in zip(
        documents, corpus.repeated_bytes(documents, min_bytes)
    ):
        data = (text or "").encode()
        kept_bytes = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        yield doc_id, text, len(data), len(removed), corpus.find_contiguous_spans(
            removed
        ), kept_bytes


def test_deduplication_matches_brute_force(spark, either_size):
    documents = corpus.generate_edge_case_corpus()
    result_df = remove_repeated_bytes(corpus.make_documents_df(spark, documents))
    corpus.assert_rows(result_df, expected_rows(documents, 200))


def test_hot_anchors_small_shards_and_spilling_do_not_affect_results(spark):
    documents = corpus.generate_edge_case_corpus(seed=1, count=25, vocabulary=3)
    result_df = remove_repeated_bytes(
        corpus.make_documents_df(spark, documents),
        24,
        shard_bytes=9000,
        memory_bytes=8000,
        crowd=12,
    )
    corpus.assert_rows(result_df, expected_rows(documents, 24))


def test_match_must_reach_min_length_within_one_document(spark):
    text = random.Random(0).randbytes(400_000).hex()
    substrings = [text[:199], text[300:400], text[400:500], text[-200:]]
    result_df = remove_repeated_bytes(
        corpus.make_documents_df(spark, enumerate([text, *substrings]), 1)
    )
    corpus.assert_rows(
        result_df.select("doc_id", "n_removed"), enumerate([200, 0, 0, 0, 200])
    )


def test_spill_folder_must_be_mounted(spark, configure):
    configure(SPILL_FOLDER_SETTING, "hdfs://cluster/scratch")
    with pytest.raises(ValueError, match="mounted"):
        remove_repeated_bytes(corpus.make_documents_df(spark, []))


def test_report_includes_sha256_of_deduplicated_bytes(spark):
    documents = corpus.table("documents", "doc_id", "text")
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, _, n_bytes, n_removed, spans, kept_bytes in expected_rows(
            documents, 200
        )
    ]
    corpus.assert_rows(
        jobs.repeated_bytes_report(spark, corpus.sample_database()), expected
    )
