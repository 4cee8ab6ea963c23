"""Tests for SimHash fingerprints and near-duplicate grouping."""

import random

import pytest

from polypin.llm import jobs
from polypin.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    near_duplicate_groups,
)
from polypin.operators.graph import connected_components
from tests.llm import corpus
from tests.support.compare import grouped, rows
from tests.support.frames import frame


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def expected_groups(documents):
    fingerprints = [corpus.simhash(text) for _, text in documents]
    groups = corpus.hamming_groups(fingerprints, 2)
    members = grouped(zip(documents, fingerprints), lambda pair: groups[pair[1]])
    for (doc_id, _), fingerprint in zip(documents, fingerprints):
        member_ids = [
            member_id
            for (member_id, _), _ in members[groups[fingerprint]]
            if member_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_groups_match_brute_force(spark, either_size):
    documents = corpus.generate_edge_case_corpus()
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in expected_groups(documents)
    ]
    corpus.assert_rows(
        near_duplicate_groups(corpus.make_documents_df(spark, documents)), expected
    )


@pytest.mark.parametrize(
    "distance, crowd", [(1, 500), (2, 500), (2, 3), (3, 500), (3, 4), (4, 6)]
)
def test_hamming_link_components_match_brute_force(spark, distance, crowd):
    rng = random.Random(distance)
    values = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(15))]
    for _ in range(300):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        values.append(rng.choice(values) ^ flip_mask)
    fingerprints_df = frame(
        spark, "fingerprint bigint", [(to_signed_int64(value),) for value in values]
    )
    components = grouped(
        rows(
            connected_components(find_hamming_links(fingerprints_df, distance, crowd))
        ),
        min,
    )
    expected = {
        group
        for group in corpus.hamming_groups(values, distance).values()
        if len(group) > 1
    }
    assert {
        frozenset(node % 2**64 for node, _ in members)
        for members in components.values()
    } == expected


def test_dense_cluster_is_linked_without_enumerating_all_pairs(spark):
    values = range(1 << 11)
    links_df = find_hamming_links(
        frame(spark, "fingerprint bigint", [(value,) for value in values]), 2
    )
    assert links_df.where("NOT bit_count(a ^ b) <= 2").isEmpty()
    close_pair_count = sum(
        (a ^ b).bit_count() <= 2 for a in values for b in values if a < b
    )
    assert links_df.count() < close_pair_count / 2


def test_deduplication_keeps_one_row_per_group(spark):
    documents = [
        (4, "A b c d"),
        (2, "a B c d"),
        (2, "a B c d"),
        (None, "a b c d"),
        (None, "other"),
    ]
    deduplicated_df = drop_near_duplicates(
        corpus.make_documents_df(spark, [*documents, (9, None), (8, " ")])
    )
    corpus.assert_rows(deduplicated_df, [(2, "a B c d"), (None, "other"), (8, " ")])


def test_report_formats_fingerprints_as_hex(spark):
    expected = expected_groups(corpus.table("documents", "doc_id", "text"))
    report_df = jobs.simhash_groups(spark, corpus.sample_database())
    corpus.assert_rows(
        report_df,
        [(doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected],
    )
