"""Tests for weighted MinHash fingerprints (consistent weighted sampling)."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from polypin.llm.fingerprints import (
    fingerprint_texts,
    weighted_minhash,
    estimate_similarity,
)
from tests.llm import corpus
from tests.support.compare import rows
from tests.support.frames import frame, get_physical_plan

NUM_SAMPLES = 2048


def assert_estimates_jaccard(fingerprints, weights):
    for left, right in combinations(range(len(weights)), 2):
        intersection = weights[left] & weights[right]
        union = weights[left] | weights[right]
        similarity = intersection.total() / union.total()
        samples = zip(
            *(re.findall(".{8}", fingerprints[doc_id]) for doc_id in (left, right))
        )
        std_error = math.sqrt(similarity * (1 - similarity) / NUM_SAMPLES)
        collision_rate = sum(a == b for a, b in samples) / NUM_SAMPLES
        assert collision_rate == pytest.approx(similarity, abs=4 * std_error)


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rng = random.Random(0)
    base = corpus.generate_words(rng, 300, 60)
    texts = [
        base,
        base * 2,
        base[:100],
        base + ["w1"] * 500,
        sorted(set(base)),
        ["x"],
        base[::-1],
    ]
    documents_df = corpus.make_documents_df(spark, enumerate(map(" ".join, texts)))
    fingerprints = dict(rows(fingerprint_texts(documents_df, samples=NUM_SAMPLES)))
    assert_estimates_jaccard(fingerprints, [Counter(words) for words in texts])


def test_collision_rate_matches_jaccard_for_real_valued_weights(spark):
    rng = random.Random(1)
    weights = [
        Counter({f"t{n}": rng.random() * scale for n in range(30)})
        for scale in (0.1, 1, 3)
    ]
    terms = [
        (i, term, weight)
        for i, vector in enumerate(weights)
        for term, weight in vector.items()
    ]
    invalid_terms = [
        (0, "x", weight) for weight in (0.0, -1.0, None, math.nan, math.inf)
    ]
    terms_df = frame(
        spark, "doc_id int, term string, weight double", terms + invalid_terms
    )
    assert_estimates_jaccard(
        dict(rows(weighted_minhash(terms_df, samples=NUM_SAMPLES))), weights
    )


def test_each_row_is_fingerprinted_independently(spark):
    documents = [
        *corpus.generate_edge_case_corpus(count=10),
        (1, "long text " * 100_000),
    ]
    reindexed_df = corpus.make_documents_df(
        spark, enumerate(text for _, text in documents), 1
    )
    fingerprints = dict(rows(fingerprint_texts(reindexed_df)))
    result = fingerprint_texts(corpus.make_documents_df(spark, documents))
    corpus.assert_rows(
        result, [(doc_id, fingerprints[i]) for i, (doc_id, _) in enumerate(documents)]
    )
    blank_indices = [
        i for i, (_, text) in enumerate(documents) if not corpus.split_words(text)
    ]
    assert len({fingerprints[i] for i in blank_indices}) == 1
    assert all(re.fullmatch("[0-9a-f]{512}", value) for value in fingerprints.values())


def test_similarity_is_fraction_of_matching_samples(spark):
    pairs = [
        ("a" * 16, "a" * 16),
        ("a" * 16, "a" * 15 + "b"),
        ("a" * 16, None),
        (None, "a" * 16),
    ]
    result = frame(spark, "a string, b string", pairs).select(
        estimate_similarity(col("a"), col("b"))
    )
    assert rows(result) == [(1.0,), (0.5,), (None,), (None,)]


def test_plan_has_no_python_udfs(spark):
    documents_df = spark.read.parquet(f"{corpus.sample_database()}/documents.parquet")
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(fingerprint_texts(documents_df))
    )
