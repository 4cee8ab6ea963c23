"""Tests for benchmark contamination detection."""

import random

import pytest

from polypin.llm import jobs
from polypin.llm.decontamination import find_contamination
from tests.llm import corpus
from tests.support.frames import frame


def search(spark, documents, items, **options):
    benchmark_df = frame(spark, "item_id bigint, text string", items)
    return find_contamination(
        corpus.make_documents_df(spark, documents, 1), benchmark_df, **options
    )


@pytest.mark.parametrize(
    "vocabulary, block_bytes", [(2000, 1 << 20), (2, 1 << 20), (2000, 3000)]
)
def test_hits_match_brute_force(spark, vocabulary, block_bytes):
    rng = random.Random(0)
    documents = corpus.generate_edge_case_corpus(count=30, vocabulary=vocabulary)
    excerpts = [
        "; ".join(
            corpus.split_words(text)[rng.randrange(40) :][: rng.randrange(1, 30)]
        ).upper()
        for _, text in documents[:25]
    ]
    items = [
        *enumerate(excerpts + corpus.EDGE_CASE_TEXTS),
        (None, excerpts[0]),
        (2, excerpts[3]),
    ]
    expected = []
    for doc_id, text in documents:
        word_count, hits, item_ids = corpus.benchmark_hits(text, items)
        contaminated = bool(hits) and 20 * len(hits) >= word_count
        expected.append(
            (doc_id, text, word_count, hits, item_ids, len(hits), contaminated)
        )
    result = search(spark, documents, items + items[:2], block_bytes=block_bytes)
    corpus.assert_rows(result, expected)


def test_threshold_is_five_percent_and_ngrams_do_not_span_documents(spark):
    item = "a b c d e f g h i j k l m"
    texts = [
        "x " * 247 + item,
        "x " * 248 + item,
        item[:11],
        item[12:],
        "x " * 400_000 + item,
    ]
    result = search(spark, enumerate(texts), [(1, item)]).select(
        "doc_id", "n_hit", "contaminated"
    )
    expected = [
        (0, 13, True),
        (1, 13, False),
        (2, 0, False),
        (3, 0, False),
        (4, 13, False),
    ]
    corpus.assert_rows(result, expected)


def test_empty_benchmark_produces_no_hits(spark):
    corpus.assert_rows(
        search(spark, [(1, "a b")], []), [(1, "a b", 2, [], [], 0, False)]
    )


def test_contamination_report_matches_sql(spark):
    corpus.assert_job_agrees_with_sql(spark, jobs.contamination_report)
