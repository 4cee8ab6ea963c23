"""Tests for removing passages that already appear in an earlier document."""

import random

import pyarrow.compute as pc
import pytest

from polypin import settings
from polypin.llm import jobs
from polypin.llm.kernels.texts import flat_bytes
from polypin.llm.repeats import RepeatSearch, SymbolCodec, find_repeated_spans
from polypin.llm.substring_dedup import remove_repeated_passages
from tests.llm import corpus
from tests.support.compare import rows
from tests.support.frames import fail_first_attempt


def assert_equals_brute_force(spark, documents, min_words, **options):
    result = rows(
        remove_repeated_passages(
            corpus.make_documents_df(spark, documents), min_words, **options
        )
    )
    expected = []
    for (doc_id, text), removed in zip(
        documents, corpus.repeated_words(documents, min_words)
    ):
        words = corpus.split_words(text)
        kept_words = [word for pos, word in enumerate(words) if pos not in removed]
        expected.append(
            (
                doc_id,
                text,
                len(words),
                len(removed),
                corpus.find_contiguous_spans(removed),
                kept_words,
            )
        )
    actual = [(*row[:5], corpus.split_words(row[5])) for row in result]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(
        kept_text == text
        for _, text, _, n_removed, _, kept_text in result
        if not n_removed
    )


def test_deduplication_matches_brute_force(spark, either_size):
    assert_equals_brute_force(spark, corpus.generate_edge_case_corpus(), 50)


@pytest.mark.parametrize("crowd", [5, 10_000])
def test_distinguishes_passages_that_share_a_seed(spark, crowd):
    documents = corpus.generate_edge_case_corpus(seed=2, count=40, vocabulary=2)
    assert_equals_brute_force(spark, documents, 12, crowd=crowd, shard_words=4000)


def test_matches_end_of_long_text_and_preserves_whitespace(spark):
    words = corpus.generate_words(random.Random(0), 150_000, 10**6)
    texts = [
        " ".join(words),
        f"A  b\n{' '.join(words[-50:])}\nc\td",
        " ".join(words[:49]),
    ]
    result_df = remove_repeated_passages(
        corpus.make_documents_df(spark, enumerate(texts))
    )
    expected = enumerate([texts[0], "A  b\nc\td", texts[2]])
    corpus.assert_rows(result_df.select("doc_id", "kept"), expected)


def test_passage_in_every_document_does_not_cause_shard_skew(spark):
    def assert_no_hot_anchors(batches):
        for batch in batches:
            assert (
                max(pc.value_counts(batch["anchor"]).field("counts").to_pylist()) <= 20
            )
        yield from ()

    rng = random.Random(0)
    passage = rng.randbytes(30).hex()
    texts = [
        rng.randbytes(30).hex() + passage + rng.randbytes(30).hex() for _ in range(500)
    ]
    documents_df = corpus.make_documents_df(spark, enumerate(texts))
    keyed_df = documents_df.selectExpr("doc_id AS doc", "0L AS version", "text")
    codec = SymbolCodec(
        flat_bytes,
        lambda text: text,
        lambda text, start, length: text.substr(start, length),
    )
    search = RepeatSearch(
        codec, 40, 10, assert_no_hot_anchors, False, shard_symbols=10**6, crowd=20
    )
    assert find_repeated_spans(keyed_df, search).count() == 500


def test_report_matches_reference_sql(spark):
    corpus.assert_job_agrees_with_sql(spark, jobs.repeated_passages_report)


def test_corpus_above_broadcast_threshold_is_prefiltered_and_tolerates_retries(
    spark, configure
):
    documents_df = corpus.make_documents_df(
        spark, corpus.generate_edge_case_corpus(seed=3)
    )
    expected = rows(remove_repeated_passages(documents_df))
    configure(settings.BROADCAST_BYTES_KEY, 1000)
    corpus.assert_rows(
        remove_repeated_passages(fail_first_attempt(documents_df)), expected
    )
