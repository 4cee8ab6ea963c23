"""Tests for the attention language model, its training, and the unigram baseline."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from polypin.llm import jobs, unigrams
from polypin.llm.frames import select_with_document_key
from polypin.llm.kernels.language_model import (
    LanguageModel,
    ModelShape,
    BatchPass,
    Windows,
)
from polypin.llm.lm_scoring import encode_corpus, score_corpus, train_language_model
from polypin.llm.unigrams import compute_unigram_scores
from polypin.workspace import stage
from tests.llm import corpus
from tests.support.compare import assert_same, rows
from tests.support.frames import get_physical_plan

MODEL_SHAPE = ModelShape(width=4, hidden=5, context=6, overlap=2, tokens=9, classes=3)
VOCAB_SIZE = 12


@pytest.fixture
def network():
    model = LanguageModel(np.arange(VOCAB_SIZE, dtype=float), MODEL_SHAPE)
    model.weights = np.random.default_rng(0).normal(0, 0.7, len(model.weights))
    return model


def test_gradient_matches_finite_differences(network):
    tokens = network.stretches(np.random.default_rng(1).integers(VOCAB_SIZE, size=40))
    windows = Windows.over(np.array([0, 15, 40]), MODEL_SHAPE.context, 0)
    gradient = BatchPass(network, tokens, windows).gradient()
    expected = []
    base_log_prob = BatchPass(network, tokens, windows).log_probabilities().sum()
    for i in range(len(network.weights)):
        network.weights[i] += 1e-6
        expected.append(
            (
                base_log_prob
                - BatchPass(network, tokens, windows).log_probabilities().sum()
            )
            / 1e-6
        )
        network.weights[i] -= 1e-6
    assert gradient == pytest.approx(expected, abs=1e-3)


def test_next_token_probabilities_sum_to_one(network):
    """Check causal masking: a prediction must not see its target token or any later token."""
    prefix = [3, 7, 7, 1, 9, 4, 11, 2, 5]
    windows = Windows.over(
        np.array([1, len(prefix) + 1]), MODEL_SHAPE.context, MODEL_SHAPE.overlap
    )
    log_probs = []
    for next_id in range(VOCAB_SIZE):
        batch_pass = BatchPass(network, network.stretches([*prefix, next_id]), windows)
        log_probs.append(
            batch_pass.log_probabilities().sum() + network.log_share[next_id]
        )
    prefix_windows = Windows.over(
        np.array([1, len(prefix)]), MODEL_SHAPE.context, MODEL_SHAPE.overlap
    )
    prefix_log_prob = (
        BatchPass(network, network.stretches(prefix), prefix_windows)
        .log_probabilities()
        .sum()
    )
    assert np.exp(np.array(log_probs) - prefix_log_prob).sum() == pytest.approx(1)


def test_windows_predict_every_token_once():
    bounds = np.cumsum(range(30))
    windows = Windows.over(bounds, 6, 2)
    spans = zip(windows.start + windows.skip, windows.start + windows.stop)
    assert [pos for span in spans for pos in range(*span)] == list(range(bounds[-1]))


def baseline(documents, train_documents):
    def tokenize(text):
        return [*corpus.split_words(corpus.ascii_lower(text)), None]

    counts = Counter(token for _, text in train_documents for token in tokenize(text))
    total = counts.total()
    for doc_id, text in documents:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            count > 0 for count in token_counts
        ), total, score


@pytest.mark.parametrize(
    "frequent_words, training_rows", [(10**6, 50), (40, 70), (0, 50), (9, 0)]
)
def test_unigram_scores_match_brute_force(spark, frequent_words, training_rows):
    documents = corpus.generate_edge_case_corpus()
    documents_df = corpus.make_documents_df(spark, documents)
    train_documents = documents[:training_rows]
    scores_df = compute_unigram_scores(
        documents_df, corpus.make_documents_df(spark, train_documents), frequent_words
    )
    result_df = select_with_document_key(documents_df, doc_id=col("doc_id")).join(
        scores_df, ["doc", "version"]
    )
    assert_same(
        rows(result_df.drop("doc", "version")),
        baseline(documents, train_documents),
        1e-8,
    )


def test_score_depends_only_on_text(spark):
    documents = [*corpus.generate_edge_case_corpus(), (1, "w1 " * 200_000)]
    encoded = encode_corpus(corpus.make_documents_df(spark, documents))
    model = train_language_model(encoded.where(col("doc_id") > 1), phases=2)
    reindexed_df = corpus.make_documents_df(
        spark, enumerate(text for _, text in documents), 1
    )
    scores = dict(
        rows(score_corpus(encode_corpus(reindexed_df), model).select("doc_id", "score"))
    )
    expected = [(doc_id, scores[i]) for i, (doc_id, _) in enumerate(documents)]
    result_df = score_corpus(encoded, model).select("doc_id", "score")
    assert_same(rows(result_df), expected, relative=1e-5)
    assert all(-math.inf < score < 0 for score in scores.values())


def test_training_with_many_small_tasks_learns_word_order(spark, configure):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    documents = [(doc_id, "one two three four " * 200) for doc_id in range(60)]
    encoded = encode_corpus(corpus.make_documents_df(spark, documents))
    encoded = replace(encoded, rows=stage(encoded.rows.repartition(12)))
    model = train_language_model(encoded, phases=2, task_tokens=3000)
    assert not np.array_equal(
        model.weights, train_language_model(encoded, phases=2).weights
    )

    texts = enumerate(["one two three four " * 20, "four three two one " * 20])
    scored_df = score_corpus(
        encode_corpus(corpus.make_documents_df(spark, texts)), model
    )
    scores = dict(rows(scored_df.select("doc_id", "score")))
    assert scores[0] > scores[1] + 10


def test_report_model_generalizes_to_held_out_documents(spark):
    documents = corpus.table("documents", "doc_id", "text")
    train_documents = [
        row for row in documents if zlib.crc32(str(row[0]).encode()) % 7 != 2
    ]
    report_df = jobs.language_model_report(spark, corpus.sample_database()).checkpoint()
    unigram_df = report_df.drop("held_out", "score", "n_subwords")
    assert_same(rows(unigram_df), baseline(documents, train_documents), 1e-8)
    assert_same(
        rows(report_df.where("NOT held_out").select("doc_id")),
        [row[:1] for row in train_documents],
    )

    encoded = encode_corpus(corpus.make_documents_df(spark, documents))
    untrained_df = score_corpus(encoded, train_language_model(encoded, phases=0))
    is_held_out = ~col("doc_id").isin(list(dict(train_documents)))
    after, before = (
        df.where(is_held_out).agg(F.sum("score")).first()[0]
        for df in (report_df, untrained_df)
    )
    assert after > 0.85 * before


def test_report_skips_repartition_with_enough_input_files(spark, tmp_path):
    # The synthetic texts consist of hashes, which keep the files at a few megabytes.
    words_expr = "transform(sequence(1, 200), nth -> md5(concat(id, ' ', nth)))"
    documents_df = spark.range(
        400, numPartitions=2 * spark.sparkContext.defaultParallelism
    )
    documents_df = documents_df.selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    report_df = jobs.language_model_report(spark, str(tmp_path))
    assert "RoundRobinPartitioning" not in get_physical_plan(report_df)
    assert_same(
        rows(report_df.select("doc_id", "n_tokens")),
        [(doc_id, 201) for doc_id in range(400)],
    )


def test_scoring_skips_hidden_activations_for_window_overlap(network, monkeypatch):
    original_tanh, sizes = np.tanh, []

    def counting_tanh(values, out):
        sizes.append(values.size)
        return original_tanh(values, out)

    monkeypatch.setattr(np, "tanh", counting_tanh)
    network.log_probabilities(np.arange(3000) % VOCAB_SIZE, np.array([0, 3000]))
    assert 3000 <= sum(sizes) / MODEL_SHAPE.hidden < 3000 + MODEL_SHAPE.context


def reference_log_probability(model, context_ids, target_id):
    """Compute a token's log probability given the preceding tokens in its window."""
    weights = model.parts(model.weights)
    token = model.token_of[target_id]
    states = (
        weights["embedding"][model.token_of[context_ids]]
        + weights["position"][: len(context_ids)]
    )
    distances = np.maximum(np.arange(len(context_ids))[::-1], 1)
    attention = np.exp(states @ weights["query"] @ states[-1]) / distances**2
    context_vector = attention @ states / attention.sum()
    hidden = np.r_[
        1, np.tanh(context_vector @ weights["value"] + states[-1] @ weights["own"])[1:]
    ]
    classes, members = (
        np.exp(weights[name] @ hidden) for name in ("classes", "members")
    )
    class_id = model.class_of[token]
    prob = (
        classes[class_id]
        / classes.sum()
        * members[token]
        / members[model.class_of == class_id].sum()
    )
    return math.log(prob) + model.log_share[target_id]


def test_multi_window_scores_match_per_token_reference(network):
    rng = np.random.default_rng(2)
    stride = MODEL_SHAPE.context - MODEL_SHAPE.overlap
    sequences = [
        np.r_[0, rng.integers(1, VOCAB_SIZE, size), 0] for size in (*range(12), 9000, 3)
    ]
    expected = [0.0] * len(sequences)
    for i, sequence in enumerate(sequences):
        for pos in range(1, len(sequence)):
            start = max(pos - 1 - MODEL_SHAPE.overlap, 0) // stride * stride
            expected[i] += reference_log_probability(
                network, sequence[start:pos], sequence[pos]
            )
    ids = np.concatenate([sequence[1:] for sequence in sequences])
    bounds = np.cumsum([0, *(len(sequence) - 1 for sequence in sequences)])
    assert network.log_probabilities(ids, bounds) == pytest.approx(expected, rel=1e-7)


def test_gradient_with_overlapping_windows_matches_finite_differences(network):
    tokens = network.stretches(np.random.default_rng(1).integers(VOCAB_SIZE, size=700))
    windows = Windows.over(
        np.array([0, 15, 700]), MODEL_SHAPE.context, MODEL_SHAPE.overlap
    )
    batch_pass = BatchPass(network, tokens, windows)
    expected = []
    base_log_prob = batch_pass.log_probabilities().sum()
    for i in range(len(network.weights)):
        network.weights[i] += 1e-7
        expected.append((base_log_prob - batch_pass.log_probabilities().sum()) / 1e-7)
        network.weights[i] -= 1e-7
    for _ in range(2):
        assert batch_pass.gradient() == pytest.approx(expected, abs=1e-3)


def test_word_counts_shuffle_once_without_partitioning_by_word(spark, monkeypatch):
    plans = []

    def spy_stage(df):
        plans.append(get_physical_plan(df))
        return stage(df)

    monkeypatch.setattr(unigrams, "stage", spy_stage)
    documents_df = corpus.make_documents_df(
        spark, corpus.generate_edge_case_corpus()
    ).checkpoint()
    compute_unigram_scores(documents_df, documents_df)
    assert plans[0].count("hashpartitioning(") == 1
    assert "hashpartitioning(word" not in plans[0]
