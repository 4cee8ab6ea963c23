"""Tests for the conditional random field and toxicity scoring. The offensive words are made up."""

import itertools
import random

import numpy as np
import pytest

from polypin.llm import jobs
from polypin.llm.kernels.crf import LinearChainCRF
from polypin.llm.kernels.ragged import SPANS_TYPE
from polypin.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm import corpus
from tests.support.compare import rows
from tests.support.frames import frame


def generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        words = corpus.generate_words(rng, rng.randint(20, 120), 500)
        toxic = i % 4 == 0
        for _ in range(3 * toxic):
            words.insert(
                rng.randrange(len(words)), rng.choice(["Blarg", "snörk!", "fnord"])
            )
        yield " ".join(words), toxic


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(
        np.append(rng.normal(size=7), [-0.5, 1.3]).astype(np.float32)
    )
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=7)))
    pairs = tag_sequences * np.pad(tag_sequences, ((0, 0), (1, 0)))[:, :-1]
    potentials = np.exp(
        tag_sequences @ (model.weights[:7] - 0.5) + 1.3 * pairs.sum(axis=1)
    )
    # Repeat the same text many times so that lanes start at every position within it.
    unary, pairwise = model.marginals(
        np.tile(np.arange(7), (1, 300)), np.arange(2100) % 7 == 0
    )
    assert unary == pytest.approx(
        np.tile(potentials @ tag_sequences / potentials.sum(), 300), abs=1e-6
    )
    assert pairwise == pytest.approx(
        np.tile(potentials @ pairs / potentials.sum(), 300), abs=1e-6
    )


def test_learns_spans_from_document_level_labels(spark):
    train_rows = [
        *generate_labelled_texts(0, 400),
        (None, True),
        ("", False),
        ("fnord", None),
    ]
    model = train_toxicity_model(
        frame(spark, "text string, toxic boolean", train_rows), 60_000
    )
    long_row = ("w1 " * 300_000 + "é Blarg snörk, w2 fnord", None)
    held_out = [
        *generate_labelled_texts(1, 100),
        *((text, False) for text in corpus.EDGE_CASE_TEXTS),
        long_row,
    ]
    scored_df = score_toxicity(
        frame(spark, "text string, toxic boolean", held_out), model
    )
    for text, toxic, score, spans in rows(scored_df):
        toxic_phrases = [text[span["start"] : span["stop"]] for span in spans]
        if toxic is None:
            assert toxic_phrases == ["Blarg snörk", "fnord"]
        else:
            assert (score >= 0.7) == bool(toxic_phrases) == toxic
            assert not any("w" in phrase for phrase in toxic_phrases)


def test_learns_context_dependent_toxicity_from_span_labels(spark):
    toxic_rows = [
        (f"é{n} you turnip x{n}", True, [{"start": 4, "stop": 14}])
        for n in range(10, 60)
    ]
    clean_rows = [(f"y{n} a turnip for you z{n}", False, []) for n in range(50)]
    schema = f"text string, toxic boolean, toxic_spans {SPANS_TYPE}"
    model = train_toxicity_model(frame(spark, schema, toxic_rows + clean_rows))
    documents_df = corpus.make_documents_df(
        spark, [(1, "oh you turnip"), (2, "a turnip for you")]
    )
    result_df = score_toxicity(documents_df, model).select("doc_id", "toxic_spans")
    corpus.assert_rows(result_df, [(1, [{"start": 3, "stop": 13}]), (2, [])])


def test_report_precision_and_recall_on_held_out_labels(spark):
    labels = dict(corpus.table("labels", "doc_id", "toxic", database="sf0.1"))
    report_df = jobs.toxicity_report(spark, corpus.sample_database("sf0.1")).where(
        "held_out"
    )
    predicted_ids = {
        doc_id
        for doc_id, toxic in rows(report_df.select("doc_id", "predicted"))
        if toxic
    }
    held_out_ids = {
        doc_id for (doc_id,) in rows(report_df.select("doc_id"))
    } & labels.keys()
    toxic_ids = {doc_id for doc_id in held_out_ids if labels[doc_id]}
    assert len(predicted_ids & toxic_ids) >= 0.99 * len(predicted_ids & held_out_ids)
    # Recall is limited because one in sixteen texts labelled toxic contains no offensive word.
    assert len(predicted_ids & toxic_ids) >= 0.92 * len(toxic_ids)
