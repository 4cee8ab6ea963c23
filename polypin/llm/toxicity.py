"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on a bounded sample of labelled texts. Inference is a map-only pass over every
word of every document, so it needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from polypin.llm.frames import make_text_udf, with_struct_fields
from polypin.llm.kernels.crf import (
    LinearChainCRF,
    TaggedWords,
    features,
    fit_crf,
    first_word_mask,
)
from polypin.llm.kernels.ragged import (
    SPANS_TYPE,
    lengths_to_bounds,
    merge_span_column,
    to_span_array,
    segment_sums,
)
from polypin.llm.kernels.texts import ALPHANUMERIC, Words, chunks
from polypin.llm.kernels.weak_tags import ToxicCues, near_dedup_mask

# Minimum score at which jobs classify a document as toxic.
TOXICITY_THRESHOLD = 0.7

_BATCH_BYTES = 1 << 17
_ROW_OVERHEAD_BYTES = 64
_NEWTON_STEPS = 25
_L2_PENALTY = 0.05

# Ignore marginals below this, or a text could score as toxic just for having many unknown words.
_LOW_MARGINAL_THRESHOLD = 0.15

# Added to the word count so one borderline word can't inflate a very short text's toxic fraction.
_SHORT_TEXT_WORDS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF and the logistic regression weights that map a text's marginals to its score."""

    chain: LinearChainCRF
    calibration: np.ndarray


def train_toxicity_model(
    labelled: DataFrame, sample_bytes: int = 8 << 20
) -> ToxicityModel:
    """Train a model on rows with ``text`` and a ``toxic`` label, ignoring null labels.

    The CRF needs word-level tags, which come from ``toxic_spans`` in the format returned by
    ``score_toxicity``. If that column is missing or null, a toxic text is weakly labelled by
    tagging the words that are far more common in toxic texts than in clean ones.

    Training uses a hash-based sample of about ``sample_bytes`` of distinct texts per label.
    Without toxic examples, the model detects no spans and scores at most 0.5.
    """
    sample, weights = _sample_training_data(labelled, sample_bytes)
    texts = sample["text"]
    toxic = sample["toxic"].to_numpy(zero_copy_only=False)
    cues = ToxicCues(texts, toxic)
    batches = []
    batch_bounds = []
    for rows in chunks(texts, _BATCH_BYTES):
        words = Words.of(texts[rows], ALPHANUMERIC)
        spans = sample["toxic_spans"][rows]
        needs_weak_tags = toxic[rows] & spans.is_null().to_numpy(zero_copy_only=False)
        tags = _overlaps_spans(words, spans) | (
            needs_weak_tags[words.rows] & cues.found_in(words)
        )
        batches.append(TaggedWords(features(words), first_word_mask(words), tags))
        batch_bounds.append(words.bounds)
    crf = fit_crf(batches)
    batch_features = [
        _calibration_features(crf.marginals(batch.slots, batch.opens)[0], bounds)
        for batch, bounds in zip(batches, batch_bounds)
    ]
    calibration = _fit_calibration(
        np.vstack([np.empty((0, 3)), *batch_features]), toxic, weights
    )
    return ToxicityModel(crf, calibration)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``toxic_spans``.

    A span is a run of words with marginal probability above 0.5, given as code point offsets
    ``start`` and ``stop`` (exclusive). The score is derived from the expected number of toxic
    words and their fraction of all words.

    Null texts and texts without words score 0, and long texts are not truncated. Returns one row
    per input row, so empty input gives empty output. Columns with the same names are overwritten.
    """
    score_udf = make_text_udf(
        partial(_score_texts, model), f"score: double, toxic_spans: {SPANS_TYPE}"
    )
    return with_struct_fields(documents, score_udf("text"))


def _sample_training_data(
    labelled: DataFrame, sample_bytes: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return a stratified sample in deterministic hash order, with inverse-probability weights."""
    spans = col("toxic_spans") if "toxic_spans" in labelled.columns else lit(None)
    examples = labelled.where("toxic IS NOT NULL AND text IS NOT NULL").select(
        "text",
        col("toxic").cast("boolean"),
        spans.cast(SPANS_TYPE).alias("toxic_spans"),
        (shiftrightunsigned(xxhash64("text"), 11) / 2.0**53).alias("draw"),
    )
    row_size = (octet_length("text") + _ROW_OVERHEAD_BYTES).alias("size")
    sizes = examples.select("toxic", "draw", row_size).distinct()
    bytes_by_label = dict(sizes.groupBy("toxic").sum("size").collect())
    fractions = np.array(
        [min(sample_bytes / bytes_by_label.get(label, 1), 1) for label in (False, True)]
    )
    sampled = examples.where(
        col("draw") < when(col("toxic"), fractions[1]).otherwise(fractions[0])
    )
    table = (
        sampled.distinct()
        .toArrow()
        .sort_by([("draw", "ascending"), ("toxic", "ascending")])
    )
    sample = pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )
    toxic = sample["toxic"].to_numpy(zero_copy_only=False)
    dedup_mask = near_dedup_mask(sample["text"], toxic)
    return sample.filter(dedup_mask), 1 / fractions[toxic[dedup_mask].astype(int)]


def _byte_to_char_offsets(words: Words) -> np.ndarray:
    """Return an array that maps UTF-8 byte offsets to character offsets."""
    return lengths_to_bounds(words.data & 0xC0 != 0x80)


def _overlaps_spans(words: Words, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words that overlap any span in their text."""
    rows, starts, stops = merge_span_column(spans)
    char_offsets = _byte_to_char_offsets(words)
    text_starts = char_offsets[words.origins[rows]]
    text_ends = char_offsets[words.origins[rows + 1]]
    starts, stops = (
        np.clip(text_starts + offsets, text_starts, text_ends)
        for offsets in (starts, stops)
    )
    spans_started = np.searchsorted(starts, char_offsets[words.stops])
    return spans_started > np.searchsorted(
        stops, char_offsets[words.starts], side="right"
    )


def _calibration_features(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    expected = segment_sums(marginals * (marginals >= _LOW_MARGINAL_THRESHOLD), bounds)
    counts = np.diff(bounds)
    toxic_percent = 100 * expected / (counts + _SHORT_TEXT_WORDS)
    return np.column_stack(
        [np.ones(len(counts)), np.log1p(expected), np.log1p(toxic_percent)]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_calibration(
    feature_matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression using Newton's method."""
    coefs = np.zeros(feature_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(feature_matrix @ coefs)
        gradient = feature_matrix.T @ (weights * (labels - probs)) - _L2_PENALTY * coefs
        hessian = feature_matrix.T * (weights * probs * (1 - probs)) @ feature_matrix
        coefs += np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(coefs)), gradient)
    return coefs


def _score_texts(model: ToxicityModel, texts: pa.Array) -> dict[str, object]:
    words = Words.of(texts, ALPHANUMERIC)
    is_first_word = first_word_mask(words)
    marginals, _ = model.chain.marginals(features(words), is_first_word)
    is_toxic = marginals > 0.5
    continues_span = is_toxic & np.roll(is_toxic, 1) & ~is_first_word
    first = np.flatnonzero(is_toxic & ~continues_span)
    last = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    rows = words.rows[first]
    char_offsets = _byte_to_char_offsets(words)
    text_starts = char_offsets[words.origins[rows]]
    starts = char_offsets[words.starts[first]] - text_starts
    stops = char_offsets[words.stops[last]] - text_starts
    scores = _logistic(
        _calibration_features(marginals, words.bounds) @ model.calibration
    )
    return {
        "score": scores * (words.counts > 0),
        "toxic_spans": to_span_array(rows, starts, stops, len(texts)),
    }
