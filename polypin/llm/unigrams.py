"""Word unigram scores with add-one smoothing, used as a baseline for evaluating language models."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    length,
    log10,
    when,
)

from polypin import settings
from polypin.kernels.arrays import nest
from polypin.llm.frames import document_key, select_with_document_key
from polypin.llm.kernels.ragged import find_sequence_indices, segment_sums
from polypin.llm.kernels.subwords import rebatch_by_text_bytes
from polypin.llm.kernels.texts import LOWER_CASED, Words, chunks
from polypin.workspace import stage

_PARTIAL_SCORES_SCHEMA = (
    "doc bigint, version bigint, word bigint, words int, known int, logs double"
)
_BUCKET_COUNTS_SCHEMA = "bucket bigint, word array<bigint>, count array<bigint>"

# Enough buckets for hash partitioning to distribute them evenly.
_BUCKETS_PER_PARTITION = 32


def compute_unigram_scores(
    documents: DataFrame, training: DataFrame, max_frequent_words: int = 1 << 20
) -> DataFrame:
    """Score each distinct (id, text) pair using word counts from all ``training`` texts.

    Tokenization splits on ASCII whitespace, lowercases A-Z and appends one end-of-text token.
    Words are identified by 64-bit hashes. Given N training tokens and vocabulary size V, a token
    seen c times has probability (c + 1) / (N + V + 1). Returns the document key, ``n_tokens``,
    ``n_known`` (c > 0), ``train_tokens`` (N) and ``base_score``, the sum of log10 probabilities.

    Counts for at most ``max_frequent_words`` words are sent to every task. Only the remaining rare
    words go through a shuffle join, which avoids skew from hot keys.
    """
    counts = stage(_word_counts(training))
    num_end_tokens = training.count()
    vocab_size, total_words, min_count = _vocabulary_stats(counts, max_frequent_words)
    frequent = counts.where(col("count") >= min_count).toArrow()
    lookup_fn = partial(
        _look_up_frequent_words, *(column.to_numpy() for column in frequent.columns)
    )

    partial_scores = select_with_document_key(documents, text=col("text")).mapInArrow(
        lookup_fn, _PARTIAL_SCORES_SCHEMA
    )
    joined = partial_scores.join(
        counts.where(col("count") < min_count).hint("merge"), "word", "left"
    )
    rare_count = when(col("words").isNull(), col("count"))
    totals = joined.groupBy(*document_key()).agg(
        count("words").alias("copies"),
        F.max("words").alias("words"),
        (F.sum("known") + count(rare_count)).alias("known"),
        F.sum(coalesce("logs", log10(rare_count + 1))).alias("logs"),
    )
    log_normalizer = math.log10(
        total_words + num_end_tokens + vocab_size + (num_end_tokens > 0) + 1
    )
    return totals.selectExpr(
        *document_key(),
        "words + 1L AS n_tokens",
        f"known DIV copies + {int(num_end_tokens > 0)} AS n_known",
        f"{total_words + num_end_tokens}L AS train_tokens",
        f"logs / copies + {math.log10(num_end_tokens + 1)}D - (words + 1L) * {log_normalizer}D AS base_score",
    )


def _word_counts(documents: DataFrame) -> DataFrame:
    """Return each ``word`` hash with its ``count`` across all texts.

    Each batch's counts are shuffled as a few arrays, which is much cheaper than one row per word.
    """
    num_partitions = settings.shuffle_partitions(documents.sparkSession)
    count_fn = partial(_count_words, _BUCKETS_PER_PARTITION * num_partitions)
    bucket_counts = (
        documents.select("text")
        .mapInArrow(count_fn, _BUCKET_COUNTS_SCHEMA)
        .repartition("bucket")
    )
    partial_counts = bucket_counts.select("bucket", inline(arrays_zip("word", "count")))
    return (
        partial_counts.groupBy("bucket", "word")
        .agg(F.sum("count").alias("count"))
        .drop("bucket")
    )


def _count_words(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield word hashes and counts for each batch of texts, bucketed by hash range."""
    bucket_starts = np.arange(buckets, dtype=np.uint64) * np.uint64(
        (1 << 64) // buckets
    )
    for texts in (batch["text"] for batch in rebatch_by_text_bytes(batches)):
        hashes = [Words.of(texts[rows], LOWER_CASED).hashes() for rows in chunks(texts)]
        words, counts = np.unique(np.concatenate(hashes), return_counts=True)
        bounds = np.append(np.searchsorted(words, bucket_starts), len(words))
        nonempty_buckets = np.flatnonzero(np.diff(bounds))
        bounds = np.unique(bounds)
        array_columns = {
            "word": nest(words.view(np.int64), bounds),
            "count": nest(counts, bounds),
        }
        yield pa.record_batch({"bucket": nonempty_buckets, **array_columns})


def _vocabulary_stats(
    counts: DataFrame, max_frequent_words: int
) -> tuple[int, int, int]:
    """Return the vocabulary size, the total word count and the minimum count of a frequent word.

    The threshold is chosen so that at most ``max_frequent_words`` words reach it.
    """
    histogram = counts.groupBy(length(F.bin("count"))).agg(count("*"), F.sum("count"))
    vocab_size, total_words, min_count = 0, 0, 1
    for bit_length, num_distinct, num_words in sorted(
        histogram.collect(), reverse=True
    ):
        vocab_size = vocab_size + num_distinct
        total_words = total_words + num_words
        if vocab_size > max_frequent_words:
            min_count = max(min_count, 1 << bit_length)
    return vocab_size, total_words, min_count


def _look_up_frequent_words(
    frequent: np.ndarray, counts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text with its frequent-word totals, plus one per rare word occurrence."""
    index = pd.Index(frequent)
    log_counts = np.append(np.log10(counts + 1), 0)
    for batch in batches:
        for chunk in (batch[rows] for rows in chunks(batch["text"])):
            words = Words.of(chunk["text"], LOWER_CASED)
            hashes = words.hashes().view(np.int64)
            vocab_ids = index.get_indexer(hashes)
            rare_indices = np.flatnonzero(vocab_ids < 0)
            keys = chunk.select(["doc", "version"])
            keys = pa.concat_batches(
                [keys, keys.take(find_sequence_indices(words.bounds, rare_indices))]
            )
            totals = {
                "words": pa.array(words.counts, pa.int32()),
                "known": pa.array(
                    segment_sums(vocab_ids >= 0, words.bounds), pa.int32()
                ),
                "logs": pa.array(segment_sums(log_counts[vocab_ids], words.bounds)),
            }
            # Totals rows need no count lookup. Use the version as a dummy join key to avoid skew.
            join_keys = np.r_[chunk["version"].to_numpy(), hashes[rare_indices]]
            padded = {
                name: pa.concat_arrays(
                    [column, pa.nulls(len(rare_indices), column.type)]
                )
                for name, column in totals.items()
            }
            yield pa.record_batch(
                {"doc": keys[0], "version": keys[1], "word": join_keys, **padded}
            )
