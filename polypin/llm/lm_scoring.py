"""Train a small self-attention language model on a corpus and use it to score documents.

Texts are tokenized once and materialized. Training uses data-parallel stochastic gradient descent
with parameter averaging: in each phase, every task trains a model replica on its own partition,
and Spark averages the replicas' weights. All training tokens are used, with no sampling.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, posexplode, xxhash64

from polypin.llm.frames import (
    select_with_document_key,
    make_text_udf,
    with_struct_fields,
)
from polypin.llm.kernels.language_model import LanguageModel, ModelShape, Trainer
from polypin.llm.kernels.subwords import (
    SubwordEncoder,
    read_vocabulary,
    rebatch_by_text_bytes,
)
from polypin.llm.kernels.texts import from_flat_bytes, chunks, flat_bytes
from polypin.sources.tables import estimated_bytes
from polypin.workspace import stage

Batches = Iterator[pa.RecordBatch]

_ENCODED_SCHEMA = "doc bigint, version bigint, doc_id bigint, ids binary"
_CHUNK_BYTES = 4 << 20
_TASK_BYTES = 128 << 20

# Batch size limits, in windows per step. Small corpora use smaller batches to reach _TARGET_STEPS.
_LARGEST_BATCH, _SMALLEST_BATCH = 512, 32
_TARGET_STEPS = 400


@dataclass(frozen=True)
class EncodedCorpus:
    """A tokenized corpus: document key, ``doc_id`` and subword ``ids`` (all below ``id_count``)."""

    rows: DataFrame
    id_count: int

    def where(self, condition: Column) -> "EncodedCorpus":
        """Filter the corpus by a condition on ``doc_id``."""
        return replace(self, rows=self.rows.where(condition))


def encode_corpus(
    documents: DataFrame, tokenizer_file: str | None = None
) -> EncodedCorpus:
    """Lowercase (ASCII only) and tokenize each text, appending a dedicated end-of-text token.

    Long texts are not truncated. Input columns other than ``doc_id`` and ``text`` are dropped.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    end_id = SubwordEncoder(vocabulary).size

    def encode_partition(batches: Batches) -> Batches:
        encoder = SubwordEncoder(vocabulary)
        for batch in rebatch_by_text_bytes(batches):
            ids, bounds = encoder.encode(pc.ascii_lower(batch["text"]), end_id)
            ids = ids.astype(_id_type(end_id + 1))
            batch = batch.set_column(
                3, "ids", from_flat_bytes(ids, bounds * ids.itemsize)
            )
            yield from (batch[rows] for rows in chunks(batch["ids"], _CHUNK_BYTES))

    texts = select_with_document_key(
        documents, doc_id=col("doc_id").cast("bigint"), text=col("text")
    )
    # Each task tokenizes a distinct word only once, so coalesce small input splits.
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(estimated_bytes(documents) // _TASK_BYTES, parallelism),
        np.iinfo(np.int32).max,
    )
    encoded = texts.coalesce(num_partitions).mapInArrow(
        encode_partition, _ENCODED_SCHEMA
    )
    return EncodedCorpus(stage(encoded, group_bytes=_CHUNK_BYTES), end_id + 1)


def train_language_model(
    corpus: EncodedCorpus,
    shape: ModelShape = ModelShape(),
    *,
    phases: int = 4,
    rate: float = 0.02,
    task_tokens: int = 64_000_000,
) -> LanguageModel:
    """Train a model for one epoch, decaying the learning rate after each phase.

    Subword frequencies determine the model's tokens, classes and initial weights. An empty corpus
    yields a uniform distribution over all ids.

    Large corpora use about one task per ``task_tokens`` tokens, limited by the number of stored
    splits, so the work to redo after an executor failure stays small at any corpus size.
    """
    token_ids = corpus.rows.select("ids")
    counts = _sum_arrays(
        token_ids.mapInArrow(
            partial(_count_ids, corpus.id_count), "values array<double>"
        )
    )
    model = LanguageModel(counts if len(counts) else np.zeros(corpus.id_count), shape)
    windows_per_step = counts.sum() / shape.context / _TARGET_STEPS
    parallelism = corpus.rows.sparkSession.sparkContext.defaultParallelism
    min_replicas = math.ceil(counts.sum() / max(phases, 1) / task_tokens)
    num_replicas = max(
        int(np.clip(windows_per_step / _LARGEST_BATCH, 1, parallelism)), min_replicas
    )
    batch_size = int(np.clip(windows_per_step, _SMALLEST_BATCH, _LARGEST_BATCH))
    for phase in range(phases):
        phase_rows = corpus.rows.where(
            pmod(xxhash64("doc", "version"), lit(phases)) == phase
        )
        train = partial(
            _train_replica, model, rate * (1 - phase / phases) ** 2, batch_size
        )
        replicas = (
            phase_rows.select("ids")
            .coalesce(num_replicas)
            .mapInArrow(train, "values array<double>")
        )
        if len(weighted_sum := _sum_arrays(replicas)):
            model.weights = (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
    return model


def score_corpus(corpus: EncodedCorpus, model: LanguageModel) -> DataFrame:
    """Return each row's key, ``doc_id``, ``n_subwords`` and ``score`` (log10 probability).

    Each subword and the end-of-text token are scored exactly once. Windows overlap, so all but the
    first few tokens have at least the overlap as context. Null or empty texts consist of only the
    end-of-text token. Duplicate rows and null ids are preserved; an empty corpus returns no rows.
    """
    score_udf = make_text_udf(
        partial(_score_texts, model), "n_subwords: bigint, score: double", _CHUNK_BYTES
    )
    return with_struct_fields(corpus.rows, score_udf("ids")).drop("ids")


def _id_type(id_count: int) -> np.dtype:
    return np.min_scalar_type(id_count).newbyteorder("<")


def _read_ids(column: pa.Array, id_count: int) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flat_bytes(column)
    return data.view(_id_type(id_count)), bounds // _id_type(id_count).itemsize


def _to_single_row_batch(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"values": pa.array([values.astype(np.float64)])})


def _sum_arrays(arrays: DataFrame) -> np.ndarray:
    """Sum the equal-length arrays in ``values`` element-wise; return an empty array if no rows."""
    sums = (
        arrays.select(posexplode("values"))
        .groupBy("pos")
        .agg(F.sum("col").alias("sum"))
    )
    return sums.toArrow().sort_by("pos")["sum"].to_numpy()


def _count_ids(id_count: int, batches: Batches) -> Batches:
    counts = np.zeros(id_count, np.int64)
    for batch in batches:
        for rows in chunks(batch["ids"]):
            counts += np.bincount(
                _read_ids(batch["ids"][rows], id_count)[0], minlength=id_count
            )
    if counts.any():
        yield _to_single_row_batch(counts)


def _train_replica(
    model: LanguageModel, rate: float, batch_windows: int, batches: Batches
) -> Batches:
    """Train a replica and yield its weights scaled by the token count, followed by that count."""
    model = copy.deepcopy(model)
    trainer = Trainer(model, rate, batch_windows)
    num_tokens = 0
    for batch in batches:
        for rows in chunks(batch["ids"], _CHUNK_BYTES):
            ids, bounds = _read_ids(batch["ids"][rows], len(model.token_of))
            trainer.learn(ids, bounds)
            num_tokens += len(ids)
    if num_tokens:
        yield _to_single_row_batch(
            np.append(model.weights.astype(np.float64), 1) * num_tokens
        )


def _score_texts(model: LanguageModel, texts: pa.Array) -> dict[str, np.ndarray]:
    ids, bounds = _read_ids(texts, len(model.token_of))
    scores = model.log_probabilities(ids, bounds) / math.log(10)
    return {"n_subwords": np.diff(bounds), "score": scores}
