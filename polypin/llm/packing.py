"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Uses bounded-space best-fit bin packing (Csirik and Johnson, "Bounded space on-line bin packing:
best is better than first", 2001). Tokenization and packing run per partition, with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    spark_partition_id,
    struct,
)

from polypin.llm.kernels.ragged import lengths_to_bounds, batch_slices, concat_ranges
from polypin.llm.kernels.subwords import (
    SubwordEncoder,
    read_vocabulary,
    rebatch_by_text_bytes,
)
from polypin.llm.kernels.texts import from_flat_bytes

_PIECE_SCHEMA = """
    doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, offset bigint,
    ids binary"""

# Text is tokenized in blocks. Pieces from several blocks are buffered and packed together.
_BLOCK_BYTES = 8 << 20
_PREFETCH_BLOCKS = 5
_IDS_PER_BATCH = 1 << 20
_SEQUENCES_PER_TASK = 1 << 32


class BestFitPacker:
    """Online best-fit bin packer that keeps at most ``open_bins`` bins open.

    ``_rooms`` is a bitmask where bit f is set if an open bin has f free slots. The best fit is the
    lowest set bit at or above the item's length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._unopened = open_bins
        self._rooms = 0
        self._bins_with_room: dict[int, list[int]] = defaultdict(list)
        self._next_bin = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item of length 1 to ``capacity`` to a bin and return the bin id and offset."""
        if fit_mask := self._rooms >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = self._next_bin
            self._next_bin += 1
        if free_space > length:
            self._keep_open(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_with_room[free_space]
        if len(bins) == 1:
            self._rooms ^= 1 << free_space
        self._unopened += 1
        return bins.pop()

    def _keep_open(self, bin_id: int, free_space: int) -> None:
        if not self._unopened:
            self._take(_lowest_set_bit(self._rooms))
        self._unopened -= 1
        self._bins_with_room[free_space].append(bin_id)
        self._rooms |= 1 << free_space


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = 2048,
    open_bins: int = 4096,
    end_id: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is encoded as its subword ids followed by ``end_id``, so a null or empty text is
    one token. Only documents longer than ``capacity`` are split, into full-length pieces and a
    remainder. The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in
    the document), ``length``, ``sequence_id``, ``offset`` (in the sequence, without gaps) and
    ``ids`` (little-endian uint32). Other input columns are dropped. Duplicate rows and rows with
    null ids are packed normally, and empty input returns no rows.

    Each task buffers up to 40 MB of text and packs the pieces longest first to reduce unused space.
    Ties are broken by id, so task retries are deterministic.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError(
            "A packer needs at least one open bin with at least one place."
        )
    vocabulary = read_vocabulary(tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(vocabulary)
        packer = BestFitPacker(capacity, open_bins)
        pieces = (
            _split_into_pieces(block, *encoder.encode(block["text"], end_id), capacity)
            for block in rebatch_by_text_bytes(batches, _BLOCK_BYTES)
        )
        while buffer := list(islice(pieces, _PREFETCH_BLOCKS)):
            yield from _pack_pieces(pa.Table.from_batches(buffer), packer)
            buffer.clear()

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.withColumn("task", spark_partition_id()).mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def _split_into_pieces(
    block: pa.RecordBatch, ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each document in a block into pieces of at most ``capacity`` tokens."""
    token_counts = np.diff(bounds)
    piece_counts = -(-token_counts // capacity)
    row_idx = np.repeat(np.arange(len(block)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "task": block["task"].take(row_idx),
            "ids": from_flat_bytes(ids, lengths_to_bounds(lengths) * ids.itemsize),
        }
    )


def _pack_pieces(pieces: pa.Table, packer: BestFitPacker) -> Iterator[pa.RecordBatch]:
    """Assign each piece a sequence id and offset, yielding batches of bounded size."""
    lengths = pieces["length"].to_numpy()
    longest_first = np.argsort(-lengths, kind="stable")
    assignments = np.empty((len(lengths), 2), np.int64)
    assignments[longest_first] = [
        packer.place(length) for length in lengths[longest_first].tolist()
    ]
    packed = pa.table(
        {
            **{name: pieces[name] for name in ("doc_id", "piece", "start", "length")},
            "sequence_id": pieces["task"][0].as_py() * _SEQUENCES_PER_TASK
            + assignments[:, 0],
            "offset": assignments[:, 1],
            "ids": pieces["ids"],
        }
    )
    for rows in batch_slices(lengths_to_bounds(lengths), _IDS_PER_BATCH):
        yield from packed[rows].to_batches()


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark the piece boundaries, where a trainer resets the attention mask.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
