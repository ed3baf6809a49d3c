"""Pack tokenised documents into fixed-length training sequences with little padding.

Only documents longer than a sequence are split, and no tokens are dropped. Segments are packed by
best-fit decreasing, using a segment tree over the remaining capacities (Ding et al., 2024). Each
task packs its own partition, one bounded buffer at a time, so there is no shuffle or key skew.
Repartition beforehand to change which documents are packed together.
"""

from array import array
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from pyspark.sql.types import ArrayType

from riskloom.llm.batches import (
    arrow_schema,
    limit_arrow_batch_size,
    offsets,
    record_batch,
)
from riskloom.llm.tokenizer import ByteTokenizer, id_type, broadcast_vocabulary

SEQUENCE_LENGTH = 2_048
BUFFER_TOKENS = 8_000_000
END_OF_TEXT = "<|endoftext|>"

SEQUENCE_SCHEMA = (
    "shard int, sequence bigint, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)

# Memory overhead per segment beyond its token ids, measured in tokens.
_SEGMENT_OVERHEAD = 100
_TOKENS_PER_BATCH = 1 << 20


class DocumentSegment(NamedTuple):
    """A slice of a document's token ids, starting at token index ``offset``."""

    doc_id: int | None
    offset: int
    ids: np.ndarray


class CapacityTree:
    """Segment tree of sequences by remaining capacity. Each node stores its subtree's maximum."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._sequences = [[] for _ in range(length + 1)]

    def offer(self, sequence_id: int, capacity: int) -> None:
        self._sequences[capacity].append(sequence_id)
        self._refresh(capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``size`` and return its id and capacity, or None."""
        if self._tree[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < size)
        capacity = node - self._leaves
        sequence_id = self._sequences[capacity].pop()
        self._refresh(capacity)
        return sequence_id, capacity

    def _refresh(self, capacity: int) -> None:
        tree, node = self._tree, self._leaves + capacity
        tree[node] = capacity if self._sequences[capacity] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def best_fit_decreasing(sizes: Sequence[int], length: int) -> list[list[int]]:
    """Bin-pack ``sizes`` (1 to ``length``) and return each sequence's indices. Ties are stable."""
    capacity_tree = CapacityTree(length)
    sequences = []
    for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        sequence_id, capacity = capacity_tree.take_tightest(sizes[index]) or (
            len(sequences),
            length,
        )
        if sequence_id == len(sequences):
            sequences.append([])
        sequences[sequence_id].append(index)
        capacity_tree.offer(sequence_id, capacity - sizes[index])
    return sequences


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
    eos_token: str = END_OF_TEXT,
    pool_tokens: int = BUFFER_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise and pack the texts, returning one row per sequence, numbered within its ``shard``.

    ``input_ids`` and ``position_ids`` each encode ``length`` little-endian integers; see
    ``as_matrix``. Positions restart at 0 in each segment. ``cu_seqlens`` holds segment boundaries,
    and ``doc_ids`` and ``doc_offsets`` record each segment's origin. ``eos_token`` is appended to
    every document and also used as padding, with position 0. Null or empty text yields only that
    token. Document ids must be integers. All rows are packed, including duplicates and rows with a
    null id. ``text_col`` may also hold token id arrays from ``encode_documents``; null token ids
    are skipped.
    """
    if length < 1:
        raise ValueError("A sequence must have room for a token.")
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    schema = arrow_schema(SEQUENCE_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(vocabulary)
        eos_id, shard, num_sequences = (
            tokenizer.special[eos_token],
            TaskContext.get().partitionId(),
            0,
        )
        batch_size = max(_TOKENS_PER_BATCH // length, 1)
        for buffer in _buffer_segments(
            _iter_segments(batches, tokenizer, eos_id, length), pool_tokens
        ):
            sequences = best_fit_decreasing(
                [len(segment.ids) for segment in buffer], length
            )
            for start in range(0, len(sequences), batch_size):
                rows = [
                    (
                        shard,
                        sequence_id,
                        *_build_sequence(
                            [buffer[index] for index in indices], length, eos_id
                        ),
                    )
                    for sequence_id, indices in enumerate(
                        sequences[start : start + batch_size], num_sequences + start
                    )
                ]
                yield record_batch(list(zip(*rows)), schema)
            num_sequences += len(sequences)

    df = docs.select(col(id_col).cast("bigint"), text_col).toDF("id", "text")
    is_encoded = isinstance(df.schema["text"].dataType, ArrayType)
    content = array_compact("text") if is_encoded else col("text")
    return df.withColumn("text", content).mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write the sequences as Parquet and read them back. ``path`` must not already exist."""
    sequences.write.parquet(path, compression="zstd")
    return sequences.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def as_matrix(rows: Iterable[bytes], length: int = SEQUENCE_LENGTH) -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` values into a matrix for training."""
    rows = list(rows)
    itemsize = len(rows[0]) // length if rows else 2
    return np.frombuffer(b"".join(rows), f"<u{itemsize}").reshape(len(rows), length)


def _iter_segments(
    batches: Iterator[pa.RecordBatch],
    tokenizer: ByteTokenizer,
    eos_id: int,
    length: int,
) -> Iterator[DocumentSegment]:
    for batch in batches:
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
            content = text.as_py() or ""
            encoded = (
                tokenizer.encode(content)
                if isinstance(content, str)
                else array("I", content)
            )
            encoded.append(eos_id)
            token_ids = np.array(encoded, tokenizer.id_type)
            for offset in range(0, len(token_ids), length):
                yield DocumentSegment(
                    doc_id, offset, token_ids[offset : offset + length]
                )


def _buffer_segments(
    segments: Iterator[DocumentSegment], pool_tokens: int
) -> Iterator[list[DocumentSegment]]:
    buffer, buffered_tokens = [], 0
    for segment in segments:
        buffer.append(segment)
        if (
            buffered_tokens := buffered_tokens + len(segment.ids) + _SEGMENT_OVERHEAD
        ) >= pool_tokens:
            yield buffer
            buffer, buffered_tokens = [], 0
    yield buffer


def _build_sequence(segments: list[DocumentSegment], length: int, pad_id: int) -> tuple:
    """Build one sequence's values for the ``SEQUENCE_SCHEMA`` columns from ``n_tokens`` onward."""
    doc_ids, doc_offsets, token_arrays = zip(*segments)
    cu_seqlens = offsets(list(map(len, token_arrays))).tolist()
    input_ids = np.full(length, pad_id, token_arrays[0].dtype)
    position_ids = np.zeros(length, id_type(length))
    for tokens, start, stop in zip(token_arrays, cu_seqlens, cu_seqlens[1:]):
        input_ids[start:stop], position_ids[start:stop] = tokens, np.arange(len(tokens))
    return (
        cu_seqlens[-1],
        input_ids.tobytes(),
        position_ids.tobytes(),
        cu_seqlens,
        doc_ids,
        doc_offsets,
    )
