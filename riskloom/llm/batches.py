"""Helpers for processing whole texts on executors in size-bounded Arrow and NumPy batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.columns import text_or_empty, with_struct_fields

# Intermediate arrays use roughly 50 times as much memory as the input text.
TARGET_SLICE_BYTES = 1 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Tokens in order, with their vocabulary index (``entries``) and text index (``owners``)."""

    vocabulary: pa.Array
    entries: np.ndarray
    owners: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.entries]


def with_text_columns(
    docs: DataFrame,
    text_col: str,
    ddl: str,
    compute: Callable[[Iterator[pa.Array]], Iterable[Sequence]],
) -> DataFrame:
    """Add the columns declared in ``ddl``; ``compute`` yields their values per slice of texts.

    Only the text column is sent to Python, with nulls replaced by empty strings.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = arrow_schema(ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(
            text_slice for texts in batches for text_slice in _iter_slices(texts)
        ):
            yield record_batch(columns, schema).to_struct_array()

    return with_struct_fields(docs, compute_udf(text_or_empty(text_col)))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a limit.

    Spark's default batches hold tens of megabytes of text, and each task keeps several off-heap
    copies.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, TARGET_SLICE_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    """Split the values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(offsets(lengths).astype(np.int32), values)


def offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    return encode_non_empty_tokens(pc.ascii_split_whitespace(texts))


def encode_non_empty_tokens(token_lists: pa.ListArray) -> TokenizedTexts:
    tokens = token_lists.flatten()
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(non_empty)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over consecutive slices of about ``TARGET_SLICE_BYTES``, never splitting a text."""
    byte_offsets = offsets(pc.binary_length(texts).to_numpy())[:-1]
    _, start_indices, counts = np.unique(
        byte_offsets // TARGET_SLICE_BYTES, return_index=True, return_counts=True
    )
    return map(texts.slice, start_indices, counts)
