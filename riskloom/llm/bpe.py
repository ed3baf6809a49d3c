"""BPE encoding and decoding, with a cache so text shared between documents is encoded only once.

Texts are split into content-defined chunks, which are counted across the corpus. Repeated chunks
are encoded once and broadcast, up to a byte limit. Each document is then assembled from cached
token ids and the ids of its uncached text. Tokens can span chunk boundaries, so the text around
each boundary is re-encoded until it matches both sides. The result is identical to encoding the
whole text. Only chunk hashes and cached chunks are shuffled, never the documents.
"""

import itertools
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from riskloom.llm.batches import list_array, with_text_columns
from riskloom.llm.chunking import MIN_CHARS, content_chunks
from riskloom.llm.tokenizer import ByteTokenizer, broadcast_vocabulary
from riskloom.sources.workspace import materialize

MAX_SHARED_BYTES = 32 << 20

# A pre-tokenization boundary depends on at most three bytes on either side, so two encodings
# that match on four consecutive tokens are both correct at that position.
MIN_MATCHING_TOKENS = 4

# Chunks are ranked by capped frequency, then by hash bucket.
_MAX_RANKED_FREQUENCY = 256
_HASH_BUCKETS = 32


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    decode: bool = False,
    max_shared_bytes: int = MAX_SHARED_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``reused_chars``, plus ``decoded`` if ``decode`` is set.

    ``reused_chars`` counts the characters served from the chunk cache. If repeated chunks exceed
    ``max_shared_bytes``, the most frequent are cached and the rest are encoded inline, which
    produces the same ids. Null and empty texts have no tokens, and no text is truncated. Every
    input row, including duplicates, produces one output row.
    """
    spark = docs.sparkSession
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    texts = docs.select(col(text_col).alias("text"))
    cache = spark.sparkContext.broadcast(
        _build_chunk_cache(texts, vocabulary, max_shared_bytes)
    )

    def encode(slices: Iterator[pa.Array]) -> Iterator[list]:
        tokenizer = ByteTokenizer(vocabulary)
        for text_slice in slices:
            encoded = (
                _encode_with_cache(text, cache.value, tokenizer)
                for text in text_slice.to_pylist()
            )
            ids, reused_chars = zip(*encoded)
            lengths = list(map(len, ids))
            id_lists = list_array(np.frombuffer(b"".join(ids), np.int32), lengths)
            yield [
                id_lists,
                lengths,
                reused_chars,
                *([tokenizer.decode(id_lists)] if decode else []),
            ]

    ddl = "token_ids array<int>, n_tokens bigint, reused_chars bigint"
    return with_text_columns(
        docs, text_col, f"{ddl}, decoded string" if decode else ddl, encode
    )


def decode_documents(
    df: DataFrame, tokenizer_path: str | None = None, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a ``decoded`` column.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    bytes become U+FFFD.
    """
    vocabulary = broadcast_vocabulary(df.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = ByteTokenizer(vocabulary)
        for id_lists in batches:
            yield pa.array(tokenizer.decode(id_lists), pa.string())

    return df.withColumn("decoded", decode_udf(coalesce(ids_col, F.array())))


def append_with_boundary_repair(
    ids: array, next_ids: array, tokenizer: ByteTokenizer
) -> None:
    """Extend ``ids`` in place with ``next_ids``, as if their texts had been encoded together.

    A window of tokens around the boundary is re-encoded, doubling in size until each end either
    matches the original tokens or reaches the edge of the text.
    """
    token_bytes = tokenizer.token_bytes
    margin = MIN_MATCHING_TOKENS

    def starts_with_continuation_byte(token: int) -> bool:
        return token_bytes[token][0] & 0xC0 == 0x80

    # The boundary may fall inside a special token, which the window must cover completely.
    radius = 2 * margin + max(
        (len(text.encode()) for text in tokenizer.special), default=0
    )
    while ids and next_ids:
        start = max(len(ids) - radius, 0)
        stop = min(radius, len(next_ids))
        while starts_with_continuation_byte(ids[start]):
            start -= 1
        while stop < len(next_ids) and starts_with_continuation_byte(next_ids[stop]):
            stop += 1
        old_ids = ids[start:] + next_ids[:stop]
        new_ids = tokenizer.encode(
            b"".join(map(token_bytes.__getitem__, old_ids)).decode()
        )
        left_matches = start == 0 or new_ids[:margin] == old_ids[:margin]
        if left_matches and (
            stop == len(next_ids) or new_ids[-margin:] == old_ids[-margin:]
        ):
            ids[start:] = new_ids + next_ids[stop:]
            return
        radius *= 2
    ids.extend(next_ids)


def _chunk_key(chunk: str) -> bytes:
    return xxhash.xxh3_128_digest(chunk.encode())


def _encode_with_cache(
    text: str, cache: Mapping[bytes, bytes], tokenizer: ByteTokenizer
) -> tuple[array, int]:
    """Return a text's token ids and the number of characters served from the cache."""
    ids, reused_chars = array("I"), 0
    lookups = [(chunk, cache.get(_chunk_key(chunk))) for chunk in content_chunks(text)]
    for is_cache_miss, group in itertools.groupby(
        lookups, lambda lookup: lookup[1] is None
    ):
        if is_cache_miss:
            append_with_boundary_repair(
                ids, tokenizer.encode("".join(chunk for chunk, _ in group)), tokenizer
            )
            continue
        for chunk, cached_bytes in group:
            cached_ids = np.frombuffer(cached_bytes, tokenizer.id_type).astype(
                np.uint32
            )
            append_with_boundary_repair(
                ids, array("I", cached_ids.tobytes()), tokenizer
            )
            reused_chars += len(chunk)
    return ids, reused_chars


def _build_chunk_cache(
    texts: DataFrame, vocabulary: Broadcast, max_bytes: int
) -> dict[bytes, bytes]:
    """Map the keys of the most frequent repeated chunks to ids, for up to ``max_bytes`` of text."""

    def split_into_chunks(slices: Iterator[pa.Array]) -> Iterator[list]:
        for text_slice in slices:
            yield [list(map(content_chunks, text_slice.to_pylist()))]

    def encode(slices: Iterator[pa.Array]) -> Iterator[list]:
        tokenizer = ByteTokenizer(vocabulary)
        for text_slice in slices:
            chunk_texts = text_slice.to_pylist()
            ids = [
                np.array(tokenizer.encode(chunk), tokenizer.id_type)
                for chunk in chunk_texts
            ]
            yield [
                list(map(_chunk_key, chunk_texts)),
                [chunk_ids.tobytes() for chunk_ids in ids],
            ]

    chunks = (
        with_text_columns(texts, "text", "chunks array<string>", split_into_chunks)
        .select(explode("chunks").alias("chunk"))
        .withColumns({"hash": xxhash64("chunk"), "bytes": octet_length("chunk")})
        .filter(col("bytes") >= MIN_CHARS)
    )
    frequent_hashes = _select_frequent_chunks(chunks, max_bytes)
    distinct_chunks = (
        chunks.join(broadcast(frequent_hashes), "hash", "left_semi")
        .select("chunk")
        .distinct()
    )
    encoded_chunks = with_text_columns(
        distinct_chunks, "chunk", "key binary, ids binary", encode
    ).drop("chunk")
    return {
        bytes(key): bytes(ids)
        for key, ids in materialize(encoded_chunks).toLocalIterator()
    }


def _select_frequent_chunks(chunks: DataFrame, max_bytes: int) -> DataFrame:
    """Return at most ``max_bytes / MIN_CHARS`` hashes of the most frequent repeated chunks."""
    rank = least("count", lit(_MAX_RANKED_FREQUENCY)) * _HASH_BUCKETS + pmod(
        "hash", _HASH_BUCKETS
    )
    repeated = materialize(
        chunks.groupBy("hash", "bytes")
        .count()
        .filter("count > 1")
        .withColumn("rank", rank)
    )
    remaining_bytes, cutoff_rank = max_bytes, -1
    for rank_value, size in sorted(
        repeated.groupBy("rank").sum("bytes").collect(), reverse=True
    ):
        if (remaining_bytes := remaining_bytes - size) < 0:
            cutoff_rank = rank_value
            break
    return repeated.filter(col("rank") > cutoff_rank).select("hash")
