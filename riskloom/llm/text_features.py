"""Feature hashing of full texts for the quality classifier."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.batches import (
    TokenizedTexts,
    hash_strings,
    encode_non_empty_tokens,
    mix64,
    split_words,
)

# Word shapes preserve punctuation and collapse each run of letters or digits to one symbol.
_WORD_SHAPE_SYMBOLS = {r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0"}
_NUM_BINS = 10
_BIN_FEATURE_VALUE = 0.4


class SparseFeatures(NamedTuple):
    """Sparse matrix in COO format with one row per text. Duplicate entries are summed."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, row_count: int) -> np.ndarray:
        return np.bincount(self.rows, weights[self.buckets] * self.values, row_count)


def extract_hashed_features(texts: pa.Array, buckets: int) -> SparseFeatures:
    """Extract hashed features for words, word-shape bigrams, and binned length and repetition.

    Words and shapes are weighted by the square root of their relative frequency, which normalizes
    for text length.
    """
    words = split_words(texts)
    lines = encode_non_empty_tokens(pc.split_pattern(texts, "\n"))
    hashes = words.hashes()
    word_counts = np.maximum(np.bincount(words.owners, minlength=len(texts)), 1)

    feature_groups = []
    for terms in (hashes, _hash_bigrams(_hash_word_shapes(words), words.owners)):
        rows, bucket_ids, counts = _count_by_bucket(words.owners, terms, buckets)
        feature_groups.append((rows, bucket_ids, np.sqrt(counts / word_counts[rows])))

    metrics = (
        np.log2(word_counts),
        _NUM_BINS * _distinct_term_ratio(words.owners, hashes, len(texts)),
        _NUM_BINS
        * _distinct_term_ratio(
            words.owners, _hash_bigrams(hashes, words.owners), len(texts)
        ),
        _NUM_BINS
        * _distinct_term_ratio(
            lines.owners, lines.entries.astype(np.uint64), len(texts)
        ),
    )
    for index, metric in enumerate(metrics):
        bin_hashes = mix64(
            (metric.astype(np.int64) * len(metrics) + index).astype(np.uint64)
        )
        bucket_ids = (bin_hashes % np.uint64(buckets)).astype(np.int64)
        feature_groups.append(
            (np.arange(len(texts)), bucket_ids, np.full(len(texts), _BIN_FEATURE_VALUE))
        )
    return SparseFeatures(*map(np.concatenate, zip(*feature_groups)))


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    shapes = words.vocabulary
    shape_ids = np.arange(len(shapes))
    for pattern, symbol in _WORD_SHAPE_SYMBOLS.items():
        encoded = pc.replace_substring_regex(
            shapes, pattern, symbol
        ).dictionary_encode()
        shapes = encoded.dictionary
        shape_ids = encoded.indices.to_numpy()[shape_ids]
    return hash_strings(shapes)[shape_ids][words.entries]


def _hash_bigrams(terms: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Hash each term together with the preceding term in the same text."""
    previous = np.where(
        np.diff(text_ids, prepend=-1) == 0, np.roll(terms, 1), np.uint64(0)
    )
    return mix64(previous) + terms


def _count_by_bucket(
    text_ids: np.ndarray, terms: np.ndarray, buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, bucket index and term count of each non-empty (text, bucket) pair."""
    keys = text_ids * buckets + (terms % np.uint64(buckets)).astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    return *np.divmod(keys, buckets), counts


def _distinct_term_ratio(
    text_ids: np.ndarray, terms: np.ndarray, text_count: int
) -> np.ndarray:
    num_distinct = np.bincount(
        _count_by_bucket(text_ids, terms, 1 << 32)[0], minlength=text_count
    )
    return num_distinct / np.maximum(np.bincount(text_ids, minlength=text_count), 1)
