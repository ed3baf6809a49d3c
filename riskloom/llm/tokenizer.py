"""Byte-level BPE tokenizer loaded from a ``tokenizers`` file, for use on executors.

Merging is delegated to ``tiktoken``, which produces the same ids ten times faster, provided each
token's id is also its merge rank.
"""

import itertools
import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskloom.sources.files import FileSystemClient

DEFAULT_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenization pattern. Bytes are only merged within a match.
SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# Much longer whitespace runs cause a stack overflow in tiktoken's regex engine.
_MAX_WHITE_SPACE_RUN = 100_000
_WHITE_SPACE_RUN = re.compile(r"\s{2,}")


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Read a tokenizer file and broadcast the data ``ByteTokenizer`` needs (a few megabytes).

    ``path`` defaults to ``DEFAULT_FILE`` in the local directory set by ``TOKENIZER_DIR``. Raises
    ``ValueError`` if the tokenizer is not plain byte-level BPE.
    """
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_FILE}"
    )
    definition = FileSystemClient(spark).read_json(path)
    if not _is_plain_byte_bpe(definition):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    special_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    unicode_to_byte = _byte_unicode_mapping()
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in definition["model"]["vocab"].items()
        if token not in special_tokens
    }
    return spark.sparkContext.broadcast((ranks, special_tokens, json.dumps(definition)))


class ByteTokenizer:
    """Byte-level BPE encoder and decoder. Special-token text is encoded as the special token."""

    def __init__(self, vocabulary: Broadcast):
        ranks, self.special, self._definition = vocabulary.value
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special,
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        id_to_token.update((rank, text.encode()) for text, rank in self.special.items())
        self.token_bytes = [
            id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)
        ]
        self._tokens = pa.array(self.token_bytes, pa.binary())
        self.id_type = id_type(len(self.token_bytes))

    def encode(self, text: str) -> array:
        if len(text) > _MAX_WHITE_SPACE_RUN and any(
            len(run[0]) > _MAX_WHITE_SPACE_RUN
            for run in _WHITE_SPACE_RUN.finditer(text)
        ):
            fallback_tokenizer = Tokenizer.from_str(self._definition)
            fallback_tokenizer.no_truncation()
            fallback_tokenizer.no_padding()
            return array(
                "I", fallback_tokenizer.encode(text, add_special_tokens=False).ids
            )
        ids = self._encoding.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        )
        return array("I", ids.tobytes())

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode id lists, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = id_lists.values
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_vocab, ids, None)).fill_null(b"")
        joined = pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, tokens), b"")
        return [data.decode(errors="replace") for data in joined.to_pylist()]


def id_type(num_ids: int) -> np.dtype:
    """Return the little-endian unsigned dtype used to store ids below ``num_ids``."""
    return np.dtype("<u2" if num_ids <= 1 << 16 else "<u4")


def _byte_unicode_mapping() -> dict[int, int]:
    """Map vocabulary code points from U+0100 up to bytes. Visible bytes represent themselves."""
    escaped_bytes = (
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    )
    return dict(zip(itertools.count(256), escaped_bytes))


def _is_plain_byte_bpe(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token.get(option)
            for token in definition["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return not any(unsupported_options) and merged_ids == sorted(set(merged_ids))
