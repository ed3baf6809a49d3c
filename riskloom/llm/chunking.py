"""Content-defined chunking, so a passage produces the same chunks regardless of its position."""

import numpy as np

HASH_WINDOW_SIZE = 16
MIN_CHARS = 64
MEAN_BOUNDARY_GAP = 256
MAX_CHARS = 2_048

_HASH_MULTIPLIER = 0x9E3779B1


def content_chunks(text: str) -> list[str]:
    """Split text losslessly where a rolling hash of ``HASH_WINDOW_SIZE`` characters is low.

    Candidate boundaries occur every ``MEAN_BOUNDARY_GAP`` characters on average. Chunks have at
    most ``MAX_CHARS`` characters and, except for the last, at least ``MIN_CHARS``.
    """
    hashes = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    span = 1
    while span < HASH_WINDOW_SIZE:
        # Combine the polynomial hashes of two adjacent spans to hash a span twice as long.
        hashes[span:] += hashes[:-span] * np.uint32(
            pow(_HASH_MULTIPLIER, span, 1 << 32)
        )
        span *= 2

    chunks, start = [], 0
    for end in [
        *(np.flatnonzero(hashes < (1 << 32) // MEAN_BOUNDARY_GAP) + 1).tolist(),
        len(text),
    ]:
        while end - start >= MIN_CHARS:
            chunks.append(text[start : min(end, start + MAX_CHARS)])
            start += len(chunks[-1])
    return [*chunks, text[start:]] if start < len(text) else chunks
