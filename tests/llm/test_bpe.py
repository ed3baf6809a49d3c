"""Test chunked BPE encoding against the tokenizers library, using synthetic fuzz inputs."""

import os
import random
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.bpe import (
    append_with_boundary_repair,
    decode_documents,
    encode_documents,
)
from riskloom.llm.chunking import MAX_CHARS, MIN_CHARS, content_chunks
from riskloom.llm.tokenizer import ByteTokenizer, broadcast_vocabulary
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    text,
    with_conflicting_columns,
)
from tests.results import collect_dicts

# Fragments whose tokenization depends on chunk boundaries or adjacent text.
EDGE_CASE_FRAGMENTS = [
    *(
        "'",
        "'s",
        "'ll",
        "l",
        "re",
        "!",
        ".",
        "=",
        "-",
        "0",
        "12",
        "a",
        "the",
        "ing",
        " the",
    ),
    *(" ", "  ", "\n", "\n\n", "\t", "\u3000", "\xa0", "\x1c", "\x85", "\x00"),
    *("é", "e\u0301", "語", "🙂", "<|endoftext|>", "<|", "endoftext", "|>"),
]


def generate_fuzz_text(rng, num_fragments):
    fragments = rng.choices(
        rng.sample(EDGE_CASE_FRAGMENTS, rng.randint(1, 12)), k=num_fragments
    )
    return "".join(
        fragment * rng.choice([1, 1, 1, 1, 2, 3, 40]) for fragment in fragments
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return ByteTokenizer(broadcast_vocabulary(spark))


def test_boundary_repair_matches_library_for_random_splits(
    tokenizer, library_tokenizer
):
    rng = random.Random(0)
    for _ in range(1_500):
        full_text = generate_fuzz_text(rng, 60)
        ids = array("I")
        boundaries = sorted(rng.choices(range(len(full_text)), k=rng.randint(1, 6)))
        for start, stop in zip([0, *boundaries], [*boundaries, None]):
            append_with_boundary_repair(
                ids, tokenizer.encode(full_text[start:stop]), tokenizer
            )
        assert list(ids) == library_tokenizer.encode(full_text).ids


@settings(deadline=None, database=None)
@given(st.text())
def test_encoding_matches_library_for_arbitrary_text(
    tokenizer, library_tokenizer, content
):
    assert list(tokenizer.encode(content)) == library_tokenizer.encode(content).ids


def test_chunks_are_size_bounded_and_shift_resistant():
    passage = text(0, 2_000)
    for content in ("", "short", passage, "a" * 10_000, "\x00" * 1_000):
        chunks = content_chunks(content)
        assert "".join(chunks) == content and all(
            0 < len(chunk) <= MAX_CHARS for chunk in chunks
        )
        assert all(len(chunk) >= MIN_CHARS for chunk in chunks[:-1])
    original_chunks = content_chunks(passage)
    shifted_chunks = content_chunks(f"{text(1, 77)} {passage} and more")
    assert (
        len(set(original_chunks) - set(shifted_chunks)) <= 3 < len(original_chunks) / 5
    )


@pytest.mark.parametrize(
    ("limit", "reuse"), [(0, (0, 0)), (4_000, (0.01, 0.6)), (10**7, (0.6, 1))]
)
def test_token_ids_are_independent_of_chunk_reuse(
    documents, library_tokenizer, limit, reuse
):
    rng = random.Random(1)
    passages = [text(0, 900), *(generate_fuzz_text(rng, 300) for _ in range(5))]
    texts = [
        generate_fuzz_text(rng, 9) + rng.choice(passages) + text(n, 20)
        for n in range(80)
    ]

    rows = collect_dicts(
        encode_documents(documents(enumerate(texts)), max_shared_bytes=limit)
    )

    assert [row["token_ids"] for row in rows] == [
        library_tokenizer.encode(t).ids for t in texts
    ]
    assert (
        reuse[0]
        <= sum(row["reused_chars"] for row in rows) / sum(map(len, texts))
        <= reuse[1]
    )


def test_edge_case_rows_round_trip(documents, library_tokenizer):
    edge_cases = [(1, None), (2, ""), *[(None, text(2, 99))] * 2, (3, text(3, 60_000))]
    edge_cases += [(4, " " * 150_000 + "x"), (5, "ab" * 40_000)]
    docs_df = with_conflicting_columns(documents(edge_cases)).selectExpr(
        "*", "'own' AS n_tokens"
    )

    rows = collect_dicts(encode_documents(docs_df, decode=True))

    assert_conflicting_columns_preserved(rows)
    for (doc_id, content), row in zip(edge_cases, rows, strict=True):
        ids = library_tokenizer.encode(content or "").ids
        assert (row["doc_id"], row["token_ids"], row["n_tokens"]) == (
            doc_id,
            ids,
            len(ids),
        )
        assert row["decoded"] == (content or "")
    assert encode_documents(documents([])).count() == 0


def test_encodes_very_long_whitespace_run(tokenizer):
    assert tokenizer.encode("\t" * 1_100_000) == tokenizer.encode("\t") * 1_100_000


def test_decoding_stored_ids_matches_library(table, library_tokenizer):
    rng = random.Random(2)
    sequences = [
        rng.choices([*range(256), 1_000, 50_256, 60_000], k=30) for _ in range(200)
    ]
    tokens_df = table(
        [(ids,) for ids in [*sequences, None, [None, -1, 64]]], "token_ids array<int>"
    )
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
    ]
    assert [row["decoded"] for row in collect_dicts(decode_documents(tokens_df))] == [
        *expected,
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_vocabulary(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
