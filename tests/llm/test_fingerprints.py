"""Test paragraph fingerprint comparison against Python set differences."""

import pytest
import xxhash

from riskloom.llm.fingerprints import (
    NUM_SUBTABLES,
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.results import collect_dicts

PAIRS_SCHEMA = "old string, new string"


def lines(start, stop):
    return "\n".join(f"paragraph {n}" for n in range(start, stop))


def compute_hashes(text):
    paragraphs = {line.strip() for line in (text or "").split("\n")} - {""}
    digests = (xxhash.xxh64_digest(paragraph.encode(), 42) for paragraph in paragraphs)
    return {int.from_bytes(digest, signed=True) for digest in digests}


def test_peeling_recovers_exact_paragraph_diff(table):
    pairs = [
        *((lines(0, 3 * size), lines(size, 4 * size)) for size in (*range(1, 30), 400)),
        (lines(0, 20_000), lines(1, 20_002)),
        ("a\n\n  b \r\na", "b\na"),
        ("é" * 1_000_000, "é" * 999_999),
        *[("x", None)] * 2,
        (None, " \n"),
    ]
    rows = collect_dicts(
        compare_versions(
            with_conflicting_columns(table(pairs, PAIRS_SCHEMA)), "old", "new"
        )
    )

    assert [(row["old"], row["new"]) for row in rows] == pairs
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        old = compute_hashes(row["old"])
        new = compute_hashes(row["new"])
        assert (row["removed"], row["added"]) == (sorted(old - new), sorted(new - old))
        assert row["likeness"] == pytest.approx(
            len(old & new) / len(old | new) if old else 1
        )
        assert (row["old_fingerprint"] == row["new_fingerprint"]) == (old == new)
        assert row["old_fingerprint"].count(" ") <= NUM_SUBTABLES * DEFAULT_WIDTH
    widths = {len(compute_hashes(row["old"])): row["width"] for row in rows}
    assert widths[20_000] == DEFAULT_WIDTH and widths[1_200] * NUM_SUBTABLES > 800


def test_stored_fingerprints_recover_diff_unless_too_large(table):
    pairs_df = table(
        [(lines(0, 500), lines(2, 501)), (lines(0, 99), lines(99, 200))], PAIRS_SCHEMA
    )
    fingerprints_df = pairs_df.select(
        fingerprint("old").alias("old"), fingerprint("new").alias("new")
    )
    (old, new), large_diff_pair = (
        tuple(row.values()) for row in collect_dicts(fingerprints_df)
    )
    cases_df = table(
        [(old, new), large_diff_pair, (old, None), ("16:0", "64:0")], PAIRS_SCHEMA
    )

    rows = cases_df.select(compare_fingerprints("old", "new").alias("found")).collect()

    small_diff, *other_diffs = (row["found"] for row in rows)
    assert small_diff["removed"] == sorted(compute_hashes(lines(0, 2)))
    assert small_diff["added"] == sorted(compute_hashes(lines(500, 501)))
    assert small_diff["likeness"] == pytest.approx(498 / 501)
    assert other_diffs == [None] * 3


def test_empty_input_returns_no_rows(table):
    assert compare_versions(table([], PAIRS_SCHEMA), "old", "new").count() == 0
