"""Test sequence packing against a linear search and by round-tripping documents through files."""

import collections
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.packing import (
    END_OF_TEXT,
    as_matrix,
    best_fit_decreasing,
    pack_documents,
    write_packed,
)
from tests.llm.corpus import text, with_conflicting_columns
from tests.results import collect_dicts


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 70))
def test_best_fit_tree_search_matches_linear_search(data, length):
    sizes = data.draw(st.lists(st.integers(1, length), max_size=80))
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidates := [load for load in loads if load + size <= length]:
            loads[loads.index(max(candidates))] += size
        else:
            loads.append(size)

    sequences = best_fit_decreasing(sizes, length)

    assert sorted(itertools.chain(*sequences)) == list(range(len(sizes)))
    assert sorted(sum(sizes[i] for i in indices) for indices in sequences) == sorted(
        loads
    )


@pytest.mark.parametrize("pool_tokens", [5_000, 10**6])
def test_packed_files_round_trip_all_documents(
    documents, library_tokenizer, tmp_path, pool_tokens
):
    length = 64
    eot_id = library_tokenizer.token_to_id(END_OF_TEXT)
    docs = [(i, text(i, i % 45)) for i in range(300)]
    docs += [
        (300, None),
        (None, "🙂 no id"),
        (301, text(0, 30_000)),
        (302, " a" * 63),
        docs[40],
    ]
    input_df = with_conflicting_columns(documents(docs)).repartition(2)

    packed_df = pack_documents(input_df, length=length, pool_tokens=pool_tokens)
    rows = collect_dicts(write_packed(packed_df, str(tmp_path / "packed")))

    matrices = (
        as_matrix((r[key] for r in rows), length)
        for key in ("input_ids", "position_ids")
    )
    actual = collections.Counter()
    for row, ids, positions in zip(rows, *matrices, strict=True):
        boundaries = row["cu_seqlens"]
        n_tokens = row["n_tokens"]
        assert (boundaries[0], boundaries[-1]) == (0, n_tokens)
        assert all(ids[n_tokens:] == eot_id) and not positions[n_tokens:].any()
        sources = zip(row["doc_ids"], row["doc_offsets"])
        for source, (start, stop) in zip(
            sources, itertools.pairwise(boundaries), strict=True
        ):
            assert list(positions[start:stop]) == list(range(stop - start))
            actual[*source, *ids[start:stop].tolist()] += 1
    expected = collections.Counter()
    for doc_id, content in docs:
        token_ids = [*library_tokenizer.encode(content or "").ids, eot_id]
        for offset in range(0, len(token_ids), length):
            expected[doc_id, offset, *token_ids[offset : offset + length]] += 1
    assert actual == expected
    assert len({(row["shard"], row["sequence"]) for row in rows}) == len(rows)
    assert sum(row["n_tokens"] for row in rows) > 0.97 * length * len(rows)


def test_packs_pretokenized_input(table):
    df = table(
        [(1, [5, None, 6, 7, 8, 9]), (2, None)], "doc_id bigint, token_ids array<int>"
    )
    packed = collect_dicts(
        pack_documents(df.coalesce(1), length=4, text_col="token_ids")
    )
    ids = as_matrix((row["input_ids"] for row in packed), 4)
    assert ids.tolist() == [[5, 6, 7, 8], [9, 50_256, 50_256, 50_256]]
    assert [row["cu_seqlens"] for row in packed] == [[0, 4], [0, 2, 3]]


def test_empty_input_returns_no_sequences(documents, tmp_path):
    assert (
        write_packed(pack_documents(documents([])), str(tmp_path / "packed")).count()
        == 0
    )
