"""Helpers for collecting and comparing DataFrame results."""

import math


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key):
    """Collect rows into a dict indexed by the key column, asserting that the key is unique."""
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def values(df, *columns):
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = _to_sorted_tuples(collect_dicts(df.select(*columns)))
    return rows if len(columns) > 1 else [value for (value,) in rows]


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match, ignoring row order and float rounding error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if actual:
        assert list(actual[0]) == list(
            expected[0]
        ), f"{list(actual[0])} != {list(expected[0])}"
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_sorted_tuples(rows):
    def sort_key(row):
        return [
            (v is not None, round(v, 5) if isinstance(v, float) else v) for v in row
        ]

    return sorted((tuple(row.values()) for row in rows), key=sort_key)


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
