"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a
text's paragraph digests. Each digest is inserted into one cell in each of three subtables.
Subtracting two tables cancels all shared paragraphs, regardless of their number. A pure cell (one
holding a single digest) can be decoded, and removing its digest exposes further pure cells. If
this peeling stalls, the comparison is retried with larger tables.

A paragraph is a line stripped of surrounding whitespace; blank lines, duplicates and order are
ignored. Tables are stored sparsely. All logic uses built-in per-row expressions, so there are no
shuffles or Python UDFs, and the cost is about ``n log n`` for ``n`` paragraphs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskloom.llm.columns import (
    bind,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from riskloom.operators.sizing import with_pushdown_barrier

NUM_SUBTABLES = 3
# Cells per subtable. Three subtables of 16 cells can decode about 25 differing paragraphs.
DEFAULT_WIDTH = 16
WIDTH_GROWTH_FACTOR = 4
# The last attempt uses over a billion times as many cells as the first, enough for any text.
MAX_ATTEMPTS = 16
PEELING_PASSES = 24

_CELL_FIELDS = ("place", "count", "digests", "checks")
_NUMBERS = "array<bigint>"


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Serialize the text's IBLT to a bounded-length string. Null text is treated as empty."""
    return bind(
        _encode_version(text, width),
        lambda version: _serialize_fingerprint(version, width),
    )


def paragraph_digest(paragraph: Column) -> Column:
    """Return the hash that identifies a paragraph in comparison results."""
    return xxhash64(paragraph)


def compare_versions(
    pairs: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Fingerprint the two texts in each row and compute their paragraph-level diff.

    Adds ``old_fingerprint``, ``new_fingerprint``, the sorted digests of the ``removed`` and
    ``added`` paragraphs, the ``width`` at which peeling succeeded, and ``likeness``, the Jaccard
    similarity of the paragraph sets. Null text is treated as empty, and two texts without
    paragraphs have similarity 1. Returns one row per input row, including duplicates.
    """
    old = unique_column_name(pairs, "old")
    new = unique_column_name(pairs, "new")
    df = with_pushdown_barrier(pairs, old, _encode_version(old_col, width))
    df = with_pushdown_barrier(df, new, _encode_version(new_col, width))
    df = df.withColumns(
        {
            "old_fingerprint": _serialize_fingerprint(col(old), width),
            "new_fingerprint": _serialize_fingerprint(col(new), width),
        }
    )
    return with_struct_fields(df, _diff_versions(col(old), col(new), width)).drop(
        old, new
    )


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Compute ``removed``, ``added``, ``width`` and ``likeness`` from two stored fingerprints.

    Returns a null struct if either fingerprint is null, their widths differ, or they are too small
    to decode the difference. The texts must then be fingerprinted again with a larger width.
    """

    def compare(parsed: Column) -> Column:
        left, right = parsed[0], parsed[1]
        diff = _subtract_and_peel(
            left["cells"], right["cells"], left["width"], left["paragraphs"]
        )
        return when(left["width"] == right["width"], diff)

    return bind(transform(array(old, new), _parse_fingerprint), compare)


def _encode_version(text: Column | str, width: int) -> Column:
    lines = transform(
        split(text_or_empty(text), "\n"), lambda line: btrim(line, lit(" \t\r\f\v"))
    )
    digests = transform(F.filter(lines, lambda line: line != ""), paragraph_digest)
    return bind(
        array_distinct(digests),
        lambda distinct: struct(
            distinct.alias("digests"), _build_iblt(distinct, lit(width)).alias("cells")
        ),
    )


def _diff_versions(old: Column, new: Column, width: int) -> Column:
    """Decode the diff from the fingerprints' tables, retrying with wider tables on failure."""
    num_paragraphs = size(old["digests"])

    def retry(diff: Column, retry_width: Column) -> Column:
        tables = (
            _build_iblt(version["digests"], retry_width) for version in (old, new)
        )
        return coalesce(diff, _subtract_and_peel(*tables, retry_width, num_paragraphs))

    first_attempt = _subtract_and_peel(
        old["cells"], new["cells"], lit(width).cast("bigint"), num_paragraphs
    )
    widths = lit(
        [width * WIDTH_GROWTH_FACTOR**attempt for attempt in range(1, MAX_ATTEMPTS)]
    ).cast(_NUMBERS)
    return aggregate(widths, first_attempt, retry)


def _subtract_and_peel(
    old: Column, new: Column, width: Column, num_old_paragraphs: Column
) -> Column:
    """Subtract two IBLTs and peel the difference. Return null if any cells remain undecoded."""

    def build_state(*values: Column) -> Column:
        return struct(*map(_alias, values, ("cells", "removed", "added", "stuck")))

    def peel(state: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            updates = concat(
                _cell_updates(pure_digests[0], -1, width),
                _cell_updates(pure_digests[1], 1, width),
            )
            return build_state(
                _sum_cells(concat(state["cells"], updates)),
                concat(state["removed"], pure_digests[0]),
                concat(state["added"], pure_digests[1]),
                size(flatten(pure_digests)) == 0,
            )

        return bind(
            array(*(_pure_cell_digests(state["cells"], sign) for sign in (1, -1))),
            remove_digests,
        )

    def peel_unless_done(state: Column, _: Column) -> Column:
        done = state["stuck"] | (size(state["cells"]) == 0)
        return when(done, state).otherwise(peel(state))

    def finalize(state: Column) -> Column:
        num_shared = num_old_paragraphs - size(state["removed"])
        similarity = try_divide(num_shared, num_old_paragraphs + size(state["added"]))
        diff = struct(
            sort_array(state["removed"]).alias("removed"),
            sort_array(state["added"]).alias("added"),
            width.alias("width"),
            coalesce(similarity, lit(1.0)).alias("likeness"),
        )
        return when(size(state["cells"]) == 0, diff)

    negated = transform(new, lambda cell: cell.withField("count", -cell["count"]))
    empty_array = array().cast(_NUMBERS)
    initial_state = build_state(
        _sum_cells(concat(old, negated)), empty_array, empty_array, lit(False)
    )
    return aggregate(
        array_repeat(lit(0), PEELING_PASSES), initial_state, peel_unless_done, finalize
    )


def _build_iblt(digests: Column, width: Column) -> Column:
    return _sum_cells(_cell_updates(digests, 1, width))


def _alias(value: Column, name: str) -> Column:
    return value.alias(name)


def _build_cell(*values: Column) -> Column:
    return struct(
        *map(_alias, (value.cast("bigint") for value in values), _CELL_FIELDS)
    )


def _checksum(digest: Column) -> Column:
    """Return a secondary hash that distinguishes a single digest from the XOR of several."""
    return xxhash64(digest)


def _cell_updates(digests: Column, count: int, width: Column) -> Column:
    """Return the cell updates for inserting (``count`` 1) or deleting (-1) the digests."""

    def build_updates(digest: Column) -> Column:
        indices = (
            pmod(xxhash64(digest, lit(subtable)), width) * NUM_SUBTABLES + subtable
            for subtable in range(NUM_SUBTABLES)
        )
        return array(
            *(
                _build_cell(index, lit(count), digest, _checksum(digest))
                for index in indices
            )
        )

    return flatten(transform(digests, build_updates))


def _sum_cells(entries: Column) -> Column:
    """Aggregate entries into one cell per index, sorted by index, dropping cells that cancel out."""

    def merge_cells(acc: Column, cell: Column) -> Column:
        xor_sums = (acc[name].bitwiseXOR(cell[name]) for name in ("digests", "checks"))
        return _build_cell(acc["place"], acc["count"] + cell["count"], *xor_sums)

    def sum_by_index(sorted_entries: Column) -> Column:
        def get_run_end(cell: Column, index: Column) -> Column:
            return when(
                ~cell["place"].eqNullSafe(get(sorted_entries, index + 1)["place"]),
                index + 1,
            )

        def sum_runs(run_ends: Column) -> Column:
            def sum_run(end: Column, run_index: Column) -> Column:
                start = coalesce(get(run_ends, run_index - 1), lit(0))
                preceding = F.slice(sorted_entries, start + 1, end - start - 1)
                return aggregate(preceding, get(sorted_entries, end - 1), merge_cells)

            return transform(run_ends, sum_run)

        return bind(
            F.filter(transform(sorted_entries, get_run_end), isnotnull), sum_runs
        )

    cells = bind(sort_array(entries), sum_by_index)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["digests"] != 0))


def _pure_cell_digests(cells: Column, count: int) -> Column:
    def is_pure(cell: Column) -> Column:
        return (cell["count"] == count) & (cell["checks"] == _checksum(cell["digests"]))

    return array_distinct(F.filter(cells, is_pure)["digests"])


def _serialize_fingerprint(version: Column, width: int) -> Column:
    """Format as ``width:paragraphs``, then `` place:count:digests:checks`` per non-empty cell."""
    header = concat_ws(":", lit(width), size(version["digests"]))
    cells = transform(
        version["cells"],
        lambda cell: concat_ws(":", *(cell[name] for name in _CELL_FIELDS)),
    )
    return concat_ws(" ", header, cells)


def _parse_fingerprint(text: Column) -> Column:
    def parse_parts(parts: Column) -> Column:
        cells = transform(
            F.slice(parts, 2, size(parts)),
            lambda part: _build_cell(
                *(part[index] for index in range(len(_CELL_FIELDS)))
            ),
        )
        header = parts[0]
        return struct(
            header[0].alias("width"),
            header[1].alias("paragraphs"),
            cells.alias("cells"),
        )

    numbers = transform(split(text, " "), lambda part: split(part, ":").cast(_NUMBERS))
    return bind(numbers, parse_parts)
