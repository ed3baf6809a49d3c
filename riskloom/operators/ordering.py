"""Row numbers and previous values for window partitions too large for one task.

A window function sends each of its partitions to a single task, which fails for a global ordering
or a skewed key, such as a client with a third of the rows. This module range-partitions the rows
into slices of similar size using sampled boundaries. The window runs within each slice, and one
value per slice carries state across the boundaries. The boundaries are literals in the query plan,
so a task retried after executor loss produces the same rows. A tiny input uses a single slice.
"""

import math
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    count,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from riskloom.functions.literals import array_literal
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.sizing import with_pushdown_barrier, is_tiny, parallelism
from riskloom.sources.workspace import materialize

MIN_SLICE_ROWS = 5_000
SAMPLES_PER_SLICE = 100
MAX_SAMPLES = 500_000


def descending(name: str) -> Column:
    """Return an ascending sort key that puts the integer column ``name`` in descending order."""
    return bitwise_not(name)


class OrderedRows:
    """Window operations in ascending ``order_by`` order, global or partitioned by ``within``.

    The sort key must be unique within a group. The key columns are read several times, so
    materialize inputs that are expensive to compute.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        within: str | None = None,
    ):
        self._group = F.col(within) if within else lit(0)
        sort_cols = [F.col(col) if isinstance(col, str) else col for col in order_by]
        self._window = Window.partitionBy(self._group, "_slice").orderBy(*sort_cols)

        key_fields = (col.alias(f"by{i}") for i, col in enumerate(sort_cols))
        keyed_df = rows.withColumn(
            "_key", struct(self._group.alias("group"), *key_fields)
        )
        keys_df = keyed_df.select("_key.*")
        min_key = dict.fromkeys(keys_df.columns)
        self._starts = [
            min_key,
            *([] if is_tiny(rows) else _sample_range_boundaries(keys_df)),
        ]
        self._start_keys = array_literal(self._starts, keys_df.schema)
        self._rows = self._with_slice(keyed_df)

    def row_number(self) -> Column:
        """Return the one-based row number within the group, for use in ``with_columns``."""
        return self.row_number_and_previous()[0]

    def previous(self, name: str) -> Column:
        """Return the last non-null ``name`` in the group's preceding rows, for ``with_columns``."""
        return self.row_number_and_previous(name)[1]

    def row_number_and_previous(self, *names: str) -> list[Column]:
        """Compute ``row_number`` and each named column's ``previous`` value in a single pass."""
        last_values = (
            max_by(name, when(isnotnull(name), F.col("_key"))) for name in names
        )
        row_offset, *carried_values = self._carried(
            (count("*"), lambda acc, x: (acc or 0) + x),
            *((value, lambda acc, x: acc if x is None else x) for value in last_values),
        )
        preceding_window = self._window.rowsBetween(Window.unboundedPreceding, -1)
        previous_in_slice = (
            last(name, ignorenulls=True).over(preceding_window) for name in names
        )
        row_number = F.row_number().over(self._window).cast("bigint") + zeroifnull(
            row_offset
        )
        return [row_number, *map(coalesce, previous_in_slice, carried_values)]

    def with_columns(self, **columns: Column) -> DataFrame:
        """Return the rows with the given columns added, at the cost of one shuffle."""
        rows = self._rows.drop("_key")
        if len(self._starts) > 1:
            rows = rows.repartitionById(len(self._starts), "_slice")
        return rows.withColumns(columns).drop("_slice")

    def _with_slice(self, keyed_df: DataFrame) -> DataFrame:
        """Add ``_slice`` by binary search for the last boundary at or below the row's key."""
        rows = keyed_df.withColumn("_slice", lit(-1))
        for bit in reversed(range(len(self._starts).bit_length())):
            candidate = F.col("_slice") + (1 << bit)
            can_advance = get(self._start_keys, candidate) <= F.col("_key")
            rows = rows.withColumn(
                "_slice", when(can_advance, candidate).otherwise(F.col("_slice"))
            )
        return with_pushdown_barrier(rows, "_slice", F.col("_slice"))

    def _starts_in_own_group(self, slice_id: Column) -> Column:
        return self._group.eqNullSafe(get(self._start_keys, slice_id)["group"])

    def _carried(
        self, *aggregates: tuple[Column, Callable[[Any, Any], Any]]
    ) -> list[Column]:
        """Compute each aggregate over the current group's rows in preceding slices.

        Each aggregate is paired with a function that combines its values for two slices. Only the
        group in which a slice starts can have rows in preceding slices, so one value per slice is
        enough regardless of the number of groups.
        """
        if len(self._starts) == 1:
            return [lit(None)] * len(aggregates)
        boundary_groups_df = self._rows.filter(
            self._starts_in_own_group(F.col("_slice") + 1)
        )
        partials_df = boundary_groups_df.groupBy("_slice").agg(
            *(expr for expr, _ in aggregates)
        )
        by_slice = {row[0]: row for row in partials_df.collect()}
        columns = []
        for agg_index, (_, combine) in enumerate(aggregates, 1):
            by_group, carried_values = {}, [None]
            for slice_id, group in enumerate(
                start["group"] for start in self._starts[1:]
            ):
                if slice_id in by_slice:
                    by_group[group] = combine(
                        by_group.get(group), by_slice[slice_id][agg_index]
                    )
                carried_values.append(by_group.get(group))
            value = get(
                array_literal(carried_values, partials_df.schema[agg_index].dataType),
                "_slice",
            )
            columns.append(when(self._starts_in_own_group(F.col("_slice")), value))
        return columns


def with_row_number(
    rows: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    within: str | None = None,
    start: int = 1,
) -> DataFrame:
    """Number the rows consecutively from ``start``; see ``OrderedRows`` for the arguments."""
    ordered = OrderedRows(rows, order_by, within)
    return ordered.with_columns(**{name: ordered.row_number() + (start - 1)})


def with_unique_id(parquet_df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Assign unique IDs from ``start`` to the rows of one Parquet directory without shuffling them.

    IDs are derived from each row's index in its file, so they are stable across task retries.
    Rows that were filtered out leave gaps.
    """
    indexed_df = parquet_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place"
    )
    if len(parquet_df.inputFiles()) <= 1:
        return indexed_df.withColumn(name, F.col("_place") + start).drop(
            "_file", "_place"
        )
    sizes_df = indexed_df.groupBy("_file").agg((F.max("_place") + 1).alias("size"))
    first_id = F.sum("size").over(Window.orderBy("_file")) - F.col("size") + start
    offsets_df = materialize(sizes_df.select("_file", first_id.alias("_first")))
    return (
        indexed_df.join(broadcast_if_small(offsets_df), "_file")
        .withColumn(name, F.col("_first") + F.col("_place"))
        .drop("_file", "_place", "_first")
    )


def _sample_range_boundaries(keys_df: DataFrame) -> list[dict]:
    """Sample boundaries for evenly sized slices. They affect load balance, never the result."""
    num_rows = keys_df.count()
    num_slices = min(
        math.ceil(num_rows / MIN_SLICE_ROWS), parallelism(keys_df.sparkSession)
    )
    if num_slices < 2:
        return []
    sample_size = min(num_slices * SAMPLES_PER_SLICE, MAX_SAMPLES, num_rows)
    sample = keys_df.sample(sample_size / num_rows, seed=0).collect()
    sample.sort(key=lambda key: [(field is not None, field) for field in key])
    step = math.ceil(len(sample) / num_slices) or 1
    return [key.asDict() for key in sample[step::step]]
