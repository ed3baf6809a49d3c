"""Overlapping training sets that can all be processed in a single pass over the data."""

import threading
from collections.abc import Callable, Hashable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import getbit, lit, when

# Bitmask column: bit n is set if the row belongs to the n-th training set.
SET_MASK_COLUMN = "sets"
MAX_SETS = 63


class Subsets(Sequence):
    """A sequence of subsets of one DataFrame, each defined by a filter condition."""

    def __init__(self, rows: DataFrame, conditions: Sequence[Column]):
        self.rows, self.conditions = rows, conditions
        self._prepared = {}
        self._preparing = threading.Lock()

    def __len__(self) -> int:
        return len(self.conditions)

    def __getitem__(self, index: int | slice) -> "DataFrame | Subsets":
        selected = self.conditions[index]
        return (
            Subsets(self.rows, selected)
            if isinstance(index, slice)
            else self.rows.filter(selected)
        )

    def once(self, prepare: Callable, *args: Hashable) -> Any:
        """Return ``prepare(self, *args)``, memoised so that all models share the result."""
        with self._preparing:
            if (prepare, args) not in self._prepared:
                self._prepared[prepare, args] = prepare(self, *args)
            return self._prepared[prepare, args]


def with_set_mask(training_sets: Sequence[DataFrame]) -> list[DataFrame]:
    """Add ``SET_MASK_COLUMN`` to the DataFrames underlying up to ``MAX_SETS`` training sets.

    Returns a single DataFrame for ``Subsets``, otherwise one per set.
    """
    if not isinstance(training_sets, Subsets):
        return [
            df.withColumn(SET_MASK_COLUMN, _bit_mask(i))
            for i, df in enumerate(training_sets)
        ]
    bits = (
        when(condition, _bit_mask(i)).otherwise(0)
        for i, condition in enumerate(training_sets.conditions)
    )
    return [training_sets.rows.withColumn(SET_MASK_COLUMN, sum(bits))]


def is_in_set(set_id: Column | int) -> Column:
    return getbit(SET_MASK_COLUMN, lit(set_id)) == 1


def _bit_mask(set_id: int) -> Column:
    return lit(1 << set_id).cast("long")
