"""Column helpers shared by the corpus operators.

All operators follow the same convention: an output column replaces an input column of the same
name, and all other input columns pass through unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, transform, xxhash64

from riskloom.operators.sizing import with_pushdown_barrier


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "record")
    with_struct = with_pushdown_barrier(df, temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used in a nested lambda."""
    return transform(array(value), func)[0]


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def hash128(*values: Column | str) -> Column:
    """Return two independent 64-bit hashes, since a single one collides at billions of rows."""
    return array(*(xxhash64(lit(seed), *values) for seed in range(2)))
