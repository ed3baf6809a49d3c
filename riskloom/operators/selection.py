"""Union, deduplication, top-k selection and pagination of DataFrames."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, max_by, min_by, struct

from riskloom.operators.ordering import with_row_number

MAX_PAGE_SIZE = 100

# Up to this rank, Spark applies a per-partition top-k limit before the shuffle.
MAX_TOP_K_RANK = 1_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key, using map-side partial aggregation."""
    return _deduplicate_by_key(rows, keys, min_by, order_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key, using map-side partial aggregation."""
    return _deduplicate_by_key(rows, keys, max_by, order_by)


def _deduplicate_by_key(rows, keys, agg_fn, order_by) -> DataFrame:
    payload = struct(*(name for name in rows.columns if name not in keys))
    deduped_df = rows.groupBy(*keys).agg(
        agg_fn(payload, struct(*order_by)).alias("chosen")
    )
    return deduped_df.select(*keys, "chosen.*").select(*rows.columns)


def top_rows(
    rows: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows, with their row number in a leading ``rang`` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(limit).select(row_number.alias("rang"), "*")


def top_with_ties(rows: DataFrame, column: str, max_rank: int) -> DataFrame:
    """Return the rows ranked up to ``max_rank`` by descending ``column``, with the rank in ``rang``.

    Only the ``max_rank`` highest values are ranked and broadcast, so any number of rows may tie.
    """
    top_values_df = rows.select(column).dropna().orderBy(desc(column)).limit(max_rank)
    rank = F.rank().over(Window.orderBy(desc(column))).cast("bigint")
    return rows.join(
        broadcast(top_values_df.withColumn("rang", rank).distinct()), column
    )


def paginate(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    offset: int,
    size: int,
    within: str | None = None,
) -> DataFrame:
    """Return one page in ascending order, globally or for each value of the ``within`` column.

    ``rang`` is the row number before pagination. The page size is capped at ``MAX_PAGE_SIZE``.
    """
    if offset < 0 or size < 1:
        raise ValueError("A page needs an offset of 0 or more and a size of 1 or more.")
    end = offset + min(size, MAX_PAGE_SIZE)
    if end > MAX_TOP_K_RANK:
        ranked_df = with_row_number(rows, "rang", order_by, within)
    elif within:
        row_number = F.row_number().over(Window.partitionBy(within).orderBy(*order_by))
        ranked_df = rows.withColumn("rang", row_number)
    else:
        ranked_df = top_rows(rows, order_by, end)
    page_df = ranked_df.filter((col("rang") > offset) & (col("rang") <= end))
    return page_df.select(col("rang").cast("bigint"), *rows.columns)
