"""Join helpers for size-aware broadcasting, hot key salting and key pushdown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from riskloom.operators.sizing import (
    broadcast_threshold,
    estimated_bytes,
    input_bytes,
    is_tiny,
    parallelism,
)

MAX_BROADCAST_BYTES = 4 << 20
MAX_BROADCAST_ROWS = 100_000
MAX_MATERIALIZED_BYTES = 16 << 20

MIN_HOT_KEY_ROWS = 10_000
HOT_KEY_SAMPLE = 0.01

MAX_PUSHDOWN_KEYS = 500


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast a stored or literal table if it is small; otherwise return it unchanged."""
    return broadcast(rows) if estimated_bytes(rows) <= MAX_BROADCAST_BYTES else rows


def materialize_and_broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Eagerly compute an aggregate and broadcast it if small; otherwise return it unchanged."""
    head = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS or head.nbytes > MAX_MATERIALIZED_BYTES:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the ``key`` values, including null, that each fill half an average shuffle partition.

    Counts are estimated from a sample, which affects a join's load balance but never its result.
    """
    max_hot_keys = 2 * parallelism(rows.sparkSession)
    counts_df = rows.select(key).sample(HOT_KEY_SAMPLE, seed=0).rollup(key).count()
    top_counts = counts_df.orderBy(desc("count"), key).limit(1 + max_hot_keys).collect()
    if not top_counts:
        return []
    (_, total), *key_counts = top_counts
    threshold = max(MIN_HOT_KEY_ROWS * HOT_KEY_SAMPLE, total / max_hot_keys)
    return [value for value, count in key_counts if count >= threshold]


def join_skewed(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, how: str, spread_by: str
) -> DataFrame:
    """Join ``skewed_df`` to a lookup table with one row per ``key``, salting any hot keys.

    Rows with hot keys are salted by a hash of ``spread_by``, and only the matching rows of
    ``lookup_df`` are replicated for every salt. Adaptive query execution does not handle the skew
    when ``lookup_df`` comes directly from an aggregation or another join on the same key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be of type {how}.")
    if estimated_bytes(lookup_df) <= broadcast_threshold(lookup_df.sparkSession):
        return skewed_df.join(lookup_df, key, how)
    lookup_df = push_down_batch_keys(skewed_df, lookup_df, key)
    hot_keys = [] if is_tiny(skewed_df) else find_hot_keys(skewed_df, key)
    if not hot_keys:
        return skewed_df.join(lookup_df, key, how)
    is_hot = col(key).isin(hot_keys) | isnull(key)
    num_salts = when(is_hot, 4 * parallelism(skewed_df.sparkSession)).otherwise(1)
    salted_df = skewed_df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def anti_join(rows: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``existing_df``."""
    existing_keys_df = push_down_batch_keys(rows, existing_df.select(key), key)
    return rows.join(existing_keys_df, key, "left_anti").select(*rows.columns)


def push_down_batch_keys(
    batch_df: DataFrame, table_df: DataFrame, key: str
) -> DataFrame:
    """Prune a large table to the join keys of a small batch.

    The batch's keys, or their min/max range if there are too many, are pushed down to the scan.
    Parquet then skips row groups that cannot match, and the table is not shuffled. If the table is
    small or the batch is large, the table is returned unchanged.
    """
    keys_df = batch_df.select(key)
    if (
        not input_bytes(table_df)
        > broadcast_threshold(table_df.sparkSession)
        >= estimated_bytes(keys_df)
    ):
        return table_df
    capped_keys = F.slice(collect_set(key), 1, MAX_PUSHDOWN_KEYS + 1)
    key_values, min_key, max_key = keys_df.agg(
        capped_keys, F.min(key), F.max(key)
    ).first()
    use_in_list = len(key_values) <= MAX_PUSHDOWN_KEYS
    predicate = (
        col(key).isin(key_values) if use_in_list else col(key).between(min_key, max_key)
    )
    return table_df.filter(predicate).join(keys_df, key, "left_semi")
