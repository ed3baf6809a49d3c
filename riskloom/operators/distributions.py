"""Exact quantiles and histograms for columns of any cardinality."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from riskloom.operators.joins import materialize_and_broadcast_if_small

# Bucket width relative to value magnitude. A bucket holds at most 42,000 distinct 32-bit floats.
BUCKET_WIDTH = 0.0025

_SUMMARY_COLUMNS = ("nb_lignes", "nb", "moyenne", "ecart_type", "minimum", "maximum")


def summarize(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute summary statistics and exact, linearly interpolated quantiles of ``value`` per group.

    Returns the keys, ``nb_lignes`` (rows), ``nb`` (non-null values), ``moyenne``, ``ecart_type``
    (sample), ``minimum``, ``maximum`` and a column for each name in ``quantiles``. Without keys
    there is exactly one row.

    Spark's built-in ``percentile`` collects all of a group's values in one task. To avoid that, a
    first scan counts values in narrow buckets to find those containing the target ranks, and a
    second scan sorts the distinct values of those buckets only.
    """
    values_df = df.select(
        struct(*keys or [lit(0)]).alias("group"), value.cast("double").alias("value")
    ).withColumn("bucket", _bucket_id(col("value")))
    target_buckets_df = materialize_and_broadcast_if_small(
        _find_quantile_buckets(values_df, quantiles.values())
    )

    bucket_window = Window.partitionBy("group", "bucket").orderBy("value")
    ranked_df = (
        values_df.join(target_buckets_df, ["group", "bucket"])
        .groupBy(*target_buckets_df.columns, "value")
        .agg(count("value").alias("size"))
        .withColumn(
            "before", col("before") + F.sum("size").over(bucket_window) - col("size")
        )
    )
    return ranked_df.groupBy(*(col("group")[key].alias(key) for key in keys)).agg(
        *(F.max(name).alias(name) for name in _SUMMARY_COLUMNS),
        *(
            expr(_interpolate_quantile_sql(q)).alias(name)
            for name, q in quantiles.items()
        ),
    )


def _bucket_id(value: Column) -> Column:
    """Return a log-scale bucket ID that is non-decreasing in ``value``; zero and null map to 0."""
    log_lower_bound = -750
    magnitude = floor((log(F.abs(value)) - log_lower_bound) / BUCKET_WIDTH)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _find_quantile_buckets(
    values_df: DataFrame, quantiles: Iterable[float]
) -> DataFrame:
    """Return the buckets needed to interpolate the quantiles, with their group's statistics.

    ``before`` is the number of values in the group's preceding buckets.
    """
    group_window = Window.partitionBy("group")
    buckets_df = values_df.groupBy("group", "bucket").agg(
        count("*").alias("rows"),
        count("value").alias("size"),
        F.sum("value").alias("total"),
        var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    sum_of_squares = expr(
        "size * (variance + pow(try_divide(total, size) - moyenne, 2))"
    )
    stats_df = buckets_df.withColumns(
        {
            "before": F.sum("size").over(group_window.orderBy("bucket")) - col("size"),
            "nb_lignes": F.sum("rows").over(group_window),
            "nb": F.sum("size").over(group_window),
            "moyenne": try_divide(
                F.sum("total").over(group_window), F.sum("size").over(group_window)
            ),
            "minimum": F.min("low").over(group_window),
            "maximum": F.max("high").over(group_window),
        }
    ).withColumn(
        "ecart_type",
        sqrt(try_divide(F.sum(sum_of_squares).over(group_window), col("nb") - 1)),
    )
    ranks = (
        f"{round_fn}({_quantile_position_sql(q)})"
        for q in quantiles
        for round_fn in ("floor", "ceil")
    )
    rank_predicates = map(_contains_rank_sql, ranks)
    return stats_df.filter(" OR ".join(["nb = 0", *rank_predicates])).select(
        "group", "bucket", "before", *_SUMMARY_COLUMNS
    )


def _quantile_position_sql(quantile: float) -> str:
    """Build SQL for a quantile's zero-based position in its group's sorted values."""
    return f"({quantile}D * (nb - 1))"


def _contains_rank_sql(rank: str) -> str:
    """Build a SQL predicate for whether the row's bucket or run of equal values contains ``rank``."""
    return f"({rank} >= before AND {rank} < before + size)"


def _interpolate_quantile_sql(quantile: float) -> str:
    """Build a SQL aggregate that interpolates the quantile from a group's value counts."""
    position = _quantile_position_sql(quantile)
    lower = f"max(value) FILTER (WHERE {_contains_rank_sql(f'floor({position})')})"
    upper = f"max(value) FILTER (WHERE {_contains_rank_sql(f'ceil({position})')})"
    return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"


def equal_width_histograms(
    df: DataFrame, columns: Mapping[str, Column], bins: int
) -> DataFrame:
    """Count each column's values in ``bins`` equal-width bins from its minimum to its maximum.

    Returns ``colonne``, ``classe``, ``borne_min``, ``borne_max`` and ``nb``, empty bins included.
    The last bin includes the maximum. A constant column has only bin 0 and an all-null column has
    no bins. Binning is exact for integers.
    """
    numeric_df = df.select(
        *(column.cast("double").alias(name) for name, column in columns.items())
    )
    unpivoted_df = numeric_df.unpivot([], list(columns), "colonne", "value").dropna()
    ranges_df = materialize_and_broadcast_if_small(
        unpivoted_df.groupBy("colonne").agg(
            F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
        )
    )
    last_bin_sql = f"IF(span = 0, 0, {bins - 1})"
    bin_index_sql = (
        f"int(least(floor(try_divide({bins} * (value - low), span)), {last_bin_sql}))"
    )
    binned_df = unpivoted_df.join(ranges_df, "colonne").selectExpr(
        "colonne", "low", "span", f"{bin_index_sql} AS classe", "1 AS nb"
    )
    all_bins_df = ranges_df.selectExpr(
        "*", f"explode(sequence(0, {last_bin_sql})) AS classe", "0 AS nb"
    )
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy("colonne", "low", "span", "classe")
        .agg(F.sum("nb").alias("nb"))
        .selectExpr(
            "colonne",
            "classe",
            f"low + span * classe / {bins} AS borne_min",
            f"low + span * (classe + 1) / {bins} AS borne_max",
            "nb",
        )
    )
