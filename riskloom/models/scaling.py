"""Standardise numeric features using statistics from the training rows only."""

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    lit,
    stddev_pop,
    struct,
    when,
)

# Maps each numeric feature to its scaled column. The other features are binary.
SCALED_COLUMNS = {name: f"{name}_reduit" for name in ("age", "imc", "enfants")}

# The mean and standard deviation used to scale each numeric feature.
ScalerStats = dict[str, tuple[float, float]]


def fit_scaler(train_df: DataFrame) -> SQLTransformer:
    """Fit a stage that adds features standardised by their mean and population standard deviation.

    MLlib's ``StandardScaler`` would use the sample standard deviation. A standard deviation of 0
    is replaced with 1.
    """
    [(_, scaler_stats)] = compute_scaler_stats(train_df, [lit(True)])
    return build_scaler(scaler_stats)


def compute_scaler_stats(
    df: DataFrame, conditions: Sequence[Column]
) -> list[tuple[int, ScalerStats]]:
    """Compute the row count and scaler statistics for each filter condition in a single pass."""

    def aggregate_stats(condition: Column) -> Column:
        values = (when(condition, col(name)) for name in SCALED_COLUMNS)
        return struct(
            count_if(condition), *(array(avg(v), stddev_pop(v)) for v in values)
        )

    cast_df = df.withColumns(
        {name: col(name).cast("double") for name in SCALED_COLUMNS}
    )
    return [
        (
            count,
            {
                name: (mean or 0.0, stddev or 1.0)
                for name, (mean, stddev) in zip(SCALED_COLUMNS, stats)
            },
        )
        for count, *stats in cast_df.agg(*map(aggregate_stats, conditions)).first()
    ]


def build_scaler(scaler_stats: ScalerStats) -> SQLTransformer:
    """Build the pipeline stage that adds the scaled columns."""
    scaled_exprs = (
        f"(double({name}) - {mean!r}D) / {stddev!r}D AS {SCALED_COLUMNS[name]}"
        for name, (mean, stddev) in scaler_stats.items()
    )
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"
    )
