"""Chart series and regional summary for the analytics dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from riskloom.analytics.profiles import (
    COST_BIN_WIDTH,
    mean_bmi,
    mean_cost,
    smoker_percentage,
)
from riskloom.functions.labels import lookup, region_label
from riskloom.functions.numbers import lower_bin_limit
from riskloom.ingest import regional, weather


def build_chart_series(profiles: DataFrame) -> DataFrame:
    """Compute the points (``x``, ``y``) and axis positions (``rang``) of all six charts in one scan.

    Region charts are sorted by descending ``y`` and the others by their grouping value. Null groups
    are excluded.
    """
    dimensions = ["region", "fumeur", "age", "cost_bin"]
    partial_aggregates = (
        profiles.withColumn(
            "cost_bin", lower_bin_limit(col("cout_predit"), COST_BIN_WIDTH)
        )
        .groupBy(*dimensions)
        .agg(
            count("*").alias("rows"),
            count_if("fumeur").alias("smokers"),
            F.sum("cout_predit").alias("cost_sum"),
            count("cout_predit").alias("cost_count"),
            F.sum("imc").alias("bmi_sum"),
            count("imc").alias("bmi_count"),
        )
    )
    dimension_stats = partial_aggregates.groupingSets(
        [[name] for name in dimensions], *dimensions
    ).agg(
        F.sum("rows").alias("rows"),
        F.sum("smokers").alias("smokers"),
        F.round(try_divide(F.sum("cost_sum"), F.sum("cost_count")), 2).alias("cost"),
        F.round(try_divide(F.sum("bmi_sum"), F.sum("bmi_count")), 2).alias("bmi"),
    )

    region = region_label(col("region"))
    smoker_label = lookup("fumeur", {True: "Fumeur", False: "Non-fumeur"})
    smoker_count = col("smokers")
    points = array(
        _chart_point("par_region", region, "cost", -col("cost")),
        _chart_point("imc_region", region, "bmi", -col("bmi")),
        _chart_point(
            "fumeurs_region", when(smoker_count > 0, region), "smokers", -smoker_count
        ),
        _chart_point("par_fumeur", smoker_label, "cost", col("fumeur")),
        _chart_point("par_age", col("age").cast("string"), "cost", col("age")),
        _chart_point(
            "distribution", expr("cost_bin div 1000 || 'k$'"), "rows", col("cost_bin")
        ),
    )
    chart_window = Window.partitionBy("graphique").orderBy(
        asc_nulls_last("order"), "region"
    )
    return (
        dimension_stats.select("region", inline(points))
        .dropna(subset=["x"])
        .select("graphique", row_number().over(chart_window).alias("rang"), "x", "y")
    )


def _chart_point(chart: str, label: Column, y_column: str, sort_key: Column) -> Column:
    return struct(
        lit(chart).alias("graphique"),
        label.alias("x"),
        col(y_column).cast("double").alias("y"),
        sort_key.cast("double").alias("order"),
    )


def build_regional_summary(
    profiles: DataFrame, latest_weather: DataFrame, health: DataFrame
) -> DataFrame:
    """Aggregate profiles by region, then join the weather and health metrics.

    Only regions present in all three inputs are returned. ``latest_weather`` and ``health`` must
    each have one row per ``nom_region``.
    """
    region_stats = profiles.groupBy(col("region").alias("nom_region")).agg(
        count("*").alias("nb"),
        mean_cost(),
        mean_bmi(),
        smoker_percentage().alias("taux_fumeurs"),
    )
    health_metrics = (
        F.round(col(name).cast("double"), 2).alias(name) for name in regional.MEASURES
    )
    return (
        region_stats.join(
            latest_weather.select("nom_region", *weather.MEASURES, "saison"),
            "nom_region",
        )
        .join(health.select("nom_region", *health_metrics), "nom_region")
        .withColumnRenamed("nom_region", "region")
    )
