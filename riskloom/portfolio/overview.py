"""Portfolio KPIs and aggregates.

Predictions are pre-aggregated per client before joining the client table, so clients with many
predictions do not skew the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from riskloom import domain
from riskloom.functions.numbers import exact_mean, percentage, rounded_ratio
from riskloom.functions.underwriting import MONEY_TYPE
from riskloom.operators.selection import union_by_name
from riskloom.portfolio.clients import filter_active, with_region
from riskloom.portfolio.contracts import filter_in_force

SMOKER_COUNT_THRESHOLD = 60


def compute_prediction_kpis(predictions: DataFrame) -> DataFrame:
    """Return one row with prediction counts per known category and the overall mean cost.

    Supports streaming DataFrames.
    """
    category = col("categorie_risque")
    return predictions.agg(
        count_if(category.isin(*domain.RISK_CATEGORIES)).alias("nb_predictions"),
        *(
            count_if(category == name).alias(f"nb_{name}")
            for name in domain.RISK_CATEGORIES
        ),
        exact_mean("cout_predit", 2).cast(MONEY_TYPE).alias("cout_moyen_predit"),
    )


def compute_portfolio_size(clients: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return one row with the counts of active clients and in-force contracts.

    Contracts are counted whether or not their client is active.
    """
    return _combine_single_rows(
        filter_active(clients).agg(count("*").alias("nb_clients_actifs")),
        filter_in_force(contracts).agg(count("*").alias("nb_contrats_actifs")),
    )


def compute_portfolio_kpis(
    clients: DataFrame, contracts: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Combine ``compute_portfolio_size`` and ``compute_prediction_kpis`` into one row."""
    return _combine_single_rows(
        compute_portfolio_size(clients, contracts), compute_prediction_kpis(predictions)
    )


def _combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    combined = union_by_name(single_row_dfs)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def clients_by_region(
    regions: DataFrame, clients: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Aggregate active client statistics by region, counting each client once."""
    return _aggregate_by_region(regions, clients, predictions, weight=lit(1))


def clients_by_region_weighted(
    regions: DataFrame, clients: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Aggregate active client statistics by region, weighting clients by prediction count.

    Clients with no predictions have a weight of 1.
    """
    weight = coalesce("nb_predictions", lit(1))
    return _aggregate_by_region(regions, clients, predictions, weight).drop(
        "age_min", "age_max"
    )


def _aggregate_by_region(
    regions: DataFrame, clients: DataFrame, predictions: DataFrame, weight: Column
) -> DataFrame:
    weight = weight.cast("bigint")

    def weighted_mean(value: Column, scale: int) -> Column:
        return rounded_ratio(F.sum(value * weight), F.sum(weight), scale).cast("double")

    prediction_counts = predictions.groupBy("client_id").agg(
        count("*").alias("nb_predictions")
    )
    region_stats = (
        filter_active(clients)
        .join(prediction_counts, "client_id", "left")
        .groupBy("region_id")
        .agg(
            F.sum(weight).alias("nb_clients"),
            weighted_mean(col("age"), 1).alias("age_moyen"),
            F.min("age").alias("age_min"),
            F.max("age").alias("age_max"),
            weighted_mean(col("imc"), 2).alias("imc_moyen"),
            weighted_mean(col("fumeur").cast("int") * 100, 1).alias("pct_fumeurs"),
            weighted_mean(col("enfants"), 2).alias("enfants_moyen"),
            F.sum("nb_predictions").alias("nb_predictions"),
        )
    )
    all_regions = regions.join(region_stats, "region_id", "left").drop("region_id")
    return all_regions.fillna(0, ["nb_clients", "nb_predictions"])


def smokers_by_region(
    regions: DataFrame, clients: DataFrame, threshold: int = SMOKER_COUNT_THRESHOLD
) -> DataFrame:
    """Count active clients by smoking status, flagging regions above ``threshold`` smokers."""
    is_smoker = col("fumeur")
    counts = (
        filter_active(clients)
        .groupBy("region_id")
        .agg(
            count_if(is_smoker).alias("nb_fumeurs"),
            count_if(~is_smoker).alias("nb_non_fumeurs"),
            count("*").alias("total"),
            percentage(count_if(is_smoker), count("*"), 1).alias("pct_fumeurs"),
            (count_if(is_smoker) > threshold).alias("seuil_depasse"),
        )
    )
    return with_region(counts, regions, "inner").select(
        "nom_region", *counts.columns[1:]
    )


def premiums_by_category(predictions: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute the prediction count, mean cost and mean premium per stored risk category.

    Includes all predictions of active clients.
    """
    client_totals = predictions.groupBy("client_id", "categorie_risque").agg(
        count("*").alias("rows"),
        F.sum("cout_predit").alias("cost_sum"),
        count("cout_predit").alias("cost_count"),
        F.sum("prime").alias("premium_sum"),
        count("prime").alias("premium_count"),
    )

    def mean(metric: str) -> Column:
        return rounded_ratio(F.sum(f"{metric}_sum"), F.sum(f"{metric}_count"), 2).cast(
            MONEY_TYPE
        )

    return (
        client_totals.join(filter_active(clients).select("client_id"), "client_id")
        .groupBy("categorie_risque")
        .agg(
            F.sum("rows").alias("nb_predictions"),
            mean("cost").alias("cout_moyen_predit"),
            mean("premium").alias("prime_moyenne"),
        )
    )
