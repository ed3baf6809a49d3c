"""Keep contract premiums in sync with each client's latest prediction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from riskloom.domain import RISK_CATEGORIES
from riskloom.functions.dates import timestamp_literal
from riskloom.functions.fingerprint import (
    INPUT_TYPES,
    build_model_inputs,
    with_decoded_inputs,
)
from riskloom.functions.underwriting import (
    decision,
    to_monthly_amount,
    premium,
    premium_coefficient,
    pricing_columns,
    risk_category,
)
from riskloom.operators.sizing import with_pushdown_barrier
from riskloom.operators.validation import first_failed_rule, one_of, rejected
from riskloom.portfolio.clients import filter_active, with_region_or_id
from riskloom.portfolio.contracts import filter_in_force, join_policyholders
from riskloom.portfolio.predictions import get_latest_predictions
from riskloom.sources.warehouse import Warehouse

PRICING_QUARANTINE_TABLE = "tarifs_rejets"

_PRICING_RULES = {
    "categorie": one_of("categorie_risque", RISK_CATEGORIES),
    "cout": "cout_predit IS NOT NULL",
}


def price_costs(costs: DataFrame, cost_column: str) -> DataFrame:
    """Add the rule-based risk category and pricing columns, dropping rows with no yearly cost."""
    cost = col(cost_column)
    categorized = costs.filter(cost.isNotNull()).withColumn(
        "categorie_risque", risk_category(cost)
    )
    return categorized.withColumns(pricing_columns(cost, col("categorie_risque")))


def audit_prices(warehouse: Warehouse, predictions: DataFrame) -> DataFrame:
    """Recompute the premium and decision from each prediction's stored cost and category.

    ``conforme`` indicates whether both match the stored values. Predictions with an unknown
    category or a null cost are quarantined and returned with a ``motif`` instead of results.
    """
    validated = predictions.withColumn("motif", first_failed_rule(_PRICING_RULES))
    warehouse.replace(PRICING_QUARANTINE_TABLE, rejected(validated))
    category = when(isnull("motif"), col("categorie_risque"))
    expected_premium = premium(col("cout_predit"), category)
    expected_decision = decision(category)
    matches_stored = expected_premium.eqNullSafe(
        col("prime")
    ) & expected_decision.eqNullSafe(col("decision"))
    return validated.select(
        "prediction_id",
        "client_id",
        "motif",
        premium_coefficient(category).alias("coefficient"),
        expected_premium.alias("prime"),
        expected_decision.alias("decision"),
        when(isnull("motif"), matches_stored).alias("conforme"),
    )


def flag_stale_predictions(
    clients: DataFrame,
    predictions: DataFrame,
    regions: DataFrame,
    *prediction_columns: str,
) -> DataFrame:
    """Return active clients with their latest prediction and its staleness reason in ``motif``.

    The reason is ``jamais_evalue`` if the client was never scored, ``illisible`` if the fingerprint
    cannot be decoded, or a list of changed inputs such as ``age,imc``. It is null if the prediction
    is up to date.
    """
    latest_predictions = with_decoded_inputs(
        get_latest_predictions(predictions, "version_modele", *prediction_columns)
    )
    joined = (
        with_region_or_id(filter_active(clients), regions)
        .withColumn("actuelles", build_model_inputs())
        .join(latest_predictions, "client_id", "left")
    )
    changed_inputs_sql = ", ".join(
        f"IF(entrees.{name} <=> actuelles.{name}, NULL, '{name}')"
        for name in INPUT_TYPES
    )
    reason = (
        when(isnull("prediction_id"), "jamais_evalue")
        .when(isnull("entrees"), "illisible")
        .otherwise(expr(f"nullif(concat_ws(',', {changed_inputs_sql}), '')"))
    )
    return with_pushdown_barrier(joined, "motif", reason).drop(
        "version_modele", "entrees", "actuelles"
    )


def find_stale_contracts(
    contracts: DataFrame, clients: DataFrame, predictions: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return in-force contracts whose active client has no current prediction, with the reason."""
    stale_clients = flag_stale_predictions(clients, predictions, regions).filter(
        isnotnull("motif")
    )
    return join_policyholders(
        filter_in_force(contracts).select("contrat_id", "client_id"),
        stale_clients.select("client_id", "prediction_id", "motif"),
    ).select("contrat_id", "client_id", "prediction_id", "motif")


def suggest_premiums(
    clients: DataFrame, contracts: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the latest predicted monthly premium for each active client without a contract."""
    return (
        filter_active(clients)
        .select("client_id")
        .join(contracts.select("client_id").distinct(), "client_id", "left_anti")
        .join(
            get_latest_predictions(predictions, "decision", "prime"),
            "client_id",
            "left",
        )
        .withColumn("prime_mensuelle", to_monthly_amount(col("prime")))
    )


def with_new_premiums(contracts: DataFrame, run_time: datetime) -> DataFrame:
    """Set each in-force contract's monthly premium to one twelfth of the joined yearly ``prime``.

    Null and non-positive amounts leave the contract unchanged. ``mis_a_jour`` flags updated
    contracts, and ``ancienne_prime`` holds the previous premium.
    """
    new_premium = to_monthly_amount(col("prime"))
    is_updated = col("mis_a_jour")
    old_premium = col("prime_mensuelle")
    old_date = col("date_maj_prime")
    should_update = ((col("statut") == "actif") & (new_premium > 0)).eqNullSafe(True)
    return (
        contracts.withColumns(
            {"ancienne_prime": old_premium, "mis_a_jour": should_update}
        )
        .withColumn(
            "prime_mensuelle", when(is_updated, new_premium).otherwise(old_premium)
        )
        .withColumn(
            "date_maj_prime",
            when(is_updated, timestamp_literal(run_time)).otherwise(old_date),
        )
    )


def refresh_premiums(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Update stored premiums from active clients' latest predictions and return all contracts."""
    with warehouse.transaction():
        latest_premiums = get_latest_predictions(
            warehouse.read("predictions"), "prime"
        ).join(
            filter_active(warehouse.read("assures")).select("client_id"), "client_id"
        )
        joined = join_policyholders(warehouse.read("contrats"), latest_premiums, "left")
        refreshed = with_new_premiums(joined, run_time)
        return warehouse.replace(
            "contrats", refreshed, extra=["ancienne_prime", "mis_a_jour"]
        ).rows
