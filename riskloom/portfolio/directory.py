"""Back-office views: the client directory and client details."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from riskloom import domain
from riskloom.functions.labels import client_label, label_ordinal
from riskloom.functions.underwriting import to_monthly_amount, to_yearly_amount
from riskloom.operators.ordering import OrderedRows, descending, with_row_number
from riskloom.operators.selection import first_per_key
from riskloom.portfolio.clients import (
    filter_active,
    filter_by_client_ids,
    with_region_or_id,
)
from riskloom.portfolio.premiums import flag_stale_predictions
from riskloom.sources.workspace import materialize

DETAIL_SECTIONS = ("profil", "contrat", "prediction")


def build_directory(
    clients: DataFrame,
    contracts: DataFrame,
    predictions: DataFrame,
    regions: DataFrame,
    order: str = "risk_desc",
    has_account: bool | None = None,
    has_active_contract: bool | None = None,
) -> DataFrame:
    """List active clients with their first contract, latest risk category and premium review flag.

    ``rang`` is the row number under ``order``: ``id_asc``, ``id_desc``, ``risk_asc`` or
    ``risk_desc``. Clients without a category sort last in both risk orders.
    """
    sort_keys = _sort_keys(order)
    first_contracts = first_per_key(
        contracts.select("client_id", "contrat_id", "statut"),
        ["client_id"],
        ["contrat_id"],
    )
    is_in_force = col("statut").eqNullSafe("actif")
    entries = (
        flag_stale_predictions(clients, predictions, regions, "categorie_risque")
        .join(first_contracts, "client_id", "left")
        .select(
            "client_id",
            client_label(col("client_id"), col("prenom"), col("nom")).alias("identite"),
            "nom_region",
            "a_un_compte",
            "contrat_id",
            "statut",
            is_in_force.alias("contrat_actif"),
            "categorie_risque",
            (is_in_force & isnotnull("motif")).alias("prime_a_verifier"),
        )
    )
    for column, filter_value in (
        ("a_un_compte", has_account),
        ("contrat_actif", has_active_contract),
    ):
        if filter_value is not None:
            entries = entries.filter(col(column) == filter_value)
    ranked = with_row_number(materialize(entries), "rang", sort_keys)
    return ranked.select("client_id", "rang", *entries.columns[1:])


def _sort_keys(order: str) -> list[Column | str]:
    is_unscored = coalesce("categorie_risque", lit("")) == ""
    risk_ordinal = coalesce(
        label_ordinal("categorie_risque", domain.RISK_CATEGORIES), lit(0)
    )
    keys_by_order = {
        "id_asc": ["client_id"],
        "id_desc": [descending("client_id")],
        "risk_asc": [is_unscored, risk_ordinal, "client_id"],
        "risk_desc": [is_unscored, -risk_ordinal, "client_id"],
    }
    if order not in keys_by_order:
        raise ValueError(
            f"Unknown order {order!r}; choose one of {', '.join(keys_by_order)}."
        )
    return keys_by_order[order]


def build_client_details(
    clients: DataFrame,
    contracts: DataFrame,
    predictions: DataFrame,
    regions: DataFrame,
    client_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Return each active client's profile, contract and prediction rows, numbered by ``rang``.

    The profile comes first, followed by contracts (oldest first) and predictions (newest first).
    Rows with no preceding profile belong to deleted or unknown clients, so a single shuffle is
    enough to both assign row numbers and filter those rows out.
    """
    profile_rows = with_region_or_id(filter_active(clients), regions).selectExpr(
        "client_id",
        "'profil' AS section",
        "client_id AS element_id",
        "date_creation AS date_element",
        "nom_region AS libelle",
        "true AS is_profile",
    )
    contract_rows = contracts.select(
        "client_id",
        lit("contrat").alias("section"),
        col("contrat_id").alias("element_id"),
        col("date_creation").alias("date_element"),
        col("statut").alias("libelle"),
        "prime_mensuelle",
        to_yearly_amount(col("prime_mensuelle")).alias("prime_annuelle"),
    )
    prediction_rows = predictions.select(
        "client_id",
        lit("prediction").alias("section"),
        col("prediction_id").alias("element_id"),
        col("date_prediction").alias("date_element"),
        col("categorie_risque").alias("libelle"),
        to_monthly_amount(col("prime")).alias("prime_mensuelle"),
        col("prime").alias("prime_annuelle"),
    )
    details = contract_rows.unionByName(prediction_rows).unionByName(
        profile_rows, allowMissingColumns=True
    )
    is_prediction = col("section") == "prediction"
    order_in_section = when(is_prediction, descending("element_id")).otherwise(
        col("element_id")
    )
    ordered = OrderedRows(
        filter_by_client_ids(details, client_ids),
        [label_ordinal("section", DETAIL_SECTIONS), order_in_section],
        within="client_id",
    )
    row_number, has_profile = ordered.row_number_and_previous("is_profile")
    return (
        ordered.with_columns(rang=row_number, has_profile=has_profile)
        .filter("is_profile OR has_profile")
        .select("client_id", "rang", *contract_rows.columns[1:])
    )
