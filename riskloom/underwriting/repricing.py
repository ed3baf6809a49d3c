"""Rescore clients with stale predictions and reprice their in-force contracts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from riskloom.functions.dates import timestamp_literal
from riskloom.operators.ordering import with_row_number
from riskloom.operators.sizing import repartition_evenly
from riskloom.operators.validation import filter_accepted
from riskloom.portfolio.contracts import filter_in_force, join_policyholders
from riskloom.portfolio.premiums import flag_stale_predictions, with_new_premiums
from riskloom.portfolio.rules import SCORING_RULES
from riskloom.sources.warehouse import Warehouse
from riskloom.sources.workspace import materialize
from riskloom.underwriting.scoring import Underwriter, validate_inputs


def reprice_contracts(
    warehouse: Warehouse, underwriter: Underwriter, run_time: datetime
) -> DataFrame:
    """Append one prediction per client with a stale contract, and update premiums from it.

    Returns the repriced contracts. Clients with invalid inputs are skipped for manual correction.
    Both tables are committed atomically and the contracts are then no longer stale, so an
    interrupted or repeated run neither loses nor duplicates data.
    """
    with warehouse.transaction():
        regions, clients, predictions, contracts = map(
            warehouse.read, ("regions", "assures", "predictions", "contrats")
        )
        stale_clients = (
            flag_stale_predictions(clients, predictions, regions)
            .filter(isnotnull("motif"))
            .join(
                filter_in_force(contracts).select("client_id").distinct(), "client_id"
            )
            .select("client_id", *SCORING_RULES)
        )
        validated = repartition_evenly(
            materialize(validate_inputs(stale_clients, regions)), "client_id"
        )
        valid_scores = filter_accepted(materialize(underwriter.score(validated)))
        first_id = warehouse.next_id("predictions")
        with_ids = with_row_number(
            valid_scores, "prediction_id", ["client_id"], start=first_id
        )
        timestamped = with_ids.withColumn(
            "date_prediction", timestamp_literal(run_time)
        )
        new_predictions = warehouse.append("predictions", timestamped).rows

        report_columns = [
            "version_modele",
            "ancienne_prime",
            "cout_predit",
            "categorie_risque",
            "prime",
        ]
        repriced = with_new_premiums(
            join_policyholders(filter_in_force(contracts), new_predictions), run_time
        )
        updated = warehouse.update("contrats", repriced, extra=report_columns).rows
    return updated.selectExpr(
        "contrat_id", "client_id", *report_columns, "prime_mensuelle AS nouvelle_prime"
    )
