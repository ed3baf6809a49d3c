"""Replay an API call log so that each call sees the effects of all earlier calls.

Only three dependencies between operation types affect whether a call is accepted: a client exists
once created, a client is active until first deleted, and a contract exists once created. The log
therefore needs no sequential replay. Each operation type is applied in one batch, after a join
flags calls outside their target entity's lifetime as ``hors_delai``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from riskloom.operators.joins import join_skewed
from riskloom.operators.validation import filter_accepted
from riskloom.portfolio import changes, creation
from riskloom.portfolio.calls import CALL_ORDER, OUT_OF_WINDOW_COLUMN
from riskloom.sources.warehouse import Warehouse
from riskloom.sources.workspace import materialize
from riskloom.underwriting.requests import process_scoring_requests
from riskloom.underwriting.scoring import Underwriter


def replay_api_calls(
    warehouse: Warehouse, underwriter: Underwriter, calls: DataFrame
) -> None:
    """Apply API calls to clients, contracts and predictions in a single transaction."""

    def filter_calls(*operations: str) -> DataFrame:
        return calls.filter(col("operation").isin(*operations))

    with warehouse.transaction():
        client_intervals = _get_creation_intervals(
            creation.create_clients(warehouse, calls), "client_id"
        )
        client_changes = _flag_calls_outside_lifetime(
            filter_calls(*changes.CLIENT_OPERATIONS), client_intervals, "client_id"
        )
        first_deletions = (
            client_changes.filter(
                f"operation = 'supprimer_client' AND NOT {OUT_OF_WINDOW_COLUMN}"
            )
            .groupBy("client_id")
            .agg(F.min(_call_order_key()).alias("until"))
        )
        lifetimes = materialize(
            client_intervals.drop("until").join(first_deletions, "client_id", "full")
        )
        requests = _flag_calls_outside_lifetime(
            filter_calls("creer_contrat", "scorer"), lifetimes, "client_id"
        )

        # Deletions are applied later, so this snapshot still shows who was active before this log.
        clients = warehouse.read("assures")
        contract_intervals = _get_creation_intervals(
            creation.create_contracts(warehouse, requests), "contrat_id"
        )
        contract_changes = _flag_calls_outside_lifetime(
            filter_calls(*changes.CONTRACT_OPERATIONS), contract_intervals, "contrat_id"
        )
        changes.apply_contract_changes(warehouse, contract_changes)
        changes.apply_client_changes(warehouse, client_changes)
        # Scoring runs last because it may block until the models are available.
        process_scoring_requests(warehouse, underwriter, requests, clients)


def summarize_clients(warehouse: Warehouse) -> DataFrame:
    """Return every client with contract and prediction counts, latest ids and active premium."""
    active_premium = F.sum(when(col("statut") == "actif", col("prime_mensuelle")))
    contracts, predictions = map(warehouse.read, ("contrats", "predictions"))
    contract_stats = contracts.groupBy("client_id").agg(
        count("*").alias("nb_contrats"),
        F.max("contrat_id").alias("dernier_contrat_id"),
        active_premium.alias("prime_active"),
    )
    prediction_stats = predictions.groupBy("client_id").agg(
        count("*").alias("nb_predictions"),
        F.max("prediction_id").alias("derniere_prediction_id"),
        max_by("version_modele", "prediction_id").alias("version_modele"),
    )
    return (
        warehouse.read("assures")
        .join(contract_stats, "client_id", "left")
        .join(prediction_stats, "client_id", "left")
        .fillna(0, ["nb_contrats", "prime_active", "nb_predictions"])
    )


def _call_order_key() -> Column:
    return struct(*CALL_ORDER)


def _get_creation_intervals(outcomes: DataFrame, key: str) -> DataFrame:
    """Return an interval per created row: ``since`` is its creation call and ``until`` is null."""
    created = filter_accepted(outcomes).withColumnRenamed("date_creation", "date_appel")
    null_order_key = when(lit(False), _call_order_key())
    return created.select(
        key, _call_order_key().alias("since"), null_order_key.alias("until")
    )


def _flag_calls_outside_lifetime(
    calls: DataFrame, lifetimes: DataFrame, join_key: str
) -> DataFrame:
    is_out_of_window = (_call_order_key() < col("since")) | (
        _call_order_key() > col("until")
    )
    joined = join_skewed(calls, lifetimes, join_key, "left", spread_by="appel_id")
    return materialize(
        joined.withColumn(OUT_OF_WINDOW_COLUMN, is_out_of_window.eqNullSafe(True)).drop(
            "since", "until"
        )
    )
