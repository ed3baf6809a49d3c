"""Process scoring requests, storing a prediction only when a client's inputs have changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from riskloom.operators.joins import join_skewed, push_down_batch_keys
from riskloom.operators.ordering import OrderedRows, with_row_number
from riskloom.operators.sizing import repartition_evenly
from riskloom.portfolio import predictions
from riskloom.portfolio.calls import CALL_ORDER, OUT_OF_WINDOW_COLUMN, deduplicate_calls
from riskloom.portfolio.clients import filter_active
from riskloom.portfolio.rules import SCORING_RULES
from riskloom.sources.warehouse import Warehouse
from riskloom.sources.workspace import materialize
from riskloom.underwriting.scoring import RESULT_COLUMNS, Underwriter, validate_inputs

SCORING_OUTCOMES_TABLE = "resultats_scoring"


def process_scoring_requests(
    warehouse: Warehouse,
    underwriter: Underwriter,
    calls: DataFrame,
    clients: DataFrame | None = None,
) -> DataFrame:
    """Score requests that have no outcome yet and return the full outcomes table.

    ``resultat`` is ``invalide`` or ``client_refuse`` (with the reason in ``motif``), ``simule`` for
    a request without a client, ``existante`` if the client's latest prediction has the same
    fingerprint, and ``creee`` otherwise. Only ``creee`` rows are appended to the predictions table.
    ``clients`` determines which clients are active and defaults to the stored table.
    """
    with warehouse.transaction():
        initial_outcome = (
            when(col("motif") == "client", "client_refuse")
            .when(isnotnull("motif"), "invalide")
            .when(isnull("client_id"), "simule")
        )
        client_snapshot = warehouse.read("assures") if clients is None else clients
        validated = materialize(_validate_requests(warehouse, calls, client_snapshot))
        requests = repartition_evenly(validated, "appel_id")
        scored = materialize(
            underwriter.score(requests).withColumn("resultat", initial_outcome)
        )
        pending = scored.filter(isnull("resultat"))
        resolved = _match_predictions(pending, warehouse.next_id("predictions"))
        outcomes = scored.join(resolved, "appel_id", "left").select(
            "appel_id",
            "client_id",
            coalesce("resultat", "match").alias("resultat"),
            "version_modele",
            "prediction_id",
            *RESULT_COLUMNS,
            "date_appel",
            "motif",
        )
        new_predictions = warehouse.append(
            SCORING_OUTCOMES_TABLE, outcomes
        ).rows.filter(col("resultat") == "creee")
        warehouse.append(
            "predictions",
            new_predictions.withColumnRenamed("date_appel", "date_prediction"),
        )
    return warehouse.read(SCORING_OUTCOMES_TABLE)


def _validate_requests(
    warehouse: Warehouse, calls: DataFrame, clients: DataFrame
) -> DataFrame:
    """Join new requests to their client's latest prediction and set ``motif`` on rejected ones."""
    deduplicated = deduplicate_calls(calls, ["scorer"], "client_id", *SCORING_RULES)
    new_requests = warehouse.unseen(deduplicated, "appel_id", SCORING_OUTCOMES_TABLE)
    history = push_down_batch_keys(
        new_requests, warehouse.read("predictions"), "client_id"
    )
    latest_predictions = predictions.get_latest_predictions(
        history, "version_modele", order=predictions.ORDER_BY_DATE
    )
    active_clients = (
        filter_active(clients)
        .join(latest_predictions, "client_id", "left")
        .selectExpr(
            "client_id",
            "true AS client_actif",
            "prediction_id AS stored_id",
            "version_modele AS stored_version",
        )
    )
    joined = join_skewed(
        new_requests, active_clients, "client_id", "left", spread_by="appel_id"
    )
    is_inactive = isnull("client_actif") | col(OUT_OF_WINDOW_COLUMN)
    rejection_reason = when(isnotnull("client_id") & is_inactive, "client")
    validated = validate_inputs(joined, warehouse.read("regions"))
    return validated.withColumn("motif", coalesce("motif", rejection_reason))


def _match_predictions(requests: DataFrame, first_id: int) -> DataFrame:
    """Assign a ``match`` status and a prediction id to each valid request from an active client.

    After such a request, the client's latest prediction has that request's fingerprint. A request
    therefore creates a prediction if and only if its fingerprint differs from the previous one,
    so no sequential replay is needed.
    """
    by_client = OrderedRows(requests, CALL_ORDER, within="client_id")
    previous_version = coalesce(by_client.previous("version_modele"), "stored_version")
    flagged = materialize(
        by_client.with_columns(
            is_new=~col("version_modele").eqNullSafe(previous_version)
        ).select("client_id", *CALL_ORDER, "stored_id", "is_new")
    )

    changed = with_row_number(
        flagged.filter("is_new"), "new_id", CALL_ORDER, start=first_id
    )
    unchanged = flagged.filter("NOT is_new")
    with_ids = materialize(changed.unionByName(unchanged, allowMissingColumns=True))
    by_client = OrderedRows(with_ids, CALL_ORDER, within="client_id")
    prediction_id = coalesce("new_id", by_client.previous("new_id"), "stored_id")
    return by_client.with_columns(prediction_id=prediction_id).selectExpr(
        "appel_id", "IF(is_new, 'creee', 'existante') AS match", "prediction_id"
    )
