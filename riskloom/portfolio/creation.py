"""Create clients and contracts from API calls.

Each call's outcome is stored in a dedicated outcomes table. It records rejected calls with their
reasons and makes creation idempotent: a call replayed in a later run creates nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from riskloom.functions.text import null_if_empty, strip, upper_first
from riskloom.operators.joins import join_skewed
from riskloom.operators.ordering import with_row_number
from riskloom.operators.validation import filter_accepted, first_failed_rule, rejected
from riskloom.portfolio.calls import CALL_ORDER, OUT_OF_WINDOW_COLUMN, deduplicate_calls
from riskloom.portfolio.clients import filter_active, with_region
from riskloom.portfolio.rules import CLIENT_FIELD_RULES, CONTRACT_CONSTRAINTS
from riskloom.sources.warehouse import Warehouse
from riskloom.sources.workspace import materialize

CLIENT_OUTCOMES_TABLE = "creations_assures"
CONTRACT_OUTCOMES_TABLE = "creations_contrats"

_CLIENT_FIELDS = (
    "nom",
    "prenom",
    "region_id",
    "age",
    "sexe",
    "imc",
    "enfants",
    "fumeur",
    "a_un_compte",
    "email",
    "telephone",
)
_CONTRACT_TERMS = ("prime_mensuelle", "date_debut", "date_fin", "type_couverture")
_CONTRACT_RULES = {
    "prime": CONTRACT_CONSTRAINTS["prime_mensuelle"],
    "type": CONTRACT_CONSTRAINTS["type_couverture"],
    "dates": f"date_debut IS NOT NULL AND ({CONTRACT_CONSTRAINTS['date_fin']})",
    "client": f"client_actif AND NOT {OUT_OF_WINDOW_COLUMN}",
}


def create_clients(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Insert a client for each new, valid sign-up and return all sign-up outcomes to date.

    Names are trimmed and their first letter is uppercased. Clients get consecutive ids in call
    order. Rejected calls are stored with ``motif``, the first invalid field, and no personal data.
    """
    normalized_columns = {
        **{name: null_if_empty(upper_first(strip(name))) for name in ("nom", "prenom")},
        **{name: null_if_empty(name) for name in ("email", "telephone")},
        "a_un_compte": coalesce("a_un_compte", lit(False)),
    }
    sign_ups = deduplicate_calls(calls, ["creer_client"], *_CLIENT_FIELDS).withColumns(
        normalized_columns
    )
    with warehouse.transaction():
        new_sign_ups = warehouse.unseen(sign_ups, "appel_id", CLIENT_OUTCOMES_TABLE)
        enriched = with_region(new_sign_ups, warehouse.read("regions"))
        validated = materialize(
            enriched.withColumn("motif", first_failed_rule(CLIENT_FIELD_RULES))
        )
        new_clients = with_row_number(
            filter_accepted(validated),
            "client_id",
            CALL_ORDER,
            start=warehouse.next_id("assures"),
        ).selectExpr(
            "appel_id",
            "motif",
            "client_id",
            *_CLIENT_FIELDS,
            "date_appel date_creation",
        )
        rejected_calls = rejected(validated).select("appel_id", "motif")
        outcomes = warehouse.append(
            CLIENT_OUTCOMES_TABLE,
            new_clients.unionByName(rejected_calls, allowMissingColumns=True),
        )
        null_timestamps = dict.fromkeys(
            ("date_suppression", "date_modification"), lit(None)
        )
        warehouse.append(
            "assures", filter_accepted(outcomes.rows).withColumns(null_timestamps)
        )
    return warehouse.read(CLIENT_OUTCOMES_TABLE)


def create_contracts(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Insert a contract for each new, valid request and return all request outcomes to date.

    The client must exist and be active. Contracts get consecutive ids in call order.
    """
    requests = deduplicate_calls(
        calls, ["creer_contrat"], "client_id", *_CONTRACT_TERMS
    )
    with warehouse.transaction():
        new_requests = warehouse.unseen(requests, "appel_id", CONTRACT_OUTCOMES_TABLE)
        active_clients = filter_active(warehouse.read("assures")).selectExpr(
            "client_id", "true AS client_actif"
        )
        enriched = join_skewed(
            new_requests, active_clients, "client_id", "left", spread_by="appel_id"
        )
        validated = materialize(
            enriched.withColumn("motif", first_failed_rule(_CONTRACT_RULES))
        )
        new_contracts = with_row_number(
            filter_accepted(validated),
            "contrat_id",
            CALL_ORDER,
            start=warehouse.next_id("contrats"),
        ).selectExpr(
            "appel_id",
            "motif",
            "contrat_id",
            "client_id",
            "'actif' AS statut",
            *_CONTRACT_TERMS,
            "date_appel AS date_creation",
            "date_appel AS date_maj_prime",
        )
        rejected_calls = rejected(validated).select(
            "appel_id", "motif", "client_id", *_CONTRACT_TERMS
        )
        outcomes = warehouse.append(
            CONTRACT_OUTCOMES_TABLE,
            new_contracts.unionByName(rejected_calls, allowMissingColumns=True),
        )
        warehouse.append("contrats", filter_accepted(outcomes.rows))
    return warehouse.read(CONTRACT_OUTCOMES_TABLE)
