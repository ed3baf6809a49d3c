"""Merge update calls into the client and contract tables.

No call depends on the result of another, so applying them in order is equivalent to
last-write-wins per field. This is computed as an aggregation, so even hot keys are reduced
map-side before the shuffle. A version table with one row per key tracks which call last set each
field, so late or duplicate calls never overwrite newer values.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from riskloom.operators.joins import join_skewed, push_down_batch_keys
from riskloom.operators.selection import union_by_name
from riskloom.operators.validation import filter_accepted, first_failed_rule, rejected
from riskloom.portfolio.calls import CALL_ORDER, OUT_OF_WINDOW_COLUMN, deduplicate_calls
from riskloom.portfolio.clients import with_region
from riskloom.portfolio.rules import CLIENT_FIELD_RULES, CONTRACT_CONSTRAINTS
from riskloom.schemas import PRIMARY_KEYS
from riskloom.sources.warehouse import Warehouse
from riskloom.sources.workspace import materialize

QUARANTINE_TABLE = "appels_rejets"

_TARGET_COLUMNS = ("operation", "client_id", "contrat_id")


class Assignment(NamedTuple):
    """SQL expressions for a field's update condition and new value."""

    condition: str
    value: str


def _updates_fields_sql(*fields: str) -> str:
    any_listed = " OR ".join(f"array_contains(champs, '{field}')" for field in fields)
    return f"(operation = 'modifier_client' AND ({any_listed}) IS TRUE)"


CLIENT_OPERATIONS = ("modifier_client", "supprimer_client")
_CLIENT_ASSIGNMENTS = {
    **{
        field: Assignment(_updates_fields_sql(field), field)
        for field in CLIENT_FIELD_RULES
    },
    "date_modification": Assignment(
        _updates_fields_sql(*CLIENT_FIELD_RULES), "date_appel"
    ),
    "date_suppression": Assignment("operation = 'supprimer_client'", "date_appel"),
}
_CLIENT_RULES = {
    "client": f"client_connu AND NOT {OUT_OF_WINDOW_COLUMN}",
    **{
        field: f"NOT {_updates_fields_sql(field)} OR {rule}"
        for field, rule in CLIENT_FIELD_RULES.items()
    },
}

# Maps each operation to the contract field it updates from the call.
_CONTRACT_FIELDS = {
    "modifier_statut": "statut",
    "modifier_prime": "prime_mensuelle",
    "modifier_type": "type_couverture",
}
CONTRACT_OPERATIONS = ("resilier", *_CONTRACT_FIELDS)
_CONTRACT_ASSIGNMENTS = {
    "statut": Assignment(
        "operation IN ('modifier_statut', 'resilier')",
        "IF(operation = 'resilier', 'resilie', statut)",
    ),
    "prime_mensuelle": Assignment("operation = 'modifier_prime'", "prime_mensuelle"),
    "date_maj_prime": Assignment("operation = 'modifier_prime'", "date_appel"),
    "type_couverture": Assignment("operation = 'modifier_type'", "type_couverture"),
}
_CONTRACT_RULES = {
    "contrat": f"titulaire IS NOT NULL AND NOT {OUT_OF_WINDOW_COLUMN}",
    "titulaire": "operation != 'resilier' OR client_id = titulaire",
    **{
        field: f"operation != '{operation}' OR {CONTRACT_CONSTRAINTS[field]}"
        for operation, field in _CONTRACT_FIELDS.items()
    },
}


def apply_client_changes(warehouse: Warehouse, calls: DataFrame) -> None:
    """Merge partial updates and soft deletes into the client table.

    An update sets the fields listed in ``champs``; a null clears a listed name or contact field.
    Any rule violation rejects the whole call. Deleted clients can still be updated or re-deleted.
    """
    with warehouse.transaction():
        changes_df = _get_pending_calls(
            warehouse, calls, CLIENT_OPERATIONS, "champs", *CLIENT_FIELD_RULES
        )
        client_keys_df = warehouse.read("assures").selectExpr(
            "client_id", "true AS client_connu"
        )
        joined_df = join_skewed(
            changes_df, client_keys_df, "client_id", "left", spread_by="appel_id"
        )
        enriched_df = with_region(joined_df, warehouse.read("regions"))
        validated_df = enriched_df.withColumn("motif", first_failed_rule(_CLIENT_RULES))
        _merge_changes(warehouse, "assures", validated_df, _CLIENT_ASSIGNMENTS)


def apply_contract_changes(warehouse: Warehouse, calls: DataFrame) -> None:
    """Merge status, premium and coverage updates and policyholder cancellations into contracts."""
    with warehouse.transaction():
        changes_df = _get_pending_calls(
            warehouse, calls, CONTRACT_OPERATIONS, *_CONTRACT_FIELDS.values()
        )
        policyholders_df = warehouse.read("contrats").selectExpr(
            "contrat_id", "client_id AS titulaire"
        )
        joined_df = join_skewed(
            changes_df, policyholders_df, "contrat_id", "left", spread_by="appel_id"
        )
        validated_df = joined_df.withColumn("motif", first_failed_rule(_CONTRACT_RULES))
        _merge_changes(warehouse, "contrats", validated_df, _CONTRACT_ASSIGNMENTS)


def _get_pending_calls(
    warehouse: Warehouse, calls: DataFrame, operations: Sequence[str], *columns: str
) -> DataFrame:
    """Deduplicate calls and exclude those quarantined by an earlier run."""
    deduplicated_df = deduplicate_calls(calls, operations, *_TARGET_COLUMNS, *columns)
    return warehouse.unseen(deduplicated_df, "appel_id", QUARANTINE_TABLE)


def _merge_changes(
    warehouse: Warehouse,
    table: str,
    validated_df: DataFrame,
    assignments: Mapping[str, Assignment],
) -> None:
    """Quarantine rejected calls and apply accepted ones, writing only the affected rows."""
    key = PRIMARY_KEYS[table]
    versions_table = f"{table}_versions"
    validated_df = materialize(validated_df)
    warehouse.append(
        QUARANTINE_TABLE,
        rejected(validated_df).select(*CALL_ORDER, *_TARGET_COLUMNS, "motif"),
    )

    # An applied version sorts after a redelivery of the same call, keeping the merge idempotent.
    sort_key_sql = ", ".join(CALL_ORDER)
    writes_df = filter_accepted(validated_df).selectExpr(
        key,
        *(
            f"IF({condition}, struct({sort_key_sql}, false AS applied, {value} AS value), NULL) AS {field}"
            for field, (condition, value) in assignments.items()
        ),
    )
    if versions_table in warehouse.tables():
        writes_df = union_by_name(
            [
                writes_df,
                push_down_batch_keys(validated_df, warehouse.read(versions_table), key),
            ]
        )
    latest_writes_df = (
        writes_df.groupBy(key)
        .agg(
            struct(*(F.max(field).alias(field) for field in assignments)).alias("last")
        )
        .filter(" OR ".join(f"NOT last.{field}.applied" for field in assignments))
    )

    new_values = {
        field: expr(f"IF(NOT last.{field}.applied, last.{field}.value, {field})")
        for field in assignments
    }
    new_versions = (
        col(f"last.{field}")
        .withField("applied", lit(True))
        .dropFields("value")
        .alias(field)
        for field in assignments
    )
    updates_df = (
        push_down_batch_keys(validated_df, warehouse.read(table), key)
        .join(latest_writes_df, key)
        .withColumns({**new_values, "version": struct(*new_versions)})
    )
    written_df = warehouse.update(table, updates_df, extra=["version"]).rows
    warehouse.update(versions_table, written_df.select(key, "version.*"), key=key)
