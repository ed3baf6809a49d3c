"""Right to be forgotten: anonymise soft-deleted clients after the retention period."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, isnotnull, when

from riskloom.functions.dates import timestamp_literal
from riskloom.operators.joins import join_skewed
from riskloom.portfolio.creation import CLIENT_OUTCOMES_TABLE
from riskloom.portfolio.rules import IDENTIFYING_FIELDS
from riskloom.sources.landing import LandingZone
from riskloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOGINS_TO_REVOKE_TABLE = "comptes_a_revoquer"

RETENTION_MONTHS = 6
DAYS_PER_MONTH = 30


def find_purge_candidates(
    clients: DataFrame, run_time: datetime, retention_months: int = RETENTION_MONTHS
) -> DataFrame:
    """Return clients deleted more than ``retention_months`` ago who are still identifiable.

    The result contains no personal data.
    """
    return clients.filter(_is_due_for_purge(run_time, retention_months)).select(
        "client_id", "date_suppression", col("a_un_compte").alias("compte_a_revoquer")
    )


def purge(
    warehouse: Warehouse,
    run_time: datetime,
    retention_months: int = RETENTION_MONTHS,
    dry_run: bool = False,
) -> DataFrame:
    """Null out the purge candidates' identifying fields and queue their logins for revocation.

    Returns all clients, with ``anonymise`` flagging those purged by this run. No rows are deleted,
    so statistics are unaffected. A dry run returns the same rows without writing. Jobs never delete
    earlier output, so the purge is complete only once the paths from ``list_paths_to_erase`` are
    deleted.
    """
    with warehouse.transaction():
        flagged = warehouse.read("assures").withColumn(
            "anonymise", _is_due_for_purge(run_time, retention_months)
        )
        modified_at = when(col("anonymise"), timestamp_literal(run_time))
        updated = _anonymise_marked_rows(flagged).withColumn(
            "date_modification", coalesce(modified_at, "date_modification")
        )
        if dry_run:
            return updated
        stored = warehouse.replace("assures", updated, extra=["anonymise"]).rows
        purged_clients = stored.filter("anonymise")
        warehouse.append(
            LOGINS_TO_REVOKE_TABLE,
            purged_clients.filter("a_un_compte").select("client_id"),
        )
        anonymise_sign_ups(warehouse, purged_clients)
    if paths := list_paths_to_erase(warehouse):
        logger.warning(
            "%d paths in %s may still hold purged values", len(paths), warehouse.root
        )
    return stored


def list_paths_to_erase(warehouse: Warehouse) -> list[str]:
    """List paths that may still contain purged values: old table versions and landed API calls.

    Delete them only when no job is running and the streams have consumed all landed calls.
    """
    landing_paths = LandingZone(
        warehouse.spark, warehouse.root, "appels_api"
    ).deliveries()
    return [*warehouse.superseded_paths(), *landing_paths]


def anonymise_sign_ups(warehouse: Warehouse, clients: DataFrame) -> None:
    """Null out the given clients' identifying fields in the sign-up outcomes table."""
    if CLIENT_OUTCOMES_TABLE not in warehouse.tables():
        return
    sign_ups = warehouse.read(CLIENT_OUTCOMES_TABLE)
    purge_flags = clients.selectExpr("client_id", "true AS anonymise")
    flagged = join_skewed(
        sign_ups, purge_flags, "client_id", "left", spread_by="appel_id"
    )
    warehouse.replace(
        CLIENT_OUTCOMES_TABLE, _anonymise_marked_rows(flagged).select(*sign_ups.columns)
    )


def _is_due_for_purge(run_time: datetime, retention_months: int) -> Column:
    cutoff = timestamp_literal(
        run_time - timedelta(days=retention_months * DAYS_PER_MONTH)
    )
    is_identifiable = concat_ws("", *IDENTIFYING_FIELDS) != ""
    return (
        isnotnull("date_suppression")
        & (col("date_suppression") < cutoff)
        & is_identifiable
    )


def _anonymise_marked_rows(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {field: expr(f"IF(anonymise, NULL, {field})") for field in IDENTIFYING_FIELDS}
    )
