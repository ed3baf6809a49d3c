"""Jobs that modify the portfolio tables in a warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.domain import EXTRACT_TIME
from riskloom.portfolio import cascade, changes, creation, premiums
from riskloom.schemas import PORTFOLIO_TABLES
from riskloom.sources.tables import open_portfolio, read_table

# Default region for a trial run of the cascading delete in a new warehouse.
DEFAULT_REGION = "northwest"


def create_clients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert a client for each valid sign-up request; return the outcome of every request."""
    warehouse = open_portfolio(spark, data_dir, warehouse_dir, "regions", "assures")
    return creation.create_clients(warehouse, read_table(spark, data_dir, "appels_api"))


def create_contracts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert a contract for each valid request from an active client; return all request outcomes."""
    warehouse = open_portfolio(spark, data_dir, warehouse_dir, "assures", "contrats")
    return creation.create_contracts(
        warehouse, read_table(spark, data_dir, "appels_api")
    )


def apply_client_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge partial updates and soft deletes into the clients table; return the updated table."""
    warehouse = open_portfolio(spark, data_dir, warehouse_dir, "regions", "assures")
    changes.apply_client_changes(warehouse, read_table(spark, data_dir, "appels_api"))
    return warehouse.read("assures")


def apply_contract_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge updates and cancellations into the contracts table; return the updated table."""
    warehouse = open_portfolio(spark, data_dir, warehouse_dir, "contrats")
    changes.apply_contract_changes(warehouse, read_table(spark, data_dir, "appels_api"))
    return warehouse.read("contrats")


def refresh_contract_premiums(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Update premiums from the latest stored predictions; return old and new values per contract."""
    warehouse = open_portfolio(
        spark, data_dir, warehouse_dir, "assures", "predictions", "contrats"
    )
    return premiums.refresh_premiums(warehouse, run_time).select(
        "contrat_id",
        "client_id",
        "ancienne_prime",
        "prime_mensuelle",
        "date_maj_prime",
        "mis_a_jour",
    )


def cascade_region_delete(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Delete a region, its clients and their predictions and contracts; report the deletions."""
    if region is None and warehouse_dir is not None:
        raise ValueError("Name the region to delete from the warehouse.")
    warehouse = open_portfolio(spark, data_dir, warehouse_dir, *PORTFOLIO_TABLES)
    region_filter = col("nom_region") == (DEFAULT_REGION if region is None else region)
    return cascade.delete_cascading(warehouse, "regions", region_filter)
