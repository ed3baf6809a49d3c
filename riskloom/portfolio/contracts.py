"""Contract queries and reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from riskloom.functions.numbers import format_french
from riskloom.functions.text import capitalize
from riskloom.functions.underwriting import to_yearly_amount
from riskloom.operators.joins import join_skewed
from riskloom.operators.selection import MAX_PAGE_SIZE, paginate, top_rows
from riskloom.portfolio.clients import filter_active, with_region

NO_END_DATE_LABEL = "—"


def filter_in_force(contracts: DataFrame) -> DataFrame:
    """Return contracts whose status is exactly ``actif``, regardless of their dates."""
    return contracts.filter(col("statut") == "actif")


def join_policyholders(
    contracts: DataFrame, policyholders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join contracts to a table with one row per client, handling skew on ``client_id``."""
    return join_skewed(
        contracts, policyholders, "client_id", how, spread_by="contrat_id"
    )


def get_top_by_premium(
    contracts: DataFrame, clients: DataFrame, regions: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the in-force contracts with the highest premiums, breaking ties by lowest id.

    Only contracts of active clients in known regions are included.
    """
    policyholders = filter_active(clients).select(
        "client_id", "age", "sexe", "region_id"
    )
    enriched = with_region(
        join_policyholders(filter_in_force(contracts), policyholders), regions, "inner"
    ).select(
        "client_id",
        "age",
        "sexe",
        "nom_region",
        "contrat_id",
        "type_couverture",
        "prime_mensuelle",
        "date_debut",
    )
    return top_rows(enriched, [desc("prime_mensuelle"), "contrat_id"], limit)


def build_contract_report(
    contracts: DataFrame,
    client_id: int | None = None,
    offset: int | None = None,
    page_size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Format contracts for the French locale, paginating by id if ``offset`` is given."""
    if client_id is not None:
        contracts = contracts.filter(col("client_id") == client_id)
    if offset is not None:
        contracts = paginate(contracts, ["contrat_id"], offset, page_size)
    premium = col("prime_mensuelle")
    return contracts.select(
        "contrat_id",
        "client_id",
        capitalize("type_couverture").alias("type_couverture"),
        capitalize("statut").alias("statut"),
        format_french(premium, 2).alias("prime_mensuelle"),
        format_french(to_yearly_amount(premium), 2).alias("prime_annuelle"),
        col("date_debut").cast("string").alias("debut"),
        coalesce(col("date_fin").cast("string"), lit(NO_END_DATE_LABEL)).alias("fin"),
    )
