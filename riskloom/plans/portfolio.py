"""Reports on clients, contracts and stored predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.selection import MAX_PAGE_SIZE
from riskloom.portfolio import (
    clients,
    contracts,
    directory,
    overview,
    predictions,
    premiums,
)
from riskloom.sources.tables import read_table, read_tables


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active client and contract counts, risk category counts and mean predicted cost."""
    tables = read_tables(spark, data_dir, "assures", "contrats", "predictions")
    return overview.compute_portfolio_kpis(*tables)


def clients_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active clients by region: count, age, BMI, smoking and children."""
    tables = read_tables(spark, data_dir, "regions", "assures", "predictions")
    return overview.clients_by_region(*tables)


def regional_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the insurer's regional dashboard, weighting each client by prediction count."""
    tables = read_tables(spark, data_dir, "regions", "assures", "predictions")
    return overview.clients_by_region_weighted(*tables)


def smokers_by_region(
    spark: SparkSession, data_dir: str, threshold: int = overview.SMOKER_COUNT_THRESHOLD
) -> DataFrame:
    """Count active clients by region and smoking status, flagging high smoker counts."""
    tables = read_tables(spark, data_dir, "regions", "assures")
    return overview.smokers_by_region(*tables, threshold)


def premiums_by_risk_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active clients' predictions by risk category: count, mean cost and mean premium."""
    return overview.premiums_by_category(
        *read_tables(spark, data_dir, "predictions", "assures")
    )


def active_clients_page(
    spark: SparkSession,
    data_dir: str,
    offset: int = MAX_PAGE_SIZE,
    size: int = MAX_PAGE_SIZE,
    active_only: bool = True,
) -> DataFrame:
    """Return a page of clients with their region, ordered by id. Defaults to the second page."""
    tables = read_tables(spark, data_dir, "assures", "regions")
    return clients.paginate_clients(*tables, offset, size, active_only)


def search_clients(spark: SparkSession, data_dir: str, text: str = " ÉL ") -> DataFrame:
    """Search active clients by id or name substring (case-insensitive, accent-sensitive)."""
    return clients.search_active_clients(read_table(spark, data_dir, "assures"), text)


def unscored_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active clients who have never been scored."""
    return clients.find_unscored_clients(
        *read_tables(spark, data_dir, "assures", "predictions", "regions")
    )


def top_bmi_clients(spark: SparkSession, data_dir: str, max_rank: int = 5) -> DataFrame:
    """Return the active clients with the highest BMI, including ties."""
    return clients.get_top_by_bmi(
        *read_tables(spark, data_dir, "assures", "regions"), max_rank
    )


def client_report(
    spark: SparkSession, data_dir: str, client_ids: Sequence[int] | None = None
) -> DataFrame:
    """Format active clients for display, optionally filtered by id."""
    return clients.build_client_report(
        *read_tables(spark, data_dir, "assures", "regions"), client_ids
    )


def client_directory(
    spark: SparkSession,
    data_dir: str,
    order: str = "risk_desc",
    has_account: bool | None = None,
    has_active_contract: bool | None = None,
) -> DataFrame:
    """List active clients for staff, with first contract, latest risk and review flag."""
    tables = read_tables(
        spark, data_dir, "assures", "contrats", "predictions", "regions"
    )
    return directory.build_directory(*tables, order, has_account, has_active_contract)


def client_files(
    spark: SparkSession, data_dir: str, client_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return each active client's profile, contracts and scoring history."""
    tables = read_tables(
        spark, data_dir, "assures", "contrats", "predictions", "regions"
    )
    return directory.build_client_details(*tables, client_ids)


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category, premium and inputs of each client's last inserted prediction."""
    return predictions.get_latest_results(read_table(spark, data_dir, "predictions"))


def most_recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's latest prediction by date, which new calls are compared against."""
    predictions_df = read_table(spark, data_dir, "predictions")
    return predictions.get_latest_results(predictions_df, predictions.ORDER_BY_DATE)


def prediction_history(
    spark: SparkSession, data_dir: str, client_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return each client's predictions, newest first, with monthly premiums and decoded inputs."""
    return predictions.get_prediction_history(
        read_table(spark, data_dir, "predictions"), client_ids
    )


def top_active_contracts(
    spark: SparkSession, data_dir: str, limit: int = 15
) -> DataFrame:
    """Return the top active contracts by monthly premium, for active clients only."""
    tables = read_tables(spark, data_dir, "contrats", "assures", "regions")
    return contracts.get_top_by_premium(*tables, limit)


def contract_report(
    spark: SparkSession,
    data_dir: str,
    client_id: int | None = None,
    offset: int | None = None,
    size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Return contracts with monthly and annual premiums, formatted for the French locale."""
    contracts_df = read_table(spark, data_dir, "contrats")
    return contracts.build_contract_report(contracts_df, client_id, offset, size)


def stale_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active contracts whose client is unscored or changed since scoring, with the reason."""
    tables = read_tables(
        spark, data_dir, "contrats", "assures", "predictions", "regions"
    )
    return premiums.find_stale_contracts(*tables)


def suggest_contract_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a monthly premium for each active client without a contract."""
    tables = read_tables(spark, data_dir, "assures", "contrats", "predictions")
    return premiums.suggest_premiums(*tables)
