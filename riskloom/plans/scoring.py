"""Scoring and pricing jobs.

Scoring uses the production models in ``registry_dir`` and fails if either is missing. Without a
registry, both models are trained on the billed costs and deployed, once per Spark application.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.domain import EXTRACT_TIME
from riskloom.plans.inputs import open_production_registry, production_underwriter
from riskloom.portfolio import premiums
from riskloom.schemas import PORTFOLIO_TABLES
from riskloom.sources.tables import open_portfolio, read_table, read_tables
from riskloom.sources.warehouse import Warehouse
from riskloom.underwriting import replay, repricing, requests, scoring


def price_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive category, decision, premium and margin for each billed cost using only the rules."""
    costs_df = read_table(spark, data_dir, "frais_medicaux")
    return premiums.price_costs(
        costs_df.selectExpr("dossier_id", "charges AS cout"), "cout"
    )


def reapply_pricing_rules(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate stored premiums and decisions against the rules, rejecting unknown categories."""
    predictions_df = read_table(spark, data_dir, "predictions")
    return premiums.audit_prices(Warehouse(spark, warehouse_dir), predictions_df)


def score_portfolio(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score all active clients with both models; write and return the offers."""
    warehouse = open_portfolio(spark, data_dir, warehouse_dir, "regions", "assures")
    underwriter = scoring.Underwriter(
        open_production_registry(spark, data_dir, registry_dir)
    )
    return scoring.score_clients(warehouse, underwriter)


def score_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Process scoring requests, storing a prediction only when a client's inputs have changed."""
    warehouse = open_portfolio(
        spark, data_dir, warehouse_dir, "regions", "assures", "predictions"
    )
    calls_df = read_table(spark, data_dir, "appels_api")
    with production_underwriter(spark, data_dir, registry_dir) as underwriter:
        return requests.process_scoring_requests(warehouse, underwriter, calls_df).drop(
            "date_appel", "motif"
        )


def quote_premiums(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Quote premiums for self-service form requests from weight and height; nothing is stored."""
    tables = read_tables(spark, data_dir, "appels_api", "assures", "regions")
    underwriter = scoring.Underwriter(
        open_production_registry(spark, data_dir, registry_dir)
    )
    return scoring.generate_quotes(underwriter, *tables)


def reprice_stale_contracts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    registry_dir: str | None = None,
    run_time: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Rescore clients with stale contracts, then update and return those contracts."""
    warehouse = open_portfolio(spark, data_dir, warehouse_dir, *PORTFOLIO_TABLES)
    with production_underwriter(spark, data_dir, registry_dir) as underwriter:
        return repricing.reprice_contracts(warehouse, underwriter, run_time)


def replay_call_log(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Replay all API calls in order on clients, contracts and predictions; return the clients."""
    warehouse = open_portfolio(spark, data_dir, warehouse_dir, *PORTFOLIO_TABLES)
    with production_underwriter(spark, data_dir, registry_dir) as underwriter:
        replay.replay_api_calls(
            warehouse, underwriter, read_table(spark, data_dir, "appels_api")
        )
    return replay.summarize_clients(warehouse)
