"""Streaming jobs that process all available input and return the target table.

The first run in a warehouse backfills the historical data in ``data_dir`` in several batches.
Later runs resume from the checkpoint and process only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.ingest import articles, weather
from riskloom.plans.inputs import production_underwriter
from riskloom.sources.landing import LandingZone
from riskloom.sources.tables import open_portfolio, read_table
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming import backfill, loads, portfolio


def stream_article_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load articles incrementally, deduplicating by URL across batches and restarts."""
    warehouse = Warehouse(spark, warehouse_dir)
    start_query = partial(loads.start_article_load, warehouse)
    _backfill_table(warehouse, data_dir, "articles_bruts", "brut_id", start_query)
    return warehouse.read(articles.ARTICLES_TABLE).drop("article_id")


def stream_weather_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append weather readings from incoming files to the history table exactly once."""
    warehouse = Warehouse(spark, warehouse_dir)
    regions_df = read_table(spark, data_dir, "regions")
    start_query = partial(loads.start_weather_load, warehouse, regions=regions_df)
    _backfill_table(warehouse, data_dir, "meteo_brute", "reponse_id", start_query)
    return warehouse.read(weather.HISTORY_TABLE).select(*weather.READING_COLUMNS)


def stream_latest_weather(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the current weather table with each region's latest reading as data arrives."""
    warehouse = Warehouse(spark, warehouse_dir)
    regions_df = read_table(spark, data_dir, "regions")
    start_query = partial(loads.start_current_weather, warehouse, regions=regions_df)
    _backfill_table(warehouse, data_dir, "meteo_brute", "reponse_id", start_query)
    return warehouse.read(loads.CURRENT_WEATHER_TABLE)


def stream_client_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge updates and soft deletes into the client table, handling late and duplicate events."""
    warehouse = open_portfolio(spark, data_dir, warehouse_dir, "regions", "assures")
    start_query = partial(portfolio.start_client_changes, warehouse)
    _backfill_table(warehouse, data_dir, "appels_api", "appel_id", start_query)
    return warehouse.read("assures")


def stream_portfolio_kpis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the monitoring page's portfolio KPIs as predictions arrive."""
    warehouse = open_portfolio(spark, data_dir, warehouse_dir, "assures", "contrats")
    start_query = partial(portfolio.start_headline_figures, warehouse)
    _backfill_table(warehouse, data_dir, "predictions", "prediction_id", start_query)
    return warehouse.read(portfolio.KPI_TABLE)


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Process each incoming scoring request once, using the production models."""
    warehouse = Warehouse(spark, warehouse_dir)
    regions_df = read_table(spark, data_dir, "regions")
    with production_underwriter(spark, data_dir, registry_dir) as underwriter:

        def start_query(calls_df: DataFrame) -> StreamingQuery:
            return portfolio.start_scoring_stream(
                warehouse, underwriter.ready(), calls_df, regions_df
            )

        _backfill_table(warehouse, data_dir, "appels_api", "appel_id", start_query)
    return warehouse.read(portfolio.SCORING_RESPONSES_TABLE)


def _backfill_table(
    warehouse: Warehouse, data_dir: str, table: str, order_by: str, start_query
) -> None:
    landing = LandingZone(warehouse.spark, warehouse.root, table)
    backfill.run_backfill(
        landing, read_table(warehouse.spark, data_dir, table), order_by, start_query
    )
