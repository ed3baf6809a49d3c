"""Jobs that load and report on weather API responses."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.ingest import weather
from riskloom.operators.selection import MAX_PAGE_SIZE
from riskloom.sources.tables import read_tables
from riskloom.sources.warehouse import Warehouse


def load_weather(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest raw responses and append their readings to the history table; return that table."""
    warehouse = Warehouse(spark, warehouse_dir)
    weather.load_responses(warehouse, *_read_inputs(spark, data_dir))
    return warehouse.read(weather.HISTORY_TABLE).select(*weather.READING_COLUMNS)


def weather_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each collection run: valid responses, failure reasons and whether all failed."""
    return weather.build_run_report(*_read_inputs(spark, data_dir))


def latest_weather(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Apply the filters, then return the latest reading for each region."""
    return weather.get_latest_readings(
        weather.extract_readings(*_read_inputs(spark, data_dir)), region, season
    )


def weather_history_page(
    spark: SparkSession,
    data_dir: str,
    region: str | None = "southeast",
    season: str | None = "hiver",
    offset: int = 0,
    size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Return a page of readings for a region and season, newest first; None disables a filter."""
    readings_df = weather.extract_readings(*_read_inputs(spark, data_dir))
    return weather.get_history_page(readings_df, region, season, offset, size)


def weather_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all weather readings for display."""
    return weather.build_weather_report(
        weather.extract_readings(*_read_inputs(spark, data_dir))
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "meteo_brute", "regions")
