"""Streaming ingestion of external data. There are no watermarks, so late data is never dropped.

Records are deduplicated against the stored table rather than with streaming state, which would
have to retain every key indefinitely.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.ingest import articles, weather
from riskloom.ingest.reports import report_load
from riskloom.sources.warehouse import Warehouse
from riskloom.streaming.runner import start

CURRENT_WEATHER_TABLE = "meteo_actuelle"


def start_article_load(
    warehouse: Warehouse, records: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Ingest articles deduplicated by URL, keeping the first valid record to arrive."""

    def process_batch(batch_df: DataFrame) -> None:
        inserted = articles.store_articles(warehouse, batch_df)
        report_load(warehouse, articles.ARTICLES_TABLE, inserted.count, rejected=0)

    return start(warehouse, "article_load", records, process_batch, interval)


def start_weather_load(
    warehouse: Warehouse,
    answers: DataFrame,
    regions: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append deduplicated readings to the history table and quarantine invalid responses."""

    def process_batch(batch_df: DataFrame) -> None:
        inserted, quarantined = weather.store_readings(warehouse, batch_df, regions)
        report_load(warehouse, weather.HISTORY_TABLE, inserted.count, quarantined.count)

    return start(warehouse, "weather_load", answers, process_batch, interval)


def start_current_weather(
    warehouse: Warehouse,
    answers: DataFrame,
    regions: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of the latest reading per region, which is the stream's only state."""

    def process_batch(batch_df: DataFrame) -> None:
        candidates = weather.extract_readings(batch_df, regions)
        if CURRENT_WEATHER_TABLE in warehouse.tables():
            candidates = candidates.unionByName(warehouse.read(CURRENT_WEATHER_TABLE))
        warehouse.replace(
            CURRENT_WEATHER_TABLE, weather.get_latest_readings(candidates)
        )

    return start(warehouse, "current_weather", answers, process_batch, interval)
