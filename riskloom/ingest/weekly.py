"""Weekly refresh of external data: runs the article load, then the weather load."""

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, now

from riskloom.functions.dates import week_start
from riskloom.ingest import articles, weather
from riskloom.ingest.reports import report_load
from riskloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUN_LOG_TABLE = "journal_chargements"
LOADS = ("articles", "meteo")


class RefreshFailed(RuntimeError):
    """At least one load failed. Both were attempted, and the errors are in the run log."""


def refresh(
    warehouse: Warehouse,
    read_table: Callable[[str], DataFrame],
    first_week: date | None = None,
    last_week: date | None = None,
) -> None:
    """Incrementally load new records, optionally limited to the weeks between two Mondays.

    ``read_table`` returns an input table by name. Each load reads its own inputs, so even a missing
    table fails only one of them.

    Any number of pending weeks is backfilled in a single pass, producing the same articles,
    readings and weekly counts as one run per week in chronological order. Each load is committed
    together with its log rows, so an interrupted run can safely be restarted.
    """

    def read_date_range(table: str) -> DataFrame:
        df = read_table(table)
        if first_week:
            df = df.filter(col("date_collecte") >= first_week)
        if last_week:
            df = df.filter(col("date_collecte") < last_week + timedelta(weeks=1))
        return df

    loads = {
        "articles": lambda: _load_articles(
            warehouse, read_date_range("articles_bruts")
        ),
        "meteo": lambda: _load_weather(
            warehouse, read_date_range("meteo_brute"), read_table("regions")
        ),
    }
    if failed := [
        name for name in LOADS if not _run_and_log(warehouse, name, loads[name])
    ]:
        raise RefreshFailed(
            f"Failed loads: {', '.join(failed)}; see the table {RUN_LOG_TABLE}."
        )


def _load_articles(warehouse: Warehouse, raw_articles: DataFrame) -> DataFrame:
    with_week = raw_articles.withColumn("semaine", week_start(col("date_collecte")))
    inserted = articles.store_articles(
        warehouse, with_week, precedence=["semaine", "brut_id"]
    )
    report_load(warehouse, articles.ARTICLES_TABLE, inserted.count, rejected=0)
    return _count_inserted_by_week(
        raw_articles, inserted.rows.selectExpr("date_scraping AS date_collecte")
    )


def _load_weather(
    warehouse: Warehouse, responses: DataFrame, regions: DataFrame
) -> DataFrame:
    inserted, quarantined = weather.store_readings(warehouse, responses, regions)
    report_load(warehouse, weather.HISTORY_TABLE, inserted.count, quarantined.count)
    return _count_inserted_by_week(responses, inserted.rows)


def _count_inserted_by_week(source: DataFrame, inserted: DataFrame) -> DataFrame:
    """Count inserted rows for every week in the source, including weeks with no inserts."""
    week = week_start(col("date_collecte")).alias("semaine")
    ones = inserted.select(week, lit(1).alias("inseres"))
    zeros = source.select(week, lit(0).alias("inseres"))
    return ones.union(zeros).groupBy("semaine").agg(F.sum("inseres").alias("inseres"))


def _run_and_log(
    warehouse: Warehouse, name: str, load: Callable[[], DataFrame]
) -> bool:
    """Run a load, log its weekly counts or any exception, and return whether it succeeded."""

    def append_run_log(counts: DataFrame, error: str | None) -> None:
        outcome = {"chargement": lit(name), "erreur": lit(error).cast("string")}
        warehouse.append(
            RUN_LOG_TABLE, counts.withColumns({**outcome, "date_execution": now()})
        )

    try:
        with warehouse.transaction():
            append_run_log(load(), None)
    except Exception as error:
        logger.exception("The %s load failed", name)
        append_run_log(
            warehouse.spark.sql("SELECT date(NULL) AS semaine, 0L AS inseres"),
            str(error),
        )
        return False
    return True


def weekly_counts(run_log: DataFrame) -> DataFrame:
    """Return each load's inserted row count and running total per collection week."""
    cumulative_window = Window.orderBy("semaine")
    inserted = (
        run_log.filter(isnull("erreur"))
        .groupBy("semaine")
        .agg(
            *(
                expr(f"sum(IF(chargement = '{load}', inseres, 0)) AS {load}")
                for load in LOADS
            )
        )
    )
    return inserted.select(
        "semaine",
        col("articles").alias("articles_inseres"),
        F.sum("articles").over(cumulative_window).alias("articles_total"),
        col("meteo").alias("meteo_inseres"),
        F.sum("meteo").over(cumulative_window).alias("meteo_total"),
    )
