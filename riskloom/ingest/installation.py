"""Bootstrap an empty warehouse and deploy both models."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from riskloom.functions.literals import small_table
from riskloom.ingest import articles, client_import, regional, scraping, weather
from riskloom.models import features
from riskloom.models.fitting import MODEL_SPECS, meanwhile
from riskloom.models.registry import ModelRegistry
from riskloom.models.training import deploy_missing
from riskloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maps each installed table to the quarantine table counted in the installation report, if any.
TABLES = {
    "regions": None,
    "assures": client_import.QUARANTINE_TABLE,
    "predictions": None,
    "contrats": None,
    regional.STATISTICS: None,
    features.FEATURE_SET_TABLE: features.QUARANTINE,
    articles.ARTICLES_TABLE: None,
    weather.HISTORY_TABLE: weather.QUARANTINE,
}


def install(
    warehouse: Warehouse,
    registry: ModelRegistry,
    lines_df: DataFrame,
    read_table: Callable[[str], DataFrame],
    run_time: datetime,
) -> None:
    """Seed the portfolio from CSV lines, then load the other sources and train the models.

    ``read_table`` returns an input table by name. A failed seed aborts the job. The later steps
    are independent, so all are attempted and their errors are raised together. Every step is
    idempotent, so a rerun completes a partial installation. Training writes only to the registry,
    so it runs concurrently with the loads.
    """
    with warehouse.transaction():
        client_import.seed(warehouse, lines_df, read_table("regions"), run_time)
        for table in TABLES.keys() - warehouse.tables():
            warehouse.clear(table)
    regions = warehouse.read("regions")

    failures = {}

    def run_step(name: str, step: Callable[[], object]) -> None:
        try:
            step()
        except Exception as error:
            logger.exception("Installing the %s failed", name)
            failures[name] = error

    def save_features() -> None:
        if not warehouse.count(features.FEATURE_SET_TABLE):
            features.save_feature_set(warehouse, read_table("frais_medicaux"))

    def train_models() -> None:
        if "models" not in failures:
            deploy_missing(registry, warehouse.read(features.FEATURE_SET_TABLE))

    load_steps = {
        "statistics": lambda: regional.load_statistics(
            warehouse, read_table("stats_externes"), regions, run_time
        ),
        "news": lambda: scraping.scrape(warehouse, read_table("pages_web")),
        "weather": lambda: weather.load_responses(
            warehouse, read_table("meteo_brute"), regions
        ),
    }
    run_step("models", save_features)
    with meanwhile(train_models) as training_future:
        for name, load_step in load_steps.items():
            run_step(name, load_step)
        run_step("models", training_future.result)
    if failures:
        raise ExceptionGroup(
            f"Not installed: {', '.join(failures)}.", list(failures.values())
        )


def build_installation_report(
    warehouse: Warehouse, registry: ModelRegistry
) -> DataFrame:
    """Count stored and rejected rows per table, and loadable production versions per model."""

    def count_rejected(quarantine: str | None) -> int | None:
        return warehouse.count(quarantine) if quarantine in warehouse.tables() else None

    def count_loadable_versions(model_name: str) -> int:
        return int(
            registry.is_deployed(model_name) and bool(registry.load(model_name).stages)
        )

    rows = [
        (table, warehouse.count(table), count_rejected(quarantine))
        for table, quarantine in TABLES.items()
    ]
    rows += [
        (f"modele_{spec.name}", count_loadable_versions(spec.name), None)
        for spec in MODEL_SPECS
    ]
    return small_table(
        warehouse.spark, rows, "element string, nb bigint, nb_rejets bigint"
    )
