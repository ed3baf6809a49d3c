"""Input loaders shared by multiple jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from riskloom.models.features import get_valid_rows
from riskloom.models.fitting import meanwhile
from riskloom.models.registry import ModelRegistry
from riskloom.models.training import deploy_missing
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import get_shared_root
from riskloom.underwriting.scoring import DeferredUnderwriter, Underwriter


def load_valid_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the medical cost records that are valid for training, with features encoded."""
    return get_valid_rows(read_table(spark, data_dir, "frais_medicaux"))


def open_registry(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> ModelRegistry:
    """Open the given registry, or a default one keyed by application ID and training data hash."""
    if registry_dir is None:
        digest = (
            load_valid_costs(spark, data_dir)
            .agg(F.hex(bit_xor(xxhash64("*"))))
            .first()[0]
        )
        registry_dir = f"{get_shared_root(spark)}/models-{spark.sparkContext.applicationId}-{digest}"
    return ModelRegistry(spark, registry_dir)


def open_production_registry(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> ModelRegistry:
    """Open the given registry unchanged, or the default registry with both models deployed."""
    registry = open_registry(spark, data_dir, registry_dir)
    if registry_dir is None:
        deploy_missing(registry, load_valid_costs(spark, data_dir))
    return registry


@contextmanager
def production_underwriter(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> Iterator[Underwriter]:
    """Yield an underwriter backed by ``open_production_registry``.

    Training leaves cores idle between tree levels, so it runs in the background and the ``with``
    block proceeds until it needs a model.
    """

    def load_underwriter() -> Underwriter:
        return Underwriter(open_production_registry(spark, data_dir, registry_dir))

    if registry_dir is None:
        with meanwhile(load_underwriter) as pending_underwriter:
            yield DeferredUnderwriter(pending_underwriter)
    else:
        yield load_underwriter()
