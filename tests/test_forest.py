"""Test the algorithm comparison on a table that is treated as large."""

from pyspark.sql.functions import spark_partition_id

from riskloom.models import evaluation, fitting
from riskloom.plans import training
from tests.results import collect_by_key
from tests.test_boosting import generate_synthetic_bills


def test_forest_fits_full_training_set_in_few_partitions(
    spark, tables, two_trees, monkeypatch
):
    monkeypatch.setattr(fitting, "ROWS_PER_TASK", 60)
    monkeypatch.setattr(evaluation, "FOREST_TREES", 5)
    partition_sizes = []

    def fit_pipeline_spy(df, *estimators):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return fitting.fit_pipeline(df, *estimators)

    monkeypatch.setattr(evaluation, "fit_pipeline", fit_pipeline_spy)
    data_dir = tables(frais_medicaux=generate_synthetic_bills(1))
    forest_metrics = collect_by_key(
        training.compare_cost_models(spark, data_dir, 3), "algorithme"
    )["foret"]
    assert (
        len(partition_sizes) == 12
        and sum(partition_sizes) == 1_500 - forest_metrics["nb_test"]
    )
    assert forest_metrics["nb"] == 1_500 and forest_metrics["r2"] > 0.8
