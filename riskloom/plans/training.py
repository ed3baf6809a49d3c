"""Jobs that prepare the training data, and train, evaluate and promote the models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from riskloom.models import (
    evaluation,
    features,
    linear,
    scaling,
    search,
    splits,
    training,
)
from riskloom.models.fitting import COST_SPEC, RISK_SPEC
from riskloom.models.registry import ModelRegistry
from riskloom.plans.inputs import (
    open_registry,
    open_production_registry,
    load_valid_costs,
)
from riskloom.sources.tables import read_table
from riskloom.sources.warehouse import Warehouse

LINEAR_MODEL = "cout_lineaire"

# Feature sets of the linear models evaluated for promotion, in order. One is run twice.
LINEAR_CANDIDATES = (
    ("fumeur",),
    ("age", "imc", "enfants"),
    ("age", "imc", "fumeur"),
    ("age", "imc", "fumeur"),
    ("age", "imc", "enfants", "sexe", "fumeur"),
)


def build_feature_set(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the encoded training set with both targets to CSV, then reload and return it."""
    costs_df = read_table(spark, data_dir, "frais_medicaux")
    return features.save_feature_set(Warehouse(spark, warehouse_dir), costs_df)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = splits.TEST_SHARE,
    seed: int = splits.SEED,
) -> DataFrame:
    """Return a random train/test split stratified by risk category."""
    labels_df = load_valid_costs(spark, data_dir).select(
        "dossier_id", "categorie_risque"
    )
    return splits.with_stratified_holdout(labels_df, test_fraction, seed)


def scale_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model features, scaling age, BMI and children with training set statistics."""
    costs_df = splits.with_holdout(load_valid_costs(spark, data_dir))
    scaled_df = scaling.fit_scaler(costs_df.filter(~splits.is_test())).transform(
        costs_df
    )
    feature_columns = (
        col(scaling.SCALED_COLUMNS.get(name, name)).alias(name)
        for name in features.FEATURES
    )
    return scaled_df.select("dossier_id", "ensemble", *feature_columns)


def train_cost_model(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Train the annual cost model and deploy it if it scores better; return its predictions."""
    registry = open_registry(spark, data_dir, registry_dir)
    predictions_df = training.train(
        registry, load_valid_costs(spark, data_dir), COST_SPEC
    )
    return predictions_df.select("dossier_id", "ensemble", "charges", "cout_predit")


def train_risk_model(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Train the risk classifier and deploy it if it scores better; return its predictions."""
    registry = open_registry(spark, data_dir, registry_dir)
    predictions_df = training.train(
        registry, load_valid_costs(spark, data_dir), RISK_SPEC
    )
    return predictions_df.selectExpr(
        "dossier_id",
        "ensemble",
        "categorie_risque AS categorie_reelle",
        "categorie_predite",
        "score_risque",
    )


def promote_models(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str | None = None,
    candidates: Sequence[Sequence[str]] = LINEAR_CANDIDATES,
) -> DataFrame:
    """Evaluate candidate linear cost models for promotion; return the registry's run history."""
    registry = ModelRegistry(spark, registry_dir)
    linear.submit_candidates(
        registry, LINEAR_MODEL, load_valid_costs(spark, data_dir), candidates
    )
    production_card = registry.card(LINEAR_MODEL) or {"version": 0}
    return registry.runs(LINEAR_MODEL).select(
        "essai",
        col("metriques")["r2"].cast("decimal(5,4)").alias("r2"),
        col("avant").cast("decimal(5,4)").alias("r2_avant"),
        isnotnull("version").alias("promu"),
        "version",
        col("version").eqNullSafe(production_card["version"]).alias("production"),
        "resume",
    )


def deployed_models(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Return both production models' versions and their metrics on the current holdout set."""
    registry = open_production_registry(spark, data_dir, registry_dir)
    return training.deployment_status(registry, load_valid_costs(spark, data_dir))


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on both production models and check their quality targets."""
    return evaluation.cross_validate(load_valid_costs(spark, data_dir))


def search_cost_model(
    spark: SparkSession, data_dir: str, grid: search.Grid = search.COST_GRID
) -> DataFrame:
    """Grid-search the cost model by cross-validated R²; return best and current params."""
    return search.run_grid_search(load_valid_costs(spark, data_dir), COST_SPEC, grid)


def search_risk_model(
    spark: SparkSession, data_dir: str, grid: search.Grid = search.RISK_GRID
) -> DataFrame:
    """Grid-search the classifier by cross-validated macro F1; return best and current params."""
    return search.run_grid_search(load_valid_costs(spark, data_dir), RISK_SPEC, grid)


def compare_cost_models(
    spark: SparkSession, data_dir: str, forest_depth: int = evaluation.FOREST_DEPTH
) -> DataFrame:
    """Rank a linear model, a random forest and boosted trees on held-out charges."""
    return evaluation.compare_algorithms(
        load_valid_costs(spark, data_dir), forest_depth
    )


def smoker_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts held-out charges from smoking status alone."""
    return evaluation.smoker_baseline(load_valid_costs(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cost model's eight features by importance."""
    return evaluation.feature_importance(load_valid_costs(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Compute a histogram of the cost model's residuals on the holdout set."""
    return evaluation.residual_histogram(load_valid_costs(spark, data_dir), bins)


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' training and validation scores by training set size."""
    return evaluation.learning_curves(load_valid_costs(spark, data_dir))


def risk_category_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between stored risk categories and those derived from stored costs."""
    return evaluation.category_agreement(read_table(spark, data_dir, "predictions"))
