"""Fit distributed tree ensembles on exact feature values.

A model is a ``PipelineModel`` of the scaler, the vector assembler and the trees. MLlib's GBT
classifier is binary only, so the risk model uses a one-vs-rest classifier for each of the four
categories. A fit is a long chain of Spark jobs, shared across all classes and training sets.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from riskloom.domain import RISK_CATEGORIES
from riskloom.models.boosting import (
    TrainingBlocks,
    SubsampleConfig,
    Tree,
    train_boosted_trees,
    deal_blocks,
    find_split_intervals,
)
from riskloom.models.ensembles import as_model
from riskloom.models.features import FEATURES
from riskloom.models.scaling import (
    SCALED_COLUMNS,
    ScalerStats,
    fit_scaler,
    compute_scaler_stats,
    build_scaler,
)
from riskloom.models.splits import SEED
from riskloom.models.subsets import (
    MAX_SETS,
    SET_MASK_COLUMN,
    Subsets,
    is_in_set,
    with_set_mask,
)
from riskloom.sources.workspace import get_shared_root

ROWS_PER_TASK = 100_000
CONCURRENT_FITS = 8

# Large random forest inputs use a multiple of this many partitions, each of at most this size.
FOREST_TASKS = 12
FOREST_ROWS_PER_TASK = 1_000_000

# Split thresholds are quantiles of each feature's training values; rows keep their exact values.
SPLIT_CANDIDATES = 256

PROBABILITY_COLUMNS = tuple(f"chance_{category}" for category in RISK_CATEGORIES)

_INPUT_COLUMNS = [SCALED_COLUMNS.get(name, name) for name in FEATURES]


class Hyperparameters(NamedTuple):
    """``min_split`` is the minimum rows to split a node; ``row_share`` is the subsampling rate."""

    trees: int
    depth: int
    min_split: int = 2
    min_leaf: int = 1
    learning_rate: float = 0.1
    row_share: float = 1.0

    def as_parameters(self) -> dict:
        """Convert to MLlib parameters.

        MLlib only limits leaf size, so a minimum leaf size of half ``min_split`` is used to
        prevent smaller nodes from splitting.
        """
        return {
            "maxIter": self.trees,
            "maxDepth": self.depth,
            "minInstancesPerNode": max(self.min_leaf, math.ceil(self.min_split / 2)),
            "stepSize": self.learning_rate,
            "subsamplingRate": self.row_share,
            "maxBins": SPLIT_CANDIDATES,
            "seed": SEED,
        }


class ModelSpec(NamedTuple):
    """A model's hyperparameters, its primary metric and the threshold that metric must exceed."""

    name: str
    classify: bool
    settings: Hyperparameters
    metric: str
    objective: float


COST_SPEC = ModelSpec(
    name="cout",
    classify=False,
    settings=Hyperparameters(
        trees=100, depth=2, min_split=5, learning_rate=0.1, row_share=0.8
    ),
    metric="r2",
    objective=0.80,
)
RISK_SPEC = ModelSpec(
    name="risque",
    classify=True,
    settings=Hyperparameters(
        trees=100, depth=3, min_split=5, learning_rate=0.05, row_share=0.8
    ),
    metric="exactitude",
    objective=0.85,
)
MODEL_SPECS = (COST_SPEC, RISK_SPEC)


class NoTrainingRows(ValueError):
    """A fit was given no usable rows."""

    def __init__(self, message: str = "There are no usable rows to train on."):
        super().__init__(message)


@dataclass(eq=False)
class BoostingResult:
    """The result of a fit. Its ``pipeline`` takes seconds to build, so it is built lazily."""

    spark: SparkSession
    kind: ModelSpec
    scales: ScalerStats
    gaps: Sequence[np.ndarray]
    ensembles: Sequence[Sequence[Tree]]

    def features(self) -> list[tuple[float, float, np.ndarray]]:
        """Return each feature's mean, standard deviation and standardised split thresholds."""
        moments = (self.scales.get(name, (0.0, 1.0)) for name in FEATURES)
        return [
            (mean, stddev, ((bounds - mean) / stddev).sum(0) / 2)
            for bounds, (mean, stddev) in zip(self.gaps, moments)
        ]

    @cached_property
    def pipeline(self) -> PipelineModel:
        if self.kind.classify:
            model_type = GBTClassificationModel
            disabled_cols = {"predictionCol": "", "rawPredictionCol": ""}
            column_params = [
                {"probabilityCol": name, **disabled_cols}
                for name in PROBABILITY_COLUMNS
            ]
        else:
            model_type = GBTRegressionModel
            column_params = [{"labelCol": "charges", "predictionCol": "cout_predit"}]
        thresholds = [feature_thresholds for *_, feature_thresholds in self.features()]

        def build_ensemble(index: int) -> Model:
            params = self.kind.settings.as_parameters() | column_params[index]
            return as_model(
                self.spark, model_type, self.ensembles[index], thresholds, params
            )

        ensembles = map_concurrently(build_ensemble, range(len(column_params)))
        return PipelineModel(
            [build_scaler(self.scales), _build_assembler(), *ensembles]
        )

    @property
    def stages(self) -> list:
        return self.pipeline.stages

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.pipeline.transform(rows)


@contextmanager
def cached_for_fitting(rows: DataFrame) -> Iterator[DataFrame]:
    """Repartition and cache the rows for the duration of the ``with`` block.

    Trees subsample rows per partition. The partitioning depends only on the data, so a fit
    gives the same model on any cluster and after the loss of an executor.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(rows.sparkSession))
    num_partitions = math.ceil(rows.count() / ROWS_PER_TASK) or 1
    partitioned_df = (
        rows.repartition(num_partitions, "dossier_id")
        .sortWithinPartitions("dossier_id")
        .persist()
    )
    try:
        yield partitioned_df
    finally:
        partitioned_df.unpersist()


@contextmanager
def regrouped_for_forest(cached: DataFrame) -> Iterator[DataFrame]:
    """Yield the output of ``cached_for_fitting``, repartitioned into fewer partitions if large.

    Each task of a deep forest shuffles the aggregates of every node, hundreds of megabytes
    regardless of its row count. Sorting co-locates rows that follow the same decision paths.
    """
    row_count = cached.count()
    if row_count <= FOREST_TASKS * ROWS_PER_TASK:
        yield cached
        return
    num_partitions = FOREST_TASKS * math.ceil(
        row_count / FOREST_TASKS / FOREST_ROWS_PER_TASK
    )
    sort_cols = ("fumeur", "age", "imc", "dossier_id")
    partitioned_df = (
        cached.repartition(num_partitions, "dossier_id")
        .sortWithinPartitions(*sort_cols)
        .persist()
    )
    try:
        yield partitioned_df
    finally:
        partitioned_df.unpersist()


def fit_boosted(train_df: DataFrame, kind: ModelSpec) -> PipelineModel:
    """Fit gradient-boosted trees for a model spec on rows from ``features.get_valid_rows``."""
    [model] = fit_boosted_each([train_df], kind)
    if model is None:
        raise NoTrainingRows
    return model.pipeline


def fit_boosted_each(
    trainings: Sequence[DataFrame], kind: ModelSpec
) -> list[BoostingResult | None]:
    """Fit one boosted model per training set in shared passes, returning None for empty sets.

    Sets passed as ``Subsets`` are prepared together, and the result is reused across model specs.
    """
    if not 0 < len(trainings) <= MAX_SETS:
        batches = (
            trainings[i : i + MAX_SETS] for i in range(0, len(trainings), MAX_SETS)
        )
        return [model for batch in batches for model in fit_boosted_each(batch, kind)]
    params = kind.settings.as_parameters()
    subsample_config = SubsampleConfig(
        *(params[name] for name in ("subsamplingRate", "seed", "maxIter"))
    )
    if isinstance(trainings, Subsets):
        scaler_stats, intervals, blocks = trainings.once(
            _prepare_training_data, params["maxBins"], subsample_config
        )
    else:
        scaler_stats, intervals, blocks = _prepare_training_data(
            trainings, params["maxBins"], subsample_config
        )
    num_classes = len(RISK_CATEGORIES) if kind.classify else 0
    trees = blocks and train_boosted_trees(blocks, num_classes, params)

    def build_result(set_id: int) -> BoostingResult:
        ensembles = [trees[set_id, class_id] for class_id in range(num_classes or 1)]
        return BoostingResult(
            trainings[set_id].sparkSession,
            kind,
            scaler_stats[set_id],
            intervals[set_id],
            ensembles,
        )

    return [
        build_result(set_id) if set_id in intervals else None
        for set_id in range(len(trainings))
    ]


def _prepare_training_data(
    trainings: Sequence[DataFrame], bins: int, draws: SubsampleConfig
) -> tuple[Sequence[ScalerStats], dict, TrainingBlocks | None]:
    """Return scaler statistics for all sets, and split intervals and blocks for non-empty ones."""
    class_id = array_position(lit(list(RISK_CATEGORIES)), col("categorie_risque")) - 1
    label_cols = col("charges").cast("double").alias("value"), class_id.alias("class")
    feature_cols = [col(name).cast("double") for name in FEATURES]
    dfs = [
        df.select(SET_MASK_COLUMN, *feature_cols, *label_cols)
        for df in with_set_mask(trainings)
    ]
    combined_df = reduce(DataFrame.unionByName, dfs)
    set_ids = range(len(trainings))
    row_counts, scaler_stats = zip(
        *compute_scaler_stats(combined_df, [is_in_set(i) for i in set_ids])
    )
    if not any(row_counts):
        return scaler_stats, {}, None
    intervals = find_split_intervals(
        combined_df, [i for i in set_ids if row_counts[i]], FEATURES, bins
    )
    return (
        scaler_stats,
        intervals,
        deal_blocks(dfs, max(row_counts), FEATURES, intervals, draws),
    )


def fit_pipeline(train_df: DataFrame, *estimators: Estimator) -> PipelineModel:
    """Fit the scaler, then fit the estimators concurrently on the scaled features."""
    if train_df.isEmpty():
        raise NoTrainingRows
    feature_stages = [fit_scaler(train_df), _build_assembler()]
    prepared_df = PipelineModel(feature_stages).transform(train_df)
    return PipelineModel(
        [
            *feature_stages,
            *map_concurrently(lambda est: est.fit(prepared_df), estimators),
        ]
    )


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=_INPUT_COLUMNS, outputCol="features")


def truncate_ensemble(model: PipelineModel, num_trees: int) -> PipelineModel:
    """Return the model truncated to its first ``num_trees`` trees, without refitting."""
    scaler, assembler, *ensembles = model.stages

    def truncate(ensemble: Model) -> Model:
        # Only the Scala API has the constructor that takes trees.
        java_model = ensemble._java_obj
        java_class = getattr(
            SparkSession.active()._jvm, java_model.getClass().getName()
        )
        trees_and_weights = (
            java_model.trees()[:num_trees],
            java_model.treeWeights()[:num_trees],
        )
        truncated = type(ensemble)(java_class(java_model.uid(), *trees_and_weights))
        return truncated.copy(ensemble.extractParamMap())

    return PipelineModel([scaler, assembler, *map(truncate, ensembles)])


@contextmanager
def meanwhile(work: Callable[[], object]) -> Iterator[Future]:
    """Run ``work`` in a background thread in the caller's job group, and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(SparkSession.active())(work))


def map_concurrently(work: Callable, items: Iterable) -> list:
    """Apply ``work`` to each item, in threads that inherit the caller's Spark job group."""
    # Wrap once per item, since threads must not share one copy of the job properties.
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [pool.submit(inherit_properties(work), item) for item in items]
        return [future.result() for future in futures]
