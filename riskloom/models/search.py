"""Hyperparameter grid search with cross-validation. Deployed models are never modified."""

import itertools
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.models.fitting import (
    ModelSpec,
    NoTrainingRows,
    Hyperparameters,
    cached_for_fitting,
    truncate_ensemble,
    fit_boosted,
    map_concurrently,
)
from riskloom.models.prediction import measure
from riskloom.models.splits import NUM_FOLDS, is_test, random_fold, with_holdout
from riskloom.models.training import compute_holdout_metrics, mean_and_stddev
from riskloom.operators.selection import union_by_name

Grid = Mapping[str, Sequence]

# Candidate values for each ``Hyperparameters`` field: 432 combinations per model.
COST_GRID = {
    "trees": (100, 150, 200),
    "depth": (2, 3, 4, 5),
    "min_split": (2, 5, 10),
    "min_leaf": (1, 2),
    "learning_rate": (0.05, 0.1, 0.2),
    "row_share": (0.8, 1.0),
}
RISK_GRID = {**COST_GRID, "depth": (2, 3), "row_share": (0.7, 0.8, 0.9, 1.0)}

# Report column name for each ``Hyperparameters`` field.
_HYPERPARAMETER_COLUMNS = (
    "arbres",
    "profondeur",
    "min_division",
    "min_feuille",
    "taux",
    "part_lignes",
)


def expand_grid(spec: ModelSpec, grid: Grid) -> list[Hyperparameters]:
    """List the current hyperparameters, then all other combinations. Omitted fields are unchanged."""
    overrides = (
        dict(zip(grid, values)) for values in itertools.product(*grid.values())
    )
    return list(
        dict.fromkeys(
            [spec.settings, *(spec.settings._replace(**o) for o in overrides)]
        )
    )


def cross_validate_candidates(
    train_df: DataFrame, spec: ModelSpec, candidates: Sequence[Hyperparameters]
) -> dict[Hyperparameters, float | None]:
    """Return each candidate's mean R-squared or macro F1 across the five folds in ``fold``.

    Candidates that differ only in their number of trees share one fit, truncated to each size.
    """
    candidate_groups = defaultdict(list)
    for params in candidates:
        candidate_groups[
            tuple(params._replace(trees=0).as_parameters().values())
        ].append(params)

    def evaluate_group(
        task: tuple[list[Hyperparameters], int],
    ) -> dict[Hyperparameters, float | None]:
        group = task[0]
        is_validation = col("fold") == task[1]
        try:
            model = fit_boosted(
                train_df.filter(~is_validation), spec._replace(settings=max(group))
            )
        except NoTrainingRows:
            return {}
        score_by_num_trees = {}
        for num_trees in {params.trees for params in group}:
            scores = measure(
                train_df.filter(is_validation), truncate_ensemble(model, num_trees)
            )
            score_by_num_trees[num_trees] = (
                scores.macro_f1 if spec.classify else scores.main
            )
        return {params: score_by_num_trees[params.trees] for params in group}

    results = map_concurrently(
        evaluate_group, itertools.product(candidate_groups.values(), range(NUM_FOLDS))
    )
    return {
        params: mean_and_stddev(result.get(params) for result in results)[0]
        for params in candidates
    }


def run_grid_search(valid_df: DataFrame, spec: ModelSpec, grid: Grid) -> DataFrame:
    """Return two rows comparing the best (``candidat``) and current (``actuel``) hyperparameters.

    The search uses only the training split. Both choices are then refitted on that whole split
    and evaluated on the holdout set. Ties favour the current hyperparameters.
    """
    split_df = with_holdout(valid_df)
    with cached_for_fitting(split_df.withColumn("fold", random_fold())) as cached_df:
        train_df = cached_df.filter(~is_test())
        row_count = cached_df.count()
        cv_scores = cross_validate_candidates(train_df, spec, expand_grid(spec, grid))
        scored_candidates = (
            params for params, score in cv_scores.items() if score is not None
        )
        best_params = max(scored_candidates, key=cv_scores.get, default=spec.settings)
        choices = {"candidat": best_params, "actuel": spec.settings}
        refitted_models = map_concurrently(
            lambda params: fit_boosted(train_df, spec._replace(settings=params)),
            choices.values(),
        )
    metric_names = ("exactitude", "f1") if spec.classify else ("r2", "mae")
    return union_by_name(
        compute_holdout_metrics(split_df, spec, model).select(
            lit(choice).alias("choix"),
            lit(row_count).cast("bigint").alias("nb"),
            *(
                lit(value).alias(name)
                for name, value in zip(_HYPERPARAMETER_COLUMNS, params)
            ),
            lit(cv_scores[params]).cast("double").alias("score_cv"),
            *(col(name).alias(f"{name}_test") for name in metric_names),
        )
        for (choice, params), model in zip(choices.items(), refitted_models)
    )
