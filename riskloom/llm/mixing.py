"""Sampling rates that rebalance a corpus to target domain and source weights.

Each document has a soft domain assignment, given by a classifier's posterior, and exactly one
source. Its rate is its expected number of copies. The rates minimise the squared differences
between expected and target token totals, each divided by the current total, subject to
``0 <= rate <= max_rate``. They are fitted by projected gradient descent from uniform rates.

Rates are stored in a narrow table with one row per document, and source totals in a table with one
row per source, so neither count is limited. Each step joins the two and aggregates the result; only
domain totals are collected to the driver. All logic uses built-in DataFrame functions.
"""

import functools
import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from riskloom.functions.draws import uniform
from riskloom.functions.literals import array_literal, small_table
from riskloom.llm.columns import (
    text_or_empty,
    unique_column_name,
    hash128,
    with_struct_fields,
)
from riskloom.llm.domains import DomainModel, compute_domain_posteriors
from riskloom.operators.joins import broadcast_if_small, join_skewed
from riskloom.sources.workspace import materialize

logger = logging.getLogger(__name__)

STEPS_PER_CHECKPOINT = 10


@dataclass(frozen=True)
class MixtureConfig:
    """Target corpus mixture and optimiser settings.

    ``domains`` and ``sources`` are either weights by name, where omitted names get zero weight, or
    an exponent on the current token totals: 0 gives uniform weights and 1 keeps the current mix.
    With an exponent, rows with a null source form one additional source; with None, sources are
    ignored. ``size`` is the ratio of target to current tokens. Fitting stops when no total changes
    by more than ``tolerance`` times its current size, or with a warning after ``max_steps``.
    """

    domains: Mapping[str, float] | float = 0.5
    sources: Mapping[str, float] | float | None = 0.0
    size: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-3
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self):
        for weights in (self.domains, self.sources):
            if isinstance(weights, Mapping) and min(weights.values(), default=0) < 0:
                raise ValueError("Target weights must not be negative.")


def compute_mixing_rates(
    docs: DataFrame,
    model: DomainModel,
    config: MixtureConfig = MixtureConfig(),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, ``posterior`` (in the model's domain order), ``rate`` and ``copies``.

    ``copies`` is the rate after seeded stochastic rounding. Weights are normalised over the domains
    and sources that have tokens, and infeasible targets are approximated as closely as possible.
    Null or blank text has no tokens and gets the rate of an average text from its source. Returns
    one row per input row; duplicates are all counted and get the same result. Ids may be null.
    """
    *join_keys, result_col = (
        unique_column_name(docs, prefix)
        for prefix in ("key", "check", "source", "fitted")
    )
    source = (lit(None) if config.sources is None else col(source_col)).cast("string")
    content_hash = hash128(id_col, text_or_empty(text_col))
    hashes = content_hash[0], content_hash[1], xxhash64(source)
    key_exprs = (expr.alias(key) for key, expr in zip(join_keys, hashes))
    keyed = with_struct_fields(docs, struct(*key_exprs))

    posteriors = compute_domain_posteriors(keyed, model, join_keys, text_col)
    memberships = materialize(posteriors.withColumn("source", col(join_keys[-1])))
    rates = _fit_rates(memberships, join_keys[0], model.domains, config)
    copies = floor(col("rate") + uniform(join_keys[0], config.seed, "mixing")).cast(
        "int"
    )
    result = struct("n_tokens", "posterior", "rate", copies.alias("copies")).alias(
        result_col
    )
    joined = keyed.join(broadcast_if_small(rates.select(*join_keys, result)), join_keys)
    return with_struct_fields(joined, col(result_col)).drop(*join_keys, result_col)


def mix_documents(
    docs: DataFrame,
    model: DomainModel,
    config: MixtureConfig = MixtureConfig(),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Resample rows by the ``copies`` from ``compute_mixing_rates``, keeping only input columns."""
    packed = docs.select(struct("*").alias("row"))
    columns = (f"row.{name}" for name in (id_col, source_col, text_col))
    rates = compute_mixing_rates(packed, model, config, *columns)
    return rates.select(inline(array_repeat("row", col("copies"))))


def _fit_rates(
    memberships: DataFrame, key_col: str, domains: Sequence, config: MixtureConfig
) -> DataFrame:
    """Add a ``rate`` column fitted by projected gradient descent.

    Rates are checkpointed periodically. Each source row stores its ``excess`` for every step since
    the last checkpoint, so those steps can be replayed with a single join.
    """
    initial_rate = float(min(config.size, config.max_rate))
    baseline = memberships.withColumns({"rate": lit(1.0), "before": lit(0.0)})
    sources = _compute_expected_totals(baseline, len(domains)).withColumn(
        "present", col("expected")
    )
    corpus_totals, _ = _domain_totals_and_max_change(sources, len(domains))
    targets = _domain_targets(config, domains, corpus_totals)
    expected = [initial_rate * total for total in corpus_totals]
    sources = materialize(
        _with_source_targets(sources, config).withColumn(
            "expected", initial_rate * col("present")
        )
    )

    rates = checkpoint = memberships.withColumn("rate", lit(initial_rate))
    residual_history = []
    for _ in range(config.max_steps):
        if len(residual_history) == STEPS_PER_CHECKPOINT:
            checkpoint = materialize(rates.select(checkpoint.columns))
            residual_history = []
        source_residuals = (
            col("excess") if residual_history else array().cast("array<double>")
        )
        residual_history.append(_scaled_differences(expected, targets, corpus_totals))
        source_history = sources.select(
            "source",
            "present",
            "wanted",
            col("expected").alias("before"),
            array_append(source_residuals, _source_difference("wanted")).alias(
                "excess"
            ),
        )
        rates = join_skewed(
            checkpoint, source_history, "source", "inner", spread_by=key_col
        )
        for step, residuals in enumerate(residual_history):
            rates = rates.withColumn(
                "rate", _projected_gradient_step(residuals, col("excess")[step], config)
            )

        sources = _compute_expected_totals(
            rates, len(domains), "present", "wanted", "excess"
        )
        previous = expected
        expected, max_change = _domain_totals_and_max_change(sources, len(domains))
        if (
            max(
                max_change,
                *map(abs, _scaled_differences(expected, previous, corpus_totals)),
            )
            <= config.tolerance
        ):
            break
    else:
        logger.warning(
            "The mixing rates were still moving after %d steps.", config.max_steps
        )
    for name, total, target in zip(domains, expected, targets):
        logger.info(
            "Mixing expects %.0f tokens of %s for a target of %.0f.",
            total,
            name,
            target,
        )
    return rates.select(checkpoint.columns)


def _scaled_differences(
    totals: Sequence[float], references: Sequence[float], scales: Sequence[float]
) -> list[float]:
    return [
        (total - ref) / scale if scale else 0
        for total, ref, scale in zip(totals, references, scales)
    ]


def _source_difference(reference_col: str) -> Column:
    return zeroifnull(try_divide(col("expected") - col(reference_col), col("present")))


def _projected_gradient_step(
    domain_residuals: Sequence[float], source_residual: Column, config: MixtureConfig
) -> Column:
    """Take one descent step on the per-token gradient and clip the rate to the allowed range.

    A document's memberships sum to 2, which bounds the curvature, so any step size below 1 converges.
    """
    residuals = array_literal(domain_residuals, DoubleType())
    domain_terms = (
        col("posterior")[index] * residuals[index]
        for index in range(len(domain_residuals))
    )
    updated_rate = (
        col("rate")
        - functools.reduce(operator.add, domain_terms, source_residual) * 2 / 3
    )
    return least(greatest(updated_rate, lit(0.0)), lit(float(config.max_rate)))


def _compute_expected_totals(
    rates: DataFrame, num_domains: int, *passthrough_cols: str
) -> DataFrame:
    """Sum each source's ``expected`` tokens, overall and ``by_domain``, retaining ``before``."""
    tokens = col("rate") * col("n_tokens") * col("n_rows")
    sums = (
        F.sum(col("tokens") * col("posterior")[index]) for index in range(num_domains)
    )
    return materialize(
        rates.withColumn("tokens", tokens)
        .groupBy("source", "before", *passthrough_cols)
        .agg(F.sum("tokens").alias("expected"), array(*sums).alias("by_domain"))
    )


def _domain_totals_and_max_change(
    sources: DataFrame, num_domains: int
) -> tuple[list[float], float]:
    sums = (F.sum(col("by_domain")[index]) for index in range(num_domains))
    stats = sources.agg(F.max(F.abs(_source_difference("before"))), *sums).first()
    max_change, *totals = (value or 0.0 for value in stats)
    return totals, max_change


def _domain_targets(
    config: MixtureConfig, domains: Sequence, corpus_totals: Sequence[float]
) -> list[float]:
    weights = config.domains
    target_tokens = config.size * sum(corpus_totals)

    def get_weight(name: str | None, total: float) -> float:
        return (
            weights.get(name, 0.0) if isinstance(weights, Mapping) else total**weights
        )

    raw_weights = [
        get_weight(name, total) if total else 0.0
        for name, total in zip(domains, corpus_totals)
    ]
    return [
        target_tokens * weight / sum(raw_weights) if weight else 0.0
        for weight in raw_weights
    ]


def _with_source_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    if isinstance(config.sources, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in config.sources.items()]
        weights_df = small_table(
            sources.sparkSession, weight_rows, "name string, weight double"
        )
        sources = sources.join(
            weights_df.withColumn("source", xxhash64("name")), "source", "left"
        )
        weight = col("weight")
    else:
        weight = col("present") ** float(config.sources or 0)
    effective_weight = when(col("present") > 0, weight)
    tokens_per_weight = (
        sources.agg(try_divide(F.sum("present"), F.sum(effective_weight))).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "wanted", zeroifnull(effective_weight) * tokens_per_weight * config.size
    )
