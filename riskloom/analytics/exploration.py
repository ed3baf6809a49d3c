"""Exploratory data analysis of the billed costs.

Functions with a ``raw_costs`` argument profile the raw table, including invalid rows. Those with a
``valid_costs`` argument take the cleaned and encoded output of ``models.features.get_valid_rows``.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    regr_count,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from riskloom import domain
from riskloom.functions.labels import assign_band, lookup
from riskloom.functions.literals import small_table
from riskloom.functions.underwriting import risk_category
from riskloom.models.features import REGION_FLAGS, SOURCE_NAMES
from riskloom.operators.distributions import equal_width_histograms, summarize
from riskloom.operators.joins import materialize_and_broadcast_if_small

NUMERIC_COLUMNS = ("age", "bmi", "children", "charges")
EXPECTED_LABELS = {
    "sex": tuple(domain.SEX_CODES),
    "smoker": tuple(domain.SMOKER_CODES),
    "region": domain.REGIONS,
}
QUARTILES = {"q1": 0.25, "mediane": 0.5, "q3": 0.75}

# Age groups for the smoking analysis. Each limit is the inclusive lower bound of the next group.
AGE_GROUPS = (None, "18-25", "26-35", "36-45", "46-55", "56-65", None)
AGE_GROUP_LIMITS = (1, 26, 36, 46, 56, 66)

# Box plot whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5


def describe(raw_costs: DataFrame) -> DataFrame:
    """Return non-null, null and distinct counts per column, plus exact numeric statistics."""
    numeric_df = raw_costs.select(
        *(col(name).cast("double") for name in NUMERIC_COLUMNS)
    )
    numeric_stats = summarize(
        numeric_df.unpivot([], list(NUMERIC_COLUMNS), "colonne", "value"),
        ["colonne"],
        col("value"),
        QUARTILES,
    )
    stack_rows = [
        *(f"'{name}', double({name}), string(NULL)" for name in NUMERIC_COLUMNS),
        *(f"'{name}', double(NULL), {name}" for name in EXPECTED_LABELS),
    ]
    zero_count_rows = [(name, 0) for name in (*NUMERIC_COLUMNS, *EXPECTED_LABELS)]
    default_counts = small_table(
        raw_costs.sparkSession, zero_count_rows, "colonne string, count bigint"
    )
    is_not_null = isnotnull("number") | isnotnull("label")
    completeness = (
        raw_costs.selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (colonne, number, label)"
        )
        .groupBy("colonne", "number", "label")
        .count()
        .unionByName(default_counts, allowMissingColumns=True)
        .groupBy("colonne")
        .agg(
            F.sum(col("count") * is_not_null.cast("int")).alias("nb"),
            F.sum(col("count") * (~is_not_null).cast("int")).alias("nb_nuls"),
            count_if(is_not_null).alias("nb_distincts"),
        )
    )
    stat_columns = (
        "colonne",
        "moyenne",
        "ecart_type",
        "minimum",
        *QUARTILES,
        "maximum",
    )
    return completeness.join(numeric_stats.select(*stat_columns), "colonne", "left")


def count_labels(raw_costs: DataFrame) -> DataFrame:
    """Return counts and proportions per label and risk category; ``attendu`` flags expected ones."""
    expected_labels = {**EXPECTED_LABELS, "categorie_risque": domain.RISK_CATEGORIES}
    charges = col("charges")
    labels = (
        raw_costs.withColumn(
            "categorie_risque", when(charges >= 0, risk_category(charges))
        )
        .unpivot([], list(expected_labels), "colonne", "valeur")
        .dropna()
        .withColumn("nb", lit(1))
    )
    zero_count_rows = [("categorie_risque", name, 0) for name in domain.RISK_CATEGORIES]
    default_counts = small_table(
        raw_costs.sparkSession, zero_count_rows, "colonne string, valeur string, nb int"
    )
    allowed_values = lookup(
        "colonne", {name: list(values) for name, values in expected_labels.items()}
    )
    counts = (
        labels.union(default_counts)
        .groupBy("colonne", "valeur")
        .agg(F.sum("nb").alias("nb"))
    )
    column_totals = counts.groupBy("colonne").agg(F.sum("nb").alias("total"))
    return counts.join(broadcast(column_totals), "colonne").select(
        *counts.columns,
        try_divide("nb", "total").alias("part"),
        array_contains(allowed_values, col("valeur")).alias("attendu"),
    )


def compute_histograms(raw_costs: DataFrame, bins: int = 20) -> DataFrame:
    """Compute equal-width histograms of the numeric columns, using thousandths for exact binning."""
    scaled_columns = {
        name: col(name) * lit(1000).cast("bigint") for name in NUMERIC_COLUMNS
    }
    bin_edges = {name: col(name) / 1000 for name in ("borne_min", "borne_max")}
    return equal_width_histograms(raw_costs, scaled_columns, bins).withColumns(
        bin_edges
    )


def compute_correlations(raw_costs: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each ordered variable pair, excluding nulls pairwise."""
    variables = ("age", "sex", "bmi", "children", "smoker", "charges")
    encoded_df = raw_costs.withColumns(
        {
            "sex": lookup("sex", domain.SEX_CODES),
            "smoker": lookup("smoker", domain.SMOKER_CODES),
        }
    ).select(*(col(name).cast("double") for name in variables))
    pairs_sql = ", ".join(
        f"named_struct('i', {i}, 'j', {j}, 'x', {x}, 'y', {y})"
        for (i, x), (j, y) in itertools.combinations_with_replacement(
            enumerate(variables), 2
        )
    )
    pearson_sql = """CASE
        WHEN min(x) FILTER (WHERE y IS NOT NULL) = max(x) FILTER (WHERE y IS NOT NULL) THEN NULL
        WHEN min(y) FILTER (WHERE x IS NOT NULL) = max(y) FILTER (WHERE x IS NOT NULL) THEN NULL
        WHEN i = j AND count(x) > 0 THEN 1
        ELSE try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    END"""
    variable_names = lit(list(variables))
    # An all-null row ensures every pair appears even for empty input, without affecting the results.
    null_row = small_table(
        raw_costs.sparkSession, [[None] * len(variables)], encoded_df.schema.toDDL()
    )
    return (
        encoded_df.union(null_row)
        .selectExpr(f"inline(array({pairs_sql}))")
        .groupBy("i", "j")
        .agg(regr_count("y", "x").alias("nb"), expr(pearson_sql).alias("correlation"))
        .withColumn(
            "pair", expr("explode(array_distinct(array(array(i, j), array(j, i))))")
        )
        .select(
            variable_names[col("pair")[0]].alias("variable_x"),
            variable_names[col("pair")[1]].alias("variable_y"),
            "nb",
            "correlation",
        )
    )


def compute_box_plot_stats(valid_costs: DataFrame) -> DataFrame:
    """Compute box plot statistics for charges, overall and by smoking status, sex and region.

    Whiskers end at the most extreme values within the Tukey fences; ``nb_extremes`` counts the
    outliers. Computing in cents keeps quartiles and fences exact.
    """
    group_keys = ["dimension", "groupe"]
    unpivoted_df = valid_costs.selectExpr(
        "double(charges * 100) AS cents",
        "'tous' AS tous",
        "IF(fumeur = 1, 'yes', 'no') AS smoker",
        "IF(sexe = 1, 'female', 'male') AS sex",
        "region",
    ).unpivot("cents", ["tous", "smoker", "sex", "region"], *group_keys)
    cents = col("cents")
    group_stats = materialize_and_broadcast_if_small(
        summarize(unpivoted_df, group_keys, cents, QUARTILES)
    )

    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = cents.between(col("q1") - fence_offset, col("q3") + fence_offset)
    stat_columns = ("moyenne", "ecart_type", "minimum", *QUARTILES, "maximum")
    return (
        unpivoted_df.join(group_stats, group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("nb"),
            *((F.max(name) / 100).alias(name) for name in stat_columns),
            (F.min(when(is_inlier, cents)) / 100).alias("moustache_basse"),
            (F.max(when(is_inlier, cents)) / 100).alias("moustache_haute"),
            count_if(~is_inlier).alias("nb_extremes"),
        )
    )


def summarize_demographics(valid_costs: DataFrame) -> DataFrame:
    """Compute smoker rates by region and by age group and sex, and mean children by age and sex."""
    partial_aggregates = valid_costs.groupBy("region", "age", "sexe").agg(
        count("*").alias("rows"),
        F.sum("fumeur").alias("smokers"),
        F.sum("enfants").alias("children"),
    )
    unpivot_sql = """stack(3,
        'fumeurs_region', region, 'tous', smokers,
        'fumeurs_age_sexe', age_group, sex, smokers,
        'enfants_age_sexe', string(age), sex, children
    ) AS (analyse, groupe, sexe, total)"""
    age_group = assign_band(col("age"), AGE_GROUP_LIMITS, AGE_GROUPS)
    return (
        partial_aggregates.withColumns({"age_group": age_group, "sex": _sex_label()})
        .selectExpr(unpivot_sql, "rows")
        .dropna(subset=["groupe"])
        .groupBy("analyse", "groupe", "sexe")
        .agg(
            F.sum("rows").alias("nb"), (F.sum("total") / F.sum("rows")).alias("moyenne")
        )
    )


def fit_age_trends(valid_costs: DataFrame) -> DataFrame:
    """Fit least-squares regressions on age: charges per region and BMI per sex."""
    unpivot_sql = """stack(2,
        'charges_par_region', region, double(charges),
        'imc_par_sexe', sex, double(imc)
    ) AS (tendance, groupe, y)"""
    has_multiple_ages = F.min("age") < F.max("age")
    return (
        valid_costs.withColumn("sex", _sex_label())
        .selectExpr(unpivot_sql, "age")
        .groupBy("tendance", "groupe")
        .agg(
            count("*").alias("nb"),
            when(has_multiple_ages, regr_slope("y", "age")).alias("pente"),
            when(has_multiple_ages, regr_intercept("y", "age")).alias("ordonnee"),
        )
    )


def standardized(valid_costs: DataFrame) -> DataFrame:
    """Z-score the nine encoded columns using the population stddev. Constant columns become 0."""
    columns = ("age", "sex", "bmi", "children", "smoker", "charges", *REGION_FLAGS)
    numeric_df = valid_costs.withColumnsRenamed(SOURCE_NAMES).selectExpr(
        "dossier_id", *(f"double({name}) AS {name}" for name in columns)
    )
    column_stats = numeric_df.selectExpr(
        *(
            f"struct(avg({n}), IF(min({n}) < max({n}), stddev_pop({n}), 0))"
            for n in columns
        )
    ).first()
    return numeric_df.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(columns, column_stats)
        }
    )


def _sex_label() -> Column:
    return lookup("sexe", dict(enumerate(domain.SEXES)))
