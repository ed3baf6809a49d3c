"""Aggregations over the anonymous profile table. Duplicates are counted and means ignore nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    isnotnull,
    lit,
    percentile_approx,
    try_add,
    when,
)

from riskloom import domain
from riskloom.functions.labels import age_band, bmi_class, label_ordinal
from riskloom.functions.numbers import exact_mean, lower_bin_limit, percentage
from riskloom.operators.distributions import summarize
from riskloom.operators.selection import top_rows

COST_BIN_WIDTH = 5_000
BMI_BIN_WIDTH = 2
PERCENTILES = {f"p{percent}": percent / 100 for percent in (10, 25, 50, 75, 90, 95, 99)}


def mean_cost() -> Column:
    return F.round(avg("cout_predit"), 2).alias("cout_moy")


def mean_bmi() -> Column:
    return F.round(avg("imc"), 2).alias("imc_moy")


def mean_score() -> Column:
    return F.round(avg("score_risque"), 4).alias("score_risque_moy")


def smoker_percentage() -> Column:
    return percentage(count_if("fumeur"), count("fumeur"), 2)


def cost_by_region(profiles: DataFrame) -> DataFrame:
    """Return cost statistics per region, sorted by descending mean.

    Includes the row count, mean, exact median, sample standard deviation, minimum and maximum.
    """
    return _cost_statistics(profiles, "region").orderBy(desc("cout_moy"), "region")


def cost_by_age_band(profiles: DataFrame) -> DataFrame:
    """Return the same statistics as ``cost_by_region`` for each age band, youngest first."""
    banded_profiles = (
        profiles.dropna(subset=["age"])
        .withColumn("tranche_age", age_band(col("age")))
        .withColumn("ordre", label_ordinal("tranche_age", domain.AGE_BANDS))
    )
    return _cost_statistics(banded_profiles, "tranche_age", "ordre").orderBy("ordre")


def _cost_statistics(profiles: DataFrame, *group_keys: str) -> DataFrame:
    stat_aliases = {
        "moyenne": "cout_moy",
        "mediane": "cout_med",
        "ecart_type": "cout_std",
        "minimum": "cout_min",
        "maximum": "cout_max",
    }
    return summarize(profiles, group_keys, col("cout_predit"), {"mediane": 0.5}).select(
        *group_keys,
        col("nb_lignes").alias("nb"),
        *(F.round(stat, 2).alias(name) for stat, name in stat_aliases.items()),
    )


def cost_by_smoker(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("fumeur").agg(
        count("*").alias("nb"), mean_cost(), mean_score()
    )


def cost_by_age(profiles: DataFrame) -> DataFrame:
    return (
        profiles.dropna(subset=["age"]).groupBy("age").agg(mean_cost()).orderBy("age")
    )


def cost_by_bmi_bin(profiles: DataFrame, width: int = BMI_BIN_WIDTH) -> DataFrame:
    """Return the mean cost per non-empty BMI bin, keyed by the bin's lower bound."""
    lower_bound = lower_bin_limit(col("imc"), width).alias("imc_bin")
    return (
        profiles.dropna(subset=["imc"])
        .groupBy(lower_bound)
        .agg(mean_cost())
        .orderBy("imc_bin")
    )


def bmi_by_region(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("region").agg(mean_bmi()).orderBy(desc("imc_moy"), "region")


def smoker_count_by_region(profiles: DataFrame) -> DataFrame:
    """Count smokers per region, highest first. Regions without smokers are omitted."""
    counts = (
        profiles.filter("fumeur").groupBy("region").agg(count("*").alias("nb_fumeurs"))
    )
    return counts.orderBy(desc("nb_fumeurs"), "region")


def cost_histogram(profiles: DataFrame, width: int = COST_BIN_WIDTH) -> DataFrame:
    """Count profiles per non-empty cost bin; ``bin_min`` is inclusive and ``bin_max`` exclusive."""
    return (
        profiles.dropna(subset=["cout_predit"])
        .groupBy(lower_bin_limit(col("cout_predit"), width).alias("bin_min"))
        .agg(count("*").alias("nb"))
        .select("bin_min", try_add("bin_min", lit(width)).alias("bin_max"), "nb")
        .orderBy("bin_min")
    )


def cost_percentiles(profiles: DataFrame) -> DataFrame:
    """Return the exact, interpolated cost ``PERCENTILES`` as a single row."""
    stats = summarize(profiles, [], col("cout_predit"), PERCENTILES)
    return stats.select(*(F.round(name, 2).alias(name) for name in PERCENTILES))


def approximate_cost_percentiles(
    profiles: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Estimate cost ``PERCENTILES`` overall and per region, with rank error <= 1 / ``accuracy``."""
    cost = col("cout_predit").cast("double")
    is_overall = col("overall")
    return (
        profiles.dropna(subset=["cout_predit"])
        .rollup("region")
        .agg(
            (grouping("region") == 1).alias("overall"),
            count("*").alias("nb"),
            percentile_approx(cost, list(PERCENTILES.values()), accuracy).alias(
                "values"
            ),
        )
        .filter(is_overall | isnotnull("region"))
        .select(
            when(is_overall, "tous").otherwise("region").alias("niveau"),
            coalesce("region", lit("")).alias("region"),
            "nb",
            *(
                col("values")[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )


def top_risk_groups(profiles: DataFrame, limit: int = 10) -> DataFrame:
    """Return the (age band, BMI class, smoking status) groups with the highest mean risk score."""
    groups = (
        profiles.dropna(subset=["age", "imc", "fumeur"])
        .groupBy(
            age_band(col("age")).alias("tranche_age"),
            bmi_class(col("imc")).alias("categorie_imc"),
            "fumeur",
        )
        .agg(mean_score(), count("*").alias("nb"))
    )
    sort_keys = [desc("score_risque_moy"), "tranche_age", "categorie_imc", "fumeur"]
    return top_rows(groups, sort_keys, limit)


def compute_kpis(profiles: DataFrame) -> DataFrame:
    """Return one row of overall KPIs; ``taux_fumeurs`` is ``pct_fumeurs`` rounded for display."""
    return profiles.agg(
        count("*").alias("nb_total"),
        mean_cost(),
        mean_score(),
        exact_mean("age", 1).cast("double").alias("age_moy"),
        smoker_percentage().alias("pct_fumeurs"),
    ).withColumn("taux_fumeurs", F.round("pct_fumeurs", 1))
