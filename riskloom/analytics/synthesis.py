"""Generate synthetic anonymous profiles from distributions fitted to the billed cost sample."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    rint,
    sequence,
    stddev_samp,
    when,
)

from riskloom import domain
from riskloom.analytics.dataset import VALUE_RANGES, lookup_by_cost_band
from riskloom.functions import draws
from riskloom.functions.labels import lookup
from riskloom.operators.joins import materialize_and_broadcast_if_small
from riskloom.sources.workspace import materialize

# Annual cost of a synthetic profile in dollars, and the standard deviation of the added noise.
COST_FORMULA = """
    256 * age + 339 * double(imc) + 475 * double(enfants) + 23800 * int(fumeur)
    - 130 * int(sexe = 'femme') - 12500
"""
COST_NOISE_STDDEV = 4_500

# Mean risk score per category, and the standard deviation of the added noise.
SCORE_MEANS = {"faible": 0.15, "moyen": 0.37, "eleve": 0.63, "critique": 0.85}
SCORE_NOISE = 0.05

ROWS_PER_TASK = 4_000_000

# Number of CDF buckets. The bucket is the join key when sampling the number of children.
CDF_BUCKETS = 1_024


def fit_distributions(valid_costs: DataFrame) -> DataFrame:
    """Fit distributions to valid billed costs, keyed by (``portee``, ``variable``, ``mesure``).

    The global scope ``toutes`` holds the mean and standard deviation of age, and the proportions
    by number of children, sex and region. Each regional scope holds the mean and standard
    deviation of BMI, and the smoker rate.
    """
    labelled_df = valid_costs.withColumn(
        "sexe", lookup("sexe", dict(enumerate(domain.SEXES)))
    )
    variables = ["enfants", "sexe", "region"]
    group_stats = labelled_df.groupingSets(
        [[], *([name] for name in variables)], *variables
    ).agg(
        count("*").alias("rows"),
        avg("age").alias("age_mean"),
        stddev_samp("age").alias("age_deviation"),
        avg(col("imc").cast("double")).alias("bmi_mean"),
        stddev_samp("imc").alias("bmi_deviation"),
        avg("fumeur").alias("smoking"),
    )
    variable = coalesce(*(when(isnotnull(name), name) for name in variables))
    stats_with_proportions = group_stats.withColumn("variable", variable).withColumn(
        "share", col("rows") / F.sum("rows").over(Window.partitionBy("variable"))
    )
    unpivot_sql = """stack(6,
        variable IS NULL, 'toutes', 'age', 'moyenne', age_mean,
        variable IS NULL, 'toutes', 'age', 'ecart_type', age_deviation,
        variable IS NOT NULL, 'toutes', variable, coalesce(string(enfants), sexe, region), share,
        region IS NOT NULL, region, 'imc', 'moyenne', bmi_mean,
        region IS NOT NULL, region, 'imc', 'ecart_type', bmi_deviation,
        region IS NOT NULL, region, 'fumeur', 'part', smoking
    ) AS (applies, portee, variable, mesure, valeur)"""
    return (
        stats_with_proportions.selectExpr(unpivot_sql).filter("applies").drop("applies")
    )


def generate_profiles(distributions: DataFrame, num_rows: int, seed: int) -> DataFrame:
    """Sample independent profiles with the ``profils`` columns from the fitted distributions.

    Each profile depends only on the seed and its row ID, so results are reproducible on any cluster.
    """
    spark = distributions.sparkSession
    distributions = materialize(distributions)
    params = _collect_parameters(distributions.filter("variable != 'enfants'"))
    regions = params["toutes", "region"]

    def sample_categorical(variable: str) -> Column:
        return draws.weighted_choice("id", seed, variable, params["toutes", variable])

    def regional_param(variable: str, measure: str) -> Column:
        return lookup(
            "region", {name: params[name, variable][measure] for name in regions}
        )

    def sample_clipped_normal(
        name: str, mean: Column | float, stddev: Column | float
    ) -> Column:
        low, high = VALUE_RANGES[name]
        sample = mean + stddev * draws.standard_normal("id", seed, name)
        return least(greatest(sample, lit(low)), lit(high))

    age_params = params["toutes", "age"]
    score_mean = lookup_by_cost_band(col("cout_predit"), SCORE_MEANS)
    bmi = sample_clipped_normal(
        "imc", regional_param("imc", "moyenne"), regional_param("imc", "ecart_type")
    )
    columns = {
        "region": sample_categorical("region"),
        "sexe": sample_categorical("sexe"),
        "age": sample_clipped_normal(
            "age", age_params["moyenne"], age_params["ecart_type"]
        ).cast("int"),
        "fumeur": draws.uniform("id", seed, "fumeur")
        < regional_param("fumeur", "part"),
        "imc": _round_to_float(bmi, places=2),
        "cout_predit": _round_to_float(
            sample_clipped_normal("cout_predit", expr(COST_FORMULA), COST_NOISE_STDDEV),
            places=2,
        ),
        "score_risque": _round_to_float(
            sample_clipped_normal("score_risque", score_mean, SCORE_NOISE), places=4
        ),
    }
    num_partitions = max(
        num_rows // ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    row_ids = spark.range(num_rows, numPartitions=num_partitions)
    profiles = _with_children(
        row_ids, distributions.filter("variable = 'enfants'"), seed
    )
    for name, value in columns.items():
        profiles = profiles.withColumn(name, value)
    return profiles.drop("id")


def _with_children(row_ids: DataFrame, distribution: DataFrame, seed: int) -> DataFrame:
    """Sample ``enfants`` with an inverse CDF join, since its cardinality is unbounded."""
    probability = col("valeur").cast("decimal(16,15)")
    window = Window.orderBy("enfants")
    lower_bound = F.sum(probability).over(window) - probability
    cdf_intervals = (
        distribution.withColumn("enfants", col("mesure").cast("int"))
        .select("enfants", lower_bound.cast("double").alias("low"))
        .withColumn("high", lead("low", default=1.0).over(window))
    )
    buckets = sequence(*(floor(col(bound) * CDF_BUCKETS) for bound in ("low", "high")))
    cdf_lookup = materialize_and_broadcast_if_small(
        cdf_intervals.withColumn("slot", explode(buckets))
    )
    samples = row_ids.withColumn("draw", draws.uniform("id", seed, "enfants"))
    return (
        samples.withColumn("slot", floor(col("draw") * CDF_BUCKETS))
        .join(cdf_lookup, "slot")
        .filter("draw >= low AND draw < high")
        .select("id", "enfants")
    )


def _round_to_float(value: Column, places: int) -> Column:
    return (rint(value * 10**places) / 10**places).cast("float")


def _collect_parameters(
    distributions: DataFrame,
) -> dict[tuple[str, str], dict[str, float]]:
    """Collect the fitted parameters, rounding off floating-point noise from aggregation order."""
    params = defaultdict(dict)
    rows = distributions.collect()
    if not rows:
        raise ValueError(
            "There are no usable billed rows to learn the distributions from."
        )
    for scope, variable, measure, value in rows:
        params[scope, variable][measure] = round(value or 0.0, 8)
    return params
