"""Jobs on the anonymous profile table that feeds the analytics page."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from riskloom.analytics import dashboard, dataset, profiles, synthesis
from riskloom.ingest import weather
from riskloom.plans.inputs import load_valid_costs
from riskloom.sources.tables import read_table, read_tables, run_sql
from riskloom.sources.warehouse import Warehouse

# Default ad hoc query: costs and premiums by region and underwriting decision.
COSTS_BY_REGION_AND_DECISION = """
    SELECT region, decision, count(*) AS nb,
        count(*) / sum(count(*)) OVER (PARTITION BY region) AS part_region,
        count_if(cout_predit > :seuil) AS nb_au_dessus,
        sum(double(cout_predit)) AS cout_total, sum(double(prime)) AS prime_totale
    FROM {profils_analytiques}
    GROUP BY region, decision"""
HIGH_COST_PARAMS = {"seuil": 20_000}


def analytics_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six chart series for the analytics page, labelled and ordered for display."""
    return dashboard.build_chart_series(read_table(spark, data_dir, "profils"))


def regional_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each region's profile metrics with its latest weather and health statistics."""
    profiles_df, responses_df, health_stats_df, regions_df = read_tables(
        spark, data_dir, "profils", "meteo_brute", "stats_externes", "regions"
    )
    latest_weather_df = weather.get_latest_readings(
        weather.extract_readings(responses_df, regions_df)
    )
    return dashboard.build_regional_summary(
        profiles_df, latest_weather_df, health_stats_df
    )


def profile_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall row count, smoker share, and mean cost, score and age."""
    return profiles.compute_kpis(read_table(spark, data_dir, "profils"))


def cost_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted cost by region: count, mean, exact median, stddev and range."""
    return profiles.cost_by_region(read_table(spark, data_dir, "profils"))


def cost_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted cost by age band: count, mean, exact median, stddev and range."""
    return profiles.cost_by_age_band(read_table(spark, data_dir, "profils"))


def cost_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean predicted cost by age."""
    return profiles.cost_by_age(read_table(spark, data_dir, "profils"))


def cost_by_smoker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean cost and mean risk score by smoking status."""
    return profiles.cost_by_smoker(read_table(spark, data_dir, "profils"))


def cost_by_bmi_bin(
    spark: SparkSession, data_dir: str, width: int = profiles.BMI_BIN_WIDTH
) -> DataFrame:
    """Compute the mean predicted cost by BMI bin."""
    return profiles.cost_by_bmi_bin(read_table(spark, data_dir, "profils"), width)


def bmi_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean profile BMI by region."""
    return profiles.bmi_by_region(read_table(spark, data_dir, "profils"))


def smoking_profiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count smoker profiles by region."""
    return profiles.smoker_count_by_region(read_table(spark, data_dir, "profils"))


def cost_histogram(
    spark: SparkSession, data_dir: str, width: int = profiles.COST_BIN_WIDTH
) -> DataFrame:
    """Count profiles by predicted cost bin, omitting empty bins."""
    return profiles.cost_histogram(read_table(spark, data_dir, "profils"), width)


def cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven exact percentiles of the predicted cost in two scans."""
    return profiles.cost_percentiles(read_table(spark, data_dir, "profils"))


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate predicted cost percentiles, overall and by region, in one scan."""
    return profiles.approximate_cost_percentiles(read_table(spark, data_dir, "profils"))


def top_risk_profiles(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the highest-risk combinations of age band, BMI class and smoking status."""
    return profiles.top_risk_groups(read_table(spark, data_dir, "profils"), limit)


def build_profile_dataset(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return profiles enriched with category, decision, premium, log cost and bands."""
    profiles_df = read_table(spark, data_dir, "profils")
    return dataset.write_analytics_table(Warehouse(spark, warehouse_dir), profiles_df)


def adhoc_profile_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = COSTS_BY_REGION_AND_DECISION,
    params: Mapping[str, Any] = HIGH_COST_PARAMS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run parameterised SQL on the analytics table, building it first if no warehouse is given."""
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        dataset.write_analytics_table(warehouse, read_table(spark, data_dir, "profils"))
    return run_sql(spark, warehouse.root, statement, params)


def check_profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run acceptance checks on value ranges, labels, smoker share and regional distribution."""
    return dataset.build_acceptance_report(read_table(spark, data_dir, "profils"))


def fit_profile_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit overall and regional distributions to the billed cost sample for profile synthesis."""
    return synthesis.fit_distributions(load_valid_costs(spark, data_dir))


def expand_profiles(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    count: int = 5_000_000,
    seed: int = 42,
) -> DataFrame:
    """Generate a synthetic analytics table from the billed cost sample; return means by region."""
    synthetic_df = synthesis.generate_profiles(
        fit_profile_distributions(spark, data_dir), count, seed
    )
    analytics_df = dataset.write_analytics_table(
        Warehouse(spark, warehouse_dir), synthetic_df
    )
    return analytics_df.groupBy("region").agg(
        F.count("*").alias("nb"),
        avg("age").alias("age_moy"),
        avg("imc").alias("imc_moy"),
        avg(col("fumeur").cast("int")).alias("part_fumeurs"),
        avg("cout_predit").alias("cout_moy"),
        avg("score_risque").alias("score_risque_moy"),
    )
