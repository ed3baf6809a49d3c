"""Exploratory analysis jobs for the medical costs used to train the models."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.analytics import exploration
from riskloom.models import linear
from riskloom.models.features import REGION_FLAGS, SOURCE_NAMES
from riskloom.plans.inputs import load_valid_costs
from riskloom.sources.tables import read_table

EXPLANATORY_MODELS = {
    "complet": ("age", "sex", "bmi", "children", "smoker", *REGION_FLAGS),
    "reduit": ("age", "bmi", "children"),
}


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness for every column and exact summary statistics for numeric columns."""
    return exploration.describe(read_table(spark, data_dir, "frais_medicaux"))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and proportions of labels and risk categories, flagging unexpected labels."""
    return exploration.count_labels(read_table(spark, data_dir, "frais_medicaux"))


def numeric_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram for each numeric column."""
    return exploration.compute_histograms(
        read_table(spark, data_dir, "frais_medicaux"), bins
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among age, sex, BMI, children, smoking status and charges."""
    return exploration.compute_correlations(
        read_table(spark, data_dir, "frais_medicaux")
    )


def charges_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outliers of charges, overall and by smoking, sex and region."""
    return exploration.compute_box_plot_stats(load_valid_costs(spark, data_dir))


def demographic_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize smoking by region and by age group and sex, and children by age and sex."""
    return exploration.summarize_demographics(load_valid_costs(spark, data_dir))


def age_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear trends over age for charges by region and BMI by sex."""
    return exploration.fit_age_trends(load_valid_costs(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows with all nine encoded columns centred and scaled."""
    return exploration.standardized(load_valid_costs(spark, data_dir))


def least_squares_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two linear models of charges; return coefficients, standard errors and significance."""
    costs_df = load_valid_costs(spark, data_dir).withColumnsRenamed(SOURCE_NAMES)
    return linear.build_coefficient_table(costs_df, EXPLANATORY_MODELS)
