"""Build the analytics table of profiles with derived columns, and run its acceptance checks."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr, inline, log1p, rint

from riskloom import domain
from riskloom.functions.labels import age_band, assign_band, bmi_class
from riskloom.functions.underwriting import risk_category
from riskloom.operators.validation import one_of
from riskloom.sources.files import FileSystemClient
from riskloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ANALYTICS_TABLE = "profils_analytiques"

# Expected (min, max) range per profile column, inclusive.
VALUE_RANGES = {
    "age": (18, 64),
    "imc": (15.96, 53.13),
    "cout_predit": (1_121, 63_770),
    "score_risque": (0, 1),
}

# Table-level checks: at least one row, a realistic smoker rate and variation between regions.
_TABLE_CHECKS = {
    "lignes": ("coalesce(sum(rows), 0)", "> 0"),
    "pct_fumeurs": (
        "try_divide(100 * sum(smokers), sum(answers))",
        "BETWEEN 17.5 AND 23.5",
    ),
    "ecart_imc": ("max(regional_bmi) - min(regional_bmi)", "> 2"),
    "ecart_fumeurs": ("max(regional_smoking) - min(regional_smoking)", "> 3"),
}


def lookup_by_cost_band(cost: Column, values_by_category: dict) -> Column:
    """Map a cost to the value for its risk category."""
    return assign_band(
        cost,
        domain.RISK_COST_LIMITS,
        [values_by_category[name] for name in domain.RISK_CATEGORIES],
    )


def with_derived_columns(profiles: DataFrame) -> DataFrame:
    """Return the 14 analytics table columns. Null inputs propagate to the derived columns."""
    cost = col("cout_predit").cast("double")
    premium_percentages = {
        name: int(100 * c) for name, c in domain.PROFILE_PREMIUM_COEFFICIENTS.items()
    }
    # A 32-bit float times an integer percentage is exact in a double, so the epsilon only affects
    # exact ties, rounding them away from zero. ``F.round`` would convert every value to a decimal.
    premium_cents = rint(
        cost * lookup_by_cost_band(cost, premium_percentages) * (1 + 2.0**-50)
    )
    return profiles.select(
        "age",
        "sexe",
        "imc",
        "enfants",
        "fumeur",
        "region",
        "cout_predit",
        risk_category(cost).alias("categorie_risque"),
        lookup_by_cost_band(cost, domain.DECISIONS).alias("decision"),
        (premium_cents / 100).alias("prime"),
        "score_risque",
        log1p(cost).alias("cout_log"),
        age_band(col("age")).alias("tranche_age"),
        bmi_class(col("imc")).alias("categorie_imc"),
    )


def write_analytics_table(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Overwrite the analytics table with the profiles and their derived columns, and return it."""
    write_result = warehouse.replace(ANALYTICS_TABLE, with_derived_columns(profiles))
    size_bytes = FileSystemClient(warehouse.spark).size(write_result.path)
    logger.info(
        "Wrote %d profiles (%d bytes) to %s",
        write_result.count,
        size_bytes,
        write_result.path,
    )
    return write_result.rows


def build_acceptance_report(profiles: DataFrame) -> DataFrame:
    """Return one row per check with its metric (``valeur``) and pass flag (``ok``), in one scan."""
    violation_conditions = {
        **{
            name: f"{name} NOT BETWEEN {low} AND {high}"
            for name, (low, high) in VALUE_RANGES.items()
        },
        "sexe": f"NOT {one_of('sexe', domain.SEXES)}",
        "fumeur": "fumeur IS NULL",
    }
    violation_conditions[
        "imc"
    ] += " AND round(double(imc), 2) NOT BETWEEN {} AND {}".format(*VALUE_RANGES["imc"])
    region_stats = profiles.groupBy("region").agg(
        count("*").alias("rows"),
        count_if("fumeur").alias("smokers"),
        count("fumeur").alias("answers"),
        avg("imc").alias("bmi"),
        *(
            count_if(expr(condition)).alias(f"bad_{name}")
            for name, condition in violation_conditions.items()
        ),
    )
    checks = {
        **{
            name: (f"coalesce(sum(bad_{name}), 0)", "= 0")
            for name in violation_conditions
        },
        **_TABLE_CHECKS,
    }
    checks_sql = ", ".join(
        f"struct('{name}' AS controle, double({metric}) AS valeur, ({metric} {condition}) IS TRUE AS ok)"
        for name, (metric, condition) in checks.items()
    )
    return (
        region_stats.selectExpr(
            "*",
            "nvl2(region, bmi, NULL) AS regional_bmi",
            "nvl2(region, try_divide(100 * smokers, answers), NULL) AS regional_smoking",
        )
        .agg(expr(f"array({checks_sql})").alias("checks"))
        .select(inline("checks"))
    )
