"""Build the training set: validated billed costs with encoded features and both targets."""

import logging
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, expr

from riskloom import domain
from riskloom.functions.labels import lookup
from riskloom.functions.underwriting import risk_category
from riskloom.operators.validation import first_failed_rule, one_of, rejected
from riskloom.sources.csv_files import read_csv, write_csv
from riskloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FEATURE_SET_TABLE = "features"
QUARANTINE = "frais_rejets"

# One-hot encoding drops the first region: it is the reference category, with all flags set to 0.
REGION_FLAGS = {f"region_{name}": name for name in domain.REGIONS[1:]}
FEATURES = ("age", "imc", "enfants", "sexe", "fumeur", *REGION_FLAGS)

# Maps the portfolio's French feature names to their source columns in the billed costs.
SOURCE_NAMES = {"sexe": "sex", "imc": "bmi", "enfants": "children", "fumeur": "smoker"}

# Labels must match exactly: a padded or capitalised one suggests a record that was edited by hand.
_VALIDATION_RULES = {
    "age": "age IS NOT NULL",
    "sex": one_of("sex", domain.SEX_CODES),
    "bmi": "bmi IS NOT NULL",
    "children": "children IS NOT NULL",
    "smoker": one_of("smoker", domain.SMOKER_CODES),
    "region": one_of("region", domain.REGIONS),
    "charges": "charges >= 0",
}


def get_valid_rows(costs_df: DataFrame) -> DataFrame:
    """Return rows that pass validation, with ``FEATURES``, ``region``, charges and risk category."""
    return costs_df.filter(" AND ".join(_VALIDATION_RULES.values())).select(
        "dossier_id",
        "age",
        lookup("sex", domain.SEX_CODES).alias("sexe"),
        col("bmi").alias("imc"),
        col("children").alias("enfants"),
        lookup("smoker", domain.SMOKER_CODES).alias("fumeur"),
        "region",
        *(
            expr(f"int(region = '{name}') AS {flag}")
            for flag, name in REGION_FLAGS.items()
        ),
        "charges",
        risk_category(col("charges")).alias("categorie_risque"),
    )


def get_invalid_rows(costs_df: DataFrame) -> DataFrame:
    """Return rows that fail validation, with the first failing column in ``motif``."""
    return rejected(costs_df.withColumn("motif", first_failed_rule(_VALIDATION_RULES)))


def save_feature_set(warehouse: Warehouse, costs_df: DataFrame) -> DataFrame:
    """Write the training set as CSV, quarantine invalid rows, and publish the data read back.

    The saved files must have the declared columns, every valid row and no nulls. Logs a warning
    if a risk category has no rows, since the classifier could never predict it.
    """
    path = f"{warehouse.root}/features/{uuid.uuid4().hex}"
    observation = Observation()
    write_csv(
        get_valid_rows(costs_df)
        .drop("region")
        .observe(observation, count("*").alias("rows")),
        path,
    )

    saved_df = read_csv(warehouse.spark, path, FEATURE_SET_TABLE)
    row_count, complete_count, categories = saved_df.selectExpr(
        "count(*)",
        f"count({', '.join(saved_df.columns)})",
        "collect_set(categorie_risque)",
    ).first()
    if not observation.get["rows"] == row_count == complete_count:
        raise ValueError(
            f"{path} has {complete_count} complete rows instead of {observation.get['rows']}."
        )
    if missing := [name for name in domain.RISK_CATEGORIES if name not in categories]:
        logger.warning("The training set has no row of category %s", ", ".join(missing))

    with warehouse.transaction():
        quarantined = warehouse.replace(QUARANTINE, get_invalid_rows(costs_df))
        published = warehouse.replace(FEATURE_SET_TABLE, saved_df)
    logger.info(
        "Saved %d training rows to %s, quarantined %d",
        row_count,
        path,
        quarantined.count,
    )
    return published.rows
