"""Seed or fully reload the client portfolio from CSV files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_csv,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    trim,
    when,
)

from riskloom.functions.dates import timestamp_literal
from riskloom.functions.labels import lookup
from riskloom.functions.literals import small_table
from riskloom.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_number,
    percentage,
)
from riskloom.ingest.reports import LoadReport, NothingToLoad, report_load
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.ordering import with_row_number
from riskloom.operators.sizing import with_pushdown_barrier
from riskloom.operators.validation import filter_accepted, first_failed_rule, rejected
from riskloom.portfolio.privacy import LOGINS_TO_REVOKE_TABLE
from riskloom.portfolio.rules import CLIENT_CONSTRAINTS, IDENTIFYING_FIELDS
from riskloom.schemas import PORTFOLIO_TABLES
from riskloom.sources.csv_files import CSV_OPTIONS
from riskloom.sources.warehouse import Warehouse, WriteResult
from riskloom.sources.workspace import materialize

# Snapshot of the clients as imported, each with its source line ID.
ORIGINS_TABLE = "assures_origines"
QUARANTINE_TABLE = "lignes_rejets"

# Revocations that were pending at reload time. Their IDs refer to the pre-reload clients.
REVOCATIONS_ARCHIVE_TABLE = "comptes_a_revoquer_archives"

# Tables that reference client or contract IDs and become invalid when the IDs are reset.
DEPENDENT_TABLES = ("predictions", "contrats")
DEPENDENT_LOGS = (
    "assures_versions",
    "contrats_versions",
    "creations_assures",
    "creations_contrats",
    "resultats_scoring",
    "scores_assures",
    "scores_rejets",
    LOGINS_TO_REVOKE_TABLE,
)

# Input CSV fields and label mappings.
FIELDS = ("age", "sex", "bmi", "children", "smoker", "region", "charges")
SEX_LABELS = {"male": "homme", "female": "femme"}
SMOKER_LABELS = {"yes": True, "no": False}

_HEADER = ",".join(FIELDS)
_LINE_SCHEMA = ", ".join(f"{name} string" for name in (*FIELDS, "_corrupt_record"))
_LINE_RULES = {
    "format": "well_formed AND age IS NOT NULL AND enfants IS NOT NULL",
    "region": "region_id IS NOT NULL",
    "sex": "sexe IS NOT NULL",
    "smoker": "fumeur IS NOT NULL",
    "age": CLIENT_CONSTRAINTS["age"],
    "bmi": CLIENT_CONSTRAINTS["imc"],
    "children": CLIENT_CONSTRAINTS["enfants"],
}


def validate_lines(lines_df: DataFrame, regions: DataFrame) -> DataFrame:
    """Parse CSV lines into client fields, with a rejection reason in ``motif`` for invalid ones.

    Headers and blank lines are skipped, and values are trimmed and lowercased. Billed charges are
    ignored because they are not a client attribute.
    """
    data_lines_df = lines_df.filter((trim("texte") != "") & (col("texte") != _HEADER))
    parsed_df = with_pushdown_barrier(
        data_lines_df, "fields", from_csv("texte", _LINE_SCHEMA, CSV_OPTIONS)
    )
    fields = {name: lower(trim(f"fields.{name}")) for name in FIELDS}
    is_well_formed = isnull("fields._corrupt_record") & fields["bmi"].rlike(
        rf"^{DECIMAL_PATTERN}\z"
    )
    client_struct = struct(
        is_well_formed.alias("well_formed"),
        parse_number(fields["age"], INTEGER_PATTERN, "int").alias("age"),
        lookup(fields["sex"], SEX_LABELS).alias("sexe"),
        parse_number(fields["bmi"], DECIMAL_PATTERN, "decimal(5,2)").alias("imc"),
        parse_number(fields["children"], INTEGER_PATTERN, "int").alias("enfants"),
        lookup(fields["smoker"], SMOKER_LABELS).alias("fumeur"),
        fields["region"].alias("nom_region"),
    )
    return (
        with_pushdown_barrier(parsed_df, "client", client_struct)
        .select(*lines_df.columns, "client.*")
        .join(broadcast_if_small(regions), "nom_region", "left")
        .withColumn("motif", first_failed_rule(_LINE_RULES))
        .drop("well_formed", "nom_region")
    )


def quarantine_lines(warehouse: Warehouse, validated_df: DataFrame) -> WriteResult:
    """Overwrite the quarantine table with the lines that failed validation."""
    rejected_df = rejected(validated_df).select("ligne_id", "fichier", "texte", "motif")
    return warehouse.replace(QUARANTINE_TABLE, rejected_df)


def seed(
    warehouse: Warehouse, lines_df: DataFrame, regions: DataFrame, run_time: datetime
) -> LoadReport:
    """Populate the region and client tables, skipping any that already has rows."""
    with warehouse.transaction():
        if not warehouse.count("regions"):
            warehouse.replace("regions", regions)
        if warehouse.count("assures"):
            return report_load(warehouse, "assures", inserted=0, rejected=0)
        return _replace_clients(warehouse, lines_df, run_time)


def reload_clients(
    warehouse: Warehouse,
    lines_df: DataFrame,
    run_time: datetime,
    allow_empty: bool = False,
) -> LoadReport:
    """Replace all clients, restarting IDs at 1, and truncate the dependent tables.

    Pending login revocations are archived. A batch with no valid lines changes nothing and raises
    ``NothingToLoad``, unless ``allow_empty`` is set.
    """
    with warehouse.transaction():
        report = _replace_clients(warehouse, lines_df, run_time)
        if not (report.inserted or allow_empty):
            raise NothingToLoad(
                f"None of the {report.rejected} delivered lines is a client."
            )
        log_tables = [table for table in DEPENDENT_LOGS if table in warehouse.tables()]
        if LOGINS_TO_REVOKE_TABLE in log_tables:
            pending_df = warehouse.read(LOGINS_TO_REVOKE_TABLE)
            archive_df = pending_df.withColumn(
                "date_rechargement", timestamp_literal(run_time)
            )
            warehouse.append(REVOCATIONS_ARCHIVE_TABLE, archive_df)
        for table in (*DEPENDENT_TABLES, *log_tables):
            warehouse.clear(table)
    return report


def _replace_clients(
    warehouse: Warehouse, lines_df: DataFrame, run_time: datetime
) -> LoadReport:
    # Only quarantined rows need the raw text.
    validated_df = materialize(
        validate_lines(lines_df, warehouse.read("regions")).withColumn(
            "texte", when(isnotnull("motif"), col("texte"))
        )
    )
    quarantine_result = quarantine_lines(warehouse, validated_df)
    accepted_df = (
        filter_accepted(validated_df)
        .drop("texte", "motif")
        .withColumn("a_un_compte", lit(False))
    )
    null_columns = (*IDENTIFYING_FIELDS, "date_suppression", "date_modification")
    clients_df = with_row_number(accepted_df, "client_id", ["ligne_id"]).withColumns(
        {
            **dict.fromkeys(null_columns, lit(None)),
            "date_creation": timestamp_literal(run_time),
        }
    )
    clients_result = warehouse.replace("assures", clients_df, extra=["ligne_id"])
    warehouse.adopt(ORIGINS_TABLE, clients_result.path)
    return report_load(
        warehouse, "assures", clients_result.count, quarantine_result.count
    )


def build_import_report(warehouse: Warehouse) -> DataFrame:
    """Return row counts per portfolio table and client counts by sex, smoker status and region."""
    row_counts = {table: warehouse.count(table) for table in PORTFOLIO_TABLES}
    regions = warehouse.read("regions")
    counts_df = (
        warehouse.read("assures")
        .groupBy("region_id", "sexe", "fumeur")
        .count()
        .join(broadcast_if_small(regions), "region_id", "left")
        .selectExpr(
            "count",
            "sexe",
            "IF(fumeur, 'oui', 'non') AS fumeur",
            "nom_region AS region",
        )
        .unpivot("count", ["sexe", "fumeur", "region"], "rubrique", "valeur")
        .select("rubrique", "valeur", "count")
    )
    required_rows = [
        *(("table", table, row_count) for table, row_count in row_counts.items()),
        *(("sexe", sex, 0) for sex in SEX_LABELS.values()),
        *(("fumeur", smoker_status, 0) for smoker_status in ("oui", "non")),
    ]
    client_pct = percentage(col("nb"), lit(row_counts["assures"]), 1)
    return (
        counts_df.union(
            small_table(warehouse.spark, required_rows, counts_df.schema.toDDL())
        )
        .union(regions.selectExpr("'region'", "nom_region", "0"))
        .groupBy("rubrique", "valeur")
        .agg(F.sum("count").alias("nb"))
        .withColumn("pct", when(col("rubrique") != "table", client_pct))
    )
