"""Privacy jobs for personal data retention, erasure and portability."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.domain import EXTRACT_TIME
from riskloom.portfolio import portability, privacy
from riskloom.sources.tables import open_portfolio, read_table, read_tables
from riskloom.sources.workspace import materialize, generate_output_path


def purge_candidates(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = EXTRACT_TIME,
    months: int = privacy.RETENTION_MONTHS,
) -> DataFrame:
    """Return the clients the purge would anonymise, without modifying any data."""
    return privacy.find_purge_candidates(
        read_table(spark, data_dir, "assures"), run_time, months
    )


def purge_deleted_clients(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = EXTRACT_TIME,
    months: int = privacy.RETENTION_MONTHS,
    dry_run: bool = False,
) -> DataFrame:
    """Anonymise deleted clients past retention and list logins to revoke; return all clients."""
    warehouse = open_portfolio(spark, data_dir, warehouse_dir, "assures")
    return privacy.purge(warehouse, run_time, months, dry_run)


def export_personal_data(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export each account holder's profile and contracts as JSON and CSV; return the data."""
    tables = read_tables(spark, data_dir, "assures", "contrats", "regions")
    personal_data_df = materialize(portability.get_personal_data(*tables))
    output_dir = export_dir or generate_output_path(spark, "export")
    portability.write_documents(
        portability.build_json_records(personal_data_df), output_dir, "json"
    )
    portability.write_documents(
        portability.build_csv_records(personal_data_df), output_dir, "csv"
    )
    return personal_data_df


def personal_data_csv(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export one CSV document of profile and contracts per account holder; return the records."""
    tables = read_tables(spark, data_dir, "assures", "contrats", "regions")
    records_df = portability.build_csv_records(portability.get_personal_data(*tables))
    return portability.write_documents(
        records_df, export_dir or generate_output_path(spark, "export"), "csv"
    )
