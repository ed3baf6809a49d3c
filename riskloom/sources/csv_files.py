"""CSV I/O for typed tables with headers and for line-level ingestion of raw files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, monotonically_increasing_id, row_number

from riskloom.operators.ordering import with_row_number
from riskloom.schemas import SCHEMAS
from riskloom.sources.workspace import materialize

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(header=True, **CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV files with a table's schema, failing on a header mismatch or malformed row."""
    reader = spark.read.schema(SCHEMAS[table]).options(**CSV_OPTIONS)
    return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")


def stage_csv_lines(lines: DataFrame, path: str) -> DataFrame:
    """Stage ``lignes_csv`` rows as CSV files in a new directory and read them back."""
    options = {"header": True, "lineSep": "\n", "quoteAll": True, **CSV_OPTIONS}
    lines.write.options(**options).csv(path)
    reader = lines.sparkSession.read.schema(SCHEMAS["lignes_csv"]).options(**options)
    return reader.csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).fillna("")


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from ``path``, numbered by file path and then by position in the file.

    The result has the columns of ``lignes_csv``. Large files are read in parallel blocks, and a
    missing path raises an error.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_name").alias("fichier"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("texte"),
    )
    position_in_block = row_number().over(
        Window.partitionBy("path", "block").orderBy("read_order")
    )
    indexed = materialize(lines.withColumn("read_order", position_in_block))
    numbered = with_row_number(indexed, "ligne_id", ["path", "block", "read_order"])
    return numbered.select("ligne_id", "fichier", "texte")
