"""Schemas and reader for the corpus tables, stored as ``<name>.parquet`` in a directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.sizing import repartition_if_few_row_groups

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS``. The data may have extra columns or wider types."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return repartition_if_few_row_groups(df) if name == "documents" else df
