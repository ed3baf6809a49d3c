"""Build literal columns and small DataFrames from Python values."""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array from a single literal; ``F.lit`` would create one expression per element."""
    return from_json(lit(json.dumps(values, default=str)), ArrayType(element_type))


def small_table(spark: SparkSession, rows: Sequence[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python worker tasks a list would require."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
