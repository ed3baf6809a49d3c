"""Encode and decode a prediction's input fingerprint: ``v1|age|sexe|imc|enfants|fumeur|region``.

The fingerprint is stored in ``version_modele`` and used to detect later changes to client data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, split, when

from riskloom.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN

VERSION = "v1"

# The model inputs in fingerprint order, with the types they decode to.
INPUT_TYPES = {
    "age": "int",
    "sexe": "int",
    "imc": "double",
    "enfants": "int",
    "fumeur": "int",
    "region": "string",
}

_FIELD_PATTERNS = {
    "int": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "string": "[^|]*+",
}
_PATTERN = r"\|".join(
    [VERSION, *(_FIELD_PATTERNS[dtype] for dtype in INPUT_TYPES.values())]
)


def build_model_inputs() -> Column:
    """Build a struct of encoded model inputs from the client columns and ``nom_region``."""
    return expr(
        "struct(age, int(sexe != 'homme') AS sexe, imc, enfants, int(fumeur) AS fumeur,"
        " nom_region AS region)"
    )


def encode_fingerprint(inputs: Column) -> Column:
    """Serialize the input struct, or return null if it is null. ``imc`` must have two decimals."""
    fields = (inputs[name].cast("string") for name in INPUT_TYPES)
    return when(inputs.isNotNull(), concat_ws("|", lit(VERSION), *fields))


def with_decoded_inputs(predictions: DataFrame) -> DataFrame:
    """Parse ``version_modele`` into an ``entrees`` struct column; malformed values yield null."""
    fingerprint = col("version_modele")
    casts_sql = ", ".join(
        f"try_cast(entrees[{index}] AS {dtype}) AS {name}"
        for index, (name, dtype) in enumerate(INPUT_TYPES.items(), start=1)
    )
    all_not_null_sql = " AND ".join(
        f"entrees.{name} IS NOT NULL" for name in INPUT_TYPES
    )
    fields = when(fingerprint.rlike(rf"^{_PATTERN}\z"), split(fingerprint, r"\|"))
    return (
        predictions.withColumn("entrees", fields)
        .withColumn("entrees", expr(f"struct({casts_sql})"))
        .withColumn("entrees", expr(f"IF({all_not_null_sql}, entrees, NULL)"))
    )
