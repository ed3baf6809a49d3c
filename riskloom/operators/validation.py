"""Row validation using named rules. A rule is a SQL predicate that valid rows satisfy."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull

Rules = Mapping[str, str]


def one_of(column: str, allowed_values: Iterable[str]) -> str:
    """Build a rule requiring ``column`` to exactly match one of the allowed values."""
    return f"{column} IN ({', '.join(map(repr, allowed_values))})"


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null for a valid row."""
    cases = (f"WHEN ({rule}) IS NOT TRUE THEN {name!r}" for name, rule in rules.items())
    return expr(f"CASE {' '.join(cases)} END")


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason in ``motif``."""
    return validated_df.filter(isnull("motif"))


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a rejection reason in ``motif``."""
    return validated_df.filter(isnotnull("motif"))


def find_violations(df: DataFrame, key: str, rules: Rules) -> DataFrame:
    """Return one row (``cle``, ``colonne``, ``valeur``) per rule violation, in a single scan.

    Each rule is named after the column whose value is reported. As in a SQL check constraint,
    a rule that evaluates to null passes.
    """
    violations_sql = ", ".join(
        f"IF(NOT ({rule}), named_struct('colonne', {name!r}, 'valeur', string({name})), NULL)"
        for name, rule in rules.items()
    )
    invalid_df = df.filter(" OR ".join(f"NOT ({rule})" for rule in rules.values()))
    return invalid_df.selectExpr(
        f"{key} AS cle", f"inline(array_compact(array({violations_sql})))"
    )
