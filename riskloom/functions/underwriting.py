"""Underwriting rules that derive a risk category, decision and premium from a yearly cost.

Amounts are decimals, rounded half away from zero. An unknown category yields null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit

from riskloom import domain
from riskloom.functions.labels import assign_band, lookup
from riskloom.functions.numbers import rounded_ratio

MONEY_TYPE = "decimal(10,2)"

# Only BMI is stored; forms display it as the equivalent weight at this height.
STANDARD_HEIGHT_METRES = Decimal("1.70")


def risk_category(cost: Column) -> Column:
    return assign_band(cost, domain.RISK_COST_LIMITS, domain.RISK_CATEGORIES)


def decision(category: Column) -> Column:
    return lookup(category, domain.DECISIONS)


def premium_coefficient(category: Column) -> Column:
    return lookup(category, domain.PREMIUM_COEFFICIENTS).cast("decimal(3,2)")


def premium(cost: Column, category: Column) -> Column:
    """Calculate the yearly premium, rounded to the cent."""
    return (cost * premium_coefficient(category)).cast("decimal(12,2)")


def to_monthly_amount(yearly_amount: Column) -> Column:
    return (yearly_amount / 12).cast(MONEY_TYPE)


def to_yearly_amount(monthly_amount: Column) -> Column:
    return (monthly_amount * 12).cast("decimal(12,2)")


def pricing_columns(cost: Column, category: Column) -> dict[str, Column]:
    """Return an offer's pricing columns for a yearly cost and risk category, keyed by name."""
    yearly_premium = premium(cost, category)
    return {
        "decision": decision(category),
        "coefficient": premium_coefficient(category),
        "prime": yearly_premium,
        "cout_mensuel": to_monthly_amount(cost),
        "prime_mensuelle": to_monthly_amount(yearly_premium),
        "marge": (yearly_premium - cost).cast(MONEY_TYPE),
    }


def body_mass_index(weight_kg: Column, height_cm: Column) -> Column:
    """Calculate BMI to two decimal places, returning null if it is undefined or overflows."""
    height = height_cm.cast("bigint")
    return rounded_ratio(weight_kg * 10_000, height * height, 2).try_cast(
        "decimal(5,2)"
    )


def weight_at_standard_height(bmi: Column) -> Column:
    return (bmi * lit(STANDARD_HEIGHT_METRES**2)).try_cast("decimal(4,1)")
